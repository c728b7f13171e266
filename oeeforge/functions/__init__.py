"""Column expressions shared by all operators.

Everything here builds a :class:`pyspark.sql.Column` from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from oeeforge.functions.columns import (
    DEC0,
    day_start,
    elapsed_micros,
    exact_ratio,
    int_text,
    null_sentinel,
    parse_utc_text,
    round_half_up,
    station_name,
    utc_day,
)

__all__ = [
    "DEC0",
    "day_start",
    "elapsed_micros",
    "exact_ratio",
    "int_text",
    "null_sentinel",
    "parse_utc_text",
    "round_half_up",
    "station_name",
    "utc_day",
]
