"""Shared shapes of state-interval input.

Lifetime KPIs read landing condition events directly (exact repeats
counted once, both text times present); daily KPIs read the closed
intervals of :func:`oeeforge.operators.ingest.close_condition_events`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeeforge.functions import elapsed_micros, parse_utc_text, utc_day
from oeeforge.operators.taxonomy import LIFETIME_CLASSES, classify


def lifetime_states(events: DataFrame, classes: dict = LIFETIME_CLASSES) -> DataFrame:
    """Landing events with both times, exact repeats once, classified.

    Columns: station_id, condition_id, micros (elapsed, any sign), class.
    The de-duplication is a grouped aggregate over every column, combined
    map-side, so heavily repeated rows never meet in one task.
    """
    cols = ["id", "station_id", "condition_id", "condition_type", "date_from", "date_to", "loaded_at"]
    d = events.select(*cols).distinct()
    start = parse_utc_text("date_from")
    end = parse_utc_text("date_to")
    return d.select(
        "station_id",
        "condition_id",
        elapsed_micros(start, end).alias("micros"),
        classify("condition_id", classes).alias("condition_class"),
    ).where(F.col("micros").isNotNull())


def interval_micros(intervals: DataFrame) -> DataFrame:
    """Closed intervals with ``day`` (UTC start day), ``micros`` (elapsed
    end minus start, any sign) and ``dur_micros`` (the stored, rounded
    ``duration_seconds``)."""
    return intervals.select(
        "*",
        utc_day("event_time").alias("production_day"),
        elapsed_micros("event_time", "end_time").alias("micros"),
        (F.col("duration_seconds").cast("bigint") * F.lit(1_000_000)).alias("dur_micros"),
    )
