"""Data audits: volumes, completeness, coverage and declared keys."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Name and row count of each table, repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def oee_completeness(oee: DataFrame) -> DataFrame:
    """One row: rows, fully populated rows (all four percentages > 0),
    distinct station names and days, first and last day."""
    c = [F.col(x) > 0 for x in ("oee_pct", "availability_pct", "performance_pct", "quality_pct")]
    allpos = F.coalesce(reduce(lambda a, b: a & b, c), F.lit(False))
    return oee.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(allpos).alias("complete_rows"),
        F.count_distinct("station_name").alias("stations"),
        F.count_distinct("production_day").alias("days"),
        F.min("production_day").alias("first_day"),
        F.max("production_day").alias("last_day"),
    )


def oee_bands(overview: DataFrame) -> DataFrame:
    """One row: OEE values per band; band bounds are inclusive, so 10 and
    50 count in two bands and NULL only in the total."""
    o = F.col("oee_pct")
    return overview.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(o == 0).alias("zeros"),
        F.count_if(o.between(0.01, 10)).alias("very_low"),
        F.count_if(o.between(10, 50)).alias("low"),
        F.count_if(o.between(50, 85)).alias("normal"),
        F.count_if(o > 85).alias("excellent"),
    )


def oee_by_station(overview: DataFrame) -> DataFrame:
    """Rows and min, max and mean OEE per station name."""
    return overview.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.min("oee_pct").alias("min_oee"),
        F.max("oee_pct").alias("max_oee"),
        F.avg("oee_pct").alias("avg_oee"),
    )


def source_coverage(intervals: DataFrame, bookings: DataFrame, measurements: DataFrame) -> DataFrame:
    """One row: state, booking and measurement rows, and the stations the
    first two cover.  Three one-row aggregates joined together."""
    s = intervals.agg(
        F.count(F.lit(1)).alias("state_rows"), F.count_distinct("station_id").alias("state_stations")
    )
    b = bookings.agg(
        F.count(F.lit(1)).alias("booking_rows"), F.count_distinct("station_id").alias("booking_stations")
    )
    m = measurements.agg(F.count(F.lit(1)).alias("measurement_rows"))
    return s.crossJoin(b).crossJoin(m).select(
        "state_rows", "booking_rows", "measurement_rows", "state_stations", "booking_stations"
    )


def uncovered_stations(bookings: DataFrame, intervals: DataFrame) -> DataFrame:
    """One row: stations with bookings and no state data."""
    b = bookings.select("station_id").distinct()
    s = intervals.select("station_id").distinct()
    return b.join(s, "station_id", "left_anti").agg(F.count(F.lit(1)).alias("stations_without_states"))


def stagger_timestamps(kpi: DataFrame, as_of=None, step_minutes: int = 10, order_col: str = "station_id") -> DataFrame:
    """Display time ``as_of − n·step`` for the n-th row in station order.
    These are display times, not event times.  The numbering window runs
    over one row per station."""
    ts = F.lit(as_of or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    n = F.row_number().over(Window.orderBy(F.col(order_col).asc_nulls_last()))
    return kpi.select(
        "*", (ts - F.make_dt_interval(F.lit(0), F.lit(0), n * step_minutes)).alias("display_time")
    )


def _dup_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs more than once (all of them)."""
    g = df.groupBy(*keys).count().where(F.col("count") > 1)
    return g.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))


def _row_rules(df: DataFrame, refs: dict[str, tuple[str, DataFrame]], filled: dict[str, str] | None = None) -> DataFrame:
    """(rule, violations) of the rules that single rows can break, in one
    pass: ``refs`` gives a column and the table whose id it must be, if
    filled; ``filled`` gives columns that must not be NULL."""
    counts = {rule: F.count_if(F.col(c).isNull()) for rule, c in (filled or {}).items()}
    for rule, (c, parent) in refs.items():
        known = parent.select(F.col("id").alias(f"_{rule}")).dropna().distinct()
        df = df.join(known, F.col(c) == F.col(f"_{rule}"), "left")
        counts[rule] = F.count_if(F.col(c).isNotNull() & F.col(f"_{rule}").isNull())
    found = df.agg(*[n.cast("bigint").alias(rule) for rule, n in counts.items()])
    return found.unpivot([], list(counts), "rule", "violations")


def check_constraints(t: dict[str, DataFrame]) -> DataFrame:
    """Violations of the declared keys and references of the landing
    tables, one row per (table, rule), zero when clean."""
    stations, orders = t["stations"], t["work_orders"]
    keys = [("stations", "pk_id", ["id"]), ("work_orders", "pk_id", ["id"]), ("unit_bookings", "pk_id_station", ["id", "station_id"])]
    parts = [_dup_count(t[table], cols).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations") for table, rule, cols in keys]
    at_station, of_order = {"fk_station": ("station_id", stations)}, {"fk_workorder": ("workorder_id", orders)}
    rows = {
        "unit_bookings": _row_rules(t["unit_bookings"], at_station | of_order, {"not_null_time": "date_of_booking"}),
        "condition_events": _row_rules(
            t["condition_events"], at_station | {"fk_condition": ("condition_id", t["machine_conditions"])}
        ),
        "order_assignments": _row_rules(t["order_assignments"], at_station | of_order),
        "failure_types": _row_rules(t["failure_types"], {"fk_group": ("failure_group_id", t["failure_groups"])}),
    }
    parts += [found.select(F.lit(table).alias("table_name"), "rule", "violations") for table, found in rows.items()]
    return reduce(DataFrame.unionByName, parts)
