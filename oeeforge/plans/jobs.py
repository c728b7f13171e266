"""Batch jobs that write tables: loads, nightly refreshes and repairs.

Each job takes the landing folder ``root`` and an output folder ``out``
(any Hadoop path: a shared file system or an object store) and writes its
tables under ``out/<table>``.  Every write goes through
:mod:`oeeforge.sources.writers`, so jobs are idempotent: rerunning one, or
resuming after a failure, converges to the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeeforge.functions import utc_day
from oeeforge.functions.columns import MICROS_PER_DAY
from oeeforge.operators import ingest, losses, oee, quality, repair
from oeeforge.plans.context import Landing
from oeeforge.plans.loads import apply_event_batch, merge_bookings, on_days, store_bookings
from oeeforge.sources import (
    full_refresh,
    insert_if_absent,
    materialize,
    new_run_dir,
    path_exists,
    read_table,
    replacing_partitions,
    snapshot,
    stored_rows,
    upsert,
    write_time_partitioned,
)

DAY_STATION = ["production_day", "station_id"]
#: What the daily KPIs read of the stored bookings.
COUNTED = "station_id long, date_of_booking timestamp, state string, booking_day date"
CYCLE_TIMES = (
    "booking_day date, station_id long, measured_bookings long, min_cycle_time double, max_cycle_time double, "
    "cycle_times binary"
)


def _summary(spark: SparkSession, out: str, tables: list[str]) -> DataFrame:
    """(table_name, row_count) of tables written under ``out``."""
    parts = [
        spark.read.parquet(f"{out}/{t}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- loads


def write_time_partitioned_intervals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store closed intervals partitioned by start day (only changed days
    are replaced) and read them back."""
    out = out or new_run_dir(spark, "intervals")
    t = Landing(spark, root)
    write_time_partitioned(ingest.with_start_day(t.intervals), out, "start_day", whole=True)
    return spark.read.parquet(out)


def quarantine_condition_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every condition event that the interval load rejects, with its
    reasons, so that missing machine time can be traced."""
    out = out or new_run_dir(spark, "quarantine")
    t = Landing(spark, root)
    rejected = ingest.reject_condition_events(t.raw("condition_events"), t.raw("stations"), t.raw("machine_conditions"))
    rejected.write.mode("overwrite").parquet(out)
    return stored_rows(spark, out, rejected)


def condition_master_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the condition master with standard labels and new groups, each
    with its name, and every row stamped with the time of the repair; and
    the groups in use."""
    out = out or new_run_dir(spark, "condition_master")
    master = repair.assign_condition_groups(repair.normalize_condition_labels(Landing(spark, root).raw("machine_conditions")))
    groups = repair.rename_condition_groups(master)
    full_refresh(groups, f"{out}/condition_groups")
    named = master.join(groups.drop("condition_count"), "group_id", "left").select(
        "id", "group_id", "condition_name", "condition_description", "group_name", "group_description", "updated_at"
    )
    full_refresh(named, f"{out}/machine_conditions")
    return spark.read.parquet(f"{out}/machine_conditions")


def snapshot_failure_types(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Immutable backup of the failure types; its row count."""
    out = out or new_run_dir(spark, "failure_types_backup")
    return snapshot(read_table(spark, root, "failure_types"), out)


def mart_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landing to mart: load dimensions, close and store intervals, load
    and store bookings, quarantine rejects, then serve the midnight-split
    daily OEE and the per-station KPIs from the stored facts."""
    out = out or new_run_dir(spark, "mart")
    t = Landing(spark, root)
    full_refresh(ingest.load_station_dimension(t.raw("stations")), f"{out}/stations")
    full_refresh(
        ingest.load_dimension(
            t.raw("machine_conditions"),
            {"id": "bigint", "group_id": "bigint", "condition_name": "string", "condition_description": "string"},
        ),
        f"{out}/conditions",
    )
    full_refresh(
        ingest.load_dimension(
            t.raw("failure_groups"), {"id": "bigint", "failure_group_name": "string", "failure_group_desc": "string"}
        ),
        f"{out}/failure_groups",
    )
    full_refresh(quality.line_members(t.raw("line_stations")), f"{out}/line_stations")
    insert_if_absent(spark, t.work_orders, f"{out}/work_orders", ["id"])
    insert_if_absent(spark, t.assignments, f"{out}/active_workorders", ["id"])
    insert_if_absent(
        spark,
        ingest.load_failure_types(t.raw("failure_types"), t.raw("failure_groups")),
        f"{out}/failure_types",
        ["failure_type_id"],
    )
    # Closes the intervals that earlier loads had to leave open.
    apply_event_batch(
        spark, t.raw("condition_events"), uuid.uuid4().hex, out, t.raw("stations"), t.raw("machine_conditions"),
        table="machine_condition_data",
    )
    store_bookings(spark, t.bookings, f"{out}/bookings")
    insert_if_absent(spark, ingest.load_bookings_lenient(t.raw("unit_bookings")), f"{out}/bookings_lenient", ["id"])
    quarantine_condition_events(spark, root, f"{out}/rejected_events")
    full_refresh(
        ingest.reject_unit_bookings(t.raw("unit_bookings"), t.raw("stations"), t.raw("work_orders")),
        f"{out}/rejected_bookings",
    )
    intervals = spark.read.parquet(f"{out}/machine_condition_data").drop("start_day")
    bookings = spark.read.parquet(f"{out}/bookings").drop("booking_day")
    full_refresh(oee.oee_daily_split(intervals, bookings), f"{out}/kpi_oee_daily", ["production_day"])
    full_refresh(quality.station_summary(bookings), f"{out}/kpi_station_summary")
    full_refresh(quality.cycle_time_stats(bookings), f"{out}/kpi_cycle_time")
    full_refresh(quality.defect_rate_by_station(bookings), f"{out}/kpi_defect_rate")
    full_refresh(oee.mtbf_by_station(intervals), f"{out}/kpi_mtbf")
    full_refresh(oee.mttr_by_station(intervals), f"{out}/kpi_mttr")
    return _summary(
        spark,
        out,
        [
            "stations",
            "conditions",
            "failure_groups",
            "line_stations",
            "work_orders",
            "active_workorders",
            "failure_types",
            "machine_condition_data",
            "bookings",
            "bookings_lenient",
            "rejected_bookings",
            "rejected_events",
            "kpi_oee_daily",
            "kpi_station_summary",
            "kpi_cycle_time",
            "kpi_defect_rate",
            "kpi_mtbf",
            "kpi_mttr",
        ],
    )


# -------------------------------------------------------- nightly refresh


def daily_kpi_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly refresh: upsert the daily quality, defect, scrap, OEE,
    availability, performance, downtime and Pareto tables by day and station, write the MTBF and MTTR
    tables (one row per station), then the dashboard overview from the
    stored tables.

    The booking-day aggregate behind the three booking KPIs is computed
    once and materialised, and so are the closed intervals and the
    bookings (state and booking time only) that the other tables share.
    """
    out = out or new_run_dir(spark, "daily_kpi")
    t = Landing(spark, root)
    stations = t.raw("stations")
    intervals = materialize(t.intervals)
    bookings = materialize(t.daily_bookings)
    counts = materialize(oee.daily_booking_counts(bookings))
    kpi = [
        ("quality_kpi", quality.quality_kpi_from_counts),
        ("defect_rate_kpi", quality.defect_rate_kpi_from_counts),
        ("scrap_by_day_kpi", quality.scrap_kpi_from_counts),
    ]
    for table, build in kpi:
        upsert(spark, build(counts, stations), f"{out}/{table}", DAY_STATION, ["production_day"], check_keys=False)
    upsert(
        spark,
        oee.oee_daily_ideal_cycle(intervals, bookings, stations),
        f"{out}/oee_kpi",
        DAY_STATION,
        ["production_day"],
        check_keys=False,
    )
    split = materialize(oee.oee_daily_split(intervals, bookings))
    for table, build in (("availability_kpi", oee.availability_kpi_daily), ("performance_kpi", oee.performance_kpi_daily)):
        upsert(spark, build(split), f"{out}/{table}", DAY_STATION, ["production_day"], check_keys=False)
    upsert(
        spark,
        oee.downtime_by_label(intervals, stations),
        f"{out}/downtime_by_station_kpi",
        [*DAY_STATION, "downtime_type"],
        ["production_day"],
        check_keys=False,
    )
    upsert(
        spark,
        losses.pareto_daily_states(intervals, stations),
        f"{out}/pareto_losses_kpi",
        ["station_id", "production_day", "loss_type"],
        ["production_day"],
        check_keys=False,
    )
    full_refresh(oee.mtbf_by_station(intervals), f"{out}/mtbf_kpi")
    full_refresh(oee.mttr_by_station(intervals), f"{out}/mttr_kpi")
    stored_oee = spark.read.parquet(f"{out}/oee_kpi")
    overview = oee.dashboard_overview(
        stored_oee, spark.read.parquet(f"{out}/mtbf_kpi"), spark.read.parquet(f"{out}/mttr_kpi")
    )
    upsert(spark, overview, f"{out}/dashboard_overview", DAY_STATION, ["production_day"])
    return _summary(
        spark,
        out,
        [
            "quality_kpi",
            "defect_rate_kpi",
            "scrap_by_day_kpi",
            "oee_kpi",
            "availability_kpi",
            "performance_kpi",
            "downtime_by_station_kpi",
            "pareto_losses_kpi",
            "mtbf_kpi",
            "mttr_kpi",
            "dashboard_overview",
        ],
    )


def store_cycle_times(bookings: DataFrame, path: str) -> None:
    """Summarise the cycle times of ``bookings`` per day and station and store
    them by day.  The days in ``bookings`` are replaced and must be whole;
    the others stay, so a nightly run only passes the days that changed."""
    spark = bookings.sparkSession
    with replacing_partitions(spark):
        summaries = quality.cycle_time_summaries(bookings)
        summaries.hint("rebalance", "booking_day").write.mode("overwrite").partitionBy("booking_day").parquet(path)


def stored_cycle_times(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The stored summaries from ``first`` to ``last`` (both included); only
    those days' folders are read."""
    stored = spark.read.schema(CYCLE_TIMES).parquet(path)
    for day, within in ((first, F.col("booking_day") >= F.lit(first)), (last, F.col("booking_day") <= F.lit(last))):
        stored = stored if day is None else stored.where(within)
    return stored


def cycle_time_by_period(
    spark: SparkSession, root: str, out: str | None = None, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Store daily summaries of the cycle times and return each station's
    quartiles per month, from the summaries alone; ``first`` and ``last``
    narrow the days that count."""
    out = out or new_run_dir(spark, "cycle_times")
    store_cycle_times(Landing(spark, root).bookings_with("date_of_booking", "real_cycle_time"), out)
    month = F.trunc("booking_day", "month").alias("month_start")
    return quality.cycle_time_quartiles(stored_cycle_times(spark, out, first, last), month, "station_id")


def _loaded_batches(bookings: DataFrame, batch_days: int) -> list[tuple]:
    """(number, rows) of the arrival-time batches: one per ``batch_days`` UTC
    days of ``loaded_at`` that hold rows."""
    number = F.floor(F.unix_date(utc_day("loaded_at")) / batch_days).alias("b")
    return sorted(tuple(r) for r in bookings.groupBy(number).count().collect())


def incremental_kpi_refresh(
    spark: SparkSession, root: str, out: str | None = None, batch_days: int = 7
) -> DataFrame:
    """Rerun the daily booking KPI as late bookings arrive.

    Landing bookings are consumed in arrival (``loaded_at``) batches.  Each
    batch is validated and merged into the stored booking fact, which keeps
    the copy of each key that arrived first; the (day, station) pairs of its
    valid rows are recomputed from the stored fact and upserted into the KPI
    table, rewriting only those days.  A marker with the batch's number of
    rows lets a rerun skip it, unless more have arrived since; a batch
    interrupted half-way is replayed, which changes nothing that was done.
    The final table equals a full recomputation.
    """
    out = out or new_run_dir(spark, "incremental_kpi")
    t = Landing(spark, root)
    raw = t.raw("unit_bookings")
    stations, work_orders = t.raw("stations"), t.raw("work_orders")
    fact, kpi = f"{out}/bookings", f"{out}/quality_kpi"
    for b, n_rows in _loaded_batches(raw, batch_days):
        marker = f"{out}/_done/batch={b}/rows={n_rows}"
        if path_exists(spark, marker):
            continue
        # Literal bounds, so that Parquet skips what arrived at other times.
        since, until = (F.timestamp_micros(F.lit(n * batch_days * MICROS_PER_DAY)) for n in (b, b + 1))
        part = raw.where((F.col("loaded_at") >= since) & (F.col("loaded_at") < until))
        touched = merge_bookings(spark, part, fact, f"{out}/_replaced/batch={b}/rows={n_rows}", stations, work_orders)
        touched = materialize(touched.distinct())
        # Counted before the match with stations, so the fact's own rows are not shuffled.
        affected = on_days(spark.read.schema(COUNTED).parquet(fact), touched)
        counts = oee.daily_booking_counts(affected).join(
            touched.withColumnRenamed("booking_day", "production_day"), DAY_STATION, "left_semi"
        )
        upsert(
            spark,
            materialize(quality.quality_kpi_from_counts(counts, stations)),
            kpi,
            DAY_STATION,
            ["production_day"],
            check_keys=False,
        )
        spark.createDataFrame([(int(b),)], "batch long").write.mode("overwrite").parquet(marker)
    return spark.read.parquet(kpi).select(
        "production_day",
        "station_id",
        "total_bookings",
        "good_count",
        "fail_count",
        "scrap_count",
        "quality_pct",
        "defect_rate_pct",
        "station_name",
    )


def station_diagnosis_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full reload of the per-station diagnosis table: top failure group,
    top stop, criticality, reclassification and recommended action."""
    out = out or new_run_dir(spark, "diagnosis")
    t = Landing(spark, root)
    full_refresh(t.diagnosis, f"{out}/failure_loss_diagnostic_kpi")
    return spark.read.parquet(f"{out}/failure_loss_diagnostic_kpi")


def failure_taxonomy_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair the failure taxonomy: back up both tables, purge generated
    orphans, reassign groups, canonicalize generated types and groups,
    write each repaired table as one replacement, then verify.

    Returns one row per check with its count before and after repair."""
    out = out or new_run_dir(spark, "taxonomy")
    types, groups = read_table(spark, root, "failure_types"), read_table(spark, root, "failure_groups")
    snapshot(types, f"{out}/backup/failure_types")
    snapshot(groups, f"{out}/backup/failure_groups")
    fixed_types = repair.canonicalize_failure_types(
        repair.reassign_failure_groups(repair.purge_generated_orphans(types, groups))
    )
    fixed_groups = repair.canonicalize_failure_groups(groups)
    full_refresh(fixed_types, f"{out}/failure_types")
    full_refresh(fixed_groups, f"{out}/failure_groups")
    new_types = spark.read.parquet(f"{out}/failure_types")
    new_groups = spark.read.parquet(f"{out}/failure_groups")

    def checks(ty: DataFrame, gr: DataFrame, stage: str) -> DataFrame:
        orphans = repair.find_orphans(ty, gr)
        left = repair.inspect_taxonomy(ty, gr)
        return reduce(
            DataFrame.unionByName,
            [
                ty.agg(F.count(F.lit(1)).alias("n")).select(F.lit("failure_types").alias("check"), "n"),
                orphans.agg(F.count(F.lit(1)).alias("n")).select(F.lit("orphans").alias("check"), "n"),
                orphans.where(F.col("failure_type_code").startswith("GEN-"))
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit("generated_orphans").alias("check"), "n"),
                left.where(F.col("kind") == "type").agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit("generated_types").alias("check"), "n"
                ),
                left.where(F.col("kind") == "group").agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit("generated_groups").alias("check"), "n"
                ),
            ],
        ).withColumnRenamed("n", stage)

    return checks(types, groups, "before").join(checks(new_types, new_groups, "after"), "check")
