"""Jobs and streaming loads end equal to the batch reports, survive
restarts, and write what they promise."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff_rows, rows_of_spark
from oeeforge import streaming
from oeeforge.operators import ingest
from oeeforge.plans import jobs, reports


@pytest.fixture(scope="module")
def sf0001(data_dir):
    return f"{data_dir}/sf0.001"


def _arrival_parts(df, n_parts=3, late_every=40):
    """Split landing rows into arrival files in loaded_at order; every
    ``late_every``-th row (by id) is held back to the last file, as a late
    arrival."""
    w = Window.orderBy("loaded_at", "id")
    ranked = df.withColumn("_part", F.ntile(n_parts).over(w))
    late = (F.col("id") % late_every) == 0
    ranked = ranked.withColumn("_part", F.when(late, F.lit(n_parts)).otherwise(F.col("_part")))
    return [ranked.where(F.col("_part") == p).drop("_part") for p in range(1, n_parts + 1)]


def _same(left, right):
    problems = diff_rows(rows_of_spark(left), rows_of_spark(right))
    assert not problems, "\n".join(problems)


def test_stream_bookings_with_late_files_and_restart(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/unit_bookings.parquet")
    parts = _arrival_parts(raw)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    parts[0].coalesce(1).write.mode("append").parquet(src)
    parts[1].coalesce(1).write.mode("append").parquet(src)
    streaming.stream_unit_bookings(spark, sf0001, out, source=src)
    parts[2].coalesce(1).write.mode("append").parquet(src)
    streaming.stream_unit_bookings(spark, sf0001, out, source=src)
    got = streaming.stream_unit_bookings(spark, sf0001, out, source=src)
    _same(got, reports.ingest_unit_bookings(spark, sf0001))


def test_stream_condition_events_revises_late_starts(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/condition_events.parquet")
    parts = _arrival_parts(raw, late_every=25)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(src)
    got = streaming.stream_condition_events(spark, sf0001, out, source=src)
    _same(got, reports.ingest_condition_events(spark, sf0001))


def test_stream_oee_daily_equals_batch(spark, sf0001, tmp_path):
    ev = _arrival_parts(spark.read.parquet(f"{sf0001}/condition_events.parquet"), late_every=25)
    bk = _arrival_parts(spark.read.parquet(f"{sf0001}/unit_bookings.parquet"))
    es, bs, out = str(tmp_path / "ev"), str(tmp_path / "bk"), str(tmp_path / "out")
    for a, b in zip(ev, bk):
        a.coalesce(1).write.mode("append").parquet(es)
        b.coalesce(1).write.mode("append").parquet(bs)
    got = streaming.stream_oee_daily(spark, sf0001, out, event_source=es, booking_source=bs)
    _same(got, reports.oee_daily_split(spark, sf0001))


def test_incremental_refresh_equals_full_and_resumes(spark, sf0001, tmp_path):
    out = str(tmp_path / "inc")
    first = jobs.incremental_kpi_refresh(spark, sf0001, out, batch_days=14)
    again = jobs.incremental_kpi_refresh(spark, sf0001, out, batch_days=14)
    full = reports.quality_kpi_daily(spark, sf0001)
    _same(first, full)
    _same(again, full)


def test_time_partitioned_intervals_prune_by_day(spark, sf0001, tmp_path):
    out = str(tmp_path / "iv")
    stored = jobs.write_time_partitioned_intervals(spark, sf0001, out)
    _same(stored.drop("start_day"), reports.ingest_condition_events(spark, sf0001))
    window = stored.where(F.col("start_day").between("2026-02-01", "2026-02-07"))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "start_day" in plan
    expect = ingest.with_start_day(reports.ingest_condition_events(spark, sf0001)).where(
        F.col("start_day").between("2026-02-01", "2026-02-07")
    )
    _same(window, expect)


def test_snapshot_refuses_to_overwrite(spark, sf0001, tmp_path):
    out = str(tmp_path / "bk")
    n = jobs.snapshot_failure_types(spark, sf0001, out).collect()[0].row_count
    assert n == spark.read.parquet(f"{sf0001}/failure_types.parquet").count()
    with pytest.raises(Exception):
        jobs.snapshot_failure_types(spark, sf0001, out)


def test_daily_refresh_tables_equal_reports(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    jobs.daily_kpi_refresh(spark, sf0001, out)
    jobs.daily_kpi_refresh(spark, sf0001, out)
    _same(spark.read.parquet(f"{out}/quality_kpi").select(*reports.quality_kpi_daily(spark, sf0001).columns),
          reports.quality_kpi_daily(spark, sf0001))
    _same(spark.read.parquet(f"{out}/dashboard_overview").select(*reports.dashboard_overview(spark, sf0001).columns),
          reports.dashboard_overview(spark, sf0001))
    _same(spark.read.parquet(f"{out}/pareto_losses_kpi").select(*reports.pareto_daily_states(spark, sf0001).columns),
          reports.pareto_daily_states(spark, sf0001))


def test_taxonomy_repair_leaves_no_generated_orphans(spark, sf0001, tmp_path):
    checks = {r.check: (r.before, r.after) for r in jobs.failure_taxonomy_repair(spark, sf0001, str(tmp_path / "t")).collect()}
    assert checks["generated_orphans"][1] == 0


def test_mart_refresh_serves_the_batch_reports(spark, sf0001, tmp_path):
    out = str(tmp_path / "mart")
    jobs.mart_refresh(spark, sf0001, out)
    again = {r.table_name: r.row_count for r in jobs.mart_refresh(spark, sf0001, out).collect()}
    bookings = spark.read.parquet(f"{out}/bookings").drop("booking_day")
    _same(bookings.select(*reports.ingest_unit_bookings(spark, sf0001).columns), reports.ingest_unit_bookings(spark, sf0001))
    assert again["machine_condition_data"] == reports.ingest_condition_events(spark, sf0001).count()
    cols = reports.oee_daily_split(spark, sf0001).columns
    _same(spark.read.parquet(f"{out}/kpi_oee_daily").select(*cols), reports.oee_daily_split(spark, sf0001))
    _same(spark.read.parquet(f"{out}/kpi_station_summary"), reports.station_summary(spark, sf0001))


def test_continuous_booking_stream_stops_and_resumes(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/unit_bookings.parquet")
    parts = _arrival_parts(raw, n_parts=2)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    parts[0].coalesce(1).write.mode("append").parquet(src)
    q = streaming.start_unit_bookings_stream(spark, sf0001, out, interval="1 second", source=src)
    q.processAllAvailable()
    q.stop()
    parts[1].coalesce(1).write.mode("append").parquet(src)
    q = streaming.start_unit_bookings_stream(spark, sf0001, out, interval="1 second", source=src)
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(f"{out}/bookings").select(*reports.ingest_unit_bookings(spark, sf0001).columns)
    _same(got, reports.ingest_unit_bookings(spark, sf0001))


def test_continuous_oee_stream_equals_batch(spark, sf0001, tmp_path):
    out = str(tmp_path / "oee")
    q = streaming.start_oee_stream(spark, sf0001, out, interval="1 second")
    q.processAllAvailable()
    q.stop()
    cols = reports.oee_daily_split(spark, sf0001).columns
    _same(spark.read.parquet(f"{out}/oee_daily").select(*cols), reports.oee_daily_split(spark, sf0001))
