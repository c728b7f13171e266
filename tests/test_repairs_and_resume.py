"""Jobs that are stopped between two writes and run again, tables that start
empty or lose a day, and hand-computed rows.  All rows are made up."""

import datetime as dt

import pytest
from builders import bookings, conditions, events, stations, work_orders
from pyspark.sql import functions as F

from oeeforge import streaming
from oeeforge.operators import anomaly, ingest, oee
from oeeforge.plans import jobs, reports
from oeeforge.sources import LANDING_TABLES, insert_if_absent, stored_rows, upsert, write_time_partitioned


def test_refresh_stopped_between_its_writes_loses_no_day(spark, data_dir, tmp_path, monkeypatch):
    root = f"{data_dir}/sf0.001"
    whole = sorted(map(tuple, jobs.incremental_kpi_refresh(spark, root, str(tmp_path / "a"), batch_days=30).collect()))
    real, calls = jobs.upsert, []

    def stop_in_second_batch(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return real(*args, **kwargs)

    monkeypatch.setattr(jobs, "upsert", stop_in_second_batch)
    with pytest.raises(KeyboardInterrupt):
        jobs.incremental_kpi_refresh(spark, root, str(tmp_path / "b"), batch_days=30)
    monkeypatch.setattr(jobs, "upsert", real)
    resumed = jobs.incremental_kpi_refresh(spark, root, str(tmp_path / "b"), batch_days=30)
    assert sorted(map(tuple, resumed.collect())) == whole


def test_a_table_may_start_empty_and_lose_a_day(spark, tmp_path):
    path = str(tmp_path / "t")
    day = dt.date(2026, 2, 1)
    rows = spark.createDataFrame([(1, 5, day), (2, 6, day + dt.timedelta(1))], "k long, v long, day date")
    insert_if_absent(spark, rows.limit(0), path, ["k"], ["day"])
    insert_if_absent(spark, rows, path, ["k"], ["day"])
    upsert(spark, rows.where("k = 3"), path, ["k", "day"], ["day"], replace_keys=rows.where("k = 1"))
    assert [tuple(r) for r in stored_rows(spark, path, rows).collect()] == [(2, 6, day + dt.timedelta(1))]


def test_scrap_alert_uses_the_whole_factor(spark):
    days = spark.createDataFrame(
        [(dt.date(2026, 2, d), 100, 1, rate) for d, rate in ((1, 1.0), (2, 1.0), (3, 1.34))],
        "production_day date, total_production long, total_scrap long, scrap_rate_pct double",
    )
    flags = {f: anomaly.scrap_prediction(days, factor=f).orderBy("production_day").collect()[2]["alert_flag"] for f in (1.2, 1.25)}
    assert flags == {1.2: "SCRAP_ALERT" if 1.34 > 1.2 * 3.34 / 3 else "NORMAL", 1.25: "NORMAL"}


def test_late_arrivals_of_an_open_batch_are_read(spark, data_dir, tmp_path):
    whole, part, out = f"{data_dir}/sf0.001", str(tmp_path / "landing"), str(tmp_path / "out")
    raw = spark.read.parquet(f"{whole}/unit_bookings.parquet")
    times = sorted(r[0] for r in raw.select("loaded_at").collect())
    middle = times[len(times) // 2]
    for table in ("stations", "work_orders"):
        spark.read.parquet(f"{whole}/{table}.parquet").write.parquet(f"{part}/{table}.parquet")
    raw.where((F.col("loaded_at") < middle) | ((F.col("loaded_at") == middle) & (F.col("id") % 2 == 0))).write.parquet(
        f"{part}/unit_bookings.parquet"
    )
    jobs.incremental_kpi_refresh(spark, part, out, batch_days=30)
    full = sorted(map(tuple, reports.quality_kpi_daily(spark, whole).select("production_day", "station_id", "total_bookings").collect()))
    got = jobs.incremental_kpi_refresh(spark, whole, out, batch_days=30).select("production_day", "station_id", "total_bookings")
    assert sorted(map(tuple, got.collect())) == full


def test_the_mart_closes_intervals_that_an_earlier_load_left_open(spark, data_dir, tmp_path):
    whole, part, out = f"{data_dir}/sf0.001", str(tmp_path / "landing"), str(tmp_path / "out")
    for table in LANDING_TABLES:
        rows = spark.read.parquet(f"{whole}/{table}.parquet")
        if table == "condition_events":
            rows = rows.where("loaded_at < '2026-02-10'")
        rows.coalesce(1).write.parquet(f"{part}/{table}.parquet")
    jobs.mart_refresh(spark, part, out)
    jobs.mart_refresh(spark, whole, out)
    want = reports.ingest_condition_events(spark, whole)
    got = spark.read.parquet(f"{out}/machine_condition_data").select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_streams_without_a_valid_event_give_no_rows(spark, data_dir, tmp_path):
    whole, root = f"{data_dir}/sf0.001", str(tmp_path / "landing")
    for table in ("condition_events", "unit_bookings", "stations", "work_orders", "machine_conditions"):
        rows = spark.read.parquet(f"{whole}/{table}.parquet")
        rows = rows.withColumn("date_from", F.lit("NULL")) if table == "condition_events" else rows
        rows.coalesce(1).write.parquet(f"{root}/{table}.parquet")
    events = streaming.stream_condition_events(spark, root, str(tmp_path / "a"))
    daily = streaming.stream_oee_daily(spark, root, str(tmp_path / "b"))
    assert events.isEmpty() and events.columns == reports.ingest_condition_events(spark, root).columns
    assert daily.isEmpty() and daily.columns == reports.oee_daily_split(spark, root).columns


def test_line_oee_weighs_stations_by_planned_time(spark):
    ev = events(spark, [(1, 17, "2026-02-01 00:00:00.000", "2026-02-01 06:00:00.000"), (1, 10, "2026-02-01 06:00:00.000", "2026-02-01 08:00:00.000"),
                        (2, 17, "2026-02-01 00:00:00.000", "2026-02-01 02:00:00.000")])
    closed = ingest.close_condition_events(ev, stations(spark), conditions(spark))
    booked = bookings(spark, [(1, "pass", "2026-02-01 05:00:00"), (2, "pass", "2026-02-01 01:00:00"), (2, "fail", "2026-02-01 01:00:00")])
    lines = spark.createDataFrame([(1, "A", 1), (1, "A", 2), (1, "A", 2), (2, "B", 2)], "line_id long, line_name string, station_id long")
    rows = {r["line_id"]: tuple(r)[3:] for r in oee.oee_daily_by_line(closed, booked, lines).collect()}
    assert rows == {1: (2, 10.0, 3, 2, 80.0, 100.0, 90.0, 70.0), 2: (1, 2.0, 2, 1, 100.0, 100.0, 50.0, 50.0)}


def test_rejected_events_and_valid_ones_are_the_whole_table(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{root}/condition_events.parquet")
    rejected = jobs.quarantine_condition_events(spark, root, str(tmp_path / "q"))
    valid = ingest.valid_condition_events(
        raw, spark.read.parquet(f"{root}/stations.parquet"), spark.read.parquet(f"{root}/machine_conditions.parquet")
    )
    assert rejected.count() > 0 and rejected.count() + valid.count() == raw.count()


def test_condition_master_is_stored_with_one_stamp(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    rows = jobs.condition_master_repair(spark, root, str(tmp_path / "m")).collect()
    assert len(rows) == reports.assign_condition_groups(spark, root).count()
    assert len({r["updated_at"] for r in rows}) == 1 and {4, 5, 6} <= {r["group_id"] for r in rows if r["group_name"]}


def test_streamed_bookings_equal_the_batch_load_in_any_file_order(spark, tmp_path):
    root, source = tmp_path / "landing", str(tmp_path / "arriving")
    stations(spark).write.parquet(f"{root}/stations.parquet")
    work_orders(spark).write.parquet(f"{root}/work_orders.parquet")
    rows = bookings(spark, [
        (1, "fail", "2026-02-01 05:00:00"), (1, "pass", "2026-02-02 05:00:00"), (2, "pass", "2026-02-01 06:00:00"),
        (2, None, "2026-02-03 06:00:00"), (3, "scrap", "2026-02-03 07:00:00"),
    ]).withColumn("id", F.expr("if(station_id = 3, 9, station_id)"))  # two copies of two bookings, on different days
    rows.write.parquet(f"{root}/unit_bookings.parquet")
    whole = sorted(map(tuple, reports.ingest_unit_bookings(spark, str(root)).collect()))
    out = str(tmp_path / "out")
    for low in (3, 0):  # what was loaded last arrives first
        rows.where(F.col("serial_number_id").between(f"SN{low}", f"SN{low + 2}")).coalesce(1).write.mode("append").parquet(source)
        got = streaming.stream_unit_bookings(spark, str(root), out, source=source)
    assert sorted(map(tuple, got.collect())) == whole and len(whole) == 3
    assert [r["booking_day"].day for r in spark.read.parquet(f"{out}/replaced").select("booking_day").collect()] == [3]


def test_only_changed_days_are_written_again(spark, tmp_path):
    path, day = str(tmp_path / "t"), dt.date(2026, 2, 1)
    rows = spark.createDataFrame([(i, i % 2, day + dt.timedelta(i // 4)) for i in range(12)], "k long, v long, start_day date")
    write_time_partitioned(rows, path)
    files = set((tmp_path / "t").glob("*/*.parquet"))
    changed = rows.withColumn("v", F.when(F.col("k") == 5, 7).otherwise(F.col("v"))).where("k < 8")
    write_time_partitioned(changed, path)
    assert len(files & set((tmp_path / "t").glob("*/*.parquet"))) == len(files) - 1 == 2
    got = {r["k"]: r["v"] for r in stored_rows(spark, path, rows).collect()}
    assert got == {i: 7 if i == 5 else i % 2 for i in range(12)}
    write_time_partitioned(changed, path, whole=True)
    assert {r["k"] for r in stored_rows(spark, path, rows).collect()} == set(range(8))
