"""Hand-computed cases for the KPI definitions, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import bookings, conditions, events, stations, work_orders
from oeeforge.functions import exact_ratio
from oeeforge.operators import anomaly, audit, ingest, oee, planning, quality


def closed(spark, rows, station_ids=(1, 2, 3)):
    return ingest.close_condition_events(events(spark, rows), stations(spark, station_ids), conditions(spark))


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0), (None, 2)], "n long, d long")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None]


def test_open_intervals_close_on_next_start_and_round_seconds(spark):
    rows = [
        (1, 17, "2026-02-01 08:00:00.000", None),
        (1, 10, "2026-02-01 09:00:00.000", "NULL"),
        (2, 17, "2026-02-01 08:00:00.000", "2026-02-01 08:00:02.500"),
        (2, 8, " 2026-02-01T09:00:00.000Z ", "2026-02-01T08:00:00.000Z"),
    ]
    got = {(r.station_id, r.condition_id): r.duration_seconds for r in closed(spark, rows).collect()}
    assert got == {(1, 17): 3600, (1, 10): 0, (2, 17): 3, (2, 8): 0}


def test_interval_rejects_and_first_arrival(spark):
    rows = [
        (1, 17, "2026-02-01 08:00:00.000", "2026-02-01 09:00:00.000"),
        (1, 17, "2026-02-01 08:00:00.000", "2026-02-01 10:00:00.000"),  # later copy of the key
        (9, 17, "2026-02-01 08:00:00.000", "2026-02-01 09:00:00.000"),  # unknown station
        (1, 99, "2026-02-01 08:00:00.000", "2026-02-01 09:00:00.000"),  # unknown condition
        (1, 17, "NULL", "2026-02-01 09:00:00.000"),  # no start
    ]
    got = closed(spark, rows).collect()
    assert len(got) == 1 and got[0].duration_seconds == 3600 and got[0].source_event_id == 1


def test_next_start_crosses_bucket_and_day_boundaries(spark):
    rows = [
        (1, 17, "2026-02-01 22:00:00.000", None),
        (1, 10, "2026-02-03 01:30:00.000", None),
        (1, 17, "2026-02-03 01:45:00.000", "2026-02-03 02:00:00.000"),
    ]
    got = sorted((str(r.event_time), r.duration_seconds) for r in closed(spark, rows).collect())
    assert [d for _, d in got] == [27 * 3600 + 1800, 900, 900]


def test_day_split_slices(spark):
    rows = [
        (1, 17, "2026-02-01 22:00:00.000", "2026-02-02 02:00:00.000"),
        (2, 17, "2026-02-01 22:00:00.000", "2026-02-02 00:00:00.000"),
    ]
    s = oee.split_slices(closed(spark, rows)).collect()
    by = sorted((r.station_id, str(r.production_day), r.slice_seconds) for r in s)
    assert by == [(1, "2026-02-01", 7200.0), (1, "2026-02-02", 7200.0), (2, "2026-02-01", 7200.0)]


def test_durations_are_elapsed_time_in_any_session_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        # the whole of 2026-03-29 in Paris: a 23-hour day
        rows = [(1, 17, "2026-03-28 23:00:00.000", "2026-03-29 22:00:00.000")]
        r = closed(spark, rows).collect()[0]
        assert r.duration_seconds == 82_800
        days = {str(x.production_day): x.slice_seconds for x in oee.split_slices(closed(spark, rows)).collect()}
        assert days == {"2026-03-28": 3600.0, "2026-03-29": 79_200.0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_lifetime_availability_and_reliability(spark):
    rows = [
        (1, 17, "2026-02-01 00:00:00.000", "2026-02-01 08:00:00.000"),
        (1, 5, "2026-02-01 08:00:00.000", "2026-02-01 08:30:00.000"),
        (1, 6, "2026-02-01 08:30:00.000", "2026-02-01 09:00:00.000"),
        (1, 8, "2026-02-01 09:00:00.000", "2026-02-01 10:00:00.000"),
        (1, 11, "2026-02-01 10:00:00.000", "2026-02-01 12:00:00.000"),
    ]
    r = oee.availability_reliability(events(spark, rows)).collect()[0]
    assert (r.availability_oee_pct, r.mtbf_hours, r.mttr_hours) == (80.0, 4.0, 0.5)
    assert (r.availability_reliability_pct, r.failure_rate_per_hour, r.availability_gap_pct) == (88.89, 0.25, -8.89)


def test_performance_null_without_micro_stop_but_100_in_lifetime_oee(spark):
    ev = events(spark, [(1, 17, "2026-02-01 00:00:00.000", "2026-02-01 01:00:00.000")])
    assert oee.performance_rate(ev).collect()[0].performance_rate_pct is None
    qty = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2026, 2, 1, 3), 100, 1, 1)],
        "quality_id long, station_id long, workorder_id long, event_time timestamp_ntz, total_qty int, "
        "scrap_qty int, rework_qty int",
    )
    assert oee.oee_lifetime(ev, qty).collect()[0].performance_rate_pct == 100.0


def test_ideal_cycle_oee_skips_missing_ratios(spark):
    st = stations(spark)
    no_states = closed(spark, [(2, 17, "2026-02-05 00:00:00.000", "2026-02-05 01:00:00.000")])
    bk = ingest.load_unit_bookings(
        bookings(spark, [(1, "pass", "2026-02-01 10:00:00")] * 9 + [(1, "fail", "2026-02-01 11:00:00")]),
        st,
        work_orders(spark),
    )
    got = {r.station_id: r for r in oee.oee_daily_ideal_cycle(no_states, bk, st).collect()}
    a = got[1]
    assert (a.availability_pct, a.performance_pct, a.quality_pct, a.oee_pct) == (100.0, 100.0, 90.0, 90.0)
    b = got[2]
    assert (b.availability_pct, b.performance_pct, b.quality_pct, b.oee_pct) == (100.0, 100.0, None, None)


def test_state_matching_rules(spark):
    st = stations(spark)
    bk = ingest.load_unit_bookings(
        bookings(spark, [(1, "pass", "2026-02-01 10:00:00"), (1, "PASS", "2026-02-01 10:01:00"), (1, " pass ", "2026-02-01 10:02:00")]),
        st,
        work_orders(spark),
    )
    assert quality.station_summary(bk).collect()[0].good_count == 3
    assert quality.defect_rate_by_station(bk).collect()[0].good_count == 2
    assert quality.quality_kpi_daily(bk, st).collect()[0].good_count == 1


def test_booking_first_arrival_and_cycle_time(spark):
    st = stations(spark)
    raw = bookings(
        spark,
        [(1, "pass", "2026-02-01 10:00:00", None, " 12.345 "), (2, "fail", "2026-02-01 10:00:00", " 7 ", "NULL")],
    ).union(
        bookings(spark, [(1, "scrap", "2026-02-01 10:00:00")]).withColumn("loaded_at", F.lit(dt.datetime(2026, 3, 1)))
    )
    got = {r.station_id: r for r in ingest.load_unit_bookings(raw, st, work_orders(spark)).collect()}
    assert got[1].state == "pass" and got[1].real_cycle_time == Decimal("12.35")
    assert got[2].real_cycle_time is None and got[2].failed_id == " 7 "


def test_planning_without_due_date(spark):
    wo = work_orders(spark, [(1, "WO1", "P", "X", Decimal("10"), "NULL", "", "OPEN", None, "1", "d")])
    orders = ingest.load_work_orders(wo)
    a = spark.createDataFrame([(10, 1, 1, 0)], "id long, workorder_id long, station_id long, state int")
    ws = planning.workorder_station(orders, a)
    r = planning.planning_respect(ws, dt.date(2026, 3, 1)).collect()[0]
    assert (r.total_orders, r.orders_on_time, r.delayed_orders) == (1, 0, 0)
    s = planning.planning_status(ws, dt.date(2026, 3, 1)).collect()[0]
    assert (s.planning_status, s.delay_days) == ("DELAYED", 0)


def test_global_planning_share(spark):
    r = spark.createDataFrame([(1, 11, 8, 3)], "station_id long, total_orders long, orders_on_time long, delayed_orders long")
    assert planning.planning_respect_global(r).collect()[0].global_planning_respect_pct == 72.73


def test_attainment_from_latest_report(spark):
    wo = work_orders(spark, [(1, "WO1", "P", "X", Decimal("1000"), "NULL", "NULL", "OPEN", None, "1", "d")])
    a = spark.createDataFrame([(10, 1, 1, 0)], "id long, workorder_id long, station_id long, state int")
    q = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2026, 2, 1), 500, 0, 0), (2, 1, 1, dt.datetime(2026, 2, 2), 88, 1, 1)],
        "quality_id long, station_id long, workorder_id long, event_time timestamp_ntz, total_qty int, "
        "scrap_qty int, rework_qty int",
    )
    r = planning.workorder_attainment(ingest.load_work_orders(wo), a, q).collect()[0]
    assert (r.actual_qty, r.good_qty, r.quality_rate_pct, r.attainment_pct) == (88, 86, 97.73, 8.8)


def test_units_per_hour(spark):
    q = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2026, 2, 1), 8234, 0, 0)],
        "quality_id long, station_id long, workorder_id long, event_time timestamp_ntz, total_qty int, "
        "scrap_qty int, rework_qty int",
    )
    assert quality.daily_production_rate(q).collect()[0].units_per_hour == 343.08


def test_iqr_fences(spark):
    d = spark.createDataFrame(
        [(dt.date(2026, 2, i), v) for i, v in enumerate([1, 2, 3, 10], start=1)], "production_day date, total_production long"
    )
    rows = sorted(anomaly.anomaly_iqr(d).collect())
    assert (rows[0].q1, rows[0].q3) == (1.75, 4.75)
    assert [r.anomaly_flag for r in rows] == ["NORMAL", "NORMAL", "NORMAL", "ANOMALY"]


def test_scrap_forecast(spark):
    d = spark.createDataFrame(
        [(dt.date(2026, 2, i), 100, 1, v) for i, v in enumerate([1.0, 1.0, 2.0], start=1)],
        "production_day date, total_production long, total_scrap long, scrap_rate_pct double",
    )
    last = sorted(anomaly.scrap_prediction(d).collect())[-1]
    assert (last.predicted_scrap_rate_j1, last.deviation, last.alert_flag) == (1.33, 0.67, "SCRAP_ALERT")


def test_oee_band_bounds_are_inclusive(spark):
    o = spark.createDataFrame([(50.0,)], "oee_pct double")
    r = audit.oee_bands(o).collect()[0]
    assert (r.total, r.low, r.normal) == (1, 1, 1)


def test_upsert_is_idempotent_and_insert_keeps_first(spark, tmp_path):
    from oeeforge.sources import insert_if_absent, upsert

    path = str(tmp_path / "t")
    a = spark.createDataFrame([(dt.date(2026, 2, 1), 1, 1.0), (dt.date(2026, 2, 2), 1, 2.0)], "d date, k long, v double")
    upsert(spark, a, path, ["d", "k"], ["d"])
    b = spark.createDataFrame([(dt.date(2026, 2, 2), 1, 5.0)], "d date, k long, v double")
    upsert(spark, b, path, ["d", "k"], ["d"])
    upsert(spark, b, path, ["d", "k"], ["d"])
    got = sorted((str(r.d), r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("2026-02-01", 1, 1.0), ("2026-02-02", 1, 5.0)]
    with pytest.raises(ValueError):
        upsert(spark, b.union(b), path, ["d", "k"], ["d"])
    p2 = str(tmp_path / "i")
    insert_if_absent(spark, a, p2, ["d", "k"])
    insert_if_absent(spark, a.withColumn("v", F.lit(9.0)), p2, ["d", "k"])
    assert sorted(r.v for r in spark.read.parquet(p2).collect()) == [1.0, 2.0]
