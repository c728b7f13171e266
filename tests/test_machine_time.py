"""State coverage and bookings by state, on rows made up for the tests and
against a sweep over single intervals."""

import datetime as dt
from collections import defaultdict

import pytest
from builders import bookings, conditions, events, stations

from oeeforge.operators import ingest, machine_time
from oeeforge.plans import reports


def closed(spark, rows):
    return ingest.close_condition_events(events(spark, rows), stations(spark), conditions(spark))


def test_gaps_and_overlaps_by_hand(spark):
    rows = closed(spark, [
        (1, 17, "2026-02-01 22:30:00", "2026-02-02 01:00:00.250"),
        (1, 10, "2026-02-01 23:30:00", "2026-02-01 23:45:00"),  # inside the first
        (1, 8, "2026-02-02 01:00:00.250", "2026-02-02 02:00:00"),  # touches its end
        (1, 8, "2026-02-04 00:00:00", "2026-02-05 00:00:00"),
    ])
    got = [tuple(r)[2:] for r in machine_time.state_coverage_daily(rows).orderBy("production_day").collect()]
    assert got == [
        (2, 6300.0, 5400.0, 900.0, 81000.0), (2, 7200.0, 7200.0, 0.0, 79200.0),
        (0, 0.0, 0.0, 0.0, 86400.0), (1, 86400.0, 86400.0, 0.0, 0.0),
    ]


def test_coverage_matches_a_sweep(spark, data_dir):
    root, day = f"{data_dir}/sf0.001", 86_400_000_000
    spans = defaultdict(list)
    for r in reports.ingest_condition_events(spark, root).selectExpr("station_id", "unix_micros(event_time)", "unix_micros(end_time)").collect():
        for d in range(r[1] // day, (r[2] - 1) // day + 1 if r[2] > r[1] else 0):
            spans[r[0], d].append((max(r[1], d * day), min(r[2], (d + 1) * day)))
    got = {(r["station_id"], (r["production_day"] - dt.date(1970, 1, 1)).days): r for r in reports.state_coverage_daily(spark, root).collect()}
    assert set(spans) == {k for k, r in got.items() if r["interval_count"]}
    for key, pieces in spans.items():
        covered, upto = 0, 0
        for s, e in sorted(pieces):
            covered += max(0, e - max(s, upto))
            upto = max(upto, e)
        assert got[key]["interval_count"] == len(pieces)
        assert got[key]["covered_seconds"] == pytest.approx(covered / 1e6, abs=6e-4)
        assert got[key]["recorded_seconds"] == pytest.approx(sum(e - s for s, e in pieces) / 1e6, abs=6e-4)


def test_the_state_that_started_last_takes_the_booking(spark):
    states = closed(spark, [
        (1, 17, "2026-02-01 00:00:00", "2026-02-01 12:00:00"), (1, 10, "2026-02-01 05:00:00", "2026-02-01 06:00:00"),
        (1, 8, "2026-02-01 05:00:00", "2026-02-01 05:30:00"),
    ])
    booked = bookings(spark, [
        (1, " FAIL ", "2026-02-01 05:10:00"), (1, "pass", "2026-02-01 05:30:00"), (1, "scrap", "2026-02-01 06:00:00"),
        (1, None, "2026-02-01 11:59:59"), (1, "fail", "2026-02-01 12:00:00"), (2, "hold", "2026-02-01 05:00:00"),
    ]).withColumnRenamed("id", "booking_id")
    got = {tuple(r) for r in machine_time.defects_by_machine_state(states, booked).collect()}
    assert got == {(1, 8, 1, 1, 100.0), (1, 10, 1, 0, 0.0), (1, 17, 2, 1, 50.0), (1, None, 1, 1, 100.0), (2, None, 1, 0, 0.0)}


def test_a_side_without_rows_has_no_counts(spark):
    day = dt.datetime(2026, 2, 1, 8)
    counted = spark.createDataFrame(
        [(1, day, 10, None), (1, day, None, 2), (3, day, 5, 0), (None, day, 9, 9)],
        "station_id long, event_time timestamp_ntz, total_qty int, scrap_qty int",
    )
    booked = bookings(spark, [(1, "Scrap ", "2026-02-01 05:10:00"), (2, "pass", "2026-02-01 05:30:00")])
    got = {tuple(r)[1:] for r in machine_time.reconcile_output_counts(counted, booked).collect()}
    assert got == {(1, 10, 1, 9, 2, 1, 1), (2, None, 1, None, None, 0, None), (3, 5, None, None, 0, None, None)}


def test_a_state_that_never_ends(spark):
    states = closed(spark, [
        (1, 10, "2026-02-01 00:00:00", "9999-12-31 23:59:59"), (1, 17, "2026-02-01 05:00:00", "2026-02-01 06:00:00"),
    ])
    booked = bookings(spark, [
        (1, "fail", "2026-02-01 05:10:00"), (1, "pass", "2026-02-01 07:00:00"), (1, "pass", "2026-06-01 07:00:00"),
    ]).withColumnRenamed("id", "booking_id")
    got = {tuple(r)[:3] for r in machine_time.defects_by_machine_state(states, booked).collect()}
    assert got == {(1, 17, 1), (1, 10, 2)}
    covered = machine_time.state_coverage_daily(states)
    assert [tuple(r)[2:] for r in covered.where("production_day < '2026-02-03'").orderBy("production_day").collect()] == [
        (2, 90000.0, 86400.0, 3600.0, 0.0), (1, 86400.0, 86400.0, 0.0, 0.0)]
    assert covered.where("gap_seconds > 0").count() == 1  # the last day
