"""Reports that SQL users call with parameters, and quartiles of stored
cycle-time summaries."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from compare import diff_rows, rows_of_spark
from oeeforge.operators import quality
from oeeforge.plans import jobs, reports, sql_functions


@pytest.fixture(scope="module")
def root(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    sql_functions.publish_functions(spark, folder)
    return folder


DAY = dt.date(2026, 3, 1)


@pytest.mark.parametrize(
    "call, report, arguments",
    [
        ("planning_respect(DATE'2026-03-01')", reports.planning_respect, {"as_of": DAY}),
        ("planning_respect_global(as_of => DATE'2026-03-01')", reports.planning_respect_global, {"as_of": DAY}),
        ("planning_status(DATE'2026-02-01')", reports.planning_status, {"as_of": dt.date(2026, 2, 1)}),
        ("day_duration_audit(2, DATE'2026-01-19')", reports.day_duration_audit, {"station_id": 2, "day": dt.date(2026, 1, 19)}),
        ("day_duration_audit(-1, DATE'2026-01-19')", reports.day_duration_audit, {"station_id": -1, "day": dt.date(2026, 1, 19)}),
        ("kpi_preview()", reports.kpi_preview, {}),
        ("kpi_preview(7, station_id => 1)", reports.kpi_preview, {"n": 7, "station_id": 1}),
    ],
)
def test_sql_calls_equal_the_reports(spark, root, call, report, arguments):
    got, want = spark.sql(f"SELECT * FROM {call}"), report(spark, root, **arguments)
    assert got.dtypes == want.dtypes
    problems = diff_rows(rows_of_spark(got), rows_of_spark(want))
    assert not problems, "\n".join(problems)


def test_each_published_report_is_counted(spark, root):
    rows = {r.report_name: r.row_count for r in sql_functions.publish_sql_reports(spark, root).collect()}
    assert set(rows) == set(sql_functions.FUNCTIONS)
    assert rows["planning_respect_global"] == rows["day_duration_audit"] == 1 and rows["kpi_preview"] == 20


def _close(value: float, ordered: list[float], p: float) -> bool:
    low, high, n = bisect_left(ordered, value), bisect_right(ordered, value), len(ordered)
    return low - n / 100 - 1 <= p * n <= high + n / 100 + 1


@pytest.mark.parametrize("first, last", [(None, None), (dt.date(2026, 1, 20), dt.date(2026, 3, 3))])
def test_quartiles_of_any_period(spark, data_dir, tmp_path, first, last):
    folder = f"{data_dir}/sf0.01"
    cycles = defaultdict(list)
    for r in reports.ingest_unit_bookings(spark, folder).where("real_cycle_time > 0").selectExpr(
        "station_id", "cast(unix_micros(date_of_booking) div 86400000000 as int) as day", "cast(real_cycle_time as double) as c"
    ).collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(r.day)
        if (first is None or day >= first) and (last is None or day <= last):
            cycles[day.replace(day=1), r.station_id].append(r.c)
    got = jobs.cycle_time_by_period(spark, folder, str(tmp_path / "c"), first, last).collect()
    assert {(r.month_start, r.station_id) for r in got} == set(cycles)
    for r in got:
        ordered = sorted(cycles[r.month_start, r.station_id])
        assert (r.measured_bookings, r.min_cycle_time, r.max_cycle_time) == (len(ordered), ordered[0], ordered[-1])
        assert r.min_cycle_time <= r.q1 <= r.median <= r.q3 <= r.max_cycle_time
        assert all(_close(v, ordered, p) for v, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)))


def test_a_period_reads_only_its_days_and_no_bookings(spark, data_dir, tmp_path):
    out = str(tmp_path / "c")
    jobs.cycle_time_by_period(spark, f"{data_dir}/sf0.001", out)
    some = jobs.stored_cycle_times(spark, out, dt.date(2026, 2, 1), dt.date(2026, 2, 3))
    plan = quality.cycle_time_quartiles(some)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(booking_day" in plan and "unit_bookings" not in plan
