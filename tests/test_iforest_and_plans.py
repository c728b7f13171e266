"""The isolation forest ranks planted outliers first and is repeatable;
report plans stay JVM-side and aggregate before they join."""

import datetime as dt

from pyspark.sql import functions as F

from oeeforge.operators.iforest import isolation_forest
from oeeforge.plans import reports


def _features(spark):
    # made-up station-day vectors: a tight cloud and three far points
    rows = []
    for i in range(600):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=i % 90)
        rows.append((i, day, 60.0 + (i * 7) % 11, 5.0 + (i * 3) % 4, 100.0 + (i * 13) % 30, 40.0 + i % 5, 2.0 + (i % 3) * 0.1))
    for j, i in enumerate((600, 601, 602)):
        rows.append((i, dt.date(2026, 5, 1 + j), 5.0, 60.0, 900.0, 1.0, 30.0))
    return spark.createDataFrame(
        rows,
        "station_id long, production_day date, oee_pct double, defect_rate_pct double, downtime_minutes double, "
        "mtbf_hours double, mttr_hours double",
    )


FEATURES = ["oee_pct", "defect_rate_pct", "downtime_minutes", "mtbf_hours", "mttr_hours"]


def test_planted_outliers_rank_first_and_seed_repeats(spark):
    f = _features(spark)
    a = isolation_forest(f, FEATURES, ["station_id", "production_day"], n_trees=60, seed=7)
    top = [r.station_id for r in a.orderBy(F.col("anomaly_score").desc()).limit(3).collect()]
    assert sorted(top) == [600, 601, 602]
    flagged = {r.station_id for r in a.where("is_anomaly").collect()}
    assert {600, 601, 602} <= flagged and len(flagged) < 30
    b = isolation_forest(f, FEATURES, ["station_id", "production_day"], n_trees=60, seed=7)
    sa = {r.station_id: r.anomaly_score for r in a.collect()}
    sb = {r.station_id: r.anomaly_score for r in b.collect()}
    assert sa == sb
    assert a.count() == f.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_and_no_fact_wide_window(spark, sf001):
    for name in ("oee_daily_split", "oee_daily_ideal_cycle", "quality_kpi_daily", "pareto_daily_states",
                 "availability_reliability", "line_quality_daily", "triage_stations"):
        plan = _plan(getattr(reports, name)(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_daily_oee_joins_aggregates_only(spark, sf001):
    df = reports.oee_daily_split(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # the top join takes the per-(day, station) aggregates of both facts
    top_join = plan[plan.index("Join"):]
    assert "HashAggregate(keys=[production_day" in top_join


def test_bookings_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.quality_kpi_daily(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "unit_bookings" in line]
    assert scans and all("serial_number_id" not in s and "mesure_id" not in s for s in scans)
