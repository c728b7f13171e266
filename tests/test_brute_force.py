"""Reports without reference SQL, checked against brute-force pandas
versions of their definitions over the same inputs."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from oeeforge.operators import anomaly, planning, quality
from oeeforge.plans import reports
from oeeforge.plans.context import Landing


def _values(spark, root):
    t = Landing(spark, root)
    return anomaly.station_kpi_values(t.overview, t.quality_daily, t.downtime_label)


def _pdf(df) -> pd.DataFrame:
    return df.toPandas()


def test_kpi_zscore_matches_pandas(spark, sf001):
    v = _values(spark, sf001)
    got = _pdf(anomaly.kpi_zscore(v)).set_index(["production_day", "station_id", "kpi_name"]).sort_index()
    p = _pdf(v)
    g = p.groupby(["station_id", "kpi_name"])["kpi_value"]
    p["m"], p["s"] = g.transform("mean"), g.transform(lambda x: x.std(ddof=1))
    p["z"] = np.where(p["s"] > 0, (p["kpi_value"] - p["m"]) / p["s"].where(p["s"] > 0), np.nan)
    p = p.set_index(["production_day", "station_id", "kpi_name"]).sort_index()
    assert len(got) == len(p)
    np.testing.assert_allclose(got["zscore"].astype(float), p["z"].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)
    sev = np.where(p["z"].abs() > 3, "critical", np.where(p["z"].abs() > 2, "warning", "normal"))
    assert (got["severity"].to_numpy() == sev).all()


def test_kpi_iqr_matches_pandas(spark, sf001):
    v = _values(spark, sf001)
    got = _pdf(anomaly.kpi_iqr(v)).set_index(["production_day", "station_id", "kpi_name"]).sort_index()
    p = _pdf(v)
    g = p.groupby(["station_id", "kpi_name"])["kpi_value"]
    p["q1"], p["q3"] = g.transform(lambda x: x.quantile(0.25)), g.transform(lambda x: x.quantile(0.75))
    p = p.set_index(["production_day", "station_id", "kpi_name"]).sort_index()
    iqr = p["q3"] - p["q1"]
    np.testing.assert_allclose(got["lower_bound"], p["q1"] - 1.5 * iqr, rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(got["upper_bound"], p["q3"] + 1.5 * iqr, rtol=1e-9, atol=1e-9)
    x = p["kpi_value"]
    crit = (x < p["q1"] - 3 * iqr) | (x > p["q3"] + 3 * iqr)
    warn = (x < p["q1"] - 1.5 * iqr) | (x > p["q3"] + 1.5 * iqr)
    assert (got["severity"].to_numpy() == np.where(crit, "critical", np.where(warn, "warning", "normal"))).all()


def test_kpi_moving_avg_matches_pandas(spark, sf001):
    v = _values(spark, sf001)
    got = _pdf(anomaly.kpi_moving_avg(v)).set_index(["production_day", "station_id", "kpi_name"]).sort_index()
    p = _pdf(v).sort_values("production_day")
    p["ma"] = p.groupby(["station_id", "kpi_name"])["kpi_value"].transform(lambda x: x.rolling(8, min_periods=1).mean())
    p = p.set_index(["production_day", "station_id", "kpi_name"]).sort_index()
    np.testing.assert_allclose(got["ma_value"], p["ma"], rtol=1e-9, atol=1e-9)


def test_kpi_forecast_matches_pandas(spark, sf001):
    oee = Landing(spark, sf001).oee_ideal
    got = _pdf(anomaly.kpi_forecast(oee)).set_index(["station_id", "production_day", "model_name"]).sort_index()
    p = _pdf(oee.where(F.col("oee_pct").isNotNull())).sort_values(["station_id", "production_day"])
    rows = []
    for sid, g in p.groupby("station_id"):
        days = [d.toordinal() for d in g["production_day"]]
        ys = g["oee_pct"].to_numpy(float)
        for i in range(len(ys)):
            d = g["production_day"].iloc[i]
            if i >= 1:
                rows.append((sid, d, "naive", ys[i], ys[i - 1]))
                rows.append((sid, d, "moving_avg_7", ys[i], ys[max(0, i - 7):i].mean()))
            if i >= 2:
                slope, icpt = np.polyfit(np.array(days[:i], float), ys[:i], 1)
                rows.append((sid, d, "linear_trend", ys[i], icpt + slope * days[i]))
    b = pd.DataFrame(rows, columns=["station_id", "production_day", "model_name", "actual", "predicted"])
    b = b.set_index(["station_id", "production_day", "model_name"]).sort_index()
    assert len(got) == len(b)
    np.testing.assert_allclose(got["predicted"], b["predicted"], rtol=1e-6, atol=1e-6)
    err = (b["actual"] - b["predicted"]).abs()
    mae = err.groupby(level=["station_id", "model_name"]).transform("mean")
    np.testing.assert_allclose(got["mae"], mae, rtol=1e-6, atol=1e-6)


def test_cycle_time_quartiles_within_rank_tolerance(spark, sf001):
    b = Landing(spark, sf001).bookings_with("real_cycle_time")
    got = _pdf(quality.cycle_time_outliers_approx(b)).set_index("station_id")
    p = _pdf(b.where(F.col("real_cycle_time") > 0).select("station_id", F.col("real_cycle_time").cast("double").alias("ct")))
    for sid, g in p.groupby("station_id"):
        x = np.sort(g["ct"].to_numpy())
        n = len(x)
        for q, col in ((0.25, "q1"), (0.75, "q3")):
            v = got.loc[sid, col]
            lo, hi = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right")
            exact = q * n
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1
        r = got.loc[sid]
        out = ((x < r["lower_fence"]) | (x > r["upper_fence"])).sum()
        assert got.loc[sid, "measured_bookings"] == n
        assert abs(r["outlier_pct"] - 100.0 * out / n) < 1e-9


def test_planning_matches_pandas(spark, sf001):
    t = Landing(spark, sf001)
    as_of = dt.date(2026, 2, 15)
    ws = _pdf(t.wo_station)
    d = pd.to_datetime(ws["deliverydate"]).dt.date
    ws["on"] = d.map(lambda x: x is not None and not pd.isna(x) and x >= as_of)
    ws["late"] = d.map(lambda x: x is not None and not pd.isna(x) and x < as_of)
    exp = ws.groupby("station_id").agg(total=("assignment_id", "size"), on=("on", "sum"), late=("late", "sum"))
    got = _pdf(planning.planning_respect(t.wo_station, as_of)).set_index("station_id").sort_index()
    assert (got["total_orders"] == exp["total"]).all() and (got["orders_on_time"] == exp["on"]).all()
    assert (got["delayed_orders"] == exp["late"]).all()
    st = _pdf(planning.planning_status(t.wo_station, as_of)).set_index("assignment_id").sort_index()
    ws = ws.set_index("assignment_id").sort_index()
    delay = [((as_of - x).days if (x is not None and not pd.isna(x) and x < as_of) else 0) for x in pd.to_datetime(ws["deliverydate"]).dt.date]
    assert list(st["delay_days"]) == delay
    g = _pdf(planning.planning_respect_global(planning.planning_respect(t.wo_station, as_of))).iloc[0]
    assert g["total_orders"] == len(exp) and g["total_on_time"] == exp["on"].sum()


def test_triage_and_snapshot_agree(spark, sf001):
    tri = _pdf(reports.triage_stations(spark, sf001)).sort_values("triage_rank")
    diag = _pdf(Landing(spark, sf001).diagnosis)
    sev = {"Critical": 1, "High": 2, "Medium": 3}
    diag["s"] = diag["criticality_level"].map(lambda x: sev.get(x, 4))
    diag["nullp"] = diag["top_loss_pct"].isna().map(lambda b: 0 if b else 1)
    exp = diag.sort_values(["s", "nullp", "top_loss_pct", "station_id"], ascending=[True, True, False, True])
    assert list(tri["station_id"]) == list(exp["station_id"])
    snap = _pdf(reports.diagnostic_snapshot(spark, sf001)).iloc[0]
    first = tri.iloc[0]
    assert snap["critical_station"] == first["station_name"] and snap["criticality"] == first["criticality_level"]
    counts = diag["criticality_level"].value_counts()
    assert snap["nb_critical"] == counts.get("Critical", 0) and snap["nb_low"] == counts.get("Low", 0)


def test_reliability_diagnostic_top_loss(spark, sf001):
    got = _pdf(reports.reliability_diagnostic(spark, sf001)).set_index("station_id")
    mixed = _pdf(reports.pareto_daily_mixed(spark, sf001))
    mixed["h"] = (mixed["loss_hours"] * 100).round().astype(int)
    s = mixed.groupby(["station_id", "loss_type"])["h"].sum().reset_index()
    for sid, g in s.groupby("station_id"):
        g = g.sort_values(["h", "loss_type"], ascending=[False, True])
        assert got.loc[sid, "top_loss_type"] == g.iloc[0]["loss_type"]
        assert abs(got.loc[sid, "top_loss_pct"] - round(100 * g.iloc[0]["h"] / g["h"].sum() + 1e-12, 2)) < 0.011
