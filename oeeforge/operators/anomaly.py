"""Anomaly flags and forecasts over daily KPI series.

The plant-wide rules (z-score, interquartile fences, moving average and
the scrap forecast) read a series with one row per day: their statistics
are one-row aggregates joined back by broadcast, and their sliding windows
run over that small series only.  The per-station KPI rules partition by
(station, KPI), so no window ever spans the whole fleet.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oeeforge.functions import exact_ratio


def _hundredths(c: Column) -> Column:
    return F.round(c * 100).cast("bigint")


def anomaly_zscore(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days whose total lies more than ``threshold`` sample standard
    deviations from the mean of all days."""
    s = daily.where(F.col("production_day").isNotNull())
    stats = s.agg(
        F.avg("total_production").alias("avg_production"),
        F.stddev_samp("total_production").alias("std_production"),
    )
    j = s.crossJoin(F.broadcast(stats))
    z = F.when(F.col("std_production") != 0, (F.col("total_production") - F.col("avg_production")) / F.col("std_production"))
    return j.select(
        "production_day",
        "total_production",
        "avg_production",
        "std_production",
        F.round(z, 2).alias("z_score"),
        F.when(F.abs(z) > threshold, "ANOMALY").otherwise("NORMAL").alias("anomaly_flag"),
    )


def anomaly_iqr(daily: DataFrame, k: float = 1.5) -> DataFrame:
    """Days outside the interquartile fences of all days (exact quartiles
    with linear interpolation; strict comparison)."""
    s = daily.where(F.col("production_day").isNotNull() & F.col("total_production").isNotNull())
    stats = s.agg(F.percentile("total_production", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    stats = stats.select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    j = s.crossJoin(F.broadcast(stats)).withColumn("iqr", F.col("q3") - F.col("q1"))
    t = F.col("total_production")
    out = (t < F.col("q1") - k * F.col("iqr")) | (t > F.col("q3") + k * F.col("iqr"))
    return j.select(
        "production_day",
        "total_production",
        "q1",
        "q3",
        "iqr",
        F.when(out, "ANOMALY").otherwise("NORMAL").alias("anomaly_flag"),
    )


def anomaly_moving_avg(daily: DataFrame, preceding: int = 7, threshold: float = 10_000) -> DataFrame:
    """Days whose total deviates from the trailing mean of the current and
    up to ``preceding`` earlier rows by more than ``threshold``."""
    s = daily.where(F.col("production_day").isNotNull())
    w = Window.orderBy("production_day").rowsBetween(-preceding, Window.currentRow)
    ma = F.avg("total_production").over(w)
    j = s.select("production_day", "total_production", ma.alias("moving_avg"))
    dev = F.col("total_production") - F.col("moving_avg")
    return j.select(
        "production_day",
        "total_production",
        "moving_avg",
        F.round(dev, 2).alias("deviation"),
        F.when(F.abs(dev) > threshold, "ANOMALY").otherwise("NORMAL").alias("anomaly_flag"),
    )


def scrap_prediction(daily_scrap: DataFrame, preceding: int = 2, factor: float = 1.2) -> DataFrame:
    """Next-day scrap-rate forecast as the mean of the last ``preceding``+1
    rounded daily rates, with an alert when today's rate exceeds
    ``factor`` times that mean."""
    s = daily_scrap.where(F.col("production_day").isNotNull())
    w = Window.orderBy("production_day").rowsBetween(-preceding, Window.currentRow)
    h = _hundredths(F.col("scrap_rate_pct"))
    j = s.select(
        "*",
        F.sum(h).over(w).alias("_sh"),
        F.count(h).over(w).alias("_n"),
    )
    m_exact = exact_ratio(F.col("_sh"), F.col("_n") * 100)
    dev = exact_ratio(h * F.col("_n") - F.col("_sh"), F.col("_n") * 100)
    # rate > factor * mean  <=>  rate * n > factor * sum, in whole hundredths
    times, parts = Fraction(str(factor)).as_integer_ratio()
    alert = (h * F.col("_n") * parts) > (F.col("_sh") * times)
    return j.select(
        "production_day",
        "total_production",
        "total_scrap",
        "scrap_rate_pct",
        m_exact.alias("predicted_scrap_rate_j1"),
        dev.alias("deviation"),
        F.when(F.coalesce(alert, F.lit(False)), "SCRAP_ALERT").otherwise("NORMAL").alias("alert_flag"),
    )


# ------------------------------------------------------- per-station KPIs

KPI_NAMES = (
    "oee_pct",
    "availability_pct",
    "performance_pct",
    "quality_pct",
    "defect_rate_pct",
    "downtime_minutes",
)


def station_kpi_values(overview: DataFrame, quality: DataFrame, downtime: DataFrame) -> DataFrame:
    """Long table (day, station, kpi_name, kpi_value) of daily KPIs: the
    dashboard's four percentages, the defect rate and the day's downtime
    minutes (0 when none); NULL values are left out."""
    dq = quality.select("production_day", "station_id", "defect_rate_pct")
    dd = downtime.groupBy("production_day", "station_id").agg(
        F.sum(_hundredths(F.col("downtime_minutes"))).alias("_dm")
    )
    j = overview.select(
        "production_day", "station_id", "oee_pct", "availability_pct", "performance_pct", "quality_pct"
    ).join(dq, ["production_day", "station_id"], "left").join(dd, ["production_day", "station_id"], "left")
    j = j.withColumn("downtime_minutes", F.coalesce(F.col("_dm"), F.lit(0)).cast("double") / 100.0)
    long = j.unpivot(
        ["production_day", "station_id"], list(KPI_NAMES), "kpi_name", "kpi_value"
    )
    return long.where(F.col("kpi_value").isNotNull())


def _severity(abs_value: Column, warn: float, crit: float) -> Column:
    return F.when(abs_value > crit, "critical").when(abs_value > warn, "warning").otherwise("normal")


def kpi_zscore(values: DataFrame, warn: float = 2.0, crit: float = 3.0) -> DataFrame:
    """z-score of each day's value against its station and KPI history."""
    key = ["station_id", "kpi_name"]
    stats = values.groupBy(*key).agg(
        F.avg("kpi_value").alias("_m"), F.stddev_samp("kpi_value").alias("_s")
    )
    j = values.join(stats, key, "inner")
    z = F.when(F.col("_s") != 0, (F.col("kpi_value") - F.col("_m")) / F.col("_s"))
    return j.select(
        "production_day",
        "station_id",
        "kpi_name",
        "kpi_value",
        z.alias("zscore"),
        _severity(F.abs(z), warn, crit).alias("severity"),
    )


def kpi_iqr(values: DataFrame, k_warn: float = 1.5, k_crit: float = 3.0) -> DataFrame:
    """Interquartile fences per station and KPI (exact interpolated
    quartiles); warning outside ``k_warn``·IQR, critical outside
    ``k_crit``·IQR."""
    key = ["station_id", "kpi_name"]
    q = values.groupBy(*key).agg(
        F.percentile("kpi_value", F.array(F.lit(0.25), F.lit(0.75))).alias("_q")
    )
    q = q.select(*key, F.col("_q")[0].alias("_q1"), F.col("_q")[1].alias("_q3"))
    j = values.join(q, key, "inner")
    iqr = F.col("_q3") - F.col("_q1")
    v = F.col("kpi_value")
    crit = (v < F.col("_q1") - k_crit * iqr) | (v > F.col("_q3") + k_crit * iqr)
    lo = F.col("_q1") - k_warn * iqr
    hi = F.col("_q3") + k_warn * iqr
    warn = (v < lo) | (v > hi)
    return j.select(
        "production_day",
        "station_id",
        "kpi_name",
        "kpi_value",
        lo.alias("lower_bound"),
        hi.alias("upper_bound"),
        F.when(crit, "critical").when(warn, "warning").otherwise("normal").alias("severity"),
    )


def kpi_moving_avg(values: DataFrame, preceding: int = 7, warn: float = 10.0, crit: float = 20.0) -> DataFrame:
    """Deviation in percent of each value from the trailing mean of its
    station and KPI (current and up to ``preceding`` earlier rows)."""
    w = (
        Window.partitionBy("station_id", "kpi_name")
        .orderBy("production_day")
        .rowsBetween(-preceding, Window.currentRow)
    )
    j = values.select("*", F.avg("kpi_value").over(w).alias("ma_value"))
    dev = F.when(F.col("ma_value") != 0, 100.0 * (F.col("kpi_value") - F.col("ma_value")) / F.col("ma_value"))
    return j.select(
        "production_day",
        "station_id",
        "kpi_name",
        "kpi_value",
        "ma_value",
        dev.alias("deviation_pct"),
        _severity(F.coalesce(F.abs(dev), F.lit(0.0)), warn, crit).alias("severity"),
    )


def kpi_forecast(oee: DataFrame, window_rows: int = 7) -> DataFrame:
    """One-step-ahead backtest of daily OEE per station.

    Models, each using only earlier rows of the station: ``naive`` (the
    previous value), ``moving_avg_7`` (mean of up to 7 previous values) and
    ``linear_trend`` (least-squares line through all previous rows,
    evaluated at the current day; needs two).  Errors per station and
    model: MAE and MAPE (rows with actual 0 left out of MAPE).
    """
    s = oee.where(F.col("oee_pct").isNotNull()).select(
        "production_day", "station_id", F.col("oee_pct").alias("actual")
    )
    w = Window.partitionBy("station_id").orderBy("production_day")
    prev_all = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_k = w.rowsBetween(-window_rows, -1)
    x = F.unix_date("production_day").cast("double")
    s = s.withColumn("_x0", F.min(F.unix_date("production_day")).over(Window.partitionBy("station_id")))
    xr = x - F.col("_x0")
    s = s.withColumn("_x", xr)
    n = F.count("actual").over(prev_all)
    sx = F.sum("_x").over(prev_all)
    sy = F.sum("actual").over(prev_all)
    sxx = F.sum(F.col("_x") * F.col("_x")).over(prev_all)
    sxy = F.sum(F.col("_x") * F.col("actual")).over(prev_all)
    s = s.select(
        "*",
        F.lag("actual").over(w).alias("naive"),
        F.avg("actual").over(prev_k).alias("moving_avg_7"),
        n.alias("_n"),
        sx.alias("_sx"),
        sy.alias("_sy"),
        sxx.alias("_sxx"),
        sxy.alias("_sxy"),
    )
    den = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / den
    icpt = (F.col("_sy") - slope * F.col("_sx")) / F.col("_n")
    trend = F.when((F.col("_n") >= 2) & (den != 0), icpt + slope * F.col("_x"))
    s = s.withColumn("linear_trend", trend)
    long = s.unpivot(
        ["production_day", "station_id", "actual"], ["naive", "moving_avg_7", "linear_trend"], "model_name", "predicted"
    ).where(F.col("predicted").isNotNull())
    err = F.abs(F.col("actual") - F.col("predicted"))
    stats = long.groupBy("station_id", "model_name").agg(
        F.avg(err).alias("mae"),
        F.avg(F.when(F.col("actual") != 0, 100.0 * err / F.abs(F.col("actual")))).alias("mape"),
    )
    return long.join(stats, ["station_id", "model_name"], "inner").select(
        "production_day", "station_id", "model_name", "actual", "predicted", "mae", "mape"
    )
