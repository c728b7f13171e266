"""Quality and production KPIs from bookings and quantity reports.

Quantity reports give ``good = total − scrap − rework``; bookings give
``defect = fail + scrap``.  How a booking state is matched differs by KPI
(exact, ``lower()``, or ``lower(trim())``), and each operator keeps its
own rule.  All per-day KPIs come out of one booking aggregate
(:func:`oeeforge.operators.oee.daily_booking_counts`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeeforge.functions import exact_ratio, int_text, station_name, utc_day
from oeeforge.operators.ingest import station_names
from oeeforge.operators.oee import daily_booking_counts, quantity_sums


def _pct(n, d, scale=2):
    return exact_ratio(n, d, scale=scale, times=100)


# ------------------------------------------------------ quantity reports


def quality_by_station(qty: DataFrame) -> DataFrame:
    """Lifetime totals, good quantity and rates per station (NULL station
    pooled).  Good quantity sums per-row differences of complete rows."""
    q = quantity_sums(qty, ["station_id"])
    t = F.col("total")
    return q.select(
        "station_id",
        t.alias("total_production"),
        F.col("scrap"),
        F.col("rework"),
        F.col("row_good").alias("good_qty"),
        _pct(F.col("row_good"), t).alias("quality_rate_pct"),
        _pct(F.col("scrap"), t).alias("scrap_rate_pct"),
        _pct(F.col("rework"), t).alias("rework_rate_pct"),
    )


def line_members(line_stations: DataFrame) -> DataFrame:
    """Distinct (line_id, station_id) memberships with one name per line
    (the smallest, should copies of a membership spell it differently)."""
    names = line_stations.groupBy("line_id").agg(F.min("line_name").alias("line_name"))
    pairs = line_stations.select("line_id", "station_id").distinct()
    return pairs.join(names, "line_id").select("line_id", "line_name", "station_id")


def quality_by_line(qty: DataFrame, line_stations: DataFrame) -> DataFrame:
    """Lifetime quality per production line.  Reports are summed per
    station first; the small per-station sums are then spread over the
    station's lines and summed again (sums are additive)."""
    per_station = quantity_sums(qty.where(F.col("station_id").isNotNull()), ["station_id"])
    j = per_station.join(line_members(line_stations), "station_id", "inner")
    a = j.groupBy("line_id", "line_name").agg(
        F.sum("total").cast("bigint").alias("total_production"),
        F.sum("scrap").cast("bigint").alias("scrap"),
        F.sum("rework").cast("bigint").alias("rework"),
    )
    good = F.col("total_production") - F.col("scrap") - F.col("rework")
    return a.select(
        "line_id",
        "line_name",
        "total_production",
        "scrap",
        "rework",
        good.alias("good_qty"),
        _pct(good, F.col("total_production")).alias("quality_rate_pct"),
        _pct(F.col("scrap"), F.col("total_production")).alias("scrap_rate_pct"),
    )


def _production_by(qty: DataFrame, key, name: str) -> DataFrame:
    q = quantity_sums(qty.withColumn(name, key), [name])
    t = F.col("total")
    return q.select(
        name,
        t.alias("total_production"),
        F.col("scrap").alias("total_scrap"),
        F.col("rework").alias("total_rework"),
        F.col("row_good").alias("good_qty"),
        _pct(F.col("row_good"), t).alias("quality_rate_pct"),
        _pct(F.col("scrap"), t).alias("scrap_rate_pct"),
    )


def production_by_day(qty: DataFrame) -> DataFrame:
    """Plant-wide production per calendar day of the report time."""
    return _production_by(qty, F.to_date("event_time"), "production_day")


def week_start(ts: Column) -> Column:
    """Monday 00:00 of the ISO week of a timestamp without zone."""
    d = F.to_date(ts)
    monday = F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
    return monday.cast("timestamp_ntz")


def production_by_week(qty: DataFrame) -> DataFrame:
    """Plant-wide production per week starting Monday."""
    return _production_by(qty, week_start(F.col("event_time")), "week_start")


def production_by_month(qty: DataFrame) -> DataFrame:
    """Plant-wide production per calendar month."""
    m = F.trunc(F.to_date("event_time"), "month").cast("timestamp_ntz")
    return _production_by(qty, m, "month_start")


def daily_production_rate(qty: DataFrame) -> DataFrame:
    """Daily output and average units per hour over 24 hours."""
    a = qty.groupBy(F.to_date("event_time").alias("production_day")).agg(
        F.sum("total_qty").cast("bigint").alias("total_production")
    )
    return a.select(
        "production_day", "total_production", exact_ratio(F.col("total_production"), F.lit(24)).alias("units_per_hour")
    )


def daily_scrap_rate(qty: DataFrame) -> DataFrame:
    """Daily totals, scrap and scrap rate; the input of scrap prediction."""
    a = qty.groupBy(F.to_date("event_time").alias("production_day")).agg(
        F.sum("total_qty").cast("bigint").alias("total_production"),
        F.sum("scrap_qty").cast("bigint").alias("total_scrap"),
    )
    return a.select(
        "production_day",
        "total_production",
        "total_scrap",
        _pct(F.col("total_scrap"), F.col("total_production")).alias("scrap_rate_pct"),
    )


# -------------------------------------------------------------- bookings


def cycle_time_stats(bookings: DataFrame) -> DataFrame:
    """Per station: bookings, measured bookings (cycle time > 0) and the
    mean, minimum and maximum of those cycle times."""
    ct = F.col("real_cycle_time")
    pos = F.when(ct > 0, ct)
    a = bookings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count(pos).alias("measured_bookings"),
        F.sum((pos * 100).cast("bigint")).alias("_sum_h"),
        F.min(pos).alias("_min"),
        F.max(pos).alias("_max"),
    )
    return a.select(
        "station_id",
        "total_bookings",
        "measured_bookings",
        exact_ratio(F.col("_sum_h"), F.col("measured_bookings") * 100).alias("avg_real_cycle_time"),
        F.col("_min").cast("double").alias("min_real_cycle_time"),
        F.col("_max").cast("double").alias("max_real_cycle_time"),
    )


def station_summary(bookings: DataFrame) -> DataFrame:
    """Per-station outcome counts on trimmed, lower-cased states, unknown
    states, defect rate, yield and cycle-time coverage."""
    s = F.lower(F.trim("state"))
    ct = F.col("real_cycle_time")
    pos = F.when(ct > 0, ct)
    a = bookings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_if(s == "pass").alias("good_count"),
        F.count_if(s == "fail").alias("fail_count"),
        F.count_if(s == "scrap").alias("scrap_count"),
        F.count_if(s.isNotNull() & ~s.isin("pass", "fail", "scrap")).alias("unknown_state_count"),
        F.count(pos).alias("measured_bookings"),
        F.sum((pos * 100).cast("bigint")).alias("_sum_h"),
    )
    t = F.col("total_bookings")
    defect = F.col("fail_count") + F.col("scrap_count")
    return a.select(
        "station_id",
        "total_bookings",
        "good_count",
        "fail_count",
        "scrap_count",
        defect.alias("defect_count"),
        "unknown_state_count",
        _pct(defect, t).alias("defect_rate_pct"),
        _pct(F.col("good_count"), t).alias("yield_pct"),
        "measured_bookings",
        exact_ratio(F.col("_sum_h"), F.col("measured_bookings") * 100).alias("avg_real_cycle_time"),
        _pct(F.col("measured_bookings"), t).alias("cycle_data_coverage_pct"),
    )


def defect_rate_by_station(bookings: DataFrame) -> DataFrame:
    """Lifetime defect rate per station; states lower-cased, not trimmed."""
    s = F.lower("state")
    a = bookings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_if(s == "pass").alias("good_count"),
        F.count_if(s == "fail").alias("fail_count"),
        F.count_if(s == "scrap").alias("scrap_count"),
    )
    defect = F.col("fail_count") + F.col("scrap_count")
    return a.select(
        "station_id",
        "total_bookings",
        "good_count",
        "fail_count",
        "scrap_count",
        defect.alias("defect_count"),
        _pct(defect, F.col("total_bookings")).alias("defect_rate_pct"),
    )


def line_quality_daily(bookings: DataFrame, line_stations: DataFrame) -> DataFrame:
    """Daily quality per line.  Bookings are counted per day and station
    first, then the counts are spread over the station's lines and summed;
    unknown and NULL states count as good."""
    c = daily_booking_counts(bookings)
    j = c.join(line_members(line_stations), "station_id", "inner")
    a = j.groupBy("production_day", "line_id", "line_name").agg(
        F.sum("total_bookings").cast("bigint").alias("total_qty"),
        F.sum("scrap_lower").cast("bigint").alias("scrap_qty"),
        F.sum("fail_lower").cast("bigint").alias("rework_qty"),
    )
    good = F.col("total_qty") - F.col("scrap_qty") - F.col("rework_qty")
    return a.select(
        "production_day",
        "line_id",
        "line_name",
        "total_qty",
        "scrap_qty",
        "rework_qty",
        good.alias("good_qty"),
        _pct(good, F.col("total_qty")).alias("quality_rate_pct"),
        _pct(F.col("scrap_qty"), F.col("total_qty")).alias("scrap_rate_pct"),
    ).where(F.col("production_day").isNotNull())


def scrap_by_day(bookings: DataFrame) -> DataFrame:
    """Daily scrap rate per station, ``lower(state) = 'scrap'``."""
    c = daily_booking_counts(bookings)
    return c.select(
        "production_day",
        "station_id",
        "total_bookings",
        F.col("scrap_lower").alias("scrap_count"),
        _pct(F.col("scrap_lower"), F.col("total_bookings")).alias("scrap_rate_pct"),
    )


def yield_by_day(bookings: DataFrame, min_volume: int = 10) -> DataFrame:
    """Daily first-pass yield per station with a low-volume flag."""
    c = daily_booking_counts(bookings)
    t = F.col("total_bookings")
    return c.select(
        "production_day",
        "station_id",
        "total_bookings",
        F.col("pass_trim").alias("good_count"),
        F.col("fail_trim").alias("fail_count"),
        F.col("scrap_trim").alias("scrap_count"),
        _pct(F.col("pass_trim"), t).alias("yield_pct"),
        F.when(t < min_volume, "LOW_VOLUME").otherwise("NORMAL").alias("volume_flag"),
    )


def _daily_exact(counts: DataFrame, stations: DataFrame) -> DataFrame:
    return counts.join(station_names(stations), "station_id", "left").withColumn(
        "station_name", station_name("_n", "station_id")
    )


def quality_kpi_from_counts(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Quality KPI rows from :func:`daily_booking_counts` output."""
    c = _daily_exact(counts, stations)
    t = F.col("total_bookings")
    return c.select(
        "production_day",
        "station_id",
        "total_bookings",
        F.col("pass_exact").alias("good_count"),
        F.col("fail_exact").alias("fail_count"),
        F.col("scrap_exact").alias("scrap_count"),
        _pct(F.col("pass_exact"), t).alias("quality_pct"),
        _pct(F.col("fail_exact") + F.col("scrap_exact"), t).alias("defect_rate_pct"),
        "station_name",
    )


def defect_rate_kpi_from_counts(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Defect-rate KPI rows from :func:`daily_booking_counts` output."""
    c = _daily_exact(counts, stations)
    defect = F.col("fail_exact") + F.col("scrap_exact")
    return c.select(
        "production_day",
        "station_id",
        "total_bookings",
        F.col("pass_exact").alias("good_count"),
        F.col("fail_exact").alias("fail_count"),
        F.col("scrap_exact").alias("scrap_count"),
        defect.alias("defect_count"),
        _pct(defect, F.col("total_bookings")).alias("defect_rate_pct"),
        "station_name",
    )


def scrap_kpi_from_counts(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Scrap KPI rows from :func:`daily_booking_counts` output."""
    c = _daily_exact(counts, stations)
    return c.select(
        "production_day",
        "station_id",
        "total_bookings",
        F.col("scrap_exact").alias("scrap_count"),
        _pct(F.col("scrap_exact"), F.col("total_bookings")).alias("scrap_rate_pct"),
        "station_name",
    )


def quality_kpi_daily(bookings: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily quality KPI table rows; states must match exactly."""
    return quality_kpi_from_counts(daily_booking_counts(bookings), stations)


def defect_rate_kpi_daily(bookings: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily defect-rate KPI table rows; states must match exactly."""
    return defect_rate_kpi_from_counts(daily_booking_counts(bookings), stations)


def scrap_kpi_daily(bookings: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily scrap KPI table rows; ``state = 'scrap'`` exactly."""
    return scrap_kpi_from_counts(daily_booking_counts(bookings), stations)


def failure_usage(bookings: DataFrame, failure_types: DataFrame) -> DataFrame:
    """Bookings per integer failure id, with the type's code and
    description when the id is known."""
    fid = int_text("failed_id")
    a = bookings.select(fid.alias("failed_id")).where(F.col("failed_id").isNotNull())
    a = a.groupBy("failed_id").agg(F.count(F.lit(1)).alias("booking_count"))
    ft = (
        failure_types.select(
            F.col("failure_type_id").alias("failed_id"), "failure_type_code", "failure_type_desc"
        ).dropDuplicates(["failed_id"])
    )
    return a.join(ft, "failed_id", "left")


def cycle_time_outliers_approx(bookings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-station cycle-time quartiles, Tukey fences and the share of
    measured bookings outside them, at fleet scale.

    Quartiles use ``percentile_approx`` (a mergeable sketch, one partial
    aggregate per task) with rank error at most ``1/accuracy`` of the
    station's count; the outlier count is a second aggregate over the
    bookings joined to the one-row-per-station fences.
    """
    ct = F.col("real_cycle_time").cast("double")
    m = bookings.where(F.col("real_cycle_time") > 0).select("station_id", ct.alias("ct"))
    q = m.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("measured_bookings"),
        F.percentile_approx("ct", [0.25, 0.75], accuracy).alias("_q"),
    )
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fences = q.select(
        "station_id",
        "measured_bookings",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("q3"),
        (F.col("_q")[0] - 1.5 * iqr).alias("lower_fence"),
        (F.col("_q")[1] + 1.5 * iqr).alias("upper_fence"),
    )
    out = m.join(fences.select("station_id", "lower_fence", "upper_fence"), "station_id", "inner")
    cnt = out.groupBy("station_id").agg(
        F.count_if((F.col("ct") < F.col("lower_fence")) | (F.col("ct") > F.col("upper_fence"))).alias("_out")
    )
    return fences.join(cnt, "station_id", "inner").select(
        "station_id",
        "measured_bookings",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        (F.col("_out") * 100.0 / F.col("measured_bookings")).alias("outlier_pct"),
    )


def booking_day(bookings: DataFrame) -> DataFrame:
    """Bookings with their UTC booking day."""
    return bookings.withColumn("production_day", utc_day("date_of_booking"))


def measurement_limit_violations(measurements: DataFrame) -> DataFrame:
    """Per UTC day of measurement and station: measurements, those with
    both limits and a value, those outside their limits (strictly), and
    the out-of-limit share of the checkable ones (NULL when none).  NULL
    stations and times form their own groups."""
    v, lo, hi = F.col("measure_value"), F.col("lower_limit"), F.col("upper_limit")
    checkable = v.isNotNull() & lo.isNotNull() & hi.isNotNull()
    a = measurements.groupBy(utc_day("book_date").alias("production_day"), "station_id").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.count_if(checkable).alias("checked"),
        F.count_if(checkable & ((v < lo) | (v > hi))).alias("out_of_limits"),
    )
    return a.select(
        "production_day",
        "station_id",
        "measurements",
        "checked",
        "out_of_limits",
        _pct(F.col("out_of_limits"), F.col("checked")).alias("out_of_limits_pct"),
    )


def cycle_time_summaries(bookings: DataFrame, accuracy: int = 800) -> DataFrame:
    """Cycle times per UTC booking day and station: their number, minimum,
    maximum and a quantile sketch.

    Sketches of several days merge into that of the whole period, so a
    summary of any range needs no bookings.  A sketch holds a few kilobytes
    whatever the number of bookings; with ``accuracy`` 800 its quantiles are
    off by less than half a percent of the ranks.  A busy station's bookings
    are sketched where they lie and only the sketches are shuffled."""
    cycle = F.col("real_cycle_time").cast("double")
    return (
        bookings.where("real_cycle_time > 0")
        .groupBy(utc_day("date_of_booking").alias("booking_day"), "station_id")
        .agg(
            F.count(F.lit(1)).alias("measured_bookings"),
            F.min(cycle).alias("min_cycle_time"),
            F.max(cycle).alias("max_cycle_time"),
            F.kll_sketch_agg_double(cycle, accuracy).alias("cycle_times"),
        )
    )


def cycle_time_quartiles(summaries: DataFrame, *keys) -> DataFrame:
    """Quartiles of the cycle times per ``keys`` (columns of
    :func:`cycle_time_summaries`, or expressions of them), which may span any
    days and stations."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("measured_bookings").alias("measured_bookings"),
        F.min("min_cycle_time").alias("min_cycle_time"),
        F.max("max_cycle_time").alias("max_cycle_time"),
        F.kll_merge_agg_double("cycle_times").alias("_all"),
    )
    names = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return merged.select(
        *[c for c in merged.columns if c not in ("max_cycle_time", "_all")],
        *[F.kll_sketch_get_quantile_double("_all", F.lit(p)).alias(name) for name, p in names.items()],
        "max_cycle_time",
    )
