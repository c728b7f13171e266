"""Availability, reliability and OEE.

Durations are summed as exact integer microseconds and every ratio is
rounded once, exactly, at the end (:func:`exact_ratio`); where a KPI
definition feeds rounded values into later arithmetic, the rounded value
is used, in hundredths.  Each daily KPI aggregates its facts first and
joins only the aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeeforge.functions import day_start, exact_ratio, station_name, utc_day
from oeeforge.functions.columns import MICROS_PER_HOUR, MICROS_PER_MINUTE
from oeeforge.operators.ingest import station_names
from oeeforge.operators.states import interval_micros, lifetime_states
from oeeforge.operators.taxonomy import (
    BREAKDOWN_CONDITION,
    DAILY_BREAKDOWN,
    DAILY_MICRO,
    DAILY_PLANNED,
    DAILY_RUN,
    DOWNTIME_OTHER,
    DOWNTIME_TYPES,
    LIFETIME_CLASSES,
    NON_OPERATING,
    NOT_DOWNTIME_LABELS,
    PLANNED_LABELS,
    PRODUCTIVE_LABELS,
    RUN_CONDITION,
    classify,
)

H = MICROS_PER_HOUR
DEC = "decimal(38,0)"


def _hours(micros: Column) -> Column:
    return exact_ratio(micros, F.lit(H))


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def _hundredths(c: Column) -> Column:
    """A value rounded to 2 places, as an integer count of hundredths."""
    return F.round(c * 100).cast("bigint")


# --------------------------------------------------------------- lifetime


def _lifetime_sums(events: DataFrame, classes: dict) -> DataFrame:
    s = lifetime_states(events, classes).where(F.col("micros") > 0)
    cls = F.col("condition_class")
    m = F.col("micros")
    agg = s.groupBy("station_id").agg(
        F.sum(m).alias("total"),
        F.coalesce(_sum_if(cls == "RUN", m), F.lit(0)).alias("run"),
        F.coalesce(_sum_if(cls == "BREAKDOWN", m), F.lit(0)).alias("breakdown"),
        F.coalesce(_sum_if(cls == "SETUP", m), F.lit(0)).alias("setup"),
        F.coalesce(_sum_if(cls == "MICRO_STOP", m), F.lit(0)).alias("micro"),
        F.coalesce(_sum_if(cls == "WAITING", m), F.lit(0)).alias("waiting"),
        F.coalesce(_sum_if(cls == "PLANNED_STOP", m), F.lit(0)).alias("planned"),
        F.count_if(cls == "BREAKDOWN").alias("failure_count"),
    )
    return agg.withColumn("planned_production", F.col("total") - F.col("planned"))


def availability_reliability(events: DataFrame, classes: dict = LIFETIME_CLASSES) -> DataFrame:
    """Lifetime time by class, failures, MTBF, MTTR and the two availabilities.

    Only positive durations count.  MTBF and MTTR divide run and breakdown
    hours by the number of breakdown intervals (NULL without one); OEE
    availability is run over planned production; reliability availability
    is MTBF over MTBF + MTTR; the gap is their difference before rounding.
    """
    a = _lifetime_sums(events, classes)
    run, bd, pp, n = F.col("run"), F.col("breakdown"), F.col("planned_production"), F.col("failure_count")
    nz = F.when(n > 0, n)
    return a.select(
        "station_id",
        "failure_count",
        _hours(pp).alias("planned_production_hours"),
        _hours(run).alias("run_hours"),
        _hours(bd).alias("breakdown_hours"),
        _hours(F.col("setup")).alias("setup_hours"),
        _hours(F.col("micro")).alias("micro_stop_hours"),
        _hours(F.col("waiting")).alias("waiting_hours"),
        exact_ratio(run, pp, times=100).alias("availability_oee_pct"),
        exact_ratio(run, nz * H).alias("mtbf_hours"),
        exact_ratio(bd, nz * H).alias("mttr_hours"),
        exact_ratio(F.when(n > 0, run), run + bd, times=100).alias("availability_reliability_pct"),
        exact_ratio(nz * H, run, scale=4).alias("failure_rate_per_hour"),
        exact_ratio(
            F.when(n > 0, run.cast(DEC) * (run + bd - pp).cast(DEC)),
            pp.cast(DEC) * (run + bd).cast(DEC),
            times=100,
        ).alias("availability_gap_pct"),
    )


def machine_efficiency(reliability: DataFrame) -> DataFrame:
    """Hours by class from :func:`availability_reliability` and the run
    share of planned production computed from those rounded hours."""
    r = reliability
    return r.select(
        "station_id",
        "planned_production_hours",
        "run_hours",
        "breakdown_hours",
        "setup_hours",
        "micro_stop_hours",
        "waiting_hours",
        exact_ratio(
            _hundredths(F.col("run_hours")), _hundredths(F.col("planned_production_hours")), times=100
        ).alias("efficiency_pct"),
    )


def state_distribution(events: DataFrame, classes: dict = LIFETIME_CLASSES) -> DataFrame:
    """Lifetime hours per station and class; unclassified ids pooled."""
    s = lifetime_states(events, classes).where(F.col("micros") > 0)
    s = s.withColumn("condition_class", F.coalesce("condition_class", F.lit("UNCLASSIFIED")))
    return s.groupBy("station_id", "condition_class").agg(_hours(F.sum("micros")).alias("hours"))


def performance_rate(events: DataFrame) -> DataFrame:
    """Lifetime running hours against running plus micro-stop hours.

    Durations of any sign count; a station without micro stops has a NULL
    rate."""
    s = lifetime_states(events)
    c = F.col("condition_id")
    a = s.groupBy("station_id").agg(
        _sum_if(c == RUN_CONDITION, F.col("micros")).alias("run"),
        _sum_if(c.isin(10, 12), F.col("micros")).alias("micro"),
    )
    return a.select(
        "station_id",
        _hours(F.col("run")).alias("run_hours"),
        _hours(F.col("micro")).alias("micro_stop_hours"),
        exact_ratio(F.col("run"), F.col("run") + F.col("micro"), times=100).alias(
            "performance_rate_pct"
        ),
    )


def quantity_sums(qty: DataFrame, keys: list) -> DataFrame:
    """Sums of total, scrap and rework per key (NULLs skipped) and the sum
    of per-row good quantity over rows with all three present."""
    t, s, r = F.col("total_qty"), F.col("scrap_qty"), F.col("rework_qty")
    return qty.groupBy(*keys).agg(
        F.sum(t).cast("bigint").alias("total"),
        F.sum(s).cast("bigint").alias("scrap"),
        F.sum(r).cast("bigint").alias("rework"),
        F.sum((t - s - r).cast("bigint")).cast("bigint").alias("row_good"),
    )


def oee_lifetime(events: DataFrame, qty: DataFrame, classes: dict = LIFETIME_CLASSES) -> DataFrame:
    """Lifetime OEE per station: availability × performance × quality.

    The OEE multiplies the three rounded percentages.  Only stations with
    both state and quantity data appear."""
    a = _lifetime_sums(events, classes)
    run, micro, pp = F.col("run"), F.col("micro"), F.col("planned_production")
    st = a.select(
        "station_id",
        _hours(pp).alias("planned_production_hours"),
        _hours(run).alias("run_hours"),
        _hours(F.col("breakdown")).alias("breakdown_hours"),
        _hours(micro).alias("micro_stop_hours"),
        exact_ratio(run, pp, times=100).alias("availability_oee_pct"),
        exact_ratio(run, run + micro, times=100).alias("performance_rate_pct"),
    )
    q = quantity_sums(qty.where(F.col("station_id").isNotNull()), ["station_id"])
    good = F.col("total") - F.col("scrap") - F.col("rework")
    q = q.select(
        "station_id",
        F.col("total").alias("total_production"),
        F.col("scrap").alias("scrap_qty"),
        F.col("rework").alias("rework_qty"),
        good.alias("good_qty"),
        exact_ratio(good, F.col("total"), times=100).alias("quality_rate_pct"),
    )
    j = st.join(q, "station_id", "inner")
    prod = (
        _hundredths(F.col("availability_oee_pct")).cast("decimal(38,0)")
        * _hundredths(F.col("performance_rate_pct")).cast("decimal(38,0)")
        * _hundredths(F.col("quality_rate_pct")).cast("decimal(38,0)")
    )
    return j.select(
        "station_id",
        "planned_production_hours",
        "run_hours",
        "breakdown_hours",
        "micro_stop_hours",
        "availability_oee_pct",
        "performance_rate_pct",
        "total_production",
        "scrap_qty",
        "rework_qty",
        "good_qty",
        "quality_rate_pct",
        exact_ratio(prod, F.lit(10**10)).alias("trs_oee_pct"),
    )


# ---------------------------------------------------------- reliability


def mtbf_by_station(intervals: DataFrame) -> DataFrame:
    """Rounded running hours per breakdown, from stored durations."""
    i = intervals.where(F.col("condition_id").isin(RUN_CONDITION, BREAKDOWN_CONDITION))
    c = F.col("condition_id")
    a = i.groupBy("station_id").agg(
        F.coalesce(_sum_if(c == RUN_CONDITION, F.col("duration_seconds").cast("bigint")), F.lit(0)).alias("run_s"),
        F.count_if(c == BREAKDOWN_CONDITION).alias("failure_count"),
    )
    run_h = exact_ratio(F.col("run_s"), F.lit(3600))
    return a.select(
        "station_id",
        run_h.alias("run_time_hours"),
        "failure_count",
        exact_ratio(_hundredths(run_h), F.col("failure_count") * 100).alias("mtbf_hours"),
    )


def mttr_by_station(intervals: DataFrame) -> DataFrame:
    """Rounded breakdown hours per breakdown, from stored durations."""
    i = intervals.where(F.col("condition_id") == BREAKDOWN_CONDITION)
    a = i.groupBy("station_id").agg(
        F.sum(F.col("duration_seconds").cast("bigint")).alias("bd_s"),
        F.count(F.lit(1)).alias("failure_count"),
    )
    h = exact_ratio(F.col("bd_s"), F.lit(3600))
    return a.select(
        "station_id",
        h.alias("breakdown_time_hours"),
        "failure_count",
        exact_ratio(_hundredths(h), F.col("failure_count") * 100).alias("mttr_hours"),
    )


# ----------------------------------------------------------------- daily


def availability_daily(intervals: DataFrame, non_operating: tuple = NON_OPERATING) -> DataFrame:
    """Operating hours over all recorded hours per start day and station;
    each interval counts whole on its start day."""
    i = interval_micros(intervals)
    secs = F.col("duration_seconds").cast("bigint")
    a = i.groupBy("production_day", "station_id").agg(
        F.sum(secs).alias("total_s"),
        F.coalesce(_sum_if(~F.col("condition_id").isin(*non_operating), secs), F.lit(0)).alias("op_s"),
    )
    return a.where(F.col("total_s") > 0).select(
        "production_day",
        "station_id",
        exact_ratio(F.col("op_s"), F.lit(3600)).alias("operating_hours"),
        exact_ratio(F.col("total_s"), F.lit(3600)).alias("planned_time_hours"),
        exact_ratio(F.col("op_s"), F.col("total_s"), scale=4).alias("availability_rate"),
    )


def split_intervals_by_day(intervals: DataFrame) -> DataFrame:
    """Cut closed intervals at UTC midnights: one slice per day touched.

    Only intervals with end > start take part; zero-length slices (an end
    exactly at midnight) are dropped.  ``slice_micros`` is exact; the
    slices of an interval sum to its length.  A narrow transformation --
    no shuffle.
    """
    i = intervals.where(F.col("end_time") > F.col("event_time"))
    s_us = F.unix_micros("event_time")
    e_us = F.unix_micros("end_time")
    days = F.sequence(utc_day("event_time"), utc_day("end_time"))
    x = i.select(
        "station_id",
        "condition_id",
        "source_event_id",
        s_us.alias("_s"),
        e_us.alias("_e"),
        F.explode(days).alias("production_day"),
    )
    ds = day_start("production_day")
    de = ds + F.lit(86_400_000_000)
    sl = F.least(F.col("_e"), de) - F.greatest(F.col("_s"), ds)
    return x.select(
        "production_day", "station_id", "condition_id", "source_event_id", sl.alias("slice_micros")
    ).where(F.col("slice_micros") > 0)


def split_slices(intervals: DataFrame) -> DataFrame:
    """Output shape of the day split, with seconds as a double."""
    return split_intervals_by_day(intervals).select(
        "production_day",
        "station_id",
        "condition_id",
        "source_event_id",
        (F.col("slice_micros") / F.lit(1e6)).alias("slice_seconds"),
    )


def daily_booking_counts(bookings: DataFrame) -> DataFrame:
    """Per UTC booking day and station: all bookings and every state tally
    the daily KPIs need, from one scan and one shuffle."""
    st = F.col("state")
    lt = F.lower(F.trim(st))
    lo = F.lower(st)
    return bookings.groupBy(
        utc_day("date_of_booking").alias("production_day"), "station_id"
    ).agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_if(st == "pass").alias("pass_exact"),
        F.count_if(st == "fail").alias("fail_exact"),
        F.count_if(st == "scrap").alias("scrap_exact"),
        F.count_if(lt == "pass").alias("pass_trim"),
        F.count_if(lt == "fail").alias("fail_trim"),
        F.count_if(lt == "scrap").alias("scrap_trim"),
        F.count_if(lo == "scrap").alias("scrap_lower"),
        F.count_if(lo == "fail").alias("fail_lower"),
        F.count_if(lo == "pass").alias("pass_lower"),
    )


def split_day_totals(intervals: DataFrame, bookings: DataFrame) -> DataFrame:
    """Microseconds of state time by class, and bookings, per day and
    station with midnight-split state time."""
    s = split_intervals_by_day(intervals)
    c, m = F.col("condition_id"), F.col("slice_micros")

    def z(e):
        return F.coalesce(e, F.lit(0))

    t = s.groupBy("production_day", "station_id").agg(
        F.sum(m).alias("total"),
        z(_sum_if(c.isin(*DAILY_RUN), m)).alias("run"),
        z(_sum_if(c.isin(*DAILY_MICRO), m)).alias("micro"),
        z(_sum_if(c.isin(*DAILY_PLANNED), m)).alias("planned"),
        z(_sum_if(c.isin(*DAILY_BREAKDOWN), m)).alias("breakdown"),
    )
    b = daily_booking_counts(bookings).select("production_day", "station_id", "total_bookings", "pass_trim")
    return t.join(b, ["production_day", "station_id"], "left").select(
        *t.columns,
        z(F.col("total_bookings")).cast("bigint").alias("total_bookings"),
        z(F.col("pass_trim")).cast("bigint").alias("good_count"),
    )


def oee_daily_by_line(intervals: DataFrame, bookings: DataFrame, line_stations: DataFrame) -> DataFrame:
    """Daily OEE per production line: the stations' unrounded factors (see
    :func:`oee_daily_split`), weighted by planned production time.

    A station counts in full in every line that lists it.  Percentages are 0
    for a line without planned production time."""
    d = split_day_totals(intervals, bookings)
    planned = (F.col("total") - F.col("planned")).cast("double")

    def share(part, whole):
        return F.when(whole > 0, part / whole).otherwise(0.0)

    available = share(F.col("run"), planned)
    speed = share(F.col("run"), F.col("run") + F.col("micro"))
    good = share(F.col("good_count"), F.col("total_bookings"))
    d = d.select(
        "production_day", "station_id", "total_bookings", "good_count", planned.alias("w"),
        (planned * available).alias("a"), (planned * speed).alias("p"), (planned * good).alias("q"),
        (planned * available * speed * good).alias("apq"),
    )
    lines = line_stations.select("line_id", "line_name", "station_id").distinct()

    def rounded(x):
        return F.round(F.round(x, 9), 2)  # a tie spoilt by binary fractions is one again

    def pct(c):
        return F.when(F.sum("w") > 0, rounded(F.sum(c) * 100 / F.sum("w"))).otherwise(0.0)

    return d.join(lines, "station_id").groupBy("production_day", "line_id", "line_name").agg(
        F.count("*").alias("station_count"),
        rounded(F.sum("w") / MICROS_PER_HOUR).alias("planned_production_hours"),
        F.sum("total_bookings").alias("total_bookings"),
        F.sum("good_count").alias("good_count"),
        pct("a").alias("availability_pct"),
        pct("p").alias("performance_pct"),
        pct("q").alias("quality_pct"),
        pct("apq").alias("oee_pct"),
    )


def oee_daily_split(intervals: DataFrame, bookings: DataFrame) -> DataFrame:
    """Daily OEE per station from midnight-split state time and bookings.

    A = run / (total − planned), P = run / (run + micro), Q = good /
    bookings, each 0 when undefined; the OEE multiplies the unrounded
    factors.  One row per day and station with state slices.
    """
    j = split_day_totals(intervals, bookings)
    nb, good = F.col("total_bookings"), F.col("good_count")
    run, micro, total, planned = F.col("run"), F.col("micro"), F.col("total"), F.col("planned")
    d_a, d_p = total - planned, run + micro

    def pct(n, d):
        return F.coalesce(exact_ratio(n, d, times=100), F.lit(0.0))

    dec = "decimal(38,0)"
    oee_num = run.cast(dec) * run.cast(dec) * good.cast(dec)
    oee_den = d_a.cast(dec) * d_p.cast(dec) * nb.cast(dec)
    return j.select(
        "production_day",
        "station_id",
        _hours(total).alias("total_time_hours"),
        _hours(run).alias("run_time_hours"),
        _hours(micro).alias("micro_stop_hours"),
        _hours(planned).alias("planned_stop_hours"),
        _hours(F.col("breakdown")).alias("breakdown_hours"),
        nb.cast("bigint").alias("total_bookings"),
        good.cast("bigint").alias("good_count"),
        pct(run, d_a).alias("availability_pct"),
        pct(run, d_p).alias("performance_pct"),
        pct(good, nb).alias("quality_pct"),
        pct(oee_num, oee_den).alias("oee_pct"),
    )


def availability_kpi_daily(oee_split: DataFrame) -> DataFrame:
    """Availability KPI table rows: a projection of the split daily OEE."""
    return oee_split.select(
        "production_day",
        "station_id",
        "run_time_hours",
        "micro_stop_hours",
        "breakdown_hours",
        "planned_stop_hours",
        "availability_pct",
    )


def performance_kpi_daily(oee_split: DataFrame) -> DataFrame:
    """Performance KPI table rows: a projection of the split daily OEE."""
    return oee_split.select(
        "production_day", "station_id", "run_time_hours", "micro_stop_hours", "performance_pct"
    )


def oee_quality_missing(oee_split: DataFrame) -> DataFrame:
    """Split daily OEE with ``quality_missing`` set where a day has no
    booking, so a quality of 0 is not read as bad quality."""
    return oee_split.select(
        "production_day",
        "station_id",
        "availability_pct",
        "performance_pct",
        "quality_pct",
        (F.col("total_bookings") == 0).alias("quality_missing"),
        "oee_pct",
    )


def oee_daily_ideal_cycle(
    intervals: DataFrame,
    bookings: DataFrame,
    stations: DataFrame,
    ideal_cycle_s: int = 30,
    productive: tuple = PRODUCTIVE_LABELS,
    planned: tuple = PLANNED_LABELS,
) -> DataFrame:
    """Daily OEE per station from state labels and bookings.

    Availability is productive over (total − planned) time, performance is
    booked units against ``productive / ideal_cycle_s``; both are capped at
    100 and a missing or undefined ratio counts as 100.  Quality is exact
    ``'pass'`` over bookings (NULL without bookings, and then so is OEE).
    Days present in either input appear.
    """
    i = interval_micros(intervals)
    lab, m = F.col("condition_type"), F.col("micros")
    t = i.groupBy("production_day", "station_id").agg(
        F.sum(m).alias("total"),
        F.coalesce(_sum_if(lab.isin(*productive), m), F.lit(0)).alias("prod"),
        F.coalesce(_sum_if(lab.isin(*planned), m), F.lit(0)).alias("plan"),
    )
    b = daily_booking_counts(bookings).select(
        "production_day", "station_id", "total_bookings", "pass_exact"
    )
    j = t.join(b, ["production_day", "station_id"], "full")
    dec = "decimal(38,0)"
    prod, den_a = F.col("prod"), F.col("total") - F.col("plan")
    nb, good = F.col("total_bookings"), F.col("pass_exact")
    # availability = an / ad, performance = pn / pd, as exact fractions
    a_ratio = F.try_divide(prod * 100.0, den_a)
    a_cap = a_ratio.isNull() | (a_ratio >= 100)
    p_ratio = F.try_divide(nb * float(100 * ideal_cycle_s * 1_000_000), prod)
    p_cap = p_ratio.isNull() | (p_ratio >= 100)
    an = F.when(a_cap, F.lit(100)).otherwise(prod * 100).cast(dec)
    ad = F.when(a_cap, F.lit(1)).otherwise(den_a).cast(dec)
    pn = F.when(p_cap, F.lit(100)).otherwise(nb * (100 * ideal_cycle_s * 1_000_000)).cast(dec)
    pd_ = F.when(p_cap, F.lit(1)).otherwise(prod).cast(dec)
    oee = exact_ratio(an * pn * good.cast(dec), ad * pd_ * nb.cast(dec) * F.lit(100).cast(dec))
    names = station_names(stations)
    out = j.select(
        "production_day",
        "station_id",
        exact_ratio(an, ad).alias("availability_pct"),
        exact_ratio(pn, pd_).alias("performance_pct"),
        exact_ratio(good, nb, times=100).alias("quality_pct"),
        oee.alias("oee_pct"),
    )
    return out.join(names, "station_id", "left").select(
        "production_day",
        "station_id",
        "availability_pct",
        "performance_pct",
        "quality_pct",
        "oee_pct",
        station_name("_n", "station_id").alias("station_name"),
    )


def downtime_by_code(intervals: DataFrame, types: dict = DOWNTIME_TYPES) -> DataFrame:
    """Downtime hours, minutes and events per station, start day and the
    type derived from the condition id (running excluded)."""
    i = interval_micros(intervals).where(F.col("condition_id") != RUN_CONDITION)
    i = i.withColumn("downtime_type", classify("condition_id", types, DOWNTIME_OTHER))
    a = i.groupBy("station_id", "production_day", "downtime_type").agg(
        F.sum(F.col("duration_seconds").cast("bigint")).alias("s"),
        F.count(F.lit(1)).alias("downtime_events"),
    )
    return a.select(
        "station_id",
        "production_day",
        "downtime_type",
        exact_ratio(F.col("s"), F.lit(3600)).alias("downtime_hours"),
        exact_ratio(F.col("s"), F.lit(60)).alias("downtime_minutes"),
        "downtime_events",
    )


def downtime_by_label(
    intervals: DataFrame, stations: DataFrame, excluded: tuple = NOT_DOWNTIME_LABELS
) -> DataFrame:
    """Downtime per day, station and state label, excluding NULL labels and
    the productive and non-downtime labels (exact text)."""
    i = interval_micros(intervals)
    lab = F.col("condition_type")
    i = i.where(lab.isNotNull() & ~lab.isin(*excluded))
    a = i.groupBy("production_day", "station_id", F.col("condition_type").alias("downtime_type")).agg(
        F.sum("micros").alias("m"), F.count(F.lit(1)).alias("downtime_events")
    )
    names = station_names(stations)
    return a.join(names, "station_id", "left").select(
        "production_day",
        "station_id",
        "downtime_type",
        exact_ratio(F.col("m"), F.lit(H)).alias("downtime_hours"),
        exact_ratio(F.col("m"), F.lit(MICROS_PER_MINUTE)).alias("downtime_minutes"),
        "downtime_events",
        station_name("_n", "station_id").alias("station_name"),
    )


def dashboard_overview(oee: DataFrame, mtbf: DataFrame, mttr: DataFrame) -> DataFrame:
    """Daily OEE and its factors with each station's lifetime MTBF and MTTR.

    ``mtbf`` and ``mttr`` hold one row per station (joined by key)."""
    return (
        oee.join(mtbf.select("station_id", "mtbf_hours"), "station_id", "left")
        .join(mttr.select("station_id", "mttr_hours"), "station_id", "left")
        .select(
            "production_day",
            "station_id",
            "availability_pct",
            "performance_pct",
            "quality_pct",
            "oee_pct",
            "mtbf_hours",
            "mttr_hours",
            "station_name",
        )
    )


def day_duration_audit(intervals: DataFrame, station_id: int, day) -> DataFrame:
    """Spot check of one station-day: intervals, total seconds and hours,
    longest interval.  Always one row."""
    i = intervals.where(
        (F.col("station_id") == station_id) & (utc_day("event_time") == F.lit(day).cast("date"))
    )
    a = i.agg(
        F.count(F.lit(1)).alias("interval_count"),
        F.sum(F.col("duration_seconds").cast("bigint")).alias("total_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )
    return a.select(
        "interval_count",
        "total_seconds",
        exact_ratio(F.col("total_seconds"), F.lit(3600)).alias("total_hours"),
        "max_seconds",
    )
