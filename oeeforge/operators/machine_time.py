"""How well machine states cover time, and what was booked while they lasted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oeeforge.functions import exact_ratio, utc_day
from oeeforge.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR

#: Widths of the pieces in which bookings and states of a station meet: ten
#: minutes, and a day for states of a day or longer.
MEETING_MICROS = (600_000_000, MICROS_PER_DAY)


def _pieces(df: DataFrame, start: str, stop: str, width: int, name: str) -> DataFrame:
    """One row for each stretch of ``width`` microseconds, numbered in
    ``name``, that the span from ``start`` to before ``stop`` touches."""
    first, last = F.floor(F.col(start) / width), F.floor((F.col(stop) - 1) / width)
    return df.withColumn(name, F.explode(F.sequence(first, last)))


def state_coverage_daily(intervals: DataFrame) -> DataFrame:
    """Per UTC day and station: recorded state time, time inside at least
    one state, time recorded more than once and time without a state.

    States are cut at UTC midnights.  Days without any between a station's
    first and last day are listed too, with a gap of 24 hours.  The union of
    the states is formed hour by hour, so a window holds one station's hour;
    a state that fills a whole day needs no hours.
    """
    spans = intervals.select(
        "station_id", F.unix_micros("event_time").alias("_s"), F.unix_micros("end_time").alias("_e")
    ).where("_e > _s")
    days = _pieces(spans, "_s", "_e", MICROS_PER_DAY, "_day").select(
        "station_id",
        "_day",
        F.greatest("_s", F.col("_day") * MICROS_PER_DAY).alias("_s"),
        F.least("_e", (F.col("_day") + 1) * MICROS_PER_DAY).alias("_e"),
    )
    full = F.col("_e") - F.col("_s") == MICROS_PER_DAY
    hours = _pieces(days.where(~full), "_s", "_e", MICROS_PER_HOUR, "_hour").select(
        "station_id",
        "_day",
        "_hour",
        (F.col("_hour") == F.floor(F.col("_s") / MICROS_PER_HOUR)).alias("_opens"),
        F.greatest("_s", F.col("_hour") * MICROS_PER_HOUR).alias("_s"),
        F.least("_e", (F.col("_hour") + 1) * MICROS_PER_HOUR).alias("_e"),
    )
    before = Window.partitionBy("station_id", "_hour").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest("_s", F.max("_e").over(before))
    found = (
        hours.withColumn("_new", F.greatest(F.col("_e") - seen, F.lit(0)))
        .groupBy("station_id", "_day")
        .agg(
            F.count_if("_opens").alias("interval_count"),
            F.sum(F.col("_e") - F.col("_s")).alias("recorded"),
            F.sum("_new").alias("covered"),
        )
    )
    whole = days.where(full).groupBy("station_id", "_day").agg(F.count(F.lit(1)).alias("interval_count"))
    whole = whole.select(
        "*", (F.col("interval_count") * MICROS_PER_DAY).alias("recorded"), F.lit(MICROS_PER_DAY).alias("covered")
    )
    found = found.unionByName(whole).groupBy("station_id", "_day")
    found = found.agg(*[f(c).alias(c) for f, c in ((F.sum, "interval_count"), (F.sum, "recorded"), (F.max, "covered"))])
    every = (
        spans.groupBy("station_id")
        .agg(F.floor(F.min("_s") / MICROS_PER_DAY).alias("_from"), F.floor((F.max("_e") - 1) / MICROS_PER_DAY).alias("_to"))
        .select("station_id", F.explode(F.sequence("_from", "_to")).alias("_day"))
    )

    def seconds(micros: Column) -> Column:
        return exact_ratio(micros, F.lit(1_000_000), scale=3)

    recorded, covered = (F.coalesce(c, F.lit(0)) for c in ("recorded", "covered"))
    return every.join(found, ["station_id", "_day"], "left").select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("production_day"),
        "station_id",
        F.coalesce("interval_count", F.lit(0)).alias("interval_count"),
        seconds(recorded).alias("recorded_seconds"),
        seconds(covered).alias("covered_seconds"),
        seconds(recorded - covered).alias("overlap_seconds"),
        seconds(F.lit(MICROS_PER_DAY) - covered).alias("gap_seconds"),
    )


def defects_by_machine_state(intervals: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings and their defects per station and the condition that the
    station was in, NULL outside all states.

    Of several states at once the one that started last counts, then the
    smallest condition id.  Bookings and states meet in pieces of a station's
    time, so a busy station is spread over many tasks."""
    states = intervals.select(
        "station_id", "condition_id", F.unix_micros("event_time").alias("_s"), F.unix_micros("end_time").alias("_e")
    ).where("_e > _s")
    booked = bookings.select(
        "booking_id",
        "station_id",
        F.unix_micros("date_of_booking").alias("_t"),
        F.coalesce(F.lower(F.trim("state")).isin("fail", "scrap"), F.lit(False)).alias("_defect"),
    )
    # Only the time in which a station books units matters, whenever its states end.
    busy = booked.groupBy("station_id").agg(F.min("_t").alias("_from"), (F.max("_t") + 1).alias("_to"))
    clipped = states.join(busy, "station_id").select(
        "station_id", "condition_id", "_s", F.greatest("_s", "_from").alias("_a"), F.least("_e", "_to").alias("_e")
    )
    short, day = MEETING_MICROS
    clipped = clipped.where("_e > _a").withColumn("_width", F.when(F.col("_e") - F.col("_a") < day, short).otherwise(day))
    states = clipped.withColumn(
        "_piece", F.explode(F.sequence(F.floor(F.col("_a") / F.col("_width")), F.floor((F.col("_e") - 1) / F.col("_width"))))
    )
    booked = booked.withColumn("_width", F.explode(F.array(F.lit(short), F.lit(day))))
    booked = booked.withColumn("_piece", F.floor(F.col("_t") / F.col("_width")))
    during = (booked["_t"] >= states["_a"]) & (booked["_t"] < states["_e"])
    same = reduce(lambda a, b: a & b, [booked[c] == states[c] for c in ("station_id", "_width", "_piece")])
    latest = F.min(F.when(F.col("_s").isNotNull(), F.struct(-F.col("_s"), F.col("condition_id"))))
    each = (
        booked.join(states, same & during, "left")
        .groupBy(booked["station_id"], "booking_id", "_defect")
        .agg(latest.alias("_state"))
    )
    total, defects = F.count(F.lit(1)), F.count_if("_defect")
    return each.groupBy("station_id", F.col("_state.condition_id").alias("condition_id")).agg(
        total.alias("total_bookings"),
        defects.alias("defect_count"),
        exact_ratio(defects, total, times=100).alias("defect_rate_pct"),
    )


def reconcile_output_counts(reports: DataFrame, bookings: DataFrame) -> DataFrame:
    """Output and scrap per day and station as reported and as booked, and
    their differences; a side without rows that day is NULL."""
    key = ["production_day", "station_id"]
    reported = (
        reports.where("station_id is not null and event_time is not null")
        .groupBy(F.to_date("event_time").alias("production_day"), "station_id")
        .agg(
            F.coalesce(F.sum("total_qty"), F.lit(0)).alias("reported_qty"),
            F.coalesce(F.sum("scrap_qty"), F.lit(0)).alias("reported_scrap"),
        )
    )
    booked = bookings.groupBy(utc_day("date_of_booking").alias("production_day"), "station_id").agg(
        F.count(F.lit(1)).alias("booked_qty"), F.count_if(F.lower(F.trim("state")) == "scrap").alias("booked_scrap")
    )
    return reported.join(booked, key, "full").select(
        *key,
        "reported_qty",
        "booked_qty",
        (F.col("reported_qty") - F.col("booked_qty")).alias("qty_difference"),
        "reported_scrap",
        "booked_scrap",
        (F.col("reported_scrap") - F.col("booked_scrap")).alias("scrap_difference"),
    )
