"""Loads of arriving rows into stored facts: bookings, and state intervals
that later starts close.

Each load is given the rows that arrived since the last one, in whatever
order, and leaves the facts as one load of everything would.  Repeating a
load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeeforge.functions import utc_day
from oeeforge.operators import ingest
from oeeforge.operators.ingest import BOOKING_KEY, INTERVAL_KEY
from oeeforge.sources import append, insert_if_absent, materialize, path_exists, stored_rows, upsert, written

BOOKINGS = "bookings"
ACCEPTED = "accepted_events"
INTERVALS = "intervals"


def store_bookings(spark: SparkSession, bookings: DataFrame, path: str) -> DataFrame:
    """Insert bookings whose (booking_id, station_id) is new, laid out by
    UTC booking day.  The key lookup reads only the two key columns of the
    stored fact, within the batch's booking-id range (ids grow with time,
    so row-group statistics skip most of the fact); a resend may carry
    another booking time, so the day cannot narrow it."""
    batch = bookings.withColumn("booking_day", utc_day("date_of_booking"))
    return insert_if_absent(
        spark, batch, path, ["booking_id", "station_id"], partition_by=["booking_day"], range_keys=["booking_id"]
    )


def replace_later_copies(spark: SparkSession, valid: DataFrame, path: str, noted: str) -> DataFrame:
    """Let rows of ``valid`` that were loaded earlier than the stored copy of
    their key take its place.  Returns the (booking_day, station_id) of the
    replaced copies, noted in ``noted`` before the table changes so that a
    replay after a stop finds them too."""
    ids = valid.agg(F.min("booking_id").alias("low"), F.max("booking_id").alias("high")).first()
    near = stored_rows(spark, path, valid).where(F.col("booking_id").between(ids["low"], ids["high"]))
    stored = materialize(near.join(valid.select(*BOOKING_KEY), BOOKING_KEY, "left_semi"))
    same = stored.columns
    first = ingest.first_bookings(stored.unionByName(valid)).withColumn("booking_day", utc_day("date_of_booking"))
    first = materialize(first.select(*same))
    later = materialize(stored.exceptAll(first))
    day_station = "booking_day date, station_id long"
    if not path_exists(spark, f"{noted}/_SUCCESS"):
        later.select("booking_day", "station_id").distinct().write.mode("overwrite").parquet(noted)
    if not later.isEmpty():
        winners = first.join(later.select(*BOOKING_KEY), BOOKING_KEY, "left_semi")
        upsert(
            spark, winners, path, ["booking_day", *BOOKING_KEY], ["booking_day"], replace_keys=later, check_keys=False
        )
    return spark.read.schema(day_station).parquet(noted)


def on_days(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored bookings of the days in ``touched`` (booking_day, ...).  A list
    of days is small, so only their folders are read and no row moves."""
    return stored.join(F.broadcast(touched.select("booking_day").distinct()), "booking_day", "left_semi")


def merge_bookings(
    spark: SparkSession, batch: DataFrame, path: str, noted: str, stations: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Merge a batch of landing bookings into the stored fact, which keeps
    the copy of each key that was loaded first.

    Of the stored rows only keys and arrival times are compared with the
    batch; whole rows are read again only for copies that the batch replaces
    (see :func:`replace_later_copies`, also for ``noted``).  Returns the
    (booking_day, station_id) that the batch touches, whether written now or,
    before a stop, already."""
    valid = ingest.load_unit_bookings(batch, stations, work_orders, arrival=True)
    valid = valid.withColumn("booking_day", utc_day("date_of_booking"))
    columns = valid.columns
    stored = F.lit(None).cast("boolean").alias("_stored"), F.lit(None).cast("timestamp").alias("_last")
    if path_exists(spark, path):
        ids = batch.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
        near = stored_rows(spark, path, valid).where(F.col("booking_id").between(ids["low"], ids["high"]))
        copies = near.groupBy(*BOOKING_KEY).agg(F.max("loaded_at").alias("_last")).withColumn("_stored", F.lit(True))
        valid, stored = valid.join(copies, BOOKING_KEY, "left"), ("_stored", "_last")
    valid = written(valid.select(*columns, *stored), "booking_batch")
    touched = valid.select("booking_day", "station_id")
    not_later = F.col("_stored") & ~F.coalesce(F.col("loaded_at") > F.col("_last"), F.lit(False))
    earlier = written(valid.where(not_later).select(*columns), "earlier_copies")
    append(valid.where("_stored IS NULL").select(*columns), path, ["booking_day"])
    if earlier.isEmpty() and not path_exists(spark, f"{noted}/_SUCCESS"):
        return touched
    return touched.unionByName(replace_later_copies(spark, earlier, path, noted))


def apply_booking_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, stations, work_orders) -> DataFrame:
    """One micro-batch of landing bookings: quarantine rejects, insert new
    keys into the stored fact, and replace stored copies that were loaded
    later than the batch's.

    Returns the (booking_day, station_id) that the batch touches."""
    rejects = ingest.reject_unit_bookings(batch, stations, work_orders)
    rejects.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
        f"{out}/quarantine/batch_id={batch_id}"
    )
    return merge_bookings(spark, batch, f"{out}/{BOOKINGS}", f"{out}/replaced/batch_id={batch_id}", stations, work_orders)


def _predecessors(acc: DataFrame, mins: DataFrame, new_first: DataFrame, lookback_days: int) -> DataFrame:
    """Per station of ``mins``: the latest stored start before the batch's
    earliest start of that station (``_pred``).  Searched first in the
    ``lookback_days`` before the batch (day partitions pruned), then, only
    for stations with none there, in all earlier days."""
    lo = new_first.agg(F.min("start_day")).first()[0]
    since = F.date_sub(F.lit(lo), lookback_days)

    def latest(rows: DataFrame, stations: DataFrame) -> DataFrame:
        return (
            rows.join(F.broadcast(stations), "station_id")
            .where(F.col("event_time") < F.col("_min_new"))
            .groupBy("station_id")
            .agg(F.max("event_time").alias("_pred"))
        )

    recent = materialize(latest(acc.where(F.col("start_day") >= since), mins))
    missing = mins.join(recent, "station_id", "left_anti")
    if missing.isEmpty():
        return recent
    return recent.unionByName(latest(acc.where(F.col("start_day") < since), missing))


def apply_event_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int | str,
    out: str,
    stations: DataFrame,
    conditions: DataFrame,
    lookback_days: int = 7,
    table: str = INTERVALS,
) -> DataFrame | None:
    """Load a batch of landing condition events into the interval ``table``.

    1. Valid rows are merged into the stored first arrivals (earliest
       ``loaded_at`` per key wins, whatever the arrival order).
    2. For each station in the batch, intervals are re-closed from the
       station's last stored start before the batch's earliest start -- the
       only earlier interval whose end a new start can change -- onwards.
    3. The re-closed intervals are upserted into the interval table.

    Returns (station_id, first_day, last_day): the station-days whose
    state time may have changed, old and new interval spans included.
    """
    valid = ingest.valid_condition_events(batch, stations, conditions)
    new_first = written(ingest.first_arrivals(valid).withColumn("start_day", utc_day("event_time")), "first_arrivals")
    if new_first.isEmpty():
        return None
    acc_path, int_path = f"{out}/{ACCEPTED}", f"{out}/{table}"
    if path_exists(spark, acc_path):
        stored = spark.read.parquet(acc_path).join(
            new_first.select("start_day", *INTERVAL_KEY), ["start_day", *INTERVAL_KEY], "left_semi"
        )
        merged = ingest.first_arrivals(
            stored.select(*new_first.columns).unionByName(new_first).drop("start_day")
        ).withColumn("start_day", utc_day("event_time"))
        upsert(spark, merged, acc_path, ["start_day", *INTERVAL_KEY], ["start_day"], check_keys=False)
    else:
        append(new_first, acc_path, ["start_day"])
    acc = spark.read.parquet(acc_path)
    mins = materialize(new_first.groupBy("station_id").agg(F.min("event_time").alias("_min_new")))
    pred = _predecessors(acc, mins, new_first, lookback_days)
    bounds = materialize(
        mins.join(pred, "station_id", "left").select("station_id", F.coalesce("_pred", "_min_new").alias("_from"))
    )
    first_day = bounds.agg(F.min(utc_day("_from"))).first()[0]
    rows = (
        acc.where(F.col("start_day") >= F.lit(first_day))
        .join(F.broadcast(bounds), "station_id")  # one row for each station
        .where(F.col("event_time") >= F.col("_from"))
    )
    reclosed = written(
        ingest.close_first_arrivals(rows.drop("_from", "start_day")).withColumn("start_day", utc_day("event_time")),
        "intervals",
    )
    old_end, noted = None, f"{out}/old_ends/batch_id={batch_id}"
    if path_exists(spark, f"{noted}/_SUCCESS"):
        # Replay after a stop: the interval table may hold the new ends already.
        old_end = spark.read.schema("station_id long, _old_end timestamp").parquet(noted)
    elif path_exists(spark, int_path):
        old = (
            spark.read.parquet(int_path)
            .where(F.col("start_day") >= F.lit(first_day))
            .join(bounds, "station_id")
            .where(F.col("event_time") >= F.col("_from"))
        )
        # Noted before the upsert below replaces the files it reads.
        old.groupBy("station_id").agg(F.max("end_time").alias("_old_end")).write.mode("overwrite").parquet(noted)
        old_end = spark.read.schema("station_id long, _old_end timestamp").parquet(noted)
    upsert(spark, reclosed, int_path, ["start_day", *INTERVAL_KEY], ["start_day"], check_keys=False)
    span = reclosed.groupBy("station_id").agg(
        F.min("event_time").alias("_first"), F.max(F.greatest("end_time", "event_time")).alias("_last")
    )
    if old_end is not None:
        span = span.join(old_end, "station_id", "left").select(
            "station_id", "_first", F.greatest("_last", "_old_end").alias("_last")
        )
    return materialize(
        span.select("station_id", utc_day("_first").alias("first_day"), utc_day("_last").alias("last_day"))
    )
