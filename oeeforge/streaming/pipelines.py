"""Streaming loads of bookings and condition events, and the daily OEE
they keep current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from oeeforge.functions import utc_day
from oeeforge.operators import ingest, oee
from oeeforge.plans.loads import BOOKINGS, INTERVALS, apply_booking_batch, apply_event_batch, on_days
from oeeforge.sources import materialize, new_run_dir, path_exists, read_table, stored_rows, upsert, written
from oeeforge.sources.tables import table_path

DAY_STATION = ["production_day", "station_id"]
OEE = "oee_daily"

#: Most landing files that one micro-batch takes: a bound on its size that a
#: backlog drains through quickly.
FILES_PER_TRIGGER = 1000


def _stream(spark: SparkSession, root: str, name: str, source: str | None, files_per_trigger: int):
    schema = read_table(spark, root, name).schema
    # The file source wants a folder or a glob; a one-character class turns
    # the table's own path into a glob matching just that file or folder.
    path = source or table_path(root, name).replace(".parquet", "[.]parquet")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Drain what has landed and wait (``interval`` None), or keep running
    with a micro-batch every ``interval`` and return the running query."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if interval is None else w.trigger(processingTime=interval)
    q = w.start()
    if interval is None:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- bookings


def stream_unit_bookings(
    spark: SparkSession, root: str, out: str | None = None, source: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Continuously load landing bookings into the booking fact.

    Each micro-batch is validated like the batch load and merged into the
    fact, which keeps the copy of each (booking_id, station_id) that was
    loaded first, in whatever order the files are read; a replayed batch
    changes nothing.  ``source`` overrides the landing path (a folder that
    receives new files).  Drains what has landed, then returns the fact.
    """
    out = out or new_run_dir(spark, "stream_bookings")
    stations, work_orders = read_table(spark, root, "stations"), read_table(spark, root, "work_orders")

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_booking_batch(spark, batch, batch_id, out, stations, work_orders)

    _run(_stream(spark, root, "unit_bookings", source, files_per_trigger), handle, f"{out}/_checkpoint/bookings")
    none = ingest.load_unit_bookings(read_table(spark, root, "unit_bookings").limit(0), stations, work_orders)
    if not path_exists(spark, f"{out}/{BOOKINGS}"):
        return none
    stored = stored_rows(spark, f"{out}/{BOOKINGS}", none.withColumn("booking_day", utc_day("date_of_booking")))
    return stored.select(*ingest.BOOKING_COLUMNS)


# --------------------------------------------------------------- intervals


def stream_condition_events(
    spark: SparkSession, root: str, out: str | None = None, source: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Continuously close state intervals as condition events land.

    The stored first arrivals are the per-station state; an interval left
    open by its event is closed by the station's next start and revised
    when an earlier-starting row arrives late.  The final table equals the
    batch interval load over all rows, across stops and restarts.
    """
    out = out or new_run_dir(spark, "stream_events")
    stations, conditions = read_table(spark, root, "stations"), read_table(spark, root, "machine_conditions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_event_batch(spark, batch, batch_id, out, stations, conditions)

    _run(_stream(spark, root, "condition_events", source, files_per_trigger), handle, f"{out}/_checkpoint/events")
    none = ingest.close_condition_events(read_table(spark, root, "condition_events").limit(0), stations, conditions)
    if not path_exists(spark, f"{out}/{INTERVALS}"):
        return none  # no valid event has landed
    return stored_rows(spark, f"{out}/{INTERVALS}", ingest.with_start_day(none)).select(*none.columns)


# -------------------------------------------------------------- daily OEE


def refresh_oee_days(spark: SparkSession, out: str, pairs: DataFrame) -> None:
    """Recompute the split daily OEE of the given (production_day,
    station_id) pairs from the stored facts and upsert it; pairs that no
    longer have state time lose their row."""
    int_path, bk_path = f"{out}/{INTERVALS}", f"{out}/{BOOKINGS}"
    if not path_exists(spark, int_path):
        return
    pairs = materialize(pairs.distinct())
    rng = pairs.groupBy("station_id").agg(F.min("production_day").alias("_d0"), F.max("production_day").alias("_d1"))
    last_day = rng.agg(F.max("_d1")).first()[0]
    iv = spark.read.parquet(int_path).where(F.col("start_day") <= F.lit(last_day))
    iv = iv.join(F.broadcast(rng), "station_id")  # one row for each station
    iv = iv.where((utc_day("event_time") <= F.col("_d1")) & (utc_day("end_time") >= F.col("_d0")))
    iv = iv.drop("_d0", "_d1", "start_day")
    bk = spark.createDataFrame(
        [],
        "booking_id long, workorder_id long, station_id long, failed_id string, serial_number_id string, "
        "date_of_booking timestamp, state string, mesure_id string, real_cycle_time decimal(10,2), type string, "
        "booking_day date",
    )
    if path_exists(spark, bk_path):
        bk = on_days(stored_rows(spark, bk_path, bk), pairs.withColumnRenamed("production_day", "booking_day"))
    bk = bk.select(*ingest.BOOKING_COLUMNS)
    e9 = materialize(oee.oee_daily_split(iv, bk).join(pairs, DAY_STATION, "left_semi"))
    upsert(spark, e9, f"{out}/{OEE}", DAY_STATION, ["production_day"], replace_keys=pairs, check_keys=False)


def oee_stream_query(
    spark: SparkSession,
    root: str,
    out: str,
    event_source: str | None = None,
    booking_source: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
    interval: str | None = None,
) -> StreamingQuery:
    """One streaming query over both landing streams (a union of tagged
    rows), so every micro-batch, holding events, bookings or both, is
    applied by a single writer: events re-close intervals, bookings are
    inserted, and the station-days either touched are recomputed."""
    stations, conditions = read_table(spark, root, "stations"), read_table(spark, root, "machine_conditions")
    work_orders = read_table(spark, root, "work_orders")
    ev = _stream(spark, root, "condition_events", event_source, files_per_trigger)
    bk = _stream(spark, root, "unit_bookings", booking_source, files_per_trigger)
    both = ev.select(
        F.struct(*ev.columns).alias("event"), F.lit(None).cast(bk.schema).alias("booking")
    ).unionByName(bk.select(F.lit(None).cast(ev.schema).alias("event"), F.struct(*bk.columns).alias("booking")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = written(batch, "arrivals")
        events = batch.where(F.col("event").isNotNull()).select("event.*")
        books = batch.where(F.col("booking").isNotNull()).select("booking.*")
        touched = []
        if not events.isEmpty():
            span = apply_event_batch(spark, events, batch_id, out, stations, conditions)
            if span is not None:
                touched.append(
                    span.select(F.explode(F.sequence("first_day", "last_day")).alias("production_day"), "station_id")
                )
        if not books.isEmpty():
            ins = apply_booking_batch(spark, books, batch_id, out, stations, work_orders)
            touched.append(ins.select(F.col("booking_day").alias("production_day"), "station_id"))
        if touched:
            pairs = touched[0] if len(touched) == 1 else touched[0].unionByName(touched[1])
            refresh_oee_days(spark, out, pairs)

    return _run(both, handle, f"{out}/_checkpoint/oee", interval)


def stream_oee_daily(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    event_source: str | None = None,
    booking_source: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Keep the midnight-split daily OEE current from landing events and
    bookings, revising every day a late row touches.

    Both landing streams feed one query (see :func:`oee_stream_query`), so
    the stored facts and the OEE table have a single writer; each
    micro-batch recomputes the station-days it touched from both stored
    facts.  Drains what has landed and returns the OEE table.
    """
    out = out or new_run_dir(spark, "stream_oee")
    oee_stream_query(spark, root, out, event_source, booking_source, files_per_trigger)
    events, stations, conditions, bookings, orders = (
        read_table(spark, root, t).limit(0)
        for t in ("condition_events", "stations", "machine_conditions", "unit_bookings", "work_orders")
    )
    none = oee.oee_daily_split(
        ingest.close_condition_events(events, stations, conditions), ingest.load_unit_bookings(bookings, stations, orders)
    )
    if not path_exists(spark, f"{out}/{OEE}"):
        return none  # no valid event has landed
    return stored_rows(spark, f"{out}/{OEE}", none).select(*none.columns)


def start_unit_bookings_stream(
    spark: SparkSession, root: str, out: str, interval: str = "1 minute", source: str | None = None
) -> StreamingQuery:
    """Run the booking load continuously, one micro-batch per
    ``interval``; stop it with ``query.stop()`` and restart it later with
    the same ``out`` to resume."""
    stations, work_orders = read_table(spark, root, "stations"), read_table(spark, root, "work_orders")

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_booking_batch(spark, batch, batch_id, out, stations, work_orders)

    return _run(_stream(spark, root, "unit_bookings", source, FILES_PER_TRIGGER), handle, f"{out}/_checkpoint/bookings", interval)


def start_condition_events_stream(
    spark: SparkSession, root: str, out: str, interval: str = "1 minute", source: str | None = None
) -> StreamingQuery:
    """Run the interval load continuously, one micro-batch per
    ``interval``; restartable from ``out``."""
    stations, conditions = read_table(spark, root, "stations"), read_table(spark, root, "machine_conditions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_event_batch(spark, batch, batch_id, out, stations, conditions)

    return _run(_stream(spark, root, "condition_events", source, FILES_PER_TRIGGER), handle, f"{out}/_checkpoint/events", interval)


def start_oee_stream(
    spark: SparkSession, root: str, out: str, interval: str = "1 minute", **sources
) -> StreamingQuery:
    """Run the daily OEE stream continuously, one micro-batch per
    ``interval``; restartable from ``out``."""
    return oee_stream_query(spark, root, out, interval=interval, **sources)
