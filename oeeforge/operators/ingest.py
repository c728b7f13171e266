"""Ingestion: landing rows to typed, validated, de-duplicated facts.

Every loader validates references with semi joins against the master
tables (Spark broadcasts them when they are small and falls back to a
shuffle join when they are not), keeps the first arrival of each key with
a grouped ``min(struct(...))`` -- a partial aggregate, so a key repeated
millions of times is combined map-side instead of landing in one task --
and never drops a row for skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from oeeforge.functions import (
    elapsed_micros,
    exact_ratio,
    int_text,
    null_sentinel,
    parse_utc_text,
    station_name,
    utc_day,
)

INTERVAL_COLUMNS = [
    "event_time",
    "station_id",
    "condition_id",
    "end_time",
    "duration_seconds",
    "source_event_id",
    "condition_type",
]

BOOKING_COLUMNS = [
    "booking_id",
    "workorder_id",
    "station_id",
    "failed_id",
    "serial_number_id",
    "date_of_booking",
    "state",
    "mesure_id",
    "real_cycle_time",
    "type",
]

#: Width of the time buckets inside which a station's next start is looked
#: up with a window; the bucket's last row takes the next bucket's first
#: start.  Bounds the window partition of a busy station.
NEXT_START_BUCKET_SECONDS = 600


def first_by(order: list, carry: list[str]) -> Column:
    """``min`` over a struct that orders rows by ``order`` and then, among
    rows equal in it, prefers the copy with the most filled-in ``carry``
    fields (non-NULL before NULL, then the smaller value).  A partial
    aggregate: copies of one key are combined map-side."""
    fields = list(order)
    for c in carry:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    return F.min(F.struct(*fields))


def _ids(df: DataFrame, col: str = "id") -> DataFrame:
    return df.select(F.col(col).alias("_ref_id")).where(F.col("_ref_id").isNotNull()).distinct()


def _semi(df: DataFrame, ref: DataFrame, col: str, ref_col: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``col`` is an id of ``ref``.  A semi join keeps
    each row once whatever the repeats in ``ref``, so no distinct is
    needed."""
    ids = ref.select(F.col(ref_col).alias("_ref_id"))
    return df.join(ids, df[col] == ids["_ref_id"], "left_semi")


def parse_condition_events(events: DataFrame) -> DataFrame:
    """Typed view of landing condition events: UTC start and given end."""
    return events.select(
        F.col("id"),
        F.col("station_id").cast("bigint").alias("station_id"),
        F.col("condition_id").cast("bigint").alias("condition_id"),
        F.col("condition_type"),
        parse_utc_text("date_from").alias("event_time"),
        parse_utc_text("date_to").alias("given_end"),
        F.col("loaded_at"),
    )


def valid_condition_events(
    events: DataFrame, stations: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Parsed events with a start, a known station and a known condition."""
    p = parse_condition_events(events).where(F.col("event_time").isNotNull())
    p = _semi(p, stations, "station_id")
    return _semi(p, conditions, "condition_id")


def reject_condition_events(
    events: DataFrame, stations: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Landing rows the interval load rejects, unchanged, with a flag for
    each rule: no valid start, unknown or missing station, unknown or missing
    condition.  Repeated rows stay repeated."""
    known_stations = stations.select(F.col("id").alias("_station")).distinct()
    known_conditions = conditions.select(F.col("id").alias("_condition")).distinct()
    judged = events.join(known_stations, F.col("station_id") == F.col("_station"), "left").join(
        known_conditions, F.col("condition_id") == F.col("_condition"), "left"
    )
    return judged.select(
        *[events[c] for c in events.columns],
        parse_utc_text("date_from").isNull().alias("bad_start"),
        F.col("_station").isNull().alias("unknown_station"),
        F.col("_condition").isNull().alias("unknown_condition"),
    ).where("bad_start or unknown_station or unknown_condition")


INTERVAL_KEY = ["event_time", "station_id", "condition_id"]


def first_arrivals(valid: DataFrame, labels: bool = True) -> DataFrame:
    """One row per (start, station, condition): the earliest arrival, ties
    to the smallest source id, then to the copy with an end, then with a
    label.  Columns: the key, loaded_at, id, given_end and, with
    ``labels``, condition_type (without it the label column is not read,
    and the other values are those of the labelled load)."""
    carry = ["given_end", "condition_type"] if labels else ["given_end"]
    w = valid.groupBy(*INTERVAL_KEY).agg(first_by(["loaded_at", "id"], carry).alias("_w"))
    return w.select(*INTERVAL_KEY, "_w.loaded_at", "_w.id", *[f"_w.{c}" for c in carry])


def with_next_start(
    first: DataFrame, starts: DataFrame | None = None, bucket_seconds: int = NEXT_START_BUCKET_SECONDS
) -> DataFrame:
    """Adds ``next_start``: the station's next strictly later start among
    the rows (NULL for the last one).

    A range window over (station, time bucket) partitions finds the
    earliest later start inside the row's bucket; a bucket's last starts
    take the first start of the station's next non-empty bucket, from a
    window over the per-bucket minima (one row per station and bucket), so
    no window partition holds a whole station.  ``starts`` may give the rows
    before repeated ones were removed: their minima are the same and need no
    de-duplication.
    """

    def bucket() -> Column:
        return F.floor(F.unix_micros("event_time") / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")

    later = Window.partitionBy("station_id", "_bucket").orderBy("_us").rangeBetween(1, Window.unboundedFollowing)
    rows = first.select("*", bucket(), F.unix_micros("event_time").alias("_us"))
    rows = rows.withColumn("_next_in", F.min("event_time").over(later))
    minima = (
        (first if starts is None else starts)
        .groupBy("station_id", bucket())
        .agg(F.min("event_time").alias("_first"))
    )
    by_bucket = Window.partitionBy("station_id").orderBy("_bucket")
    after = minima.select("station_id", "_bucket", F.lead("_first").over(by_bucket).alias("_next_bucket"))
    return (
        rows.join(after, ["station_id", "_bucket"], "left")
        .withColumn("next_start", F.coalesce("_next_in", "_next_bucket"))
        .drop("_us", "_bucket", "_next_in", "_next_bucket")
    )


def close_first_arrivals(
    first: DataFrame, starts: DataFrame | None = None, bucket_seconds: int = NEXT_START_BUCKET_SECONDS
) -> DataFrame:
    """Close intervals of first-arrival rows (see :func:`first_arrivals`):
    the end is the given end, else the station's next strictly later start
    among the rows, else the start; the duration is elapsed seconds rounded
    half away from zero, at least 0."""
    closed = with_next_start(first, starts, bucket_seconds)
    end = F.coalesce(F.col("given_end"), F.col("next_start"), F.col("event_time"))
    secs = exact_ratio(elapsed_micros("event_time", end), F.lit(1_000_000), scale=0)
    label = ["condition_type"] if "condition_type" in first.columns else []
    return closed.select(
        "event_time",
        "station_id",
        "condition_id",
        end.alias("end_time"),
        F.greatest(secs, F.lit(0.0)).cast("int").alias("duration_seconds"),
        F.col("id").alias("source_event_id"),
        *label,
    )


def close_condition_events(
    events: DataFrame,
    stations: DataFrame,
    conditions: DataFrame,
    bucket_seconds: int = NEXT_START_BUCKET_SECONDS,
    labels: bool = True,
) -> DataFrame:
    """Closed, typed state intervals, one row per (start, station, condition).

    The end is the given ``date_to``, else the station's next strictly later
    start among valid rows, else the start itself.  ``duration_seconds`` is
    the elapsed time rounded half away from zero, never below 0 (a reversed
    interval keeps its end).  Of repeated keys the earliest arrival wins,
    ties to the smallest source id.  Without ``labels`` the output has no
    ``condition_type`` and the label column is not read.  De-duplicating
    before closing is
    equivalent (a key's copies share its start) and keeps copies of a hot
    key out of the later joins.
    """
    valid = valid_condition_events(events, stations, conditions)
    return close_first_arrivals(first_arrivals(valid, labels), valid, bucket_seconds)


def with_start_day(intervals: DataFrame) -> DataFrame:
    """Adds ``start_day``, the UTC date of ``event_time``."""
    return intervals.withColumn("start_day", utc_day("event_time"))


def _cycle_text(c: str) -> Column:
    return null_sentinel(c)


def _valid_bookings(bookings: DataFrame, stations: DataFrame, work_orders: DataFrame):
    b = bookings.where(F.col("date_of_booking").isNotNull())
    b = _semi(b, stations, "station_id")
    wo = _ids(work_orders).withColumn("_wo", F.lit(True))
    # Bookings without an order match none; their own ids spread them over the join's tasks.
    order = F.coalesce("workorder_id", F.col("id").cast("bigint"))
    b = b.join(wo, (order == F.col("_ref_id")) & F.col("workorder_id").isNotNull(), "left")
    return b.where(F.col("workorder_id").isNull() | F.col("_wo").isNotNull()).drop(
        "_ref_id", "_wo"
    )


#: Payload columns of a booking, in tie-break order: among copies of one key
#: with the same arrival time and state, the copy with a booking time wins,
#: then one with a cycle time, then one with a failure id, and so on.  A
#: load that needs only a prefix of this list reads only those columns and
#: still picks the same values.
BOOKING_PAYLOAD = [
    "date_of_booking",
    "real_cycle_time",
    "failed_id",
    "workorder_id",
    "serial_number_id",
    "mesure_id",
    "type",
]

BOOKING_KEY = ["booking_id", "station_id"]


def load_unit_bookings(
    bookings: DataFrame,
    stations: DataFrame,
    work_orders: DataFrame,
    columns: list[str] | None = None,
    arrival: bool = False,
) -> DataFrame:
    """Typed booking fact keyed by (booking_id, station_id).

    Keeps rows with a booking time, a known station and an order that is
    NULL or known.  Per key the earliest arrival wins, ties to the smallest
    state text (NULL last), then to the most complete copy
    (:data:`BOOKING_PAYLOAD` order).  The cycle time is trimmed, blanks and
    ``'NULL'`` become NULL, and the number is rounded half away from zero to
    2 places; every other text column is copied as it is.

    ``columns`` limits the output to the key, the state and the payload
    prefix covering the columns asked for, so a KPI that needs the state
    and the booking time does not read serial numbers; the values it gets
    are those of the full load.  ``arrival`` adds ``loaded_at``, by which
    :func:`first_bookings` merges loads of separate batches.
    """
    if columns is None:
        payload = BOOKING_PAYLOAD
    else:
        last = max([BOOKING_PAYLOAD.index(c) for c in columns if c in BOOKING_PAYLOAD], default=0)
        payload = BOOKING_PAYLOAD[: last + 1]
    v = _valid_bookings(bookings, stations, work_orders)
    first = v.groupBy(F.col("id").alias("booking_id"), "station_id").agg(
        first_by(["loaded_at", F.col("state").isNull().alias("_state_null"), "state"], payload).alias("_w")
    )
    ct = _cycle_text("_w.real_cycle_time").try_cast("decimal(38,18)")
    out = {
        "booking_id": F.col("booking_id"),
        "workorder_id": F.col("_w.workorder_id"),
        "station_id": F.col("station_id"),
        "failed_id": F.col("_w.failed_id"),
        "serial_number_id": F.col("_w.serial_number_id"),
        "date_of_booking": F.col("_w.date_of_booking"),
        "state": F.col("_w.state"),
        "mesure_id": F.col("_w.mesure_id"),
        "real_cycle_time": F.round(ct, 2).cast("decimal(10,2)"),
        "type": F.col("_w.type"),
    }
    keep = [c for c in BOOKING_COLUMNS if c in ("booking_id", "station_id", "state") or c in payload]
    when = [F.col("_w.loaded_at").alias("loaded_at")] if arrival else []
    return first.select(*[out[c].alias(c) for c in keep], *when)


def first_bookings(loaded: DataFrame) -> DataFrame:
    """One row per key of typed bookings with ``loaded_at``: the row that a
    single load of everything keeps."""
    first = loaded.groupBy(*BOOKING_KEY).agg(
        first_by(["loaded_at", F.col("state").isNull().alias("_state_null"), "state"], BOOKING_PAYLOAD).alias("_w")
    )
    return first.select(*[c if c in BOOKING_KEY else F.col(f"_w.{c}").alias(c) for c in [*BOOKING_COLUMNS, "loaded_at"]])


def reject_unit_bookings(
    bookings: DataFrame, stations: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Landing booking rows the booking load rejects, with a reason."""
    st = _ids(stations).withColumn("_st", F.lit(True))
    wo = _ids(work_orders).withColumn("_wo", F.lit(True))
    b = bookings.join(st, bookings.station_id == st._ref_id, "left").drop("_ref_id")
    # Bookings without an order match none; their own ids spread them over the join's tasks.
    order = F.coalesce("workorder_id", F.col("id").cast("bigint"))
    b = b.join(wo, (order == F.col("_ref_id")) & F.col("workorder_id").isNotNull(), "left").drop("_ref_id")
    reason = (
        F.when(F.col("date_of_booking").isNull(), "missing booking time")
        .when(F.col("_st").isNull(), "unknown station")
        .when(F.col("workorder_id").isNotNull() & F.col("_wo").isNull(), "unknown work order")
    )
    return b.withColumn("reject_reason", reason).where(
        F.col("reject_reason").isNotNull()
    ).drop("_st", "_wo")


def load_bookings_lenient(bookings: DataFrame) -> DataFrame:
    """Lenient booking load: any row with a time and a station, one row per
    booking id (earliest arrival, then smallest station, then smallest
    state with NULL last); no reference checks.  Cycle time as a double."""
    b = bookings.where(
        F.col("date_of_booking").isNotNull() & F.col("station_id").isNotNull()
    )
    first = b.groupBy("id").agg(
        first_by(
            ["loaded_at", "station_id", F.col("state").isNull().alias("_state_null"), "state"],
            ["workorder_id", "failed_id", "date_of_booking", "real_cycle_time"],
        ).alias("_w")
    )
    return first.select(
        "id",
        F.col("_w.workorder_id").alias("workorder_id"),
        F.col("_w.station_id").alias("station_id"),
        F.col("_w.failed_id").alias("failed_id"),
        F.col("_w.date_of_booking").alias("date_of_booking"),
        F.col("_w.state").alias("state"),
        _cycle_text("_w.real_cycle_time").try_cast("double").alias("real_cycle_time"),
    )


WORK_ORDER_COLUMNS = [
    "id",
    "workorder_no",
    "workorder_type",
    "part_number",
    "workorder_qty",
    "startdate",
    "deliverydate",
    "status",
    "workorder_state",
    "site_id",
    "workorder_desc",
]


def load_work_orders(work_orders: DataFrame) -> DataFrame:
    """Typed work orders, one row per id (a whole input row, cleaned).

    Text dates (``YYYY-MM-DD HH:MM:SS+00``) are parsed as UTC with blanks and
    ``'NULL'`` as missing; the site id is trimmed to an integer.
    """
    typed = work_orders.select(
        "id",
        "workorder_no",
        "workorder_type",
        "part_number",
        "workorder_qty",
        parse_utc_text("startdate").alias("startdate"),
        parse_utc_text("deliverydate").alias("deliverydate"),
        "status",
        "workorder_state",
        int_text(null_sentinel("site_id")).alias("site_id"),
        "workorder_desc",
    )
    rest = [c for c in WORK_ORDER_COLUMNS if c != "id"]
    one = typed.groupBy("id").agg(first_by([], rest).alias("_w"))
    return one.select("id", *[F.col(f"_w.{c}").alias(c) for c in rest])


def load_order_assignments(
    assignments: DataFrame, work_orders: DataFrame, stations: DataFrame
) -> DataFrame:
    """Assignments whose order and station both exist, one row per id."""
    a = _semi(assignments, work_orders, "workorder_id")
    a = _semi(a, stations, "station_id")
    return a.select("id", "workorder_id", "station_id", "state")


def load_failure_types(
    failure_types: DataFrame, failure_groups: DataFrame, sites: tuple[int, ...] = (1, 2, 3)
) -> DataFrame:
    """Failure types with an existing group and a NULL or known site.

    A true NULL site passes; an empty or ``'NULL'`` text site is rejected.
    The site becomes its integer value.
    """
    ft = _semi(failure_types, failure_groups, "failure_group_id")
    site = int_text("site_id")
    ft = ft.where(F.col("site_id").isNull() | site.isin(*sites))
    return ft.select(
        "failure_type_id",
        "failure_type_code",
        "failure_type_desc",
        F.when(F.col("site_id").isNull(), F.lit(None).cast("bigint"))
        .otherwise(site)
        .alias("site_id"),
        "failure_group_id",
    ).dropDuplicates(["failure_type_id"])


def load_dimension(
    src: DataFrame, columns: dict[str, str], key: str = "id", defaults: dict | None = None
) -> DataFrame:
    """Project a landing master table into a typed dimension.

    ``columns`` maps output names to Spark types (cast strictly, so bad
    data is not hidden); ``defaults`` fills NULLs or adds missing columns
    (an ``is_active`` flag, an audit time).  One row per ``key``.
    """
    defaults = defaults or {}
    cols = []
    for name, dtype in columns.items():
        c = F.col(name).cast(dtype) if name in src.columns else F.lit(None).cast(dtype)
        if name in defaults:
            c = F.coalesce(c, F.lit(defaults[name]).cast(dtype))
        cols.append(c.alias(name))
    return src.select(*cols).dropDuplicates([key])


def load_station_dimension(stations: DataFrame) -> DataFrame:
    """Typed station dimension: active flag defaulting to true and the
    display name every report uses."""
    return stations.select(
        "id",
        "machine_group_id",
        "name",
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        station_name("name", "id").alias("station_name"),
    ).dropDuplicates(["id"])


def station_names(stations: DataFrame) -> DataFrame:
    """(station_id, _n): the stored name of each station, for joining
    display names onto KPI rows (see :func:`oeeforge.functions.station_name`)."""
    return stations.select(F.col("id").alias("station_id"), F.col("name").alias("_n")).dropDuplicates(["station_id"])
