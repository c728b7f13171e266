"""Work orders, schedule adherence and routing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeeforge.functions import exact_ratio, utc_day


def _as_of(as_of) -> Column:
    return F.lit(as_of or _dt.date.today()).cast("date")


def workorder_station(orders: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row per assignment with the order's number, quantity, dates,
    status and the station."""
    o = orders.select(
        F.col("id").alias("workorder_id"), "workorder_no", "workorder_qty", "startdate", "deliverydate", "status"
    )
    a = assignments.select(F.col("id").alias("assignment_id"), "workorder_id", "station_id")
    return a.join(o, "workorder_id", "inner").select(
        "assignment_id",
        "workorder_id",
        "workorder_no",
        "workorder_qty",
        "startdate",
        "deliverydate",
        "status",
        "station_id",
    )


def planning_respect(wo_station: DataFrame, as_of=None) -> DataFrame:
    """Per station: assignments, those due on or after ``as_of`` (on time)
    and before it (delayed); order status is ignored and a missing due
    date is neither."""
    d = utc_day("deliverydate")
    ref = _as_of(as_of)
    a = wo_station.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(d >= ref).alias("orders_on_time"),
        F.count_if(d < ref).alias("delayed_orders"),
    )
    return a.select(
        "station_id",
        "total_orders",
        "orders_on_time",
        "delayed_orders",
        exact_ratio(F.col("orders_on_time"), F.col("total_orders"), times=100).alias("planning_respect_pct"),
    )


def planning_respect_global(respect: DataFrame) -> DataFrame:
    """One row: number of stations, on-time and delayed totals and the
    on-time share of all assignments."""
    a = respect.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("orders_on_time").cast("bigint").alias("total_on_time"),
        F.sum("delayed_orders").cast("bigint").alias("total_delayed"),
        F.sum("total_orders").alias("_n"),
    )
    return a.select(
        "total_orders",
        "total_on_time",
        "total_delayed",
        exact_ratio(F.col("total_on_time"), F.col("_n"), times=100).alias("global_planning_respect_pct"),
    )


def planning_status(wo_station: DataFrame, as_of=None) -> DataFrame:
    """Per assignment: ON_TIME when due on or after ``as_of``, else DELAYED
    (also without a due date), and the days late."""
    d = utc_day("deliverydate")
    ref = _as_of(as_of)
    on_time = F.coalesce(d >= ref, F.lit(False))
    return wo_station.select(
        "assignment_id",
        "workorder_id",
        "workorder_no",
        "station_id",
        "workorder_qty",
        "startdate",
        "deliverydate",
        "status",
        F.when(on_time, "ON_TIME").otherwise("DELAYED").alias("planning_status"),
        F.when(d < ref, F.datediff(ref, d)).otherwise(0).cast("int").alias("delay_days"),
    )


def workorder_attainment(orders: DataFrame, assignments: DataFrame, qty: DataFrame) -> DataFrame:
    """Per assigned order, output and quality of its latest quantity report
    (greatest time, NULL last, then greatest id) and attainment against the
    planned quantity.  The latest report is a grouped ``max_by``, combined
    map-side, not a window over all reports of an order."""
    key = F.struct(
        F.col("event_time").isNotNull().alias("has_time"), F.col("event_time"), F.col("quality_id")
    )
    latest = qty.where(F.col("workorder_id").isNotNull()).groupBy("workorder_id").agg(
        F.max_by(F.struct("total_qty", "scrap_qty", "rework_qty"), key).alias("_r")
    )
    assigned = assignments.select("workorder_id").distinct()
    o = orders.select(F.col("id").alias("workorder_id"), "workorder_no", "workorder_qty")
    j = o.join(assigned, "workorder_id", "left_semi").join(latest, "workorder_id", "inner")
    t, s, r = F.col("_r.total_qty"), F.col("_r.scrap_qty"), F.col("_r.rework_qty")
    good = t - s - r
    return j.select(
        "workorder_id",
        "workorder_no",
        "workorder_qty",
        t.alias("actual_qty"),
        s.alias("scrap_qty"),
        r.alias("rework_qty"),
        good.cast("int").alias("good_qty"),
        exact_ratio(good, t, times=100).alias("quality_rate_pct"),
        exact_ratio(t.cast("decimal(38,3)") * 1000, F.col("workorder_qty") * 1000, times=100).alias(
            "attainment_pct"
        ),
    )


def routing_overview(orders: DataFrame, routing_steps: DataFrame) -> DataFrame:
    """Each work order with every step of its part's current workplan."""
    steps = routing_steps.where(F.coalesce(F.col("is_current"), F.lit(False)))
    o = orders.select(
        F.col("id").alias("workorder_id"), "workorder_no", "part_number", "workorder_qty", "deliverydate"
    )
    return o.join(steps, "part_number", "inner").select(
        "workorder_id",
        "workorder_no",
        "part_number",
        "workorder_qty",
        "deliverydate",
        "workplan_id",
        "workplan_version",
        "part_desc",
        "part_type",
        "part_group",
        "workstep_id",
        "workstep_no",
        "step",
        "step_desc",
        "setup_time",
        "te_person",
        "te_machine",
        "time_unit",
    )


def latest_first(df: DataFrame, n: int = 20, station_id=None) -> DataFrame:
    """The ``n`` most recent daily rows (day descending, station
    ascending), optionally of one station."""
    if station_id is not None:
        df = df.where(F.col("station_id") == station_id)
    return df.orderBy(F.col("production_day").desc(), F.col("station_id").asc()).limit(n)

