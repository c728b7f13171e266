"""Reports with parameters for SQL users.

:func:`publish_functions` registers table functions, so that a query names
the date, the station or the number of rows itself::

    SELECT * FROM planning_respect(DATE'2026-03-01') WHERE planning_respect_pct < 90
    SELECT * FROM kpi_preview(10, station_id => 4)

They read temporary views of the facts behind the reports.  Spark inlines
both into the calling query, whose filters and columns reach the scans.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oeeforge.functions import utc_day
from oeeforge.plans.context import Landing


def _ratio(num: str, den: str, times: int) -> str:
    """``times * num / den``, rounded half away from zero to 2 places; NULL
    without a denominator.  Written out, as Spark doesn't expand functions
    inside nested table functions."""
    whole = f"CAST({num} AS DECIMAL(20,0)) * {200 * times} + {den}"
    return f"CAST(({whole}) DIV (NULLIF({den}, 0) * CAST(2 AS DECIMAL(1,0))) AS DOUBLE) / 100"


FUNCTIONS = {
    "planning_respect": f"""(as_of DATE COMMENT 'assignments due before this day are late')
        RETURNS TABLE (station_id BIGINT, total_orders BIGINT, orders_on_time BIGINT, delayed_orders BIGINT,
                       planning_respect_pct DOUBLE)
        COMMENT 'Schedule adherence of each station on a day'
        RETURN SELECT station_id, orders, on_time, late, {_ratio("on_time", "orders", 100)}
               FROM (SELECT station_id, count(*) AS orders, count_if(on_time) AS on_time, count_if(late) AS late
                     FROM (SELECT station_id, due_day >= as_of AS on_time, due_day < as_of AS late FROM assigned_orders)
                     GROUP BY station_id)""",
    "planning_respect_global": f"""(as_of DATE)
        RETURNS TABLE (total_orders BIGINT, total_on_time BIGINT, total_delayed BIGINT,
                       global_planning_respect_pct DOUBLE)
        COMMENT 'Schedule adherence of the plant on a day'
        RETURN SELECT stations, on_time, late, {_ratio("on_time", "orders", 100)}
               FROM (SELECT count(*) AS stations, sum(orders_on_time) AS on_time, sum(delayed_orders) AS late,
                            sum(total_orders) AS orders
                     FROM planning_respect(as_of))""",
    "planning_status": f"""(as_of DATE)
        RETURNS TABLE (assignment_id BIGINT, workorder_id BIGINT, workorder_no STRING, station_id BIGINT,
                       workorder_qty DECIMAL(14,3), startdate TIMESTAMP, deliverydate TIMESTAMP, status STRING,
                       planning_status STRING, delay_days INT)
        COMMENT 'Whether each assigned order is on time on a day, and the days it is late'
        RETURN SELECT assignment_id, workorder_id, workorder_no, station_id, workorder_qty, startdate, deliverydate,
                      status, IF(due_day >= as_of, 'ON_TIME', 'DELAYED'),
                      IF(due_day < as_of, datediff(as_of, due_day), 0)
               FROM assigned_orders""",
    "day_duration_audit": f"""(station_id BIGINT, day DATE COMMENT 'UTC day on which the intervals start')
        RETURNS TABLE (interval_count BIGINT, total_seconds BIGINT, total_hours DOUBLE, max_seconds INT)
        COMMENT 'Recorded state time of one station and day'
        RETURN SELECT count(*), sum(duration_seconds), {_ratio("sum(duration_seconds)", "3600", 1)}, max(duration_seconds)
               FROM state_intervals AS i
               WHERE i.station_id = day_duration_audit.station_id AND i.start_day = day_duration_audit.day""",
    "kpi_preview": f"""(n INT DEFAULT 20, station_id BIGINT DEFAULT NULL COMMENT 'all stations if NULL')
        RETURNS TABLE (production_day DATE, station_id BIGINT, availability_pct DOUBLE, performance_pct DOUBLE,
                       quality_pct DOUBLE, oee_pct DOUBLE, station_name STRING)
        COMMENT 'The latest rows of the daily OEE'
        RETURN SELECT production_day, station_id, availability_pct, performance_pct, quality_pct, oee_pct, station_name
               FROM (SELECT d.*, row_number() OVER (ORDER BY d.production_day DESC, d.station_id) AS nth
                     FROM oee_daily AS d
                     WHERE kpi_preview.station_id IS NULL OR d.station_id = kpi_preview.station_id)
               WHERE nth <= kpi_preview.n""",
}


def publish_functions(spark: SparkSession, root: str) -> list[str]:
    """Register (or replace) the report functions over the landing tables of
    ``root`` in this session; returns their names."""
    t = Landing(spark, root)
    t.wo_station.withColumn("due_day", utc_day("deliverydate")).createOrReplaceTempView("assigned_orders")
    t.intervals_by_id.withColumn("start_day", utc_day("event_time")).createOrReplaceTempView("state_intervals")
    t.oee_ideal.createOrReplaceTempView("oee_daily")
    for name, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(FUNCTIONS)


def publish_sql_reports(
    spark: SparkSession,
    root: str,
    as_of: dt.date = dt.date(2026, 3, 1),
    station_id: int = 1,
    day: dt.date = dt.date(2026, 1, 19),
    n: int = 20,
) -> DataFrame:
    """Publish the report functions and call each once: its name and how many
    rows it gives for the arguments."""
    publish_functions(spark, root)
    calls = {
        "planning_respect": "(:as_of)",
        "planning_respect_global": "(:as_of)",
        "planning_status": "(:as_of)",
        "day_duration_audit": "(:station_id, :day)",
        "kpi_preview": "(:n, :station_id)",
    }
    args = {"as_of": as_of, "station_id": station_id, "day": day, "n": n}
    rows = [
        spark.sql(f"SELECT * FROM {name}{call}", args={k: v for k, v in args.items() if f":{k}" in call})
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report_name"), "row_count")
        for name, call in calls.items()
    ]
    return reduce(DataFrame.unionByName, rows)
