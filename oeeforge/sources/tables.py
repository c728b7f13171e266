"""Landing tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Landing and master tables the jobs read, in the order audits list them.
LANDING_TABLES = (
    "condition_events",
    "unit_bookings",
    "quantity_reports",
    "measurements",
    "work_orders",
    "order_assignments",
    "stations",
    "line_stations",
    "machine_conditions",
    "failure_types",
    "failure_groups",
    "routing_steps",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    The read is lazy: Catalyst prunes columns and pushes filters into the
    Parquet scan of whatever the caller selects.
    """
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
