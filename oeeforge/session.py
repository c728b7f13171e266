"""A SparkSession configured for the KPI jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "oeeforge", shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution, UTC session time and no web UI.

    Results do not depend on the session time zone (days are UTC days by
    construction); UTC only makes displayed timestamps read as stored.
    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to
    the data (AQE coalesces small partitions and splits skewed ones).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
