"""Properties that hold for any input: slices add up, shares accumulate,
results do not depend on partitioning."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff_rows, rows_of_spark
from oeeforge.functions import elapsed_micros
from oeeforge.operators import oee
from oeeforge.plans import reports
from oeeforge.plans.context import Landing


def test_day_slices_sum_to_each_interval(spark, sf001):
    iv = Landing(spark, sf001).intervals_by_id
    s = oee.split_intervals_by_day(iv).groupBy("station_id", "condition_id", "source_event_id").agg(
        F.sum("slice_micros").alias("s")
    )
    whole = iv.where(F.col("end_time") > F.col("event_time")).select(
        "station_id", "condition_id", F.col("source_event_id"), elapsed_micros("event_time", "end_time").alias("w")
    )
    bad = whole.join(s, ["station_id", "condition_id", "source_event_id"], "full").where(
        ~F.col("w").eqNullSafe(F.col("s"))
    )
    assert bad.count() == 0


def test_cumulative_shares_never_fall(spark, sf001):
    for name, part, order in (
        ("pareto_daily_mixed", ["station_id", "production_day"], "pareto_rank"),
        ("pareto_daily_states", ["station_id", "production_day"], "pareto_rank"),
    ):
        p = getattr(reports, name)(spark, sf001)
        w = Window.partitionBy(*part)
        # reversed intervals give negative losses; the property is for days without them
        p = p.withColumn("_neg", F.max(F.when(F.col("loss_hours") < 0, 1).otherwise(0)).over(w)).where("_neg = 0")
        p = p.where(F.col("cumulative_pct").isNotNull())
        p = p.withColumn("_prev", F.lag("cumulative_pct").over(w.orderBy(order)))
        assert p.where(F.col("cumulative_pct") < F.col("_prev")).count() == 0, name


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = {n: rows_of_spark(getattr(reports, n)(spark, sf001)) for n in ("oee_daily_split", "pareto_daily_states", "ingest_condition_events")}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        for n, rows in a.items():
            problems = diff_rows(rows, rows_of_spark(getattr(reports, n)(spark, sf001)))
            assert not problems, n + "\n" + "\n".join(problems)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
