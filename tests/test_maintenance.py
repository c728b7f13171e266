"""Row-level changes as DataFrame transformations, and table publishing."""

import datetime as dt

from pyspark.sql import functions as F

from oeeforge.operators.ingest import load_dimension
from oeeforge.operators.taxonomy import seed_lookups
from oeeforge.plans import reports
from oeeforge.sources import add_column_if_absent, delete_using, update_from, update_where


def _t(spark):
    return spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, None, 30)], "id long, s string, v long")


def test_update_where_sees_old_row(spark):
    out = update_where(_t(spark), F.col("v") >= 20, {"v": F.col("v") + 1, "s": F.concat(F.col("s"), F.col("v").cast("string"))})
    assert sorted(out.collect()) == sorted([(1, "a", 10), (2, "b20", 21), (3, None, 31)])


def test_update_from_keeps_unmatched(spark):
    src = spark.createDataFrame([(2, "B"), (3, None)], "id long, name string")
    out = update_from(_t(spark), src, ["id"], {"s": "name"})
    assert sorted(out.collect(), key=lambda r: r.id) == [(1, "a", 10), (2, "B", 20), (3, None, 30)]


def test_delete_using_and_add_column(spark):
    out = delete_using(_t(spark), spark.createDataFrame([(2,), (None,)], "id long"), ["id"])
    assert sorted(r.id for r in out.collect()) == [1, 3]
    assert add_column_if_absent(out, "note", "string").columns[-1] == "note"
    assert add_column_if_absent(out, "v", "string").columns == out.columns


def test_load_dimension_defaults_and_dedup(spark):
    src = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, None, False)], "id long, name string, is_active boolean")
    d = load_dimension(src, {"id": "bigint", "name": "string", "is_active": "boolean", "loaded": "date"},
                       defaults={"is_active": True, "loaded": dt.date(2026, 1, 1)})
    rows = sorted(d.collect())
    assert rows == [(1, "x", True, dt.date(2026, 1, 1)), (2, None, False, dt.date(2026, 1, 1))]


def test_seed_lookups(spark):
    classes, rates = seed_lookups(spark)
    assert classes.count() == 13 and rates.count() == 13
    assert classes.where("condition_id = 17").first().is_run


def test_publish_views(spark, sf001):
    names = reports.publish_views(spark, sf001, ["production_by_day", "quality_by_station"])
    assert spark.sql("SELECT count(*) FROM production_by_day").first()[0] > 0
    assert set(names) <= set(reports.report_names())
