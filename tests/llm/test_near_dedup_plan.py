"""Ids of all documents are never sent to every task."""

from oeeforge.llm import near_dedup


def test_buckets_do_not_broadcast_the_ids_of_all_texts(spark, monkeypatch):
    plans = {}

    def recorded(df, name, write=near_dedup.written):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(near_dedup, "written", recorded)
    # made-up texts, two of them equal
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "u v w x y z")], "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 3}
    assert "SortMergeJoin" in plans["buckets"] and "Broadcast" not in plans["buckets"]
