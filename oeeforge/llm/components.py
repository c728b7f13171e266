"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeeforge.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b: long), where the
    label is the smallest node of its component.

    Each round gives every node the smallest label among its neighbours,
    then the label of that label, so chains shorten by half; it ends when no
    label changes.  All steps are joins and minima with partial aggregates:
    a node with millions of edges is no hot spot.
    """
    both = written(
        edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().toDF("node", "other"), "edges"
    )
    labels = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("other"), "label"), "other")
            .groupBy("node")
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        new = written(
            lower.join(jump, "near", "left").select(
                "node", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("changed")
            ),
            "labels",
        )
        labels = new.select("node", "label")
        if new.where("changed").isEmpty():
            return labels
