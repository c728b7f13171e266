"""Isolation forest over station-day KPI vectors.

Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008).  MLlib has no
isolation forest, so the trees are grown and applied with NumPy inside
Spark tasks:

1. every row draws, per tree, a uniform number from a hash of its key, the
   tree and the seed; a tree keeps rows under a small acceptance rate, so
   each tree sees an independent sub-sample of about ``oversample`` times
   ``sample_size`` rows;
2. ``groupBy(tree).applyInPandas`` grows one tree per group from its
   ``sample_size`` lowest draws -- a group never holds more than its
   sample;
3. the forest (at most ``2·sample_size`` nodes per tree, a proven bound)
   is broadcast and every partition is scored with ``mapInPandas``.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql import functions as F

NODE_SCHEMA = "tree int, node int, feature int, split double, left int, right int, leaf_path double"


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful BST search over n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, 0.0])
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes[me][4] = depth + average_path(len(idx))
            return me
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            nodes[me][4] = depth + average_path(len(idx))
            return me
        f = int(rng.choice(usable))
        split = float(rng.uniform(lo[f], hi[f]))
        left = idx[sub[:, f] < split]
        right = idx[sub[:, f] >= split]
        nodes[me][0], nodes[me][1] = f, split
        nodes[me][2] = build(left, depth + 1)
        nodes[me][3] = build(right, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def _grower(feature_cols: list[str], sample_size: int, seed: int):
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        pdf = pdf.sort_values("_u", kind="mergesort").head(sample_size)
        x = pdf[feature_cols].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        nodes = _grow(x, rng, max_depth)
        return pd.DataFrame(
            {
                "tree": tree,
                "node": np.arange(len(nodes), dtype="int32"),
                "feature": [n[0] for n in nodes],
                "split": [n[1] for n in nodes],
                "left": [n[2] for n in nodes],
                "right": [n[3] for n in nodes],
                "leaf_path": [n[4] for n in nodes],
            }
        ).astype({"feature": "int32", "left": "int32", "right": "int32", "tree": "int32"})

    return grow


def _scorer(feature_cols: list[str], forest_bc, c_n: float):
    def score(batches):
        forest = forest_bc.value
        for pdf in batches:
            x = pdf[feature_cols].to_numpy(dtype=float)
            total = np.zeros(len(x))
            for feat, split, left, right, leaf in forest:
                idx = np.zeros(len(x), dtype=np.int64)
                active = feat[idx] >= 0
                while active.any():
                    f = feat[idx[active]]
                    v = x[np.flatnonzero(active), f]
                    go_left = v < split[idx[active]]
                    nxt = np.where(go_left, left[idx[active]], right[idx[active]])
                    idx[active] = nxt
                    active = feat[idx] >= 0
                total += leaf[idx]
            mean_path = total / max(len(forest), 1)
            out = pdf.copy()
            out["anomaly_score"] = np.power(2.0, -mean_path / c_n) if c_n > 0 else 0.5
            yield out

    return score


def isolation_forest(
    features: DataFrame,
    feature_cols: list[str],
    key_cols: list[str],
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
    threshold: float = 0.6,
    oversample: float = 3.0,
) -> DataFrame:
    """Anomaly score in (0, 1] and ``is_anomaly`` (score > ``threshold``)
    for every row of ``features``.  NULL features are replaced by the
    column mean.  The result depends only on the data and ``seed``."""
    spark = features.sparkSession
    # Ship this module's tree code to the Python workers with the tasks, so
    # the workers need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    means = features.agg(*[F.avg(c).alias(c) for c in feature_cols]).first()
    work = [f"_f{i}" for i in range(len(feature_cols))]
    filled = features.select(
        "*",
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(float(means[c] or 0.0))).alias(w)
            for c, w in zip(feature_cols, work)
        ],
    )
    n_rows = filled.count()
    if n_rows == 0:
        return features.select(
            "*", F.lit(None).cast("double").alias("anomaly_score"), F.lit(False).alias("is_anomaly")
        )
    psi = min(sample_size, n_rows)
    rate = min(1.0, oversample * psi / n_rows)
    key = F.concat_ws("|", *[F.col(k).cast("string") for k in key_cols])
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(n_trees - 1)),
        lambda t: F.struct(
            t.alias("_tree"),
            (F.pmod(F.xxhash64(key, t, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)).alias("_u"),
        ),
    )
    picked = filled.select(*work, F.explode(F.filter(draws, lambda d: d["_u"] < rate)).alias("_d"))
    picked = picked.select(*work, "_d._tree", "_d._u")
    nodes = picked.groupBy("_tree").applyInPandas(_grower(work, psi, seed), NODE_SCHEMA)
    pdf = nodes.toPandas().sort_values(["tree", "node"])
    forest = []
    for _, t in pdf.groupby("tree"):
        forest.append(
            (
                t["feature"].to_numpy(np.int64),
                t["split"].to_numpy(float),
                t["left"].to_numpy(np.int64),
                t["right"].to_numpy(np.int64),
                t["leaf_path"].to_numpy(float),
            )
        )
    bc = spark.sparkContext.broadcast(forest)
    out_schema = StructType(filled.schema.fields + [StructField("anomaly_score", DoubleType())])
    scored = filled.mapInPandas(_scorer(work, bc, average_path(psi)), out_schema).drop(*work)
    return scored.withColumn("is_anomaly", F.col("anomaly_score") > threshold)


def station_day_features(overview: DataFrame, quality: DataFrame, downtime: DataFrame) -> DataFrame:
    """Station-day vectors: daily OEE, defect rate and downtime minutes
    with the station's lifetime MTBF and MTTR."""
    dq = quality.select("production_day", "station_id", "defect_rate_pct")
    dd = downtime.groupBy("production_day", "station_id").agg(
        F.sum("downtime_minutes").alias("downtime_minutes")
    )
    return (
        overview.select("production_day", "station_id", "station_name", "oee_pct", "mtbf_hours", "mttr_hours")
        .join(dq, ["production_day", "station_id"], "left")
        .join(dd, ["production_day", "station_id"], "left")
        .select(
            "production_day",
            "station_id",
            "station_name",
            "oee_pct",
            "defect_rate_pct",
            F.coalesce("downtime_minutes", F.lit(0.0)).alias("downtime_minutes"),
            "mtbf_hours",
            "mttr_hours",
        )
    )


IFOREST_FEATURES = ["oee_pct", "defect_rate_pct", "downtime_minutes", "mtbf_hours", "mttr_hours"]
