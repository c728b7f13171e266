"""Approximate nearest neighbours by learned partitions.

A sample of the vectors is linked to its nearest neighbours, and the graph
is cut into parts of equal size with few links between them.  A small
classifier learns which part a vector's neighbours lie in.  It places every
vector of the table in its likeliest part, and sends each query to its
several likeliest parts, where all vectors are compared exactly.

Work is dealt out by (part, block): a part larger than a block's size is
spread over several blocks, and so are its queries, so neither a popular part
nor thousands of copies of one vector meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oeeforge.llm.storage import written


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that rates the parts for a vector."""

    layers: tuple[np.ndarray, ...]

    def rate(self, vectors: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        hidden = np.maximum(vectors / np.maximum(length, 1e-30) @ first + first_bias, 0)
        return hidden @ second + second_bias


def neighbour_graph(vectors: np.ndarray, links: int, asked: np.ndarray | None = None) -> np.ndarray:
    """Numbers of the ``links`` vectors with the largest inner product with
    each of ``asked``, or with each vector itself, which is left out."""
    out = []
    for at in range(0, len(vectors if asked is None else asked), 256):
        near = -((vectors if asked is None else asked)[at : at + 256] @ vectors.T)
        if asked is None:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = np.inf
        out.append(np.argpartition(near, links - 1, axis=1)[:, :links].astype(np.int32))
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Part of each node, with parts of about equal size.

    Starts from cuts along directions of the vectors, then moves nodes to the
    part that most of their neighbours are in, most eager first, while it
    has room."""
    n = len(graph)
    room = int(np.ceil(n / parts * 1.05))
    part = np.zeros(n, np.int64)
    for level in range(int(np.log2(parts))):
        for p in range(2**level):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(centred @ direction, kind="stable")[len(own) // 2 :]]] += 2**level
    source, target = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (source, part[target]), 1.0)
        np.add.at(votes, (target, part[source]), 1.0)
        gain = votes.max(1) - votes[np.arange(n), part]
        size = np.bincount(part, minlength=parts)
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            to = int(votes[i].argmax())
            if size[to] < room:
                size[part[i]] -= 1
                size[to] += 1
                part[i] = to
                moved += 1
        if not moved:
            break
    return part


def learn_router(vectors: np.ndarray, parts: int, links: int = 16, hidden: int = 128, epochs: int = 30) -> Router:
    """Fit the classifier to the parts of each vector and its neighbours."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    width = vectors.shape[1]
    rng = np.random.default_rng(7)
    layers = [rng.normal(0, (2 / width) ** 0.5, (width, hidden)) * width**0.5 / 4, np.zeros(hidden), np.zeros((hidden, parts)), np.zeros(parts)]
    if parts == 1 or len(vectors) <= max(links, parts):
        return Router(tuple(layers))
    graph = neighbour_graph(vectors, links)
    part = balanced_parts(graph, vectors, parts)
    goal = np.zeros((len(vectors), parts))
    np.add.at(goal, (np.repeat(np.arange(len(vectors)), links), part[graph.ravel()]), 0.5 / links)
    goal[np.arange(len(vectors)), part] += 0.5
    state = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 256)):
            step += 1
            x = vectors[rows]
            inner = np.maximum(x @ layers[0] + layers[1], 0)
            rated = inner @ layers[2] + layers[3]
            rated = np.exp(rated - rated.max(1, keepdims=True))
            error = (rated / rated.sum(1, keepdims=True) - goal[rows]) / len(rows)
            back = (error @ layers[2].T) * (inner > 0)
            slopes = (x.T @ back, back.sum(0), inner.T @ error, error.sum(0))
            for w, g, (m, v) in zip(layers, slopes, state):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.003 * (1 - epoch / epochs) * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Router(tuple(layers))


def enough_probes(router: Router, asked: np.ndarray, vectors: np.ndarray, k: int, recall: float) -> int:
    """Number of likeliest parts that hold the wanted share of the ``k``
    nearest ``vectors`` of the ``asked`` ones, which the fit has not seen."""
    home = router.rate(vectors).argmax(1)[neighbour_graph(vectors, k, asked)]
    order = np.argsort(np.argsort(-router.rate(asked), axis=1, kind="stable"), axis=1)
    depth = np.take_along_axis(order, home, axis=1)
    return int(np.quantile(depth, recall, method="higher")) + 1


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def _nearest(k: int):
    """The ``k`` nearest of a block's vectors for each query sent to it."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["is_query"].to_numpy()
        rows, queries = block[~asks], block[asks]
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.sort_values("vec_id")
        # Of equal vectors only the first k, and one more for the query itself, can be among the nearest.
        raw = rows["vector"].map(lambda v: np.asarray(v, float).tobytes())
        rows = rows[rows.groupby(raw).cumcount() <= k]
        vectors = np.stack(rows["vector"].to_numpy()).astype(float)
        ids = rows["vec_id"].to_numpy()
        found = []
        for at in range(0, len(queries), 256):
            part = queries.iloc[at : at + 256]
            asked = np.stack(part["vector"].to_numpy()).astype(float)
            rough = asked @ vectors.T
            keep = min(k + 1, len(ids))
            least = np.partition(rough, len(ids) - keep, axis=1)[:, len(ids) - keep]
            slack = 1e-9 * (1 + np.abs(least))
            q, r = np.nonzero(rough >= (least - slack)[:, None])
            score = (asked[q] * vectors[r]).sum(1)  # adds up alike for equal vectors, unlike a matrix product
            near = pd.DataFrame({"query_id": part["vec_id"].to_numpy()[q], "vec_id": ids[r], "score": score})
            near = near[near["query_id"] != near["vec_id"]].sort_values(
                ["query_id", "score", "vec_id"], ascending=[True, False, True]
            )
            found.append(near[near.groupby("query_id").cumcount() < k])
        return pd.concat(found)

    return run


def nearest_neighbours(
    table: DataFrame,
    queries: Column,
    k: int = 20,
    sample: int = 4096,
    parts: int = 32,
    recall: float = 0.95,
    block_rows: int = 5000,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` vectors of ``table``
    (vec_id, embedding) with the largest inner product, for each row that
    ``queries`` selects; a row is no neighbour of itself.

    The classifier is fitted on about ``sample`` vectors; all others are
    placed and compared.  ``parts`` is a power of two (fewer for small
    tables).  Each query looks into as many of them as held the share
    ``recall`` of the nearest vectors of sampled queries kept from the fit.  Ties go to the smaller id.  Vectors that are null or
    zero, or hold nulls or numbers that are not finite, and rows without an
    id take no part; of rows that share an id one is kept.
    """
    slim = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), queries.alias("asks"))
    rows = written(
        slim.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["vec_id"]), "vectors"
    )
    total = rows.count()
    every = max(1, total // sample)
    some = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).select("vec_id", "vector").collect()
    some.sort()
    if not some:
        return rows.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        ).limit(0)
    vectors = np.array([r["vector"] for r in some], np.float32)
    while parts > 1 and len(vectors) < 64 * parts:
        parts //= 2
    kept_out = np.arange(len(vectors)) % 8 == 0
    router = learn_router(vectors[~kept_out], parts) if parts > 1 else learn_router(vectors, 1)
    probes = enough_probes(router, vectors[kept_out], vectors[~kept_out], k, recall) if parts > 1 else 1

    @F.pandas_udf("array<int>")
    def routes(vectors: pd.Series) -> pd.Series:
        rated = router.rate(np.stack(vectors.to_numpy()).astype(float))
        return pd.Series(list(np.argsort(-rated, axis=1, kind="stable")[:, :probes].astype(np.int32)))

    placed = written(rows.withColumn("routes", routes("vector")), "placed")
    asking = placed.where("asks").select("vec_id", "vector", F.explode("routes").alias("part"))

    def blocks_of(column: Column, frame: DataFrame) -> Column:
        """Number of blocks that each part's rows are dealt into."""
        counts = {r["part"]: r["count"] for r in frame.groupBy(column.alias("part")).count().collect()}  # a row a part
        return F.get(F.array(*[F.lit(-(-counts.get(p, 0) // block_rows)) for p in range(parts)]), F.col("part"))

    n_blocks, n_turns = blocks_of(F.col("routes")[0], placed), blocks_of(F.col("part"), asking)
    every_block, every_turn = (
        F.explode(F.sequence(F.lit(1), n)) for n in (n_blocks, n_turns)
    )
    own = F.xxhash64("vec_id")
    stored = (
        placed.select("vec_id", "vector", F.col("routes")[0].alias("part"))
        .where(n_turns > 0)
        .select("part", (F.pmod(own, n_blocks) + 1).cast("int").alias("block"), every_turn.alias("turn"), "vec_id", "vector")
    )
    sent = asking.where(n_blocks > 0).select(
        "part", every_block.alias("block"), (F.pmod(own, n_turns) + 1).cast("int").alias("turn"), "vec_id", "vector"
    )
    near = (
        stored.withColumn("is_query", F.lit(False))
        .union(sent.withColumn("is_query", F.lit(True)))
        .groupBy("part", "block", "turn")
        .applyInPandas(_nearest(k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
