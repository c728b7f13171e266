"""Find the beginnings that conversations share, as a prefix trie.

Every distinct sequence of first turns is a node.  A ``ROLLUP`` over the
first turns of all conversations, one column for each position, counts all
nodes of those depths together; its grouping id tells their depth.  Where
several conversations share all columns of a block and go on, the next turns
form a further block, keyed by the node at which the last one ended.  A
conversation that is alone in its node shares nothing further: the rest of
its way needs no counting.  So there are as many rounds as the longest shared
beginning has blocks, however long single conversations are.

A second ``ROLLUP`` over the nodes, from the deepest block upwards, sums up
what lies below each.  Groups are reduced by partial aggregates: a beginning
that a third of all conversations share is no hot spot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oeeforge.llm.storage import written

#: Turns of one conversation that are numbered, and ids of conversations that are listed, in one row group.
PART = 4096
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
)
ENDS = "conv_id long, depth long, part long, members array<long>"


@dataclass(frozen=True)
class Trie:
    """``nodes``: one row for each node; it is known by its depth and its
    smallest conversation (``conv_id``).  ``ends``: the conversations that
    end at each node, ascending, in lists of up to 4,096 (``part`` orders
    them)."""

    nodes: DataFrame
    ends: DataFrame


def _numbered(turns: DataFrame) -> DataFrame:
    """Each turn's id, length and place, and the number of turns.  Places
    are counted within stretches of turn numbers, so a very long
    conversation is spread over many tasks."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").alias("turn"),
        F.coalesce(F.floor(F.col("turn") / PART).cast("long"), F.lit(-(2**62))).alias("part"),
        F.struct(F.substring(said, 1, 16).alias("id"), F.length(text).cast("long").alias("size")).alias("said"),
    )
    parts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "conv_id",
        "part",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("n_turns"),
    )
    within = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "said")
    return (
        rows.withColumn("nth", F.row_number().over(within) - 1)
        .join(parts, ["conv_id", "part"])
        .select("conv_id", (F.col("before") + F.col("nth")).alias("place"), "said", "n_turns")
    )


def _blocks(turns: DataFrame, everyone: DataFrame, width: int) -> DataFrame:
    """One row for each conversation and ``width`` turns, in columns."""
    rows = _numbered(turns).withColumn("block", F.floor(F.col("place") / width))
    columns = [F.max(F.when(F.col("place") % width == i, F.col("said"))).alias(f"t{i}") for i in range(width)]
    blocks = rows.groupBy("conv_id", "block").agg(*columns, F.max("n_turns").alias("n_turns"))
    silent = everyone.join(rows.select("conv_id").where("place = 0"), "conv_id", "left_anti")
    silent = silent.select("conv_id", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("n_turns"))
    return blocks.unionByName(silent, allowMissingColumns=True)


def _count(rows: DataFrame, start: int, width: int) -> DataFrame:
    """The nodes of one block with their members, by all prefixes of its
    columns.  ``level`` is the depth within the block."""
    names = [f"t{i}" for i in range(width)]
    found = rows.sparkSession.sql(
        f"""
        SELECT key, {width} - bit_count(grouping_id()) AS level, array({", ".join(names)}) AS said,
               min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS deepest
        FROM {{rows}} GROUP BY key, ROLLUP({", ".join(names)})
        """,
        rows=rows,
    )
    found = found.withColumn("said", F.array_compact("said")).where("size(said) = level")  # others have ended before
    return found.select(
        "key",
        F.col("said.id").alias("path"),
        "level",
        (F.lit(start) + F.col("level")).cast("long").alias("depth"),
        "conv_id",
        "n_convs",
        "deepest",
        F.when(F.col("level") > 0, (F.col("n_convs") - 1) * F.try_element_at("said", F.col("level").cast("int"))["size"])
        .otherwise(0)
        .alias("saved"),
    )


def _sum_up(nodes: DataFrame, below: DataFrame | None, width: int) -> DataFrame:
    """Children, leaves and savings of each node and all below it.  ``below``
    has those of the next block, by the node it starts from."""
    ends, last = F.col("deepest") == F.col("depth"), (F.col("level") == width) & (F.col("deepest") > F.col("depth"))
    if below is None:
        deeper = [F.lit(None).cast("long").alias(c) for c in ("children", "leaves", "more")]
        nodes = nodes.select("*", *deeper)
    else:
        nodes = nodes.join(below.withColumn("level", F.lit(width)), ["conv_id", "level"], "left")
    rows = nodes.select(
        "key",
        *[F.get("path", F.lit(i)).alias(f"p{i}") for i in range(width)],
        F.col("level").alias("own"),
        "conv_id",
        "n_convs",
        F.when(last, F.coalesce("children", F.lit(1))).otherwise(0).alias("children"),
        F.when(last, F.coalesce("leaves", F.lit(1))).otherwise(ends.cast("long")).alias("leaves"),
        (F.col("saved") + F.coalesce("more", F.lit(0))).alias("saved"),
    )
    names = ", ".join(f"p{i}" for i in range(width))
    children = ", ".join(f"count_if(own = {i + 1})" for i in range(width))
    return rows.sparkSession.sql(
        f"""
        SELECT key, {width} - bit_count(grouping_id()) AS level, array_compact(array({names})) AS path,
               min(conv_id) AS conv_id, max(n_convs) AS n_convs, array({children}, max(children)) AS children,
               sum(leaves) AS n_leaves, sum(saved) AS saved_tokens
        FROM {{rows}} GROUP BY key, ROLLUP({names})
        """,
        rows=rows,
    ).where("size(path) = level").withColumn("n_children", F.get("children", F.col("level").cast("int"))).drop("children")


def _with_parents(sums: DataFrame, start: int) -> DataFrame:
    """The finished nodes of a block, each with its parent's conversation."""
    parents = sums.where("level > 0").select("key", F.col("path").alias("above"), F.col("conv_id").alias("parent"))
    above = F.when(F.col("level") > 1, F.slice("path", F.lit(1), F.greatest(F.col("level") - 1, F.lit(0)).cast("int")))
    joined = sums.withColumn("above", above).join(parents, ["key", "above"], "left")
    return joined.where("level > 0" if start else "true").select(
        "conv_id",
        (F.lit(start) + F.col("level")).cast("long").alias("depth"),
        F.when(F.col("level") == 1, F.col("key")).otherwise(F.col("parent")).alias("parent_conv_id"),
        *["n_convs", "n_children", "n_leaves", "saved_tokens"],
    )


def build_trie(turns: DataFrame, everyone: DataFrame | None = None, width: int = 8) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, nulls first, equal ones in a fixed
    order; repeated rows are turns of their own.  Null roles and texts count
    as empty, rows without a conversation are ignored, and so are further
    columns.  ``everyone`` (conv_id) may list conversations that have no
    turns: they end at the root.  Without any conversation there is no root.

    For each node: its parent, the conversations through it, its children,
    the childless nodes in its subtree, and ``saved_tokens``: the code points
    that need not be processed again in its subtree if each node is processed
    once.
    """
    spark = turns.sparkSession
    ids = (turns if everyone is None else everyone).where("conv_id is not null")
    ids = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    blocks = written(_blocks(turns, ids, width), "turns")
    root = blocks.agg(F.min("conv_id")).first()[0]
    if root is None:
        return Trie(spark.createDataFrame([], NODES), spark.createDataFrame([], ENDS))
    here = blocks.where("block = 0").withColumn("key", F.lit(root))
    levels: list[tuple[DataFrame, DataFrame]] = []
    while True:
        stop = width * (len(levels) + 1)
        nodes = written(_count(here, stop - width, width), "nodes")
        levels.append((here, nodes))
        shared = nodes.where((F.col("level") == width) & (F.col("deepest") > stop) & (F.col("n_convs") > 1))
        if shared.isEmpty():
            break
        path = F.array(*[f"t{i}.id" for i in range(width)]).alias("path")
        on = here.where(F.col("n_turns") > stop).select("key", path, F.col("conv_id").alias("member"))
        on = on.join(shared.select("key", "path", "conv_id"), ["key", "path"]).select(
            F.col("member").alias("conv_id"), F.col("conv_id").alias("key")
        )
        here = written(blocks.where(F.col("block") == len(levels)).join(on, "conv_id"), "turns")
    found, ends, below = [], [], None
    for n in reversed(range(len(levels))):
        here, nodes = levels[n]
        start = n * width
        sums = written(_sum_up(nodes.where("level > 0") if n else nodes, below, width), "sums")
        below = sums.where("level = 0").select(
            F.col("key").alias("conv_id"),
            F.col("n_children").alias("children"),
            F.col("n_leaves").alias("leaves"),
            F.col("saved_tokens").alias("more"),
        )
        found.append(_with_parents(sums, start))
        over = here.where(F.col("n_turns") <= start + width)
        over = over.withColumn("path", F.array_compact(F.array(*[f"t{i}.id" for i in range(width)])))
        listed = over.groupBy("key", "path", F.floor(F.col("conv_id") / PART).alias("part")).agg(
            F.sort_array(F.collect_list("conv_id")).alias("members")
        )
        places = sums.select("key", "path", "conv_id", (F.lit(start) + F.col("level")).cast("long").alias("depth"))
        ends.append(listed.join(places, ["key", "path"]).select("conv_id", "depth", "part", "members"))
        alone = nodes.where((F.col("level") == width) & (F.col("n_convs") == 1) & (F.col("deepest") > F.col("depth")))
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        found.append(
            alone.select("conv_id", "deepest", F.explode(F.sequence(F.col("depth") + 1, "deepest")).alias("depth")).select(
                "conv_id",
                "depth",
                F.col("conv_id").alias("parent_conv_id"),
                one.alias("n_convs"),
                (F.col("depth") < F.col("deepest")).cast("long").alias("n_children"),
                one.alias("n_leaves"),
                none.alias("saved_tokens"),
            )
        )
        ends.append(
            alone.select(
                "conv_id",
                F.col("deepest").alias("depth"),
                F.floor(F.col("conv_id") / PART).alias("part"),
                F.array("conv_id").alias("members"),
            )
        )
    return Trie(reduce(DataFrame.unionByName, found), reduce(DataFrame.unionByName, ends))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's lists in order, joined by commas, as they
    stream by: no node's list is ever held whole."""
    at, digest = None, None
    for batch in batches:
        done = []
        for conv, depth, line in zip(batch["conv_id"], batch["depth"], batch["line"]):
            if (conv, depth) != at:
                if at:
                    done.append((*at, digest.hexdigest()))
                at, digest = (conv, depth), hashlib.sha256(line.encode())
            else:
                digest.update(b"," + line.encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
    if at:
        yield pd.DataFrame([(*at, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def node_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): for each node at which conversations
    end, the SHA-256 of their ids, ascending and joined by commas.  It tells
    whether two tries have the same conversations at a node."""
    lines = ends.select("conv_id", "depth", "part", F.array_join("members", ",").alias("line"))
    ordered = lines.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return ordered.mapInPandas(_digests, "conv_id long, depth long, ends_sha256 string")
