"""Mix sources by temperature, to a budget of tokens.

A source's weight is its share of tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), normalised.  The exponent is found
by bisection: the smallest whose mixture is no flatter than a target entropy
and repeats no source more often than a limit.

The weights are realised as passes over each source in permuted blocks.  A
source whose budget is 2.3 times its tokens gives two whole passes and a
third of about 0.3; each pass has its own order of blocks and of documents
within them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oeeforge.llm.storage import written


def count_tokens(text: Column) -> Column:
    """Words between white space; nulls have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(
    sources: DataFrame, budget: float, entropy: float, repeats: float, rounds: int = 6, steps: int = 15
) -> float:
    """Exponent for ``sources`` (tokens) by bisection in ``steps`` + 1 parts:
    each round tests all inner bounds in one aggregate.

    ``entropy`` is a share of the largest possible one.  If even the sources
    as they are repeat too often for the budget, the exponent is 1."""
    sized = sources.where("tokens > 0")
    total, n = sized.agg(F.sum("tokens"), F.count("*")).first()
    if not n or n == 1:
        return 1.0
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.lit(float(total))
    for step in range(rounds):
        tests = [low + (high - low) * i / (steps + 1) for i in range(0 if step == 0 else 1, steps + 1)]
        sums = [
            x
            for a in tests
            for x in (F.sum(F.pow(share, a)), F.sum(F.pow(share, a) * F.log(share) * a), F.max(F.pow(share, a - 1)))
        ]
        row = sized.agg(*[x.alias(f"x{i}") for i, x in enumerate(sums)]).first()
        for i, a in enumerate(tests):
            norm, logs, steepest = row[3 * i : 3 * i + 3]
            flat = (math.log(norm) - logs / norm) / math.log(n) > entropy
            if flat or steepest / norm * budget / total > repeats:
                low = a
            else:
                high = a
                break
        if high == 0.0:
            break
    return high


def mix_sources(
    docs: DataFrame,
    budget: float = 1.0,
    entropy: float = 0.98,
    repeats: float = 4.0,
    blocks: int = 64,
    seed: int = 17,
) -> DataFrame:
    """``docs`` (doc_id, text, source) as a training mixture: one row for
    each time a document is used, with ``n_tokens``, ``pass`` (from 1) and
    ``position`` (0 to 1: sorted by it, every stretch of the mixture holds
    the sources in their weights).

    ``budget`` is the size of the mixture in parts of all tokens.  Each
    source gets its weight of it to within one of its ``blocks``.  A null
    source is a source.  Documents without tokens are never used.  Input
    columns of the added names are replaced.
    """
    plain = docs.drop("n_tokens", "pass", "position")
    key = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)).cast("int")
    counted = plain.select("*", count_tokens(F.col("text")).alias("n_tokens"), key.alias("_key"), block.alias("_block"))
    counted = counted.where("n_tokens > 0")
    sizes = written(counted.groupBy("_key", "_block").agg(F.sum("n_tokens").alias("tokens")), "block-sizes")
    sources = written(sizes.groupBy("_key").agg(F.sum("tokens").alias("tokens")), "source-sizes")
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    exponent = find_exponent(sources, budget * total, entropy, repeats)
    weight = F.pow(F.col("tokens") / F.lit(float(max(total, 1))), exponent)
    norm = sources.agg(F.sum(weight)).first()[0] or 1.0
    used = sources.select("_key", (weight / norm * budget * total / F.col("tokens")).alias("_times"))
    # Each pass permutes the blocks; a block starts where the ones before it end.
    order = Window.partitionBy("_key", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "_block"), "_block")
    whole = Window.partitionBy("_key", "pass")
    plan = (
        sizes.join(used, "_key")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil("_times").cast("int"))))
        .withColumn("_stop", F.sum("tokens").over(order) / F.sum("tokens").over(whole))
        .withColumn("_start", F.col("_stop") - F.col("tokens") / F.sum("tokens").over(whole))
        .where("_start < _times - pass + 1")
        .groupBy("_key", "_block", "_times")
        .agg(F.collect_list(F.struct("pass", "_start", "_stop")).alias("_passes"))
    )
    plan = written(plan, "mixing-plan")
    within = F.pmod(F.xxhash64(F.lit(seed), "_use.pass", "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    place = F.col("_use.pass") - 1 + F.col("_use._start") + (F.col("_use._stop") - F.col("_use._start")) * within
    return (
        counted.join(plan, ["_key", "_block"])
        .withColumn("_use", F.explode("_passes"))
        .withColumn("_place", place)
        .where("_place < _times")
        .select(*plain.columns, "n_tokens", F.col("_use.pass").alias("pass"), (F.col("_place") / F.col("_times")).alias("position"))
    )
