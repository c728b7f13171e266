"""Judge URLs by allow and block rules on hosts and paths.

A key spells a host's labels from the last to the first, so a rule's host
and all its subdomains are one interval of keys, and intervals are nested or
apart.  URLs and rules are dealt to ranges of the key and sorted within each;
one sweep over a range keeps the open rules on a stack and judges each URL
by those it is inside of.

Range bounds are quantiles of the URLs' keys.  A key that fills several
ranges has its URLs spread over all of them, and a rule goes to every range
that its interval meets, so one popular host is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ends a label in a key; it sorts before any character of a host or path.
_END = "\x01"
_AFTER = "\x02"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host after the first ``://`` with A-Z in lower
    case, the path up to ``?``, ``#`` or the end; both empty without one."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: Column) -> Column:
    """The labels of a host from last to first, each with an end mark."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _END), F.lit(_END))


def _bounds(keys: DataFrame, ranges: int, each: int = 50) -> list[str]:
    """Keys that cut ``keys`` (key, id) into about equal ranges, from a
    sample of ``each`` keys for every range."""
    sample = keys.orderBy(F.xxhash64("id", "key"), "key").limit(ranges * each).select("key").collect()
    ordered = sorted((r[0] for r in sample), key=lambda k: k.encode("utf-8", "surrogatepass"))
    return [ordered[i * len(ordered) // ranges] for i in range(1, ranges)] if ordered else []


def _sweep(default: str):
    def judge(host: str, path: str, stack: list[tuple]) -> tuple[str | None, str]:
        best = (-1, -1, False, None, default)
        for _, rule_host, paths, sizes in stack:
            for size in sizes:
                if size <= len(path) and (verdict := paths.get(path[:size])):
                    name = rule_host + path[:size]
                    best = max(best, (len(name), len(rule_host), verdict == "block", name, verdict), key=lambda b: b[:3])
                    break  # the longest path of this host
        return best[3], best[4]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[tuple] = []
        span = None
        for batch in batches:
            out = []
            for part, key, is_url, row, host, path, verdict in batch.itertuples(index=False, name=None):
                if part != span:
                    stack, span = [], part
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if is_url:
                    out.append((row, host, path, *judge(host, path, stack)))
                    continue
                if not stack or stack[-1][0] != key:
                    stack.append((key, host, {}, []))
                paths, sizes = stack[-1][2:]
                if len(path) not in sizes:
                    sizes.append(len(path))
                    sizes.sort(reverse=True)
                if paths.get(path) != "block":
                    paths[path] = verdict
            yield pd.DataFrame(out, columns=["row", "host", "path", "rule", "verdict"])

    return run


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", ranges: int | None = None) -> DataFrame:
    """(row, host, path, rule, verdict) for every row of ``urls`` (row, url).

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule
    fits its host and all subdomains when the URL's path starts with the
    rule's path; an empty host fits all.  The longest rule (host and path)
    wins, then the one with the longer host; of equal rules ``block`` wins.
    Without a fitting rule ``rule`` is null and the verdict is ``default``.
    Null URLs and URLs without ``://`` have an empty host and path.  Rules
    with a null are ignored.
    """
    spark = urls.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(F.col("url"))
    row_type = urls.schema["row"].dataType
    parts = urls.select(F.col("row").cast("string").alias("row"), host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("key", F.concat(host_key(F.col("host")), "path"))
    bounds = _bounds(keyed.select("key", F.col("row").alias("id")), ranges)
    cuts = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<string>")

    def below(key: Column, equal: bool) -> Column:
        return F.size(F.filter(cuts, lambda c: (c <= key) if equal else (c < key)))

    first, last = below(F.col("key"), False), below(F.col("key"), True)
    placed = keyed.select(
        (first + F.pmod(F.xxhash64("row"), last - first + 1)).cast("int").alias("part"),
        "key", F.lit(True).alias("is_url"), "row", "host", "path", F.lit("").alias("verdict"),
    )
    known = rules.select("host", "path", "verdict").dropna().distinct()
    known = known.withColumn("key", F.when(F.col("host") == "", "").otherwise(host_key(F.col("host"))))
    beyond = F.when(F.col("key") == "", F.lit(ranges)).otherwise(
        below(F.concat(F.expr("substr(key, 1, length(key) - 1)"), F.lit(_AFTER)), True)
    )
    spread = known.select(
        F.explode(F.sequence(below(F.col("key"), False), beyond)).alias("part"),
        "key", F.lit(False).alias("is_url"), F.lit(None).cast("string").alias("row"),
        "host", "path", "verdict",
    )
    return (
        placed.union(spread)
        .repartition(ranges, "part")
        .sortWithinPartitions("part", "key", "is_url")
        .mapInPandas(_sweep(default), "row string, host string, path string, rule string, verdict string")
        .withColumn("row", F.col("row").cast(row_type))
    )
