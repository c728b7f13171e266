"""Find benchmark questions and answers inside training documents.

Every word of the benchmark gets a symbol, so an item is a string of
symbols, and each of its windows of 13 consecutive words is a pattern of one
Aho-Corasick automaton.  A document becomes a string of the same symbols
(words the benchmark lacks share one that no pattern has) and is scanned
once; the places found are word numbers, which lead back to the original
text.

A benchmark is a fixed suite of questions: the automaton of up to
``block_words`` words is sent to the workers whole.  A larger benchmark is
dealt into blocks, and the documents are scanned once for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from oeeforge.llm.storage import written
from oeeforge.llm.text import folded_words

_OTHER = "\x01"
_FOUND = "n_words long, stretches array<struct<start:int,stop:int>>, items array<string>"


def build_automaton(items: list[tuple[str | None, str | None]], window: int):
    """(automaton, symbol of each word) of the items' windows.  The value of
    a pattern is its length and the ids of its items."""
    symbols: dict[bytes, str] = {}
    found: dict[str, set[str]] = {}
    for item, text in items:
        words = folded_words(text or "")
        for w in words:
            if w not in symbols:
                n = len(symbols) + 2
                symbols[w] = chr(n if n < 0xD800 else n + 0x800)  # no surrogates
        line = "".join([symbols[w] for w in words])
        for i in range(max(1, len(line) - window + 1) if line else 0):
            found.setdefault(line[i : i + window], set()).update([] if item is None else [item])
    automaton = ahocorasick.Automaton()
    for pattern, ids in found.items():
        automaton.add_word(pattern, (len(pattern), ids))
    automaton.make_automaton()
    return automaton, symbols


def find_items(text: str, automaton, symbols: dict[bytes, str]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """(number of words, stretches of words inside any window, items)."""
    words = folded_words(text)
    stretches: list[tuple[int, int]] = []
    items: set[str] = set()
    if len(automaton):
        for last, (size, ids) in automaton.iter("".join([symbols.get(w, _OTHER) for w in words])):
            start, stop = last + 1 - size, last + 1
            while stretches and start <= stretches[-1][1]:
                start = min(start, stretches.pop()[0])
            stretches.append((start, stop))
            items |= ids
    return len(words), stretches, items


def _scan(docs: DataFrame, items: list[tuple], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf(_FOUND)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton, symbols = build_automaton(shared.value, window)
        for batch in texts:
            rows = [find_items(t or "", automaton, symbols) for t in batch]
            yield pd.DataFrame(
                {
                    "n_words": [r[0] for r in rows],
                    "stretches": [[{"start": a, "stop": b} for a, b in r[1]] for r in rows],
                    "items": [sorted(r[2]) for r in rows],
                }
            )

    return docs.withColumn("_found", scan("text"))


@F.pandas_udf(LongType())
def _covered(blocks: pd.Series) -> pd.Series:
    """Number of words inside any of the stretches."""
    out = []
    for stretches in blocks:
        end = total = 0
        for s in sorted((x["start"], x["stop"]) for x in stretches):
            total += max(0, s[1] - max(s[0], end))
            end = max(end, s[1])
        out.append(total)
    return pd.Series(out, dtype=np.int64)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, block_words: int = 250_000
) -> DataFrame:
    """``docs`` with the benchmark text that each document holds:
    ``n_words``, ``n_hit`` (words inside an occurrence of a window),
    ``items`` (ids as strings, sorted), ``stretches`` (the word ranges) and
    ``contaminated`` (hits, and at least one word in ``one_in`` is hit).

    An item shorter than ``window`` words is one window; an item without
    words matches nothing.  Null texts have no words.  Items without an id
    mark words but are not listed.  Input columns of the added names are
    replaced.
    """
    added = ("n_words", "n_hit", "items", "stretches", "contaminated")
    words = F.size(F.split("text", "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+"))
    total = benchmark.agg(F.sum(F.when(F.col("text").isNotNull(), words))).first()[0] or 0
    blocks = 1 + int(total) // block_words
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    found = docs.drop(*added)
    keep = found.columns
    for n in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == n)
        found = _scan(found, [tuple(r) for r in part.collect()], window)
        if n:
            joined = {k: F.array_distinct(F.concat(f"_before.{k}", f"_found.{k}")) for k in ("stretches", "items")}
            found = found.withColumn(
                "_found", F.struct(F.col("_found.n_words").alias("n_words"), *[c.alias(k) for k, c in joined.items()])
            )
        if n + 1 < blocks:
            found = written(found.select(*keep, F.col("_found").alias("_before")), "scanned")
    hit = F.aggregate("_found.stretches", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        *keep,
        F.col("_found.n_words").alias("n_words"),
        (hit if blocks == 1 else _covered("_found.stretches")).alias("n_hit"),
        F.array_sort("_found.items").alias("items"),
        F.col("_found.stretches").alias("stretches"),
    ).withColumn("contaminated", F.expr(f"n_hit > 0 and {one_in} * n_hit >= n_words"))
