"""Mine the phrases whose words belong together, per language.

A phrase of two to four words is cut where its parts come apart most easily;
its score is how often the phrase occurs against how often the parts do.
Phrases grow best-first from their prefixes.  An extension is never more
frequent than what it extends, so the counts of words and word pairs bound
the score of everything that begins with a pair, and likewise of everything
that ends with it.  Pairs are opened in the order of that bound: down to a
level at which enough phrases score, all longer phrases around the open pairs
are counted, and if too few of them survive in a language, the level there is
lowered.  Once a language has enough survivors at or above its level, no
phrase below can displace one, ties included, and its search ends.

The corpus is scanned for words, for pairs of frequent words, and once for
each lowering.  What a scan looks for travels as bitmaps of hashed phrases
whose size is fixed, whatever the vocabulary; a hash that two phrases share
only causes a needless count, as all counts are kept by the phrases
themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from oeeforge.llm.bitmaps import bitmap_of, has
from oeeforge.llm.storage import written
from oeeforge.llm.text import gram_hashes, stretch_hashes

LONGEST = 4
#: Score of a phrase whose parts occur nowhere else.
FULL = 1_000_000
#: Characters of text that are hashed at once.
CHUNK = 1_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else c for c in range(256))
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_BETWEEN = _ENDS | (np.arange(256) == 32)


class _Words:
    """The words of some texts of one language, with their places in
    ``raw``, where single spaces separate them."""

    def __init__(self, texts: list[str], lang: str):
        data = "\n".join(texts).encode("utf-8", "replace").translate(_LOWER)
        while b"  " in data:
            data = data.replace(b"  ", b" ")
        self.raw = np.frombuffer(data, np.uint8)
        apart = np.ones(len(data) + 2, bool)
        apart[1:-1] = _BETWEEN[self.raw]
        edges = np.flatnonzero(apart[1:] != apart[:-1])
        self.starts, self.stops = edges[::2], edges[1::2]
        self.piece = np.cumsum(_ENDS[self.raw])[self.starts] if len(data) else np.zeros(0, np.int64)
        # Words of other languages have other hashes; no byte counts as 0.
        seed = np.uint64(zlib.crc32(lang.encode()) * 2 + 1)
        self.words = stretch_hashes(self.raw.astype(np.uint64) + np.uint64(1), self.starts, self.stops) * seed

    def grams(self, size: int) -> np.ndarray:
        return gram_hashes(self.words, size) if size > 1 else self.words

    def whole(self, size: int) -> np.ndarray:
        """Where ``size`` words follow each other within one piece."""
        n = max(0, len(self.piece) - size + 1)
        return self.piece[:n] == self.piece[size - 1 :]

    def counted(self, size: int, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The distinct phrases that start at the words ``at``, and their
        numbers."""
        _, first, n = np.unique(self.grams(size)[at], return_index=True, return_counts=True)
        begin, end = self.starts[at[first]], self.stops[at[first] + size - 1]
        offsets = np.zeros(len(begin) + 1, np.int32)
        np.cumsum(end - begin, out=offsets[1:])
        shift = (begin - offsets[:-1]).astype(np.int32)
        letters = self.raw[np.arange(offsets[-1], dtype=np.int32) + np.repeat(shift, end - begin)]
        return pa.StringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(letters)), n


def _count(docs: DataFrame, choose, *bitmaps: np.ndarray) -> DataFrame:
    """(lang, phrase, size, a) of the phrases that ``choose(words, *bitmaps)``
    yields as (size, places)."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)

    def chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
        texts: dict[str, list[str]] = {}
        held: dict[str, int] = {}
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                texts.setdefault(lang, []).append(text)
                held[lang] = held.get(lang, 0) + len(text)
                if held[lang] >= CHUNK:
                    yield lang, texts.pop(lang)
                    del held[lang]
        yield from texts.items()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in chunks(batch):
                words = _Words(texts, lang)
                for size, at in choose(words, *shared.value):
                    if len(at):
                        phrases, n = words.counted(size, at)
                        same = [pa.repeat(pa.scalar(v, t), len(n)) for v, t in ((lang, pa.string()), (size, pa.int32()))]
                        yield pa.RecordBatch.from_arrays(
                            [same[0], phrases, same[1], pa.array(n, pa.int64())], ["lang", "phrase", "size", "a"]
                        )

    found = docs.mapInArrow(run, "lang string, phrase string, size int, a long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a"))


def _all_words(words: _Words):
    yield 1, np.arange(len(words.words))


def _pairs(words: _Words, frequent: np.ndarray):
    known = has(frequent, words.words)
    yield 2, np.flatnonzero(words.whole(2) & known[:-1] & known[1:])


def _longer(words: _Words, frequent: np.ndarray, opens: np.ndarray, closes: np.ndarray):
    """Phrases of frequent pairs, the first of which may begin, or the last
    of which may end, a phrase that scores."""
    pairs = words.grams(2)
    known, first, last = (has(bits, pairs) for bits in (frequent, opens, closes))
    for size in range(3, LONGEST + 1):
        n = max(0, len(pairs) - size + 2)
        fits = words.whole(size) & (first[:n] | last[size - 2 :])
        for k in range(size - 1):
            fits &= known[k : k + n]
        yield size, np.flatnonzero(fits)


@F.pandas_udf(LongType())
def _hash(lang: pd.Series, phrase: pd.Series) -> pd.Series:
    """A phrase's hash, as in its texts."""
    out = np.zeros(len(lang), np.uint64)
    for i, (of, text) in enumerate(zip(lang, phrase)):
        words = _Words([text], of)
        out[i] = words.grams(len(words.words))[0]
    return pd.Series(out.view(np.int64))


def _wide(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")


def _score(a: str, left: str, right: str) -> Column:
    """``2000000 * a / (left + right)``, rounded down, in whole numbers."""
    return F.call_function("div", _wide(a) * F.lit(2 * FULL).cast("decimal(10,0)"), _wide(left) + _wide(right))


def _scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``phrases`` with the parts and the score of their weakest cut.  A
    phrase with an uncounted part is below the level and left out."""
    words = F.split("phrase", " ")

    def joined(start: Column, n: Column) -> Column:
        return F.array_join(F.slice(words, start, n), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "*", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")
    )
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("a").alias(n)), ["lang", side])
    weakest = F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")
    return (
        cuts.groupBy("lang", "phrase", "size", "a")
        .agg(weakest, F.count("*").alias("n_cuts"))
        .where("n_cuts = size - 1")
        .select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")
    )


def _best(phrases: DataFrame, n: int) -> DataFrame:
    """The first ``n`` phrases of each language, numbered in ``nth``.  Each
    language is first reduced in 16 parts, so the task that orders it reads
    no more than 16 times ``n`` rows."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(16))
    for keys in (["lang", part], ["lang"]):
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        phrases = phrases.withColumn("nth", nth).where(F.col("nth") <= n)
    return phrases


def _levels(pairs: DataFrame, rank: int) -> DataFrame:
    """The score of the pair at ``rank`` in each language; 0 if there are
    fewer."""
    best = _best(pairs.select("lang", "phrase", "a", "score"), rank)
    return best.groupBy("lang").agg(F.when(F.max("nth") == rank, F.min("score")).otherwise(0).alias("level"))


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = 30, absorbed: int = 80) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text), best
    first: lang, rank, phrase, a (occurrences), l and r (those of the two
    parts), n (words of the language) and score.

    Texts are lower-cased in A-Z and split into pieces at ``.,;:!?`` and line
    ends, and pieces at spaces and tabs into words.  Phrases occur at least
    ``least`` times.  One that lies within a longer such phrase in
    ``absorbed`` percent of its occurrences or more is left out.  Equal
    scores are ordered by occurrences, then by text.

    A null language counts as ``und``; null and empty texts have no words,
    equal rows count each.  Further columns are ignored, and languages
    without such phrases have no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    words = written(_count(docs, _all_words), "words")
    total = words.groupBy("lang").agg(F.sum("a").alias("n"))
    common = written(words.where(F.col("a") >= least).withColumn("hash", _hash("lang", "phrase")), "words")
    pairs = _count(docs, _pairs, bitmap_of(common, "hash")).where(F.col("a") >= least)
    pairs = written(_scored(pairs, common).withColumn("hash", _hash("lang", "phrase")), "pairs")
    frequent = bitmap_of(pairs, "hash")
    done, left, rank = [], pairs.select("lang").distinct(), 2 * top
    while True:
        levels = written(_levels(pairs.join(left, "lang", "left_semi"), rank), "levels")
        here = pairs.join(F.broadcast(levels), "lang")
        first, last = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
        here = written(here.withColumn("first", first).withColumn("last", last), "pairs")

        def may_score(side: str) -> Column:
            # An extension has at most a occurrences, and so has its other part at least as many as itself.
            return _wide("a") * (F.lit(2 * FULL).cast("decimal(10,0)") - _wide("level")) >= _wide("level") * _wide(side)

        bits = [bitmap_of(here.where(may_score(side)), "hash") for side in ("l", "r")]
        scanned = docs.join(F.broadcast(levels.select("lang")), "lang", "left_semi")
        longer = written(_count(scanned, _longer, frequent, *bits).where(F.col("a") >= least), "phrases")
        parts = common.select("lang", "phrase", "a").unionByName(pairs.select("lang", "phrase", "a"))
        scored = _scored(longer, parts.unionByName(longer.select("lang", "phrase", "a")))
        scored = scored.unionByName(here.select(*scored.columns)).join(F.broadcast(levels), "lang").where("score >= level")
        within = F.array(
            F.regexp_extract("phrase", "^(.*) [^ ]*$", 1), F.regexp_extract("phrase", "^[^ ]* (.*)$", 1)
        )
        holders = longer.select("lang", F.explode(within).alias("phrase"), "a").groupBy("lang", "phrase")
        holders = holders.agg(F.max("a").alias("held"))
        kept = written(
            scored.join(holders, ["lang", "phrase"], "left").where(
                F.coalesce(_wide("held") * 100 < _wide("a") * absorbed, F.lit(True))
            ),
            "kept",
        )
        settled = kept.groupBy("lang").agg(F.count("*").alias("survivors"))
        settled = levels.join(settled, "lang", "left").where(F.expr(f"level = 0 or survivors >= {top}")).select("lang")
        settled = written(settled, "settled")
        done.append(kept.join(settled, "lang", "left_semi"))
        left = levels.join(settled, "lang", "left_anti").select("lang")
        if left.isEmpty():
            break
        left, rank = written(left, "left"), 4 * rank
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return _best(found, top).join(total, "lang").select(
        "lang", F.col("nth").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
