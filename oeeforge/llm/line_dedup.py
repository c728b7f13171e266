"""Delete passages that repeat earlier text, within and across documents.

Every ``gram`` consecutive words form a line that is hashed, wherever the
text breaks its own lines: passages are often pasted into the middle of a
line or wrapped anew.  Of each window of line hashes the smallest is kept
as a fingerprint (winnowing), so any passage of ``min_words`` words holds
one.  The stretch of text around a fingerprint, as far as the passages that
it stands for reach to both sides, is one row.

Where stretches around a repeated fingerprint are equal, all of their text
but the first copy's is repeated.  Where they differ, the match ends within
them, and one copy of each is extended both ways passage by passage: words of
passages that occurred before (in a smaller document id, or further up) are
deleted.  Earlier text that has only a part of a passage does not hide a
later text that has all of it.

Fingerprints and places to look at travel to the texts as bitmaps of a fixed
size, so the texts themselves are shuffled once, for the deletion.  A passage
that a third of all documents share is reduced to its first occurrence by
partial aggregates, and the joins back to it can be split by adaptive
execution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from oeeforge.llm.bitmaps import among, bitmap_of, has
from oeeforge.llm.storage import written
from oeeforge.llm.text import hashes_between, mix, prefix_sums, spaced_words, stretch_hashes

DELETED = "array<struct<start:int,stop:int>>"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def winnow(lines: np.ndarray, window: int) -> np.ndarray:
    """Positions of the fingerprints: the smallest hash of each window.

    Of equal hashes that follow each other (a text repeating one phrase)
    only the first and last per half window are kept.
    """
    if len(lines) < window:
        return np.zeros(0, np.int64)
    lows = np.zeros(len(lines) + window - 1, np.uint64)
    lows[window - 1 : len(lines)] = _sliding(lines, window, np.minimum)
    chosen = np.flatnonzero(_sliding(lows, window, np.maximum) == lines)
    new = np.ones(len(chosen), bool)
    new[1:] = lines[chosen[1:]] != lines[chosen[:-1]]
    if new.all():
        return chosen
    since = chosen - chosen[np.maximum.accumulate(np.where(new, np.arange(len(chosen)), 0))]
    first = new | (np.diff(since // max(1, window // 2), prepend=-1) != 0)
    return chosen[first | np.append(first[1:], True)]


def _place_key(doc: np.ndarray, at: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Hash of a stretch's place and text."""
    place = mix(doc.astype(np.int64).view(np.uint64)) + mix(at.astype(np.uint64) + np.uint64(1))
    return (mix(place) + stretch.astype(np.int64).view(np.uint64)).view(np.int64)


@F.pandas_udf(LongType())
def _place_keys(doc: pd.Series, at: pd.Series, stretch: pd.Series) -> pd.Series:
    return pd.Series(_place_key(doc.to_numpy(), at.to_numpy(), stretch.to_numpy()))


class _Lines:
    """A text's words and the fingerprint of each of its passages."""

    def __init__(self, text: str, gram: int, window: int):
        words = spaced_words(text.encode("utf-8", "replace"))[0]
        self.sums = prefix_sums(words)
        starts = np.arange(max(0, len(words) - gram + 1))
        self.lines = hashes_between(self.sums, starts, starts + gram)
        self.length = gram + window - 1
        self.lows = _sliding(self.lines, window, np.minimum) if len(self.lines) >= window else np.zeros(0, np.uint64)

    def stretches(self, among: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first passage, number of passages, hash) of each row of passages
        with one fingerprint that is in the bitmap ``among``."""
        first = np.flatnonzero(np.append(True, self.lows[1:] != self.lows[:-1])) if len(self.lows) else np.zeros(0, int)
        size = np.diff(np.append(first, len(self.lows)))
        known = has(among, self.lows[first])
        first, size = first[known], size[known]
        return first, size, hashes_between(self.sums, first, first + size + self.length - 1).view(np.int64)

    def hashes(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the passages that start at the words ``at``."""
        return hashes_between(self.sums, at, at + self.length).view(np.int64)


def _places(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places in rows of ``size`` places from each ``first``."""
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


def _each_text(
    texts: DataFrame, gram: int, window: int, look, schema: str, *bitmaps: np.ndarray, docs: np.ndarray | None = None
) -> DataFrame:
    """The rows that ``look(lines, *bitmaps, doc)`` finds in each text, as
    arrays in the order of ``schema``.  The bitmap ``docs`` may tell which
    texts have any."""
    shared = texts.sparkSession.sparkContext.broadcast((docs, bitmaps))
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs, bitmaps = shared.value
        for batch in batches:
            batch = batch if docs is None else batch[has(docs, batch["doc"].to_numpy())]
            found = [look(_Lines(text, gram, window), *bitmaps, doc) for doc, text in zip(batch["doc"].to_numpy(), batch["text"])]
            if found:
                yield pd.DataFrame({name: np.concatenate(column) for name, column in zip(names, zip(*found))})

    return texts.mapInPandas(run, schema)


def _stretches(text: _Lines, repeated: np.ndarray, doc: int) -> tuple:
    first, size, stretch = text.stretches(repeated)
    again = np.zeros(len(first), bool)
    at = _places(first, size)
    lines = np.sort(text.lines[at])
    if (lines[1:] == lines[:-1]).any():  # the text may repeat itself, even within one stretch
        _, which, n = np.unique(text.hashes(at), return_inverse=True, return_counts=True)
        again = np.logical_or.reduceat(n[which] > 1, np.cumsum(size) - size)
    return text.lows[first].view(np.int64), stretch, size, np.full(len(first), doc), first, again


def _unsettled(text: _Lines, prints: np.ndarray, places: np.ndarray, doc: int) -> tuple:
    first, size, stretch = text.stretches(prints)
    here = has(places, _place_key(np.full(len(first), doc), first, stretch))
    at = _places(first[here], size[here])
    return text.hashes(at), np.full(len(at), doc), at


def _cut(text: str, places, sizes, hashes, min_words: int) -> tuple[str, list[tuple[int, int]], int]:
    """The text without its repeated passages, ``sizes`` of them in a row at
    each of the ``places``; where they were, in code points; and the number of
    words deleted."""
    data = text.encode("utf-8", "replace")
    words, starts, stops = spaced_words(data)
    ends = places + sizes + min_words - 1
    fits = ends <= len(words)
    places, ends, hashes = places[fits], ends[fits], hashes[fits]
    # Others were found in another text with the same id.
    same = stretch_hashes(words, places, ends).view(np.int64) == hashes
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, places[same], 1)
    np.add.at(repeated, ends[same], -1)
    inside = np.diff(np.cumsum(repeated) > 0, prepend=False, append=False)
    edges = np.flatnonzero(inside).reshape(-1, 2)
    kept, spans, at, chars = [], [], 0, 0
    for first, last in edges:
        begin, end = int(starts[first]), int(starts[last]) if last < len(words) else len(data)
        piece = data[at:begin].decode("utf-8")
        kept.append(piece)
        chars += len(piece)
        spans.append((chars, chars + len(data[begin : stops[last - 1]].decode("utf-8"))))
        chars += len(data[begin:end].decode("utf-8"))
        at = end
    kept.append(data[at:].decode("utf-8"))
    out = "".join(kept)
    return (out.rstrip() if at == len(data) and spans else out), spans, int((edges[:, 1] - edges[:, 0]).sum())


def drop_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with every later
    repetition of a passage of ``min_words`` words or more deleted.

    Adds ``n_deleted`` (words deleted) and ``deleted`` (their places in the
    original text: code points, end exclusive); input columns of these names
    are replaced.  A text that repeats earlier text from start to end becomes
    empty; its row stays.  Null and empty texts, shorter texts and rows
    without an id are returned as they are.  Rows that share an id count as
    one document: equal ones all stay.
    """
    gram = (min_words + 2) // 2
    window = min_words - gram + 1
    slim = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    texts = slim.where(F.col("doc").isNotNull() & F.col("text").isNotNull())
    texts = texts.where(F.length("text") >= 2 * min_words - 1)
    prints = _each_text(texts, gram, window, lambda text, doc: (text.lines[winnow(text.lines, window)].view(np.int64),), "print long")
    repeated = bitmap_of(prints.groupBy("print").agg(F.count("*").alias("n")).where("n > 1"), "print")
    stretches = written(
        _each_text(
            texts, gram, window, _stretches, "print long, hash long, size int, doc long, at int, again boolean", repeated
        ),
        "stretches",
    )
    place, key = F.struct("doc", "at"), ["print", "hash", "size"]
    equal = written(
        stretches.groupBy(*key).agg(F.min(place).alias("first"), F.count("*").alias("n"), F.max("again").alias("again")),
        "stretches",
    )
    differing = equal.groupBy("print").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    differs = bitmap_of(differing, "print")
    unsettled = written(
        equal.where(among(differs)("print")).select("first.doc", _place_keys("first.doc", "first.at", "hash").alias("key")),
        "unsettled",
    )
    passages = written(
        _each_text(
            texts, gram, window, _unsettled, "hash long, doc long, at int",
            differs, bitmap_of(unsettled, "key"), docs=bitmap_of(unsettled, "doc"),
        ),
        "passages",
    )
    firsts = passages.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    later = [
        found.join(first.where("n > 1").select(*on, "first"), on)
        .where(F.struct("doc", "at") != F.col("first"))
        .select("doc", "at", size.alias("size"), "hash")
        for found, first, on, size in (
            (stretches, equal, key, F.col("size")), (passages, firsts, ["hash"], F.lit(1)),
        )
    ]
    runs = (
        later[0]
        .unionByName(later[1])
        .groupBy(F.col("doc").alias("_repeat_of"))
        .agg(F.collect_list(F.struct("at", "size", "hash")).alias("_repeats"))
        .select("_repeat_of", F.struct(*[F.col(f"_repeats.{c}").alias(c) for c in ("at", "size", "hash")]).alias("_repeats"))
    )

    @F.pandas_udf(f"text string, deleted {DELETED}, n_deleted int")
    def cut(text: pd.Series, *repeats: pd.Series) -> pd.DataFrame:
        rows = [(None, [], 0) if t is None else _cut(t, *r, min_words) for t, *r in zip(text, *repeats)]
        return pd.DataFrame(
            {
                "text": [r[0] for r in rows],
                "deleted": [[{"start": a, "stop": b} for a, b in r[1]] for r in rows],
                "n_deleted": [r[2] for r in rows],
            }
        )

    found = F.col("_repeats").isNotNull()
    joined = docs.drop("n_deleted", "deleted").join(runs, F.col("doc_id") == F.col("_repeat_of"), "left")
    columns = [c for c in joined.columns if c not in ("_repeat_of", "_repeats")]
    repeats = [F.col(f"_repeats.{c}") for c in ("at", "size", "hash")]
    joined = joined.withColumn("_cut", cut(F.when(found, F.col("text")), *repeats))
    return joined.select(
        *[F.when(found, F.col("_cut.text")).otherwise(F.col("text")).alias("text") if c == "text" else c for c in columns],
        F.col("_cut.n_deleted").alias("n_deleted"),
        F.col("_cut.deleted").alias("deleted"),
    )
