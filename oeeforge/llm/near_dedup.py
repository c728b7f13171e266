"""Group documents whose word shingles have a similarity of 0.8 or more.

Each document is a weighted set of shingles (five consecutive words), and
its signature comes from darts: every element owns a random stream of
hashed darts over (weight, rank); those that fall below the element's weight
are thrown at a coordinate of the signature, and each coordinate keeps the
dart with the lowest rank.  Two documents agree in a coordinate with the
probability of their weighted Jaccard similarity, and a document needs only
about ``k log k`` darts in all, however many shingles it has.

Documents that agree in all coordinates of a band meet in a bucket.  A bucket
never emits all its pairs: each member is first compared with the member that
shares most buckets with others (the likely original of a family of edited
copies) and with its neighbours in the order of the signature's next
coordinates (its closest relatives).  Where that leaves a bucket in several
groups, its members are joined on their rarest shingles, which finds every
pair between groups that can still be similar enough.  Exact copies are
grouped by a digest before, so thousands of them count as one member.  Every
proposed pair is checked exactly on the documents' whole shingle sets; the
links' connected components are the groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from oeeforge.llm.components import connected_components
from oeeforge.llm.storage import written
from oeeforge.llm.text import folded_words, gram_hashes, mix, stretch_hashes

#: Chance of at most 0, 1, 2, ... darts in a cell that holds one on average.
_DARTS = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(20)])
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def dart_minhash(elements: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Signature of ``k`` dart hashes of a weighted set (not empty).

    The plane of an element is cut into cells of unit weight and unit rank,
    each holding one dart on average.  Ranks are thrown slice by slice until
    every coordinate has a dart.
    """
    columns = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), columns)
    column = np.arange(len(owner)) - np.repeat(np.cumsum(columns) - columns, columns)
    plane = mix(elements[owner] + _GOLDEN * (column.astype(np.uint64) + np.uint64(1)))
    signature, missing = np.zeros(k, np.uint64), np.ones(k, bool)
    low, high = 0, math.ceil(k * (math.log(k) + 3) / weights.sum())
    while missing.any():
        slices = np.arange(low, high)
        cells = mix(plane[:, None] ^ mix(slices.astype(np.uint64) + _GOLDEN)[None, :]).ravel()
        darts = np.searchsorted(_DARTS, _unit(cells), "right")
        cell = np.repeat(np.arange(len(cells)), darts)
        nth = np.arange(len(cell)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(cells[cell] + _GOLDEN * (nth.astype(np.uint64) + np.uint64(1)))
        row = cell // len(slices)
        inside = column[row] + _unit(mix(dart + np.uint64(1))) < weights[owner[row]]
        dart, rank = dart[inside], (slices[cell % len(slices)] + _unit(mix(dart + np.uint64(2))))[inside]
        coordinate = (mix(dart + np.uint64(3)) % np.uint64(k)).astype(np.int64)
        last_first = np.argsort(-rank, kind="stable")
        found = np.zeros(k, np.uint64)
        found[coordinate[last_first]] = dart[last_first]
        hit = np.zeros(k, bool)
        hit[coordinate] = True
        signature = np.where(missing & hit, found, signature)
        missing &= ~hit
        low, high = high, 2 * high
    return signature


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words; of all words, if fewer."""
    raw = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    stops = np.flatnonzero(raw == 32) + 1
    starts = np.concatenate([[0], stops[:-1]])
    each = stretch_hashes(raw, starts, stops)
    return gram_hashes(each, min(size, len(each)))


def _signatures(size: int, bands: int, rows: int, repeats: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shift = np.arange(bands, dtype=np.uint64)[:, None]
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc"], batch["text"]):
                words = folded_words(text)
                if not words:
                    continue
                elements, weights = np.unique(shingles(words, size), return_counts=True)
                weights = weights.astype(float) if repeats else np.ones(len(elements))
                signature = dart_minhash(elements, weights, bands * rows)
                keys = mix(signature.reshape(bands, rows) + shift)
                key = keys[:, 0]
                for i in range(1, rows):
                    key = mix(key ^ keys[:, i])
                # One byte of each of the eight coordinates after the band's own.
                after = (np.arange(1, bands + 1)[:, None] * rows + np.arange(8)) % (bands * rows)
                order = np.ascontiguousarray(signature.astype(np.uint8)[after]).view(">u8").ravel()
                digest = hashlib.blake2b(b" ".join(words), digest_size=16).digest()
                out.append((doc, digest, key.view(np.int64), order.astype(np.int64)))
            yield pd.DataFrame(out, columns=["doc", "digest", "band", "near"])

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(shingles(folded_words(t), size).astype(np.uint32)).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc"], "grams": sets})

    return run


@F.pandas_udf(DoubleType())
def jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of common values of two sorted sets of 32-bit integers."""
    out = []
    for x, y in zip(a, b):
        both = np.sort(np.concatenate([np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)]), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        out.append(common / (len(both) - common))
    return pd.Series(out, dtype=float)


def _proposed(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) to check, a few for each member (doc, band, near, n) of a
    bucket that holds ``n`` > 1."""
    fame = shared.groupBy("doc").agg(F.sum("n").alias("fame"))
    best = (
        shared.join(fame, "doc")
        .groupBy("band")
        .agg(F.min(F.struct(-F.col("fame"), F.col("doc"))).alias("best"))
        .select("band", F.col("best.doc").alias("b"))
    )
    ordered = Window.partitionBy("band").orderBy("near", "doc")
    beside = shared.select(F.col("doc").alias("a"), F.lag("doc").over(ordered).alias("b"))
    pairs = shared.join(best, "band").select(F.col("doc").alias("a"), "b").union(beside)
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets are similar enough."""
    # Both sides of these joins grow with the corpus: texts and sets are shuffled once.
    return (
        pairs.hint("merge").join(sets.toDF("a", "of_a"), "a")
        .hint("merge")
        .join(sets.toDF("b", "of_b"), "b")
        .where(jaccard("of_a", "of_b") >= similarity)
    )


@F.pandas_udf(ArrayType(IntegerType()))
def _values(grams: pd.Series) -> pd.Series:
    return grams.map(lambda g: np.frombuffer(g, np.int32))


def _between_groups(sets: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Every pair (a, b) of ``sets`` (doc, grams) with different ``labels``
    (doc, label) that can be similar enough.

    Shingles are ordered from rare to common.  If the first shingle that two
    sets share has ``i`` of ``n`` before it in one and ``j`` of ``m`` in the
    other, they share at most ``min(n - i, m - j)``.  So only the rarest
    shingles of a set are joined, and what a whole family of texts shares
    proposes no pair of members that differ too much in the rest.
    """
    least = similarity - 1e-9
    grams = sets.select("doc", (F.length("grams") / 4).cast("int").alias("n"), F.explode(_values("grams")).alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    ranked = (
        grams.join(common, "gram")
        .groupBy("doc", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("in"))
        .select("doc", "n", (F.col("n") - F.size("in")).alias("alone"), F.posexplode("in").alias("at", "in"))
        .select("doc", "n", (F.col("alone") + F.col("at")).alias("i"), "in.gram")
        .where(F.col("n") - F.col("i") >= least * F.col("n"))
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    rare = written(ranked.join(labels.join(sizes, "label"), "doc"), "rare_shingles")
    # Members of a shingle's largest group need no comparison with each other.
    main = (
        rare.groupBy("gram")
        .agg(F.max(F.struct("size", "label")).alias("main"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high")
        .select("gram", F.col("main.label").alias("main"))
    )
    rare = written(
        rare.join(main, "gram").select("gram", "doc", "n", "i", "label", (F.col("label") == F.col("main")).alias("inner")),
        "rare_shingles",
    )
    # Of two similar sets, one has the shared shingle among its very first.
    first = rare.where(F.col("n") - F.col("i") >= least * (F.col("n") + F.col("i")))
    other = rare.toDF("gram", "b", "m", "j", "label_b", "inner_b")
    shared = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j"))
    can_be = (F.col("label") != F.col("label_b")) & (shared >= least * (F.col("n") + F.col("m") - shared))
    found = [
        one.join(two, "gram").where(can_be).select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b"))
        for one, two in ((first.where("!inner"), other), (first.where("inner"), other.where("!inner_b")))
    ]
    return found[0].union(found[1]).distinct()


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    size: int = 5,
    bands: int = 25,
    rows: int = 5,
    weigh_repeats: bool = False,
) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs``: the smallest id of its
    group of copies and near copies.

    Words are compared without case and punctuation.  A shingle weighs 1,
    or its number of occurrences with ``weigh_repeats`` (for the choice of
    pairs; the exact check is on sets).  Texts shorter than ``size`` words
    are one shingle.  Null texts and texts without words are groups of their
    own; rows without an id have no group; rows that share an id count as
    one document.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    texts = slim.where(F.col("doc").isNotNull() & F.col("text").isNotNull())
    signed = written(
        texts.mapInPandas(
            _signatures(size, bands, rows, weigh_repeats),
            "doc long, digest binary, band array<long>, near array<long>",
        ),
        "signatures",
    )
    copies = written(signed.groupBy("digest").agg(F.min("doc").alias("first")), "copies")
    # One id for each different text: too many to send to every task, though their file looks small.
    firsts = copies.select(F.col("first").alias("doc")).distinct().hint("merge")
    originals = signed.join(firsts, "doc", "left_semi")
    members = originals.select("doc", F.explode(F.arrays_zip("band", "near")).alias("in")).select("doc", "in.*")
    size_of = F.count("*").over(Window.partitionBy("band"))
    shared = written(members.withColumn("n", size_of).where("n > 1"), "buckets")
    pairs = written(_proposed(shared), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    sets = texts.join(wanted.hint("merge"), "doc", "left_semi").mapInPandas(_shingle_sets(size), "doc long, grams binary")
    labels = connected_components(_links(pairs, sets, similarity))
    # Buckets of two are compared; in larger ones of several groups, links between these can be missing.
    grouped = shared.where("n > 2").join(labels.withColumnRenamed("node", "doc"), "doc", "left").select(
        "band", "doc", F.coalesce("label", "doc").alias("label")
    )
    mixed = grouped.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    open_ = written(grouped.join(mixed, "band", "left_semi").select("doc", "label").distinct(), "open")
    if not open_.isEmpty():
        sets = written(
            texts.join(open_.hint("merge"), "doc", "left_semi").mapInPandas(_shingle_sets(size), "doc long, grams binary"),
            "sets",
        )
        more = _links(written(_between_groups(sets, open_, similarity), "pairs"), sets, similarity)
        joined = connected_components(
            more.select("a", "b")
            .join(open_.toDF("a", "label_a"), "a")
            .join(open_.toDF("b", "label_b"), "b")
            .select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
        ).toDF("label", "lowest")
        # Labels are members of their groups, also where a group is a single document.
        alone = joined.select(F.col("label").alias("node"), "label").join(labels, "node", "left_anti")
        labels = (
            labels.union(alone).join(joined, "label", "left").select("node", F.coalesce("lowest", "label").alias("label"))
        )
    classes = (
        signed.join(copies, "digest")
        .join(labels.select(F.col("node").alias("first"), "label"), "first", "left")
        .groupBy("doc")
        .agg(F.min(F.coalesce("label", "first")).alias("class"))
    )
    return slim.select("doc").join(classes, "doc", "left").select(
        F.col("doc").alias("doc_id"), F.coalesce("class", "doc").alias("class_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest
    id.  Rows without an id stay."""
    classes = near_duplicates(docs, **options)
    later = classes.where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")
