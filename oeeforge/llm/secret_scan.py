"""Find credentials in text with SQL functions only.

Three rules find credentials by their form: an assignment to a telling name,
an access key id, a long hexadecimal string.  Two character Markov models,
one of random strings and one of ordinary words and identifiers, find the
rest: a long run of key characters is a secret if random strings explain it
much better than identifiers do (log-likelihood ratio).  The models are
learned from labelled samples as counts of character pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in listing order, with their patterns.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "random": "[A-Za-z0-9+/_=-]{20,}",
}
#: Quick tests that every text with a span of the kind passes.
_HINTS = PATTERNS | {"assign": r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"}
_SPANS = "array<struct<start:int,kind:int,stop:int>>"
_CODES = 128


def labelled_samples(docs: DataFrame, about: int = 2000) -> DataFrame:
    """(text, secret) to learn from: the long words of about ``about``
    documents, spread by a hash of their ids, as ordinary strings, and for
    each of those documents random strings in the usual alphabets of keys,
    derived from digests of its id.  Strings that the rules call secrets are
    no ordinary ones."""
    every = max(1, docs.count() // about)
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("doc_id", "text")
    text = F.regexp_replace(F.col("text"), F.lit("|".join(PATTERNS[k] for k in ("assign", "access", "hex"))), F.lit(" "))
    words = some.select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z0-9+/_=-]{6,}"), 0)).alias("text"))
    digest = F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 512)
    encoded = F.base64(F.unhex(digest))
    keys = some.select(F.explode(F.array(digest, encoded, F.translate(encoded, "+/=", "-_"), F.upper(encoded))).alias("text"))
    return words.withColumn("secret", F.lit(False)).union(keys.withColumn("secret", F.lit(True)))


def learn_models(samples: DataFrame) -> list[float]:
    """For each pair of ASCII characters, the log of how much likelier the
    second follows the first in secrets than in ordinary strings.

    Counts start at a half, so unseen pairs decide little and an empty
    table of samples gives zeros."""
    codes = F.transform(F.split("text", ""), lambda c: F.ascii(c))
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: a * _CODES + b)
    counted = (
        samples.where(F.length("text") > 1)
        .select("secret", F.explode(pairs).alias("pair"))
        .where(F.col("pair").between(0, _CODES * _CODES - 1))
        .groupBy("secret", "pair")
        .count()
    )
    counts = {True: [0.5] * _CODES**2, False: [0.5] * _CODES**2}
    for secret, pair, n in counted.collect():  # at most two numbers for each pair of characters
        counts[secret][pair] += n
    ratios = []
    for first in range(0, _CODES**2, _CODES):
        row = {k: v[first : first + _CODES] for k, v in counts.items()}
        sums = {k: sum(v) for k, v in row.items()}
        ratios += [math.log(a / sums[True]) - math.log(b / sums[False]) for a, b in zip(row[True], row[False])]
    return ratios


def _score(found: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a string: random against ordinary."""
    step = F.aggregate(
        F.split(found, ""),
        F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda a, c: F.struct(
            F.ascii(c).alias("last"),
            (a["sum"] + F.when(a["last"] < 0, 0.0).otherwise(F.get(ratios, a["last"] * _CODES + F.ascii(c)))).alias("sum"),
        ),
    )
    return step["sum"]


def _located(text: Column, kind: str, keep) -> Column:
    """Places of the pattern's matches for which ``keep(match)`` holds.

    The text between matches and the matches themselves alternate, so their
    lengths add up to each match's place."""
    pattern = F.lit(PATTERNS[kind])
    rank = list(PATTERNS).index(kind)
    none = F.array().cast(_SPANS)
    pieces = F.arrays_zip(
        F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, 0).alias("found")
    )

    def add(a: Column, piece: Column) -> Column:
        start = a["at"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("kind"), stop.alias("stop")))
        kept = piece["found"].isNotNull() & keep(piece["found"])
        return F.struct(stop.alias("at"), F.when(kept, F.concat(a["spans"], span)).otherwise(a["spans"]).alias("spans"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)
    return F.when(text.rlike(_HINTS[kind]), walked["spans"]).otherwise(none)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, comma-joined."""
    names = F.array(*[F.lit(k) for k in PATTERNS])
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ","
    )


def find_secrets(docs: DataFrame, ratios: list[float], least: float = 15.0) -> DataFrame:
    """``docs`` with ``n_assign``, ``n_access``, ``n_hex`` and ``n_random``
    (spans of each kind), ``rule_spans`` (those of the three rules) and
    ``spans`` (all), as text in code points, end exclusive.

    ``ratios`` comes from :func:`learn_models`; ``least`` is the
    log-likelihood ratio a random string must reach.  A random string that
    touches a span of a rule is not listed again.  Null texts count as empty.
    Input columns of the added names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # One constant, folded to an array before the job starts.
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    keeps = {
        "assign": lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6,
        "access": lambda m: F.lit(True),
        "hex": lambda m: F.lit(True),
        "random": lambda m: _score(m, table) >= least,
    }
    found = docs.withColumn("_spans", F.struct(*[_located(text, k, keep).alias(k) for k, keep in keeps.items()]))
    rules = F.concat("_spans.assign", "_spans.access", "_spans.hex")
    alone = F.filter(
        "_spans.random",
        lambda r: ~F.exists(rules, lambda s: (s["start"] < r["stop"]) & (s["stop"] > r["start"])),
    )
    return (
        found.withColumn("n_assign", F.size("_spans.assign").cast("long"))
        .withColumn("n_access", F.size("_spans.access").cast("long"))
        .withColumn("n_hex", F.size("_spans.hex").cast("long"))
        .withColumn("n_random", F.size(alone).cast("long"))
        .withColumn("rule_spans", _listed(rules))
        .withColumn("spans", _listed(F.concat(rules, alone)))
        .drop("_spans")
    )
