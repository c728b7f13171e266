"""Score documents for toxicity, learned from confirmed toxic ones and
unlabelled text.

Moderators confirm toxic documents; nobody confirms that the rest is clean.
The classifier therefore takes its positive examples from the labels and
everything else from text of any kind, in which toxic documents hide.  Its
risk counts all that text as clean and takes back what the toxic share of it
(the class prior) adds to that by the positive examples.  Where the estimate
falls below zero the model has begun to learn single documents by heart, and
the step goes the other way (non-negative positive-unlabelled learning).

A document is the set of its words and of their first letters, which
inflected and compounded words share.  The model weighs those that are most
over-represented in toxic documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeeforge.llm.storage import written

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings of words that are features.
BEGINNINGS = (3, 4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature that a document may have, and of none."""

    weights: dict[str, float]
    bias: float


def text_features(text: str | None) -> set[str]:
    """A text's words, each followed by a space, and their beginnings, those
    of several words a second time with a plus sign."""
    words = set(_WORD.findall((text or "").lower()))
    found = {w + " " for w in words}
    for n in BEGINNINGS:
        begun = set()
        for w in words:
            if len(w) > n:
                start = w[:n]
                if start in begun:
                    found.add(start + "+")
                else:
                    begun.add(start)
        found |= begun
    return found


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model from the features (0 or 1) of
    positive and unlabelled examples, by gradient steps on the non-negative
    risk.  ``prior`` is the share of positives among the unlabelled."""
    theta = np.zeros(positive.shape[1] + 1, np.float64)
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def slopes(x: np.ndarray, error: np.ndarray) -> np.ndarray:
        return np.append(x.T @ error.astype(np.float32), error.sum()) / len(x)

    for step in range(1, steps + 1):
        p, u = (x @ theta[:-1].astype(np.float32) + theta[-1] for x in (positive, unlabelled))
        p, u = np.clip(p, -30, 30).astype(float), np.clip(u, -30, 30).astype(float)
        likely_p, likely_u = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        clean_slope = slopes(unlabelled, likely_u) - prior * slopes(positive, likely_p)
        if clean_risk < 0:
            slope = -clean_slope
        else:
            slope = clean_slope + prior * slopes(positive, likely_p - 1)
        slope[:-1] += decay * theta[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic, any_text = Counter(), Counter()
        for text, is_toxic, is_any in zip(batch["text"], batch["toxic"], batch["unlabelled"]):
            found = text_features(text)
            if is_toxic:
                toxic.update(found)
            if is_any:
                any_text.update(found)
        rows = [(f, toxic[f], any_text[f]) for f in toxic.keys() | any_text.keys()]
        yield pd.DataFrame(rows, columns=["feature", "toxic", "unlabelled"])


def _telling(sample: DataFrame, n_toxic: int, n_any: int, size: int) -> list[str]:
    """The ``size`` features whose share among the toxic documents exceeds
    that among all by most standard errors."""
    counts = sample.mapInPandas(_count_features, "feature string, toxic long, unlabelled long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("unlabelled").alias("u")).where("t > 2")
    error = F.sqrt(F.col("t") / n_toxic**2 + (F.col("u") + 1) / n_any**2)
    excess = (F.col("t") / n_toxic - F.col("u") / n_any) / error
    best = counts.select("feature", excess.alias("excess")).where("excess > 3").orderBy(F.desc("excess"), "feature")
    return [r["feature"] for r in best.limit(size).collect()]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, n_toxic: int = 3000, n_unlabelled: int = 6000, n_features: int = 1000
) -> ToxicityModel:
    """Fit on about ``n_toxic`` of the documents that ``labels`` (doc_id,
    toxic 0 or 1) marks as toxic and about ``n_unlabelled`` of all ``docs``
    (doc_id, text), both spread by a hash of the id.

    The class prior is the toxic share of the labels.  These bounds and
    ``n_features`` limit what reaches the driver: for each document the
    numbers of its telling features.  Null labels and ids are ignored.
    Without any toxic document, or without others, every text gets the
    labels' toxic share as its score (0 without labels).
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropna()
    n_known, n_marked = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = n_marked / n_known if n_known else 0.0
    odds = math.log(max(share, 1e-6) / max(1 - share, 1e-6))
    if not 0 < share < 1:
        return ToxicityModel({}, odds)

    def one_in(n: int, of: int) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.lit(max(1, math.ceil(of / n)))) == 0

    marked = known.where((F.col("toxic") == 1) & one_in(n_toxic, n_marked)).select("doc_id", F.lit(True).alias("toxic"))
    rows = docs.where("doc_id is not null").select("doc_id", "text")
    rows = rows.withColumn("unlabelled", one_in(n_unlabelled, rows.count()))
    rows = rows.join(F.broadcast(marked.distinct()), "doc_id", "left").withColumn("toxic", F.col("toxic").isNotNull())
    sample = written(rows.where("toxic or unlabelled"), "sample")
    n_sampled = sample.agg(F.count_if("toxic"), F.count_if("unlabelled")).first()
    if not all(n_sampled):
        return ToxicityModel({}, odds)
    features = _telling(sample, *n_sampled, n_features)
    places = {f: i for i, f in enumerate(features)}

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(places[f] for f in text_features(t) & places.keys()) for t in texts])

    found = sample.select("doc_id", "toxic", "unlabelled", present("text").alias("found")).collect()
    found.sort(key=lambda r: (r["doc_id"], r["found"]))

    def matrix(kind: str) -> np.ndarray:
        chosen = [r["found"] for r in found if r[kind]]
        out = np.zeros((len(chosen), len(features)), np.float32)
        for row, at in zip(out, chosen):
            row[at] = 1
        return out

    weights, bias = fit_positive_unlabelled(matrix("toxic"), matrix("unlabelled"), share)
    return ToxicityModel(dict(zip(features, weights.tolist())), bias)


def score_text(text: str | None, model: ToxicityModel) -> float:
    """Probability that a text is toxic."""
    logit = model.bias + sum(model.weights[f] for f in sorted(text_features(text) & model.weights.keys()))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; nulls count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(t, model) for t in texts], dtype=float)

    return score(text)
