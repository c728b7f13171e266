"""Score documents for quality with a linear-chain conditional random field.

Every line of a document is good or bad.  Its features are shares of kinds
of characters and of repeated words, of the line itself and of its
neighbours; the chain prefers neighbouring lines to agree.  The probability
that a line is good, given all lines, comes from forward and backward
messages, and the document's score is their mean, weighted by the lines'
lengths.

The model is fitted on labelled documents whose lines take the document's
label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oeeforge.llm.text import spaced_words

_CODES = np.arange(256)
#: Kinds of bytes whose share in a line is a feature.
_KINDS = np.stack(
    [
        (_CODES >= 65) & (_CODES <= 90),
        (_CODES >= 48) & (_CODES <= 57),
        np.isin(_CODES, [ord(c) for c in ".,;:?'\"()-"]),
        np.isin(_CODES, [ord(c) for c in "!|"]),
        np.isin(_CODES, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{}~"]),
        _CODES == 32,
    ]
).astype(np.float32)
N_FEATURES = len(_KINDS) + 3


@dataclass(frozen=True)
class LineModel:
    """Weights of the standardised features of a line and its neighbours,
    and of two neighbouring lines being of one kind."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, length) of each line with its neighbours' features; an
    empty text is one empty line."""
    data = text.encode("utf-8", "replace") + b"\n"
    raw = np.frombuffer(data, np.uint8)
    stops = np.flatnonzero(raw == 10)
    starts = np.concatenate([[0], stops[:-1] + 1])
    length = (stops - starts).astype(np.float64)
    shares = np.add.reduceat(_KINDS[:, raw], starts, axis=1) / np.maximum(length, 1)
    words, begins, _ = spaced_words(data)
    n_words, repeated = np.zeros((2, len(starts)))
    if len(words):
        line = np.searchsorted(starts, begins, "right") - 1
        n_words = np.bincount(line, minlength=len(starts)).astype(float)
        same = np.append(False, words[1:] == words[:-1])
        repeated = np.bincount(line, same, minlength=len(starts)) / np.maximum(n_words, 1)
    own = np.vstack([shares, repeated, np.log1p(length), length / np.maximum(n_words, 1) / 10]).T
    around = np.pad(own, ((1, 1), (0, 0)))
    return np.hstack([own, around[:-2], around[2:]]), length


def _message(odds, stay: float):
    """Log-odds that a line is good, as told by its neighbour's log-odds."""
    return np.logaddexp(odds + stay, 0.0) - np.logaddexp(odds, stay)


def score_text(text: str | None, model: LineModel) -> float:
    """Mean probability of the lines being good, weighted by their length."""
    features, length = line_features(text or "")
    own = ((features - model.mean) / model.scale) @ model.weights + model.bias
    same = math.exp(model.stay)
    odds = np.exp(np.clip(own, -30, 30)).tolist()
    ahead, back, at = [1.0] * len(odds), [1.0] * len(odds), 1.0
    for i in range(1, len(odds)):
        at *= odds[i - 1]
        ahead[i] = at = (at * same + 1) / (at + same)
    at = 1.0
    for i in range(len(odds) - 2, -1, -1):
        at *= odds[i + 1]
        back[i] = at = (at * same + 1) / (at + same)
    good = np.array(ahead) * odds * back
    weight = np.maximum(length, 1)
    return float((good / (1 + good)) @ weight / weight.sum())


def fit_lines(texts: list[str | None], labels: list[int], chain: int = 32, steps: int = 300) -> LineModel:
    """Fit by gradient steps on the conditional likelihood.  Documents are
    cut into chains of up to ``chain`` lines; both labels weigh the same."""
    pieces, marks, sizes = [], [], []
    for text, label in zip(texts, labels):
        features, _ = line_features(text or "")
        for i in range(0, len(features), chain):
            pieces.append(features[i : i + chain])
            marks.append(label)
            sizes.append(1 / math.ceil(len(features) / chain))
    if len(set(marks)) < 2:  # nothing to tell apart
        width = 3 * N_FEATURES
        sure = 0.0 if not marks else 3.0 if marks[0] else -3.0
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width), sure, 0.0)
    lines = np.vstack(pieces)
    mean, scale = lines.mean(0), lines.std(0) + 1e-3
    n = np.array([len(p) for p in pieces])
    x = np.zeros((len(n), chain, lines.shape[1]), np.float32)
    for i, p in enumerate(pieces):
        x[i, : len(p)] = (p - mean) / scale
    there = np.arange(chain) < n[:, None]
    y = np.array(marks, float)
    weight = np.array(sizes) * np.where(y > 0, 0.5 / (y > 0).mean(), 0.5 / (y == 0).mean()) / n
    theta = np.zeros(x.shape[2] + 2)  # weights, bias, stay
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        own = np.where(there, x @ theta[:-2] + theta[-2], 0.0)
        stay = theta[-1]
        ahead, back = np.zeros_like(own), np.zeros_like(own)
        for t in range(1, chain):
            ahead[:, t] = _message(ahead[:, t - 1] + own[:, t - 1], stay)
            back[:, -t - 1] = np.where(there[:, -t], _message(back[:, -t] + own[:, -t], stay), 0.0)
        error = np.where(there, y[:, None] - 1 / (1 + np.exp(-np.clip(ahead + own + back, -30, 30))), 0.0)
        error *= weight[:, None]
        left, right = (ahead + own)[:, :-1], (back + own)[:, 1:]
        agree = np.logaddexp(left + right, 0) + stay
        moved = 1 - 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - agree, -30, 30)))
        slope = np.concatenate(
            [np.tensordot(error, x, 2), [error.sum()], [(np.where(there[:, 1:], moved, 0) * weight[:, None]).sum()]]
        ) / len(n) - 1e-3 * theta - np.append(np.zeros(len(theta) - 1), 0.05 * theta[-1])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineModel(mean, scale, theta[:-2], float(theta[-2]), float(theta[-1]))


def learn_quality(docs: DataFrame, labels: DataFrame, about: int = 4000) -> LineModel:
    """Fit on about ``about`` of the documents that ``labels`` (doc_id,
    quality 0 or 1) marks, spread by a hash of their ids.

    The sample bounds what is sent to the driver.  Labels of unknown
    documents, null labels and null ids are ignored.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").dropna()
    every = max(1, math.ceil(known.count() / about))
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", "text", "quality").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return fit_lines([r["text"] for r in rows], [r["quality"] for r in rows])


def quality_score(text: Column, model: LineModel) -> Column:
    """Probability from 0 to 1 that a text is good; nulls count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(t, model) for t in texts], dtype=float)

    return score(text)
