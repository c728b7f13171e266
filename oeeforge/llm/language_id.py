"""Identify languages by the pieces words can be cut into.

Each language has a probability for every piece of a fixed public
vocabulary.  The probability of a word is the sum over all ways to cut it
into pieces (a forward pass over its letters), so it depends on no single
segmentation.  Probabilities are learned by expectation maximisation: each
round counts every piece in proportion to the segmentations that use it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")
#: Letters of a word that are cut at once; longer words are cut in parts.
_LONGEST = 24
_START = "▁"
#: Words whose scores a worker remembers.
_REMEMBERED = 400_000


def read_pieces(path: str | None = None) -> list[str]:
    """Pieces of letters in a SentencePiece model, a leading mark for the
    start of a word included.  The default is ``piece_bpe_32k.model`` in the
    folder named by TOKENIZER_DIR."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if re.fullmatch(rf"{_START}?[^\W\d_]*", p) and p)


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case, long ones in parts."""
    words = _WORD.findall((text or "").lower())
    if any(len(w) > _LONGEST for w in words):
        words = [w[i : i + _LONGEST] for w in words for i in range(0, len(w), _LONGEST)]
    return words


@dataclass(frozen=True)
class Cuts:
    """All pieces that can be part of a segmentation of some words: word
    number, first and last letter, number of the piece; by last letter."""

    word: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    piece: np.ndarray
    length: np.ndarray


def cut_words(words: list[str], pieces: dict[str, int], longest: int) -> Cuts:
    """A letter that is no piece counts as the unknown piece, the last
    number (``len(pieces)``)."""
    found, lengths, unknown = [], [], len(pieces)
    for n, word in enumerate(words):
        word = _START + word
        lengths.append(len(word))
        for i in range(len(word)):
            found.append((n, i, i + 1, pieces.get(word[i], unknown)))
            for j in range(i + 2, min(len(word), i + longest) + 1):
                if (piece := pieces.get(word[i:j])) is not None:
                    found.append((n, i, j, piece))
    table = np.array(found, np.int32).reshape(-1, 4)
    table = table[np.argsort(table[:, 2], kind="stable")]
    return Cuts(*table.T, np.array(lengths, np.int64))


def _pass(cuts: Cuts, chances: np.ndarray) -> np.ndarray:
    """Probability of each word's letters up to every place, for each column
    of ``chances`` (one row for each piece found)."""
    most = int(cuts.length.max(initial=0))
    upto = np.zeros((len(cuts.length), most + 1, chances.shape[1]))
    upto[:, 0] = 1
    edges = np.searchsorted(cuts.stop, np.arange(1, most + 2))
    for stop in range(1, most + 1):
        part = slice(edges[stop - 1], edges[stop])
        word = cuts.word[part]
        if len(word):
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            upto[word[firsts], stop] = np.add.reduceat(upto[word, cuts.start[part]] * chances[part], firsts)
    return upto


def word_scores(words: list[str], pieces: dict[str, int], longest: int, chances: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language (columns)."""
    if not words:
        return np.zeros((0, chances.shape[1]))
    cuts = cut_words(words, pieces, longest)
    return np.log(_pass(cuts, chances[cuts.piece])[np.arange(len(words)), cuts.length])


def _expected(pieces: dict[str, int], longest: int, chances: np.ndarray):
    """Expected uses of each piece in the words of each language."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = cut_words(list(batch["word"]), pieces, longest)
            lang = batch["lang"].to_numpy()[cuts.word]
            chance = chances[cuts.piece, lang][:, None]
            upto = _pass(cuts, chance)[..., 0]
            # The same pass from the other end gives the letters that follow.
            length = cuts.length[cuts.word]
            back = np.argsort(length - cuts.start, kind="stable")
            turned = Cuts(
                cuts.word[back], (length - cuts.stop)[back], (length - cuts.start)[back], cuts.piece[back], cuts.length
            )
            after = _pass(turned, chance[back])[..., 0]
            share = upto[cuts.word, cuts.start] * chance[:, 0] * after[cuts.word, length - cuts.stop]
            uses = share / upto[cuts.word, length] * batch["n"].to_numpy()[cuts.word]
            found = pd.DataFrame({"lang": lang, "piece": cuts.piece, "uses": uses})
            yield found.groupby(["lang", "piece"], as_index=False).sum()

    return run


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    pieces: dict[str, int]
    longest: int
    chances: np.ndarray  # piece, language


def learn_languages(docs: DataFrame, pieces: list[str], about: int = 2000, rounds: int = 3) -> LanguageModel:
    """Learn from about ``about`` documents (text, lang) of each language,
    spread by a hash of the text.  Null texts and languages are ignored."""
    spark = docs.sparkSession
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = sorted(known.groupBy("lang").count().collect())
    languages = [r["lang"] for r in counts]
    numbers = {p: i for i, p in enumerate(pieces)}
    longest = max(map(len, pieces), default=1)
    chances = np.full((len(pieces) + 1, max(1, len(languages))), 1 / (len(pieces) + 1))
    if not languages:
        return LanguageModel([], numbers, longest, chances)
    every = spark.createDataFrame(
        [(r["lang"], i, max(1, r["count"] // about)) for i, r in enumerate(counts)], "lang string, number int, every long"
    )
    some = known.join(F.broadcast(every), "lang").where("pmod(xxhash64(text), every) = 0")

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(words_of)

    words = (
        some.select(F.col("number").alias("lang"), F.explode(cut("text")).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
        .persist()
    )
    for _ in range(rounds):
        uses = words.mapInPandas(_expected(numbers, longest, chances), "lang int, piece int, uses double")
        table = np.full_like(chances, 0.05)
        for lang, piece, n in uses.groupBy("lang", "piece").agg(F.sum("uses")).collect():  # at most the model's size
            table[piece, lang] += n
        chances = table / table.sum(0)
    words.unpersist()
    return LanguageModel(languages, numbers, longest, chances)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``, its probability among the learned
    languages.  Texts that are null or have no letter, and all texts if no
    language was learned, are ``und`` with score 0.  Of equally likely
    languages the first by name is taken."""
    spark_model = model

    @F.pandas_udf("lang string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = spark_model
        seen: dict[str, int] = {}
        table = np.zeros((0, len(m.languages)))
        for texts in batches:
            langs, scores = [], []
            for at in range(0, len(texts), 256):
                words = [words_of(t) for t in texts.iloc[at : at + 256]]
                new = sorted(set().union(*words).difference(seen)) if m.languages else []
                if len(seen) + len(new) > _REMEMBERED:
                    seen, table = {}, table[:0]
                    new = sorted(set().union(*words))
                seen.update(zip(new, range(len(seen), len(seen) + len(new))))
                parts = [word_scores(new[i : i + 20_000], m.pieces, m.longest, m.chances) for i in range(0, len(new), 20_000)]
                table = np.concatenate([table, *parts]) if parts else table
                for own in words:
                    # Signs such as ½ are part of words, but no letters.
                    if not m.languages or not any(w.isalpha() or any(map(str.isalpha, w)) for w in own):
                        langs.append("und")
                        scores.append(0.0)
                        continue
                    total = table[list(map(seen.__getitem__, own))].sum(0)
                    best = int(total.argmax())
                    langs.append(m.languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pd.DataFrame({"lang": langs, "score": scores})

    return guess(text)
