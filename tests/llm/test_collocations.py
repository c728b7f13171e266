"""Mined phrases equal those of counting everything.  All texts are made up
for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from oeeforge.llm.collocations import mine_phrases


def plain_phrases(docs, top, least, absorbed=80) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        gone = {
            p[i:j]
            for p, a in phrases.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= absorbed * n[p[i:j]]
        }
        rows = []
        for p, a in phrases.items():
            if p not in gone:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


def mined(spark, docs, **limits) -> set[tuple]:
    rows = mine_phrases(spark.createDataFrame(docs, "text string, lang string"), **limits).collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


@pytest.mark.parametrize("top, least", [(5, 3), (40, 2), (5000, 2)])
def test_equals_counting_everything(spark, top, least):
    rng = random.Random(top)
    words = ["New", "YORK", "über", "ÜBER", "the", "of", "state", "𝄞", "a\0", "a"] + [f"w{i}" for i in range(60)]
    stock = ["new york state of", "in  the\tend", "once upon a time there"]
    docs = []
    for lang in ("en", "de", None, "und"):
        for _ in range(60):
            parts = [rng.choice(stock) if rng.random() < 0.2 else rng.choice(words[: rng.choice([10, 70])]) for _ in range(60)]
            docs.append(("".join(p + rng.choice([" ", " ", " ", ", ", "\n", "\t "]) for p in parts), lang))
    docs += [(None, "en"), ("", "fr"), (" .\n", "fr"), docs[0], docs[0]]
    assert mined(spark, docs, top=top, least=least) == plain_phrases(docs, top, least)


def test_no_phrases(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [("one two three", "en")]) == set()


def test_columns_of_the_result_do_not_clash(spark):
    docs = spark.createDataFrame([("so it goes", "en", 7, "x")] * 30, "text string, lang string, rank int, phrase string")
    assert [tuple(r) for r in mine_phrases(docs).collect()] == [("en", 1, "so it goes", 30, 30, 30, 90, 1_000_000)]
