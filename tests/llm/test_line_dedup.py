"""Deleted passages equal those that a plain search finds.  All texts are
made up for the tests."""

import random

import pytest

from oeeforge.llm.line_dedup import drop_repeats


def plainly_deleted(texts: dict[int, list[str]], size: int) -> dict[int, list[bool]]:
    """Whether each word lies in a passage that has occurred before."""
    seen, out = set(), {}
    for doc in sorted(texts):
        words = texts[doc]
        out[doc] = [False] * len(words)
        for i in range(len(words) - size + 1):
            passage = tuple(words[i : i + size])
            if passage in seen:
                out[doc][i : i + size] = [True] * size
            seen.add(passage)
    return out


@pytest.mark.parametrize("size, seed", [(50, 1), (12, 2), (9, 3)])
def test_equals_a_plain_search(spark, size, seed):
    rng = random.Random(seed)

    def new_words(n: int) -> list[str]:
        return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n)]

    stock = [new_words(rng.randint(size // 2, 3 * size)) for _ in range(12)]
    texts = {}
    for doc in rng.sample(range(10_000), 150):
        words = []
        for _ in range(rng.randint(0, 6)):
            kind = rng.random()
            passage = rng.choice(stock)
            start = rng.randrange(len(passage)) if kind < 0.3 else 0
            if kind < 0.7:
                words += passage[start : start + rng.randint(size // 2, 3 * size)]
            elif kind < 0.8:
                words += new_words(rng.randint(1, 3)) * rng.randint(2, size)  # repeats itself
            words += new_words(rng.randint(0, size))
        texts[doc] = words
    rows = [(doc, "".join(w + rng.choice([" ", "\n", "  "]) for w in words)) for doc, words in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = {r["doc_id"]: r for r in drop_repeats(docs, size).collect()}
    want = plainly_deleted(texts, size)
    assert {d: r["n_deleted"] or 0 for d, r in out.items()} == {d: sum(gone) for d, gone in want.items()}
    assert any(map(any, want.values())) and not all(map(any, want.values()))
    for doc, gone in want.items():
        assert out[doc]["text"].split() == [w for w, g in zip(texts[doc], gone) if not g]
