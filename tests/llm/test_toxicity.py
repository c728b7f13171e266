"""Toxicity learned from positive and unlabelled text.  All texts are made up
for the tests, and so are the insults in them."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oeeforge.llm.toxicity import fit_positive_unlabelled, learn_toxicity, score_text, text_features, toxicity_score

LABELS = "doc_id long, toxic int"


def made_up(n: int, seed: int = 3) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    common = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for doc in range(n):
        words = rng.choices(common, k=rng.randint(20, 200))
        toxic = int(rng.random() < 0.15)
        for _ in range(toxic * rng.randint(2, 5)):
            words.insert(rng.randrange(len(words)), rng.choice(["Zwonk", "zwonkish", "zwonker", "PLEEB", "pleebs"]))
        rows.append((doc, " ".join(words), toxic))
    return rows


def test_finds_toxic_documents_that_it_has_not_seen(spark):
    rows = made_up(1500)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(d, t) for d, _, t in rows if d < 1000] + [(5000, 1), (None, 1), (1, None)], LABELS)
    model = learn_toxicity(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity_score(F.col("text"), model)).collect()}
    held_out = [(scores[d] >= 0.5, t == 1) for d, _, t in rows if d >= 1000]
    assert np.mean([a == b for a, b in held_out]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())


def test_toxic_documents_hidden_in_the_unlabelled_text_do_no_harm():
    rng = np.random.default_rng(1)
    toxic = np.zeros((400, 2), np.float32)
    toxic[:, 0] = 1
    toxic[:, 1] = rng.random(400) < 0.5
    clean = np.zeros((1600, 2), np.float32)
    clean[:, 1] = rng.random(1600) < 0.5
    weights, bias = fit_positive_unlabelled(toxic, np.vstack([toxic, clean]), prior=0.2)
    assert weights[0] + bias > 1 and bias < -1
    assert abs(weights[1]) < 1


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1)], 1.0), ([(9, 1), (1, 0)], 0.5)])
def test_nothing_to_learn_from(spark, labels, score):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame(labels, LABELS))
    assert score_text("any text", model) == pytest.approx(score, abs=1e-5)


def test_features_of_odd_texts():
    assert text_features(None) == text_features("") == text_features("12 _ !?") == set()
    assert text_features("Ab ab") == {"ab "}
    assert {"übel ", "übe", "übe+", "übelst "} <= text_features("ÜBEL, übelst")
