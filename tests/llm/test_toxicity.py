"""Toxicity scores on small texts; all of them, insults included, are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from celltrail.llm import toxicity

PLAIN = [a + b for a in ("ta", "ré", "zu", "mo", "ik", "or") for b in ("ning", "lüst", "stan", "rado", "pple", "ver")]
RUDE = ["grumblefool", "nitwhistle"]


def text(rng, rude, n=80):
    words = [rng.choice(PLAIN) for _ in range(n)]
    for _ in range(n // 20 if rude else 0):
        words[rng.randrange(n)] = rng.choice(RUDE) + rng.choice(["", "s", "ish"])
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(4)
    return [(i, text(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(600)]


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.fit([t for _, t, _ in labelled], np.array([y for *_, y in labelled]))


def test_scores_hold_for_new_texts_and_misspelt_words(model):
    rng = random.Random(9)
    rude, clean = [text(rng, True) for _ in range(60)], [text(rng, False) for _ in range(60)]
    misspelt = [t.replace("grumble", "grumbel").replace("nitw", "nittw") for t in rude]
    assert np.mean(model.scores(rude) >= 0.5) > 0.95
    assert np.mean(model.scores(clean) >= 0.5) < 0.05
    assert np.quantile(model.scores(misspelt), 0.05) > np.quantile(model.scores(clean), 0.95)


def test_a_score_depends_on_its_text_alone(model, monkeypatch):
    rng = random.Random(2)
    texts = [text(rng, i % 2, 200) for i in range(30)] + ["", None, "é", "!!! ...", "tazu " * 500]
    alone = [model.scores([t])[0] for t in texts]
    assert model.scores(texts) == pytest.approx(alone)
    monkeypatch.setattr(toxicity, "BLOCK", 501)  # blocks end inside texts and words
    assert model.scores(texts) == pytest.approx(alone)
    assert alone[30] == alone[31] == alone[33] < 0.5


def test_training_and_scoring_over_tables(spark, labelled):
    odd = [(None, "tazu", 1), (9000, None, None), (9001, None, 0), (9002, "", 1), (3, labelled[3][1], 0)]
    table = spark.createDataFrame([(i, t, y, "clash", 1.5) for i, t, y in labelled + odd], "id long, text string, toxic int, row string, score double")
    model = toxicity.train(table.select("id", "text"), table.select("id", "toxic"), max_docs=300)
    found = toxicity.score(table, model)
    assert found.columns == ["row", "score"] and found.count() == len(labelled) + len(odd)
    right = found.where("(score >= 0.5) = (row.toxic = 1) AND row.id < 9000").count()
    assert right > 0.95 * len(labelled)
    assert toxicity.drop_toxic(table, model).columns == table.columns


def test_without_both_labels_nothing_is_learned(spark):
    none = spark.createDataFrame([], "id long, text string, toxic int")
    assert toxicity.train(none, none).scores(["any", None]).max() < 0.01
    assert toxicity.fit(["a b"], np.array([1])).scores(["any"])[0] > 0.99
    assert toxicity.score(none, toxicity.fit([], np.array([], int))).count() == 0
