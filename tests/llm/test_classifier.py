"""The factorisation machine against all pairs written out, and its accuracy on held-out texts made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from herdrecon.llm import classifier
from herdrecon.llm.queries import text_scores

SCHEMA = "doc_id long, text string, n_chars long, label string"


def made_up(n: int):
    """Sentences, and junk made of the same words: with symbols, in capitals, or one word over and over."""
    rnd = random.Random(1)
    words = "the cow eats green grass on a wide meadow near one river and sleeps under old trees".split()
    junk = [lambda w: " ".join(f"{x}{rnd.choice(['###', '%%', '$$'])}" for x in w), lambda w: "!! ".join(w).upper(), lambda w: " ".join(w[:1] * 50)]
    rows, labels = [], []
    for i in range(n):
        picked = [rnd.choice(words) for _ in range(rnd.randint(5, 80))]
        text = rnd.choice(junk)(picked) if i % 3 == 0 else " ".join(picked) + "."
        rows.append((i, text, len(text), "clash"))
        labels.append((i, int(i % 3 != 0), "clash"))
    return rows, labels


def test_linear_time_sum_is_the_sum_over_all_pairs():
    draw = np.random.default_rng(1)
    machine = classifier.FactorisationMachine(
        0.3, draw.normal(size=classifier.FEATURES), draw.normal(size=(classifier.FEATURES, classifier.FACTORS)))
    x = classifier.features(pa.array(["One cow\nand ONE tree", None, "", "## ! 12"]), pa.array([9, None, 0, 3]))
    for i, margin in enumerate(machine.margins(x)[0]):
        own = range(x.starts[i], x.starts[i + 1])
        want = 0.3 + sum(machine.weights[x.index[j]] * x.value[j] for j in own)
        want += sum(machine.factors[x.index[j]] @ machine.factors[x.index[k]] * x.value[j] * x.value[k] for j, k in combinations(own, 2))
        assert margin == pytest.approx(want, rel=1e-4)


def test_held_out_texts(spark):
    rows, labels = made_up(600)
    docs = spark.createDataFrame(rows, SCHEMA)
    machine = classifier.train(docs, spark.createDataFrame(labels, "doc_id long, quality int, text string"))
    held = {r.doc_id for r in docs.where(classifier.held_out()).collect()}
    scores = {r.doc_id: r.score for r in classifier.classified(docs, machine).collect()}
    assert 60 < len(held) < 200 and set(scores) == set(range(600))
    assert np.mean([(scores[i] >= 0.3) == (i % 3 != 0) for i in held]) >= 0.97


def test_odd_rows(spark):
    """Nulls, empty and very long texts, repeated rows, contradicting and missing labels, and no declared length."""
    rows, labels = made_up(90)
    rows += [(None, None, None, None), (1000, "", 0, ""), rows[4], rows[4], (1001, "the cow " * 700_000, 5_600_000, ""), (1002, "x" * 5_000_000, None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([*labels, (1, 0, ""), (2, None, ""), (None, 1, ""), (7777, 1, "")], "doc_id long, quality int, score string")
    found = classifier.classified(docs, classifier.train(docs, labels)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id == 4}) == 1
    untaught = classifier.train(docs, labels.limit(0))
    assert all(abs(r.score - 0.5) < 0.3 for r in classifier.classified(docs.drop("n_chars"), untaught).collect())
    assert classifier.classified(docs.limit(0), untaught).collect() == []


def test_whole_table(spark, sf001):
    found = text_scores(spark, sf001)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    right = [r.predicted == labels[r.doc_id] for r in found.collect() if r.held_out and r.doc_id in labels]
    assert np.mean(right) >= 0.95
