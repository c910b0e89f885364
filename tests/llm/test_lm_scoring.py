"""Counts and scores against plain loops, and that the target's style scores lower. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import pytest

from herdrecon.llm.lm_scoring import PRIOR, scored

SCHEMA = "doc_id long, text string, target string, id string"


def made_up_rows():
    rnd = random.Random(6)
    styles = ["the cow eats green grass on a wide meadow near one river".split(), "buy now cheap offer click here win big money today".split()]
    rows = [(i, " ".join(rnd.choice(styles[i % 2]) for _ in range(rnd.randint(2, 60))), "clash", "clash") for i in range(120)]
    return rows + [(200, None, "", ""), (201, "", "", ""), (202, "One.", "", ""), (None, "The cow eats", "", ""), rows[3], rows[3]]


@pytest.mark.parametrize("frequent", [0, 5, 2046])
def test_scores_match_plain_loops(spark, frequent):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    picked = {i for i in range(0, 60, 2)}
    got = scored(docs, spark.createDataFrame([(i,) for i in [*picked, None, 999]], "doc_id long"), frequent).collect()

    def pairs(text):
        words = [w.strip(string.punctuation) for w in (text or "").lower().split()]
        return list(zip([None, *words], [*words, None])) if words else []

    models = [Counter(p for r in part for p in pairs(r[1])) for part in ([r for r in rows if r[0] in picked], rows)]
    vocabulary = len({b for _, b in models[1]})
    size, scale = models[0].total(), models[0].total() / models[1].total()
    models[1] = Counter({p: n * scale for p, n in models[1].items()})
    after, before = ([Counter() for _ in models] for _ in range(2))
    for i, model in enumerate(models):
        for (a, b), n in model.items():
            before[i][a] += n
            after[i][b] += n

    def loss(i, a, b):
        single = (after[i][b] + 1) / (size + vocabulary)
        return -math.log((models[i][a, b] + PRIOR * single) / (before[i][a] + PRIOR))

    want = {r[0]: [loss(0, *p) - loss(1, *p) for p in pairs(r[1])] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        w = want[r.doc_id]
        assert r.n_words == max(len(w) - 1, 0)
        assert r.score == (pytest.approx(sum(w) / len(w), abs=1e-4) if len(w) > 2 else None)
    held_out = [r for r in got if r.doc_id is not None and 60 <= r.doc_id < 120]
    assert max(r.score for r in held_out if r.doc_id % 2 == 0) < min(r.score for r in held_out if r.doc_id % 2)


def test_rare_words_tell_documents_apart(spark):
    """Among thousands of more frequent words, two topics differ in rare words with the same endings."""
    common = " ".join(f"w{i}" for i in range(2500))
    topic = lambda name, i: " ".join(f"{name}{(i * 7 + j) % 40}ing" for j in range(30))
    rows = [(i, common) for i in range(40)] + [(100 + i, topic("farm" if i % 2 else "bank", i)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = spark.createDataFrame([(100 + i,) for i in range(1, 20, 2)], "doc_id long")
    scores = {r.doc_id: r.score for r in scored(docs, good).collect()}
    assert max(scores[100 + i] for i in range(21, 40, 2)) < min(scores[100 + i] for i in range(20, 40, 2)) - 0.5
    # Counting about 500 more words first, and dealing out their pairs one by one, changes nothing.
    dealt_out = {r.doc_id: r.score for r in scored(docs, good, largest=15).collect()}
    assert dealt_out == pytest.approx(scores, abs=1e-5)


def test_empty_tables(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    none = spark.createDataFrame([], "doc_id long")
    assert scored(docs.limit(0), none).collect() == []
    assert {r.score for r in scored(docs, none).collect()} <= {None, 0.0}
