"""Ranked search against a plain scan of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from herdrecon.llm import search

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def plain_ranking(docs, items, most=10):
    """Score every document for every item, term by term."""
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    size = sum(1 for _, c in counted if c)
    words = sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            score = 0
            for t in terms(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * size + 2) / (2 * holders[t] + 1)))
                    length = 100 - 75 + (75 * c.total() * size) // words
                    score += weight * ((1000000000 * c[t]) // (1000 * c[t] + 8 * length))
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        rows += [(item_id, rank, None if doc_id == math.inf else doc_id, -score)
                 for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return rows


def check(spark, docs, items, **options):
    found = search.ranked(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: (str(r[0]), r[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_ranking(docs, items), key=key)


def random_rows():
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "ABÉ1中"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randint(0, 60)))) for i in range(600)]
    docs += [(600 + i, docs[5][1]) for i in range(30)]  # copies with equal scores
    return docs, [(i, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(25)]


@pytest.mark.parametrize("segment", [200, 2_000_000])
def test_same_as_scoring_every_document(spark, segment):
    check(spark, *random_rows(), segment=segment)


def test_splitting_down_to_single_documents(monkeypatch):
    """Interval by interval, the search finds the same as adding up all impacts."""
    monkeypatch.setattr(search, "SHORT", 1)
    draw = np.random.default_rng(4)
    for size in (1, 2, 50, 700):
        held = draw.random((size, 9)) < 0.3
        held[0, 0] = True
        docs, terms = np.nonzero(held)
        impacts = draw.integers(1, 6, len(docs))
        ids = draw.permutation(size) * 3
        segment = search.Segment(ids, docs, terms, impacts, 9)
        wanted, times = np.array([0, 3, 4, 8]), np.array([1, 2, 1, 3])
        table = np.zeros((size, 9), np.int64)
        table[docs, terms] = impacts
        scores = table[:, wanted] @ times
        best = search.Best(5)
        segment.search(wanted, times, best)
        order = [i for i in np.lexsort((ids, -scores)) if scores[i]][:5]
        assert best.ids.tolist() == ids[order].tolist() and best.scores.tolist() == scores[order].tolist()


def test_odd_rows(spark):
    """Nulls, empty texts, separators, repeated rows, a very long text, and items without a match."""
    docs = [(1, None), (2, ""), (None, "alpha beta"), (3, "Alpha-BETA_alpha"), (3, "Alpha-BETA_alpha"), (4, "... \x00 \x7f"),
            (5, "été ÉTÉ naïve x"), (6, "gamma " * 900_000 + "alpha"), (-7, "beta")]
    check(spark, docs, [(1, "alpha"), (2, "beta beta alpha"), (3, None), (4, "?!"), (5, "ÉTÉ"), (6, "nothing"), (7, "gamma")])


def test_items_of_one_id_are_one_item(spark):
    docs = spark.createDataFrame([(1, "alpha"), (2, "beta"), (3, "gamma")], DOCS)
    items = spark.createDataFrame([(1, "alpha"), (1, "alpha"), (1, "beta")], ITEMS)
    assert {r.doc_id for r in search.ranked(docs, items).collect()} == {1, 2}


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "alpha", 5, "x")], DOCS + ", item_id int, score string")
    items = spark.createDataFrame([(1, "alpha", 7, "y")], ITEMS + ", doc_id int, rank string")
    assert [(r.item_id, r.doc_id) for r in search.ranked(docs, items).collect()] == [(1, 1)]
    assert search.ranked(docs.where("false"), items).collect() == []
    assert search.ranked(docs, items.where("false")).collect() == []


def test_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_CHARS", 10)
    docs = [(i, w) for i, w in enumerate(["alpha beta", "beta gamma", "gamma", "delta"])]
    check(spark, docs, [(i, w) for i, w in enumerate(["alpha beta", "gamma", "delta gamma", "beta"])])
