"""The lookup table is even and stable, and placement handles odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

from herdrecon.llm.queries import document_shards, read
from herdrecon.llm.sharding import sharded, slot_owners


def test_even_and_stable():
    before, after = slot_owners(50, 5003), slot_owners(51, 5003)
    counts = Counter(before)
    assert sorted(counts) == list(range(50)) and max(counts.values()) - min(counts.values()) <= 1
    assert sum(a == b for a, b in zip(before, after)) > 0.85 * 5003
    assert slot_owners(1, 7) == [0] * 7
    with pytest.raises(ValueError):
        slot_owners(7, 7)


def test_rows(spark):
    rows = [(i, f"t{i}", 9) for i in range(300)] + [(None, None, 9), (None, "x", None), (5, "t5", 9)]
    got = sharded(spark.createDataFrame(rows, "doc_id long, _slot string, shard int"), 8, slots=101)
    assert got.columns == ["doc_id", "_slot", "shard"] and got.count() == len(rows)
    assert {r.shard for r in got.collect()} == set(range(8))
    assert len({(r.doc_id, r.shard) for r in got.collect()}) == 301
    assert sharded(spark.createDataFrame([], "doc_id long"), 8).collect() == []


def test_whole_documents_are_sharded(spark, odd):
    docs, found = read(spark, odd, "documents"), document_shards(spark, odd)
    assert found.columns == [*docs.columns, "shard"]
    assert found.drop("shard").exceptAll(docs).isEmpty() and found.count() == docs.count()
