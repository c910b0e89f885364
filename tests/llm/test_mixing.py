"""Targets, exact totals and the splitting tree. All texts are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from herdrecon.llm.mixing import mixed, shard_quotas, taken_words

SCHEMA = "doc_id long, text string, source string, n_chars long, id string, shard string"


def made_up_rows():
    sizes = {"a": 40, "b": 500, "c": 300, "É": 20, None: 700}
    rows = [(1, None, "a", 0), (2, " \n", "a", 0), (3, None, "empty", 0), (None, "x " * 30, "b", 60), (4, "y " * 4000, "c", 8000)]
    n = 10
    for source, count in sizes.items():
        for i in range(count):
            n += 1
            rows.append((n, f"w{n} " * (1 + n % 17), source, 1))
    return [(*r, "clash", "clash") for r in [*rows, rows[-1], rows[-1]]]


def plain_targets(sizes):
    """Give every source its share by weight; reshare what is above three times its size until nothing is."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        found = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if found[s] > 3 * sizes[s]]
        if not over:
            return capped | found
        capped |= {s: 3 * sizes[s] for s in over}


def words_by_source(rows):
    size = Counter()
    for r in rows:
        size[r[2]] += len((r[1] or "").split())
    return size


def test_targets_and_totals(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = taken_words(df)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, taken_words(df.repartition(7)).collect()), key=str)
    source_of, size = {r[0]: r[2] for r in rows}, words_by_source(rows)
    want, taken = plain_targets(size), Counter()
    assert got.count() == len(rows)
    for r in got.collect():
        s = source_of[r.doc_id]
        assert r.source_size == size[s] and r.target == pytest.approx(want[s])
        assert r.taken == r["size"] * len(r.shards or []) <= 3 * r["size"]
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.01 * want[s] for s in size)


def test_the_draw_decides_what_is_taken(spark):
    df = spark.createDataFrame(made_up_rows(), SCHEMA)
    one, other = ({(r.doc_id, r.taken) for r in taken_words(df, seed=seed).collect()} for seed in (1, 2))
    assert len(one - other) > 100


def test_mixed_rows_are_whole_documents(spark):
    """A row for each time a document is taken, the same as before in every column, and a partition for each shard."""
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    out = mixed(df, shards=5)
    assert out.columns == df.columns
    plan = taken_words(df, shards=5).collect()
    times = Counter()
    for r in plan:
        times[r.doc_id] += len(r.shards or [])
    got = Counter(map(tuple, out.collect()))
    assert set(got) <= set(rows) and {r[0]: n for r, n in got.items()} == {i: n for i, n in times.items() if n}
    sizes = Counter()
    for r in out.withColumn("part", F.spark_partition_id()).collect():
        sizes[r.part] += len(r.text.split())
    assert sorted(sizes) == list(range(5)) and max(sizes.values()) < 2 * min(sizes.values()) + 4000


def test_splitting_tree_is_exact(spark):
    blocks = {0: 1000, 1: 10, 2: 0, 3: 333}
    df = spark.createDataFrame(list(blocks.items()), "src int, blocks long")
    for shards in (1, 7, 16):
        got = shard_quotas(df, shards).collect()
        per_source, per_shard = Counter(), Counter()
        for r in got:
            assert r.quota >= 0
            per_source[r.src] += r.quota
            per_shard[r.shard] += r.quota
        assert {s: per_source[s] for s in blocks} == blocks and len(per_shard) == shards
        assert max(per_shard.values()) - min(per_shard.values()) <= 3
    large = [r.quota for r in got if r.src == 0]
    assert len(set(large)) > 3 and max(large) <= 84


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert taken_words(df).collect() == [] and mixed(df).collect() == []
