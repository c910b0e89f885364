"""Connected components of chains, stars and circles."""

from __future__ import annotations

import random

from herdrecon.llm import common


def test_long_chains_need_few_rounds(spark, monkeypatch):
    tables = []
    write = common.written
    monkeypatch.setattr(common, "written", lambda df, name: tables.append(name) or write(df, name))
    links = [(i, i + 1) for i in range(1000)] + [(2000, 2000 + i) for i in range(50)] + [(3000, 3001), (3001, 3002), (3002, 3000), (3002, 3000)]
    links += [(4000, 4000), (None, 5), (6, None)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in common.components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1001)} | {2000 + i: 2000 for i in range(50)} | {3000 + i: 3000 for i in range(3)}
    assert got == want and tables.count("nearest") <= 20


def test_no_links(spark):
    assert common.components(spark.createDataFrame([], "a long, b long")).collect() == []
