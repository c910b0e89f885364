"""Removal of repeated lines against plain loops. All texts are made up for the test."""

from __future__ import annotations

import random

from herdrecon.llm.line_runs import without_repeated_lines


def brute(rows):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    order = lambda d: 1 << 63 if d is None else d
    first = {}
    for d, text, *_ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(order(d), first.get(key(line), order(d)))
    out = []
    for d, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == order(d)]
        out.append((d, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_plain_loops(spark):
    rnd = random.Random(1)
    lines = [f"line number {i} é" for i in range(40)] + ["short", "", " ", "ÀLINE with capitals", "  nine chars"]
    odd = lambda x: rnd.choice(["", " ", "\t"]) + (x.upper() if rnd.random() < .3 else x) + rnd.choice(["", "\r", "  "])
    rows = [(i, "\n".join(odd(rnd.choice(lines)) for _ in range(rnd.randint(1, 12))), "h1", "h2") for i in range(80)]
    rnd.shuffle(rows)
    rows += [(None, rows[0][1], "", ""), (200, None, "", ""), (201, "", "", ""), (202, "\n\n", "", ""), rows[1], rows[1],
             (203, "\n".join(["the same line"] * 500), "", ""), (5, "another text of row five\nshort", "", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, h1 string, id string")
    for batches, fanout in ((1, 2), (7, 2)):
        got = without_repeated_lines(df, batches=batches, fanout=fanout).collect()
        assert sorted((tuple(r) for r in got), key=str) == brute(rows)


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
