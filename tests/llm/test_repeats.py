"""Removal of repeated passages against a brute-force search. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from herdrecon.llm.repeats import without_repeats

SCHEMA = "doc_id long, text string, id string, spans string"


def brute(rows, length):
    words = [(d if d is not None else 1 << 63, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, *_ in rows]
    first: dict[tuple, int] = {}
    for d, w in words:
        for i in range(len(w) - length + 1):
            key = tuple(w[i:i + length])
            first[key] = min(d, first.get(key, d))
    out = []
    for (d, w), row in zip(words, rows):
        gone = {j for i in range(len(w) - length + 1) if first[tuple(w[i:i + length])] < d for j in range(i, i + length)}
        out.append((row[0], " ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Texts that share passages of many lengths, with copies, repeated rows, blanks and odd ids."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice("abcdefghij") + rnd.choice("xyzé")
    shared = [[word() for _ in range(rnd.randint(5, 60))] for _ in range(6)]
    rows = [(None, "x y", "", ""), (7, None, None, None), (8, "", "", ""), (9, " \t\n", "", "")]
    for i in range(10, 60):
        parts = []
        for _ in range(rnd.randint(0, 6)):
            passage = rnd.choice(shared)
            cut = rnd.randint(0, 3)
            parts += passage[cut:] if rnd.random() < .6 else [word() for _ in range(rnd.randint(1, 30))]
        rows.append((i, rnd.choice([" ", "\n", "\t "]).join(parts), "clash", "clash"))
    same = "ü " * 40
    rows += [(rnd.randint(1, 90), rows[20][1], "", ""), rows[30], rows[30], (None, rows[25][1], "", ""), (3, same, "", ""), (95, same + "b", "", "")]
    return rows


def test_matches_brute_force(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        got = without_repeats(spark.createDataFrame(rows, SCHEMA), 12)
        assert sorted((tuple(r) for r in got.collect()), key=str) == brute(rows, 12)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
