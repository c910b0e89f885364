"""Planted benchmark items, changed and unchanged, and clean documents. All texts are made up for the test."""

from __future__ import annotations

import random

from herdrecon.llm.leaks import leaking_documents, without_leaks

ITEMS = [
    (1, "A farmer called Miriam buys 12 goats for 340 dollars. How much does each goat cost the farmer if Miriam pays 12 dollars more?"),
    (2, "A farmer called Otto buys 5 goats for 70 dollars. How much does each goat cost the farmer if Otto pays 5 dollars more?"),
    (3, "which planet has the shortest day of all planets that circle the sun and what is it made of"),
    (4, None), (5, ""), (6, "too short"), (7, "1 2 3 4 5 6 7 8 9"), (7, "1 2 3 4 5 6 7 8 9"),
]


def test_planted_items(spark):
    rnd = random.Random(4)
    prose = lambda n: " ".join("".join(rnd.choice("abcdefg") for _ in range(rnd.randint(2, 8))) for _ in range(n))
    other = ITEMS[0][1].replace("Miriam", "Ivo").replace("12", "7,500").replace("340", "9.5").replace("dollars", "euros")
    mixed_up = ITEMS[0][1].replace("if Miriam pays 12", "if Karl pays 99")
    rows = [(10, f"{prose(60)} {ITEMS[2][1]} {prose(300)}"), (11, f"{prose(9)}. {other}\n{prose(50)}"), (12, ITEMS[1][1].upper()),
            (13, ITEMS[2][1].replace("shortest", "very longest")), (20, prose(500)), (21, mixed_up), (22, None), (23, ""),
            (24, "which planet has the shortest day? " + prose(40)), (25, "9 8 7 6 5 4 3 2 1 0 " * 30), (None, ITEMS[2][1]),
            (14, " ".join([ITEMS[0][1], other, mixed_up]))]
    rows = [(*r, "clash", "clash") for r in [*rows, rows[0]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, items string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {r.doc_id: r.item_ids for r in leaking_documents(docs, bench).collect()}
    assert found == {10: [3], 11: [1, 2], 12: [1, 2], 13: [3], 14: [1, 2], None: [3]}
    kept = without_leaks(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [20, 21, 22, 23, 24, 25]


def test_literal_copies(spark):
    """Copies of items without a template of their own, and copies in another case."""
    items = ["What is 15 + 27 + 33?", "小明有十二个苹果,他给了小红五个,还剩下几个苹果?", "Is 7 prime?", "Of 5",
             "Anna met Ben, Carla, Dirk and Emil in Rome, then Anna left with Ben for Paris."]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [(i, f"some words before. {text} And some after") for i, text in enumerate(items)]
    rows += [(10 + i, f"some words before. {text.lower()} and some after") for i, text in enumerate(items)]
    rows += [(20, items[4].upper()), (30, "What is 15 + 27? It is 42, not 33."), (31, "小明有十二个梨,小红没有。"), (32, "7 is prime")]
    found = leaking_documents(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {r.doc_id: r.item_ids for r in found} == {**{i + j: [i] for i in (0, 1, 2, 4) for j in (0, 10)}, 20: [4]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    assert leaking_documents(docs.limit(0), bench).collect() == []
    assert leaking_documents(docs, bench.limit(0)).collect() == []
    assert without_leaks(docs, bench.limit(0)).count() == 1
