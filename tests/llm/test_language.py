"""Held-out accuracy of the language model, and odd rows. Odd texts are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from herdrecon.llm.language import fit, held_out, identified, packed_grams, train, with_known_language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identified(docs, train(docs, per_language=60)).join(docs.where(held_out()), "doc_id").where("lang is not null")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_odd_rows(spark):
    rows = [(1, None, "xx"), (2, "", "xx"), (3, "12 34 !?", "xx"), (None, "the house", None), (4, "das Haus " * 9000, "xx"),
            (4, "the house", "yy"), (4, "the house", "yy")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    texts = ["the house and the cat", "das Haus und die Katze", "the dog", "der Hund"]
    model = fit(packed_grams(texts), ["en", "de", "en", "de"])
    got = sorted((str(r.doc_id), r.lang_pred) for r in identified(df, model).collect())
    assert got == [("1", "und"), ("2", "und"), ("3", "und"), ("4", "de"), ("4", "en"), ("4", "en"), ("None", "en")]
    assert all(0 <= r.score <= 1 for r in identified(df, model).collect())
    assert {r.lang_pred for r in identified(df, fit([], [])).collect()} == {"und"}
    kept = with_known_language(df, model)
    assert kept.columns == df.columns and sorted(map(tuple, kept.collect()), key=str) == sorted(rows[3:], key=str)


def test_unlabelled_documents_stay(spark):
    rows = [(1, None, None), (2, "", None), (3, "12 34 !?", None), (4, "the house", None), (5, "12\n家", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in with_known_language(df, train(df)).collect()) == [4, 5]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identified(df, train(df)).collect() == []


def test_every_language_is_learnt(spark):
    """Two hundred and one languages, each with an alphabet of its own made up for the test."""
    letters = [chr(0x4E00 + i) for i in range(201 * 5)]
    rows = [(i * 10 + j, " ".join(letters[i * 5 + (j + k) % 5] * 2 for k in range(8)), f"l{i}") for i in range(201) for j in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs)
    assert len(model.languages) == 201
    wrong = [r for r in identified(docs, model).collect() if r.lang_pred != f"l{r.doc_id // 10}"]
    assert len(wrong) < 0.05 * len(rows)
