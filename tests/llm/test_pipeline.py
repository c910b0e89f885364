"""Each stage on the odd rows that the stage before may pass on. All texts are made up for the test."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_whole_run(spark, tmp_path):
    item = "which planet has the shortest day of all planets that circle the sun"
    words = lambda i: " ".join(f"word{(i * 7 + j * j) % 997}" for j in range(40))
    rows = [(i, words(i), "en", f"s{i % 3}", 9) for i in range(10, 70)]
    rows += [(100, rows[0][1], "en", "s1", 9), (101, f"{words(500)} {item} {words(600)}", "en", "s1", 9),
             (102, None, None, None, None), (103, "123 !", "en", "s1", 9), rows[5], (None, words(900), None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = pipeline.run(spark, str(tmp_path))
    assert out.columns == [*COLUMNS, "shard"]
    ids = {r.doc_id for r in out.collect()}
    assert not ids & {100, 101, 102, 103} and ids <= {r[0] for r in rows} and len(ids) > 30


@pytest.mark.parametrize("stage", range(5))
def test_stage_on_odd_tables(spark, odd, stage):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for df in (docs, docs.limit(0)):
        out = pipeline.STAGES[stage][1](spark, df, odd)
        assert out.columns == docs.columns + ["shard"] * (stage == 4)
        out.collect()
