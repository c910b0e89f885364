"""Numbering, written extract files, recovery and acknowledgement on the smallest data set."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from herdrecon.context import RunContext
from herdrecon.operators.numbering import number_lines
from herdrecon.plans import pipeline as pl
from herdrecon.plans.export import write_extract
from herdrecon.plans.state import with_state
from herdrecon.sources.tables import load_tables

FIELDS = {"I": 14, "H": 33, "A": 55}


def test_numbering_is_gap_free_across_partitions(spark):
    df = spark.range(0, 5000).repartition(7).withColumn("k", (F.col("id") * 7919) % 5000)
    rows = number_lines(df, ["k"]).select("k", "line_no").collect()
    assert sorted(r["line_no"] for r in rows) == list(range(1, 5001))
    assert all(r["line_no"] == r["k"] + 1 for r in rows)


def test_numbered_lines_are_written_in_order_without_another_shuffle(spark, tmp_path):
    df = spark.range(0, 3000).repartition(9).withColumn("k", (F.col("id") * 7919) % 3000)
    numbered = number_lines(df, ["k"])
    lines = numbered.select(F.lit("X").alias("file_type"), "line_no",
                            F.concat(F.col("line_no").cast("string"), F.lit("|"), F.col("k").cast("string"))
                            .alias("line"))
    path = str(tmp_path / "extract")
    written = write_extract(lines, path, in_line_order=True)
    got = [x.decode("utf-8") for x in _file_lines(path)]
    assert got == [f"{k + 1}|{k}" for k in range(3000)]
    assert written.line_count == 3000
    assert written.char_length == sum(len(x) + 2 for x in got)


def _file_lines(path: str) -> list[bytes]:
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))
    assert data == b"" or data.endswith(b"\r\n")
    return data.split(b"\r\n")[:-1] if data else []


def test_extract_run_writes_ordered_crlf_files(spark, sf0001):
    run = pl.returns_extract_run(load_tables(spark, sf0001), RunContext())
    summary = {r["file_type"]: r for r in run.summary.collect()}
    assert set(summary) == {"I", "H", "A"}
    for file_type, path in run.paths.items():
        lines = _file_lines(path)
        assert len(lines) == summary[file_type]["line_count"]
        assert sum(len(x.decode("utf-8")) + 2 for x in lines) == summary[file_type]["char_length"]
        for n, line in enumerate(lines, start=1):
            fields = line.decode("utf-8").split("|")
            assert len(fields) == FIELDS[file_type]
            assert fields[1] == "D" and fields[2] == str(n) and fields[3] == "I"
    assert summary["I"]["file_name"] == f"SIACS2019079S{run.file_ref}ins.txt"


def test_rerun_without_acknowledgement_rebuilds_the_same_batch(spark, sf0001):
    tables = load_tables(spark, sf0001)
    first = pl.returns_extract_run(tables, RunContext())
    second = pl.returns_extract_run(with_state(tables, first.state), RunContext())
    assert second.recovered == first.file_ref and second.file_ref == first.file_ref
    for file_type in FIELDS:
        assert _file_lines(first.paths[file_type]) == _file_lines(second.paths[file_type])


def test_acknowledgement_is_recorded_once(spark, sf0001):
    tables = load_tables(spark, sf0001)
    run = pl.returns_extract_run(tables, RunContext())
    t1 = with_state(tables, run.state)
    first = pl.acknowledge_delivery(t1, run.file_ref, RunContext().run_ts)
    assert first.new_ledger_rows.count() > 0
    again = pl.acknowledge_delivery(with_state(tables, first.state), run.file_ref, RunContext().run_ts)
    assert again.new_ledger_rows.count() == 0
    ledger = again.state.ledger.filter(F.col("bcr_file_ref") == run.file_ref)
    assert ledger.count() == ledger.distinct().count()
    reported = pl.reported_ids(t1).count()
    done = first.state.queue.filter((F.col("bciq_status") == "C") & (F.col("bciq_file_ref") == run.file_ref))
    assert done.select("bciq_i_id").distinct().count() == reported


def test_run_logs_its_data_errors(spark, odd):
    tables = load_tables(spark, odd)
    run = pl.returns_extract_run(tables, RunContext())
    claimed = {r[0] for r in run.state.queue.filter((F.col("bciq_status") == "P")
                                                    & (F.col("bciq_file_ref") == run.file_ref))
               .select("bciq_i_id").collect()}
    packs = {r[0] for r in tables["packs"].select("ipbd_i_id").collect()}
    answers = {}
    for r in tables["answers"].filter(F.col("aq_id") == 70000330).select("insp_id", "answer").collect():
        answers.setdefault(r[0], []).append(r[1] == "No")
    conflicting = {i for i, a in answers.items() if i in claimed and len(a) > 1 and 0 < sum(a) < len(a)}
    messages = [r[0] for r in run.errors.select("sel_err_msg").collect()]

    def ids(marker: str) -> set[int]:
        return {int(m.split()[1].rstrip(":")) for m in messages if marker in m}

    assert ids("without a pack") == claimed - packs
    assert ids("conflicting answers") == conflicting
    assert conflicting
