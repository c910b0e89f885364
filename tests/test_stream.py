"""The queue drained as a stream: exactly-once delivery, and a restart after a stop."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from herdrecon.context import RunContext
from herdrecon.operators.queue import ref_number
from herdrecon.plans import pipeline as pl
from herdrecon.plans.state import with_state
from herdrecon.sources.tables import load_tables
from herdrecon.streaming import incremental as inc

# The odd rows hold claimed inspections without a pack, which stay claimed after acknowledgement.
CTX = RunContext(batch_size=100)


def _final_state(spark, root: str):
    return inc.StateLog(spark, f"{root}/state").latest().state


def _new_deliveries(spark, base: str, root: str) -> list[tuple]:
    """Ledger entries the stream added: (inspection, file type, batch) with how often each occurs."""
    before = load_tables(spark, base)["delivery_ledger"].select("bcr_file_ref").distinct()
    ledger = _final_state(spark, root).ledger
    added = ledger.join(before, "bcr_file_ref", "left_anti")
    return [tuple(r) for r in added.groupBy("bcr_i_id", "bcr_file_type", "bcr_file_ref").count().collect()]


def _expected_ids(spark, base: str) -> set[int]:
    """Waiting and claimed rows (recovery re-queues every claimed row) whose inspection has a pack.

    A row is waiting only when both its status and its batch are NULL.
    """
    t = load_tables(spark, base)
    waiting = F.col("bciq_status").isNull() & F.col("bciq_file_ref").isNull()
    q = t["inspection_queue"].filter(waiting | (F.col("bciq_status") == "P"))
    with_pack = q.join(t["packs"], q["bciq_i_id"] == t["packs"]["ipbd_i_id"], "left_semi")
    return {r[0] for r in with_pack.select("bciq_i_id").distinct().collect()}


@pytest.fixture(scope="module")
def drained(spark, odd):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "stream")
    result = inc.incremental_returns(spark, odd, CTX, stream_root=root)
    return root, {r["i_id"]: r["file_ref"] for r in result.collect()}


def test_stream_delivers_each_waiting_inspection_once(spark, odd, drained):
    root, done = drained
    added = _new_deliveries(spark, odd, root)
    assert added and all(n == 1 for *_, n in added)
    per_type = {}
    for i, t, _, _ in added:
        per_type[(i, t)] = per_type.get((i, t), 0) + 1
    assert all(n == 1 for n in per_type.values())
    new_ids = {i for i, *_ in added}
    assert _expected_ids(spark, odd) <= new_ids
    assert all(done[i] is not None for i in _expected_ids(spark, odd))
    queue = _final_state(spark, root).queue
    assert queue.filter(F.col("bciq_status").isNull() & F.col("bciq_file_ref").isNull()).count() == 0


def test_stream_keeps_every_queue_row(spark, odd, drained):
    """Rows change status and batch, but none is lost or added."""
    root, _ = drained
    before = load_tables(spark, odd)["inspection_queue"]
    after = _final_state(spark, root).queue
    key = ["bciq_i_id", "created_date", "created_by"]
    assert sorted(tuple(r) for r in before.select(*key).collect()) == sorted(tuple(r) for r in after.select(*key).collect())


def test_stream_batches_follow_queue_age(spark, odd, drained):
    """New batches have increasing numbers, and each claims rows no newer than the next batch's."""
    root, _ = drained
    # Batches delivered before the stream; interrupted ones are rebuilt under their own numbers.
    old_refs = (load_tables(spark, odd)["delivery_ledger"]
                .select(F.col("bcr_file_ref").alias("bciq_file_ref")).distinct())
    queue = _final_state(spark, root).queue.filter(F.col("bciq_file_ref").isNotNull())
    # An inspection queued twice is claimed by its oldest row; later copies follow it into its batch.
    firsts = (queue.filter(F.col("bciq_status") == "C").join(old_refs, "bciq_file_ref", "left_anti")
              .groupBy("bciq_file_ref", "bciq_i_id").agg(F.min("created_date").alias("first")))
    spans = [(r[1], r[2]) for r in firsts.groupBy("bciq_file_ref").agg(F.min("first"), F.max("first"))
             .orderBy(ref_number(F.col("bciq_file_ref"))).collect()]
    assert len(spans) > 1
    assert all(spans[k][1] <= spans[k + 1][0] for k in range(len(spans) - 1))


def test_restart_after_a_stop_gives_the_same_deliveries(spark, odd, drained, monkeypatch):
    root, done = drained
    stopped_root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "stream")
    real = pl.acknowledge_delivery
    calls = {"n": 0}

    def stop_on_second(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped between writing files and acknowledging them")
        return real(*args, **kwargs)

    monkeypatch.setattr(pl, "acknowledge_delivery", stop_on_second)
    with pytest.raises(Exception):
        inc.incremental_returns(spark, odd, CTX, stream_root=stopped_root)
    monkeypatch.setattr(pl, "acknowledge_delivery", real)
    resumed = inc.incremental_returns(spark, odd, CTX, stream_root=stopped_root)
    assert {r["i_id"]: r["file_ref"] for r in resumed.collect()} == done
    assert sorted(_new_deliveries(spark, odd, stopped_root)) == sorted(_new_deliveries(spark, odd, root))


def _queue_rows(df) -> set[tuple]:
    return {(r["bciq_i_id"], r["bciq_file_ref"], r["bciq_status"]) for r in df.collect()}


def test_split_holds_back_delivered_claims_and_later_copies(spark):
    from datetime import datetime, timedelta

    from .helpers import table

    t0 = datetime(2019, 1, 1)
    # Made-up queue: 1 is claimed in acknowledged batch 10; 2 waits twice; 3 is claimed in open batch 11
    # and also waits; 4 waits once; 1 also has a waiting copy.
    queue = table(spark, "inspection_queue", [
        {"bciq_i_id": 1, "bciq_file_ref": "10", "bciq_status": "P", "created_date": t0},
        {"bciq_i_id": 1, "created_date": t0 + timedelta(days=1)},
        {"bciq_i_id": 2, "created_date": t0 + timedelta(days=2)},
        {"bciq_i_id": 2, "created_date": t0 + timedelta(days=3)},
        {"bciq_i_id": 3, "bciq_file_ref": "11", "bciq_status": "P", "created_date": t0},
        {"bciq_i_id": 3, "created_date": t0 + timedelta(days=4)},
        {"bciq_i_id": 4, "created_date": t0 + timedelta(days=5)},
    ])
    ledger = table(spark, "delivery_ledger", [{"bcr_i_id": 1, "bcr_file_type": "I", "bcr_file_ref": "10"}])
    active, held = inc.split_open_rows(queue, ledger)
    assert sorted(_queue_rows(active)) == [(2, None, None), (3, "11", "P"), (4, None, None)]
    assert sorted(_queue_rows(held)) == [(1, "10", "P"), (2, None, None), (3, None, None)]
    assert active.count() + held.count() == queue.count()
    # Only the older copy of 2 runs.
    assert active.filter(F.col("bciq_i_id") == 2).first()["created_date"] == t0 + timedelta(days=2)


def test_held_copies_take_the_outcome_of_their_batch(spark):
    from datetime import datetime

    from .helpers import table

    t0 = datetime(2019, 1, 1)
    # Made-up rows: batch 11 completed 3 and left 5 claimed (no pack); 2 was not in the batch.
    held = table(spark, "inspection_queue", [
        {"bciq_i_id": 3, "created_date": t0}, {"bciq_i_id": 5, "created_date": t0},
        {"bciq_i_id": 2, "created_date": t0},
    ])
    acknowledged = table(spark, "inspection_queue", [
        {"bciq_i_id": 3, "bciq_file_ref": "11", "bciq_status": "C", "created_date": t0},
        {"bciq_i_id": 5, "bciq_file_ref": "11", "bciq_status": "P", "created_date": t0},
    ])
    still_open, done = inc.settle_held_rows(held, acknowledged, "11")
    assert _queue_rows(done) == {(3, "11", "C")}
    assert _queue_rows(still_open) == {(5, "11", "P"), (2, None, None)}


def test_parts_are_merged_level_by_level(spark, tmp_path, monkeypatch):
    from .helpers import table

    monkeypatch.setattr(inc, "MERGED_PARTS", 2)
    log = inc.StateLog(spark, str(tmp_path / "state"))
    # Made-up rows: one delivery before the stream, then seven batches of one inspection each.
    entry = lambda i: table(spark, "delivery_ledger", [{"bcr_i_id": i, "bcr_file_type": "I", "bcr_file_ref": str(i)}])
    done = lambda i: table(spark, "inspection_queue", [{"bciq_i_id": i, "bciq_file_ref": str(i), "bciq_status": "C"}])
    history = str(tmp_path / "delivery_ledger.parquet")
    entry(0).write.parquet(history)
    none = table(spark, "inspection_queue", [])
    start = inc.Commit(0, -1, None, [], [], None, none, None)
    commit = log.commit(start, -1, open_queue=none, ledger_paths=[history], manifest=table(spark, "batch_manifest", []))
    for i in range(1, 8):
        commit = log.commit(commit, 0, completed=done(i), ledger_rows=entry(i))
    assert commit.ledger_paths[0] == history and len(commit.ledger_paths) == 4 and len(commit.done_queue_paths) == 3
    latest = log.latest().state
    assert sorted(r["bcr_i_id"] for r in latest.ledger.collect()) == list(range(8))
    assert sorted(r["bciq_i_id"] for r in latest.queue.collect()) == list(range(1, 8))


def test_queue_of_part_files_that_grows_between_runs(spark, odd, tmp_path):
    for name in os.listdir(odd):
        if name != "inspection_queue.parquet":
            os.symlink(os.path.join(odd, name), tmp_path / name)
    base, root = str(tmp_path), str(tmp_path / "stream")
    rows = spark.read.parquet(f"{odd}/inspection_queue.parquet")
    # Inspections that wait once and are queued after the first run.
    late = (load_tables(spark, odd)["inspection_queue"].groupBy("bciq_i_id")
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.coalesce("bciq_status", "bciq_file_ref")).alias("taken"))
            .filter("n = 1 and taken is null and bciq_i_id % 3 = 0"))
    rows.join(late, "bciq_i_id", "left_anti").select(rows.columns).repartition(3).write.parquet(f"{base}/inspection_queue.parquet")
    ctx = RunContext(batch_size=1000)
    inc.incremental_returns(spark, base, ctx, stream_root=root)
    early = _new_deliveries(spark, base, root)
    assert early and not {i for i, *_ in early} & {r["bciq_i_id"] for r in late.collect()}
    rows.join(late, "bciq_i_id", "left_semi").select(rows.columns).coalesce(1).write.mode("append").parquet(f"{base}/inspection_queue.parquet")
    inc.incremental_returns(spark, base, ctx, stream_root=root)
    added = _new_deliveries(spark, base, root)
    assert set(early) < set(added) and all(n == 1 for *_, n in added)
    assert len({(i, kind) for i, kind, *_ in added}) == len(added)
    assert _expected_ids(spark, base) <= {i for i, *_ in added}
    assert _final_state(spark, root).queue.count() == rows.count()


def _lines(folder: str) -> list[str]:
    """The lines of a written file, in the order of its parts."""
    text = "".join(open(os.path.join(folder, f), newline="", encoding="utf-8").read()
                   for f in sorted(os.listdir(folder)) if f.startswith("part-"))
    return text.split("\r\n")[:-1]


def test_batches_written_at_once_equal_runs_one_after_another(spark, sf0001, tmp_path):
    ctx = RunContext(batch_size=7)
    tables = load_tables(spark, sf0001)
    at_once = pl.returns_extract_run(tables, ctx, out_dir=str(tmp_path / "at_once"), batches=3)
    acked = pl.acknowledge_delivery(with_state(tables, at_once.state), None, ctx.run_ts).state
    got = {r["file_name"]: _lines(f"{at_once.paths[r['file_type']]}/file_name={r['file_name']}") for r in at_once.summary.collect()}
    want, summary = {}, []
    for k in range(3):
        run = pl.returns_extract_run(tables, ctx, out_dir=str(tmp_path / str(k)))
        tables = with_state(tables, pl.acknowledge_delivery(with_state(tables, run.state), run.file_ref, ctx.run_ts).state)
        want |= {os.path.basename(path): _lines(path) for path in run.paths.values()}
        summary += run.summary.collect()
    assert got == want and len(want) == 9 and sum(map(len, want.values())) > 100
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(at_once.summary) == sorted(map(str, summary))
    assert rows(at_once.state.manifest) == rows(tables["batch_manifest"])
    assert rows(acked.queue) == rows(tables["inspection_queue"])
    assert rows(acked.ledger) == rows(tables["delivery_ledger"])


def test_many_batches_take_few_runs(spark, sf0001, tmp_path, monkeypatch):
    real, runs = pl.returns_extract_run, []
    monkeypatch.setattr(pl, "returns_extract_run", lambda *args, **kwargs: runs.append(real(*args, **kwargs)) or runs[-1])
    inc.incremental_returns(spark, sf0001, RunContext(batch_size=1), stream_root=str(tmp_path))
    files = [f"{run.paths[r['file_type']]}/file_name={r['file_name']}" for run in runs for r in run.summary.collect()]
    assert len(files) >= 3 * len(_expected_ids(spark, sf0001)) > 30 and all(map(os.path.isdir, files))
    assert len(runs) <= 4


def test_acknowledgement_reads_only_the_animals_of_its_run(spark, odd, tmp_path, monkeypatch):
    real, read = pl.acknowledge_delivery, []
    monkeypatch.setattr(pl, "acknowledge_delivery", lambda tables, *args: read.extend(tables["animals"].inputFiles()) or real(tables, *args))
    inc.incremental_returns(spark, odd, CTX, stream_root=str(tmp_path))
    animals = load_tables(spark, odd)["animals"]
    assert read and not set(read) & set(animals.inputFiles())
    # Inspections without animals are delivered as well, but without an animal file.
    added = _new_deliveries(spark, odd, str(tmp_path))
    with_animals = {r[0] for r in animals.select("iad_i_id").distinct().collect()}
    assert {i for i, kind, *_ in added if kind == "A"} == {i for i, *_ in added} & with_animals
