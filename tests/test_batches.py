"""What a batch reads and reports, on small rows made up for the test."""

from __future__ import annotations

import re

from herdrecon import jobs
from herdrecon.context import RunContext
from herdrecon.operators import queue as qo
from herdrecon.plans import reports as rp
from herdrecon.sources.tables import load_tables

from .helpers import T0, claimed_inspection, make_tables


def rows_with_repeats():
    """An inspection queued twice, with a repeated location row."""
    rows = claimed_inspection(1, "7")
    for name in ("inspection_queue", "locations"):
        rows[name] = rows[name] * 2
    return rows


def test_an_inspection_queued_twice_is_reported_once(spark):
    t = make_tables(spark, **rows_with_repeats())
    ctx = RunContext().with_file_ref("9")
    assert [r.line_no for r in rp.inspection_report(t, rp.stage_batch(t), ctx).collect()] == [1]
    assert [r.location_code for r in rp.holding_report(t, rp.stage_batch(t), ctx).collect()] == ["100000001"]


def test_acknowledgement_takes_the_newest_written_batch(spark, tmp_path):
    """Only batch 9 is still claimed, but the files written last are those of batch 10."""
    rows = claimed_inspection(1, "9")
    rows["batch_manifest"] = [{"bcrd_id": i, "created_date": T0, "created_by": "U", "bcrd_file_type": "I", "bcrd_file_ref": ref}
                              for i, ref in enumerate(["9", "10"])]
    t = make_tables(spark, **rows)
    assert qo.latest_claimed_ref(t["inspection_queue"]) == "9" and qo.latest_written_ref(t["batch_manifest"]) == "10"
    for name in ("inspections", "packs", "animals", "inspection_queue", "delivery_ledger", "batch_manifest"):
        t[name].write.parquet(f"{tmp_path}/{name}.parquet")
    assert {r.bcr_file_ref for r in jobs.acknowledge_delivery(spark, str(tmp_path)).collect()} == {"10"}


def test_a_small_batch_reads_only_its_buckets(spark, odd):
    plain = load_tables(spark, odd)
    copies = plain.with_copies_by_inspection(buckets=64)
    ids = plain["animals"].select("iad_i_id").distinct().orderBy("iad_i_id").limit(10)
    for name, key in (("animals", "iad_i_id"), ("findings", "cir_i_id")):
        pruned, full = copies.of_inspections(name, key, ids), plain.of_inspections(name, key, ids)
        assert pruned.columns == full.columns and pruned.count() == full.count() > 0
        assert pruned.exceptAll(full).isEmpty() and full.exceptAll(pruned).isEmpty()
        plan = pruned._jdf.queryExecution().executedPlan().toString()
        filters = re.search(r"PartitionFilters: \[[^\]]*_bucket[^\]]*IN \(([\d,]+)\)", plan)
        assert filters and len(filters[1].split(",")) <= 10


def test_batches_and_their_inspections(spark):
    ledger = [{"bcr_i_id": i, "bcr_file_type": k, "bcr_file_ref": r, "bcr_run_date": T0}
              for i, k, r in [(1, "I", "7"), (1, "A", "7"), (2, "I", "7"), (2, "I", "8"), (3, "H", "8")]]
    t = make_tables(spark, delivery_ledger=ledger)
    got = qo.inspections_in(t["delivery_ledger"], spark.createDataFrame([("7",), ("7",)], "ref string")).collect()
    assert {(r.bcr_i_id, r.types) for r in got} == {(1, "AI"), (2, "I")} and len(got) == 2
