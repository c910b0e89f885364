"""Rules of the checks around a run, of recovery and of the stream's source, on small rows made up for the test."""

from __future__ import annotations

import datetime as _dt

import pytest

from herdrecon.functions.text import wall_clock
from herdrecon.operators import inspections as ins
from herdrecon.operators.checks import office_compliance_summary, queue_preflight
from herdrecon.plans.pipeline import recover_interrupted
from herdrecon.plans.state import state_of
from herdrecon.streaming.incremental import incremental_returns

from .helpers import T0, animal, claimed_inspection, finding, make_tables, table


def queue_row(i_id, ref=None, status=None):
    return {"bciq_i_id": i_id, "bciq_file_ref": ref, "bciq_status": status, "created_date": T0, "created_by": "U"}


def test_every_interrupted_batch_is_recovered(spark):
    tables = make_tables(spark, inspection_queue=[queue_row(1, "7", "P"), queue_row(2, "8", "P"), queue_row(3, "6", "C")],
                         batch_manifest=[{"bcrd_id": 1, "bcrd_file_ref": "7", "bcrd_file_type": "I"}])
    state, refs = recover_interrupted(state_of(tables))
    assert refs == "7" and state.manifest.count() == 0
    assert sorted((r.bciq_i_id, r.bciq_status) for r in state.queue.collect()) == [(1, None), (2, None), (3, "C")]


def test_untagged_seen_animals_take_no_hours(spark):
    t = make_tables(spark, inspections=[{"i_id": 1}, {"i_id": 2}], animals=[animal(1, "FROM", tag=None)])
    assert sorted(map(tuple, ins.effort_hours(t["inspections"], t["animals"]).collect())) == [(1, 0), (2, None)]


def test_times_keep_their_value_in_any_zone(spark):
    zone, at = spark.conf.get("spark.sql.session.timeZone"), _dt.datetime(2019, 3, 20, 7)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark.range(1).select(wall_clock(at)).first()[0] == at
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_all_repeated_tag_answers_are_named(spark):
    rows = [{"insp_id": i, "aq_id": 70000330, "psq_id": 1, "answer": a} for i in range(25) for a in ("Yes", "No")]
    t = make_tables(spark, inspections=[{"i_id": i} for i in range(25)], answers=rows)
    with pytest.raises(ins.SeveralAnswersError, match="23, 24"):
        ins.tag_security_answer(t["inspections"], t["answers"], strict=True)


def test_preflight_reasons(spark):
    good = claimed_inspection(1)
    late = [animal(1, "FROM", i_id=2), animal(2, "FROM", seq=2, i_id=2, created=T0 + _dt.timedelta(minutes=2))]
    t = make_tables(spark, **good | {
        "inspections": good["inspections"] + [{"i_id": 2, "i_type": "SI"}], "animals": late,
        "inspection_queue": [queue_row(i) for i in (1, 2, 2, 3)],
        "delivery_ledger": [{"bcr_i_id": 2, "bcr_file_type": "H", "bcr_file_ref": "1"}]})
    assert sorted(map(tuple, queue_preflight(t).collect())) == [
        (2, "already_sent"), (2, "late_animals_lost"), (2, "no_location"), (2, "no_pack"), (2, "not_eligible"), (3, "unknown")]


def test_office_summary(spark):
    t = make_tables(spark, **claimed_inspection(1) | {
        "animals": [animal(1, "FROM", tag="a"), animal(2, "FROM", seq=2, tag="b")], "findings": [finding("FM", tag="a")]})
    got = office_compliance_summary(t["inspections"], t["packs"], t["animals"], t["findings"]).collect()
    assert [tuple(r) for r in got] == [(2018, 18, 1, 2, 0, 1, 0, 50, 50)]


def test_stream_reads_a_queue_folder_and_later_files(spark, tmp_path):
    rows = claimed_inspection(1)
    for i in (2, 3):
        for name, more in claimed_inspection(i).items():
            rows[name] = rows[name] + more
    tables = make_tables(spark, **rows)
    for name in ("inspections", "packs", "attendees", "locations", "contacts", "animals", "findings", "remarks", "answers",
                 "delivery_ledger", "batch_manifest"):
        tables[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    queue = str(tmp_path / "inspection_queue.parquet")
    table(spark, "inspection_queue", [queue_row(1), queue_row(2)]).repartition(2).write.parquet(queue)
    root = str(tmp_path / "stream")
    assert sorted(r.i_id for r in incremental_returns(spark, str(tmp_path), stream_root=root).collect()) == [1, 2]
    table(spark, "inspection_queue", [queue_row(3)]).write.mode("append").parquet(queue)
    assert sorted(map(tuple, incremental_returns(spark, str(tmp_path), stream_root=root).collect())) == [
        (1, "1"), (2, "1"), (3, "2")]
