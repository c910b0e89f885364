"""Workflow steps, recent errors and the metrics of a run, on small made-up rows."""

from __future__ import annotations

import datetime as _dt

from herdrecon.context import RunContext
from herdrecon.operators import audit as au
from herdrecon.plans import pipeline as pl

from .helpers import T0, claimed_inspection, make_tables, table

HOUR = _dt.timedelta(hours=1)


def event(event_id, i_id, kind, at, code=None, text=None):
    return {"inse_id": event_id, "inse_parent_id": i_id, "inse_kind": kind, "inse_date": at, "inse_code": code, "inse_text": text}


def workflow(spark):
    """Inspection 1 has four steps, the last one dated back, and a removed one; inspection 2 has one."""
    return table(spark, "inspection_events", [
        event(1, 1, "STEP", T0, 6000, "created"), event(2, 1, "STEP", T0 + HOUR, 6001, "checked"), event(5, 1, "STEP", T0 + 5 * HOUR),
        event(4, 1, "STEP", T0 + 2 * HOUR, 6030, "archived"), event(3, 1, "STEP", T0 - HOUR, 6002, "sent"), event(6, 2, "STEP", T0, 6000, "created"),
        event(7, 1, "LOCK", T0)])


def test_step_history_lists_all_steps_newest_first(spark):
    got = [(r.i_id, r.event_id, r.description) for r in au.step_history(workflow(spark)).collect()]
    assert got == [(1, 4, "archived"), (1, 3, "sent"), (1, 2, "checked"), (1, 1, "created"), (2, 6, "created")]


def test_latest_step_looks_at_the_given_steps_only(spark):
    got = {r.i_id: (r.step_id, r.event_id) for r in au.latest_step(workflow(spark)).collect()}
    assert got == {1: (6002, 3), 2: (6000, 6)}
    assert {r.i_id: r.step_id for r in au.latest_step(workflow(spark), [6030]).collect()} == {1: 6030}


def test_letters_after_locks(spark):
    """Future letters and other types don't count, equal times are not after, and both are needed."""
    letter = lambda n, i, at, text="RESULT": event(n, i, "LETTER", at, text=text)
    rows = [letter(1, 1, T0 + HOUR), event(2, 1, "LOCK", T0), letter(3, 2, T0), event(4, 2, "LOCK", T0), letter(5, 3, T0 + 9 * HOUR),
            event(6, 3, "LOCK", T0), letter(7, 4, T0 + HOUR, "result"), event(8, 4, "LOCK", T0), letter(9, 5, T0 + HOUR)]
    now = T0 + 5 * HOUR
    assert [r.i_id for r in au.letter_after_lock(table(spark, "inspection_events", rows), now).collect()] == [1]
    overall = lambda more: [tuple(r) for r in au.last_letter_after_last_lock(table(spark, "inspection_events", rows + more), now).collect()]
    assert overall([]) == [(2, T0 + HOUR, T0)]
    assert overall([event(10, 2, "LOCK", T0 + 2 * HOUR)]) == []


def test_recent_errors_leaves_out_old_and_future_ones(spark):
    second = _dt.timedelta(seconds=1)
    rows = [(1, T0 - 60 * second, "old"), (2, T0 - 59 * second, "recent"), (3, T0, "now"), (4, T0, "now too"), (5, T0 + second, "later")]
    log = spark.createDataFrame(rows, pl.ERROR_LOG_SCHEMA)
    assert [r.sel_err_id for r in au.recent_errors(log, T0).collect()] == [4, 3, 2]


def test_a_run_keeps_its_metrics_and_errors_as_tables(spark):
    rows = claimed_inspection(1, "7")
    rows["inspection_queue"].append({"bciq_i_id": 2, "created_date": T0, "created_by": "U"})
    rows["inspections"].append({**rows["inspections"][0], "i_id": 2})
    run = pl.returns_extract_run(make_tables(spark, **rows), RunContext().with_run_ts(T0))
    metrics = run.metrics_table.collect()
    assert metrics and all(r.seconds >= 0 for r in metrics) and len({r.stage for r in metrics}) == len(metrics)
    # Inspection 2 has no pack, and inspection 1 rides along from an earlier claim.
    assert len(au.recent_errors(run.errors, T0).collect()) == 2
    assert au.recent_errors(run.errors, T0 + HOUR).collect() == []
