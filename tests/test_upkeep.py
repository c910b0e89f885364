"""Sketches, sessions and stored tables that are brought up to date. All rows are made up for the test."""

from __future__ import annotations

import datetime as _dt
import random

from pyspark.sql import functions as F

from herdrecon import jobs
from herdrecon.operators import checks as ck
from herdrecon.operators import observations as ob
from herdrecon.plans import upkeep
from herdrecon.sources.tables import load_tables

from .conftest import normalized
from .helpers import T0, animal, make_tables, table


def test_distinct_animals_are_within_five_percent(spark, sf001, duck001):
    exact = {(p, s if isinstance(s, _dt.date) and not isinstance(s, _dt.datetime) else s.date()): n
             for p, s, n in duck001.execute(ob.ANIMALS_SEEN_BY_PERIOD_SQL).fetchall()}
    got = {(r.period, r.start): r.tags for r in jobs.animals_seen_by_period(spark, sf001).filter("office = -1").collect()}
    assert got.keys() == exact.keys() and len(got) > 100
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_a_tag_counts_once_per_row_it_belongs_to(spark):
    """Two offices, two days of one month, and a repeated row."""
    rows = [animal(i, "FROM", i_id=1 + i % 2, tag=f"T{i % 3}", created=T0 + _dt.timedelta(days=i % 2)) for i in range(12)]
    packs = [{"ipbd_id": 1, "ipbd_i_id": 1, "ipbd_area_office": 1}, {"ipbd_id": 2, "ipbd_i_id": 2, "ipbd_area_office": 2},
             {"ipbd_id": 3, "ipbd_i_id": 2, "ipbd_area_office": 2}]
    t = make_tables(spark, animals=[*rows, rows[0]], packs=packs)
    got = ob.animals_seen_by_period(ob.daily_sketches(t["animals"], t["packs"])).collect()
    assert {r.tags for r in got} == {3.0} and len(got) == 2 * 2 + 3


def test_gaps_at_the_boundary(spark):
    """A gap of exactly half an hour stays in the session, also across hours; one microsecond more ends it."""
    times = [0, 0, 30, 60, 90.00001, 200]
    rows = [animal(i, "FROM", tag=f"T{i}", created=T0 + _dt.timedelta(minutes=m)) for i, m in enumerate(times)]
    row = ob.observation_sessions(table(spark, "animals", rows)).first()
    assert (row.observations, row.sessions, row.spent_seconds, row.hours) == (6, 3, 3600.0, 1)


def summary_and_tables(spark, base):
    t = load_tables(spark, base)
    others = t["packs"], t["animals"], t["findings"]
    return t["inspections"], others, ck.office_compliance_summary(t["inspections"], *others)


def test_updated_totals_equal_a_fresh_summary(spark, odd):
    """Statuses change at random, inspections vanish and others are new."""
    inspections, others, stored = summary_and_tables(spark, odd)
    draw = random.Random(5)
    rows = [r.asDict() for r in inspections.collect() if draw.random() > 0.1]
    for r in rows:
        if draw.random() < 0.3:
            r.update(i_type="LI", i_status=draw.choice(["C1", "CA"]), i_insp_capture_complete_ind="Y")
        if draw.random() < 0.05:
            r["i_inspected_date"] -= _dt.timedelta(days=365)
    changed = spark.createDataFrame([tuple(r.values()) for r in rows], inspections.schema)
    updated = upkeep.updated_compliance(stored, inspections, changed, *others)
    fresh = ck.office_compliance_summary(changed, *others)
    assert normalized(updated.collect()) == normalized(fresh.collect())
    again = upkeep.updated_compliance(updated, changed, changed, *others)
    assert upkeep.compliance_changes(updated, again).isEmpty()
    listed = upkeep.compliance_changes(stored, updated).collect()
    old, new = ({(r.scheme_year, r.office): (r.inspections, r.a1, r.a2, r.a3, r.a4) for r in x.collect()} for x in (stored, fresh))
    assert {(r.scheme_year, r.office) for r in listed} == {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}


def test_updating_the_register_again_changes_nothing(spark, odd):
    t = load_tables(spark, odd)
    first = upkeep.updated_register(t["cattle_register"], t["animals"], t["inspections"])
    again = upkeep.updated_register(
        first.select(F.monotonically_increasing_id().alias("reg_id"), F.col("tag").alias("reg_eartag_no"), F.lit(None).cast("string").alias("reg_dam_ear_tag"),
                     F.col("dob").alias("reg_dob"), F.col("sex").alias("reg_sex"), F.col("breed").alias("reg_breed")), t["animals"], t["inspections"])
    assert {r.change for r in first.collect()} == {"added", "changed", "same"} and {r.change for r in again.collect()} == {"same"}
    assert first.drop("change").exceptAll(again.drop("change")).isEmpty()


def test_every_fault_of_a_delivery_is_found(spark):
    day = lambda n: T0 + _dt.timedelta(days=n)
    t = make_tables(
        spark, inspections=[{"i_id": 1, "i_inspected_date": day(4)}, {"i_id": 2, "i_inspected_date": day(1)}],
        inspection_queue=[{"bciq_i_id": i, "bciq_file_ref": "7", "created_date": day(3)} for i in (1, 2)],
        batch_manifest=[{"bcrd_file_ref": "7", "created_date": day(2)}],
        delivery_ledger=[{"bcr_i_id": 1, "bcr_file_ref": "7", "bcr_run_date": day(1)}, {"bcr_i_id": 2, "bcr_file_ref": "7", "bcr_run_date": day(3)}])
    got = {(r.i_id, r.first_step, r.second_step) for r in ck.delivery_sequence_faults(
        t["inspections"], t["inspection_queue"], t["batch_manifest"], t["delivery_ledger"]).collect()}
    steps = ck.DELIVERY_STEPS
    assert got == {(1, a, b) for i, a in enumerate(steps) for b in steps[i + 1:]} | {(2, "queued", "written")}
