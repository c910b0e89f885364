"""Hand-derived cases for the reporting rules, on rows made up for each test."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from herdrecon.context import RunContext
from herdrecon.functions.arith import hours_for_animals, rounded_percent
from herdrecon.functions.codes import scheme_year, scheme_year_of
from herdrecon.functions.text import initial_and_rest, sanitize_text
from herdrecon.operators import animals as an
from herdrecon.operators import findings as fd
from herdrecon.operators import holdings as ho
from herdrecon.operators import queue as qo
from herdrecon.plans import reports as rp
from herdrecon.plans.export import file_name

from .helpers import T0, animal, claimed_inspection, finding, make_tables, table


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_rates_round_half_up_on_whole_numbers(spark):
    df = spark.createDataFrame([(23, 40), (3, 8), (2, 4), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_percent(F.col("n"), F.col("d"))).collect()]
    assert got == [58, 38, 50, None]


def test_hours_round_up_per_ten_minutes(spark):
    df = spark.createDataFrame([(None,), (6,), (7,), (0,)], "n long")
    assert [r[0] for r in df.select(hours_for_animals(F.col("n"))).collect()] == [None, 1, 2, 0]


def test_lead_inspector_name_form(spark):
    df = spark.createDataFrame([("Ann Mary Lee",), ("Smith",)], "n string")
    assert [r[0] for r in df.select(initial_and_rest(F.col("n"))).collect()] == ["A Mary Lee", "SSmith"]


def test_scheme_year_starts_on_second_of_august(spark):
    df = spark.createDataFrame([(_dt.datetime(2019, 8, 1, 23, 0),), (_dt.datetime(2019, 8, 2),)], "d timestamp_ntz")
    assert [r[0] for r in df.select(scheme_year(F.col("d"))).collect()] == [2018, 2019]
    assert scheme_year_of(_dt.datetime(2019, 8, 1)) == 2018 and scheme_year_of(_dt.datetime(2019, 8, 2)) == 2019


def test_file_name_uses_day_of_year():
    assert file_name("SIACS", _dt.datetime(2008, 7, 26, 7), "653", "I").endswith("2008208S653ins.txt")


def test_sanitize_replaces_breakers_and_cuts_characters(spark):
    df = spark.createDataFrame([("a|b\r\nc",), ("",), ("é" * 600,)], "t string")
    got = [r[0] for r in df.select(sanitize_text(F.col("t"), 500)).collect()]
    assert got == ["a b  c", None, "é" * 500]


def test_renames_are_one_simultaneous_lookup(spark):
    f = table(spark, "findings", [finding("IDAM"), finding("ID"), finding("LB"), finding(None), finding("FB")])
    codes = sorted((r[0] or "") for r in fd.translated_findings(f).select("cir_code").collect())
    assert codes == ["", "FM", "ID", "MV"]


@pytest.mark.parametrize("rows, expected", [
    ([finding("FM"), finding("OR")], {"ORFM"}),
    ([finding("FM"), finding("OR", loc=None)], {"ORFM"}),
    ([finding("FM", loc=None), finding("OR")], {"FM"}),
    ([finding("FM"), finding("OR", field="g")], {"FM"}),
    ([finding("OR", field=None)], {"OR"}),
    ([finding("FM1"), finding("FM2")], {"FM"}),
    ([finding("DEL"), finding("OE"), finding("BP"), finding("FM", tag="X")], set()),
])
def test_effective_codes(spark, rows, expected):
    f = table(spark, "findings", rows)
    resolved = fd.resolve_overrides(fd.reportable_findings(fd.translated_findings(f)))
    assert {r[0] for r in resolved.select("effective_code").collect()} == expected


def test_obvious_error_waives_for_holdings_only(spark):
    f = table(spark, "findings", [finding("FM"), finding("OE")])
    assert fd.unwaived_findings(f).count() == 0
    resolved = fd.resolve_overrides(fd.reportable_findings(fd.translated_findings(f)))
    assert {r[0] for r in resolved.select("effective_code").collect()} == {"FM"}


@pytest.mark.parametrize("extra, expected", [
    ({"iad_date_moved_off": _dt.datetime(2019, 1, 1)}, "AL2"),
    ({"iad_date_moved_off": _dt.datetime(2019, 1, 1), "iad_date_moved_on": _dt.datetime(2015, 1, 1, 15)}, "AL2"),
    ({"iad_date_of_death": _dt.datetime(2019, 1, 1), "iad_date_moved_on": _dt.datetime(2016, 1, 1)}, "AL3"),
    ({"iad_date_of_death": _dt.datetime(2019, 1, 1), "iad_date_moved_on": _dt.datetime(2016, 1, 1),
      "iad_dob": None}, None),
    ({}, "AL1"),
])
def test_lifecycle_lists(spark, extra, expected):
    a = table(spark, "animals", [animal(1, "TO"), animal(2, "FROM", **extra)])
    assert one(an.with_lifecycle(an.pair_snapshots(a)).select("list"))[0] == expected


def test_late_additions_need_more_than_a_minute_and_a_main_location(spark):
    rows = [animal(1, "FROM", seq=1), animal(2, "FROM", seq=2, created=T0 + _dt.timedelta(seconds=60)),
            animal(3, "FROM", seq=3, created=T0 + _dt.timedelta(seconds=61), loc=None),
            animal(4, "FROM", seq=1, i_id=2), animal(5, "FROM", seq=2, i_id=2, created=T0 + _dt.timedelta(hours=1))]
    locs = [{"rl_i_id": 1, "rl_location_code": "100000009", "rl_location_type": "Main Location Code"},
            {"rl_i_id": 2, "rl_location_code": "200000009", "rl_location_type": "Main Farm Code"}]
    got = an.late_additions(table(spark, "animals", rows), table(spark, "locations", locs))
    assert [(r["iad_id"], r["location"]) for r in got.collect()] == [(3, "100000009")]


def test_field_differences(spark):
    a = table(spark, "animals", [
        animal(1, "TO", iad_passport_version="101", iad_sex="C", iad_dam_ear_tag="UK1  ", iad_breed="AA"),
        animal(2, "FROM", iad_passport_version="201", iad_sex="h", iad_dam_ear_tag="UK1", iad_breed=None),
        animal(3, "TO", seq=2, iad_passport_version="101", iad_dob=_dt.datetime(2015, 1, 1, 10)),
        animal(4, "FROM", seq=2, iad_passport_version="102"),
    ])
    d = {r["f_iad_id"]: r for r in an.field_changes(an.pair_snapshots(a)).collect()}
    assert (d[2]["diff_passport"], d[2]["diff_sex"], d[2]["diff_dam_tag"], d[2]["diff_breed"]) == (None,) * 4
    assert d[4]["diff_passport"] == "102" and d[4]["diff_dob"] is None


def _branches(spark, findings, **extra_tables):
    rows = claimed_inspection()
    rows["animals"] = [animal(1, "TO"), animal(2, "FROM")]
    rows["findings"] = findings
    rows.update(extra_tables)
    t = make_tables(spark, **rows)
    b = rp.stage_batch(t)
    out = rp.animal_branches(t, b, RunContext(file_ref="7"))
    return sorted((r["branch"], r["effective_code"] or "", r["docs_retained"] or "") for r in out.collect())


@pytest.mark.parametrize("findings, expected", [
    ([], [("AL1-2", "", "No")]),
    ([finding("FB")], [("AL1-1", "FM", "No")]),
    ([finding("ID"), finding("IDAM", field="g")], [("AL1-1", "ID", "Yes"), ("AL1-1", "MV", "No")]),
    ([finding("FM"), finding("OR")], [("AL1-1", "ORFM", "No")]),
    ([finding("LB")], [("AL1-2", "", "No")]),
    ([finding("DEL")], []),
    ([finding("OR", field=None)], [("AL1-1", "OR", "No"), ("AL1-2", "", "No")]),
    ([finding("FM", domain="OTHER")], [("AL1-1", "FM", "No"), ("AL1-2", "", "No")]),
    ([finding("TG3")], [("AL1-1", "TG3", "Yes")]),
    ([finding("DC"), finding("DC", field="g"), finding("DC", field="h")], [("AL1-1", "DC", "")]),
])
def test_animal_branches(spark, findings, expected):
    assert _branches(spark, findings) == expected


def test_holding_counts_and_rates(spark):
    # A1 = 4, A2 = 4, A3 = 2, A4 = 1 at one holding: rates 50 and 38.
    present = [animal(2 * k + 1, "FROM", seq=k, tag=f"UK{k:012d}") for k in range(4)]
    gone = [animal(2 * k + 1, "FROM", seq=k, tag=f"UK{k:012d}", iad_date_moved_off=T0) for k in range(4, 8)]
    fnd = [finding("FM", tag=f"UK{k:012d}") for k in (0, 1, 4)]
    rows = claimed_inspection()
    t = make_tables(spark, **rows, animals=present + gone, findings=fnd)
    counts = ho.holding_counts(t["inspections"], t["animals"], t["findings"], t["delivery_ledger"])
    spine = ho.batch_spine(t["inspection_queue"], t["inspections"], t["packs"], t["locations"])
    r = one(ho.compliance_rates(spine, counts))
    assert (r["a1"], r["a2"], r["a3"], r["a4"], r["rate_seen"], r["rate_all"]) == (4, 4, 2, 1, 50, 38)


def test_combined_rate_needs_all_four_groups(spark):
    present = [animal(k + 1, "FROM", seq=k, tag=f"UK{k:012d}") for k in range(40)]
    fnd = [finding("FM", tag=f"UK{k:012d}") for k in range(23)]
    t = make_tables(spark, **claimed_inspection(), animals=present, findings=fnd)
    counts = ho.holding_counts(t["inspections"], t["animals"], t["findings"], t["delivery_ledger"])
    spine = ho.batch_spine(t["inspection_queue"], t["inspections"], t["packs"], t["locations"])
    r = one(ho.compliance_rates(spine, counts))
    assert (r["rate_seen"], r["rate_all"]) == (58, 0)


def test_findings_count_an_animal_once_and_without_a_tag_never(spark):
    """Repeated findings, findings at any or another location, and animals or findings without a tag."""
    tags = ["A", "B", "C", "D", None, None]
    rows = [animal(k + 1, "FROM", seq=k, tag=t) for k, t in enumerate(tags)] + [animal(9, "FROM", tag="A", loc=None)]
    fnd = [finding("DEL", tag="A"), finding("DEL", tag="A"), finding("DEL", tag="B", loc=None), finding("DEL", tag="B", loc=None),
           finding("DEL", tag="B"), finding("DEL", tag="C", loc="other"), finding("FM", tag="A"), finding("FM", tag="A", loc=None),
           finding("FM", tag="D", loc="other"), finding("FM", tag=None), finding("DEL", tag=None, loc=None)]
    t = make_tables(spark, animals=rows, findings=fnd)
    got = {tuple(r) for r in ho.holding_counts(t["inspections"], t["animals"], t["findings"], None).collect()}
    assert got == {(1, "100000001", True, 2, 0, 2, 0), (1, None, True, 1, 0, 1, 0)}


def test_enqueue_and_dequeue_outcomes(spark):
    t = make_tables(spark, packs=[{"ipbd_id": 1, "ipbd_i_id": i} for i in (2, 3, 4)],
                    delivery_ledger=[{"bcr_i_id": 2, "bcr_file_type": "I", "bcr_file_ref": "1"}],
                    inspection_queue=[{"bciq_i_id": 3, "created_date": T0},
                                      {"bciq_i_id": 5, "created_date": T0},
                                      {"bciq_i_id": 5, "created_date": T0},
                                      {"bciq_i_id": 6, "bciq_file_ref": "9", "bciq_status": "P", "created_date": T0}])
    req = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "i_id long")
    change = qo.enqueue(req, t["inspection_queue"], t["delivery_ledger"], t["packs"], "U", T0)
    assert dict(change.outcomes.collect()) == {1: 20054, 2: 20037, 3: 20038, 4: 0}
    assert change.queue.filter("bciq_i_id = 4").count() == 1
    deq = qo.dequeue(spark.createDataFrame([(5,), (6,), (7,)], "i_id long"), t["inspection_queue"])
    assert dict(deq.outcomes.collect()) == {5: 0, 6: 20040, 7: 20039}
    assert deq.queue.filter("bciq_i_id = 5").count() == 1


def test_next_file_ref_compares_numbers(spark):
    ledger = table(spark, "delivery_ledger", [{"bcr_i_id": 1, "bcr_file_type": "I", "bcr_file_ref": r}
                                               for r in ("999", "1000")])
    assert one(qo.next_file_ref(ledger))[0] == "1001"
    assert one(qo.next_file_ref(table(spark, "delivery_ledger", [])))[0] == "1"


def test_claim_rejects_bad_sizes_and_stamps_oldest(spark):
    q = table(spark, "inspection_queue", [
        {"bciq_i_id": 2, "created_date": T0}, {"bciq_i_id": 1, "created_date": T0},
        {"bciq_i_id": 1, "created_date": T0}, {"bciq_i_id": 0, "created_date": T0 + _dt.timedelta(1)}])
    for n in (0, 5001):
        with pytest.raises(ValueError):
            qo.claim_batch(q, "5", n)
    new = qo.claim_batch(q, "5", 2)
    claimed = sorted(r[0] for r in new.filter("bciq_status = 'P'").select("bciq_i_id").collect())
    assert claimed == [1, 1] and new.count() == 4


def test_rollback_requeues_claimed_rows_of_other_batches(spark):
    t = make_tables(spark, inspection_queue=[
        {"bciq_i_id": 1, "bciq_file_ref": "1", "bciq_status": "C", "created_date": T0},
        {"bciq_i_id": 2, "bciq_file_ref": "2", "bciq_status": "P", "created_date": T0},
        {"bciq_i_id": 3, "bciq_file_ref": "3", "bciq_status": "C", "created_date": T0}],
        batch_manifest=[{"bcrd_id": 1, "bcrd_file_type": "I", "bcrd_file_ref": "1", "created_date": T0,
                         "created_by": "U"}],
        delivery_ledger=[{"bcr_i_id": 1, "bcr_file_type": "I", "bcr_file_ref": "1"}])
    state, applied = qo.rollback_batch(qo.RunState(t["inspection_queue"], t["delivery_ledger"],
                                                   t["batch_manifest"]), "1")
    assert applied
    assert sorted((r[0], r[1]) for r in state.queue.select("bciq_i_id", "bciq_status").collect()) == [
        (1, None), (2, None), (3, "C")]
    assert state.ledger.count() == 0 and state.manifest.count() == 0
