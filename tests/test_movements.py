"""Stays, tracing and lines of mothers on small rows made up for the test."""

from __future__ import annotations

import datetime as _dt
import random

from pyspark.sql import functions as F

from herdrecon import jobs
from herdrecon.operators import movements as mo
from herdrecon.operators import observations as ob
from herdrecon.plans import tracing

from .conftest import assert_same_rows
from .helpers import animal, table

DAY = _dt.datetime(2018, 9, 1)


def at(hours: float) -> _dt.datetime:
    return DAY + _dt.timedelta(hours=hours)


def stay(mov_id, tag, place, start, end=None):
    return {"mov_id": mov_id, "mov_eartag_no": tag, "mov_location_code": place, "mov_on_date": at(start),
            "mov_off_date": None if end is None else at(end)}


def random_stays(n: int, tags: int, places: int, seed: int = 1) -> list[dict]:
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        start = draw.randint(0, 400)
        end = None if draw.random() < 0.1 else start + draw.randint(-3, 60)
        rows.append(stay(i, f"UK{draw.randrange(tags)}", f"P{draw.randrange(places)}", start, end))
    return rows


def test_one_tag_with_very_many_stays_is_split(spark, duck001):
    """The same pairs come out however few stays a period holds."""
    rows = random_stays(900, 2, 5) + random_stays(60, 30, 5, seed=2)
    for i, row in enumerate(rows):
        row["mov_id"] = i
    movements = table(spark, "movements", rows)
    with_sql = duck001.cursor()
    with_sql.register("own", movements.toPandas())
    want = with_sql.execute(mo.OVERLAPPING_STAYS_SQL.replace("FROM movements", "FROM own")).fetchall()
    for size in (7, 10_000):
        assert_same_rows(mo.overlapping_stays(movements, size), want)


def test_touching_stays_do_not_overlap(spark):
    movements = table(spark, "movements", [stay(1, "A", "P", 0, 5), stay(2, "A", "Q", 5, 9), stay(3, "A", "R", 5, 5), stay(4, "B", "P", 0, 9)])
    assert mo.overlapping_stays(movements).collect() == []


def test_latest_movement_across_hours(spark):
    """Ties go to the greater id, later movements don't count, and records carry over many hours."""
    movements = table(spark, "movements", [
        stay(1, "A", "P", 0, 4), stay(3, "A", "Q", 5), stay(2, "A", "R", 5), stay(4, "A", "S", 80), stay(5, "B", None, 1)])
    animals = table(spark, "animals", [
        animal(10, "FROM", tag="A", loc="Q", created=at(60)), animal(11, "FROM", tag="A", loc="P", created=at(4.5)),
        animal(12, "FROM", tag="A", loc="Q", created=at(5)), animal(13, "FROM", tag="B", created=at(9)),
        animal(14, "FROM", tag="C"), animal(15, "FROM", tag=None), animal(16, "TO", tag="A"), animal(17, "FROM", tag="A", created=at(-1))])
    got = {r.iad_id: (r.mov_id, r.departed, r.agrees) for r in mo.registered_as_of(animals, movements).collect()}
    assert got == {10: (3, False, True), 11: (1, True, False), 12: (3, False, True), 13: (5, False, False),
                   14: (None, None, None), 15: (None, None, None), 17: (None, None, None)}


def plain_exposure(rows: list[dict], source: str, since: _dt.datetime) -> dict:
    """Settle the earliest exposed location or animal first, then what its stays expose."""
    found, settled = {("location", source): since}, {}
    while found:
        node = min(found, key=lambda n: (found[n], n))
        settled[node] = now = found.pop(node)
        for r in rows:
            ends = (("location", r["mov_location_code"]), ("animal", r["mov_eartag_no"]))
            if None in (ends[0][1], ends[1][1]) or node not in ends or (r["mov_off_date"] and r["mov_off_date"] <= max(r["mov_on_date"], now)):
                continue
            other = ends[1] if ends[0] == node else ends[0]
            if other not in settled:
                found[other] = min(found.get(other, _dt.datetime.max), max(r["mov_on_date"], now))
    return settled


def test_exposure_spreads_forward_in_time_only(spark):
    for seed, (tags, places) in enumerate([(40, 25), (8, 60)]):
        rows = random_stays(150, tags, places, seed) + [stay(999, "UK1", None, 0)]
        got = tracing.trace_exposure(table(spark, "movements", rows), "P3", at(50))
        assert {(r.kind, r.id): r.exposed_from for r in got.collect()} == plain_exposure(rows, "P3", at(50))


def test_exposure_joins_only_what_was_newly_reached(spark, monkeypatch):
    """All that is known so far takes part in no join, so Spark never sends it to the driver for one."""
    plans, real = {}, tracing.persist_table

    def persist(df, name):
        plans.setdefault(name, []).append(df._jdf.queryExecution().optimizedPlan().toString())
        return real(df, name)

    monkeypatch.setattr(tracing, "persist_table", persist)
    rows = [stay(1, "A", "P", 0, 9), stay(2, "A", "Q", 9), stay(3, "B", "Q", 3)]
    assert tracing.trace_exposure(table(spark, "movements", rows), "P", at(0)).count() == 4
    rounds = plans["exposed"][1:] + plans["frontier"]
    assert len(rounds) > 4 and not any("Join LeftOuter" in plan for plan in rounds)


def test_exposure_on_the_tables(spark, odd):
    """Run the job and the plain search over the same movements."""
    columns = ["mov_eartag_no", "mov_location_code", "mov_on_date", "mov_off_date"]
    rows = [{c: r[c] or None for c in columns} for r in spark.read.parquet(f"{odd}/movements.parquet").collect()]
    source = rows[0]["mov_location_code"]
    got = jobs.trace_exposure(spark, odd, source, DAY)
    assert {(r.kind, r.id): r.exposed_from for r in got.collect()} == plain_exposure(rows, source, DAY)


def test_long_lines_and_circles(spark):
    """A line of 700 mothers, one that ends at an unregistered one, and a circle with a line into it."""
    mother = lambda i, tag, dam: {"reg_id": i, "reg_eartag_no": tag, "reg_dam_ear_tag": dam}
    rows = [mother(i, f"L{i}", f"L{i + 1} " if i < 700 else None) for i in range(701)]
    rows += [mother(800, "A", "L5"), mother(801, "A", "gone"), mother(802, "B", "A"), mother(803, "C1", "C2"),
             mother(804, "C2", "C1"), mother(805, "D", "C1"), mother(806, "E", "E"), mother(807, None, "A"), mother(808, "F", "  ")]
    got = {r.tag: tuple(r)[1:] for r in tracing.dam_lineage(table(spark, "cattle_register", rows)).collect()}
    assert got["L0"] == (700, "L700", None, False) and got["L699"] == (1, "L700", None, False)
    assert got["A"] == (0, "A", "gone", False) and got["B"] == (1, "A", "gone", False) and got["F"] == (0, "F", None, False)
    assert all(got[t] == (None, None, None, True) for t in ("C1", "C2", "D", "E")) and None not in got


def test_near_tags_of_any_length(spark):
    """Every edit at every place, in tags of odd and even lengths and with characters beyond ASCII."""
    listed = ["UK123456700123", "UK12345670012", "ABCDEFGH", "ABCDé🐄G", "abc", "a"]
    edits = {t[:i] + new + t[i + cut:] for t in listed for i in range(len(t) + 1) for new, cut in (("x", 1), ("x", 0), ("", 1))}
    seen = sorted(edits - {*listed, ""}) + ["UK214356700123", "ABCDEF"]
    rows = [animal(i, "TO", tag=t) for i, t in enumerate(listed)] + [animal(100 + i, "FROM", tag=t) for i, t in enumerate(seen)]

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        return any(a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)))

    got = {(r.observed_tag, r.registered_tag) for r in ob.near_ear_tags(table(spark, "animals", rows)).collect()}
    assert got == {(a, b) for a in seen for b in listed if near(a, b)} and len(got) > 100


def test_repeated_and_missing_tags_near_registered_ones(spark):
    """Each observed row has its own result; rows without a tag, inspection or known direction have none."""
    rows = [animal(1, "TO", tag="AB1"), animal(2, "TO", tag="AB1"), animal(3, "FROM", tag="AB2"), animal(4, "FROM", tag="AB2"),
            animal(5, "FROM", tag=None), animal(6, "TO", tag=None), animal(7, "FROM", tag=""), animal(8, "OTHER", tag="AB3"),
            animal(9, "FROM", tag="AB4", i_id=2), animal(10, "FROM", tag="AB5", i_id=None), animal(11, "TO", tag="AB6", i_id=None),
            animal(12, "TO", tag="A\n2"), animal(13, "FROM", tag="A\n2")]
    got = sorted(tuple(r) for r in ob.near_ear_tags(table(spark, "animals", rows)).collect())
    assert got == [(i, 1, "AB2", tag, taken) for i in (3, 4) for tag, taken in (("A\n2", True), ("AB1", False))]


def test_a_registered_tag_is_compared_through_few_rows(spark, monkeypatch):
    """One row for each half of a tag, not one for each of its blocks or characters."""
    plans, explode = [], F.explode
    monkeypatch.setattr(ob.F, "explode", lambda c: plans.append(c) or explode(c))
    ob.near_ear_tags(table(spark, "animals", []))
    tag = spark.createDataFrame([(1, "UK123456700123", "UK123456700123")], "iad_i_id long, registered_tag string, observed_tag string")
    assert min(tag.select(F.size(c)).first()[0] for c in plans if "registered_tag" in str(c)) == 2
