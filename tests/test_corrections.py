"""Keyed value corrections on small rows made up for the test."""

from __future__ import annotations

import datetime as _dt

import pytest

from herdrecon.operators.corrections import correct_values, correction_outcomes

SCHEMA = "i_id long, i_status string, i_type string, i_inspected_date timestamp_ntz"
CORRECTIONS = "i_id long, column_name string, new_value string"
DAY = _dt.datetime(2019, 3, 20)


def test_corrections_change_only_what_they_name(spark):
    table = spark.createDataFrame([(1, "c1", "", DAY), (2, "C1", "LI", None), (2, "C1", "LI", None), (None, "", None, DAY)], SCHEMA)
    asked = spark.createDataFrame([
        (1, "i_status", "C1"), (1, "i_type", None), (2, "i_status", "C1"), (2, "i_inspected_date", "2019-03-20"),
        (9, "i_status", "C1")], CORRECTIONS)
    outcomes = {tuple(r) for r in correction_outcomes(table, asked).collect()}
    assert outcomes == {
        (1, "i_status", "c1", "C1", "changed"), (1, "i_type", None, None, "unchanged"),
        (2, "i_status", "C1", "C1", "unchanged"), (2, "i_inspected_date", None, "2019-03-20", "changed"),
        (9, "i_status", None, "C1", "unknown")}
    corrected = correct_values(table, asked)
    assert corrected.schema == table.schema
    assert sorted(map(tuple, corrected.collect()), key=str) == sorted(
        [(1, "C1", None, DAY), (2, "C1", "LI", DAY), (2, "C1", "LI", DAY), (None, "", None, DAY)], key=str)
    again = {r.outcome for r in correction_outcomes(corrected, asked).collect()}
    assert again == {"unchanged", "unknown"}


def test_unknown_columns_fail(spark):
    table = spark.createDataFrame([(1, "C1", "LI", DAY)], SCHEMA)
    with pytest.raises(Exception, match="no column to correct: colour"):
        correction_outcomes(table, spark.createDataFrame([(1, "colour", "red")], CORRECTIONS)).collect()


def test_no_corrections(spark):
    table = spark.createDataFrame([(1, "C1", "LI", DAY)], SCHEMA)
    none = spark.createDataFrame([], CORRECTIONS)
    assert correct_values(table, none).collect() == table.collect()
    assert correction_outcomes(table, none).count() == 0
