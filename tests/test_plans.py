"""Physical plans stay distributed and JVM-side.

No query may evaluate Python per row, form a Cartesian product or a
nested-loop join, or run a window over all rows in one task. The only
unpartitioned window allowed is the one over per-partition line counts in
line numbering, which has one row per partition.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from herdrecon import jobs
from herdrecon.operators.holdings import holding_counts
from herdrecon.sources.tables import load_tables

QUERIES = [
    "paired_snapshots", "lifecycle_lists", "late_additions", "field_differences", "animals_seen_counts",
    "seen_with_findings_counts", "tag_multiplicity", "constraint_violations", "resolve_overrides",
    "unwaived_findings", "coded_animals", "clean_animals", "retention_marks", "inspection_report",
    "holding_report", "animal_report", "holding_compliance_rates", "effort_hours", "lead_inspector",
    "discover_candidates", "claim_next_batch", "animal_branches", "delimited_extract_lines",
]

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|CartesianProduct|BroadcastNestedLoopJoin")


def _plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def _window_partition_keys(line: str) -> str:
    """A window node prints as ``Window [expressions], [partition keys], [order keys]``; without
    partition keys the middle list is left out."""
    parts = line.split("Window [", 1)[1].rsplit("], [", 2)
    return parts[1].strip() if len(parts) == 3 else ""


@pytest.mark.parametrize("name", QUERIES)
def test_plan_is_distributed(name, spark, sf0001):
    lines = _plan_lines(getattr(jobs, name)(spark, sf0001))
    assert not [ln for ln in lines if FORBIDDEN.search(ln)], name
    for ln in lines:
        if "Window [" not in ln:
            continue
        partitioned = _window_partition_keys(ln) != ""
        offsets = "sum(_n" in ln and "windowspecdefinition(_pid" in ln
        assert partitioned or offsets, f"{name}: {ln.strip()[:200]}"


def test_window_check_reads_partition_keys(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("k", F.col("id") % 3)
    keyed = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    whole = df.withColumn("n", F.row_number().over(Window.orderBy("id")))

    def partition_keys(frame):
        return _window_partition_keys(next(x for x in _plan_lines(frame) if "Window [" in x))

    assert partition_keys(keyed).startswith("k#")
    assert partition_keys(whole) == ""


def test_code_filters_reach_the_scan(spark, sf001, capsys):
    tables = load_tables(spark, sf001)
    for name, column, value in (("animals", "iad_direction", "FROM"), ("delivery_ledger", "bcr_file_type", "H")):
        tables[name].filter(F.col(column) == value).explain()
        assert f"EqualTo({column},{value})" in capsys.readouterr().out


@pytest.fixture
def no_broadcast(spark):
    """Joins as they are planned between large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_counted_tags_are_shuffled_for_one_join_with_findings(spark, sf0001, no_broadcast):
    t = load_tables(spark, sf0001)
    counts = holding_counts(t["inspections"], t["animals"], t["findings"], None)
    nodes = counts._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    assert len([n for n in nodes if re.match(r"\(\d+\) Exchange\n", n.strip()) and "seen_present" in n]) == 1


def test_unknown_and_registered_tags_share_one_shuffle(spark, sf0001, no_broadcast):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = "\n".join(_plan_lines(jobs.near_ear_tags(spark, sf0001)))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "ReusedExchange" in plan
    assert plan.count("FileScan parquet") == 2
