"""Results do not depend on how the data is partitioned."""

from __future__ import annotations

import pytest

from herdrecon import jobs

QUERIES = ["holding_compliance_rates", "animal_branches", "inspection_report", "holding_report", "coded_animals",
           "late_additions", "constraint_violations"]


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_for_any_shuffle_partition_count(name, spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "5", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(_rows(getattr(jobs, name)(spark, odd)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
