"""Load the raw inputs: typed scan, ``''`` to NULL, rows breaking basic rules set aside.

Each table is read once. The rule check, the counts and the write happen in
the same pass: the counts are observed metrics of the write job, and kept
and quarantined rows go to one table partitioned by ``status``, each
quarantined row carrying the rule it broke. Rule breaks are also written to
a run log, one message per table and rule.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdrecon.session import fresh_path
from herdrecon.sources.tables import RAW_INPUTS, SCHEMAS, empty_to_null, read_typed

SUMMARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), False),
    T.StructField("rows_kept", T.LongType(), False),
    T.StructField("rows_quarantined", T.LongType(), False),
    T.StructField("empty_to_null", T.LongType(), False),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("sel_err_id", T.LongType(), False),
    T.StructField("created_date", T.TimestampNTZType(), False),
    T.StructField("sel_err_msg", T.StringType(), False),
])


def quarantine_rules(name: str) -> list[tuple[str, Column]]:
    """Rules a raw row of ``name`` must not break, in the order they are tested."""
    first = SCHEMAS[name].fields[0].name
    rules = [(f"{first} is null", F.col(first).isNull())]
    if name == "animals":
        rules.append(("iad_direction is not TO or FROM",
                      ~F.coalesce(F.col("iad_direction").isin("TO", "FROM"), F.lit(False))))
    if name == "contacts":
        rules.append(("rcr_c_loccode is null", F.col("rcr_c_loccode").isNull()))
    return rules


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    expr = F.when(rules[0][1], F.lit(rules[0][0]))
    for label, cond in rules[1:]:
        expr = expr.when(cond, F.lit(label))
    return expr


@dataclass
class RawLoad:
    summary: DataFrame
    run_log: DataFrame
    paths: dict[str, str]


def _load_one(spark: SparkSession, base: str, name: str, path: str) -> dict:
    """Clean one table into ``path`` and return the observed counts of that write."""
    schema = SCHEMAS[name]
    raw = read_typed(spark, f"{base.rstrip('/')}/{name}.parquet", schema)
    text_cols = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    # Each column contributes 0 or 1; a NULL in one column must not blank out the row's count.
    empties = sum((F.when(F.col(c) == F.lit(""), F.lit(1)).otherwise(F.lit(0)).cast("long")
                   for c in sorted(text_cols)), F.lit(0).cast("long"))
    cleaned = raw.select(*[empty_to_null(F.col(c)).alias(c) if c in text_cols else F.col(c) for c in raw.columns],
                         empties.alias("_empties"))
    rules = quarantine_rules(name)
    annotated = cleaned.withColumn("rule", first_broken_rule(rules))
    obs = Observation(f"load_{name}_{uuid.uuid4().hex}")
    metrics = [F.count(F.lit(1)).alias("read"), F.count_if(F.col("rule").isNull()).alias("kept"),
               F.count_if(F.col("rule").isNotNull()).alias("quarantined"),
               F.sum("_empties").alias("empty")]
    metrics += [F.count_if(F.col("rule") == F.lit(label)).alias(f"rule_{i}") for i, (label, _) in enumerate(rules)]
    (annotated.observe(obs, *metrics).drop("_empties")
     .withColumn("status", F.when(F.col("rule").isNull(), F.lit("kept")).otherwise(F.lit("quarantined")))
     .write.mode("errorifexists").partitionBy("status").parquet(path))
    m = obs.get
    return {"counts": (name, int(m["read"]), int(m["kept"]), int(m["quarantined"]), int(m["empty"] or 0)),
            "broken": [(label, int(m[f"rule_{i}"])) for i, (label, _) in enumerate(rules)]}


def load_raw_inputs(spark: SparkSession, base: str, out_root: str | None = None,
                    logged_at: _dt.datetime | None = None) -> RawLoad:
    """Clean each raw input into ``out_root/<table>/status=kept|quarantined``.

    Tables are independent, so their write jobs are submitted from one
    thread each and the small tables load beside the large ones.
    """
    out_root = out_root or fresh_path(spark, "raw")
    logged_at = logged_at or _dt.datetime.now().replace(microsecond=0)
    paths = {name: f"{out_root}/{name}" for name in RAW_INPUTS}
    load = inheritable_thread_target(spark)(lambda name: _load_one(spark, base, name, paths[name]))
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = dict(zip(RAW_INPUTS, pool.map(load, RAW_INPUTS)))
    summaries, log = [], []
    for name in RAW_INPUTS:
        summaries.append(results[name]["counts"])
        for label, broken in results[name]["broken"]:
            if broken:
                log.append((len(log) + 1, logged_at, f"{name}: {broken} row(s) quarantined: {label}"))
    return RawLoad(spark.createDataFrame(summaries, SUMMARY_SCHEMA), spark.createDataFrame(log, RUN_LOG_SCHEMA),
                   paths)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """The kept rows of one cleaned table (partition pruning skips the quarantine)."""
    return spark.read.parquet(path).filter(F.col("status") == F.lit("kept")).drop("status", "rule")


def load_raw_inputs_sql() -> str:
    """Reference query for the load summary (DuckDB over the raw tables)."""
    parts = []
    for name in RAW_INPUTS:
        fields = SCHEMAS[name].fields
        text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
        broken = f"{fields[0].name} IS NULL"
        if name == "animals":
            broken += " OR COALESCE(iad_direction NOT IN ('TO', 'FROM'), TRUE)"
        if name == "contacts":
            broken += " OR NULLIF(rcr_c_loccode, '') IS NULL"
        empties = " + ".join(f"CAST(COALESCE({c} = '', FALSE) AS BIGINT)" for c in text) or "0"
        parts.append(f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, "
                     f"COUNT(*) FILTER (WHERE NOT ({broken})) AS rows_kept, "
                     f"COUNT(*) FILTER (WHERE {broken}) AS rows_quarantined, "
                     f"COALESCE(SUM({empties}), 0) AS empty_to_null FROM {name}")
    return "\nUNION ALL\n".join(parts)
