"""Versioned run state (queue, ledger, manifest) in the shared work folder.

A new version of a state table is always written to a fresh path and read
back, never over the version being read. Reading back also cuts the lineage,
so a lost executor recomputes from durable files rather than from the whole
history of transforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from herdrecon.operators.queue import RunState
from herdrecon.session import fresh_path
from herdrecon.sources.tables import Tables


def persist_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh path below the work folder and return the written table."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def state_of(tables: Tables) -> RunState:
    return RunState(tables["inspection_queue"], tables["delivery_ledger"], tables["batch_manifest"])


def with_state(tables: Tables, state: RunState) -> Tables:
    return tables.with_state(inspection_queue=state.queue, delivery_ledger=state.ledger,
                             batch_manifest=state.manifest)
