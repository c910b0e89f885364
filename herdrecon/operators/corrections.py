"""Keyed value corrections: put single values of the inspections table right and account for each."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdrecon.sources.tables import empty_to_null


def _for_column(fields: list[T.StructField], value: Callable[[T.StructField], Column]) -> Column:
    """``value`` of the field that ``column_name`` names; any other name is an error."""
    named = F.when(F.lit(False), F.lit(None).cast("string"))
    for f in fields:
        named = named.when(F.col("column_name") == F.lit(f.name), value(f))
    return named.otherwise(F.raise_error(F.concat(
        F.lit("no column to correct: "), F.coalesce("column_name", F.lit("NULL")))).cast("string"))


def correct_values(table: DataFrame, corrections: DataFrame, key: str = "i_id") -> DataFrame:
    """``table`` with the corrected values; every other value stays as it is.

    ``corrections`` has the columns ``key``, ``column_name`` and ``new_value`` (text, cast to the column's
    type), at most one row per key and column. Corrections of unknown keys change nothing.
    """
    new = (corrections.groupBy(F.col(key).alias("_key"))
           .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "new_value"))).alias("_new")))
    return table.join(new, table[key] == new["_key"], "left").select(*[
        table[f.name] if f.name == key else
        F.when(F.map_contains_key("_new", F.lit(f.name)), F.element_at("_new", F.lit(f.name)).cast(f.dataType))
        .otherwise(table[f.name]).alias(f.name) for f in table.schema.fields])


def correction_outcomes(table: DataFrame, corrections: DataFrame, key: str = "i_id") -> DataFrame:
    """One row per correction: ``unknown`` (no such key), ``unchanged`` or ``changed``, with the old value.

    ``''`` counts as NULL. If several rows have the key, one that differs from the correction decides.
    """
    fields = [f for f in table.schema.fields if f.name != key]
    rows = table.withColumnRenamed(key, "_key")
    old = _for_column(fields, lambda f: empty_to_null(F.col(f.name).cast("string")))
    new = _for_column(fields, lambda f: empty_to_null(F.col("new_value").cast(f.dataType).cast("string")))
    compared = (corrections.join(rows, corrections[key] == rows["_key"], "left")
                .select(key, "column_name", "new_value", F.col("_key").isNotNull().alias("_known"), old.alias("_old"),
                        (~old.eqNullSafe(new)).alias("_differs")))
    found = (compared.groupBy(key, "column_name", "new_value")
             .agg(F.max(F.struct("_known", "_differs", "_old")).alias("_row")))
    outcome = (F.when(~F.col("_row._known"), F.lit("unknown")).when(F.col("_row._differs"), F.lit("changed"))
               .otherwise(F.lit("unchanged")))
    return found.select(key, "column_name", F.col("_row._old").alias("old_value"), "new_value", outcome.alias("outcome"))
