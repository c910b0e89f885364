"""Copies of large tables laid out by inspection, so that a batch reads only the parts that hold its inspections."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdrecon.session import fresh_path

BUCKET = "_bucket"


@dataclass(frozen=True)
class BucketedCopy:
    """A table stored as one folder per bucket of its inspection ids (column ``key``)."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str
    buckets: int

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def rows_of(self, ids: DataFrame) -> DataFrame:
        """The rows of the inspections in ``ids`` (one column), read from their buckets alone.

        The driver learns which buckets are needed, at most ``buckets`` numbers; the ids stay in Spark.
        """
        ids = ids.select(F.col(ids.columns[0]).alias("_id"))
        needed = sorted(r[0] for r in ids.select(self._bucket(F.col("_id"))).distinct().collect())
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(self.path)
        return stored.filter(F.col(BUCKET).isin(needed)).drop(BUCKET).join(ids, F.col(self.key) == F.col("_id"), "left_semi")


def write_by_inspection(df: DataFrame, key: str, name: str, buckets: int = 256) -> BucketedCopy:
    """Write a copy of ``df`` by buckets of ``key`` to a fresh folder.

    Rows are rebalanced by bucket: a bucket with a very large inspection is written by several tasks, small
    ones share a task.
    """
    copy = BucketedCopy(df.sparkSession, fresh_path(df.sparkSession, name), df.schema, key, buckets)
    (df.withColumn(BUCKET, copy._bucket(F.col(key))).hint("rebalance", BUCKET)
     .write.partitionBy(BUCKET).mode("errorifexists").parquet(copy.path))
    return copy
