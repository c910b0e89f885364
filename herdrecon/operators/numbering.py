"""Gap-free line numbers over a total order, without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows
are range-partitioned and sorted (a distributed sort), each row records its
partition and position, and the result is checkpointed to the shared folder
so the positions are stable. The per-partition counts, one row per
partition and file, give each partition its offset; that small table is broadcast
back. A hot inspection with a large share of the rows is spread over many
range partitions like any other.

The numbered result keeps the layout of the sort: partition ``i`` holds one
contiguous run of lines in order, and partitions follow line order. A text
sink can therefore write it as it is, without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdrecon.session import work_root

def number_lines(df: DataFrame, order: Sequence[Column | str], name: str = "line_no", per: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1..N following ``order``; ties keep one arbitrary but fixed order.

    With ``per``, columns without NULLs, each of their values has its own numbers from 1 on, and its lines lie together.
    """
    work_root(df.sparkSession)
    tagged = (df.orderBy(*per, *order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One row per partition (and value of ``per``): the offset is the number of rows in earlier partitions.
    earlier = Window.partitionBy(*per).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_pid", *per).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    return (tagged.join(F.broadcast(offsets), ["_pid", *per])
            .withColumn(name, (F.col("_off") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long"))
            .drop("_pid", "_pos", "_first", "_off"))
