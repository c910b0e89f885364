"""What several text operators share: written intermediates, bounded Arrow slices, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdrecon.plans.state import persist_table

#: A word: anything but the ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
#: Rows without an id sort after every other row.
LAST_ID = (1 << 63) - 1
#: Texts handled at once inside a task; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that lost executors cost no recomputation."""
    return persist_table(df, name)


def order_id(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece stay near ``size`` bytes, whatever the session's batch rows."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (``a``, ``b``): one row (``node``, ``root``) per linked node.

    ``root`` is the least node of the component. Every round merges each node into the first of its neighbours,
    in an order that a hash draws anew for the round, and drops the links that became loops. That leaves about
    half of the nodes, also of a long chain, so the rounds grow with the logarithm of the links. Each round is
    written to the shared folder; a node with very many links only meets plain shuffles, which Spark
    splits. Links with a null end are ignored.
    """
    links = written(links.select("a", "b").where("a <> b").distinct(), "links")
    named, turn = None, 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        drawn = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("dice"), F.col(c).alias("node"))
        nearest = written(both.groupBy("a").agg(F.min(drawn("b")).alias("b"))
                          .select(F.col("a").alias("from"), F.least(drawn("a"), "b")["node"].alias("to")), "nearest")
        if named is None:
            named = nearest.select(F.col("from").alias("node"), F.col("to").alias("root"))
        else:
            moved = named.join(nearest, named.root == nearest["from"], "left")
            named = written(moved.select("node", F.coalesce("to", "root").alias("root")), "named")
        ends = nearest.select(F.col("from").alias("b"), F.col("to").alias("b_to"))
        links = written(
            links.join(nearest, links.a == nearest["from"]).select(F.col("to").alias("a_to"), "b")
            .join(ends, "b").where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")
    if named is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    least = named.groupBy("root").agg(F.min("node").alias("least"))
    return named.join(least, "root").select("node", F.col("least").alias("root"))
