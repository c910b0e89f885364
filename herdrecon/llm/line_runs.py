"""Remove lines that an earlier document already holds, batch by batch, against sorted runs of line hashes.

The lines seen so far are kept as runs: tables of distinct line hashes, bucketed and sorted by hash. A
new batch is hashed into such a table too, merge-anti-joined with every run, and what is left becomes a
run of its own. As all runs share their buckets, the history is read in place and never shuffled again.
When a level holds ``fanout`` runs, they are merged into one run of the next level, so the number of
runs grows with the logarithm of the number of batches.

Batches must come in ascending order of document ids: then "seen before" means "in a smaller document".
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdrecon.llm.common import BLANKS, order_id, written
from herdrecon.session import fresh_path

HASH = ["h1", "h2"]


class LineRuns:
    """Levelled runs of the line hashes seen so far."""

    def __init__(self, spark: SparkSession, fanout: int = 3, buckets: int | None = None):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _run(self, keys: DataFrame) -> str:
        """Write distinct keys as a bucketed, sorted table."""
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", fresh_path(self.spark, name)).saveAsTable(name))
        return name

    def _drop(self, *names: str) -> None:
        """Forget tables; their files stay in the work folder for results that still read them."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> DataFrame:
        """Add the lines (``id``, ``h1``, ``h2``) of one batch.

        Returns the keys that lose lines, each with ``first_id``: the only document of the batch that
        keeps them, or null if an earlier batch holds the key.
        """
        table = self.spark.table
        batch = self._run(lines.groupBy(*HASH).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")))
        fresh = table(batch)
        for name in (name for level in self.levels for name in level):
            fresh = fresh.join(table(name).hint("merge"), HASH, "left_anti")
        run = self._run(fresh)
        seen = table(batch).join(table(run).hint("merge"), HASH, "left_anti").select(
            *HASH, F.lit(None).cast("long").alias("first_id"))
        repeated = written(seen.union(table(run).where("last_id > first_id").select(*HASH, "first_id")), "repeated-lines")
        self._drop(batch)
        self.levels[0].append(run)
        self._compact()
        return repeated

    def _compact(self) -> None:
        for i, level in enumerate(self.levels):
            if len(level) < self.fanout:
                return
            merged = self.spark.table(level[0])
            for name in level[1:]:
                merged = merged.union(self.spark.table(name))
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(self._run(merged))
            self._drop(*level)
            level.clear()

    def close(self) -> None:
        self._drop(*(name for level in self.levels for name in level))
        self.levels = [[]]


def _split(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def keyed_lines(texts: DataFrame, least: int) -> DataFrame:
    """``id``, ``version``, ``pos`` and the 128-bit key of each line with at least ``least`` characters."""
    key = F.translate(F.btrim("line", F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)
    return (texts.select("id", "version", F.posexplode(_split()).alias("pos", "line"))
            .select("id", "version", "pos", key.alias("key")).where(F.char_length("key") >= least)
            .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))


def without_repeated_lines(docs: DataFrame, least: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """Keep each line that several documents hold only in the one with the smallest id.

    Lines are compared without blanks at their ends and without the case of A-Z; those of fewer than
    ``least`` characters always stay, and so do repeats inside one document. Returns one row per input
    row: ``doc_id``, ``text`` (the lines that stay), ``n_lines`` before and ``n_dropped``. A null text
    is one empty line. Rows without an id count as after all others, rows with the same id as one
    document. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", order_id().alias("id"), F.xxhash64("text").alias("version"), "text")
    cuts = texts.select(F.percentile_approx("id", [i / batches for i in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    runs, dropped = LineRuns(spark, fanout), None
    for after, upto in zip(bounds, bounds[1:], strict=False):
        batch = texts if after is None else texts.where(F.col("id") > after)
        batch = batch if upto is None else batch.where(F.col("id") <= upto)
        lines = keyed_lines(batch, least)
        repeated = runs.add(lines.select("id", *HASH))
        lost = written(lines.join(repeated, HASH).where("first_id is null or id > first_id")
                       .select("id", "version", "pos"), "dropped-lines")
        dropped = lost if dropped is None else dropped.union(lost)
    runs.close()

    gone = dropped.groupBy("id", "version").agg(F.array_sort(F.collect_set("pos")).alias("gone"))
    ends = F.concat(F.array(F.lit(-1)), F.coalesce("gone", F.array().cast("array<int>")), F.array(F.size("lines")))
    between = F.transform(F.sequence(F.lit(1), F.size("ends") - 1), lambda i: F.slice(
        "lines", F.get("ends", i - 1) + 2, F.get("ends", i) - F.get("ends", i - 1) - 1))
    return (texts.join(gone, ["id", "version"], "left")
            .select("doc_id", "gone", _split().alias("lines"))
            .withColumn("ends", ends)
            .select("doc_id", F.array_join(F.flatten(between), "\n").alias("text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped")))
