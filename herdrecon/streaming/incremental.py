"""Drain the inspection queue as a Structured Streaming job.

Queue rows are read as a stream of arrivals. Each micro-batch merges its
arrivals into the run state, then runs the weekly extract and the delivery
acknowledgement, for more and more batches at once, until no row waits. The run state (queue, ledger,
manifest) lives in versioned folders below the stream's folder, and a commit
log names the current version. The stream's checkpoint records which
arrivals were consumed; the commit log records which micro-batch was merged,
so a replayed micro-batch is not merged twice.

A stop at any point is safe: if it happens after files and manifest were
written but before the acknowledgement, the next run finds the claimed batch
with manifest rows, resets it and rebuilds it under the same number; the
ledger is only ever appended by the acknowledgement, which skips entries
already present, so no delivery is recorded twice.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdrecon.context import RunContext, check_batch_size
from herdrecon.operators import queue as qo
from herdrecon.plans import pipeline as pl
from herdrecon.plans.state import persist_table
from herdrecon.session import fresh_path
from herdrecon.sources.tables import (
    LEDGER_COLUMNS, MANIFEST_COLUMNS, QUEUE_COLUMNS, SCHEMAS, Tables, load_tables, normalize_text,
)

#: So many appended parts of one level are merged into one part of the next.
MERGED_PARTS = 8

#: Each step of the drain takes up to so many times as many batches as the one before.
BATCH_GROWTH = 32

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("merged_batch", T.LongType(), False),
    T.StructField("open_queue_path", T.StringType(), False),
    T.StructField("done_queue_paths", T.ArrayType(T.StringType(), False), False),
    T.StructField("ledger_paths", T.ArrayType(T.StringType(), False), False),
    T.StructField("manifest_path", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


@dataclass
class Commit:
    """One committed version of the run state.

    The queue is kept in two parts: ``open_queue`` (waiting and claimed
    rows), rewritten at every step, and the completed rows, which never
    change and are appended part by part. The ledger is likewise a list of
    appended parts. Parts are merged level by level, so their number grows
    with the logarithm of the number of batches and each row is rewritten
    once per level, not at every step.
    """

    version: int
    merged_batch: int
    open_queue_path: str | None
    done_queue_paths: list[str]
    ledger_paths: list[str]
    manifest_path: str | None
    open_queue: DataFrame
    state: qo.RunState


def _read_parts(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    schema = SCHEMAS[name]
    if not paths:
        return spark.createDataFrame([], schema)
    return normalize_text(spark.read.schema(schema).parquet(*paths))


class StateLog:
    """Versions of the run state and the commit log that names the current one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = f"{self.root}/commits"

    def _load(self, version: int, merged_batch: int, open_path: str, done: list[str], ledger: list[str],
              manifest: str) -> Commit:
        open_queue = _read_parts(self.spark, "inspection_queue", [open_path])
        queue = open_queue.unionByName(_read_parts(self.spark, "inspection_queue", done))
        state = qo.RunState(queue, _read_parts(self.spark, "delivery_ledger", ledger),
                            _read_parts(self.spark, "batch_manifest", [manifest]))
        return Commit(version, merged_batch, open_path, list(done), list(ledger), manifest, open_queue, state)

    def latest(self) -> Commit | None:
        try:
            rows = (self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits)
                    .orderBy(F.col("version").desc()).limit(1).collect())
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        if not rows:
            return None
        r = rows[0]
        return self._load(r["version"], r["merged_batch"], r["open_queue_path"], r["done_queue_paths"],
                          r["ledger_paths"], r["manifest_path"])

    def _write(self, df: DataFrame, name: str, version: int, attempt: str) -> str:
        path = f"{self.root}/v{version}-{name}-{attempt}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def _append(self, paths: list[str], rows: DataFrame, table: str, part: str, version: int, attempt: str) -> list[str]:
        """Add ``rows`` as a part and merge levels that are full; a part's folder name tells its level.

        Parts that were not appended here, such as the ledger the stream started from, stay as they are.
        """
        level = 0
        paths = [*paths, self._write(rows, f"{part}-{level}", version, attempt)]
        while len(full := [p for p in paths if f"-{part}-{level}-" in p.rsplit("/", 1)[-1]]) >= MERGED_PARTS:
            level += 1
            merged = self._write(_read_parts(self.spark, table, full), f"{part}-{level}", version, attempt)
            paths = [*(p for p in paths if p not in full), merged]
        return paths

    def commit(self, previous: Commit, merged_batch: int, open_queue: DataFrame | None = None,
               completed: DataFrame | None = None, ledger_rows: DataFrame | None = None,
               ledger_paths: list[str] | None = None, manifest: DataFrame | None = None) -> Commit:
        """Write the changed parts as a new version and append it to the commit log.

        ``open_queue`` and ``manifest`` replace the previous ones;
        ``completed`` queue rows and ``ledger_rows`` are appended as new
        parts; ``ledger_paths`` names a ledger outright (the first version).
        Every attempt writes to new folders; a version left behind by a
        stopped attempt is never named in the commit log, so it is neither
        read nor removed.
        """
        version = previous.version + 1
        attempt = uuid.uuid4().hex
        open_path = (self._write(open_queue.select(*QUEUE_COLUMNS), "open-queue", version, attempt)
                     if open_queue is not None else previous.open_queue_path)
        done = list(previous.done_queue_paths)
        if completed is not None:
            done = self._append(done, completed.select(*QUEUE_COLUMNS), "inspection_queue", "done-queue", version, attempt)
        ledger = list(ledger_paths if ledger_paths is not None else previous.ledger_paths)
        if ledger_rows is not None:
            ledger = self._append(ledger, ledger_rows.select(*LEDGER_COLUMNS), "delivery_ledger", "ledger", version, attempt)
        manifest_path = (self._write(manifest.select(*MANIFEST_COLUMNS), "manifest", version, attempt)
                         if manifest is not None else previous.manifest_path)
        row = (version, merged_batch, open_path, done, ledger, manifest_path,
               _dt.datetime.now().replace(microsecond=0))
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits)
        return self._load(version, merged_batch, open_path, done, ledger, manifest_path)


def _is_open(df: DataFrame) -> DataFrame:
    return df.filter(F.col("bciq_status").isNull() | (F.col("bciq_status") != F.lit("C")))


def _is_done(df: DataFrame) -> DataFrame:
    return df.filter(F.col("bciq_status") == F.lit("C"))


def arrivals_stream(spark: SparkSession, base: str) -> DataFrame:
    """New queue rows as a stream.

    A queue stored as a folder of part files is read as that folder, so files that arrive later are
    new rows. A single file can't be streamed by its own path; it is picked from ``base``.
    """
    reader = spark.readStream.schema(SCHEMAS["inspection_queue"])
    queue = f"{base.rstrip('/')}/inspection_queue.parquet"
    single = all(f.endswith("/inspection_queue.parquet") for f in spark.read.schema(
        SCHEMAS["inspection_queue"]).parquet(queue).inputFiles())
    return normalize_text(reader.option("pathGlobFilter", "inspection_queue.parquet").parquet(base) if single
                          else reader.parquet(queue))


def split_open_rows(open_queue: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Open rows a run may work on, and rows held back so that each inspection is delivered once.

    Held back are:

    - claimed rows whose batch was already acknowledged: the inspection
      report did not cover them (no pack), so they stay claimed with their
      delivery on record and are neither reported nor recorded again;
    - waiting rows of an inspection that is claimed, or that has an older
      waiting row: an inspection queued twice is one piece of work. A
      waiting row of an inspection held in an acknowledged batch takes that
      claim's status and batch at once.

    Only the distinct batch numbers of the ledger, one row per batch, are
    joined to the queue; the windows partition by inspection, whose open
    rows are few.
    """
    sent = ledger.select(F.col("bcr_file_ref").alias("_sent_ref")).distinct().withColumn("_sent", F.lit(True))
    q = open_queue.select(*QUEUE_COLUMNS)
    # Every flag is a definite boolean: a NULL would drop the row from both parts.
    claimed = F.coalesce(F.col("bciq_status") == F.lit("P"), F.lit(False))
    waiting = F.col("bciq_status").isNull() & F.col("bciq_file_ref").isNull()
    per_id = Window.partitionBy("bciq_i_id")
    flagged = (q.join(sent, q["bciq_file_ref"] == sent["_sent_ref"], "left")
               .withColumn("_done_claim", claimed & F.coalesce(F.col("_sent"), F.lit(False)))
               .withColumn("_adopt_ref", F.max(F.when(F.col("_done_claim"), F.col("bciq_file_ref"))).over(per_id))
               .withColumn("_any_claim", F.max(claimed).over(per_id))
               .withColumn("_wait_rank", F.when(waiting, F.row_number().over(
                   per_id.orderBy(waiting.desc(), "created_date", "created_by")))))
    is_waiting = F.col("_wait_rank").isNotNull()
    adopted = is_waiting & F.col("_adopt_ref").isNotNull()
    held = (F.col("_done_claim") | adopted | (is_waiting & (F.col("_wait_rank") > F.lit(1)))
            | (is_waiting & F.col("_any_claim")))
    out = flagged.select(
        "bciq_i_id",
        F.when(adopted, F.col("_adopt_ref")).otherwise(F.col("bciq_file_ref")).alias("bciq_file_ref"),
        F.when(adopted, F.lit("P")).otherwise(F.col("bciq_status")).alias("bciq_status"),
        "created_date", "created_by", held.alias("_held"))
    # A run reads its queue many times; written once, the split is not recomputed at every read.
    out = persist_table(out, "split-queue")
    return (out.filter(~F.col("_held")).select(*QUEUE_COLUMNS), out.filter(F.col("_held")).select(*QUEUE_COLUMNS))


def settle_held_rows(held: DataFrame, acknowledged: DataFrame, file_ref: str) -> tuple[DataFrame, DataFrame]:
    """Held waiting rows of inspections just delivered, in batch ``file_ref`` or a later one, take their batch's outcome.

    Returns (open rows, completed rows): a held copy of an inspection that
    the batch completed is completed with it; one of an inspection that
    stayed claimed stays claimed with it; any other held row is unchanged.
    """
    delivered = qo.ref_number(F.col("bciq_file_ref")) >= F.lit(str(file_ref)).cast("decimal(38,0)")
    outcome = (acknowledged.filter(delivered & F.col("bciq_status").isNotNull())
               .groupBy(F.col("bciq_i_id").alias("_o_i"))
               .agg(F.max(F.col("bciq_status") == F.lit("C")).alias("_o_done"),
                    F.max_by("bciq_file_ref", qo.ref_number(F.col("bciq_file_ref"))).alias("_o_ref")))
    waiting = F.col("bciq_status").isNull() & F.col("bciq_file_ref").isNull()
    j = held.join(outcome, held["bciq_i_id"] == outcome["_o_i"], "left")
    takes = waiting & F.col("_o_i").isNotNull()
    done = F.coalesce(F.col("_o_done"), F.lit(False))
    settled = j.select(
        "bciq_i_id",
        F.when(takes, F.col("_o_ref")).otherwise(F.col("bciq_file_ref")).alias("bciq_file_ref"),
        F.when(takes, F.when(done, F.lit("C")).otherwise(F.lit("P")))
        .otherwise(F.col("bciq_status")).alias("bciq_status"),
        "created_date", "created_by")
    return _is_open(settled), _is_done(settled)


def drain(tables: Tables, log: StateLog, commit: Commit, ctx: RunContext, merged_batch: int) -> Commit:
    """Extract and acknowledge batches until nothing waits, committing after each step.

    Runs read only the open queue rows: recovery, claims and reports never
    look at completed ones, nor at rows held back for exactly-once delivery
    (``split_open_rows``), which are written back beside them. Recovery here
    skips batches that already have ledger rows, so it never removes ledger
    rows and the ledger stays a list of appended parts.

    Batches are written and acknowledged several at a time: first one, then up to ``BATCH_GROWTH`` times as many
    as before. So the number of Spark jobs grows with the logarithm of the queue, an error in the data shows
    after one batch, and a restart repeats only the batches that were being written.
    """
    one_per_batch = lambda ledger: persist_table(ledger.dropDuplicates(["bcr_file_ref"]), "delivered-batches")
    delivered = one_per_batch(commit.state.ledger.select(*LEDGER_COLUMNS))
    batches = 1
    while True:
        active, held = split_open_rows(commit.open_queue, delivered)
        # Reset an interrupted batch before the rows are split, so its rows follow the same rules as
        # any waiting row: one claim per inspection, in order of the inspection's oldest row.
        state, recovered = pl.recover_interrupted(qo.RunState(active, delivered, commit.state.manifest),
                                                  skip_acknowledged=True)
        if recovered:
            commit = log.commit(commit, merged_batch, open_queue=state.queue.unionByName(held),
                                manifest=state.manifest)
            active, held = split_open_rows(commit.open_queue, delivered)
        run_tables = tables.with_state(inspection_queue=active, delivery_ledger=commit.state.ledger,
                                       batch_manifest=commit.state.manifest)
        run = pl.returns_extract_run(run_tables, replace(ctx, file_ref=None),
                                     out_dir=f"{log.root}/extracts/{_dt.datetime.now():%Y%m%d%H%M%S%f}",
                                     skip_acknowledged=True, batches=batches)
        if run.file_ref is None:
            if run.recovered:
                commit = log.commit(commit, merged_batch, open_queue=run.state.queue.unionByName(held),
                                    manifest=run.state.manifest)
            return commit
        commit = log.commit(commit, merged_batch, open_queue=run.state.queue.unionByName(held),
                            manifest=run.state.manifest)
        # Only claimed inspections are acknowledged, and the run has already picked out their animals.
        acked = pl.acknowledge_delivery(run_tables.with_state(inspection_queue=run.state.queue, animals=run.animals),
                                        None, ctx.run_ts)
        held_open, held_done = settle_held_rows(held, acked.state.queue, run.file_ref)
        # The acknowledged queue was read from the open rows, so its completed rows are exactly the ones
        # this acknowledgement completed.
        commit = log.commit(commit, merged_batch, open_queue=_is_open(acked.state.queue).unionByName(held_open),
                            completed=_is_done(acked.state.queue).unionByName(held_done),
                            ledger_rows=acked.new_ledger_rows)
        delivered = one_per_batch(delivered.unionByName(acked.new_ledger_rows.select(*LEDGER_COLUMNS)))
        batches *= BATCH_GROWTH


def incremental_returns(spark: SparkSession, base: str, ctx: RunContext | None = None,
                        stream_root: str | None = None) -> DataFrame:
    """Run the stream until the queue is drained; return each completed inspection with its batch.

    Pass the same ``stream_root`` to resume after a stop.
    """
    ctx = ctx or RunContext()
    check_batch_size(ctx.batch_size)
    stream_root = stream_root or fresh_path(spark, "returns-stream")
    log = StateLog(spark, f"{stream_root}/state")
    tables = load_tables(spark, base)

    def on_batch(arrivals: DataFrame, batch_id: int) -> None:
        commit = log.latest()
        if commit is None:
            empty_queue = spark.createDataFrame([], SCHEMAS["inspection_queue"])
            start = Commit(0, -1, None, [], [], None, empty_queue,
                           qo.RunState(empty_queue, tables["delivery_ledger"], tables["batch_manifest"]))
            commit = log.commit(start, -1, open_queue=empty_queue,
                                ledger_paths=[f"{base.rstrip('/')}/delivery_ledger.parquet"],
                                manifest=tables["batch_manifest"])
        if batch_id > commit.merged_batch:
            rows = persist_table(arrivals.select(*QUEUE_COLUMNS), "arrivals")
            commit = log.commit(commit, batch_id, open_queue=commit.open_queue.unionByName(_is_open(rows)),
                                completed=_is_done(rows))
        drain(tables, log, commit, ctx, batch_id)

    query = (arrivals_stream(spark, base).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{stream_root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    final = log.latest()
    if final is None:
        return spark.createDataFrame([], "i_id bigint, file_ref string")
    return completed_inspections(final.state.queue)


def completed_inspections(queue: DataFrame) -> DataFrame:
    """One row per completed inspection with the (latest) batch that delivered it."""
    done = queue.filter(F.col("bciq_status") == F.lit("C"))
    return (done.groupBy(F.col("bciq_i_id").alias("i_id"))
            .agg(F.max_by("bciq_file_ref", qo.ref_number(F.col("bciq_file_ref"))).alias("file_ref")))


# Reference query for the stream's result with batches of 100 (DuckDB over the raw tables): recovery
# of the interrupted batch, then inspections claimed in order of their oldest waiting row, 100 per
# batch; an inspection with a pack completes in its batch, one without stays claimed.
INCREMENTAL_RETURNS_SQL = """
WITH q0 AS (SELECT bciq_i_id, NULLIF(bciq_file_ref, '') AS ref, NULLIF(bciq_status, '') AS status, created_date,
                   NULLIF(created_by, '') AS created_by FROM inspection_queue),
sent AS (SELECT DISTINCT bcr_file_ref AS ref FROM delivery_ledger),
held_claims AS (SELECT * FROM q0 WHERE status = 'P' AND ref IN (SELECT ref FROM sent)),
rec AS (SELECT DISTINCT ref AS r FROM q0
        WHERE status = 'P' AND ref IS NOT NULL AND ref NOT IN (SELECT ref FROM sent)),
hit AS (SELECT COUNT(*) > 0 AS h FROM batch_manifest m, rec WHERE m.bcrd_file_ref = rec.r),
q1 AS (SELECT q0.bciq_i_id, q0.created_date, q0.created_by,
              CASE WHEN hit.h AND q0.status = 'P' AND (q0.ref IS NULL OR q0.ref NOT IN (SELECT ref FROM sent))
                   THEN NULL ELSE q0.ref END AS ref,
              CASE WHEN hit.h AND q0.status = 'P' AND (q0.ref IS NULL OR q0.ref NOT IN (SELECT ref FROM sent))
                   THEN NULL ELSE q0.status END
                AS status
       FROM q0, hit),
riders AS (SELECT * FROM q1 WHERE status = 'P' AND (ref IS NULL OR ref NOT IN (SELECT ref FROM sent))),
waiting AS (SELECT * FROM q1 WHERE status IS NULL AND ref IS NULL),
firsts AS (SELECT * FROM (SELECT w.*, row_number() OVER (PARTITION BY bciq_i_id ORDER BY created_date, created_by) AS k
                          FROM waiting w) x
           WHERE k = 1 AND bciq_i_id NOT IN (SELECT bciq_i_id FROM q1 WHERE status = 'P')),
base AS (SELECT COALESCE(MAX(TRY_CAST(bcr_file_ref AS DECIMAL(38, 0))), 0) + 1 AS b FROM delivery_ledger),
claimed AS (SELECT bciq_i_id, (row_number() OVER (ORDER BY created_date, bciq_i_id) - 1) // 100 AS k FROM firsts
            UNION ALL SELECT bciq_i_id, 0 FROM riders),
batches AS (SELECT bciq_i_id, CAST(CAST(base.b + MIN(k) AS DECIMAL(38, 0)) AS VARCHAR) AS ref FROM claimed, base
            GROUP BY bciq_i_id, base.b),
done_now AS (SELECT bciq_i_id, ref FROM batches WHERE bciq_i_id IN (SELECT ipbd_i_id FROM packs)),
completed AS (SELECT bciq_i_id, ref FROM q0 WHERE status = 'C' UNION ALL SELECT bciq_i_id, ref FROM done_now)
SELECT bciq_i_id AS i_id, arg_max(ref, TRY_CAST(ref AS DECIMAL(38, 0))) AS file_ref FROM completed GROUP BY 1
"""
