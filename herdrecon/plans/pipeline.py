"""The weekly extract run and the delivery acknowledgement.

Run: recover an interrupted batch, claim the oldest waiting inspections
under the next batch number, stage the batch's animals and findings, build
the inspection, holding and animal reports, write the three files and record
them in the manifest. Claimed rows stay ``P`` until the files are delivered
and acknowledged, which appends the ledger rows and completes the queue rows.

Order of writes: files, then manifest, then queue; on acknowledgement, ledger
then queue. A run that stops in between is recovered by the next run, which
rebuilds the same batch under the same number.
"""

from __future__ import annotations

import datetime as _dt
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdrecon.context import RunContext, check_batch_size
from herdrecon.functions.text import wall_clock
from herdrecon.operators import queue as qo
from herdrecon.operators.inspections import conflicting_answers, tag_security_answers
from herdrecon.plans import reports as rp
from herdrecon.plans.export import (
    FILE_KINDS, SUMMARY_SCHEMA, WrittenExtract, delimited_lines, file_name, file_stems, file_summary, write_extract, write_extracts,
)
from herdrecon.plans.state import persist_table, state_of, with_state
from herdrecon.session import fresh_path
from herdrecon.sources.tables import LEDGER_COLUMNS, MANIFEST_COLUMNS, Tables

METRICS_SCHEMA = T.StructType([
    T.StructField("stage_no", T.IntegerType(), False),
    T.StructField("stage", T.StringType(), False),
    T.StructField("rows", T.LongType(), True),
    T.StructField("seconds", T.DoubleType(), False),
])

SUMMARY_COLUMNS = ["file_type", "file_ref", "file_name", "line_count", "char_length"]


@dataclass
class StageClock:
    """Row counts and elapsed seconds per stage, kept as a table."""

    stages: list[tuple[int, str, int | None, float]] = field(default_factory=list)
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    def record(self, stage: str, started: float, rows: int | None = None) -> None:
        elapsed = round(time.monotonic() - started, 3)
        with self._lock:
            self.stages.append((len(self.stages) + 1, stage, rows, elapsed))

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.stages, METRICS_SCHEMA)


@dataclass
class ExtractRun:
    """What a run produced: file summary, new state, extract folders and stage metrics."""

    summary: DataFrame
    state: qo.RunState
    file_ref: str | None
    paths: dict[str, str]
    metrics: StageClock
    recovered: str | None = None
    errors: DataFrame | None = None
    metrics_table: DataFrame | None = None
    #: The animal rows of the claimed inspections, as written for the reports.
    animals: DataFrame | None = None


ERROR_LOG_SCHEMA = T.StructType([
    T.StructField("sel_err_id", T.LongType(), False),
    T.StructField("created_date", T.TimestampNTZType(), False),
    T.StructField("sel_err_msg", T.StringType(), False),
])


def run_errors(tables: Tables, batch: rp.Batch, ctx: RunContext) -> DataFrame:
    """Data errors met by a run, one log row per inspection or batch, stamped with the run time.

    - a claimed inspection whose repeated tag-security answers disagree
      (its insecure flag is left empty);
    - a claimed inspection without a pack, which gets no inspection line
      and so stays claimed after acknowledgement;
    - claimed rows of another batch riding along with this one.

    Everything stays distributed; the ids are hashes of the messages.
    """
    answers = tag_security_answers(rp.in_batch(tables["answers"], "insp_id", batch.ids))
    conflicts = conflicting_answers(answers).select(F.concat(
        F.lit("inspection "), F.col("insp_id").cast("string"),
        F.lit(": conflicting answers to the tag-security question; insecure flag left empty")).alias("msg"))
    packs = tables["packs"].select(F.col("ipbd_i_id").alias("_p"))
    no_pack = (batch.ids.join(packs, F.col("i_id") == F.col("_p"), "left_anti")
               .select(F.concat(F.lit("inspection "), F.col("i_id").cast("string"),
                                F.lit(": claimed without a pack; no inspection line")).alias("msg")))
    queue = tables["inspection_queue"]
    riders = (queue.filter((F.col("bciq_status") == F.lit("P"))
                           & ~F.col("bciq_file_ref").eqNullSafe(F.lit(str(ctx.file_ref))))
              .groupBy("bciq_file_ref").agg(F.count(F.lit(1)).alias("_n"))
              .select(F.concat(F.lit("batch "), F.coalesce(F.col("bciq_file_ref"), F.lit("(none)")), F.lit(": "),
                               F.col("_n").cast("string"), F.lit(" claimed row(s) ride along with batch "),
                               F.lit(str(ctx.file_ref))).alias("msg")))
    msgs = conflicts.unionByName(no_pack).unionByName(riders)
    return msgs.select(F.xxhash64("msg").alias("sel_err_id"),
                       wall_clock(ctx.run_ts).alias("created_date"),
                       F.col("msg").alias("sel_err_msg"))


def line_builders(tables: Tables, batch: rp.Batch, ctx: RunContext,
                  strict_answers: bool = False) -> dict[str, Callable[[], DataFrame]]:
    """Per file type, a function that builds the numbered, pipe-delimited lines of that file.

    Building numbers the lines, which runs the report, so each builder is
    called only when its file is produced.
    """
    return {
        "I": lambda: delimited_lines(rp.inspection_field_frame(rp.inspection_report(tables, batch, ctx)),
                                     rp.INSPECTION_FIELDS, "I", date_pattern=ctx.date_format),
        "H": lambda: rp.holding_lines(tables, batch, ctx, strict_answers),
        "A": lambda: rp.animal_lines(tables, batch, ctx),
    }


def write_reports(tables: Tables, batch: rp.Batch, ctx: RunContext, out_dir: str, clock: "StageClock",
                  strict_answers: bool = False) -> tuple[dict[str, str], dict[str, WrittenExtract]]:
    """Build and write the three extracts concurrently; return their paths and what was written.

    The three reports share only the staged batch, so their jobs are
    submitted from one thread each: the small inspection and holding
    extracts run beside the large animal extract instead of after it.
    """
    builders = line_builders(tables, batch, ctx, strict_answers)
    paths = {t: f"{out_dir.rstrip('/')}/{file_name(ctx.prefix, ctx.run_ts, ctx.file_ref, t)}" for t in builders}

    def produce(file_type: str) -> WrittenExtract:
        t0 = time.monotonic()
        written = write_extract(builders[file_type](), paths[file_type], in_line_order=True)
        clock.record(f"extract_{file_type}", t0, written.line_count)
        return written

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        written = dict(zip(builders, pool.map(inheritable_thread_target(tables.spark)(produce), builders)))
    return paths, written


def write_batches(tables: Tables, batch: rp.Batch, ctx: RunContext, out_dir: str, clock: "StageClock", batches: int,
                  strict_answers: bool = False) -> tuple[dict[str, str], DataFrame]:
    """Write the three extracts of ``batches`` batches, numbered from ``ctx.file_ref`` on, with one job per file type.

    Returns the folder of each file type, with a folder ``file_name=NAME`` per batch, and the summary of all files.
    """
    builders = rp.lines_by_batch(tables, batch, ctx, strict_answers)
    paths = {t: f"{out_dir.rstrip('/')}/{kind}" for t, kind in FILE_KINDS.items()}

    def produce(file_type: str) -> DataFrame:
        t0 = time.monotonic()
        written = persist_table(write_extracts(builders[file_type](), paths[file_type]), "written_files")
        clock.record(f"extract_{file_type}", t0)
        return written

    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        inspections, holdings, animals = pool.map(inheritable_thread_target(tables.spark)(produce), FILE_KINDS)
    ref = (F.lit(str(ctx.file_ref)).cast("decimal(38,0)") + F.col("id")).cast("decimal(38,0)").cast("string")
    files = (tables.spark.range(batches).select(ref.alias("file_ref"), F.explode(F.array(*map(F.lit, FILE_KINDS))).alias("file_type"))
             .withColumn("file_name", F.concat(file_stems(ctx.prefix, ctx.run_ts, F.col("file_ref"), F.col("file_type")), F.lit(".txt"))))
    summary = persist_table(
        files.join(inspections.unionByName(holdings).unionByName(animals), "file_name", "left")
        .select(*[F.coalesce(c, F.lit(0)).alias(c) if c in ("line_count", "char_length") else c for c in SUMMARY_COLUMNS]), "summary")
    # A file without lines is written as well. Only a batch without any pack, or without any animal, has one.
    for r in summary.filter("line_count = 0").select("file_type", "file_name").toLocalIterator():
        write_extract(tables.spark.createDataFrame([], "line string"), f"{paths[r['file_type']]}/file_name={r['file_name']}", in_line_order=True)
    return paths, summary


def reported_ids(tables: Tables) -> DataFrame:
    """Inspections of the claimed batch that the inspection report covers (they have a pack)."""
    ids = rp.batch_ids(tables["inspection_queue"])
    with_insp = rp.in_batch(tables["inspections"], "i_id", ids).select("i_id")
    return with_insp.join(tables["packs"].select(F.col("ipbd_i_id").alias("_p")), F.col("i_id") == F.col("_p"),
                          "left_semi")


def manifest_rows(spark: SparkSession, manifest: DataFrame, summary: DataFrame, ctx: RunContext) -> DataFrame:
    """Three new manifest rows for each batch from ``ctx.file_ref`` on, ids continuing after the largest existing id."""
    top = manifest.agg(F.coalesce(F.max("bcrd_id"), F.lit(0)).alias("m")).first()["m"]
    order = F.when(F.col("file_type") == "I", 1).when(F.col("file_type") == "H", 2).otherwise(3)
    earlier = qo.ref_number(F.col("file_ref")) - F.lit(str(ctx.file_ref)).cast("decimal(38,0)")
    return summary.select(
        (F.lit(int(top)) + F.lit(len(FILE_KINDS)) * earlier.cast("long") + order).cast("long").alias("bcrd_id"),
        wall_clock(ctx.run_ts).alias("created_date"), F.lit(ctx.user).alias("created_by"),
        F.col("file_type").alias("bcrd_file_type"), F.col("file_ref").alias("bcrd_file_ref"),
        F.col("file_name").alias("bcrd_file_name")).select(*MANIFEST_COLUMNS)


def recover_interrupted(state: qo.RunState, skip_acknowledged: bool = False) -> tuple[qo.RunState, str | None]:
    """Reset every claimed batch that produced manifest rows; returns their references, joined by commas.

    With ``skip_acknowledged``, batches that already have ledger rows are
    left alone: their remaining claimed rows are ones the inspection report
    did not cover, and resetting the batch would drop a delivery on record.
    """
    queue = state.queue
    if skip_acknowledged:
        sent = state.ledger.select(F.col("bcr_file_ref").alias("_sent_ref")).distinct()
        queue = queue.join(sent, queue["bciq_file_ref"] == sent["_sent_ref"], "left_anti")
    made = state.manifest.select(F.col("bcrd_file_ref").alias("_made"))
    # One reference per interrupted batch.
    refs = sorted(r[0] for r in qo.claimed(queue).join(made, F.col("bciq_file_ref") == F.col("_made"), "left_semi")
                  .select("bciq_file_ref").distinct().collect())
    if not refs:
        return state, None
    new_state = qo.recover_batches(state, refs)
    # The ledger only loses the batch's rows, a filter over files that stay in place, so it is not
    # copied; the queue and the small manifest are written.
    return qo.RunState(persist_table(new_state.queue, "queue"), new_state.ledger,
                       persist_table(new_state.manifest, "manifest")), ",".join(refs)


def returns_extract_run(tables: Tables, ctx: RunContext | None = None, out_dir: str | None = None,
                        strict_answers: bool = False, skip_acknowledged: bool = False, batches: int | None = None) -> ExtractRun:
    """Run one weekly extract over ``tables`` and return what it produced.

    With ``batches``, up to so many batches are claimed and written at once. Their files and manifest rows are
    those of as many runs one after another, but the number of Spark jobs doesn't grow with them.
    """
    ctx = ctx or RunContext()
    check_batch_size(ctx.batch_size)
    spark = tables.spark
    clock = StageClock()

    t0 = time.monotonic()
    state, recovered = recover_interrupted(state_of(tables), skip_acknowledged)
    clock.record("recover", t0)

    t0 = time.monotonic()
    waiting = qo.waiting(state.queue).count()
    clock.record("count_waiting", t0, waiting)
    if waiting == 0:
        return ExtractRun(spark.createDataFrame([], SUMMARY_SCHEMA), state, None, {}, clock, recovered,
                          metrics_table=persist_table(clock.table(spark), "run_metrics"))

    t0 = time.monotonic()
    file_ref = qo.next_file_ref(state.ledger).first()["file_ref"]
    ctx = ctx.with_file_ref(file_ref)
    before = state.queue
    claims = (qo.claim_batch(before, file_ref, ctx.batch_size) if batches is None
              else qo.claim_batches(before, file_ref, ctx.batch_size, batches))
    queue = persist_table(claims, "queue")
    state = qo.RunState(queue, state.ledger, state.manifest)
    run_tables = with_state(tables, state)
    clock.record("claim", t0, min(waiting, ctx.batch_size * (batches or 1)))

    t0 = time.monotonic()
    batch = rp.stage_batch(run_tables, persist_table)
    clock.record("stage_batch", t0)

    out_dir = out_dir or fresh_path(spark, f"extract-{file_ref}")
    t0 = time.monotonic()
    errors = persist_table(run_errors(run_tables.with_state(inspection_queue=before), batch, ctx), "run_errors")
    clock.record("error_log", t0, errors.count())
    t0 = time.monotonic()
    if batches is None:
        paths, written = write_reports(run_tables, batch, ctx, out_dir, clock, strict_answers)
        summary = file_summary(spark, written, ctx.prefix, ctx.run_ts, file_ref)
        lines = sum(w.line_count for w in written.values())
    else:
        batch = replace(batch, refs=persist_table(qo.claimed_refs(queue), "batch_refs"))
        paths, summary = write_batches(run_tables, batch, ctx, out_dir, clock, min(batches, -(-waiting // ctx.batch_size)), strict_answers)
        lines = summary.agg(F.sum("line_count")).first()[0]
    clock.record("write_extracts", t0, lines)

    t0 = time.monotonic()
    manifest = persist_table(state.manifest.select(*MANIFEST_COLUMNS)
                             .unionByName(manifest_rows(spark, state.manifest, summary, ctx)), "manifest")
    state = qo.RunState(state.queue, state.ledger, manifest)
    clock.record("manifest", t0, len(FILE_KINDS) * min(batches or 1, -(-waiting // ctx.batch_size)))
    return ExtractRun(summary.select(*SUMMARY_COLUMNS), state, file_ref, paths, clock, recovered, errors,
                      persist_table(clock.table(spark), "run_metrics"), batch.animals)


@dataclass
class Delivery:
    new_ledger_rows: DataFrame
    state: qo.RunState


def acknowledge_delivery(tables: Tables, file_ref: str | None, run_ts: _dt.datetime) -> Delivery:
    """After delivery: append the batch's ledger rows once, then complete its reported queue rows.

    Without ``file_ref``, all claimed batches are acknowledged, each under its own number.
    """
    ack = qo.acknowledge(tables["inspection_queue"], tables["animals"], tables["delivery_ledger"], file_ref,
                         run_ts, reported_ids(tables))
    # The ledger only grows: the new rows are written on their own and the new ledger is the old
    # one plus them, so an acknowledgement never copies the delivery history.
    new_rows = persist_table(ack.new_ledger_rows, "ledger_rows")
    queue = persist_table(ack.queue, "queue")
    ledger = tables["delivery_ledger"].select(*LEDGER_COLUMNS).unionByName(new_rows)
    return Delivery(new_rows, qo.RunState(queue, ledger, tables["batch_manifest"]))


def returns_extract_run_sql(batch_size: int = 100) -> str:
    """Reference query for the file summary of one run at the default run time (DuckDB over the raw tables).

    Recovery and the claim are stated as queue and ledger relations that
    shadow the tables of the same name, so the three extracts' reference
    queries read the state the run reports on.
    """
    lines = " UNION ALL ".join(f"SELECT * FROM ({q})" for q in (
        rp.DELIMITED_INSPECTION_LINES_SQL, rp.holding_lines_sql(), rp.animal_report_sql()))
    return f"""
WITH q0 AS (SELECT bciq_i_id, NULLIF(bciq_file_ref, '') AS bciq_file_ref, NULLIF(bciq_status, '') AS bciq_status,
                   created_date, NULLIF(created_by, '') AS created_by FROM inspection_queue),
rec AS (SELECT DISTINCT bciq_file_ref AS r FROM q0
        WHERE bciq_status = 'P' AND bciq_file_ref IN (SELECT bcrd_file_ref FROM batch_manifest)),
hit AS (SELECT COUNT(*) > 0 AS h FROM rec),
q1 AS (SELECT bciq_i_id,
              CASE WHEN hit.h AND bciq_status = 'P' THEN NULL ELSE bciq_file_ref END AS bciq_file_ref,
              CASE WHEN hit.h AND bciq_status = 'P' THEN NULL ELSE bciq_status END AS bciq_status,
              created_date, created_by
       FROM q0, hit),
delivery_ledger AS (SELECT d.* FROM delivery_ledger d
                    WHERE NOT EXISTS (SELECT 1 FROM rec WHERE rec.r = d.bcr_file_ref)),
w AS (SELECT *, row_number() OVER (ORDER BY created_date, bciq_i_id) AS rn FROM q1
      WHERE bciq_status IS NULL AND bciq_file_ref IS NULL),
next_ref AS (SELECT CAST(COALESCE(MAX(TRY_CAST(bcr_file_ref AS DECIMAL(38, 0))), 0) + 1 AS VARCHAR) AS r
             FROM delivery_ledger),
inspection_queue AS (
  SELECT bciq_i_id, next_ref.r AS bciq_file_ref, 'P' AS bciq_status, created_date, created_by
  FROM w, next_ref WHERE rn <= {int(batch_size)}
  UNION ALL SELECT bciq_i_id, bciq_file_ref, bciq_status, created_date, created_by FROM w WHERE rn > {int(batch_size)}
  UNION ALL SELECT bciq_i_id, bciq_file_ref, bciq_status, created_date, created_by FROM q1
  WHERE bciq_status IS NOT NULL OR bciq_file_ref IS NOT NULL),
lines AS ({lines}),
kinds AS (SELECT * FROM (VALUES ('I', 'ins'), ('H', 'hol'), ('A', 'ani')) k(file_type, kind))
SELECT k.file_type, next_ref.r AS file_ref, 'SIACS2019079S' || next_ref.r || k.kind || '.txt' AS file_name,
       COUNT(l.line) AS line_count, COALESCE(SUM(length(l.line) + 2), 0) AS char_length
FROM kinds k CROSS JOIN next_ref LEFT JOIN lines l ON l.file_type = k.file_type
WHERE EXISTS (SELECT 1 FROM w)
GROUP BY k.file_type, next_ref.r, k.kind
"""
