"""Queue and delivery-ledger transforms.

Parquet tables cannot be updated in place, so every transform takes whole
tables and returns new ones; callers write the result to a fresh location
(``herdrecon.plans.state``). One-id procedures become bulk operators that
report one outcome per requested id.

Queue status: NULL waiting -> ``P`` claimed -> ``C`` complete. A claimed or
complete row carries its batch reference in ``bciq_file_ref``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdrecon.functions.text import wall_clock
from herdrecon.context import check_batch_size
from herdrecon.operators.holdings import claimed
from herdrecon.operators.inspections import DISCOVERY_MIN_ID, eligible
from herdrecon.operators.numbering import number_lines
from herdrecon.sources.tables import LEDGER_COLUMNS, QUEUE_COLUMNS

# Outcomes of queue requests.
ACCEPTED = 0
REJECT_NO_PACK = 20054
REJECT_ALREADY_SENT = 20037
REJECT_ALREADY_QUEUED = 20038
REJECT_NOT_QUEUED = 20039
REJECT_IN_BATCH = 20040

FILE_TYPES = ("I", "H", "A")


def ref_number(c: Column) -> Column:
    """Batch references are digits stored as text; compare them as numbers (999 < 1000)."""
    return c.try_cast("decimal(38,0)")


def waiting(queue: DataFrame) -> DataFrame:
    return queue.filter(F.col("bciq_status").isNull() & F.col("bciq_file_ref").isNull())


def queue_counts(queue: DataFrame) -> DataFrame:
    ref = F.col("bciq_file_ref")
    return queue.agg(F.count_if(ref.isNull()).alias("waiting"), F.count_if(ref.isNotNull()).alias("processed"),
                     F.count(F.lit(1)).alias("total"))


def oldest_waiting(queue: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` earliest waiting rows, ties by inspection id (a bounded top-k)."""
    return waiting(queue).orderBy("created_date", "bciq_i_id", "created_by").limit(n)


def next_file_ref(ledger: DataFrame) -> DataFrame:
    """One row: the greatest delivered reference, as a number, plus one; ``'1'`` for an empty ledger."""
    top = F.max(ref_number(F.col("bcr_file_ref")))
    return ledger.agg((F.coalesce(top, F.lit(0)) + F.lit(1)).cast("decimal(38,0)").cast("string").alias("file_ref"))


def discover_candidates(inspections: DataFrame, locations: DataFrame, ledger: DataFrame, queue: DataFrame,
                        n: int = 10, min_id: int = DISCOVERY_MIN_ID) -> DataFrame:
    """The ``n`` smallest eligible ids with a location, no ``I`` delivery and no queue row."""
    ids = eligible(inspections, min_id).select("i_id")
    loc = locations.select(F.col("rl_i_id").alias("_l"))
    sent = ledger.filter(F.col("bcr_file_type") == F.lit("I")).select(F.col("bcr_i_id").alias("_s"))
    queued = queue.select(F.col("bciq_i_id").alias("_q"))
    return (ids.join(loc, ids["i_id"] == loc["_l"], "left_semi")
            .join(sent, F.col("i_id") == sent["_s"], "left_anti")
            .join(queued, F.col("i_id") == queued["_q"], "left_anti")
            .orderBy("i_id").limit(n))


def _exists(ids: DataFrame, other: DataFrame, other_key: str, name: str) -> DataFrame:
    keys = other.select(F.col(other_key).alias("_x")).distinct()
    return (ids.join(keys, ids["i_id"] == keys["_x"], "left")
            .withColumn(name, F.col("_x").isNotNull()).drop("_x"))


def new_queue_rows(ids: DataFrame, now: _dt.datetime, user: str) -> DataFrame:
    return ids.select(F.col("i_id").alias("bciq_i_id"), F.lit(None).cast("string").alias("bciq_file_ref"),
                      F.lit(None).cast("string").alias("bciq_status"),
                      wall_clock(now).alias("created_date"),
                      F.lit(user).cast("string").alias("created_by"))


@dataclass(frozen=True)
class QueueChange:
    """Outcome per requested id, and the queue after the change."""

    outcomes: DataFrame
    queue: DataFrame


def enqueue(requests: DataFrame, queue: DataFrame, ledger: DataFrame, packs: DataFrame,
            user: str, now: _dt.datetime) -> QueueChange:
    """Queue requested ids, rejecting in order: no pack, any delivery, already queued.

    ``requests`` has a column ``i_id``; an id requested twice is rejected the
    second time as already queued, so each distinct id reports its first
    outcome. Eligibility is not tested.
    """
    ids = requests.select("i_id").distinct()
    ids = _exists(ids, packs, "ipbd_i_id", "has_pack")
    ids = _exists(ids, ledger, "bcr_i_id", "was_sent")
    ids = _exists(ids, queue, "bciq_i_id", "is_queued")
    outcome = (F.when(~F.col("has_pack"), F.lit(REJECT_NO_PACK))
               .when(F.col("was_sent"), F.lit(REJECT_ALREADY_SENT))
               .when(F.col("is_queued"), F.lit(REJECT_ALREADY_QUEUED))
               .otherwise(F.lit(ACCEPTED)).cast("int"))
    outcomes = ids.select("i_id", outcome.alias("outcome"))
    accepted = outcomes.filter(F.col("outcome") == F.lit(ACCEPTED))
    return QueueChange(outcomes, queue.select(*QUEUE_COLUMNS).unionByName(new_queue_rows(accepted, now, user)))


def dequeue(requests: DataFrame, queue: DataFrame) -> QueueChange:
    """Remove one queue row per requested id, unless it is not queued or assigned to a batch."""
    ids = requests.select("i_id").distinct()
    stats = (queue.groupBy("bciq_i_id")
             .agg(F.max(F.col("bciq_file_ref").isNotNull()).alias("assigned")))
    j = ids.join(stats, ids["i_id"] == stats["bciq_i_id"], "left")
    outcome = (F.when(F.col("bciq_i_id").isNull(), F.lit(REJECT_NOT_QUEUED))
               .when(F.col("assigned"), F.lit(REJECT_IN_BATCH))
               .otherwise(F.lit(ACCEPTED)).cast("int"))
    outcomes = j.select("i_id", outcome.alias("outcome"))
    accepted = outcomes.filter(F.col("outcome") == F.lit(ACCEPTED)).select(F.col("i_id").alias("_a"))
    q = queue.select(*QUEUE_COLUMNS)
    untouched = q.join(accepted, q["bciq_i_id"] == accepted["_a"], "left_anti")
    # Only the accepted ids' rows are numbered, so each window partition is one id's few rows.
    touched = (q.join(accepted, q["bciq_i_id"] == accepted["_a"], "left_semi")
               .withColumn("_rn", F.row_number().over(
                   Window.partitionBy("bciq_i_id").orderBy("created_date", "created_by")))
               .filter(F.col("_rn") > 1).drop("_rn"))
    return QueueChange(outcomes, untouched.unionByName(touched))


def claim_batch(queue: DataFrame, file_ref: str, n: int = 100) -> DataFrame:
    """Stamp the ``n`` oldest waiting rows with ``file_ref`` and status ``P``.

    The chosen rows come from a top-``n`` (``n`` is at most 5000), so the
    set broadcast back to the queue has a proven size bound. Identical
    waiting rows are told apart by a row number within their own small group.
    """
    check_batch_size(n)
    keys = ["bciq_i_id", "created_date", "created_by"]
    chosen = (oldest_waiting(queue, n).groupBy(*keys).agg(F.count(F.lit(1)).alias("_take"))
              .select(*[F.col(k).alias("_c_" + k) for k in keys], "_take"))
    q = queue.select(*QUEUE_COLUMNS)
    cond = F.col("bciq_status").isNull() & F.col("bciq_file_ref").isNull()
    for k in keys:
        cond = cond & q[k].eqNullSafe(chosen["_c_" + k])
    j = q.join(F.broadcast(chosen), cond, "left")
    untouched = j.filter(F.col("_take").isNull()).select(*QUEUE_COLUMNS)
    matched = (j.filter(F.col("_take").isNotNull())
               .withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy("created_by"))))
    pick = F.col("_rn") <= F.col("_take")
    stamped = matched.select(
        "bciq_i_id",
        F.when(pick, F.lit(str(file_ref))).otherwise(F.col("bciq_file_ref")).alias("bciq_file_ref"),
        F.when(pick, F.lit("P")).otherwise(F.col("bciq_status")).alias("bciq_status"),
        "created_date", "created_by")
    return untouched.unionByName(stamped)


def claim_batches(queue: DataFrame, file_ref: str, n: int, batches: int) -> DataFrame:
    """Claim up to ``batches`` batches at once: the ``n`` oldest waiting rows under ``file_ref``, the next under the next number.

    Rows claimed earlier ride along with the first one and take its number.
    """
    check_batch_size(n)
    first = F.lit(str(file_ref)).cast("decimal(38,0)")
    placed = number_lines(waiting(queue).select(*QUEUE_COLUMNS), ["created_date", "bciq_i_id", "created_by"], "_place")
    ref = F.when(F.col("_place") <= F.lit(n * batches), (first + F.expr(f"(_place - 1) div {n}")).cast("decimal(38,0)").cast("string"))
    stamped = placed.select("bciq_i_id", ref.alias("bciq_file_ref"), F.when(ref.isNotNull(), F.lit("P")).alias("bciq_status"),
                            "created_date", "created_by")
    others = queue.filter(F.col("bciq_status").isNotNull() | F.col("bciq_file_ref").isNotNull())
    rides = F.col("bciq_status") == F.lit("P")
    return stamped.unionByName(others.select(*QUEUE_COLUMNS).withColumn(
        "bciq_file_ref", F.when(rides, F.lit(str(file_ref))).otherwise(F.col("bciq_file_ref"))))


def claimed_refs(queue: DataFrame) -> DataFrame:
    """Each claimed inspection (``i_id``) with its batch (``file_ref``), the first one if several claimed it."""
    return (claimed(queue).groupBy(F.col("bciq_i_id").alias("i_id"))
            .agg(F.min_by("bciq_file_ref", ref_number(F.col("bciq_file_ref"))).alias("file_ref")))


@dataclass(frozen=True)
class RunState:
    """The run state: queue, delivery ledger and file manifest."""

    queue: DataFrame
    ledger: DataFrame
    manifest: DataFrame


def manifest_has(manifest: DataFrame, file_ref: str) -> bool:
    """Whether the manifest holds rows for the batch (one bit to the driver)."""
    return bool(manifest.filter(F.col("bcrd_file_ref") == F.lit(str(file_ref))).limit(1).count())


def _requeue(queue: DataFrame, cond: Column) -> DataFrame:
    return queue.select(
        "bciq_i_id",
        F.when(cond, F.lit(None).cast("string")).otherwise(F.col("bciq_file_ref")).alias("bciq_file_ref"),
        F.when(cond, F.lit(None).cast("string")).otherwise(F.col("bciq_status")).alias("bciq_status"),
        "created_date", "created_by")


def _drop_batch(state: RunState, file_ref: str, requeue: Column) -> RunState:
    ref = F.lit(str(file_ref))
    return RunState(
        queue=_requeue(state.queue.select(*QUEUE_COLUMNS), requeue),
        ledger=state.ledger.filter(~F.col("bcr_file_ref").eqNullSafe(ref)),
        manifest=state.manifest.filter(~F.col("bcrd_file_ref").eqNullSafe(ref)),
    )


def recover_batch(state: RunState, file_ref: str) -> tuple[RunState, bool]:
    """Reset an interrupted batch if it produced manifest rows; otherwise change nothing.

    Every claimed row is re-queued, whichever batch it belongs to.
    """
    if not manifest_has(state.manifest, file_ref):
        return state, False
    return _drop_batch(state, file_ref, F.col("bciq_status") == F.lit("P")), True


def recover_batches(state: RunState, refs: list[str]) -> RunState:
    """Reset several interrupted batches at once; every claimed row is re-queued."""
    return RunState(
        queue=_requeue(state.queue.select(*QUEUE_COLUMNS), F.col("bciq_status") == F.lit("P")),
        ledger=state.ledger.filter(~F.coalesce(F.col("bcr_file_ref").isin(refs), F.lit(False))),
        manifest=state.manifest.filter(~F.coalesce(F.col("bcrd_file_ref").isin(refs), F.lit(False))),
    )


def rollback_batch(state: RunState, file_ref: str) -> tuple[RunState, bool]:
    """Undo a delivered batch: as recovery, and its completed rows are re-queued too."""
    if not manifest_has(state.manifest, file_ref):
        return state, False
    cond = ((F.col("bciq_status") == F.lit("P"))
            | ((F.col("bciq_status") == F.lit("C")) & (F.col("bciq_file_ref") == F.lit(str(file_ref)))))
    return _drop_batch(state, file_ref, cond), True


def latest_claimed_ref(queue: DataFrame) -> str | None:
    """The greatest (numeric) reference among claimed rows, or None (a scalar)."""
    row = (claimed(queue).filter(F.col("bciq_file_ref").isNotNull())
           .orderBy(ref_number(F.col("bciq_file_ref")).desc_nulls_last()).select("bciq_file_ref").limit(1).collect())
    return row[0][0] if row else None


def latest_written_ref(manifest: DataFrame) -> str | None:
    """The greatest (numeric) reference in the file manifest, or None (a scalar)."""
    return manifest.agg(F.max_by("bcrd_file_ref", ref_number(F.col("bcrd_file_ref")))).first()[0]


@dataclass(frozen=True)
class Acknowledgement:
    new_ledger_rows: DataFrame
    queue: DataFrame
    ledger: DataFrame


def ledger_entries(refs: DataFrame, animals: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """For each inspection in ``refs`` (``i_id``, ``file_ref``): ``I`` and ``H``, and ``A`` when it has any animal row."""
    ids = refs.select("i_id", "file_ref")
    has = (animals.join(ids, animals["iad_i_id"] == ids["i_id"], "left_semi")
           .select(F.col("iad_i_id").alias("_an")).distinct())
    flagged = (ids.join(has, ids["i_id"] == has["_an"], "left")
               .withColumn("_has_animals", F.col("_an").isNotNull()))
    types = F.array(F.lit("I"), F.lit("H"), F.when(F.col("_has_animals"), F.lit("A")))
    return (flagged.select("i_id", "file_ref", F.explode(types).alias("bcr_file_type"))
            .filter(F.col("bcr_file_type").isNotNull())
            .select(F.col("i_id").alias("bcr_i_id"), wall_clock(run_ts).alias("bcr_run_date"),
                    "bcr_file_type", F.col("file_ref").alias("bcr_file_ref")))


def acknowledge(queue: DataFrame, animals: DataFrame, ledger: DataFrame, file_ref: str | None,
                run_ts: _dt.datetime, reported_ids: DataFrame) -> Acknowledgement:
    """Record delivery of a batch: new ledger rows, then reported claimed rows become complete.

    Without ``file_ref``, every claimed batch was delivered, each under its own number.

    Entries already in the ledger are not added again, so repeating the
    acknowledgement adds nothing. Claimed rows missing from the inspection
    report keep ``P``.
    """
    refs, of_batch = claimed_refs(queue), ledger
    if file_ref is not None:
        refs = refs.withColumn("file_ref", F.lit(str(file_ref)))
        of_batch = ledger.filter(F.col("bcr_file_ref") == F.lit(str(file_ref)))
    entries = ledger_entries(refs, animals, run_ts)
    known = of_batch.select(F.col("bcr_i_id").alias("_k_i"), F.col("bcr_file_type").alias("_k_t"),
                          F.col("bcr_file_ref").alias("_k_r")).distinct()
    new_rows = entries.join(known, (entries["bcr_i_id"] == known["_k_i"])
                            & (entries["bcr_file_type"] == known["_k_t"])
                            & (entries["bcr_file_ref"] == known["_k_r"]), "left_anti")
    rep = (reported_ids.select(F.col(reported_ids.columns[0]).alias("i_id")).distinct().join(refs, "i_id")
           .select(F.col("i_id").alias("_rep"), F.col("file_ref").alias("_rep_ref")))
    q = queue.select(*QUEUE_COLUMNS)
    j = q.join(rep, q["bciq_i_id"] == rep["_rep"], "left")
    done = (F.col("bciq_status") == F.lit("P")) & F.col("_rep").isNotNull()
    new_queue = j.select(
        "bciq_i_id",
        F.when(done, F.col("_rep_ref")).otherwise(F.col("bciq_file_ref")).alias("bciq_file_ref"),
        F.when(done, F.lit("C")).otherwise(F.col("bciq_status")).alias("bciq_status"),
        "created_date", "created_by")
    return Acknowledgement(new_rows, new_queue, ledger.select(*LEDGER_COLUMNS).unionByName(new_rows))


def void_ledger_rows(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """The ledger without entries whose (inspection, batch) is listed in ``corrections``."""
    c = corrections.select(F.col("bcr_i_id").alias("_v_i"), F.col("bcr_file_ref").alias("_v_r")).distinct()
    return ledger.join(c, (ledger["bcr_i_id"] == c["_v_i"]) & (ledger["bcr_file_ref"] == c["_v_r"]), "left_anti")


def stale_claims(queue: DataFrame, manifest: DataFrame) -> DataFrame:
    """Claimed batches without manifest rows, which recovery cannot reset."""
    refs = manifest.select(F.col("bcrd_file_ref").alias("_m")).distinct()
    p = claimed(queue)
    return (p.join(refs, p["bciq_file_ref"] == refs["_m"], "left_anti")
            .groupBy(F.col("bciq_file_ref").alias("file_ref"))
            .agg(F.count(F.lit(1)).alias("claimed"), F.min("created_date").alias("oldest")))


def repeated_deliveries(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("bcr_i_id", "bcr_file_type", "bcr_file_ref")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("bcr_run_date").alias("first_run"),
                 F.max("bcr_run_date").alias("last_run"))
            .filter(F.col("rows") > 1))


def delivered_not_queued(ledger: DataFrame, queue: DataFrame) -> DataFrame:
    q = queue.select(F.col("bciq_i_id").alias("_q")).distinct()
    return (ledger.join(q, ledger["bcr_i_id"] == q["_q"], "left_anti")
            .groupBy("bcr_i_id")
            .agg(F.count_distinct("bcr_file_ref").alias("refs"),
                 F.max_by("bcr_file_ref", ref_number(F.col("bcr_file_ref"))).alias("last_ref")))


def batches_for(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Batches that carried the given inspections, with the file types sent in each."""
    keys = ids.select(F.col(ids.columns[0]).alias("_id")).distinct()
    return (ledger.join(keys, ledger["bcr_i_id"] == keys["_id"], "left_semi")
            .groupBy("bcr_i_id", "bcr_file_ref")
            .agg(F.array_join(F.array_sort(F.collect_set("bcr_file_type")), "").alias("types"),
                 F.count(F.lit(1)).alias("deliveries")))


def inspections_in(ledger: DataFrame, file_refs: DataFrame) -> DataFrame:
    """The inspections that the given batches carried, with the file types sent in each."""
    keys = file_refs.select(F.col(file_refs.columns[0]).alias("_ref")).distinct()
    return batches_for(ledger.join(keys, ledger["bcr_file_ref"] == keys["_ref"], "left_semi"), ledger.select("bcr_i_id"))


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows only in ``old`` and only in ``new`` (set difference both ways)."""
    return (old.subtract(new).withColumn("side", F.lit("old_only"))
            .unionByName(new.subtract(old).withColumn("side", F.lit("new_only")))
            .select("side", *old.columns))


# Reference queries over the raw tables (DuckDB).

QUEUE_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE bciq_file_ref IS NULL) AS waiting,
       COUNT(*) FILTER (WHERE bciq_file_ref IS NOT NULL) AS processed, COUNT(*) AS total
FROM inspection_queue
"""

OLDEST_WAITING_SQL = """
SELECT bciq_i_id, created_date FROM inspection_queue
WHERE bciq_status IS NULL AND bciq_file_ref IS NULL ORDER BY created_date, bciq_i_id LIMIT 100
"""

NEXT_FILE_REF_SQL = """
SELECT CAST(COALESCE(MAX(TRY_CAST(bcr_file_ref AS DECIMAL(38, 0))), 0) + 1 AS VARCHAR) AS file_ref
FROM delivery_ledger
"""

DISCOVER_CANDIDATES_SQL = """
SELECT i_id FROM inspections i
WHERE i_type = 'LI' AND i_status = 'C1' AND i_insp_capture_complete_ind = 'Y' AND i_id >= 201614
  AND EXISTS (SELECT 1 FROM locations l WHERE l.rl_i_id = i.i_id)
  AND NOT EXISTS (SELECT 1 FROM delivery_ledger d WHERE d.bcr_i_id = i.i_id AND d.bcr_file_type = 'I')
  AND NOT EXISTS (SELECT 1 FROM inspection_queue q WHERE q.bciq_i_id = i.i_id)
ORDER BY i_id LIMIT 10
"""

STALE_CLAIMS_SQL = """
SELECT bciq_file_ref AS file_ref, COUNT(*) AS claimed, MIN(created_date) AS oldest
FROM inspection_queue q
WHERE bciq_status = 'P' AND NOT EXISTS (SELECT 1 FROM batch_manifest m WHERE m.bcrd_file_ref = q.bciq_file_ref)
GROUP BY 1
"""

REPEATED_DELIVERIES_SQL = """
SELECT bcr_i_id, bcr_file_type, bcr_file_ref, COUNT(*) AS rows, MIN(bcr_run_date) AS first_run,
       MAX(bcr_run_date) AS last_run
FROM delivery_ledger GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""

DELIVERED_NOT_QUEUED_SQL = """
SELECT bcr_i_id, COUNT(DISTINCT bcr_file_ref) AS refs,
       arg_max(bcr_file_ref, TRY_CAST(bcr_file_ref AS DECIMAL(38, 0))) AS last_ref
FROM delivery_ledger l
WHERE NOT EXISTS (SELECT 1 FROM inspection_queue q WHERE q.bciq_i_id = l.bcr_i_id)
GROUP BY 1
"""

CLAIM_NEXT_BATCH_SQL = """
WITH ref AS (SELECT CAST(COALESCE(MAX(TRY_CAST(bcr_file_ref AS DECIMAL(38, 0))), 0) + 1 AS VARCHAR) AS r
             FROM delivery_ledger),
q AS (SELECT bciq_i_id, NULLIF(bciq_file_ref, '') AS bciq_file_ref, NULLIF(bciq_status, '') AS bciq_status,
             created_date, NULLIF(created_by, '') AS created_by FROM inspection_queue),
w AS (SELECT *, row_number() OVER (ORDER BY created_date, bciq_i_id) AS rn FROM q
      WHERE bciq_status IS NULL AND bciq_file_ref IS NULL)
SELECT bciq_i_id, ref.r AS bciq_file_ref, 'P' AS bciq_status, created_date, created_by FROM w, ref WHERE rn <= 100
UNION ALL
SELECT bciq_i_id, bciq_file_ref, bciq_status, created_date, created_by FROM w WHERE rn > 100
UNION ALL
SELECT bciq_i_id, bciq_file_ref, bciq_status, created_date, created_by FROM q
WHERE bciq_status IS NOT NULL OR bciq_file_ref IS NOT NULL
"""

RECOVER_UNFINISHED_BATCH_SQL = """
WITH q AS (SELECT bciq_i_id, NULLIF(bciq_file_ref, '') AS bciq_file_ref, NULLIF(bciq_status, '') AS bciq_status,
                  created_date, NULLIF(created_by, '') AS created_by FROM inspection_queue),
ref AS (SELECT arg_max(bciq_file_ref, TRY_CAST(bciq_file_ref AS DECIMAL(38, 0))) AS r FROM q
        WHERE bciq_status = 'P' AND bciq_file_ref IS NOT NULL),
hit AS (SELECT COUNT(*) > 0 AS h FROM batch_manifest m, ref WHERE m.bcrd_file_ref = ref.r)
SELECT bciq_i_id,
       CASE WHEN hit.h AND bciq_status = 'P' THEN NULL ELSE bciq_file_ref END AS bciq_file_ref,
       CASE WHEN hit.h AND bciq_status = 'P' THEN NULL ELSE bciq_status END AS bciq_status,
       created_date, created_by
FROM q, hit
"""

AUTO_ENQUEUE_CANDIDATES_SQL = """
WITH c AS (
  SELECT i_id FROM inspections i
  WHERE i_type = 'LI' AND i_status = 'C1' AND i_insp_capture_complete_ind = 'Y' AND i_id >= 201614
    AND EXISTS (SELECT 1 FROM locations l WHERE l.rl_i_id = i.i_id)
    AND NOT EXISTS (SELECT 1 FROM delivery_ledger d WHERE d.bcr_i_id = i.i_id AND d.bcr_file_type = 'I')
    AND NOT EXISTS (SELECT 1 FROM inspection_queue q WHERE q.bciq_i_id = i.i_id)
  ORDER BY i_id LIMIT 10)
SELECT i_id,
       CAST(CASE WHEN NOT EXISTS (SELECT 1 FROM packs p WHERE p.ipbd_i_id = c.i_id) THEN 20054
                 WHEN EXISTS (SELECT 1 FROM delivery_ledger d WHERE d.bcr_i_id = c.i_id) THEN 20037
                 ELSE 0 END AS INTEGER) AS outcome
FROM c
"""

# Acknowledges the greatest claimed reference at the default run time.
ACKNOWLEDGE_DELIVERY_SQL = """
WITH ref AS (SELECT arg_max(bcrd_file_ref, TRY_CAST(bcrd_file_ref AS DECIMAL(38, 0))) AS r FROM batch_manifest),
ids AS (SELECT DISTINCT bciq_i_id AS i_id FROM inspection_queue WHERE bciq_status = 'P'),
e AS (SELECT i_id, 'I' AS t FROM ids UNION ALL SELECT i_id, 'H' FROM ids
      UNION ALL SELECT i_id, 'A' FROM ids WHERE i_id IN (SELECT iad_i_id FROM animals))
SELECT e.i_id AS bcr_i_id, TIMESTAMP '2019-03-20 07:00:00' AS bcr_run_date, e.t AS bcr_file_type,
       ref.r AS bcr_file_ref
FROM e, ref
WHERE NOT EXISTS (SELECT 1 FROM delivery_ledger l
                  WHERE l.bcr_i_id = e.i_id AND l.bcr_file_type = e.t AND l.bcr_file_ref = ref.r)
"""
