"""Checks around a run: what would go wrong in the next one, and what past ones delivered."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdrecon.functions.arith import rounded_percent
from herdrecon.functions.codes import office_code
from herdrecon.operators.animals import late_observations, main_locations
from herdrecon.operators.holdings import holding_counts
from herdrecon.operators.inspections import eligible, tag_security_answers
from herdrecon.operators.queue import waiting
from herdrecon.sources.tables import Tables


def repeated_answers(answers: DataFrame, queue: DataFrame) -> DataFrame:
    """Every answer to a question that an inspection answered more than once, with how often it was given.

    ``conflict`` says that the answers to the question differ, ``open`` that the next run uses them.
    """
    per = answers.groupBy("insp_id", "aq_id", "answer").agg(F.count(F.lit(1)).alias("times"))
    totals = (per.groupBy("insp_id", "aq_id").agg(F.sum("times").alias("_all"), F.count(F.lit(1)).alias("_distinct"))
              .filter(F.col("_all") > 1))
    is_open = (F.col("bciq_status").isNull() & F.col("bciq_file_ref").isNull()) | (F.col("bciq_status") == F.lit("P"))
    used = queue.filter(is_open).select(F.col("bciq_i_id").alias("insp_id"), F.lit(True).alias("_open")).distinct()
    return (per.join(totals, ["insp_id", "aq_id"]).join(used, "insp_id", "left")
            .select("insp_id", "aq_id", "answer", "times", (F.col("_distinct") > 1).alias("conflict"),
                    F.coalesce("_open", F.lit(False)).alias("open")))


def delivery_reconciliation(queue: DataFrame, ledger: DataFrame, manifest: DataFrame, animals: DataFrame) -> DataFrame:
    """For every batch and inspection in queue or ledger: its status, what was delivered and what is missing."""
    joined = lambda c: F.when(F.size(c) > 0, F.array_join(F.array_sort(c), ""))
    queued = queue.filter(F.col("bciq_file_ref").isNotNull()).select(
        F.col("bciq_file_ref").alias("file_ref"), F.col("bciq_i_id").alias("i_id"), F.col("bciq_status").alias("status"),
        F.lit(None).cast("string").alias("type"))
    sent = ledger.filter(F.col("bcr_file_ref").isNotNull()).select(
        F.col("bcr_file_ref").alias("file_ref"), F.col("bcr_i_id").alias("i_id"), F.lit(None).cast("string").alias("status"),
        F.col("bcr_file_type").alias("type"))
    pairs = (queued.unionByName(sent).groupBy("file_ref", "i_id")
             .agg(F.collect_set("status").alias("statuses"), F.collect_set("type").alias("types"),
                  F.count("type").alias("rows")))
    files = manifest.groupBy(F.col("bcrd_file_ref").alias("file_ref")).agg(F.count_distinct("bcrd_file_type").alias("files"))
    with_animals = animals.select(F.col("iad_i_id").alias("i_id"), F.lit(True).alias("_animals")).distinct()
    expected = F.when(F.col("_animals"), F.array(F.lit("A"), F.lit("H"), F.lit("I"))).otherwise(
        F.array(F.lit("H"), F.lit("I")))
    return (pairs.join(files, "file_ref", "left").join(with_animals, "i_id", "left")
            .select("file_ref", "i_id", joined(F.col("statuses")).alias("queue_status"),
                    joined(F.col("types")).alias("delivered"), joined(F.array_except(expected, "types")).alias("missing"),
                    (F.col("rows") > F.size("types")).alias("repeated"), F.coalesce("files", F.lit(0)).alias("files")))


def queue_preflight(tables: Tables) -> DataFrame:
    """Each waiting inspection with every reason why the next run's files would lack some of its data."""
    ids = waiting(tables["inspection_queue"]).select(F.col("bciq_i_id").alias("i_id")).distinct()
    of = lambda name, key: tables[name].withColumnRenamed(key, "i_id").join(ids, "i_id", "left_semi")
    known = of("inspections", "i_id")
    waiting_known = known.select("i_id")
    lacking = lambda other, reason: waiting_known.join(other.select("i_id"), "i_id", "left_anti").select(
        "i_id", F.lit(reason).alias("reason"))
    having = lambda other, reason: waiting_known.join(other.select("i_id"), "i_id", "left_semi").select(
        "i_id", F.lit(reason).alias("reason"))
    animals = tables["animals"].join(ids, F.col("iad_i_id") == ids["i_id"], "left_semi")
    late = late_observations(animals).select(F.col("iad_i_id").alias("i_id")).distinct()
    main = main_locations(tables["locations"]).select(F.col("_main_i_id").alias("i_id"))
    sent = of("delivery_ledger", "bcr_i_id").filter(F.col("bcr_file_type").isin("H", "A"))
    differing = tag_security_answers(tables["answers"]).filter("conflict").select(F.col("insp_id").alias("i_id"))
    found = [
        ids.join(waiting_known, "i_id", "left_anti").select("i_id", F.lit("unknown").alias("reason")),
        lacking(of("packs", "ipbd_i_id"), "no_pack"),
        lacking(eligible(known), "not_eligible"),
        lacking(of("locations", "rl_i_id"), "no_location"),
        having(late.join(main, "i_id", "left_anti"), "late_animals_lost"),
        having(sent, "already_sent"),
        having(differing, "tag_answers_differ"),
    ]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows


def office_compliance_summary(inspections: DataFrame, packs: DataFrame, animals: DataFrame, findings: DataFrame) -> DataFrame:
    """Totals and discrepancy rates per scheme year, which starts on 2 August, and area office."""
    day = F.col("i_inspected_date")
    early = (F.month(day) < 8) | ((F.month(day) == 8) & (F.dayofmonth(day) < 2))
    year = (F.year(day) - F.when(early, 1).otherwise(0)).alias("scheme_year")
    offices = packs.select(F.col("ipbd_i_id").alias("i_id"), office_code(F.col("ipbd_area_office")).alias("office")).distinct()
    names = ["a1", "a2", "a3", "a4"]
    counts = holding_counts(inspections, animals, findings, None).groupBy("i_id").agg(*[F.sum(c).alias(c) for c in names])
    totals = (eligible(inspections).select("i_id", year).join(offices, "i_id").join(counts, "i_id", "left")
              .groupBy("scheme_year", "office")
              .agg(F.count(F.lit(1)).alias("inspections"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]))
    return compliance_rates_of_totals(totals)


def compliance_rates_of_totals(totals: DataFrame) -> DataFrame:
    """Add both discrepancy rates to rows with the totals ``a1`` to ``a4``."""
    rate = lambda part, whole: F.coalesce(rounded_percent(part, whole), F.lit(0))
    return totals.select("*", rate(F.col("a3"), F.col("a1")).alias("rate_seen"),
                         rate(F.col("a3") + F.col("a4"), F.col("a1") + F.col("a2")).alias("rate_all"))


#: The steps of an inspection's delivery in their proper order.
DELIVERY_STEPS = ("inspected", "queued", "written", "delivered")


def delivery_sequence_faults(inspections: DataFrame, queue: DataFrame, manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per inspection and batch, each two steps of the delivery that are recorded in the wrong order.

    A step has the earliest time recorded for it; one without a time is left out. Equal times are no fault.
    """
    nothing = F.lit(None).cast("timestamp_ntz")
    rows = (queue.select(F.col("bciq_i_id").alias("i_id"), F.col("bciq_file_ref").alias("file_ref"),
                         F.col("created_date").alias("queued"), nothing.alias("delivered"))
            .unionByName(ledger.select(F.col("bcr_i_id").alias("i_id"), F.col("bcr_file_ref").alias("file_ref"),
                                       nothing.alias("queued"), F.col("bcr_run_date").alias("delivered"))))
    written = manifest.groupBy(F.col("bcrd_file_ref").alias("file_ref")).agg(F.min("created_date").alias("written"))
    inspected = inspections.select("i_id", F.col("i_inspected_date").alias("inspected"))
    pairs = (rows.filter("file_ref <> ''").groupBy("i_id", "file_ref")
             .agg(F.min("queued").alias("queued"), F.min("delivered").alias("delivered"))
             .join(written, "file_ref", "left").join(inspected, "i_id", "left"))
    compared = [F.struct(F.lit(a).alias("first_step"), F.lit(b).alias("second_step"), F.col(a).alias("first_time"),
                         F.col(b).alias("second_time")) for a, b in combinations(DELIVERY_STEPS, 2)]
    return pairs.select("i_id", "file_ref", F.inline(F.array(*compared))).filter("first_time > second_time")


# Reference queries over the raw tables (DuckDB).

REPEATED_ANSWERS_SQL = """
WITH a AS (SELECT insp_id, aq_id, NULLIF(answer, '') AS answer, COUNT(*) AS times FROM answers GROUP BY ALL),
t AS (SELECT insp_id, aq_id FROM a GROUP BY ALL HAVING SUM(times) > 1),
d AS (SELECT insp_id, aq_id, COUNT(*) > 1 AS conflict FROM a GROUP BY ALL)
SELECT a.insp_id, a.aq_id, a.answer, a.times, d.conflict,
       EXISTS (SELECT 1 FROM inspection_queue q WHERE q.bciq_i_id = a.insp_id AND (q.bciq_status = 'P'
               OR (NULLIF(q.bciq_status, '') IS NULL AND NULLIF(q.bciq_file_ref, '') IS NULL))) AS open
FROM a JOIN t USING (insp_id, aq_id) JOIN d USING (insp_id, aq_id)
"""

DELIVERY_RECONCILIATION_SQL = """
WITH q AS (SELECT NULLIF(bciq_file_ref, '') AS r, bciq_i_id AS i,
                  string_agg(DISTINCT NULLIF(bciq_status, ''), '' ORDER BY NULLIF(bciq_status, '')) AS s
           FROM inspection_queue WHERE NULLIF(bciq_file_ref, '') IS NOT NULL GROUP BY ALL),
l AS (SELECT bcr_file_ref AS r, bcr_i_id AS i, string_agg(DISTINCT bcr_file_type, '' ORDER BY bcr_file_type) AS d,
             COUNT(bcr_file_type) > COUNT(DISTINCT bcr_file_type) AS repeated FROM delivery_ledger
      WHERE NULLIF(bcr_file_ref, '') IS NOT NULL GROUP BY ALL),
p AS (SELECT COALESCE(q.r, l.r) AS r, COALESCE(q.i, l.i) AS i, q.s, l.d, COALESCE(l.repeated, FALSE) AS repeated
      FROM q FULL JOIN l ON q.r = l.r AND q.i = l.i)
SELECT r AS file_ref, i AS i_id, s AS queue_status, d AS delivered,
       NULLIF(CASE WHEN strpos(COALESCE(d, ''), 'A') = 0 AND i IN (SELECT iad_i_id FROM animals) THEN 'A' ELSE '' END
              || CASE WHEN strpos(COALESCE(d, ''), 'H') = 0 THEN 'H' ELSE '' END
              || CASE WHEN strpos(COALESCE(d, ''), 'I') = 0 THEN 'I' ELSE '' END, '') AS missing,
       repeated, (SELECT COUNT(DISTINCT bcrd_file_type) FROM batch_manifest m WHERE m.bcrd_file_ref = r) AS files
FROM p
"""

DELIVERY_SEQUENCE_FAULTS_SQL = """
WITH p AS (SELECT bciq_i_id AS i, bciq_file_ref AS r FROM inspection_queue WHERE bciq_file_ref <> ''
           UNION SELECT bcr_i_id, bcr_file_ref FROM delivery_ledger WHERE bcr_file_ref <> ''),
s AS (SELECT i, r, 1 AS n, 'inspected' AS step, i_inspected_date AS at FROM p JOIN inspections ON i_id = i
      UNION ALL SELECT i, r, 2, 'queued', MIN(created_date) FROM p JOIN inspection_queue ON bciq_i_id = i AND bciq_file_ref = r GROUP BY i, r
      UNION ALL SELECT i, r, 3, 'written', MIN(created_date) FROM p JOIN batch_manifest ON bcrd_file_ref = r GROUP BY i, r
      UNION ALL SELECT i, r, 4, 'delivered', MIN(bcr_run_date) FROM p JOIN delivery_ledger ON bcr_i_id = i AND bcr_file_ref = r GROUP BY i, r)
SELECT a.i AS i_id, a.r AS file_ref, a.step AS first_step, b.step AS second_step, a.at AS first_time, b.at AS second_time
FROM s a JOIN s b ON a.i = b.i AND a.r = b.r AND a.n < b.n AND a.at > b.at
"""
