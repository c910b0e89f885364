"""Inspection-level operators: eligibility, delivery status, effort, inspector, office, answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdrecon.functions.arith import hours_for_animals
from herdrecon.functions.codes import (
    BREACH_ERROR_NO, BREACH_QUESTION, BREACH_RECORD_QUESTION, TAG_SECURITY_QUESTION, is_yes, office_code,
)
from herdrecon.functions.text import initial_and_rest, sanitize_text

# Remark widths on the holding and the animal lines.
HOLDING_COMMENT_WIDTH = 1000
ANIMAL_COMMENT_WIDTH = 500

# Inspections older than this id are never discovered automatically.
DISCOVERY_MIN_ID = 201614


def eligible(inspections: DataFrame, min_id: int | None = None) -> DataFrame:
    """Livestock inspections with completed status and capture complete (exact, case-sensitive)."""
    cond = ((F.col("i_type") == F.lit("LI")) & (F.col("i_status") == F.lit("C1"))
            & (F.col("i_insp_capture_complete_ind") == F.lit("Y")))
    if min_id is not None:
        cond = cond & (F.col("i_id") >= F.lit(min_id))
    return inspections.filter(cond)


def delivered_ids(ledger: DataFrame, file_type: str) -> DataFrame:
    return ledger.filter(F.col("bcr_file_type") == F.lit(file_type)).select(F.col("bcr_i_id").alias("_sent_id"))


def not_yet_sent(df: DataFrame, ledger: DataFrame, file_type: str, key: str = "i_id") -> DataFrame:
    """Rows whose inspection has no ledger row of ``file_type``, whatever the batch."""
    sent = delivered_ids(ledger, file_type)
    return df.join(sent, df[key] == sent["_sent_id"], "left_anti")


def seen_tag_counts(animals: DataFrame) -> DataFrame:
    """Distinct seen ear tags per inspection over observed rows, gone ones included.

    Planned as a two-level aggregation (inspection and tag, then inspection),
    so the hot inspection's tags are de-duplicated in parallel before the
    final count.
    """
    return (animals
            .filter((F.col("iad_direction") == F.lit("FROM")) & is_yes(F.col("iad_animal_seen")))
            .groupBy("iad_i_id")
            .agg(F.count_distinct("iad_eartag_no").alias("seen_tags")))


def effort_hours(inspections: DataFrame, animals: DataFrame) -> DataFrame:
    """Hours per inspection at ten minutes per distinct seen tag, rounded up; 0 if no seen animal has a tag, NULL with none seen."""
    counts = seen_tag_counts(animals)
    return (inspections.select("i_id")
            .join(counts, F.col("i_id") == counts["iad_i_id"], "left")
            .select("i_id", hours_for_animals(F.col("seen_tags")).alias("hours")))


def lead_inspector(inspections: DataFrame, attendees: DataFrame) -> DataFrame:
    """The latest (highest id) attendee with role exactly ``E`` and a name, as initial plus rest."""
    leads = (attendees
             .filter((F.col("pai_role") == F.lit("E")) & F.col("pai_name").isNotNull())
             .groupBy("pai_i_id")
             .agg(F.max_by("pai_name", "pai_id").alias("pai_name")))
    return (inspections.select("i_id")
            .join(leads, F.col("i_id") == leads["pai_i_id"], "left")
            .select("i_id", initial_and_rest(F.col("pai_name")).alias("lead")))


def area_office_codes(packs: DataFrame) -> DataFrame:
    return packs.select("ipbd_id", "ipbd_i_id", office_code(F.col("ipbd_area_office")).alias("office"))


def tag_security_answers(answers: DataFrame) -> DataFrame:
    """Per inspection: how often it answered the tag-security question, and the answer if all are equal.

    NULL is an answer like any other. ``conflict`` says that the answers differ; then ``answer`` is NULL.
    """
    given = F.struct("answer")  # not NULL itself, so that a NULL answer counts
    return (answers.filter(F.col("aq_id") == F.lit(TAG_SECURITY_QUESTION))
            .groupBy("insp_id")
            .agg(F.count(F.lit(1)).alias("answers"), F.min(given).alias("_least"), F.max(given).alias("_most"))
            .withColumn("conflict", ~F.col("_least").eqNullSafe(F.col("_most")))
            .select("insp_id", "answers", "conflict",
                    F.when(~F.col("conflict"), F.col("_least.answer")).alias("answer")))


def conflicting_answers(per_inspection: DataFrame) -> DataFrame:
    return per_inspection.filter("conflict")


def insecure_flag() -> Column:
    return F.when(F.col("answer") == F.lit("No"), F.lit("Yes"))


class SeveralAnswersError(ValueError):
    """An inspection answered a single-answer question more than once."""


def check_single_answer(per_inspection: DataFrame, ids: DataFrame | None = None) -> None:
    """Fail, naming every inspection that has several tag-security answers, equal or not."""
    several = per_inspection.filter(F.col("answers") > 1)
    if ids is not None:
        several = several.join(ids, several["insp_id"] == ids[ids.columns[0]], "left_semi")
    named = [r[0] for r in several.select("insp_id").orderBy("insp_id").collect()]
    if named:
        raise SeveralAnswersError(
            f"{len(named)} inspection(s) answer question {TAG_SECURITY_QUESTION} more than once: {named}")


def tag_security_answer(inspections: DataFrame, answers: DataFrame, strict: bool = False) -> DataFrame:
    """Per inspection: the common tag-security answer, whether answers differ, and the insecure flag.

    No value is picked from differing answers. With ``strict``, any repeated answer is an error.
    """
    per = tag_security_answers(answers)
    if strict:
        check_single_answer(per, inspections.select("i_id"))
    return (inspections.select("i_id").join(per, F.col("i_id") == per["insp_id"], "left")
            .select("i_id", "answer", F.coalesce("conflict", F.lit(False)).alias("conflict"),
                    insecure_flag().alias("insecure")))


def referenced_comments(inspections: DataFrame, remarks: DataFrame) -> DataFrame:
    """Remarks referenced as inspector or producer comment by any inspection, each once."""
    ids = (inspections.select(F.col("i_insp_comm").alias("_cid"))
           .union(inspections.select(F.col("i_producers_comm").alias("_cid")))
           .distinct())
    return remarks.join(ids, remarks["coma_id"] == ids["_cid"], "left_semi")


def sanitized_comments(remarks: DataFrame, max_len: int = ANIMAL_COMMENT_WIDTH) -> DataFrame:
    return remarks.select("coma_id", sanitize_text(F.col("coma_text"), max_len).alias("text"))


def answer_breaches(answers: DataFrame, breach_code: str = "SMR 8/9") -> DataFrame:
    """Inspections answering ``No`` to the breach question without that breach already recorded."""
    raised = (answers.filter((F.col("psq_id") == F.lit(BREACH_QUESTION)) & (F.col("answer") == F.lit("No")))
              .select("insp_id").distinct())
    recorded = answers.filter((F.col("psq_id") == F.lit(BREACH_RECORD_QUESTION))
                              & (F.col("answer") == F.lit(breach_code))).select(F.col("insp_id").alias("_rid"))
    return (raised.join(recorded, raised["insp_id"] == recorded["_rid"], "left_anti")
            .select("insp_id", F.lit(BREACH_ERROR_NO).cast("int").alias("error_no")))


# Reference queries over the raw tables (DuckDB).

ELIGIBLE_INSPECTIONS_SQL = """
SELECT i_id FROM inspections WHERE i_type = 'LI' AND i_status = 'C1' AND i_insp_capture_complete_ind = 'Y'
"""

NOT_YET_SENT_SQL = """
SELECT i_id FROM inspections i
WHERE NOT EXISTS (SELECT 1 FROM delivery_ledger l WHERE l.bcr_i_id = i.i_id AND l.bcr_file_type = 'H')
"""

EFFORT_HOURS_SQL = """
WITH n AS (SELECT iad_i_id, COUNT(DISTINCT NULLIF(iad_eartag_no, '')) AS n FROM animals
           WHERE iad_direction = 'FROM' AND iad_animal_seen = 'Y'
           GROUP BY iad_i_id)
SELECT i.i_id, CAST((10 * n.n + 59) // 60 AS INTEGER) AS hours FROM inspections i LEFT JOIN n ON n.iad_i_id = i.i_id
"""

LEAD_INSPECTOR_SQL = """
WITH c AS (SELECT pai_i_id, arg_max(pai_name, pai_id) AS name FROM attendees
           WHERE pai_role = 'E' AND NULLIF(pai_name, '') IS NOT NULL GROUP BY pai_i_id)
SELECT i.i_id,
       CASE WHEN c.name IS NULL THEN NULL
            WHEN strpos(c.name, ' ') > 0 THEN substr(c.name, 1, 1) || substr(c.name, strpos(c.name, ' '))
            ELSE substr(c.name, 1, 1) || c.name END AS lead
FROM inspections i LEFT JOIN c ON c.pai_i_id = i.i_id
"""

AREA_OFFICE_CODES_SQL = """
SELECT ipbd_id, ipbd_i_id,
       CAST(COALESCE(list_extract([18, 22, 19, 25, 15, 26, 28, 14, 20, 27, 9, 21, 24, 10, 17, 16],
                     CASE WHEN ipbd_area_office BETWEEN 1 AND 16 THEN ipbd_area_office END), 0) AS INTEGER) AS office
FROM packs
"""

REFERENCED_COMMENTS_SQL = """
SELECT coma_id, NULLIF(coma_text, '') AS coma_text FROM remarks
WHERE coma_id IN (SELECT i_insp_comm FROM inspections UNION SELECT i_producers_comm FROM inspections)
"""

SANITIZED_COMMENTS_SQL = """
SELECT coma_id,
       NULLIF(substr(translate(coma_text, '|' || chr(13) || chr(10), '   '), 1, 500), '') AS text
FROM remarks
"""

ANSWER_BREACHES_SQL = """
SELECT DISTINCT insp_id, CAST(30016 AS INTEGER) AS error_no FROM answers a
WHERE psq_id = 70000700 AND answer = 'No'
  AND NOT EXISTS (SELECT 1 FROM answers r WHERE r.insp_id = a.insp_id AND r.psq_id = 173957 AND r.answer = 'SMR 8/9')
"""

TAG_SECURITY_ANSWER_SQL = """
WITH a AS (SELECT insp_id, NULLIF(answer, '') AS answer FROM answers WHERE aq_id = 70000330),
p AS (SELECT insp_id, COUNT(DISTINCT answer) + MAX(CASE WHEN answer IS NULL THEN 1 ELSE 0 END) > 1 AS conflict,
             MAX(answer) AS answer FROM a GROUP BY insp_id)
SELECT i.i_id, CASE WHEN NOT p.conflict THEN p.answer END AS answer, COALESCE(p.conflict, FALSE) AS conflict,
       CASE WHEN NOT p.conflict AND p.answer = 'No' THEN 'Yes' END AS insecure
FROM inspections i LEFT JOIN p ON p.insp_id = i.i_id
"""
