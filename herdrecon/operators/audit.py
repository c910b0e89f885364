"""Audit queries: constraint checks, recent errors, workflow steps, letters and locks."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from herdrecon.functions.text import wall_clock

# Declared widths of the contact table, in characters, in column order.
CONTACT_WIDTHS = (
    ("created_by", 32), ("rcr_c_loccode", 17), ("rcr_c_premtype", 25), ("rcr_c_subtype", 12),
    ("rcr_c_contact", 54), ("rcr_c_loc", 35), ("rcr_c_addr1", 35), ("rcr_c_addr2", 35), ("rcr_c_addr3", 35),
    ("rcr_c_addr4", 35), ("rcr_c_pcode", 8), ("rcr_c_tel", 25), ("rcr_c_mobile", 25), ("rcr_c_fax", 25),
    ("rcr_c_email", 50), ("rcr_c_mapref", 9),
)
CONTACT_NOT_NULL = ("created_date", "created_by", "rcr_i_id", "rcr_c_loccode")
CONTACT_KEY = ("rcr_i_id", "rcr_c_loccode")


def _first(conds: Sequence[tuple[str, Column]]) -> Column:
    expr = F.when(conds[0][1], F.lit(conds[0][0]))
    for name, cond in conds[1:]:
        expr = expr.when(cond, F.lit(name))
    return expr


def constraint_violations(df: DataFrame, not_null: Sequence[str], widths: Sequence[tuple[str, int]],
                          key: Sequence[str]) -> DataFrame:
    """One row per row and broken rule (``not_null``, ``width``, ``duplicate``), naming the first column.

    Duplicates are found with a grouped count per key (NULLs form one key),
    which is aggregated map-side first, so a key holding a large share of
    the rows is counted in parallel; only the repeated keys are joined back.
    """
    repeated = (df.groupBy(*key).count().filter(F.col("count") > 1)
                .select(*[F.col(k).alias("_r_" + k) for k in key], F.lit(True).alias("_dup")))
    cond = None
    for k in key:
        c = df[k].eqNullSafe(repeated["_r_" + k])
        cond = c if cond is None else cond & c
    df = df.join(repeated, cond, "left").drop(*["_r_" + k for k in key])
    dup = F.coalesce(F.col("_dup"), F.lit(False))
    checks = F.array(
        F.struct(F.lit("not_null").alias("rule"), _first([(c, F.col(c).isNull()) for c in not_null]).alias("column")),
        F.struct(F.lit("width").alias("rule"),
                 _first([(c, F.length(F.col(c)) > F.lit(n)) for c, n in widths]).alias("column")),
        F.struct(F.lit("duplicate").alias("rule"), F.when(dup, F.lit(key[0])).alias("column")),
    )
    return (df.select(*key, F.explode(checks).alias("v"))
            .filter(F.col("v.column").isNotNull())
            .select(*key, "v.rule", "v.column"))


def contact_constraint_violations(contacts: DataFrame) -> DataFrame:
    return constraint_violations(contacts, CONTACT_NOT_NULL, CONTACT_WIDTHS, CONTACT_KEY)


def recent_errors(run_log: DataFrame, now: _dt.datetime, span_seconds: int = 60) -> DataFrame:
    """Log rows created within ``span_seconds`` before ``now``, newest first."""
    ts = F.col("created_date")
    start = wall_clock(now) - F.make_dt_interval(secs=F.lit(span_seconds))
    return (run_log.filter((ts > start) & (ts <= wall_clock(now)))
            .orderBy(ts.desc(), F.col("sel_err_id").desc()))


def _events(events: DataFrame, kind: str) -> DataFrame:
    """Events of one kind, keyed by the inspection they belong to."""
    return events.filter(F.col("inse_kind") == F.lit(kind)).withColumnRenamed("inse_parent_id", "i_id")


def pack_documents(inspections: DataFrame, packs: DataFrame, events: DataFrame) -> DataFrame:
    """The documents added to inspections that have a pack, by inspection type and newest inspection first."""
    documents = _events(events, "DOCUMENT").select(
        "i_id", F.col("inse_id").alias("doc_id"), F.col("inse_text").alias("doc_name"), F.col("inse_date").alias("added"))
    with_pack = packs.select(F.col("ipbd_i_id").alias("i_id"))
    return (inspections.select("i_id", "i_type").join(with_pack, "i_id", "left_semi").join(documents, "i_id")
            .orderBy(F.col("i_type").asc_nulls_last(), F.col("i_id").desc(), "doc_id"))


def step_history(events: DataFrame) -> DataFrame:
    """Workflow steps of each inspection with their descriptions, last entered first.

    Steps can be dated back, so the order is that of their entry. Steps removed since have no code and are left out.
    """
    return (_events(events, "STEP").filter(F.col("inse_code").isNotNull())
            .select("i_id", F.col("inse_id").alias("event_id"), F.col("inse_code").alias("step_id"),
                    F.col("inse_text").alias("description"), F.col("inse_date").alias("started"), F.col("inse_end_date").alias("ended"))
            .orderBy("i_id", F.col("event_id").desc()))


def latest_step(events: DataFrame, step_ids: Sequence[int] = (6000, 6001, 6002, 6003)) -> DataFrame:
    """Per inspection, the step entered last among ``step_ids``."""
    step = F.struct("inse_id", "inse_code", "inse_date")
    return (_events(events, "STEP").filter(F.col("inse_code").isin(*step_ids))
            .groupBy("i_id").agg(F.max(step).alias("s"))
            .select("i_id", F.col("s.inse_code").alias("step_id"), F.col("s.inse_date").alias("started"), F.col("s.inse_id").alias("event_id")))


def _letters_and_locks(events: DataFrame, now: _dt.datetime, letter_type: str) -> DataFrame:
    """Per inspection, its latest past ``letter_type`` letter and its latest lock."""
    letter = (F.col("inse_kind") == F.lit("LETTER")) & (F.col("inse_text") == F.lit(letter_type)) & (F.col("inse_date") < wall_clock(now))
    return (events.groupBy(F.col("inse_parent_id").alias("i_id"))
            .agg(F.max(F.when(letter, F.col("inse_date"))).alias("letter_date"),
                 F.max(F.when(F.col("inse_kind") == F.lit("LOCK"), F.col("inse_date"))).alias("lock_date"))
            .filter("letter_date IS NOT NULL AND lock_date IS NOT NULL"))


def letter_after_lock(events: DataFrame, now: _dt.datetime, letter_type: str = "RESULT") -> DataFrame:
    """Inspections whose latest past ``letter_type`` letter is newer than their latest lock."""
    return _letters_and_locks(events, now, letter_type).filter("letter_date > lock_date")


def last_letter_after_last_lock(events: DataFrame, now: _dt.datetime, letter_type: str = "RESULT") -> DataFrame:
    """The same over all inspections that have both: their greatest id if the last letter is newer than the last lock, else no row."""
    return (_letters_and_locks(events, now, letter_type)
            .agg(*[F.max(c).alias(c) for c in ("i_id", "letter_date", "lock_date")]).filter("letter_date > lock_date"))


# Reference queries over the raw tables (DuckDB).

def _contact_violations_sql() -> str:
    def first(conds: list[tuple[str, str]]) -> str:
        return "CASE " + " ".join(f"WHEN {c} THEN '{n}'" for n, c in conds) + " END"
    nn = first([(c, f"NULLIF(CAST({c} AS VARCHAR), '') IS NULL") for c in CONTACT_NOT_NULL])
    wd = first([(c, f"length(NULLIF({c}, '')) > {n}") for c, n in CONTACT_WIDTHS])
    return f"""
WITH c AS (SELECT *, COUNT(*) OVER (PARTITION BY rcr_i_id, NULLIF(rcr_c_loccode, '')) AS n FROM contacts),
     v AS (SELECT rcr_i_id, NULLIF(rcr_c_loccode, '') AS rcr_c_loccode, 'not_null' AS rule, {nn} AS "column" FROM c
           UNION ALL SELECT rcr_i_id, NULLIF(rcr_c_loccode, ''), 'width', {wd} FROM c
           UNION ALL SELECT rcr_i_id, NULLIF(rcr_c_loccode, ''), 'duplicate', CASE WHEN n > 1 THEN 'rcr_i_id' END FROM c)
SELECT * FROM v WHERE "column" IS NOT NULL
"""


CONSTRAINT_VIOLATIONS_SQL = _contact_violations_sql()


PACK_DOCUMENTS_SQL = """
SELECT i_id, NULLIF(i_type, '') AS i_type, inse_id AS doc_id, NULLIF(inse_text, '') AS doc_name, inse_date AS added
FROM inspections JOIN inspection_events ON inse_parent_id = i_id
WHERE inse_kind = 'DOCUMENT' AND i_id IN (SELECT ipbd_i_id FROM packs)
"""

STEP_HISTORY_SQL = """
SELECT inse_parent_id AS i_id, inse_id AS event_id, inse_code AS step_id, NULLIF(inse_text, '') AS description,
       inse_date AS started, inse_end_date AS ended
FROM inspection_events WHERE inse_kind = 'STEP' AND inse_code IS NOT NULL
"""

LATEST_STEP_SQL = """
SELECT inse_parent_id AS i_id, arg_max(inse_code, inse_id) AS step_id, arg_max(inse_date, inse_id) AS started, MAX(inse_id) AS event_id
FROM inspection_events WHERE inse_kind = 'STEP' AND inse_code IN (6000, 6001, 6002, 6003) GROUP BY 1
"""

LETTER_AFTER_LOCK_SQL = """
WITH l AS (SELECT inse_parent_id AS i_id, MAX(inse_date) AS letter_date FROM inspection_events
           WHERE inse_kind = 'LETTER' AND inse_text = 'RESULT' AND inse_date < TIMESTAMP '2019-03-20 07:00:00' GROUP BY 1),
     k AS (SELECT inse_parent_id AS i_id, MAX(inse_date) AS lock_date FROM inspection_events WHERE inse_kind = 'LOCK' GROUP BY 1)
SELECT i_id, letter_date, lock_date FROM l JOIN k USING (i_id) WHERE letter_date > lock_date
"""

RECENT_ERRORS_SQL = """
SELECT sel_err_id, created_date, sel_err_step_no, NULLIF(sel_err_msg, '') AS sel_err_msg FROM error_log
WHERE created_date > TIMESTAMP '2019-03-20 06:59:00' AND created_date <= TIMESTAMP '2019-03-20 07:00:00'
"""
