"""Holding-level operators: per-holding animal counts, compliance rates, spine and contacts.

The four counts (seen, records checked, seen with findings, gone with
findings) are computed in one pass: observed rows are reduced to one row per
(inspection, location, ear tag) with flags, the deletion and finding flags
are attached at that grain, and one more aggregation sums them. This avoids
the expansion that several distinct counts in one aggregate would cause, and
the first reduction is a partial (map-side) aggregation, so a hot inspection
never reaches a single task with its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdrecon.functions.arith import rounded_percent
from herdrecon.functions.codes import MAIN_FARM, MAIN_LOCATION, is_present, is_yes
from herdrecon.functions.text import strip_location_prefix
from herdrecon.operators.animals import deleted_findings, flag_matches, observed
from herdrecon.operators.findings import unwaived_findings
from herdrecon.operators.inspections import eligible, not_yet_sent


def counted_inspections(inspections: DataFrame, ledger: DataFrame) -> DataFrame:
    """Inspections whose holdings are counted: eligible and no holding file delivered yet."""
    return not_yet_sent(eligible(inspections).select("i_id"), ledger, "H")


def holding_counts(inspections: DataFrame, animals: DataFrame, findings: DataFrame,
                   ledger: DataFrame | None) -> DataFrame:
    """Per (inspection, observed location): the four animal counts and which groups exist.

    ``a1`` present and seen, ``a2`` gone with records checked (both leaving
    out animals with a ``DEL`` finding); ``a3`` present and seen, ``a4``
    gone, each with an unwaived finding on the same inspection and tag
    (location ignored, deleted animals included). ``counted`` says whether
    any not-deleted row exists, which is when ``a1`` and ``a2`` have a group;
    ``a3`` and ``a4`` have one only when positive. NULL tags form groups but
    are never counted. Without a ``ledger`` every inspection counts, delivered and eligible or not.
    """
    rows = observed(animals)
    present = is_present(F.col("iad_date_moved_off"), F.col("iad_date_of_death"))
    per_tag = (rows.groupBy("iad_i_id", "iad_location_code", "iad_eartag_no")
               .agg(F.max(present & is_yes(F.col("iad_animal_seen"))).alias("seen_present"),
                    F.max(~present & is_yes(F.col("iad_records_seen"))).alias("gone_checked"),
                    F.max(~present).alias("gone")))
    per_tag = flag_matches(per_tag, deleted_findings(findings), "deleted",
                           anywhere={"unwaived": unwaived_findings(findings)})
    tagged = F.col("iad_eartag_no").isNotNull()
    kept = ~F.col("deleted")
    counts = (per_tag.groupBy(F.col("iad_i_id").alias("i_id"), F.col("iad_location_code").alias("location_code"))
            .agg(F.max(kept).alias("counted"),
                 F.count_if(kept & tagged & F.col("seen_present")).alias("a1"),
                 F.count_if(kept & tagged & F.col("gone_checked")).alias("a2"),
                 F.count_if(F.col("unwaived") & F.col("seen_present")).alias("a3"),
                 F.count_if(F.col("unwaived") & F.col("gone")).alias("a4")))
    # Joined on the inspection alone, so only now, with one row per holding: a very large inspection
    # would put all its animals into one task.
    if ledger is None:
        return counts
    return counts.join(counted_inspections(inspections, ledger), "i_id", "left_semi")


def animals_seen_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("counted")).select("i_id", "location_code", F.col("a1").alias("count"))


def records_checked_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("counted")).select("i_id", "location_code", F.col("a2").alias("count"))


def seen_with_findings_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("a3") > 0).select("i_id", "location_code", F.col("a3").alias("count"))


def gone_with_findings_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("a4") > 0).select("i_id", "location_code", F.col("a4").alias("count"))


def claimed(queue: DataFrame) -> DataFrame:
    return queue.filter(F.col("bciq_status") == F.lit("P"))


def batch_spine(queue: DataFrame, inspections: DataFrame, packs: DataFrame, locations: DataFrame) -> DataFrame:
    """Claimed queue rows x inspection x pack x requested location (inner joins, repeats kept).

    The claimed rows are at most a few batches of at most 5000 inspections,
    so AQE can broadcast them into the joins with the larger tables.
    """
    q = claimed(queue).select(F.col("bciq_i_id").alias("i_id"), "bciq_file_ref")
    insp = inspections.select(F.col("i_id").alias("_ins_id"), "i_10pc_double_tag_check",
                              "i_insp_comm", "i_type", "i_status", "i_insp_capture_complete_ind")
    p = packs.select(F.col("ipbd_i_id").alias("_p_i_id"), "ipbd_id", "ipbd_area_office")
    loc = locations.select(F.col("rl_i_id").alias("_l_i_id"), F.col("rl_location_code").alias("location_code"),
                           F.col("rl_location_type").alias("location_type"))
    return (q.join(insp, q["i_id"] == insp["_ins_id"])
            .join(p, F.col("i_id") == p["_p_i_id"])
            .join(loc, F.col("i_id") == loc["_l_i_id"])
            .drop("_ins_id", "_p_i_id", "_l_i_id")
            .withColumn("main", F.when(F.col("location_type").isin(MAIN_LOCATION, MAIN_FARM), F.lit("Y"))))


CONTACT_FIELDS = {
    "contact": "rcr_c_contact", "addr1": "rcr_c_addr1", "addr2": "rcr_c_addr2", "addr3": "rcr_c_addr3",
    "addr4": "rcr_c_addr4", "pcode": "rcr_c_pcode", "tel": "rcr_c_tel", "mapref": "rcr_c_mapref",
}


def contact_details(contacts: DataFrame) -> DataFrame:
    """Contacts keyed by inspection and plain location code (prefix and slashes removed)."""
    return contacts.select(F.col("rcr_i_id").alias("_c_i_id"),
                           strip_location_prefix(F.col("rcr_c_loccode")).alias("_c_loc"),
                           *[F.col(src).alias(dst) for dst, src in CONTACT_FIELDS.items()])


def holding_contacts(locations: DataFrame, contacts: DataFrame, i_col: str = "rl_i_id",
                     loc_col: str = "rl_location_code") -> DataFrame:
    """Each location row with its matching contacts; without a match, one row of NULLs."""
    c = contact_details(contacts)
    return (locations.join(c, (locations[i_col] == c["_c_i_id"]) & (locations[loc_col] == c["_c_loc"]), "left")
            .drop("_c_i_id", "_c_loc"))


def compliance_rates(spine: DataFrame, counts: DataFrame) -> DataFrame:
    """Counts and the two discrepancy percentages for each spine row.

    A missing group counts as 0. ``rate_seen`` needs the seen and the
    with-findings groups; ``rate_all`` needs all four groups, because the
    counts are added before they are defaulted.
    """
    c = counts.select(F.col("i_id").alias("_h_i_id"), F.col("location_code").alias("_h_loc"),
                      "counted", "a1", "a2", "a3", "a4")
    j = spine.join(c, (spine["i_id"] == c["_h_i_id"]) & (spine["location_code"] == c["_h_loc"]), "left")
    has12 = F.coalesce(F.col("counted"), F.lit(False))
    has3, has4 = F.coalesce(F.col("a3"), F.lit(0)) > 0, F.coalesce(F.col("a4"), F.lit(0)) > 0
    a = {k: F.when(has12 if k in ("a1", "a2") else F.lit(True), F.coalesce(F.col(k), F.lit(0)))
         .otherwise(F.lit(0)).cast("long") for k in ("a1", "a2", "a3", "a4")}
    rate_seen = F.when(has12 & has3, rounded_percent(a["a3"], a["a1"]))
    rate_all = F.when(has12 & has3 & has4, rounded_percent(a["a3"] + a["a4"], a["a1"] + a["a2"]))
    return j.select(*[spine[c] for c in spine.columns], *[v.alias(k) for k, v in a.items()],
                    F.coalesce(rate_seen, F.lit(0)).cast("int").alias("rate_seen"),
                    F.coalesce(rate_all, F.lit(0)).cast("int").alias("rate_all"))


# Reference queries over the raw tables (DuckDB).

_COUNT_BASE_SQL = """
WITH ids AS (SELECT i_id FROM inspections i WHERE i_type = 'LI' AND i_status = 'C1'
               AND i_insp_capture_complete_ind = 'Y'
               AND NOT EXISTS (SELECT 1 FROM delivery_ledger l WHERE l.bcr_i_id = i.i_id AND l.bcr_file_type = 'H')),
     fr AS (SELECT a.*, (iad_date_moved_off IS NULL AND iad_date_of_death IS NULL) AS present
            FROM animals a WHERE iad_direction = 'FROM' AND iad_i_id IN (SELECT i_id FROM ids)),
     nd AS (SELECT * FROM fr WHERE NOT EXISTS (
              SELECT 1 FROM findings f WHERE f.cir_i_id = fr.iad_i_id AND f.cir_bov_eartag = fr.iad_eartag_no
                AND (NULLIF(f.cir_location_code, '') IS NULL OR f.cir_location_code = fr.iad_location_code)
                AND f.cir_domain = 'CII IRREGULARITY CODES' AND f.cir_code = 'DEL')),
     uw AS (SELECT DISTINCT cir_i_id, cir_bov_eartag FROM ({unwaived}))
"""


def _count_sql(select: str) -> str:
    from herdrecon.operators.findings import UNWAIVED_FINDINGS_SQL
    return _COUNT_BASE_SQL.format(unwaived=UNWAIVED_FINDINGS_SQL) + select


ANIMALS_SEEN_COUNTS_SQL = _count_sql("""
SELECT iad_i_id AS i_id, iad_location_code AS location_code,
       COUNT(DISTINCT CASE WHEN present AND iad_animal_seen = 'Y' THEN iad_eartag_no END) AS count
FROM nd GROUP BY 1, 2
""")

RECORDS_CHECKED_COUNTS_SQL = _count_sql("""
SELECT iad_i_id AS i_id, iad_location_code AS location_code,
       COUNT(DISTINCT CASE WHEN NOT present AND iad_records_seen = 'Y' THEN iad_eartag_no END) AS count
FROM nd GROUP BY 1, 2
""")

SEEN_WITH_FINDINGS_COUNTS_SQL = _count_sql("""
SELECT iad_i_id AS i_id, iad_location_code AS location_code, COUNT(DISTINCT iad_eartag_no) AS count
FROM fr JOIN uw ON uw.cir_i_id = fr.iad_i_id AND uw.cir_bov_eartag = fr.iad_eartag_no
WHERE present AND iad_animal_seen = 'Y' GROUP BY 1, 2
""")

GONE_WITH_FINDINGS_COUNTS_SQL = _count_sql("""
SELECT iad_i_id AS i_id, iad_location_code AS location_code, COUNT(DISTINCT iad_eartag_no) AS count
FROM fr JOIN uw ON uw.cir_i_id = fr.iad_i_id AND uw.cir_bov_eartag = fr.iad_eartag_no
WHERE NOT present GROUP BY 1, 2
""")

BATCH_SPINE_SQL = """
SELECT q.bciq_i_id AS i_id, q.bciq_file_ref, p.ipbd_id, l.rl_location_code AS location_code,
       l.rl_location_type AS location_type,
       CASE WHEN l.rl_location_type IN ('Main Location Code', 'Main Farm Code') THEN 'Y' END AS main
FROM inspection_queue q JOIN inspections i ON i.i_id = q.bciq_i_id
JOIN packs p ON p.ipbd_i_id = q.bciq_i_id JOIN locations l ON l.rl_i_id = q.bciq_i_id
WHERE q.bciq_status = 'P'
"""

HOLDING_CONTACTS_SQL = """
SELECT l.rl_i_id, l.rl_location_code, NULLIF(c.rcr_c_contact, '') AS contact, NULLIF(c.rcr_c_addr1, '') AS addr1,
       NULLIF(c.rcr_c_addr2, '') AS addr2, NULLIF(c.rcr_c_addr3, '') AS addr3, NULLIF(c.rcr_c_addr4, '') AS addr4,
       NULLIF(c.rcr_c_pcode, '') AS pcode, NULLIF(c.rcr_c_tel, '') AS tel, NULLIF(c.rcr_c_mapref, '') AS mapref
FROM locations l LEFT JOIN contacts c
  ON c.rcr_i_id = l.rl_i_id AND replace(substr(c.rcr_c_loccode, 4), '/', '') = l.rl_location_code
"""


def holding_compliance_rates_sql() -> str:
    groups = {
        "g1": ANIMALS_SEEN_COUNTS_SQL, "g2": RECORDS_CHECKED_COUNTS_SQL,
        "g3": SEEN_WITH_FINDINGS_COUNTS_SQL, "g4": GONE_WITH_FINDINGS_COUNTS_SQL,
    }
    joins = "\n".join(
        f"LEFT JOIN ({sql}) {g} ON {g}.i_id = s.i_id AND {g}.location_code = s.location_code"
        for g, sql in groups.items())
    return f"""
SELECT s.i_id, s.ipbd_id, s.location_code,
       COALESCE(g1.count, 0) AS a1, COALESCE(g2.count, 0) AS a2, COALESCE(g3.count, 0) AS a3, COALESCE(g4.count, 0) AS a4,
       CAST(CASE WHEN g1.count > 0 AND g3.count IS NOT NULL THEN (200 * g3.count + g1.count) // (2 * g1.count)
                 ELSE 0 END AS INTEGER) AS rate_seen,
       CAST(CASE WHEN g1.count IS NOT NULL AND g2.count IS NOT NULL AND g3.count IS NOT NULL AND g4.count IS NOT NULL
                  AND g1.count + g2.count > 0
                 THEN (200 * (g3.count + g4.count) + g1.count + g2.count) // (2 * (g1.count + g2.count))
                 ELSE 0 END AS INTEGER) AS rate_all
FROM ({BATCH_SPINE_SQL}) s
{joins}
"""
