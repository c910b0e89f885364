"""Finding codes: translation, reportability, overrides and waivers.

Findings are small next to the animal rows, and every join here is keyed on
(inspection, ear tag[, field]), which spreads even the hot collection-centre
inspection over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdrecon.context import IRREGULARITY_DOMAIN
from herdrecon.functions.codes import (
    CODE_RENAMES, DELETED_CODE, LOCAL_CODES, OBVIOUS_ERROR_CODE, OVERRIDE_CODE,
    UNREPORTABLE_CODES, fold_code, loc_match, not_in, rename_code,
)

FINDING_COLUMNS = [
    "cir_i_id", "cir_bov_eartag", "cir_code", "cir_domain", "cir_hh_field", "cir_location_code", "cir_iad_id",
]


def translated_findings(findings: DataFrame) -> DataFrame:
    """Drop locally used codes and rename the rest to reporting codes.

    A NULL code is kept. The renames are one simultaneous lookup, so IDAM
    becomes ID and is not renamed again to MV.
    """
    c = F.col("cir_code")
    return (findings
            .filter(c.isNull() | ~c.isin(*LOCAL_CODES))
            .withColumn("cir_code", rename_code(c)))


def reportable_findings(translated: DataFrame) -> DataFrame:
    """Findings that can appear on an animal line, numbered variants folded."""
    c, tag = F.col("cir_code"), F.col("cir_bov_eartag")
    return (translated
            .filter(not_in(c, UNREPORTABLE_CODES) & tag.isNotNull() & (tag != F.lit("X")))
            .withColumn("cir_code", fold_code(c)))


RESOLVED_COLUMNS = [
    "cir_i_id", "cir_bov_eartag", "cir_hh_field", "cir_location_code", "cir_domain", "code", "effective_code",
]


def resolve_overrides(reportable: DataFrame) -> DataFrame:
    """Effective code of each reportable finding after overrides.

    A finding is overridden when an ``OR`` row exists for the same
    inspection, ear tag and field (NULL fields match nothing) whose location
    is NULL or equal to the finding's. Its effective code is then ``'OR'`` +
    code. An ``OR`` row normally overrides itself and, as ``OROR``, drops
    out; it survives as a bare ``OR`` only when nothing pairs it.

    Whether a finding is overridden is found with two equality left joins
    against de-duplicated override keys, one for overrides valid at any
    location (NULL location) and one for overrides at a given location, so
    a finding matched by several overrides is neither repeated nor lost.
    """
    f = (reportable
         .select("cir_i_id", "cir_bov_eartag", "cir_hh_field", "cir_location_code", "cir_domain",
                 F.col("cir_code").alias("code"))
         .distinct())
    o = f.filter(F.col("code") == F.lit(OVERRIDE_CODE))
    anywhere = (o.filter(F.col("cir_location_code").isNull())
                .select(F.col("cir_i_id").alias("_a_i"), F.col("cir_bov_eartag").alias("_a_tag"),
                        F.col("cir_hh_field").alias("_a_field"))
                .distinct().withColumn("_a_hit", F.lit(True)))
    at_loc = (o.filter(F.col("cir_location_code").isNotNull())
              .select(F.col("cir_i_id").alias("_l_i"), F.col("cir_bov_eartag").alias("_l_tag"),
                      F.col("cir_hh_field").alias("_l_field"), F.col("cir_location_code").alias("_l_loc"))
              .distinct().withColumn("_l_hit", F.lit(True)))
    j = (f.join(anywhere, (f["cir_i_id"] == anywhere["_a_i"]) & (f["cir_bov_eartag"] == anywhere["_a_tag"])
                & (f["cir_hh_field"] == anywhere["_a_field"]), "left")
         .join(at_loc, (F.col("cir_i_id") == at_loc["_l_i"]) & (F.col("cir_bov_eartag") == at_loc["_l_tag"])
               & (F.col("cir_hh_field") == at_loc["_l_field"]) & (F.col("cir_location_code") == at_loc["_l_loc"]),
               "left"))
    paired = F.coalesce(F.col("_a_hit"), F.lit(False)) | F.coalesce(F.col("_l_hit"), F.lit(False))
    effective = F.when(paired, F.concat(F.lit(OVERRIDE_CODE), F.col("code"))).otherwise(F.col("code"))
    return (j.withColumn("effective_code", effective)
            .filter(F.col("effective_code") != F.lit(OVERRIDE_CODE + OVERRIDE_CODE))
            .select(*RESOLVED_COLUMNS))


def resolve_overrides_by_animal_id(findings: DataFrame) -> DataFrame:
    """Audit variant: pair each non-``OR`` finding with the ``OR`` rows of the same animal row id."""
    f = findings.filter(F.col("cir_code") != F.lit(OVERRIDE_CODE)).alias("f")
    o = findings.filter(F.col("cir_code") == F.lit(OVERRIDE_CODE)).alias("o")
    return (f.join(o, (F.col("f.cir_i_id") == F.col("o.cir_i_id")) & (F.col("f.cir_iad_id") == F.col("o.cir_iad_id")))
            .select(F.col("f.cir_i_id").alias("cir_i_id"), F.col("f.cir_iad_id").alias("cir_iad_id"),
                    F.col("f.cir_bov_eartag").alias("cir_bov_eartag"), F.col("f.cir_code").alias("cir_code"),
                    F.col("f.cir_location_code").alias("finding_location"),
                    F.col("o.cir_location_code").alias("override_location")))


def unwaived_findings(findings: DataFrame, domain: str = IRREGULARITY_DOMAIN) -> DataFrame:
    """Raw domain findings that no ``OR`` or ``OE`` row waives (holding counts).

    Unlike the animal lines, an obvious-error row waives a finding here too.
    """
    c = F.col("cir_code")
    in_domain = findings.filter(F.col("cir_domain") == F.lit(domain))
    base = (in_domain.filter(not_in(c, (DELETED_CODE, OVERRIDE_CODE, OBVIOUS_ERROR_CODE)))
            .select("cir_i_id", "cir_bov_eartag", "cir_code", "cir_hh_field", "cir_location_code")
            .distinct())
    waivers = (in_domain.filter(c.isin(OVERRIDE_CODE, OBVIOUS_ERROR_CODE))
               .select(F.col("cir_i_id").alias("w_i_id"), F.col("cir_bov_eartag").alias("w_tag"),
                       F.col("cir_hh_field").alias("w_field"), F.col("cir_location_code").alias("w_loc"))
               .distinct())
    cond = ((base["cir_i_id"] == waivers["w_i_id"]) & (base["cir_bov_eartag"] == waivers["w_tag"])
            & (base["cir_hh_field"] == waivers["w_field"]) & loc_match(base["cir_location_code"], waivers["w_loc"]))
    return base.join(waivers, cond, "left_anti")


def remap_audit(findings: DataFrame) -> DataFrame:
    """Rows staged, dropped as local codes and renamed by each rule, in one pass.

    Each finding contributes a ``staged`` entry and, when its code is local
    or renamed, one more entry; a single aggregation counts them all.
    """
    c = F.col("cir_code")
    action = (F.when(c.isin(*LOCAL_CODES), F.lit("dropped"))
              .when(c.isin(*CODE_RENAMES), F.lit("renamed")))
    new_code = F.when(c.isin(*CODE_RENAMES), rename_code(c))
    none = F.lit(None).cast("string")
    entries = F.array(
        F.struct(F.lit("staged").alias("action"), none.alias("old_code"), none.alias("new_code")),
        F.struct(action.alias("action"), c.alias("old_code"), new_code.alias("new_code")),
    )
    return (findings.select(F.explode(entries).alias("e"))
            .select("e.*")
            .filter(F.col("action").isNotNull())
            .groupBy("action", "old_code", "new_code")
            .agg(F.count(F.lit(1)).alias("rows")))


def value_profile(findings: DataFrame) -> DataFrame:
    """Distinct (code, domain, field) combinations with row and inspection counts."""
    return (findings.groupBy("cir_code", "cir_domain", "cir_hh_field")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("cir_i_id").alias("inspections")))


def lookup_rows(df: DataFrame, key: str, ids: DataFrame, id_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the id relation ``ids`` (repeats kept)."""
    id_col = id_col or ids.columns[0]
    keys = ids.select(F.col(id_col).alias("_lookup_id")).distinct()
    return df.join(keys, df[key] == keys["_lookup_id"], "left_semi")


# Reference queries over the raw tables (DuckDB), stating what the operators return.

TRANSLATED_FINDINGS_SQL = """
SELECT cir_i_id, cir_bov_eartag,
       CASE cir_code WHEN 'FB' THEN 'FM' WHEN 'FD' THEN 'DD' WHEN 'IB' THEN 'DB' WHEN 'ID' THEN 'MV'
                     WHEN 'IDAM' THEN 'ID' WHEN 'IM' THEN 'MV' WHEN 'ISB' THEN 'OP' ELSE cir_code END AS cir_code,
       cir_domain, cir_hh_field, cir_location_code, cir_iad_id
FROM (SELECT cir_i_id, NULLIF(cir_bov_eartag, '') AS cir_bov_eartag, NULLIF(cir_code, '') AS cir_code,
             NULLIF(cir_domain, '') AS cir_domain, NULLIF(cir_hh_field, '') AS cir_hh_field,
             NULLIF(cir_location_code, '') AS cir_location_code, cir_iad_id FROM findings)
WHERE cir_code IS NULL OR cir_code NOT IN ('SM-FM','SM-IM','LB','LD','LM','SM-LM','LR','SM-LR','SM-NF',
                                           'RES','ORNR','ORD','NORD','APP','NAPP')
"""

REPORTABLE_FINDINGS_SQL = f"""
SELECT cir_i_id, cir_bov_eartag,
       CASE cir_code WHEN 'FM1' THEN 'FM' WHEN 'FM2' THEN 'FM' WHEN 'DD1' THEN 'DD' ELSE cir_code END AS cir_code,
       cir_domain, cir_hh_field, cir_location_code
FROM ({TRANSLATED_FINDINGS_SQL})
WHERE cir_code NOT IN ('DEL','OE','BP','SP') AND cir_bov_eartag IS NOT NULL AND cir_bov_eartag <> 'X'
"""

RESOLVE_OVERRIDES_SQL = f"""
WITH f AS (SELECT DISTINCT cir_i_id, cir_bov_eartag, cir_hh_field, cir_location_code, cir_domain, cir_code AS code
           FROM ({REPORTABLE_FINDINGS_SQL})),
     o AS (SELECT * FROM f WHERE code = 'OR')
SELECT DISTINCT f.cir_i_id, f.cir_bov_eartag, f.cir_hh_field, f.cir_location_code, f.cir_domain, f.code,
       CASE WHEN o.cir_i_id IS NOT NULL THEN 'OR' || f.code ELSE f.code END AS effective_code
FROM f LEFT JOIN o ON f.cir_i_id = o.cir_i_id AND f.cir_bov_eartag = o.cir_bov_eartag
     AND f.cir_hh_field = o.cir_hh_field
     AND (o.cir_location_code IS NULL OR f.cir_location_code = o.cir_location_code)
WHERE (CASE WHEN o.cir_i_id IS NOT NULL THEN 'OR' || f.code ELSE f.code END) <> 'OROR'
"""

RESOLVE_OVERRIDES_BY_ANIMAL_ID_SQL = """
SELECT f.cir_i_id, f.cir_iad_id, NULLIF(f.cir_bov_eartag, '') AS cir_bov_eartag, NULLIF(f.cir_code, '') AS cir_code,
       NULLIF(f.cir_location_code, '') AS finding_location, NULLIF(o.cir_location_code, '') AS override_location
FROM findings f JOIN findings o ON f.cir_i_id = o.cir_i_id AND f.cir_iad_id = o.cir_iad_id
WHERE f.cir_code <> 'OR' AND o.cir_code = 'OR'
"""

UNWAIVED_FINDINGS_SQL = """
WITH d AS (SELECT cir_i_id, NULLIF(cir_bov_eartag, '') AS cir_bov_eartag, NULLIF(cir_code, '') AS cir_code,
                  NULLIF(cir_hh_field, '') AS cir_hh_field, NULLIF(cir_location_code, '') AS cir_location_code
           FROM findings WHERE cir_domain = 'CII IRREGULARITY CODES')
SELECT DISTINCT b.cir_i_id, b.cir_bov_eartag, b.cir_code, b.cir_hh_field, b.cir_location_code
FROM d b
WHERE b.cir_code NOT IN ('DEL', 'OR', 'OE')
  AND NOT EXISTS (SELECT 1 FROM d w WHERE w.cir_code IN ('OR', 'OE') AND w.cir_i_id = b.cir_i_id
                  AND w.cir_bov_eartag = b.cir_bov_eartag AND w.cir_hh_field = b.cir_hh_field
                  AND (w.cir_location_code IS NULL OR w.cir_location_code = b.cir_location_code))
"""

REMAP_AUDIT_SQL = """
WITH f AS (SELECT NULLIF(cir_code, '') AS c FROM findings)
SELECT 'staged' AS action, CAST(NULL AS VARCHAR) AS old_code, CAST(NULL AS VARCHAR) AS new_code, COUNT(*) AS rows FROM f
UNION ALL
SELECT 'dropped', c, CAST(NULL AS VARCHAR), COUNT(*) FROM f
WHERE c IN ('SM-FM','SM-IM','LB','LD','LM','SM-LM','LR','SM-LR','SM-NF','RES','ORNR','ORD','NORD','APP','NAPP')
GROUP BY c
UNION ALL
SELECT 'renamed', c, CASE c WHEN 'FB' THEN 'FM' WHEN 'FD' THEN 'DD' WHEN 'IB' THEN 'DB' WHEN 'ID' THEN 'MV'
                            WHEN 'IDAM' THEN 'ID' WHEN 'IM' THEN 'MV' WHEN 'ISB' THEN 'OP' END, COUNT(*)
FROM f WHERE c IN ('FB','FD','IB','ID','IDAM','IM','ISB') GROUP BY c
"""

VALUE_PROFILE_SQL = """
SELECT NULLIF(cir_code, '') AS cir_code, NULLIF(cir_domain, '') AS cir_domain, NULLIF(cir_hh_field, '') AS cir_hh_field,
       COUNT(*) AS rows, COUNT(DISTINCT cir_i_id) AS inspections
FROM findings GROUP BY 1, 2, 3
"""
