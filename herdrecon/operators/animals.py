"""Animal operators: pairing registered and observed records, lists and matches.

``TO`` rows are the registered record and ``FROM`` rows what the inspector
observed. Pairs are formed on (inspection, sequence number), never on the ear
tag, because the observed tag may differ from the registered one. All joins
carry the ear tag or the sequence number beside the inspection id, so the
collection-centre inspection that holds a large share of all rows is spread
over many partitions instead of landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdrecon.context import IRREGULARITY_DOMAIN
from herdrecon.functions.codes import (
    DELETED_CODE, FLAG_CODES_AFTER_TAG, FLAG_CODES_BEFORE_TAG, MAIN_LOCATION, NON_BLOCKING_CODES,
    RETENTION_CODES, TAG_FLAG_CODES, is_present, is_yes, loc_match, normalize_sex, not_in, yes_no,
)
from herdrecon.functions.text import null_if_empty, rtrim_spaces

# Animal columns carried on both sides of a pair.
PAIR_COLUMNS = [
    "iad_id", "created_date", "iad_eartag_no", "iad_location_code", "iad_dob", "iad_date_moved_on",
    "iad_date_moved_off", "iad_date_of_death", "iad_first_calving_date", "iad_sex", "iad_breed",
    "iad_passport_version", "iad_dam_ear_tag", "iad_comm", "iad_animal_seen", "iad_records_seen", "iad_dts",
    "iad_old_passport_seen", "iad_cts_passport_seen", "iad_ccd_seen", "iad_cor_seen",
]

DOCUMENT_FLAGS = ("iad_old_passport_seen", "iad_cts_passport_seen", "iad_ccd_seen", "iad_cor_seen")


def observed(animals: DataFrame) -> DataFrame:
    return animals.filter(F.col("iad_direction") == F.lit("FROM"))


def registered(animals: DataFrame) -> DataFrame:
    return animals.filter(F.col("iad_direction") == F.lit("TO"))


def _side(df: DataFrame, prefix: str) -> DataFrame:
    return df.select("iad_i_id", "iad_seq_no", *[F.col(c).alias(prefix + c) for c in PAIR_COLUMNS])


def pair_snapshots(animals: DataFrame) -> DataFrame:
    """Every (FROM, TO) pair of the same inspection and sequence number.

    Columns are ``iad_i_id``, ``iad_seq_no`` and each of ``PAIR_COLUMNS``
    twice, prefixed ``f_`` (observed) and ``t_`` (registered).
    """
    return _side(observed(animals), "f_").join(_side(registered(animals), "t_"), ["iad_i_id", "iad_seq_no"])


def lifecycle_list(off: Column, death: Column, moved_on: Column, dob: Column) -> Column:
    """AL1 present; AL2 gone and moved on never or on the birth day; AL3 gone and moved on later.

    A gone animal with a moved-on date but no birth date is in no list.
    """
    on_day, dob_day = F.to_date(moved_on), F.to_date(dob)
    return (F.when(is_present(off, death), F.lit("AL1"))
            .when(moved_on.isNull() | (on_day == dob_day), F.lit("AL2"))
            .when(moved_on.isNotNull() & dob.isNotNull() & (on_day != dob_day), F.lit("AL3")))


def with_lifecycle(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("list", lifecycle_list(F.col("f_iad_date_moved_off"), F.col("f_iad_date_of_death"),
                                                   F.col("f_iad_date_moved_on"), F.col("f_iad_dob")))


def _changed(frm: Column, to: Column, shown: Column | None = None) -> Column:
    """The observed value where it is not null-safe equal to the registered one."""
    return F.when(~frm.eqNullSafe(to), frm if shown is None else shown)


def field_changes(pairs: DataFrame) -> DataFrame:
    """Observed values of the compared fields where they differ from the registered ones.

    A change to NULL reads as no change. Birth dates compare the registered
    date cut to the day; passports compare characters 2-3; dam tags ignore
    trailing spaces; sexes compare after folding.
    """
    def f(c: str) -> Column:
        return F.col("f_" + c)

    def t(c: str) -> Column:
        return F.col("t_" + c)

    def passport(c: Column) -> Column:
        return null_if_empty(F.substring(c, 2, 2))

    return pairs.select(
        "*",
        _changed(f("iad_eartag_no"), t("iad_eartag_no")).alias("diff_tag"),
        _changed(f("iad_dob"), F.date_trunc("day", t("iad_dob"))).alias("diff_dob"),
        _changed(f("iad_breed"), t("iad_breed")).alias("diff_breed"),
        _changed(normalize_sex(f("iad_sex")), normalize_sex(t("iad_sex"))).alias("diff_sex"),
        _changed(passport(f("iad_passport_version")), passport(t("iad_passport_version")),
                 f("iad_passport_version")).alias("diff_passport"),
        _changed(f("iad_date_moved_on"), t("iad_date_moved_on")).alias("diff_moved_on"),
        _changed(f("iad_date_moved_off"), t("iad_date_moved_off")).alias("diff_moved_off"),
        _changed(f("iad_date_of_death"), t("iad_date_of_death")).alias("diff_death"),
        _changed(rtrim_spaces(f("iad_dam_ear_tag")), rtrim_spaces(t("iad_dam_ear_tag"))).alias("diff_dam_tag"),
        _changed(f("iad_location_code"), t("iad_location_code")).alias("diff_location"),
    )


def status_flags(pairs_with_list: DataFrame) -> DataFrame:
    """Seen, double-tagged, at-location, record-type and records-seen flags of a listed pair."""
    lst = F.col("list")
    return pairs_with_list.select(
        "*",
        yes_no(F.col("f_iad_animal_seen")).alias("seen"),
        yes_no(F.col("f_iad_dts")).alias("dts"),
        F.when((lst == F.lit("AL1")) & F.col("f_iad_location_code").eqNullSafe(F.col("t_iad_location_code")),
               F.lit("Yes")).otherwise(F.lit("No")).alias("at_location"),
        F.when(lst == F.lit("AL1"), F.lit("S1")).otherwise(F.lit("S2")).alias("record_type"),
        F.when((lst == F.lit("AL2")) & is_yes(F.col("f_iad_records_seen")), F.lit("Yes")).alias("records"),
    )


#: Parts that an inspection's animals are dealt into when they are compared with its first observation.
LATE_PARTS = 16


def first_observations(animals: DataFrame) -> DataFrame:
    """Earliest observed creation time per inspection (a grouped aggregate, not a window)."""
    return observed(animals).groupBy("iad_i_id").agg(F.min("created_date").alias("first_created"))


def late_observations(animals: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Observed rows created strictly later than the inspection's first observation plus ``gap``.

    Whether the row has a registered partner does not matter.
    """
    # The first observations are repeated once per part, which spreads a very large inspection.
    part = F.pmod(F.coalesce("iad_seq_no", F.lit(0)), F.lit(LATE_PARTS)).cast("int")
    firsts = first_observations(animals).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(LATE_PARTS - 1))))
    return (observed(animals).withColumn("_part", part).join(firsts, ["iad_i_id", "_part"])
            .filter(F.col("created_date") > F.col("first_created") + F.make_dt_interval(secs=F.lit(gap_seconds)))
            .drop("first_created", "_part"))


def main_locations(locations: DataFrame) -> DataFrame:
    """Rows of type exactly ``Main Location Code`` (``Main Farm Code`` does not count)."""
    return (locations.filter(F.col("rl_location_type") == F.lit(MAIN_LOCATION))
            .select(F.col("rl_i_id").alias("_main_i_id"), F.col("rl_location_code").alias("main_location")))


def late_additions(animals: DataFrame, locations: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Late observations placed at the inspection's main location when they have none.

    A late row without a main location row is dropped; one row results per
    late row and main location row.
    """
    main = main_locations(locations)
    late = late_observations(animals, gap_seconds)
    return (late.join(main, late["iad_i_id"] == main["_main_i_id"])
            .drop("_main_i_id")
            .withColumn("location", F.coalesce(F.col("iad_location_code"), F.col("main_location"))))


def _finding_keys(findings: DataFrame) -> DataFrame:
    return findings.select(F.col("cir_i_id").alias("_k_i_id"), F.col("cir_bov_eartag").alias("_k_tag"),
                           F.col("cir_location_code").alias("_k_loc")).distinct()


def _match(df: DataFrame, keys: DataFrame, i_col: str, tag_col: str, loc_col: str) -> Column:
    return ((df[i_col] == keys["_k_i_id"]) & (df[tag_col] == keys["_k_tag"])
            & loc_match(df[loc_col], keys["_k_loc"]))


def flag_matches(df: DataFrame, findings: DataFrame, name: str, i_col: str = "iad_i_id",
                 tag_col: str = "iad_eartag_no", loc_col: str = "iad_location_code",
                 anywhere: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add boolean ``name``: some finding has the row's inspection and tag and a matching location.

    A finding with a NULL location applies at any location. ``anywhere`` names
    further flags, each for findings whose location doesn't matter. The
    findings are reduced to one row per inspection and tag with the few
    locations they name. So one left join sets all flags, neither repeats a
    row matched by several findings nor loses one, and shuffles the rows once
    where the findings are too many to be broadcast.
    """
    sets = {name: findings} | {flag: rows.withColumn("cir_location_code", F.lit(None).cast("string"))
                               for flag, rows in (anywhere or {}).items()}
    marks = reduce(DataFrame.unionByName, [
        rows.select(F.col("cir_i_id").alias("_m_i"), F.col("cir_bov_eartag").alias("_m_tag"),
                    F.col("cir_location_code").alias("_m_loc"), F.lit(flag).alias("_m_flag"))
        for flag, rows in sets.items()])
    by_tag = marks.groupBy("_m_i", "_m_tag").agg(
        F.collect_set("_m_loc").alias("_m_locs"),
        *[F.max((F.col("_m_flag") == flag) & F.col("_m_loc").isNull()).alias(f"_m_{flag}") for flag in sets])
    j = df.join(by_tag, (df[i_col] == by_tag["_m_i"]) & (df[tag_col] == by_tag["_m_tag"]), "left")
    hits = {flag: F.coalesce(F.col(f"_m_{flag}"), F.lit(False)) for flag in sets}
    hits[name] = hits[name] | F.coalesce(F.array_contains("_m_locs", F.col(loc_col)), F.lit(False))
    return j.withColumns(hits).drop("_m_i", "_m_tag", "_m_locs", *[f"_m_{flag}" for flag in sets])


def without_matches(df: DataFrame, findings: DataFrame, i_col: str = "iad_i_id",
                    tag_col: str = "iad_eartag_no", loc_col: str = "iad_location_code") -> DataFrame:
    keys = _finding_keys(findings)
    return df.join(keys, _match(df, keys, i_col, tag_col, loc_col), "left_anti")


def deleted_findings(findings: DataFrame, domain: str = IRREGULARITY_DOMAIN) -> DataFrame:
    """Raw domain findings marking an animal as not part of the herd."""
    return findings.filter((F.col("cir_domain") == F.lit(domain)) & (F.col("cir_code") == F.lit(DELETED_CODE)))


def blocking_findings(translated: DataFrame, domain: str = IRREGULARITY_DOMAIN) -> DataFrame:
    """Translated domain findings that keep an animal off the clean lists (a NULL code blocks nothing)."""
    return translated.filter((F.col("cir_domain") == F.lit(domain)) & not_in(F.col("cir_code"), NON_BLOCKING_CODES))


def retention_findings(translated: DataFrame) -> DataFrame:
    """Translated findings, in any domain, showing documents were retained."""
    return translated.filter(F.col("cir_code").isin(*RETENTION_CODES))


def not_deleted_animals(observed_rows: DataFrame, findings: DataFrame) -> DataFrame:
    return without_matches(observed_rows, deleted_findings(findings))


def clean_animals(observed_rows: DataFrame, translated: DataFrame) -> DataFrame:
    return without_matches(observed_rows, blocking_findings(translated))


def retention_marks(observed_rows: DataFrame, translated: DataFrame) -> DataFrame:
    return flag_matches(observed_rows, retention_findings(translated), "retained")


def attach_effective_codes(df: DataFrame, resolved: DataFrame, i_col: str = "iad_i_id",
                           tag_col: str = "iad_eartag_no", loc_col: str = "iad_location_code") -> DataFrame:
    """Join rows to the effective codes of their findings, in any domain.

    Adds ``code`` (the reported code) and ``effective_code`` (with the
    override prefix). Callers de-duplicate on their own key, because two
    findings at different matching locations may carry the same code.
    """
    r = (resolved.select(F.col("cir_i_id").alias("_r_i_id"), F.col("cir_bov_eartag").alias("_r_tag"),
                         F.col("cir_location_code").alias("_r_loc"), "code", "effective_code")
         .distinct())
    cond = (df[i_col] == r["_r_i_id"]) & (df[tag_col] == r["_r_tag"]) & loc_match(df[loc_col], r["_r_loc"])
    return df.join(r, cond).drop("_r_i_id", "_r_tag", "_r_loc")


def coded_animals(observed_rows: DataFrame, resolved: DataFrame) -> DataFrame:
    return (attach_effective_codes(observed_rows.select("iad_id", "iad_i_id", "iad_eartag_no", "iad_location_code"),
                                   resolved)
            .select("iad_id", "iad_i_id", "iad_eartag_no", "effective_code")
            .distinct())


def code_flag_columns(effective: Column) -> list[Column]:
    """The twelve flag fields: ``Yes`` for the code, ``OR`` when it is overridden, else NULL."""
    def flag(code: str) -> Column:
        return (F.when(effective == F.lit(code), F.lit("Yes"))
                .when(effective == F.lit("OR" + code), F.lit("OR")).alias("flag_" + code.lower()))

    head3, mid3 = F.substring(effective, 1, 3), F.substring(effective, 3, 3)
    tag = (F.when(head3.isin(*TAG_FLAG_CODES), F.lit("Yes"))
           .when(mid3.isin(*TAG_FLAG_CODES), F.lit("OR")).alias("flag_tg"))
    return [flag(c) for c in FLAG_CODES_BEFORE_TAG] + [tag] + [flag(c) for c in FLAG_CODES_AFTER_TAG]


def code_flags(coded: DataFrame) -> DataFrame:
    return coded.select("iad_id", "effective_code", *code_flag_columns(F.col("effective_code")))


def tag_multiplicity(animals: DataFrame, min_count: int = 3) -> DataFrame:
    """Ear tags on at least ``min_count`` animal rows (NULL is one group), largest first."""
    return (animals.groupBy("iad_eartag_no")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("iad_i_id").alias("inspections"))
            .filter(F.col("rows") >= F.lit(min_count))
            .orderBy(F.col("rows").desc(), F.col("iad_eartag_no").asc_nulls_last()))


def any_document_seen(prefix: str = "f_") -> Column:
    return F.greatest(*[is_yes(F.col(prefix + c)) for c in DOCUMENT_FLAGS])


# Reference queries over the raw tables (DuckDB).

_ANIMALS_CLEAN_SQL = """
SELECT iad_id, created_date, iad_i_id, iad_seq_no, iad_direction, NULLIF(iad_eartag_no, '') AS iad_eartag_no,
       NULLIF(iad_location_code, '') AS iad_location_code, iad_dob, iad_date_moved_on, iad_date_moved_off,
       iad_date_of_death, NULLIF(iad_sex, '') AS iad_sex, NULLIF(iad_breed, '') AS iad_breed,
       NULLIF(iad_passport_version, '') AS iad_passport_version, NULLIF(iad_dam_ear_tag, '') AS iad_dam_ear_tag,
       iad_animal_seen, iad_records_seen, iad_dts
FROM animals
"""

PAIRED_SNAPSHOTS_SQL = f"""
WITH a AS ({_ANIMALS_CLEAN_SQL})
SELECT f.iad_id AS from_iad_id, t.iad_id AS to_iad_id, f.iad_i_id, f.iad_seq_no,
       f.iad_eartag_no AS from_tag, t.iad_eartag_no AS to_tag
FROM a f JOIN a t ON f.iad_i_id = t.iad_i_id AND f.iad_seq_no = t.iad_seq_no
WHERE f.iad_direction = 'FROM' AND t.iad_direction = 'TO'
"""

LIFECYCLE_LISTS_SQL = f"""
WITH a AS ({_ANIMALS_CLEAN_SQL})
SELECT f.iad_id AS from_iad_id, t.iad_id AS to_iad_id,
       CASE WHEN f.iad_date_moved_off IS NULL AND f.iad_date_of_death IS NULL THEN 'AL1'
            WHEN f.iad_date_moved_on IS NULL OR CAST(f.iad_date_moved_on AS DATE) = CAST(f.iad_dob AS DATE) THEN 'AL2'
            WHEN f.iad_dob IS NOT NULL THEN 'AL3' END AS list
FROM a f JOIN a t ON f.iad_i_id = t.iad_i_id AND f.iad_seq_no = t.iad_seq_no
WHERE f.iad_direction = 'FROM' AND t.iad_direction = 'TO'
"""

_SEX_SQL = ("CASE WHEN {c} IN ('c','C','h','H','f') THEN 'F' "
            "WHEN {c} IN ('B','b','ST','st','m') THEN 'M' ELSE {c} END")

FIELD_DIFFERENCES_SQL = f"""
WITH a AS ({_ANIMALS_CLEAN_SQL})
SELECT f.iad_id AS from_iad_id, t.iad_id AS to_iad_id,
  CASE WHEN f.iad_eartag_no IS DISTINCT FROM t.iad_eartag_no THEN f.iad_eartag_no END AS tag,
  CASE WHEN f.iad_dob IS DISTINCT FROM date_trunc('day', t.iad_dob) THEN f.iad_dob END AS dob,
  CASE WHEN f.iad_breed IS DISTINCT FROM t.iad_breed THEN f.iad_breed END AS breed,
  CASE WHEN {_SEX_SQL.format(c='f.iad_sex')} IS DISTINCT FROM {_SEX_SQL.format(c='t.iad_sex')}
       THEN {_SEX_SQL.format(c='f.iad_sex')} END AS sex,
  CASE WHEN NULLIF(substr(f.iad_passport_version, 2, 2), '') IS DISTINCT FROM NULLIF(substr(t.iad_passport_version, 2, 2), '')
       THEN f.iad_passport_version END AS passport,
  CASE WHEN f.iad_date_moved_on IS DISTINCT FROM t.iad_date_moved_on THEN f.iad_date_moved_on END AS moved_on,
  CASE WHEN f.iad_date_moved_off IS DISTINCT FROM t.iad_date_moved_off THEN f.iad_date_moved_off END AS moved_off,
  CASE WHEN f.iad_date_of_death IS DISTINCT FROM t.iad_date_of_death THEN f.iad_date_of_death END AS death,
  CASE WHEN NULLIF(rtrim(f.iad_dam_ear_tag), '') IS DISTINCT FROM NULLIF(rtrim(t.iad_dam_ear_tag), '')
       THEN NULLIF(rtrim(f.iad_dam_ear_tag), '') END AS dam_tag,
  CASE WHEN f.iad_location_code IS DISTINCT FROM t.iad_location_code THEN f.iad_location_code END AS location
FROM a f JOIN a t ON f.iad_i_id = t.iad_i_id AND f.iad_seq_no = t.iad_seq_no
WHERE f.iad_direction = 'FROM' AND t.iad_direction = 'TO'
"""

_SEX_OF_ANIMAL_SQL = _SEX_SQL.format(c="NULLIF(iad_sex, '')")
NORMALIZED_SEX_SQL = f"SELECT iad_id, {_SEX_OF_ANIMAL_SQL} AS sex FROM animals"

ANIMAL_STATUS_FLAGS_SQL = f"""
SELECT from_iad_id, to_iad_id, list,
       CASE WHEN f_seen = 'Y' THEN 'Yes' ELSE 'No' END AS seen,
       CASE WHEN f_dts = 'Y' THEN 'Yes' ELSE 'No' END AS dts,
       CASE WHEN list = 'AL1' AND f_loc IS NOT DISTINCT FROM t_loc THEN 'Yes' ELSE 'No' END AS at_location,
       CASE WHEN list = 'AL1' THEN 'S1' ELSE 'S2' END AS record_type,
       CASE WHEN list = 'AL2' AND f_rec = 'Y' THEN 'Yes' END AS records
FROM (SELECT l.*, f.iad_animal_seen AS f_seen, f.iad_dts AS f_dts, f.iad_records_seen AS f_rec,
             f.iad_location_code AS f_loc, t.iad_location_code AS t_loc
      FROM ({LIFECYCLE_LISTS_SQL}) l JOIN ({_ANIMALS_CLEAN_SQL}) f ON f.iad_id = l.from_iad_id
      JOIN ({_ANIMALS_CLEAN_SQL}) t ON t.iad_id = l.to_iad_id)
WHERE list IS NOT NULL
"""

LATE_ADDITIONS_SQL = f"""
WITH a AS ({_ANIMALS_CLEAN_SQL}),
     f AS (SELECT * FROM a WHERE iad_direction = 'FROM'),
     firsts AS (SELECT iad_i_id, MIN(created_date) AS first_created FROM f GROUP BY iad_i_id)
SELECT f.iad_id, f.iad_i_id, COALESCE(f.iad_location_code, l.rl_location_code) AS location
FROM f JOIN firsts m ON m.iad_i_id = f.iad_i_id
JOIN locations l ON l.rl_i_id = f.iad_i_id AND l.rl_location_type = 'Main Location Code'
WHERE f.created_date > m.first_created + INTERVAL 60 SECOND
"""

_TRANSLATED_SQL = """
SELECT cir_i_id, NULLIF(cir_bov_eartag, '') AS tag, NULLIF(cir_location_code, '') AS loc,
       NULLIF(cir_domain, '') AS domain,
       CASE cir_code WHEN 'FB' THEN 'FM' WHEN 'FD' THEN 'DD' WHEN 'IB' THEN 'DB' WHEN 'ID' THEN 'MV'
                     WHEN 'IDAM' THEN 'ID' WHEN 'IM' THEN 'MV' WHEN 'ISB' THEN 'OP' ELSE NULLIF(cir_code, '') END AS code
FROM findings
WHERE NULLIF(cir_code, '') IS NULL OR cir_code NOT IN ('SM-FM','SM-IM','LB','LD','LM','SM-LM','LR','SM-LR','SM-NF',
                                                       'RES','ORNR','ORD','NORD','APP','NAPP')
"""

CLEAN_ANIMALS_SQL = f"""
WITH a AS ({_ANIMALS_CLEAN_SQL}), t AS ({_TRANSLATED_SQL})
SELECT iad_id, iad_i_id, iad_eartag_no FROM a
WHERE iad_direction = 'FROM' AND NOT EXISTS (
  SELECT 1 FROM t WHERE t.cir_i_id = a.iad_i_id AND t.tag = a.iad_eartag_no
    AND (t.loc IS NULL OR t.loc = a.iad_location_code)
    AND t.domain = 'CII IRREGULARITY CODES' AND t.code NOT IN ('OR', 'OE', 'BP', 'SP'))
"""

NOT_DELETED_ANIMALS_SQL = f"""
WITH a AS ({_ANIMALS_CLEAN_SQL})
SELECT iad_id, iad_i_id, iad_eartag_no FROM a
WHERE iad_direction = 'FROM' AND NOT EXISTS (
  SELECT 1 FROM findings f WHERE f.cir_i_id = a.iad_i_id AND f.cir_bov_eartag = a.iad_eartag_no
    AND (NULLIF(f.cir_location_code, '') IS NULL OR f.cir_location_code = a.iad_location_code)
    AND f.cir_domain = 'CII IRREGULARITY CODES' AND f.cir_code = 'DEL')
"""

RETENTION_MARKS_SQL = f"""
WITH a AS ({_ANIMALS_CLEAN_SQL}), t AS ({_TRANSLATED_SQL})
SELECT iad_id, EXISTS (
  SELECT 1 FROM t WHERE t.cir_i_id = a.iad_i_id AND t.tag = a.iad_eartag_no
    AND (t.loc IS NULL OR t.loc = a.iad_location_code)
    AND t.code IN ('DB','ID','LZ','OP','NF','TG1','TG2','TG3','DD','DD1','CD','NA')) AS retained
FROM a WHERE iad_direction = 'FROM'
"""


def _coded_sql(resolved_sql: str) -> str:
    return f"""
WITH a AS ({_ANIMALS_CLEAN_SQL}), r AS ({resolved_sql})
SELECT DISTINCT a.iad_id, a.iad_i_id, a.iad_eartag_no, r.effective_code
FROM a JOIN r ON r.cir_i_id = a.iad_i_id AND r.cir_bov_eartag = a.iad_eartag_no
  AND (r.cir_location_code IS NULL OR r.cir_location_code = a.iad_location_code)
WHERE a.iad_direction = 'FROM'
"""


def _code_flags_sql(coded_sql: str) -> str:
    def flag(code: str) -> str:
        return (f"CASE effective_code WHEN '{code}' THEN 'Yes' WHEN 'OR{code}' THEN 'OR' END "
                f"AS flag_{code.lower()}")
    cols = [flag(c) for c in FLAG_CODES_BEFORE_TAG]
    cols.append("CASE WHEN substr(effective_code, 1, 3) IN ('TG1', 'TG2') THEN 'Yes' "
                "WHEN substr(effective_code, 3, 3) IN ('TG1', 'TG2') THEN 'OR' END AS flag_tg")
    cols += [flag(c) for c in FLAG_CODES_AFTER_TAG]
    return f"SELECT iad_id, effective_code, {', '.join(cols)} FROM ({coded_sql})"


def coded_animals_sql(resolved_sql: str) -> str:
    return _coded_sql(resolved_sql)


def code_flags_sql(resolved_sql: str) -> str:
    return _code_flags_sql(_coded_sql(resolved_sql))


TAG_MULTIPLICITY_SQL = """
SELECT NULLIF(iad_eartag_no, '') AS iad_eartag_no, COUNT(*) AS rows, COUNT(DISTINCT iad_i_id) AS inspections
FROM animals GROUP BY 1 HAVING COUNT(*) >= 3 ORDER BY rows DESC, iad_eartag_no ASC NULLS LAST
"""
