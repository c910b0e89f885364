"""Keep stored tables up to date from what changed: office compliance totals and the cattle register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdrecon.functions.codes import FEMALE_SEX_CODES, MALE_SEX_CODES, is_yes, normalize_sex
from herdrecon.operators.animals import observed
from herdrecon.operators.checks import compliance_rates_of_totals, office_compliance_summary
from herdrecon.operators.inspections import eligible
from herdrecon.plans.state import persist_table

TOTALS = ["inspections", "a1", "a2", "a3", "a4"]
GROUP = ["scheme_year", "office"]
RATES = ["rate_seen", "rate_all"]


def updated_compliance(stored: DataFrame, before: DataFrame, after: DataFrame, packs: DataFrame, animals: DataFrame,
                       findings: DataFrame) -> DataFrame:
    """Bring the ``stored`` office compliance summary up to date after inspections changed from ``before`` to ``after``.

    Only inspections whose row changed, came or went are counted again: their old share is taken off the
    totals and their new share added. The result is written and equals a summary computed afresh.
    """
    rows = lambda df: df.select(F.col("i_id"), F.xxhash64(*sorted(df.columns)).alias("h"))
    # An inspection that is on one side only, or differs, doesn't have the same row on both.
    changed = persist_table(rows(before).exceptAll(rows(after)).union(rows(after).exceptAll(rows(before)))
                            .select("i_id").distinct(), "changed-inspections")
    of_changed = lambda df, key: df.join(changed, df[key] == changed["i_id"], "left_semi")
    packs, animals, findings = of_changed(packs, "ipbd_i_id"), of_changed(animals, "iad_i_id"), of_changed(findings, "cir_i_id")
    share = lambda inspections, sign: office_compliance_summary(of_changed(inspections, "i_id"), packs, animals, findings).select(
        *GROUP, *[(F.col(c) * sign).alias(c) for c in TOTALS])
    totals = (stored.select(*GROUP, *TOTALS).unionByName(share(before, -1)).unionByName(share(after, 1))
              .groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in TOTALS]).filter("inspections > 0"))
    return persist_table(compliance_rates_of_totals(totals), "office-compliance")


def compliance_changes(stored: DataFrame, updated: DataFrame) -> DataFrame:
    """The groups whose totals differ between two office compliance summaries; a missing group counts as 0."""
    side = lambda df, name: df.select(*GROUP, *[F.col(c).alias(f"{name}_{c}") for c in TOTALS + RATES])
    both = side(stored, "old").join(side(updated, "new"), GROUP, "full").na.fill(0, [
        f"{name}_{c}" for name in ("old", "new") for c in TOTALS + RATES])
    differs = " OR ".join(f"old_{c} <> new_{c}" for c in TOTALS)
    return both.filter(differs).select(*GROUP, *[f"{name}_{c}" for c in TOTALS + RATES for name in ("old", "new")])


def updated_register(register: DataFrame, animals: DataFrame, inspections: DataFrame) -> DataFrame:
    """The cattle register with what completed inspections observed, one row per ear tag; it is written.

    Birth date, sex and breed are settled one by one: the latest observed value, or the registered one if none
    was observed. ``change`` says whether the tag was ``added``, ``changed`` or stayed the ``same``.
    """
    day = lambda c: F.to_date(c).cast("timestamp_ntz")
    latest = F.max(F.struct("reg_id", day("reg_dob").alias("dob"), normalize_sex(F.col("reg_sex")).alias("sex"),
                            F.col("reg_breed").alias("breed"))).alias("r")
    known = (register.filter("reg_eartag_no IS NOT NULL").groupBy(F.col("reg_eartag_no").alias("tag")).agg(latest))
    seen = (observed(animals).filter(is_yes(F.col("iad_animal_seen")) & F.col("iad_eartag_no").isNotNull())
            .join(eligible(inspections).select("i_id"), F.col("iad_i_id") == F.col("i_id"), "left_semi"))
    values = {"dob": day("iad_dob"), "sex": normalize_sex(F.col("iad_sex")), "breed": F.col("iad_breed")}
    newest = lambda value: F.max(F.when(value.isNotNull(), F.struct("created_date", "iad_id", value.alias("value"))))["value"]
    found = seen.groupBy(F.col("iad_eartag_no").alias("tag")).agg(*[newest(v).alias(f"new_{c}") for c, v in values.items()])
    settled = {c: F.coalesce(f"new_{c}", f"r.{c}") for c in values}
    same = F.lit(True)
    for c, value in settled.items():
        same = same & value.eqNullSafe(F.col(f"r.{c}"))
    change = F.when(F.col("r").isNull(), "added").when(same, "same").otherwise("changed")
    return persist_table(known.join(found, "tag", "full").select("tag", *[v.alias(c) for c, v in settled.items()],
                                                                 change.alias("change")), "cattle-register")


# Reference query over the raw tables (DuckDB).

_SEX_SQL = f"CASE WHEN {{0}} IN {FEMALE_SEX_CODES} THEN 'F' WHEN {{0}} IN {MALE_SEX_CODES} THEN 'M' ELSE NULLIF({{0}}, '') END"
UPDATED_REGISTER_SQL = f"""
WITH r AS (SELECT NULLIF(reg_eartag_no, '') AS tag, date_trunc('day', reg_dob)::TIMESTAMP AS dob, {_SEX_SQL.format("reg_sex")} AS sex,
                  NULLIF(reg_breed, '') AS breed, row_number() OVER (PARTITION BY reg_eartag_no ORDER BY reg_id DESC) AS n
           FROM cattle_register WHERE reg_eartag_no <> ''),
o AS (SELECT iad_eartag_no AS tag, date_trunc('day', iad_dob)::TIMESTAMP AS dob, {_SEX_SQL.format("iad_sex")} AS sex, NULLIF(iad_breed, '') AS breed,
             row_number() OVER (PARTITION BY iad_eartag_no ORDER BY created_date, iad_id) AS n
      FROM animals JOIN inspections ON i_id = iad_i_id
      WHERE iad_direction = 'FROM' AND iad_animal_seen = 'Y' AND iad_eartag_no <> ''
        AND i_type = 'LI' AND i_status = 'C1' AND i_insp_capture_complete_ind = 'Y'),
s AS (SELECT tag, arg_max(dob, n) AS dob, arg_max(sex, n) AS sex, arg_max(breed, n) AS breed FROM o GROUP BY tag),
b AS (SELECT COALESCE(r.tag, s.tag) AS tag, COALESCE(s.dob, r.dob) AS dob, COALESCE(s.sex, r.sex) AS sex,
             COALESCE(s.breed, r.breed) AS breed, r.tag AS known, r.dob AS d, r.sex AS x, r.breed AS e
      FROM (SELECT * FROM r WHERE n = 1) r FULL JOIN s ON s.tag = r.tag)
SELECT tag, dob, sex, breed, CASE WHEN known IS NULL THEN 'added'
       WHEN dob IS NOT DISTINCT FROM d AND sex IS NOT DISTINCT FROM x AND breed IS NOT DISTINCT FROM e THEN 'same'
       ELSE 'changed' END AS change
FROM b
"""
