"""The three extracts of a claimed batch: inspections, holdings and animals.

Each report is a lazy plan over the batch's rows. The batch (claimed queue
rows) is restricted first with semi joins, so the big tables are cut down to
the batch's inspections before any wide join; the claimed rows number at most
a few batches of 5000, which lets AQE broadcast them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdrecon.context import RunContext
from herdrecon.functions.arith import hours_for_animals
from herdrecon.functions.codes import (
    RETENTION_CODES, is_yes, normalize_sex, office_code, scheme_year_of, yes_no,
)
from herdrecon.functions.text import format_date, sanitize_text
from herdrecon.operators import animals as an
from herdrecon.operators import findings as fd
from herdrecon.operators import inspections as ins_ops
from herdrecon.operators.holdings import batch_spine, claimed, compliance_rates, contact_details, holding_counts
from herdrecon.operators.inspections import (
    ANIMAL_COMMENT_WIDTH, HOLDING_COMMENT_WIDTH, check_single_answer, eligible, insecure_flag, lead_inspector,
    not_yet_sent, seen_tag_counts, tag_security_answers,
)
from herdrecon.operators.numbering import number_lines
from herdrecon.plans.export import file_stem, file_stems, numbered_lines
from herdrecon.sources.tables import Tables


def batch_ids(queue: DataFrame) -> DataFrame:
    """Distinct inspection ids of the claimed rows."""
    return claimed(queue).select(F.col("bciq_i_id").alias("i_id")).distinct()


def in_batch(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    return df.join(ids.select(F.col("i_id").alias("_b_id")), df[key] == F.col("_b_id"), "left_semi")


@dataclass(frozen=True)
class Batch:
    """Staged rows of the claimed batch, shared by the three reports.

    ``persist``, when set, writes an intermediate result that several
    branches of a report read, so it is computed once.

    ``refs`` (``i_id``, ``file_ref``) names each inspection's batch when
    several batches are reported at once.
    """

    ids: DataFrame
    animals: DataFrame
    findings: DataFrame
    persist: Callable[[DataFrame, str], DataFrame] | None = None
    refs: DataFrame | None = None

    def shared(self, df: DataFrame, name: str) -> DataFrame:
        return self.persist(df, name) if self.persist is not None else df


def stage_batch(tables: Tables, persist: Callable[[DataFrame, str], DataFrame] | None = None) -> Batch:
    """Animal and finding rows of the claimed inspections (both directions, all columns).

    Without ``persist`` the batch is a lazy plan, enough for one report.
    With it (a function writing a DataFrame to durable storage and
    returning the written table), the batch ids and then the staged rows
    are written once, so the three reports of a run read the small staged
    tables instead of cutting down the full ones again, and a lost executor
    recomputes from those files. Tables with copies by inspection are read
    only where the batch's inspections are stored.
    """
    ids = batch_ids(tables["inspection_queue"])
    if persist is not None:
        ids = persist(ids, "batch_ids")
    animals = tables.of_inspections("animals", "iad_i_id", ids)
    findings = tables.of_inspections("findings", "cir_i_id", ids)
    if persist is not None:
        animals, findings = persist(animals, "staged_animals"), persist(findings, "staged_findings")
    return Batch(ids, animals, findings, persist)


def _header(ctx: RunContext, file_type: str) -> list[Column]:
    return [
        F.lit(file_stem(ctx.prefix, ctx.run_ts, ctx.file_ref, file_type)).alias("file_stem"),
        F.lit(scheme_year_of(ctx.run_ts)).cast("int").alias("scheme_year"),
    ]


HEADER_FIELDS = ["file_stem", "_d", "line_no", "_i", "_s_id", "scheme_year"]


def _header_literals(df: DataFrame) -> DataFrame:
    return df.withColumns({"_d": F.lit("D"), "_i": F.lit("I"),
                           "_s_id": F.concat(F.lit("S"), F.col("i_id").cast("string"))})


def batch_remarks(remarks: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The remarks whose ids appear in ``ids`` (one column), made safe for one field of ``width``.

    The batch references few remarks, so the remark table is first cut down
    by a semi join on the distinct ids and only the kept texts are cleaned.
    """
    keep = ids.select(F.col(ids.columns[0]).alias("_keep")).filter(F.col("_keep").isNotNull()).distinct()
    return (remarks.join(keep, remarks["coma_id"] == keep["_keep"], "left_semi")
            .select(F.col("coma_id").alias("_r_id"), sanitize_text(F.col("coma_text"), width).alias("comment")))


# Inspection extract ---------------------------------------------------------------------------

INSPECTION_COLUMNS = ["line_no", "file_stem", "i_id", "ipbd_id", "scheme_year", "inspected_date", "completed_date",
                      "kind", "office", "hours", "lead", "c_notice"]
INSPECTION_FIELDS = HEADER_FIELDS + ["_cii", "inspected_date", "completed_date", "kind", "office", "hours", "lead",
                                     "c_notice"]


def inspection_rows(tables: Tables, batch: Batch, ctx: RunContext) -> DataFrame:
    """One row per claimed inspection and pack, however often it is queued, before numbering."""
    insp = in_batch(tables["inspections"], "i_id", batch.ids)
    packs = tables["packs"].select(F.col("ipbd_i_id").alias("_p_i"), "ipbd_id", "ipbd_area_office")
    hours = seen_tag_counts(batch.animals).select(F.col("iad_i_id").alias("_h_i"), "seen_tags")
    leads = lead_inspector(insp, in_batch(tables["attendees"], "pai_i_id", batch.ids)).withColumnRenamed("i_id", "_l_i")
    j = (insp.join(packs, F.col("i_id") == packs["_p_i"])
         .join(hours, F.col("i_id") == hours["_h_i"], "left")
         .join(leads, F.col("i_id") == leads["_l_i"], "left"))
    return j.select(
        *_header(ctx, "I"), "i_id", "ipbd_id",
        F.col("i_inspected_date").alias("inspected_date"), F.col("i_insp_completed_date").alias("completed_date"),
        F.coalesce(F.col("i_type_x"), F.col("i_type_m")).alias("kind"),
        office_code(F.col("ipbd_area_office")).alias("office"),
        hours_for_animals(F.col("seen_tags")).alias("hours"), "lead", F.col("i_c_notice").alias("c_notice"))


def inspection_report(tables: Tables, batch: Batch, ctx: RunContext) -> DataFrame:
    """Numbered inspection records, ordered by inspection then pack."""
    rows = number_lines(inspection_rows(tables, batch, ctx), ["i_id", "ipbd_id"])
    return rows.select(*INSPECTION_COLUMNS)


def inspection_field_frame(report: DataFrame) -> DataFrame:
    return _header_literals(report).withColumn("_cii", F.lit("CII"))


# Holding extract ------------------------------------------------------------------------------

HOLDING_FIELDS = HEADER_FIELDS + [
    "location_code", "_null", "mapref", "comment", "_null", "insecure", "_null", "contact", "addr1", "addr2",
    "addr3", "addr4", "pcode", "tel", "i_10pc_double_tag_check", "a1", "a3", "a3", "rate_seen", "_null", "_null",
    "a2", "a4", "_yes", "rate_all", "main", "location_type",
]


def holding_rows(tables: Tables, batch: Batch, ctx: RunContext, strict_answers: bool = False) -> DataFrame:
    """One row per claimed inspection, pack and requested location, before numbering.

    Repeated queue or location rows don't repeat it. A location requested as two types has a row for each, and
    so has one with two different contacts.

    The insecure-tags flag is ``Yes`` when the inspection's tag-security
    answers are all exactly ``No``. An inspection that answered more than
    once with different answers gets no flag rather than a guessed one; with
    ``strict_answers`` any repeated answer stops the report instead.
    """
    insp = in_batch(tables["inspections"], "i_id", batch.ids)
    queued = batch.ids.select(F.col("i_id").alias("bciq_i_id"), F.lit("P").alias("bciq_status"), F.lit(None).alias("bciq_file_ref"))
    spine = batch_spine(queued, insp, in_batch(tables["packs"], "ipbd_i_id", batch.ids),
                        in_batch(tables["locations"], "rl_i_id", batch.ids).distinct())
    ledger = in_batch(tables["delivery_ledger"], "bcr_i_id", batch.ids)
    counts = holding_counts(insp, batch.animals, batch.findings, ledger)
    rated = compliance_rates(spine, counts)
    contacts = contact_details(in_batch(tables["contacts"], "rcr_i_id", batch.ids)).distinct()
    rated = rated.join(contacts, (F.col("i_id") == contacts["_c_i_id"])
                       & (F.col("location_code") == contacts["_c_loc"]), "left")
    # The inspection's remark is shown only while its holdings still count.
    counted = not_yet_sent(eligible(insp).select(F.col("i_id").alias("_e_i")), ledger, "H", key="_e_i")
    remarks = batch_remarks(tables["remarks"], insp.select("i_insp_comm"), HOLDING_COMMENT_WIDTH)
    commented = (counted.join(insp.select(F.col("i_id").alias("_ci"), "i_insp_comm"), F.col("_e_i") == F.col("_ci"))
                 .join(remarks, F.col("i_insp_comm") == remarks["_r_id"])
                 .select(F.col("_e_i").alias("_cm_i"), "comment"))
    answers = tag_security_answers(in_batch(tables["answers"], "insp_id", batch.ids))
    if strict_answers:
        check_single_answer(answers)
    insecure = answers.select(F.col("insp_id").alias("_a_i"),
                              insecure_flag().alias("insecure"))
    j = (rated.drop("i_insp_comm")
         .join(commented, F.col("i_id") == commented["_cm_i"], "left")
         .join(insecure, F.col("i_id") == insecure["_a_i"], "left"))
    return j.select(*_header(ctx, "H"), "i_id", "ipbd_id", "location_code", "location_type", "main", "mapref",
                    "comment", "insecure", "contact", "addr1", "addr2", "addr3", "addr4", "pcode", "tel",
                    "i_10pc_double_tag_check", "a1", "a2", "a3", "a4", "rate_seen", "rate_all")


# Line order: inspection, pack, location, then contact, first address line and postcode; the remaining
# fields that can differ within an (inspection, location) break any tie.
HOLDING_ORDER = ["i_id", "ipbd_id", "location_code", "contact", "addr1", "pcode", "location_type", "addr2",
                 "addr3", "addr4", "tel", "mapref"]


def holding_report(tables: Tables, batch: Batch, ctx: RunContext, strict_answers: bool = False) -> DataFrame:
    rows = holding_rows(tables, batch, ctx, strict_answers)
    return number_lines(rows, [F.col(c).asc_nulls_first() for c in HOLDING_ORDER])


def holding_lines(tables: Tables, batch: Batch, ctx: RunContext, strict_answers: bool = False) -> DataFrame:
    rows = holding_field_frame(holding_rows(tables, batch, ctx, strict_answers))
    return numbered_lines(rows, HOLDING_ORDER, HOLDING_FIELDS, "H", ctx.date_format)


def holding_field_frame(report: DataFrame) -> DataFrame:
    return _header_literals(report).withColumns({"_null": F.lit(None).cast("string"), "_yes": F.lit("Yes")})


# Animal extract -------------------------------------------------------------------------------

# The eight branches in report order: coded then clean; present, born here, born elsewhere, late.
BRANCHES = ("AL1-1", "AL2-1", "AL3-1", "ADD-1", "AL1-2", "AL2-2", "AL3-2", "ADD-2")
BRANCH_ORDER = {b: i for i, b in enumerate(BRANCHES)}

_MOVEMENT_CODES = ("MV", "FM", "NP")


def _subjects(tables: Tables, batch: Batch, ctx: RunContext) -> DataFrame:
    """Listed pairs and late additions of the batch, not yet sent as animal files.

    Late additions have a NULL registered side. ``needs_li`` marks whether
    the inspection has type ``LI``, which clean branches and late additions
    require.
    """
    ledger = in_batch(tables["delivery_ledger"], "bcr_i_id", batch.ids)
    insp = (in_batch(tables["inspections"], "i_id", batch.ids)
            .select(F.col("i_id").alias("_ins_i"), (F.col("i_type") == F.lit("LI")).alias("is_li")))
    rows = not_yet_sent(batch.animals, ledger, "A", key="iad_i_id")
    pairs = an.with_lifecycle(an.pair_snapshots(rows)).filter(F.col("list").isNotNull())
    pairs = pairs.withColumn("location", F.col("f_iad_location_code"))
    late = an.late_observations(rows, ctx.late_gap_seconds)
    main = an.main_locations(in_batch(tables["locations"], "rl_i_id", batch.ids))
    late = late.join(main, late["iad_i_id"] == main["_main_i_id"]).drop("_main_i_id")
    t_null = [F.lit(None).cast(f.dataType).alias("t_" + f.name) for f in rows.schema.fields
              if f.name in an.PAIR_COLUMNS]
    adds = late.select(
        "iad_i_id", "iad_seq_no", *[F.col(c).alias("f_" + c) for c in an.PAIR_COLUMNS], *t_null,
        F.lit("ADD").alias("list"),
        F.coalesce(F.col("iad_location_code"), F.col("main_location")).alias("location"))
    subjects = pairs.unionByName(adds)
    return subjects.join(insp, subjects["iad_i_id"] == insp["_ins_i"]).drop("_ins_i")


def _docs_coded(branch: Column, code: Column, retained: Column) -> Column:
    any_doc = an.any_document_seen("f_")
    yes, no = F.lit("Yes"), F.lit("No")
    al1 = (F.when(code.isin(*_MOVEMENT_CODES), no)
           .when(code.isin(*[c for c in RETENTION_CODES if c != "DD1"]), yes)
           .when(code == F.lit("OR"), F.when(retained, yes).otherwise(no)))
    gone = F.when(code == F.lit("NP"), no).otherwise(F.when(any_doc, yes).otherwise(no))
    add = (F.when(code.isin(*_MOVEMENT_CODES), no)
           .when(code == F.lit("OR"), F.when(retained, yes).otherwise(no))
           .otherwise(yes))
    return (F.when(branch == F.lit("AL1-1"), al1).when(branch == F.lit("ADD-1"), add).otherwise(gone))


def _docs_clean(branch: Column) -> Column:
    any_doc = F.when(an.any_document_seen("f_"), F.lit("Yes")).otherwise(F.lit("No"))
    same_tag = F.col("f_iad_eartag_no").eqNullSafe(F.col("t_iad_eartag_no"))
    return (F.when(branch == F.lit("AL1-2"), F.when(same_tag, F.lit("No")).otherwise(any_doc))
            .when(branch == F.lit("ADD-2"), F.lit("No"))
            .otherwise(any_doc))


def animal_branches(tables: Tables, batch: Batch, ctx: RunContext) -> DataFrame:
    """The rows of the animal extract: eight branches of coded and clean, listed and late animals.

    Coded rows join each subject to the effective codes of its findings in
    any domain; clean rows are subjects with no blocking finding in the
    irregularity domain. The two sets overlap on purpose (an unpaired
    override, an out-of-domain finding), so both stay a union. Fan-out from
    several matching findings is removed on the narrow key before the wide
    fields are built.
    """
    # Both the coded and the clean branches start from the subjects; written once, they are not
    # paired and classified twice.
    subjects = batch.shared(_subjects(tables, batch, ctx), "animal_subjects")
    translated = fd.translated_findings(batch.findings)
    resolved = fd.resolve_overrides(fd.reportable_findings(translated))
    coded = (an.attach_effective_codes(subjects, resolved, tag_col="f_iad_eartag_no", loc_col="f_iad_location_code")
             .withColumn("branch", F.concat(F.col("list"), F.lit("-1")))
             .dropDuplicates(["branch", "f_iad_id", "t_iad_id", "location", "code", "effective_code"]))
    coded = an.flag_matches(coded, an.retention_findings(translated), "retained",
                            tag_col="f_iad_eartag_no", loc_col="f_iad_location_code")
    coded = coded.withColumn("docs_retained", _docs_coded(F.col("branch"), F.col("code"), F.col("retained")))
    clean = (an.without_matches(subjects.filter(F.col("is_li")), an.blocking_findings(translated),
                                tag_col="f_iad_eartag_no", loc_col="f_iad_location_code")
             .dropDuplicates(["list", "f_iad_id", "t_iad_id", "location"])
             .withColumn("branch", F.concat(F.col("list"), F.lit("-2")))
             .withColumns({"code": F.lit(None).cast("string"), "effective_code": F.lit(None).cast("string"),
                           "retained": F.lit(False)}))
    clean = clean.withColumn("docs_retained", _docs_clean(F.col("branch")))
    coded = coded.filter((F.col("list") != F.lit("ADD")) | F.col("is_li"))
    return coded.unionByName(clean).withColumnRenamed("iad_i_id", "i_id")


ANIMAL_FIELDS = HEADER_FIELDS + [
    "t_iad_location_code", "t_iad_eartag_no", "list", "record_type", "to_dob", "t_iad_breed", "to_sex", "_null",
    "t_iad_passport_version", "t_iad_date_moved_on", "t_iad_date_moved_off", "_null", "t_iad_date_of_death",
    "_null", "_null", "t_iad_dam_ear_tag", "t_iad_first_calving_date", "seen", "dts", "clean", "at_location",
    "docs_retained", "_null", "_null", "flag_db", "flag_id", "flag_lz", "flag_op", "flag_fm", "flag_mv",
    "flag_nf", "flag_na", "flag_np", "flag_tg", "flag_dd", "flag_cd", "comment", "diff_tag", "diff_dob",
    "diff_breed", "diff_sex", "diff_passport", "diff_moved_on", "diff_moved_off", "_null", "diff_death",
    "diff_dam_tag", "diff_location", "records",
]


def animal_rows(tables: Tables, batch: Batch, ctx: RunContext) -> DataFrame:
    """Branch rows with every field of the animal record, before numbering."""
    rows = animal_branches(tables, batch, ctx)
    remarks = batch_remarks(tables["remarks"], an.observed(batch.animals).select("iad_comm"), ANIMAL_COMMENT_WIDTH)
    # Most animal rows carry no remark. Joined on the bare remark id, their NULL keys would all
    # hash into one task of a sort-merge join; keyed on (has remark, remark id or own row id)
    # instead, they spread over all tasks and still match nothing.
    has = F.col("f_iad_comm").isNotNull()
    rows = rows.withColumns({"_rk_has": has, "_rk": F.when(has, F.col("f_iad_comm")).otherwise(F.col("f_iad_id"))})
    remarks = remarks.withColumn("_r_has", F.lit(True))
    rows = (rows.join(remarks, (F.col("_rk_has") == remarks["_r_has"]) & (F.col("_rk") == remarks["_r_id"]), "left")
            .drop("_rk_has", "_rk", "_r_has", "_r_id"))
    rows = an.field_changes(rows)
    # The location compared is the reported one, which late additions take from the main location.
    rows = rows.withColumn("diff_location", F.when(~F.col("location").eqNullSafe(F.col("t_iad_location_code")),
                                                   F.col("location")))
    lst = F.col("list")
    order = F.lit(0)
    for b, i in BRANCH_ORDER.items():
        order = F.when(F.col("branch") == F.lit(b), F.lit(i)).otherwise(order)
    return rows.select(
        *_header(ctx, "A"), "*",
        order.alias("branch_order"),
        F.when(lst == F.lit("AL1"), F.lit("S1")).when(lst == F.lit("ADD"),
                                                      F.when(is_yes(F.col("f_iad_animal_seen")), F.lit("S1"))
                                                      .otherwise(F.lit("S2"))).otherwise(F.lit("S2"))
        .alias("record_type"),
        format_date(F.col("t_iad_dob"), ctx.date_format).alias("to_dob"),
        normalize_sex(F.col("t_iad_sex")).alias("to_sex"),
        yes_no(F.col("f_iad_animal_seen")).alias("seen"),
        yes_no(F.col("f_iad_dts")).alias("dts"),
        F.when(F.col("effective_code").isNull(), F.lit("Yes")).otherwise(F.lit("No")).alias("clean"),
        F.when((lst == F.lit("AL1")) & F.col("f_iad_location_code").eqNullSafe(F.col("t_iad_location_code")),
               F.lit("Yes")).otherwise(F.lit("No")).alias("at_location"),
        *an.code_flag_columns(F.col("effective_code")),
        F.when((lst == F.lit("AL2")) & is_yes(F.col("f_iad_records_seen")), F.lit("Yes")).alias("records"),
    )


#: Line order; missing values come first.
ANIMAL_ORDER = ["i_id", "branch_order", "f_iad_id", "t_iad_id", "effective_code", "location"]


def animal_lines(tables: Tables, batch: Batch, ctx: RunContext) -> DataFrame:
    """The numbered lines of the animal extract."""
    return numbered_lines(animal_field_frame(animal_rows(tables, batch, ctx)), ANIMAL_ORDER, ANIMAL_FIELDS, "A", ctx.date_format)


def lines_by_batch(tables: Tables, batch: Batch, ctx: RunContext, strict_answers: bool = False) -> dict[str, Callable[[], DataFrame]]:
    """Per file type, a function that builds the lines of every batch in ``batch.refs``, numbered within their file.

    No record depends on other inspections of its batch, so the lines are those of one report per batch.
    """
    def lines(rows: DataFrame, order: list[str], fields: list[str], file_type: str) -> DataFrame:
        stem = file_stems(ctx.prefix, ctx.run_ts, F.col("file_ref"), file_type)
        rows = (rows.join(batch.refs, "i_id").withColumn("file_stem", stem)
                .withColumn("file_name", F.concat("file_stem", F.lit(".txt"))))
        return numbered_lines(rows, order, fields, file_type, ctx.date_format, per=["file_name"])

    return {
        "I": lambda: lines(inspection_field_frame(inspection_rows(tables, batch, ctx)), ["i_id", "ipbd_id"], INSPECTION_FIELDS, "I"),
        "H": lambda: lines(holding_field_frame(holding_rows(tables, batch, ctx, strict_answers)), HOLDING_ORDER, HOLDING_FIELDS, "H"),
        "A": lambda: lines(animal_field_frame(animal_rows(tables, batch, ctx)), ANIMAL_ORDER, ANIMAL_FIELDS, "A"),
    }


def animal_field_frame(report: DataFrame) -> DataFrame:
    return _header_literals(report).withColumn("_null", F.lit(None).cast("string"))


# Reference queries over the raw tables (DuckDB), for a report built outside a run: default run time
# 2019-03-20 07:00 (day 079, scheme year 2018), prefix SIACS and the next batch number.

BATCH_ANIMALS_SQL = """
WITH ids AS (SELECT DISTINCT bciq_i_id AS i_id FROM inspection_queue WHERE bciq_status = 'P')
SELECT a.iad_id, a.iad_i_id, a.iad_direction,
       (SELECT COUNT(*) FROM findings f WHERE f.cir_i_id IN (SELECT i_id FROM ids)) AS batch_findings
FROM animals a WHERE a.iad_i_id IN (SELECT i_id FROM ids)
"""

INSPECTION_REPORT_SQL = """
WITH ref AS (SELECT CAST(COALESCE(MAX(TRY_CAST(bcr_file_ref AS DECIMAL(38, 0))), 0) + 1 AS VARCHAR) AS r
             FROM delivery_ledger),
hours AS (%s), lead AS (%s), office AS (%s),
rows AS (
  SELECT i.i_id, p.ipbd_id, i.i_inspected_date AS inspected_date, i.i_insp_completed_date AS completed_date,
         COALESCE(NULLIF(i.i_type_x, ''), NULLIF(i.i_type_m, '')) AS kind, o.office, h.hours, l.lead,
         NULLIF(i.i_c_notice, '') AS c_notice
  FROM inspections i JOIN packs p ON p.ipbd_i_id = i.i_id
  JOIN office o ON o.ipbd_id = p.ipbd_id LEFT JOIN hours h ON h.i_id = i.i_id LEFT JOIN lead l ON l.i_id = i.i_id
  WHERE i.i_id IN (SELECT bciq_i_id FROM inspection_queue WHERE bciq_status = 'P'))
SELECT row_number() OVER (ORDER BY i_id, ipbd_id) AS line_no, 'SIACS2019079S' || ref.r || 'ins' AS file_stem,
       i_id, ipbd_id, 2018 AS scheme_year, inspected_date, completed_date, kind, office, hours, lead, c_notice
FROM rows, ref
""" % (ins_ops.EFFORT_HOURS_SQL, ins_ops.LEAD_INSPECTOR_SQL, ins_ops.AREA_OFFICE_CODES_SQL)


def _sql_field(expr: str) -> str:
    return f"COALESCE(translate(CAST({expr} AS VARCHAR), '|' || chr(13) || chr(10), '   '), '')"


def _sql_date(expr: str) -> str:
    return f"upper(strftime({expr}, '%d-%b-%Y'))"


DELIMITED_INSPECTION_LINES_SQL = (
    "SELECT 'I' AS file_type, line_no, "
    + " || '|' || ".join(_sql_field(e) for e in [
        "file_stem", "'D'", "line_no", "'I'", "'S' || i_id", "scheme_year", "'CII'", _sql_date("inspected_date"),
        _sql_date("completed_date"), "kind", "office", "hours", "lead", "c_notice"])
    + " AS line FROM (" + INSPECTION_REPORT_SQL + ") r")


def holding_report_sql() -> str:
    """Reference query for the holding extract built outside a run (DuckDB over the raw tables)."""
    from herdrecon.operators import holdings as ho
    groups = {
        "g1": ho.ANIMALS_SEEN_COUNTS_SQL, "g2": ho.RECORDS_CHECKED_COUNTS_SQL,
        "g3": ho.SEEN_WITH_FINDINGS_COUNTS_SQL, "g4": ho.GONE_WITH_FINDINGS_COUNTS_SQL,
    }
    joins = "\n".join(
        f"LEFT JOIN ({sql}) {g} ON {g}.i_id = s.i_id AND {g}.location_code = s.location_code"
        for g, sql in groups.items())
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in HOLDING_ORDER)
    return f"""
WITH ref AS (SELECT CAST(COALESCE(MAX(TRY_CAST(bcr_file_ref AS DECIMAL(38, 0))), 0) + 1 AS VARCHAR) AS r
             FROM delivery_ledger),
s AS (SELECT i.i_id, p.ipbd_id, l.rl_location_code AS location_code,
             NULLIF(l.rl_location_type, '') AS location_type,
             CASE WHEN l.rl_location_type IN ('Main Location Code', 'Main Farm Code') THEN 'Y' END AS main,
             NULLIF(i.i_10pc_double_tag_check, '') AS i_10pc_double_tag_check
      FROM inspections i JOIN packs p ON p.ipbd_i_id = i.i_id
      JOIN (SELECT DISTINCT rl_i_id, rl_location_code, NULLIF(rl_location_type, '') AS rl_location_type FROM locations) l
        ON l.rl_i_id = i.i_id
      WHERE i.i_id IN (SELECT bciq_i_id FROM inspection_queue WHERE bciq_status = 'P')),
c AS (SELECT DISTINCT rcr_i_id, NULLIF(replace(substr(rcr_c_loccode, 4), '/', ''), '') AS loc,
             NULLIF(rcr_c_contact, '') AS contact, NULLIF(rcr_c_addr1, '') AS addr1,
             NULLIF(rcr_c_addr2, '') AS addr2, NULLIF(rcr_c_addr3, '') AS addr3, NULLIF(rcr_c_addr4, '') AS addr4,
             NULLIF(rcr_c_pcode, '') AS pcode, NULLIF(rcr_c_tel, '') AS tel, NULLIF(rcr_c_mapref, '') AS mapref
      FROM contacts),
cm AS (SELECT i.i_id,
              NULLIF(substr(translate(r.coma_text, '|' || chr(13) || chr(10), '   '), 1, {HOLDING_COMMENT_WIDTH}), '')
                AS comment
       FROM inspections i JOIN remarks r ON r.coma_id = i.i_insp_comm
       WHERE i.i_type = 'LI' AND i.i_status = 'C1' AND i.i_insp_capture_complete_ind = 'Y'
         AND NOT EXISTS (SELECT 1 FROM delivery_ledger l WHERE l.bcr_i_id = i.i_id AND l.bcr_file_type = 'H')),
ans AS (SELECT insp_id, CASE WHEN COUNT(*) = COUNT(*) FILTER (WHERE answer = 'No') THEN 'Yes' END AS insecure
        FROM answers WHERE aq_id = 70000330 GROUP BY insp_id),
rows AS (
  SELECT s.i_id, s.ipbd_id, s.location_code, s.location_type, s.main, c.mapref, cm.comment, ans.insecure,
         c.contact, c.addr1, c.addr2, c.addr3, c.addr4, c.pcode, c.tel, s.i_10pc_double_tag_check,
         COALESCE(g1.count, 0) AS a1, COALESCE(g2.count, 0) AS a2, COALESCE(g3.count, 0) AS a3,
         COALESCE(g4.count, 0) AS a4,
         CAST(CASE WHEN g1.count > 0 AND g3.count IS NOT NULL THEN (200 * g3.count + g1.count) // (2 * g1.count)
                   ELSE 0 END AS INTEGER) AS rate_seen,
         CAST(CASE WHEN g1.count IS NOT NULL AND g2.count IS NOT NULL AND g3.count IS NOT NULL
                    AND g4.count IS NOT NULL AND g1.count + g2.count > 0
                   THEN (200 * (g3.count + g4.count) + g1.count + g2.count) // (2 * (g1.count + g2.count))
                   ELSE 0 END AS INTEGER) AS rate_all
  FROM s LEFT JOIN c ON c.rcr_i_id = s.i_id AND c.loc = s.location_code
  LEFT JOIN cm ON cm.i_id = s.i_id LEFT JOIN ans ON ans.insp_id = s.i_id
  {joins})
SELECT 'SIACS2019079S' || ref.r || 'hol' AS file_stem, 2018 AS scheme_year, rows.*,
       row_number() OVER (ORDER BY {order}) AS line_no
FROM rows, ref
"""


def animal_branches_sql() -> str:
    """Reference query for the branch rows of the animal extract (DuckDB over the raw tables)."""
    from herdrecon.functions.codes import RETENTION_CODES
    from herdrecon.operators.findings import RESOLVE_OVERRIDES_SQL

    def quoted(codes) -> str:
        return ", ".join(f"'{c}'" for c in codes)

    retained_codes = quoted(RETENTION_CODES)
    al1_yes = quoted(c for c in RETENTION_CODES if c != "DD1")
    moves = quoted(_MOVEMENT_CODES)
    any_doc = "(s.old_pp = 'Y' OR s.cts_pp = 'Y' OR s.ccd = 'Y' OR s.cor = 'Y')"
    return f"""
WITH ids AS (SELECT DISTINCT bciq_i_id AS i_id FROM inspection_queue WHERE bciq_status = 'P'),
a AS (SELECT iad_id, created_date, iad_i_id, iad_seq_no, iad_direction, NULLIF(iad_eartag_no, '') AS tag,
             NULLIF(iad_location_code, '') AS loc, iad_dob, iad_date_moved_on, iad_date_moved_off,
             iad_date_of_death, iad_old_passport_seen AS old_pp, iad_cts_passport_seen AS cts_pp,
             iad_ccd_seen AS ccd, iad_cor_seen AS cor
      FROM animals x
      WHERE iad_i_id IN (SELECT i_id FROM ids)
        AND NOT EXISTS (SELECT 1 FROM delivery_ledger l WHERE l.bcr_i_id = x.iad_i_id AND l.bcr_file_type = 'A')),
f AS (SELECT * FROM a WHERE iad_direction = 'FROM'),
t AS (SELECT * FROM a WHERE iad_direction = 'TO'),
pairs AS (
  SELECT f.iad_i_id AS i_id, f.iad_id AS from_iad_id, t.iad_id AS to_iad_id, f.tag AS f_tag, t.tag AS t_tag,
         f.loc AS f_loc, f.loc AS location,
         CASE WHEN f.iad_date_moved_off IS NULL AND f.iad_date_of_death IS NULL THEN 'AL1'
              WHEN f.iad_date_moved_on IS NULL OR CAST(f.iad_date_moved_on AS DATE) = CAST(f.iad_dob AS DATE)
                THEN 'AL2'
              WHEN f.iad_dob IS NOT NULL THEN 'AL3' END AS list,
         f.old_pp, f.cts_pp, f.ccd, f.cor
  FROM f JOIN t ON f.iad_i_id = t.iad_i_id AND f.iad_seq_no = t.iad_seq_no),
firsts AS (SELECT iad_i_id, MIN(created_date) AS first_created FROM f GROUP BY iad_i_id),
adds AS (
  SELECT f.iad_i_id AS i_id, f.iad_id AS from_iad_id, CAST(NULL AS BIGINT) AS to_iad_id, f.tag AS f_tag,
         CAST(NULL AS VARCHAR) AS t_tag, f.loc AS f_loc, COALESCE(f.loc, l.rl_location_code) AS location,
         'ADD' AS list, f.old_pp, f.cts_pp, f.ccd, f.cor
  FROM f JOIN firsts m ON m.iad_i_id = f.iad_i_id
  JOIN locations l ON l.rl_i_id = f.iad_i_id AND l.rl_location_type = 'Main Location Code'
  WHERE f.created_date > m.first_created + INTERVAL 60 SECOND),
subj AS (
  SELECT u.*, i.i_type = 'LI' AS is_li
  FROM (SELECT * FROM pairs WHERE list IS NOT NULL UNION ALL SELECT * FROM adds) u
  JOIN inspections i ON i.i_id = u.i_id),
tr AS (SELECT cir_i_id, NULLIF(cir_bov_eartag, '') AS tag, NULLIF(cir_location_code, '') AS loc,
              NULLIF(cir_domain, '') AS domain,
              CASE cir_code WHEN 'FB' THEN 'FM' WHEN 'FD' THEN 'DD' WHEN 'IB' THEN 'DB' WHEN 'ID' THEN 'MV'
                            WHEN 'IDAM' THEN 'ID' WHEN 'IM' THEN 'MV' WHEN 'ISB' THEN 'OP'
                            ELSE NULLIF(cir_code, '') END AS code
       FROM findings
       WHERE NULLIF(cir_code, '') IS NULL
          OR cir_code NOT IN ('SM-FM','SM-IM','LB','LD','LM','SM-LM','LR','SM-LR','SM-NF',
                              'RES','ORNR','ORD','NORD','APP','NAPP')),
r AS (SELECT DISTINCT cir_i_id, cir_bov_eartag, cir_location_code, code, effective_code
      FROM ({RESOLVE_OVERRIDES_SQL})),
coded AS (
  SELECT s.*, r.code, r.effective_code,
         EXISTS (SELECT 1 FROM tr WHERE tr.cir_i_id = s.i_id AND tr.tag = s.f_tag
                   AND (tr.loc IS NULL OR tr.loc = s.f_loc) AND tr.code IN ({retained_codes})) AS retained
  FROM subj s JOIN r ON r.cir_i_id = s.i_id AND r.cir_bov_eartag = s.f_tag
    AND (r.cir_location_code IS NULL OR r.cir_location_code = s.f_loc)
  WHERE s.list <> 'ADD' OR s.is_li)
SELECT DISTINCT s.list || '-1' AS branch, s.list, s.i_id, s.from_iad_id, s.to_iad_id, s.location, s.code,
       s.effective_code,
       CASE WHEN s.list = 'AL1' THEN
              CASE WHEN s.code IN ({moves}) THEN 'No' WHEN s.code IN ({al1_yes}) THEN 'Yes'
                   WHEN s.code = 'OR' THEN CASE WHEN s.retained THEN 'Yes' ELSE 'No' END END
            WHEN s.list = 'ADD' THEN
              CASE WHEN s.code IN ({moves}) THEN 'No'
                   WHEN s.code = 'OR' THEN CASE WHEN s.retained THEN 'Yes' ELSE 'No' END ELSE 'Yes' END
            ELSE CASE WHEN s.code = 'NP' THEN 'No' WHEN {any_doc} THEN 'Yes' ELSE 'No' END END AS docs_retained
FROM coded s
UNION ALL
SELECT DISTINCT s.list || '-2', s.list, s.i_id, s.from_iad_id, s.to_iad_id, s.location, CAST(NULL AS VARCHAR),
       CAST(NULL AS VARCHAR),
       CASE WHEN s.list = 'AL1' THEN CASE WHEN s.f_tag IS NOT DISTINCT FROM s.t_tag THEN 'No'
                                          WHEN {any_doc} THEN 'Yes' ELSE 'No' END
            WHEN s.list = 'ADD' THEN 'No'
            ELSE CASE WHEN {any_doc} THEN 'Yes' ELSE 'No' END END
FROM subj s
WHERE s.is_li AND NOT EXISTS (
  SELECT 1 FROM tr WHERE tr.cir_i_id = s.i_id AND tr.tag = s.f_tag AND (tr.loc IS NULL OR tr.loc = s.f_loc)
    AND tr.domain = 'CII IRREGULARITY CODES' AND tr.code NOT IN ('OR', 'OE', 'BP', 'SP'))
"""


def documents_retained_sql() -> str:
    return ("SELECT branch, i_id, from_iad_id, to_iad_id, location, effective_code, docs_retained FROM ("
            + animal_branches_sql() + ") b")


def animal_report_sql() -> str:
    """Reference query for the lines of the animal extract built outside a run (DuckDB over the raw tables)."""
    from herdrecon.functions.codes import FLAG_CODES_AFTER_TAG, FLAG_CODES_BEFORE_TAG

    def text(c: str) -> str:
        return f"NULLIF({c}, '')"

    def date(c: str) -> str:
        return f"upper(strftime({c}, '%d-%b-%Y'))"

    def sex(c: str) -> str:
        return (f"CASE WHEN {c} IN ('c','C','h','H','f') THEN 'F' "
                f"WHEN {c} IN ('B','b','ST','st','m') THEN 'M' ELSE {c} END")

    def changed(frm: str, to: str, shown: str | None = None) -> str:
        return f"CASE WHEN {frm} IS DISTINCT FROM {to} THEN {shown or frm} END"

    def flag(code: str) -> str:
        return f"CASE b.effective_code WHEN '{code}' THEN 'Yes' WHEN 'OR{code}' THEN 'OR' END"

    def passport(c: str) -> str:
        return f"NULLIF(substr({text(c)}, 2, 2), '')"

    def dam(c: str) -> str:
        return f"NULLIF(rtrim({text(c)}), '')"

    order = "', '".join(BRANCHES)
    fields = [
        "'SIACS2019079S' || ref.r || 'ani'", "'D'", "line_no", "'I'", "'S' || b.i_id", "2018",
        text("t.iad_location_code"), text("t.iad_eartag_no"), "b.list",
        "CASE WHEN b.list = 'AL1' THEN 'S1' WHEN b.list = 'ADD' THEN CASE WHEN f.iad_animal_seen = 'Y' "
        "THEN 'S1' ELSE 'S2' END ELSE 'S2' END",
        date("t.iad_dob"), text("t.iad_breed"), sex(text("t.iad_sex")), "NULL", text("t.iad_passport_version"),
        date("t.iad_date_moved_on"), date("t.iad_date_moved_off"), "NULL", date("t.iad_date_of_death"), "NULL",
        "NULL", text("t.iad_dam_ear_tag"), date("t.iad_first_calving_date"),
        "CASE WHEN f.iad_animal_seen = 'Y' THEN 'Yes' ELSE 'No' END",
        "CASE WHEN f.iad_dts = 'Y' THEN 'Yes' ELSE 'No' END",
        "CASE WHEN b.effective_code IS NULL THEN 'Yes' ELSE 'No' END",
        f"CASE WHEN b.list = 'AL1' AND {text('f.iad_location_code')} IS NOT DISTINCT FROM "
        f"{text('t.iad_location_code')} THEN 'Yes' ELSE 'No' END",
        "b.docs_retained", "NULL", "NULL",
        *[flag(c) for c in FLAG_CODES_BEFORE_TAG],
        "CASE WHEN substr(b.effective_code, 1, 3) IN ('TG1', 'TG2') THEN 'Yes' "
        "WHEN substr(b.effective_code, 3, 3) IN ('TG1', 'TG2') THEN 'OR' END",
        *[flag(c) for c in FLAG_CODES_AFTER_TAG],
        f"NULLIF(substr(translate(r.coma_text, '|' || chr(13) || chr(10), '   '), 1, {ANIMAL_COMMENT_WIDTH}), '')",
        changed(text("f.iad_eartag_no"), text("t.iad_eartag_no")),
        date(changed("f.iad_dob", "date_trunc('day', t.iad_dob)")),
        changed(text("f.iad_breed"), text("t.iad_breed")),
        changed(sex(text("f.iad_sex")), sex(text("t.iad_sex"))),
        changed(passport("f.iad_passport_version"), passport("t.iad_passport_version"),
                text("f.iad_passport_version")),
        date(changed("f.iad_date_moved_on", "t.iad_date_moved_on")),
        date(changed("f.iad_date_moved_off", "t.iad_date_moved_off")),
        "NULL",
        date(changed("f.iad_date_of_death", "t.iad_date_of_death")),
        changed(dam("f.iad_dam_ear_tag"), dam("t.iad_dam_ear_tag")),
        changed("b.location", text("t.iad_location_code")),
        "CASE WHEN b.list = 'AL2' AND f.iad_records_seen = 'Y' THEN 'Yes' END",
    ]
    line = " || '|' || ".join(_sql_field(e) for e in fields)
    return f"""
WITH ref AS (SELECT CAST(COALESCE(MAX(TRY_CAST(bcr_file_ref AS DECIMAL(38, 0))), 0) + 1 AS VARCHAR) AS r
             FROM delivery_ledger),
b AS (SELECT *, list_position(['{order}'], branch) AS branch_order FROM ({animal_branches_sql()})),
n AS (SELECT b.*, row_number() OVER (ORDER BY i_id, branch_order, from_iad_id, to_iad_id NULLS FIRST,
                                              effective_code NULLS FIRST, location NULLS FIRST) AS line_no
      FROM b)
SELECT 'A' AS file_type, line_no, {line} AS line
FROM n b JOIN animals f ON f.iad_id = b.from_iad_id LEFT JOIN animals t ON t.iad_id = b.to_iad_id
LEFT JOIN remarks r ON r.coma_id = f.iad_comm, ref
"""


def holding_lines_sql() -> str:
    """Reference query for the lines of the holding extract built outside a run."""
    fields = ["file_stem", "'D'", "line_no", "'I'", "'S' || i_id", "scheme_year"] + [
        "NULL" if f == "_null" else "'Yes'" if f == "_yes" else f for f in HOLDING_FIELDS[6:]]
    return ("SELECT 'H' AS file_type, line_no, " + " || '|' || ".join(_sql_field(e) for e in fields)
            + " AS line FROM (" + holding_report_sql() + ") h")
