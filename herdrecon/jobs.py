"""One entry point per query: ``job(spark, base)`` reads the tables below ``base``.

Jobs that change state (queue, ledger, manifest) write the new version to a
fresh location below the shared work folder (``spark.checkpoint.dir``) and
return what they wrote; the input folder is never modified.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdrecon.context import RunContext
from herdrecon.operators import animals as an
from herdrecon.operators import audit as au
from herdrecon.operators import checks as ck
from herdrecon.operators import findings as fd
from herdrecon.operators import holdings as ho
from herdrecon.operators import inspections as ins
from herdrecon.operators import movements as mo
from herdrecon.operators import observations as ob
from herdrecon.operators import queue as qo
from herdrecon.plans import pipeline as pl
from herdrecon.plans import reports as rp
from herdrecon.plans import tracing, upkeep
from herdrecon.plans.export import delimited_lines, write_extract
from herdrecon.plans.state import persist_table, state_of
from herdrecon.session import fresh_path
from herdrecon.sources.raw import load_raw_inputs as _load_raw_inputs
from herdrecon.sources.tables import QUEUE_COLUMNS, Tables, load_tables

DEFAULT_CONTEXT = RunContext()


def _t(spark: SparkSession, base: str) -> Tables:
    return load_tables(spark, base)


def _staged(tables: Tables) -> rp.Batch:
    """The claimed batch's ids, animal rows and finding rows, written once to the work folder."""
    return rp.stage_batch(tables, persist_table)


def _context(tables: Tables, ctx: RunContext | None = None) -> RunContext:
    """Reports built outside a run take the batch number the next run would assign."""
    ctx = ctx or DEFAULT_CONTEXT
    if ctx.file_ref is None:
        ctx = ctx.with_file_ref(qo.next_file_ref(tables["delivery_ledger"]).first()["file_ref"])
    return ctx


# Findings -------------------------------------------------------------------------------------

def translated_findings(spark: SparkSession, base: str) -> DataFrame:
    return fd.translated_findings(_t(spark, base)["findings"]).select(*fd.FINDING_COLUMNS)


def reportable_findings(spark: SparkSession, base: str) -> DataFrame:
    return (fd.reportable_findings(fd.translated_findings(_t(spark, base)["findings"]))
            .select("cir_i_id", "cir_bov_eartag", "cir_code", "cir_domain", "cir_hh_field", "cir_location_code"))


def resolve_overrides(spark: SparkSession, base: str) -> DataFrame:
    f = _t(spark, base)["findings"]
    return fd.resolve_overrides(fd.reportable_findings(fd.translated_findings(f)))


def resolve_overrides_by_animal_id(spark: SparkSession, base: str) -> DataFrame:
    return fd.resolve_overrides_by_animal_id(_t(spark, base)["findings"])


def unwaived_findings(spark: SparkSession, base: str) -> DataFrame:
    return fd.unwaived_findings(_t(spark, base)["findings"])


def remap_audit(spark: SparkSession, base: str) -> DataFrame:
    return fd.remap_audit(_t(spark, base)["findings"])


def value_profile(spark: SparkSession, base: str) -> DataFrame:
    return fd.value_profile(_t(spark, base)["findings"])


# Animals --------------------------------------------------------------------------------------

def _pairs(spark: SparkSession, base: str) -> DataFrame:
    return an.pair_snapshots(_t(spark, base)["animals"])


def paired_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return _pairs(spark, base).select(
        F.col("f_iad_id").alias("from_iad_id"), F.col("t_iad_id").alias("to_iad_id"), "iad_i_id", "iad_seq_no",
        F.col("f_iad_eartag_no").alias("from_tag"), F.col("t_iad_eartag_no").alias("to_tag"))


def lifecycle_lists(spark: SparkSession, base: str) -> DataFrame:
    return an.with_lifecycle(_pairs(spark, base)).select(
        F.col("f_iad_id").alias("from_iad_id"), F.col("t_iad_id").alias("to_iad_id"), "list")


def field_differences(spark: SparkSession, base: str) -> DataFrame:
    d = an.field_changes(_pairs(spark, base))
    names = ["tag", "dob", "breed", "sex", "passport", "moved_on", "moved_off", "death", "dam_tag", "location"]
    return d.select(F.col("f_iad_id").alias("from_iad_id"), F.col("t_iad_id").alias("to_iad_id"),
                    *[F.col("diff_" + n).alias(n) for n in names])


def normalized_sex(spark: SparkSession, base: str) -> DataFrame:
    from herdrecon.functions.codes import normalize_sex
    return _t(spark, base)["animals"].select("iad_id", normalize_sex(F.col("iad_sex")).alias("sex"))


def animal_status_flags(spark: SparkSession, base: str) -> DataFrame:
    listed = an.with_lifecycle(_pairs(spark, base)).filter(F.col("list").isNotNull())
    return an.status_flags(listed).select(
        F.col("f_iad_id").alias("from_iad_id"), F.col("t_iad_id").alias("to_iad_id"),
        "list", "seen", "dts", "at_location", "record_type", "records")


def late_additions(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return an.late_additions(t["animals"], t["locations"]).select("iad_id", "iad_i_id", "location")


def coded_animals(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    resolved = fd.resolve_overrides(fd.reportable_findings(fd.translated_findings(t["findings"])))
    return an.coded_animals(an.observed(t["animals"]), resolved)


def code_flags(spark: SparkSession, base: str) -> DataFrame:
    return an.code_flags(coded_animals(spark, base))


def clean_animals(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return (an.clean_animals(an.observed(t["animals"]), fd.translated_findings(t["findings"]))
            .select("iad_id", "iad_i_id", "iad_eartag_no"))


def not_deleted_animals(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return (an.not_deleted_animals(an.observed(t["animals"]), t["findings"])
            .select("iad_id", "iad_i_id", "iad_eartag_no"))


def retention_marks(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    rows = an.observed(t["animals"]).select("iad_id", "iad_i_id", "iad_eartag_no", "iad_location_code")
    return an.retention_marks(rows, fd.translated_findings(t["findings"])).select("iad_id", "retained")


def tag_multiplicity(spark: SparkSession, base: str) -> DataFrame:
    return an.tag_multiplicity(_t(spark, base)["animals"])


# Inspections ----------------------------------------------------------------------------------

def eligible_inspections(spark: SparkSession, base: str) -> DataFrame:
    return ins.eligible(_t(spark, base)["inspections"]).select("i_id")


def not_yet_sent(spark: SparkSession, base: str, file_type: str = "H") -> DataFrame:
    t = _t(spark, base)
    return ins.not_yet_sent(t["inspections"].select("i_id"), t["delivery_ledger"], file_type)


def effort_hours(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ins.effort_hours(t["inspections"], t["animals"])


def lead_inspector(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ins.lead_inspector(t["inspections"], t["attendees"])


def area_office_codes(spark: SparkSession, base: str) -> DataFrame:
    return ins.area_office_codes(_t(spark, base)["packs"])


def tag_security_answer(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Answers that differ are also written to the work folder as a table, for whoever puts them right."""
    t = _t(spark, base)
    persist_table(ck.repeated_answers(t["answers"], t["inspection_queue"])
                  .filter(F.col("conflict") & (F.col("aq_id") == F.lit(ins.TAG_SECURITY_QUESTION))), "tag-answers")
    return ins.tag_security_answer(t["inspections"], t["answers"], strict)


def referenced_comments(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ins.referenced_comments(t["inspections"], t["remarks"])


def sanitized_comments(spark: SparkSession, base: str) -> DataFrame:
    return ins.sanitized_comments(_t(spark, base)["remarks"], ins.ANIMAL_COMMENT_WIDTH)


def answer_breaches(spark: SparkSession, base: str) -> DataFrame:
    return ins.answer_breaches(_t(spark, base)["answers"])


# Holdings -------------------------------------------------------------------------------------

def _counts(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ho.holding_counts(t["inspections"], t["animals"], t["findings"], t["delivery_ledger"])


def animals_seen_counts(spark: SparkSession, base: str) -> DataFrame:
    return ho.animals_seen_counts(_counts(spark, base))


def records_checked_counts(spark: SparkSession, base: str) -> DataFrame:
    return ho.records_checked_counts(_counts(spark, base))


def seen_with_findings_counts(spark: SparkSession, base: str) -> DataFrame:
    return ho.seen_with_findings_counts(_counts(spark, base))


def gone_with_findings_counts(spark: SparkSession, base: str) -> DataFrame:
    return ho.gone_with_findings_counts(_counts(spark, base))


def batch_spine(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return (ho.batch_spine(t["inspection_queue"], t["inspections"], t["packs"], t["locations"])
            .select("i_id", "bciq_file_ref", "ipbd_id", "location_code", "location_type", "main"))


def holding_compliance_rates(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    spine = ho.batch_spine(t["inspection_queue"], t["inspections"], t["packs"], t["locations"])
    batch = rp.stage_batch(t)
    counts = ho.holding_counts(t["inspections"], batch.animals, batch.findings, t["delivery_ledger"])
    return (ho.compliance_rates(spine, counts)
            .select("i_id", "ipbd_id", "location_code", "a1", "a2", "a3", "a4", "rate_seen", "rate_all"))


def holding_contacts(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ho.holding_contacts(t["locations"], t["contacts"]).select(
        "rl_i_id", "rl_location_code", *ho.CONTACT_FIELDS)


# Queue and ledger -----------------------------------------------------------------------------

def queue_counts(spark: SparkSession, base: str) -> DataFrame:
    return qo.queue_counts(_t(spark, base)["inspection_queue"])


def oldest_waiting(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return qo.oldest_waiting(_t(spark, base)["inspection_queue"], n).select("bciq_i_id", "created_date")


def next_file_ref(spark: SparkSession, base: str) -> DataFrame:
    return qo.next_file_ref(_t(spark, base)["delivery_ledger"])


def discover_candidates(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    t = _t(spark, base)
    return qo.discover_candidates(t["inspections"], t["locations"], t["delivery_ledger"], t["inspection_queue"], n)


def auto_enqueue_candidates(spark: SparkSession, base: str, n: int = 10, user: str = DEFAULT_CONTEXT.user,
                            now: _dt.datetime = DEFAULT_CONTEXT.run_ts) -> DataFrame:
    """Discover up to ``n`` candidates and queue them; a candidate without a pack still uses one of the n."""
    t = _t(spark, base)
    cands = qo.discover_candidates(t["inspections"], t["locations"], t["delivery_ledger"], t["inspection_queue"], n)
    change = qo.enqueue(cands, t["inspection_queue"], t["delivery_ledger"], t["packs"], user, now)
    outcomes = persist_table(change.outcomes, "auto_enqueue_outcomes")
    persist_table(change.queue, "queue")
    return outcomes


def claim_next_batch(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    t = _t(spark, base)
    ref = qo.next_file_ref(t["delivery_ledger"]).first()["file_ref"]
    return persist_table(qo.claim_batch(t["inspection_queue"], ref, n), "queue").select(*QUEUE_COLUMNS)


def recover_unfinished_batch(spark: SparkSession, base: str, file_ref: str | None = None) -> DataFrame:
    """Reset the interrupted batch (by default the latest claimed one) if it has manifest rows."""
    t = _t(spark, base)
    state = state_of(t)
    file_ref = file_ref or qo.latest_claimed_ref(state.queue)
    if file_ref is None:
        return state.queue.select(*QUEUE_COLUMNS)
    new_state, applied = qo.recover_batch(state, file_ref)
    if applied:
        persist_table(new_state.ledger, "ledger")
        persist_table(new_state.manifest, "manifest")
        return persist_table(new_state.queue, "queue").select(*QUEUE_COLUMNS)
    return state.queue.select(*QUEUE_COLUMNS)


def rollback_batch(spark: SparkSession, base: str, file_ref: str) -> DataFrame:
    t = _t(spark, base)
    state = state_of(t)
    new_state, applied = qo.rollback_batch(state, file_ref)
    if applied:
        persist_table(new_state.ledger, "ledger")
        persist_table(new_state.manifest, "manifest")
        return persist_table(new_state.queue, "queue").select(*QUEUE_COLUMNS)
    return state.queue.select(*QUEUE_COLUMNS)


def acknowledge_delivery(spark: SparkSession, base: str, file_ref: str | None = None,
                         run_ts: _dt.datetime = DEFAULT_CONTEXT.run_ts) -> DataFrame:
    """Acknowledge a batch (by default the latest one whose files were written)."""
    t = _t(spark, base)
    file_ref = file_ref or qo.latest_written_ref(t["batch_manifest"])
    if file_ref is None:
        return spark.createDataFrame([], t["delivery_ledger"].schema)
    return pl.acknowledge_delivery(t, file_ref, run_ts).new_ledger_rows


def stale_claims(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return qo.stale_claims(t["inspection_queue"], t["batch_manifest"])


def repeated_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return qo.repeated_deliveries(_t(spark, base)["delivery_ledger"])


def delivered_not_queued(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return qo.delivered_not_queued(t["delivery_ledger"], t["inspection_queue"])


# Reports and runs -----------------------------------------------------------------------------

def batch_animals(spark: SparkSession, base: str) -> DataFrame:
    """Staged animal rows of the claimed batch, with the number of staged findings on every row."""
    t = _t(spark, base)
    staged = _staged(t)
    animals, findings = staged.animals, staged.findings
    total = findings.agg(F.count(F.lit(1))).scalar()
    return animals.select("iad_id", "iad_i_id", "iad_direction", total.alias("batch_findings"))


def inspection_report(spark: SparkSession, base: str, ctx: RunContext | None = None) -> DataFrame:
    """The report's rows; its lines are written to the work folder."""
    t = _t(spark, base)
    ctx = _context(t, ctx)
    report = rp.inspection_report(t, rp.stage_batch(t), ctx)
    write_extract(_inspection_lines(report, ctx), fresh_path(spark, "inspection-lines"), in_line_order=True)
    return report


def _inspection_lines(report: DataFrame, ctx: RunContext) -> DataFrame:
    return delimited_lines(rp.inspection_field_frame(report), rp.INSPECTION_FIELDS, "I", date_pattern=ctx.date_format)


def delimited_extract_lines(spark: SparkSession, base: str, ctx: RunContext | None = None) -> DataFrame:
    t = _t(spark, base)
    ctx = _context(t, ctx)
    lines = _inspection_lines(rp.inspection_report(t, rp.stage_batch(t), ctx), ctx)
    write_extract(lines, fresh_path(spark, "inspection-lines"), in_line_order=True)
    return lines


def holding_report(spark: SparkSession, base: str, ctx: RunContext | None = None) -> DataFrame:
    t = _t(spark, base)
    return rp.holding_report(t, rp.stage_batch(t), _context(t, ctx))


def animal_branches(spark: SparkSession, base: str, ctx: RunContext | None = None) -> DataFrame:
    t = _t(spark, base)
    rows = rp.animal_branches(t, _staged(t), _context(t, ctx))
    return rows.select("branch", "list", "i_id", F.col("f_iad_id").alias("from_iad_id"),
                       F.col("t_iad_id").alias("to_iad_id"), "location", "code", "effective_code", "docs_retained")


def documents_retained(spark: SparkSession, base: str, ctx: RunContext | None = None) -> DataFrame:
    return animal_branches(spark, base, ctx).select("branch", "i_id", "from_iad_id", "to_iad_id", "location",
                                                    "effective_code", "docs_retained")


def animal_report(spark: SparkSession, base: str, ctx: RunContext | None = None) -> DataFrame:
    t = _t(spark, base)
    return rp.animal_lines(t, _staged(t), _context(t, ctx))


def returns_extract_run(spark: SparkSession, base: str, ctx: RunContext | None = None) -> DataFrame:
    return pl.returns_extract_run(_t(spark, base), ctx or DEFAULT_CONTEXT).summary


def run_metrics(spark: SparkSession, base: str, ctx: RunContext | None = None) -> DataFrame:
    """Row counts and seconds per stage of one extract run over ``base``."""
    return pl.returns_extract_run(_t(spark, base), ctx or DEFAULT_CONTEXT).metrics_table


def load_raw_inputs(spark: SparkSession, base: str) -> DataFrame:
    return _load_raw_inputs(spark, base).summary


def recent_errors(spark: SparkSession, base: str, now: _dt.datetime = DEFAULT_CONTEXT.run_ts) -> DataFrame:
    """Errors that earlier runs logged within the minute before ``now``, newest first."""
    return au.recent_errors(_t(spark, base)["error_log"], now)


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    return au.contact_constraint_violations(_t(spark, base)["contacts"])


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return au.pack_documents(t["inspections"], t["packs"], t["inspection_events"])


def step_history(spark: SparkSession, base: str) -> DataFrame:
    return au.step_history(_t(spark, base)["inspection_events"])


def latest_step(spark: SparkSession, base: str) -> DataFrame:
    return au.latest_step(_t(spark, base)["inspection_events"])


def letter_after_lock(spark: SparkSession, base: str, now: _dt.datetime = DEFAULT_CONTEXT.run_ts) -> DataFrame:
    return au.letter_after_lock(_t(spark, base)["inspection_events"], now)


def last_letter_after_last_lock(spark: SparkSession, base: str, now: _dt.datetime = DEFAULT_CONTEXT.run_ts) -> DataFrame:
    return au.last_letter_after_last_lock(_t(spark, base)["inspection_events"], now)


def incremental_returns_stream(spark: SparkSession, base: str, ctx: RunContext | None = None) -> DataFrame:
    """Drain the queue as a stream; each completed inspection with the batch that delivered it."""
    from herdrecon.streaming.incremental import incremental_returns
    return incremental_returns(spark, base, ctx or DEFAULT_CONTEXT)


# Checks before and after a run ----------------------------------------------------------------

def repeated_answers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ck.repeated_answers(t["answers"], t["inspection_queue"])


def delivery_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ck.delivery_reconciliation(t["inspection_queue"], t["delivery_ledger"], t["batch_manifest"], t["animals"])


def queue_preflight(spark: SparkSession, base: str) -> DataFrame:
    return ck.queue_preflight(_t(spark, base))


def office_compliance_summary(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ck.office_compliance_summary(t["inspections"], t["packs"], t["animals"], t["findings"])


def delivery_sequence_faults(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ck.delivery_sequence_faults(t["inspections"], t["inspection_queue"], t["batch_manifest"], t["delivery_ledger"])


# Movements, the register and observations -----------------------------------------------------

def overlapping_stays(spark: SparkSession, base: str) -> DataFrame:
    return mo.overlapping_stays(_t(spark, base)["movements"])


def registered_as_of(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return mo.registered_as_of(t["animals"], t["movements"])


def trace_exposure(spark: SparkSession, base: str, source: str = "100200301",
                   since: _dt.datetime = _dt.datetime(2018, 9, 1)) -> DataFrame:
    """What a disease at the holding ``source`` could have reached since then."""
    return tracing.trace_exposure(_t(spark, base)["movements"], source, since)


def dam_lineage(spark: SparkSession, base: str) -> DataFrame:
    return tracing.dam_lineage(_t(spark, base)["cattle_register"])


def update_register(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return upkeep.updated_register(t["cattle_register"], t["animals"], t["inspections"])


def near_ear_tags(spark: SparkSession, base: str) -> DataFrame:
    return ob.near_ear_tags(_t(spark, base)["animals"])


def observation_sessions(spark: SparkSession, base: str, gap_seconds: int = 1800) -> DataFrame:
    return ob.observation_sessions(_t(spark, base)["animals"], gap_seconds)


def animals_seen_by_period(spark: SparkSession, base: str) -> DataFrame:
    """The daily summaries are written; months and overall numbers come from them alone."""
    t = _t(spark, base)
    return ob.animals_seen_by_period(persist_table(ob.daily_sketches(t["animals"], t["packs"]), "daily-sketches"))
