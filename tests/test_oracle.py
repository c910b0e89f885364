"""Each query against its reference SQL (DuckDB over the raw tables) at sf0.01."""

from __future__ import annotations

import pytest

from herdrecon import jobs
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
from herdrecon.sources import raw
from herdrecon.streaming import incremental as inc

from .conftest import assert_same_rows

CASES = {
    "tag_security_answer": (jobs.tag_security_answer, ins.TAG_SECURITY_ANSWER_SQL),
    "repeated_answers": (jobs.repeated_answers, ck.REPEATED_ANSWERS_SQL),
    "delivery_reconciliation": (jobs.delivery_reconciliation, ck.DELIVERY_RECONCILIATION_SQL),
    "paired_snapshots": (jobs.paired_snapshots, an.PAIRED_SNAPSHOTS_SQL),
    "lifecycle_lists": (jobs.lifecycle_lists, an.LIFECYCLE_LISTS_SQL),
    "late_additions": (jobs.late_additions, an.LATE_ADDITIONS_SQL),
    "field_differences": (jobs.field_differences, an.FIELD_DIFFERENCES_SQL),
    "normalized_sex": (jobs.normalized_sex, an.NORMALIZED_SEX_SQL),
    "animal_status_flags": (jobs.animal_status_flags, an.ANIMAL_STATUS_FLAGS_SQL),
    "clean_animals": (jobs.clean_animals, an.CLEAN_ANIMALS_SQL),
    "not_deleted_animals": (jobs.not_deleted_animals, an.NOT_DELETED_ANIMALS_SQL),
    "retention_marks": (jobs.retention_marks, an.RETENTION_MARKS_SQL),
    "coded_animals": (jobs.coded_animals, an.coded_animals_sql(fd.RESOLVE_OVERRIDES_SQL)),
    "code_flags": (jobs.code_flags, an.code_flags_sql(fd.RESOLVE_OVERRIDES_SQL)),
    "tag_multiplicity": (jobs.tag_multiplicity, an.TAG_MULTIPLICITY_SQL),
    "translated_findings": (jobs.translated_findings, fd.TRANSLATED_FINDINGS_SQL),
    "reportable_findings": (jobs.reportable_findings, fd.REPORTABLE_FINDINGS_SQL),
    "resolve_overrides": (jobs.resolve_overrides, fd.RESOLVE_OVERRIDES_SQL),
    "resolve_overrides_by_animal_id": (jobs.resolve_overrides_by_animal_id, fd.RESOLVE_OVERRIDES_BY_ANIMAL_ID_SQL),
    "unwaived_findings": (jobs.unwaived_findings, fd.UNWAIVED_FINDINGS_SQL),
    "remap_audit": (jobs.remap_audit, fd.REMAP_AUDIT_SQL),
    "value_profile": (jobs.value_profile, fd.VALUE_PROFILE_SQL),
    "eligible_inspections": (jobs.eligible_inspections, ins.ELIGIBLE_INSPECTIONS_SQL),
    "not_yet_sent": (jobs.not_yet_sent, ins.NOT_YET_SENT_SQL),
    "effort_hours": (jobs.effort_hours, ins.EFFORT_HOURS_SQL),
    "lead_inspector": (jobs.lead_inspector, ins.LEAD_INSPECTOR_SQL),
    "area_office_codes": (jobs.area_office_codes, ins.AREA_OFFICE_CODES_SQL),
    "referenced_comments": (jobs.referenced_comments, ins.REFERENCED_COMMENTS_SQL),
    "sanitized_comments": (jobs.sanitized_comments, ins.SANITIZED_COMMENTS_SQL),
    "answer_breaches": (jobs.answer_breaches, ins.ANSWER_BREACHES_SQL),
    "animals_seen_counts": (jobs.animals_seen_counts, ho.ANIMALS_SEEN_COUNTS_SQL),
    "records_checked_counts": (jobs.records_checked_counts, ho.RECORDS_CHECKED_COUNTS_SQL),
    "seen_with_findings_counts": (jobs.seen_with_findings_counts, ho.SEEN_WITH_FINDINGS_COUNTS_SQL),
    "gone_with_findings_counts": (jobs.gone_with_findings_counts, ho.GONE_WITH_FINDINGS_COUNTS_SQL),
    "batch_spine": (jobs.batch_spine, ho.BATCH_SPINE_SQL),
    "holding_contacts": (jobs.holding_contacts, ho.HOLDING_CONTACTS_SQL),
    "holding_compliance_rates": (jobs.holding_compliance_rates, ho.holding_compliance_rates_sql()),
    "queue_counts": (jobs.queue_counts, qo.QUEUE_COUNTS_SQL),
    "oldest_waiting": (jobs.oldest_waiting, qo.OLDEST_WAITING_SQL),
    "next_file_ref": (jobs.next_file_ref, qo.NEXT_FILE_REF_SQL),
    "discover_candidates": (jobs.discover_candidates, qo.DISCOVER_CANDIDATES_SQL),
    "stale_claims": (jobs.stale_claims, qo.STALE_CLAIMS_SQL),
    "repeated_deliveries": (jobs.repeated_deliveries, qo.REPEATED_DELIVERIES_SQL),
    "delivered_not_queued": (jobs.delivered_not_queued, qo.DELIVERED_NOT_QUEUED_SQL),
    "constraint_violations": (jobs.constraint_violations, au.CONSTRAINT_VIOLATIONS_SQL),
    "letter_after_lock": (jobs.letter_after_lock, au.LETTER_AFTER_LOCK_SQL),
    "step_history": (jobs.step_history, au.STEP_HISTORY_SQL),
    "latest_step": (jobs.latest_step, au.LATEST_STEP_SQL),
    "recent_errors": (jobs.recent_errors, au.RECENT_ERRORS_SQL),
    "pack_documents": (jobs.pack_documents, au.PACK_DOCUMENTS_SQL),
    "claim_next_batch": (jobs.claim_next_batch, qo.CLAIM_NEXT_BATCH_SQL),
    "recover_unfinished_batch": (jobs.recover_unfinished_batch, qo.RECOVER_UNFINISHED_BATCH_SQL),
    "auto_enqueue_candidates": (jobs.auto_enqueue_candidates, qo.AUTO_ENQUEUE_CANDIDATES_SQL),
    "acknowledge_delivery": (jobs.acknowledge_delivery, qo.ACKNOWLEDGE_DELIVERY_SQL),
    "batch_animals": (jobs.batch_animals, rp.BATCH_ANIMALS_SQL),
    "inspection_report": (jobs.inspection_report, rp.INSPECTION_REPORT_SQL),
    "holding_report": (jobs.holding_report, rp.holding_report_sql()),
    "animal_branches": (jobs.animal_branches, rp.animal_branches_sql()),
    "animal_report": (jobs.animal_report, rp.animal_report_sql()),
    "returns_extract_run": (jobs.returns_extract_run, pl.returns_extract_run_sql()),
    "incremental_returns_stream": (jobs.incremental_returns_stream, inc.INCREMENTAL_RETURNS_SQL),
    "documents_retained": (jobs.documents_retained, rp.documents_retained_sql()),
    "delimited_extract_lines": (jobs.delimited_extract_lines, rp.DELIMITED_INSPECTION_LINES_SQL),
    "overlapping_stays": (jobs.overlapping_stays, mo.OVERLAPPING_STAYS_SQL),
    "registered_as_of": (jobs.registered_as_of, mo.REGISTERED_AS_OF_SQL),
    "near_ear_tags": (jobs.near_ear_tags, ob.NEAR_EAR_TAGS_SQL),
    "observation_sessions": (jobs.observation_sessions, ob.OBSERVATION_SESSIONS_SQL),
    "dam_lineage": (jobs.dam_lineage, tracing.DAM_LINEAGE_SQL),
    "update_register": (jobs.update_register, upkeep.UPDATED_REGISTER_SQL),
    "delivery_sequence_faults": (jobs.delivery_sequence_faults, ck.DELIVERY_SEQUENCE_FAULTS_SQL),
    "load_raw_inputs": (jobs.load_raw_inputs, raw.load_raw_inputs_sql()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, spark, sf001, duck001):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck001.execute(sql).fetchall(), name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(name, spark, odd, duck_odd):
    """The small copy with nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck_odd.execute(sql).fetchall(), name)
