"""Compare every job that can be expressed in SQL against its reference query, run in DuckDB."""

import pytest

from scourline.plans.cleaning import (
    schedules,
)
from scourline.plans.cleaning import sql as cleaning_sql
from scourline.plans.delivery import extracts, queue, zones
from scourline.plans.delivery import sql as delivery_sql
from scourline.plans.diagnostics import findings, report, side_effects, structure
from scourline.plans.diagnostics import sql as diagnostics_sql
from scourline.plans.integrity import constraints, keys
from scourline.plans.integrity import sql as integrity_sql
from scourline.plans.logs import analysis
from scourline.plans.logs import sql as logs_sql
from scourline.plans.messages import checking, fields, routing
from scourline.plans.messages import sql as messages_sql
from scourline.plans.reshaping import audit_entries, combined, nested
from scourline.plans.reshaping import sql as reshaping_sql
from scourline.streaming import extract_streams, log_streams
from scourline.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    schedules.normalize_dates: cleaning_sql.NORMALIZED_DATES,
    findings.duplicate_rows: diagnostics_sql.DUPLICATE_ROWS,
    findings.duplicate_keys: diagnostics_sql.DUPLICATE_KEYS,
    findings.value_frequencies: diagnostics_sql.VALUE_FREQUENCIES,
    findings.format_profile: diagnostics_sql.FORMAT_PROFILE,
    findings.null_profile: diagnostics_sql.NULL_PROFILE,
    findings.case_variants: diagnostics_sql.CASE_VARIANTS,
    findings.whitespace_profile: diagnostics_sql.WHITESPACE_PROFILE,
    findings.malformed_emails: diagnostics_sql.MALFORMED_EMAILS,
    findings.rule_violation_counts: diagnostics_sql.RULE_VIOLATION_COUNTS,
    findings.list_length_histogram: diagnostics_sql.LIST_LENGTH_HISTOGRAM,
    findings.special_characters: diagnostics_sql.SPECIAL_CHARACTERS,
    findings.redundancy_profile: diagnostics_sql.REDUNDANCY_PROFILE,
    findings.recent_activity: diagnostics_sql.RECENT_ACTIVITY,
    findings.orphan_counts: diagnostics_sql.ORPHAN_COUNTS,
    findings.padded_key_count: diagnostics_sql.PADDED_KEY_COUNT,
    findings.coerced_join: diagnostics_sql.PADDED_KEY_MATCHES,
    report.diagnose_all: diagnostics_sql.FINDINGS_PER_DIAGNOSTIC,
    side_effects.change_audit: diagnostics_sql.CHANGE_AUDIT,
    side_effects.entity_conflicts: diagnostics_sql.ENTITY_CONFLICTS,
    structure.discover_dependencies: diagnostics_sql.DEPENDENCY_STRENGTHS,
    structure.discover_foreign_keys: diagnostics_sql.RANKED_PARENT_KEYS,
    keys.canonicalize_keys: integrity_sql.CANONICAL_ACCOUNT_KEYS,
    keys.repair_orphans: integrity_sql.REPAIRED_SALES,
    constraints.enforce_sales_constraints: integrity_sql.SALES_CONSTRAINT_VIOLATIONS,
    constraints.enforce_order_constraints: integrity_sql.ORDER_CONSTRAINT_OUTCOMES,
    constraints.enforce_article_constraints: integrity_sql.ARTICLE_CONSTRAINT_OUTCOMES,
    constraints.enforce_extract_constraints: integrity_sql.EXTRACT_CONSTRAINT_OUTCOMES,
    analysis.triage_logs: logs_sql.TRIAGED_LINES,
    analysis.cloud_task_outcomes: logs_sql.CLOUD_TASK_OUTCOMES,
    checking.validate_json: messages_sql.VALIDATED_EVENTS,
    checking.try_catch_steps: messages_sql.AMOUNTS_PER_ITEM,
    checking.dedupe_by_fingerprint: messages_sql.DUPLICATE_EVENT_GROUPS,
    checking.profile_json_schema: messages_sql.JSON_PROFILE,
    routing.route_messages: messages_sql.ROUTED_EVENTS,
    routing.lookup_enrich: messages_sql.ENRICHED_EVENTS,
    fields.normalize_timestamps: messages_sql.NORMALIZED_EVENT_TIMES,
    fields.conform_numbers: messages_sql.CONFORMED_AMOUNTS,
    fields.summarize_arrays: messages_sql.ITEM_SUMMARIES,
    fields.flatten_json: messages_sql.FLATTENED_EVENTS,
    nested.group_records: reshaping_sql.GROUPED_ORDER_LINES,
    nested.nest_matches: reshaping_sql.PAGED_CONTACT_SALES,
    nested.pack_lists: reshaping_sql.PACKED_PART_KEYS,
    combined.fan_in_people: reshaping_sql.ALL_PEOPLE,
    combined.denormalize: reshaping_sql.WIDE_ORDER_LINES,
    audit_entries.assign_batches: reshaping_sql.BATCHED_AUDIT_ENTRIES,
    audit_entries.switch_transform: reshaping_sql.AUDIT_ENTRIES_FOR_REVIEW,
    zones.publish_zones: delivery_sql.ZONE_LISTINGS,
    queue.archive_messages: delivery_sql.ARCHIVE_MANIFEST,
    extracts.ingest_extract_files: delivery_sql.CONTACTS_PER_FILE_FORMAT,
    extract_streams.stream_validate_sales: streaming_sql.SALES_DESTINATIONS,
    log_streams.stream_error_filter: streaming_sql.ERROR_RECORDS,
    log_streams.stream_hourly_log_counts: streaming_sql.HOURLY_LOG_COUNTS,
}

SKEW_SENSITIVE_JOBS = [
    findings.coerced_join,
    side_effects.entity_conflicts,
    keys.canonicalize_keys,
    keys.repair_orphans,
    constraints.enforce_sales_constraints,
    constraints.enforce_order_constraints,
    constraints.enforce_article_constraints,
    routing.lookup_enrich,
    nested.group_records,
    nested.nest_matches,
    nested.pack_lists,
    combined.denormalize,
    audit_entries.assign_batches,
]


def job_name(job):
    return job.__name__


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=job_name)
def test_matches_sql_with_edge_case_rows(spark, source, job):
    assert_matches_sql(job(spark, source), source, REFERENCE_SQL_BY_JOB[job])


@pytest.mark.parametrize("job", SKEW_SENSITIVE_JOBS, ids=job_name)
def test_matches_sql_with_hot_keys_and_broadcast_disabled(
    spark, source, as_if_large, job
):
    assert_matches_sql(job(spark, source), source, REFERENCE_SQL_BY_JOB[job])
