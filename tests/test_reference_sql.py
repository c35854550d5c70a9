"""Every job that reference SQL can state is compared with it on the sf0.01 tables and on the
odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from tidemark.plans import landed_jobs as jobs
from tidemark.plans.reference_sql import by_query

JOBS = {
    "paged_scan": jobs.scan_pages,
    "page_unwrap": jobs.unwrap_pages,
    "run_total_count": jobs.run_count_report,
    "pending_pages": jobs.pending_page_report,
    "retry_until_complete": jobs.retry_round_report,
    "flatten_records": jobs.flat_records,
    "source_filter": jobs.active_item_report,
    "split_invalid": jobs.item_reasons,
    "full_address": jobs.full_addresses,
    "normalize_timestamps": jobs.item_versions,
    "pack_json_arrays": jobs.page_messages,
    "reject_summary": jobs.reject_counts,
    "repeated_items_per_run": jobs.repeated_items,
    "malformed_pages": jobs.malformed_page_report,
    "crawl_run_summary": jobs.crawl_run_report,
    "cursor_lookup": jobs.run_cursor_report,
    "cursor_advance": jobs.advanced_cursors,
    "crawl_to_topic": jobs.crawl_to_topic,
    "live_crawl": jobs.live_crawl,
    "parse_json_arrays": jobs.message_arrays,
    "explode_records": jobs.message_records,
    "expand_struct": jobs.expanded_records,
    "cast_columns": jobs.cast_record_ids,
    "cast_failure_report": jobs.cast_failure_counts,
    "malformed_messages": jobs.malformed_message_report,
    "repeated_messages": jobs.repeated_message_report,
    "message_roundtrip": jobs.message_round_trip,
    "publish_messages": jobs.republish_messages,
    "stream_source": jobs.stream_topic_backlog,
    "source_reconciliation": jobs.reconciliation_report,
    "registration_dashboard": jobs.registration_dashboard,
    "company_directory": jobs.company_report,
    "downtime_alerts": jobs.downtime_report,
    "withdrawal_alerts": jobs.withdrawal_report,
    "staging_append": jobs.staging_append_batches,
    "drop_columns": jobs.staging_without_id,
    "latest_per_key_per_batch": jobs.staging_latest_per_batch,
    "latest_per_key": jobs.staging_latest,
    "staging_batch_summary": jobs.staging_batch_report,
    "key_violations": jobs.key_violation_report,
    "incremental_filter": jobs.staged_since_cursor,
    "upsert": jobs.upsert_staged,
    "upsert_only_if_newer": jobs.upsert_staged_if_newer,
    "upsert_change_summary": jobs.upsert_actions,
    "stale_update_audit": jobs.stale_update_report,
    "null_overwrite_audit": jobs.null_overwrite_report,
    "incremental_upsert": jobs.incremental_upsert,
    "initial_full_load": jobs.initial_full_load,
    "staging_drain": jobs.drain_staging,
    "end_to_end_refresh": jobs.end_to_end_refresh,
    "create_tables": jobs.create_tables_report,
    "crawl_rejects": jobs.crawl_rejects,
    "stream_rejects": jobs.stream_rejects,
    "stream_batch_report": jobs.stream_batch_report,
    "crawl_fetch_report": jobs.crawl_fetch_report,
}

SQL = by_query()
CASES = [(name, folder) for name in JOBS if name in SQL for folder in ("sf0.01", "odd")]


@pytest.fixture(scope="module")
def cons():
    return {f: duck(data_dir(f)) for f in ("sf0.01", "odd")}


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_reference_sql(spark, cons, name, folder):
    df = JOBS[name](spark, data_dir(folder))
    assert_same(df, cons[folder], SQL[name], f"{name}@{folder}")
