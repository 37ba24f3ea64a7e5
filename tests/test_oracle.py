"""Every query with reference SQL returns exactly the SQL's rows (as multisets)."""

import os

import pytest

from compare import assert_same
from tidemark.plans import history, jobs, quality, repairs, reports, summaries

PAIRS = [
    (quality.batch_counts, quality.BATCH_COUNTS_SQL),
    (quality.quarantine_gate, quality.QUARANTINE_GATE_SQL),
    (quality.valid_rows, quality.VALID_ROWS_SQL),
    (quality.rows_failing_rule, quality.ROWS_FAILING_NAME_FORMAT_SQL),
    (quality.rule_failure_stats, quality.RULE_FAILURE_STATS_SQL),
    (quality.duplicate_keys_in_batch, quality.DUPLICATE_KEYS_IN_BATCH_SQL),
    (quality.batch_quality_trend, quality.BATCH_QUALITY_TREND_SQL),
    (quality.late_batches, quality.LATE_BATCHES_SQL),
    (quality.landing_inventory, quality.LANDING_INVENTORY_SQL),
    (quality.row_payload, quality.ROW_PAYLOAD_SQL),
    (quality.quarantine_records, quality.QUARANTINE_RECORDS_SQL),
    (history.classify_changes, history.CLASSIFY_CHANGES_SQL),
    (history.scd2_history, history.SCD2_HISTORY_SQL),
    (history.scd2_tracked_columns, history.SCD2_TRACKED_NAME_SQL),
    (history.active_versions, history.ACTIVE_VERSIONS_SQL),
    (history.closed_versions, history.CLOSED_VERSIONS_SQL),
    (history.history_as_of, history.HISTORY_AS_OF_SQL),
    (history.version_churn, history.VERSION_CHURN_SQL),
    (history.returning_keys, history.RETURNING_KEYS_SQL),
    (history.deleted_keys, history.DELETED_KEYS_SQL),
    (history.operation_log, history.OPERATION_LOG_SQL),
    (history.operation_log_by_commit, history.OPERATION_LOG_BY_COMMIT_SQL),
    (history.noop_updates, history.NOOP_UPDATES_SQL),
    (reports.errors_by_rule, reports.ERRORS_BY_RULE_SQL),
    (reports.errors_by_run, reports.ERRORS_BY_RUN_SQL),
    (reports.distinct_rules, reports.DISTINCT_RULES_SQL),
    (reports.errors_by_batch, reports.ERRORS_BY_BATCH_SQL),
    (reports.quarantine_dedup, reports.QUARANTINE_DEDUP_SQL),
    (reports.quarantine_reruns, reports.QUARANTINE_RERUNS_SQL),
    (reports.quarantine_payload_rows, reports.QUARANTINE_PAYLOAD_ROWS_SQL),
    (reports.current_duplicate_ids, reports.CURRENT_DUPLICATE_IDS_SQL),
    (reports.ordered_views, reports.ORDERED_VIEWS_SQL),
    (quality.annotate_errors, quality.ANNOTATE_ERRORS_SQL),
    (quality.landing_scan, quality.LANDING_SCAN_SQL),
    (quality.latest_batch_scan, quality.LATEST_FULL_BATCH_SCAN_SQL),
    (jobs.land_batch_job, jobs.LAND_BATCH_SQL),
    (jobs.publish_quarantine, jobs.PUBLISH_QUARANTINE_SQL),
    (jobs.append_quarantine, jobs.APPEND_QUARANTINE_SQL),
    (repairs.restore_table_job, repairs.RESTORED_TABLE_SQL),
    (repairs.reprocess_quarantine_job, repairs.REPROCESSED_TABLE_SQL),
    (repairs.quarantine_retention, repairs.RETAINED_QUARANTINE_SQL),
    (repairs.quarantine_repairs, repairs.QUARANTINE_REPAIRS_SQL),
    (summaries.load_forecast, summaries.LOAD_FORECAST_SQL),
]

# Loads refuse a source that repeats a key; the odd tables repeat keys in every batch.
LOAD_PAIRS = [
    (jobs.full_load, jobs.FULL_LOAD_SQL),
    (jobs.upsert, jobs.UPSERT_SQL),
    (jobs.changes_from_full_load, jobs.CHANGES_FROM_FULL_LOAD_SQL),
    (jobs.changes_from_upsert, jobs.CHANGES_FROM_UPSERT_SQL),
    (jobs.publish_clean, jobs.PUBLISH_CLEAN_SQL),
    (jobs.full_load_job, jobs.FULL_LOAD_JOB_SQL),
    (jobs.partial_load_job, jobs.PARTIAL_LOAD_JOB_SQL),
    (jobs.replica_full_load_job, jobs.FULL_LOAD_SQL),
    (jobs.replica_batch_scan, jobs.NEWEST_PUBLISHED_BATCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    assert_same(query(spark, tables), tables, sql)


@pytest.mark.parametrize("query,sql", LOAD_PAIRS, ids=[q.__name__ for q, _ in LOAD_PAIRS])
def test_loads_match_reference_sql(spark, data_root, query, sql):
    tables = os.path.join(data_root, "sf0.01")
    assert_same(query(spark, tables), tables, sql)


def test_loads_refuse_repeated_keys(spark, data_root):
    from tidemark.operators.loads import DuplicateKeyError

    with pytest.raises(DuplicateKeyError):
        jobs.full_load(spark, os.path.join(data_root, "odd"))
