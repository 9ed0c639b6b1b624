"""Compare every job that produces an exact result against its reference SQL query."""

import pytest

from tablewake.jobs import (
    cards,
    cards_sql,
    catalog,
    catalog_sql,
    changelog,
    changelog_sql,
    drift,
    drift_sql,
    loads,
    loads_sql,
    planning,
    planning_sql,
    projects,
    projects_sql,
    replicas,
    replicas_sql,
    statements,
    statements_sql,
    syncs,
    syncs_sql,
    text_zone,
    text_zone_sql,
)
from tablewake.operators.skew import MIN_SLICE_ROWS
from tablewake.sinks.replica import BUCKET_ROWS_CONF, COMPACTION_MIN_ROWS_CONF
from tests.support import assert_matches_sql, configured

EXPECTED_SQL = {
    cards.sync_filtered_query_from_log: cards_sql.ACTIVE_CARD_BATCHES,
    cards.sync_log_after_live_load: cards_sql.CURRENT_CARDS,
    cards.sync_log_by_range: cards_sql.LOG_RANGE_PROGRESS,
    catalog.discover_candidate_keys: catalog_sql.MINIMAL_UNIQUE_SETS,
    catalog.discover_keys: catalog_sql.TABLE_KEYS,
    catalog.include_captured_sources: catalog_sql.CAPTURED_SOURCE_OUTCOMES,
    catalog.refresh_source_catalog: catalog_sql.REGISTRY_OUTCOMES,
    catalog.source_inventory: catalog_sql.TABLE_STRATEGIES,
    catalog.store_key_choices: catalog_sql.REGISTRY_AFTER_CHOICES,
    catalog.validate_definitions: catalog_sql.DEFINITION_PROBLEMS,
    catalog.validate_keys: catalog_sql.KEY_VIOLATIONS,
    changelog.all_changes: changelog_sql.CHANGES_IN_RANGE,
    changelog.catch_up_in_rounds: changelog_sql.CATCH_UP_PROGRESS,
    changelog.changes_from_lsn: changelog_sql.NUMBERED_PENDING_CHANGES,
    changelog.log_bounds: changelog_sql.CONSUMER_STATES,
    changelog.log_column_changes: changelog_sql.CHANGED_VALUES,
    changelog.log_integrity_check: changelog_sql.CONTRADICTORY_ENTRIES,
    changelog.log_row_history: changelog_sql.EMPLOYEE_VERSIONS,
    changelog.mirror_log_to_replica: changelog_sql.CURRENT_EMPLOYEES,
    changelog.net_changes: changelog_sql.NET_CHANGES_IN_RANGE,
    changelog.prune_change_log: changelog_sql.PRUNED_BASE,
    changelog.sync_change_log: changelog_sql.NET_CHANGE_BATCHES,
    changelog.sync_log_definition: changelog_sql.LOG_DEFINITION_PROGRESS,
    drift.column_change_profile: drift_sql.COLUMN_CHANGE_COUNTS,
    drift.diff_keyless_table: drift_sql.KEYLESS_COPY_COUNTS,
    drift.locate_drift_ranges: drift_sql.DIFFERING_RANGES,
    drift.merchant_changes: drift_sql.MERCHANT_DIFFERENCES,
    drift.publish_deletes: drift_sql.DELETED_KEYS,
    drift.reconcile_daily_totals: drift_sql.DAILY_CONTROL_TOTALS,
    drift.repair_replica_drift: drift_sql.REPAIR_BATCH,
    loads.full_load_tables: loads_sql.LOADED_TABLES,
    loads.full_load_with_cursor: loads_sql.FIRST_LOAD_WITH_CURSOR,
    loads.reseed_table: loads_sql.REPLICA_AFTER_RESTART,
    loads.write_landing_csv: loads_sql.DELIMITED_ROUND_TRIP,
    planning.forecast_change_volume: planning_sql.HOURLY_FORECAST,
    projects.mirror_delimited_zone: projects_sql.DELIMITED_ZONE_REPLICAS,
    projects.reload_for_outside_consumer: projects_sql.BATCHES_AFTER_RELOAD,
    replicas.append_keyless_replica: replicas_sql.KEYLESS_APPENDS,
    replicas.apply_deletes: replicas_sql.LOAD_WITH_DELETES,
    replicas.apply_inserts: replicas_sql.LOAD_WITH_INSERTS,
    replicas.apply_updates: replicas_sql.LOAD_WITH_UPDATES,
    replicas.apply_upserts: replicas_sql.UPSERTED_TXNS,
    replicas.batch_effect_report: replicas_sql.BATCH_EFFECTS,
    replicas.branch_totals_by_batch: replicas_sql.BRANCH_TOTALS_PER_BATCH,
    replicas.compact_landing_batches: replicas_sql.COMPACTED_BATCH,
    replicas.landing_status: replicas_sql.BATCH_STATUS,
    replicas.merge_batch_into_replica: replicas_sql.NEWEST_BATCH_EFFECTS,
    replicas.rejected_account_rows: replicas_sql.REJECTED_ACCOUNT_ROWS,
    replicas.replica_as_of_batch: replicas_sql.ACCOUNTS_AS_OF_BATCH,
    replicas.replica_change_feed: replicas_sql.ACCOUNT_CHANGE_IMAGES,
    replicas.replica_history: replicas_sql.ACCOUNT_VERSIONS,
    replicas.replica_orphan_check: replicas_sql.ORPHANED_PAYMENTS,
    replicas.replica_spend_report: replicas_sql.DAILY_SPEND,
    statements.capture_delete: statements_sql.PURGE_ENTRIES,
    statements.capture_insert: statements_sql.OFFER_OUTCOMES,
    statements.capture_statements: statements_sql.SALARY_REVISION_READINGS,
    statements.capture_update: statements_sql.EXPIRY_ENTRIES,
    syncs.mirror_delimited_table: syncs_sql.CURRENT_MERCHANTS,
    syncs.mirror_flat_files: syncs_sql.CURRENT_TXNS,
    syncs.mirror_source_to_replica: syncs_sql.STAMP_SYNCED_REPLICA,
    syncs.source_cursors: syncs_sql.CURSORS_PER_RUN,
    syncs.sync_audit_columns: syncs_sql.AUDIT_COLUMN_BATCHES,
    syncs.sync_comparison_mode: syncs_sql.COMPARISON_BATCHES,
    syncs.sync_condition_mode: syncs_sql.CONDITION_BATCHES,
    syncs.sync_created_only: syncs_sql.CREATED_ONLY_BATCHES,
    syncs.sync_only_insert_mode: syncs_sql.ONLY_INSERT_BATCHES,
    syncs.sync_resume_after_stop: syncs_sql.PAYMENT_TOTALS_PER_BATCH,
    syncs.sync_table_list: syncs_sql.TABLE_LIST_PROGRESS,
    syncs.sync_with_lookback: syncs_sql.LOOKBACK_BATCHES,
    text_zone.apply_csv_landing: text_zone_sql.CONTACT_REPLICAS,
    text_zone.landing_sequence_audit: text_zone_sql.SEQUENCE_AUDIT,
    text_zone.quarantine_csv_records: text_zone_sql.REJECTED_RECORDS,
    text_zone.read_landing_csv: text_zone_sql.VALID_RECORDS,
    text_zone.schema_drift_report: text_zone_sql.HEADER_DRIFT,
}
parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), EXPECTED_SQL[job], data_dir)


@parametrize_jobs
def test_matches_sql_on_distorted_tables_with_skew_splitting_bucketing_and_compaction(
    spark, distorted_dir, job
):
    with configured(
        spark, {MIN_SLICE_ROWS: 20, COMPACTION_MIN_ROWS_CONF: 0, BUCKET_ROWS_CONF: 200}
    ):
        assert_matches_sql(job(spark, distorted_dir), EXPECTED_SQL[job], distorted_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), EXPECTED_SQL[job], empty_dir)
