"""Check that every deterministic query returns the same result as its reference SQL."""

import pytest

from tableferry.queries import (
    batches,
    connectors,
    copies,
    exports,
    filters,
    hierarchies,
    imports,
    runs,
    scans,
    streams,
    verification,
)
from tests.support import assert_matches_sql

QUERIES_AND_SQL = {
    scans.scan_table: scans.ALL_LINES_SQL,
    scans.scan_table_split: scans.ALL_LINES_SQL,
    scans.scan_parquet_directory: scans.ALL_LANDING_ROWS_SQL,
    scans.scan_catalog_path: scans.ALL_TASK_EVENTS_SQL,
    scans.project_all_view: scans.ALL_RUNS_SQL,
    scans.filter_sql: scans.LARGE_SUCCESSFUL_TASKS_SQL,
    scans.filter_blank: scans.ALL_TARGET_ROWS_SQL,
    scans.filter_compound: scans.ACTIVE_LANDING_ROWS_SQL,
    scans.filter_timestamp: scans.LANDING_ROWS_UNTIL_CUTOFF_SQL,
    scans.sink_parquet_overwrite: scans.LANDING_LINES_SQL,
    scans.sink_upsert: scans.UPSERTED_TARGET_SQL,
    scans.sink_bulk_upsert: scans.TARGET_WITH_SOURCE_ROWS_SQL,
    batches.sink_batch_rows: scans.ALL_LINES_SQL,
    batches.sink_batch_bytes: scans.ALL_TARGET_ROWS_SQL,
    batches.sink_retry: exports.ALL_SOURCE_ROWS_SQL,
    exports.export_table: exports.ALL_SOURCE_ROWS_SQL,
    exports.export_filtered: exports.ACTIVE_SOURCE_ROWS_SQL,
    exports.export_restart: exports.FOLDER_BEFORE_AND_AFTER_RERUN_SQL,
    exports.export_catalog_path: exports.ROWS_BY_TABLE_PATH_SQL,
    exports.export_resumable: exports.ALL_SOURCE_ROWS_SQL,
    exports.export_by_tenant: exports.TENANT_MANIFEST_SQL,
    exports.export_changed_days: exports.DAY_CHANGES_SQL,
    exports.export_sample: exports.SAMPLE_WITH_LINE_COUNTS_SQL,
    filters.export_expired_rows: filters.EXPIRED_ROWS_SQL,
    filters.filter_null_split: filters.ROWS_BY_PREDICATE_RESULT_SQL,
    filters.filter_scalar_functions: filters.ACTIVE_WEEKDAY_ROWS_SQL,
    filters.filter_json_members: filters.URGENT_API_ROWS_SQL,
    filters.filter_nested_values: filters.ROWS_WITH_LARGE_MEMBERS_SQL,
    filters.filter_semi_join: filters.GOLD_ROWS_WITH_LARGE_LINES_SQL,
    filters.filter_anti_join: filters.ROWS_WITHOUT_POSITIVE_LINES_SQL,
    filters.filter_not_in: filters.ROWS_NOT_IN_LISTS_SQL,
    filters.filter_scalar_subquery: filters.ROWS_ABOVE_MEAN_SQL,
    filters.filter_window_subquery: filters.LATEST_ROW_PER_TENANT_SQL,
    filters.filter_top_k: filters.LARGEST_AMOUNTS_SQL,
    filters.filter_set_ops: filters.ACTIVE_ROW_SETS_SQL,
    imports.import_table: imports.TARGET_AFTER_IMPORT_SQL,
    imports.import_filtered: imports.TARGET_AFTER_IMPORT_UNTIL_CUTOFF_SQL,
    imports.import_bulk_upsert: imports.TARGET_AFTER_IMPORT_SQL,
    imports.import_new_table: imports.LATEST_LANDED_SQL,
    imports.import_partial_columns: imports.TARGET_AFTER_PATCHES_SQL,
    imports.import_composite_key: imports.LINES_AFTER_IMPORT_SQL,
    imports.import_newer_only: imports.TARGET_AFTER_NEWER_WRITES_SQL,
    imports.import_missing_only: imports.TARGET_AFTER_INSERT_ONLY_SQL,
    imports.import_partition_folders: imports.TARGET_AFTER_SELECTED_DAYS_SQL,
    imports.import_daily_drops: imports.TARGET_AFTER_DAILY_DROPS_SQL,
    imports.import_mixed_schemas: imports.TARGET_AFTER_ROWS_AND_PATCHES_SQL,
    imports.import_dry_run: imports.IMPORT_EFFECTS_SQL,
    imports.import_key_conflicts: imports.KEYS_IN_SEVERAL_VERSIONS_SQL,
    imports.import_undo: imports.UNDO_ROWS_SQL,
    imports.import_text_values: imports.TARGET_AFTER_TEXT_IMPORT_SQL,
    imports.import_text_quarantine: imports.QUARANTINED_TEXT_SQL,
    copies.copy_round_trip: copies.TARGET_AFTER_FILTERED_COPY_SQL,
    copies.copy_all_types: copies.TYPED_ROWS_WITH_SORTED_ENTRIES_SQL,
    copies.copy_incremental: copies.TARGET_AFTER_INCREMENT_SQL,
    copies.copy_repair: copies.ROWS_TO_REPAIR_SQL,
    copies.copy_related_tables: copies.NORTHERN_TENANT_TOTALS_SQL,
    copies.copy_many_tables: copies.TABLE_SIZES_SQL,
    connectors.copy_native_connector: exports.ALL_SOURCE_ROWS_SQL,
    copies.copy_catch_up: copies.SOURCE_ROWS_AT_CUT_OVER_SQL,
    batches.write_batches_by_rows: batches.ROW_LIMITED_BATCHES_SQL,
    batches.write_batches_by_bytes: batches.BYTE_LIMITED_BATCHES_SQL,
    batches.write_with_retry: batches.RETRIED_BATCHES_SQL,
    runs.run_entry_point: runs.CALL_OUTCOMES_SQL,
    runs.rows_written_total: runs.ROWS_WRITTEN_PER_JOB_SQL,
    runs.rows_written_by_run: runs.RUN_TOTALS_SQL,
    runs.rows_written_progress: runs.PROGRESS_REPORTS_SQL,
    verification.verify_row_diff: verification.ROW_DIFFERENCES_SQL,
    verification.verify_column_profile: verification.COLUMN_PROFILES_SQL,
    verification.verify_missing_ranges: verification.MISSING_ID_RANGES_SQL,
    verification.verify_references: verification.DANGLING_REFERENCES_SQL,
    hierarchies.export_with_ancestors: hierarchies.ACTIVE_ROWS_WITH_ANCESTORS_SQL,
    hierarchies.export_with_descendants: hierarchies.BLOCKED_ROWS_WITH_DESCENDANTS_SQL,
    hierarchies.import_parents_first: hierarchies.IMPORT_WAVES_SQL,
    streams.stream_import_upsert: imports.TARGET_AFTER_NEWER_WRITES_SQL,
    streams.stream_export_changes: streams.DISTINCT_ACTIVE_WRITES_SQL,
    streams.stream_import_routing: streams.ROUTING_OUTCOMES_SQL,
    streams.stream_import_child_rows: streams.LINES_WRITTEN_OR_WAITING_SQL,
    streams.stream_landing_lag: streams.LANDING_LAG_SQL,
    streams.stream_rows_written: streams.ROWS_PER_PERIOD_SQL,
    streams.stream_run_stalls: streams.RUN_STALLS_SQL,
}


@pytest.mark.parametrize("query", QUERIES_AND_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, QUERIES_AND_SQL[query])
