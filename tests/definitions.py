"""Map each plan to the reference SQL query that defines its expected result."""

from eventweir.plans import (
    bookkeeping,
    curation,
    daily_runs,
    deliveries,
    engagement,
    ingest,
    metrics,
    operations,
    predictions,
    quality,
    streams,
)

REFERENCE_QUERIES = {
    daily_runs.transform_events_job: daily_runs.RUN_ROW_COUNTS_SQL,
    daily_runs.daily_run_newest_file: daily_runs.NEWEST_FILE_METRICS_SQL,
    daily_runs.incremental_run: daily_runs.INCREMENTAL_RUN_SQL,
    daily_runs.restart_after_stop: daily_runs.RESTARTED_RUNS_SQL,
    daily_runs.backfill_run_dates: daily_runs.BACKFILLED_EVENTS_SQL,
    daily_runs.enforced_run: daily_runs.ENFORCED_RUNS_SQL,
    daily_runs.record_quality_results: daily_runs.CHECKS_PER_RUN_SQL,
    daily_runs.audit_each_start: daily_runs.AUDITED_STARTS_SQL,
    daily_runs.restore_overwritten_files: daily_runs.RESTORED_FILES_SQL,
    ingest.scan_events_jsonl: ingest.SCANNED_EVENTS_SQL,
    ingest.quarantine_bad_lines: ingest.BAD_LINES_SQL,
    ingest.schema_drift_report: ingest.SCHEMA_DRIFT_SQL,
    ingest.typed_events: ingest.TYPED_EVENTS_SQL,
    ingest.parse_failures_by_file: ingest.PARSE_FAILURES_SQL,
    ingest.late_arrivals: ingest.LATE_ARRIVALS_SQL,
    ingest.event_date_mismatches: ingest.DATE_MISMATCHES_SQL,
    deliveries.pending_files: deliveries.PENDING_FILES_SQL,
    deliveries.manifest_insert_if_absent: deliveries.EXTENDED_MANIFEST_SQL,
    deliveries.redelivered_file_pairs: deliveries.FILE_PAIRS_SQL,
    deliveries.redelivery_groups: deliveries.FILE_GROUPS_SQL,
    curation.curated_events: curation.CURATED_EVENTS_SQL,
    curation.compact_by_event_date: curation.COMPACTED_EVENTS_SQL,
    curation.merge_new_events: curation.MERGED_EVENTS_SQL,
    curation.dropped_rows: curation.DROPPED_ROWS_SQL,
    curation.drop_causes_by_file: curation.DROP_CAUSES_SQL,
    curation.duplicate_conflicts: curation.DUPLICATE_CONFLICTS_SQL,
    curation.dedup_horizons: curation.DEDUP_HORIZONS_SQL,
    curation.quarantine_failing_rows: curation.FAILING_ROWS_SQL,
    metrics.daily_metrics: metrics.DAILY_METRICS_SQL,
    metrics.publish_daily_metrics: metrics.PUBLISHED_METRICS_SQL,
    metrics.metrics_by_run_date: metrics.METRICS_BY_RUN_DATE_SQL,
    metrics.daily_metrics_upsert: metrics.UPSERTED_METRICS_SQL,
    metrics.metrics_cube: metrics.METRICS_CUBE_SQL,
    metrics.metrics_week_over_week: metrics.WEEK_OVER_WEEK_SQL,
    metrics.metrics_overcount: metrics.OVERCOUNT_SQL,
    engagement.active_users: engagement.ACTIVE_USERS_SQL,
    engagement.session_summary: engagement.SESSION_SUMMARY_SQL,
    engagement.user_visits: engagement.USER_VISITS_SQL,
    engagement.top_communities: engagement.TOP_COMMUNITIES_SQL,
    engagement.signup_funnel: engagement.SIGNUP_FUNNEL_SQL,
    engagement.weekly_retention: engagement.WEEKLY_RETENTION_SQL,
    quality.quality_suite: quality.QUALITY_SUITE_SQL,
    quality.quality_suite_by_file: quality.CHECKS_PER_FILE_SQL,
    quality.quality_suite_other_table: quality.EVENTS_TABLE_CHECKS_SQL,
    quality.consistency_checks: quality.CONSISTENCY_CHECKS_SQL,
    quality.rule_driven_checks: quality.RULE_OUTCOMES_SQL,
    quality.learned_allowed_values: quality.LEARNED_VALUE_CHECKS_SQL,
    quality.disallowed_values: quality.DISALLOWED_VALUES_SQL,
    quality.composite_key_violations: quality.KEY_VIOLATIONS_SQL,
    quality.column_profile: quality.COLUMN_PROFILE_SQL,
    quality.event_mix_drift: quality.MIX_DRIFT_SQL,
    quality.defects_by_segment: quality.SEGMENT_DEFECTS_SQL,
    bookkeeping.audit_upsert: bookkeeping.UPDATED_AUDIT_SQL,
    bookkeeping.audit_constraint_violations: bookkeeping.START_VIOLATIONS_SQL,
    bookkeeping.bookkeeping_constraints: bookkeeping.TABLE_CONSTRAINTS_SQL,
    bookkeeping.quality_results_latest_attempt: bookkeeping.LATEST_ATTEMPTS_SQL,
    bookkeeping.newest_runs: bookkeeping.NEWEST_RUNS_SQL,
    bookkeeping.newest_check_results: bookkeeping.NEWEST_CHECK_RESULTS_SQL,
    bookkeeping.newest_run_stats: bookkeeping.NEWEST_RUN_STATS_SQL,
    bookkeeping.newest_processed_files: bookkeeping.NEWEST_PROCESSED_FILES_SQL,
    operations.run_overview: operations.RUN_OVERVIEW_SQL,
    operations.bookkeeping_gaps: operations.BOOKKEEPING_GAPS_SQL,
    operations.check_result_trend: operations.CHECK_TREND_SQL,
    operations.check_failure_streaks: operations.FAILURE_STREAKS_SQL,
    operations.drop_rate_thresholds: operations.DROP_RATE_REPLAY_SQL,
    operations.drop_rate_discrepancies: operations.DROP_RATE_DISCREPANCIES_SQL,
    operations.run_reliability: operations.RUN_RELIABILITY_SQL,
    operations.stuck_runs: operations.STUCK_RUNS_SQL,
    operations.feed_freshness: operations.FEED_FRESHNESS_SQL,
    operations.overwritten_runs: operations.OVERWRITTEN_RUNS_SQL,
    operations.concurrent_runs: operations.CONCURRENT_RUNS_SQL,
    operations.missing_run_dates: operations.MISSING_DATES_SQL,
    operations.output_folder_bytes: operations.FOLDER_BYTES_SQL,
    operations.orphaned_folders: operations.ORPHANED_FOLDERS_SQL,
    operations.fragmented_folders: operations.FRAGMENTED_FOLDERS_SQL,
    operations.storage_cost_trend: operations.COST_TREND_SQL,
    streams.stream_incremental_ingest: streams.INGESTED_FILES_SQL,
    streams.stream_daily_metrics: metrics.DAILY_METRICS_SQL,
    streams.stream_quality_windows: streams.QUALITY_WINDOWS_SQL,
    streams.stream_run_status: streams.RUN_STATUS_SQL,
    streams.stream_user_sessions: engagement.USER_VISITS_SQL,
    predictions.volume_baseline: predictions.VOLUME_BASELINE_SQL,
    predictions.output_size_model: predictions.OUTPUT_SIZE_SQL,
    predictions.volume_forecast: predictions.VOLUME_FORECAST_SQL,
}

# Nondeterministic columns that depend on the current time, randomness or the Parquet writer.
UNCHECKED_COLUMNS = {
    daily_runs.transform_events_job: ("curated_bytes", "metrics_bytes"),
    daily_runs.record_quality_results: ("created_at",),
    daily_runs.audit_each_start: ("run_id",),
}
