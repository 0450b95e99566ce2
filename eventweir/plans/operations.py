"""Operational reports on feed health, incidents, data gaps and storage cost."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import check_history, run_history, storage
from eventweir.plans import sql_fragments as sql
from eventweir.sources.tables import load

THRESHOLDS_PCT = (1, 2, 5, 10)

_RUN_METADATA_TABLES = ("run_audit", "run_stats", "quality_results", "processed_files")
_DURATION = "(epoch_us(finished_at) - epoch_us(started_at)) / 1e6"


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its audit status, statistics, check results and manifest flag."""
    return run_history.summarize_runs(
        *[load(spark, data_dir, table) for table in _RUN_METADATA_TABLES]
    )


RUN_OVERVIEW_SQL = f"""
SELECT run_id, dag_id, status, {_DURATION} AS duration_s, input_rows, curated_rows,
       coalesce(checks, 0) AS checks_run, coalesce(failures, 0) AS checks_failed,
       run_id IN (SELECT run_id FROM processed_files) AS in_manifest
FROM run_audit LEFT JOIN run_stats USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS checks, count(*) FILTER (NOT passed) AS failures
           FROM {sql.LATEST_RESULTS} GROUP BY ALL) USING (run_id)
"""


def bookkeeping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with inconsistent metadata, such as when a job fails between writes.

    Returns one row per run and `issue`: a successful run missing its manifest row, statistics or
    checks; any other run that has a manifest row or statistics; or a file processed more than once.
    """
    return run_history.find_metadata_inconsistencies(
        *[load(spark, data_dir, table) for table in _RUN_METADATA_TABLES]
    )


BOOKKEEPING_GAPS_SQL = f"""
FROM (SELECT run_id, dag_id, unnest([
    CASE WHEN status = 'SUCCESS' AND NOT in_manifest THEN 'no_manifest' END,
    CASE WHEN status = 'SUCCESS' AND input_rows IS NULL THEN 'no_stats' END,
    CASE WHEN status = 'SUCCESS' AND checks_run < 5 THEN 'missing_checks' END,
    CASE WHEN status <> 'SUCCESS' AND input_rows IS NOT NULL THEN 'stats_without_success' END,
    CASE WHEN status <> 'SUCCESS' AND in_manifest THEN 'manifest_without_success' END,
    CASE WHEN runs_of_file > 1 THEN 'file_run_twice' END]) AS issue
  FROM ({RUN_OVERVIEW_SQL})
  LEFT JOIN (SELECT run_id, count(*) OVER (PARTITION BY raw_file) AS runs_of_file
             FROM run_stats) USING (run_id))
WHERE issue IS NOT NULL
"""


def check_result_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily pass rate and worst observed value for each quality check."""
    return check_history.daily_trend(load(spark, data_dir, "quality_results"))


CHECK_TREND_SQL = rf"""
SELECT created_at::DATE AS check_date, check_name, count(*) AS runs,
       count(*) FILTER (NOT passed) AS failed_runs, avg(passed::INT) AS pass_rate,
       max(try_cast(regexp_extract(split_part(details, '=', 2), '^[0-9]+(\.[0-9]+)?') AS DOUBLE))
           AS worst_observed
FROM {sql.LATEST_RESULTS} GROUP BY ALL
"""


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents: two or more consecutive failures of the same check in a feed.

    A streak is `ongoing` until that check passes again.
    """
    return check_history.failure_streaks(
        load(spark, data_dir, "quality_results"), load(spark, data_dir, "run_audit")
    )


FAILURE_STREAKS_SQL = f"""
WITH series AS (
    SELECT dag_id, check_name, run_id, passed,
           row_number() OVER (PARTITION BY dag_id, check_name ORDER BY started_at, run_id) AS place,
           count(*) OVER (PARTITION BY dag_id, check_name) AS results
    FROM {sql.LATEST_RESULTS} JOIN run_audit USING (run_id)
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY dag_id, check_name ORDER BY place) AS streak
    FROM series WHERE NOT passed
)
SELECT dag_id, check_name, arg_min(run_id, place) AS first_run_id,
       arg_max(run_id, place) AS last_run_id, count(*) AS runs, max(place) = results AS ongoing
FROM failures GROUP BY dag_id, check_name, streak, results HAVING count(*) >= 2
"""


def drop_rate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the drop-rate check against past runs at several thresholds."""
    return check_history.replay_drop_rate(
        load(spark, data_dir, "run_stats"), THRESHOLDS_PCT
    )


DROP_RATE_REPLAY_SQL = f"""
SELECT dt, threshold_pct, count(*) AS runs, count(*) FILTER (fails) AS failed_runs,
       count(*) FILTER (input_rows <= 0) AS empty_runs,
       coalesce(sum(curated_rows) FILTER (fails), 0)::BIGINT AS withheld_rows
FROM (SELECT *, input_rows <= 0
                OR 100 * (input_rows - curated_rows) > threshold_pct * input_rows AS fails
      FROM run_stats, unnest({list(THRESHOLDS_PCT)}) thresholds(threshold_pct))
GROUP BY ALL
"""


def drop_rate_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose recorded drop rate does not match their recorded row counts.

    The two come from different attempts, so the check result does not apply to the stored data.
    """
    return check_history.drop_rate_discrepancies(
        load(spark, data_dir, "quality_results"), load(spark, data_dir, "run_stats")
    )


DROP_RATE_DISCREPANCIES_SQL = rf"""
SELECT run_id, raw_file, passed,
       try_cast(regexp_extract(split_part(details, '=', 2), '^\d+(\.\d+)?') AS DOUBLE)
           AS checked_pct,
       CASE WHEN input_rows > 0 THEN 100 * greatest(input_rows - curated_rows, 0) / input_rows END
           AS counted_pct
FROM {sql.LATEST_RESULTS} JOIN run_stats USING (run_id)
WHERE check_name = 'drop_rate_guardrail'
  AND (abs(checked_pct - counted_pct) > 0.01 OR (checked_pct IS NULL) <> (counted_pct IS NULL))
"""


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's monthly success rate and run duration percentiles."""
    return run_history.compute_reliability(load(spark, data_dir, "run_audit"))


RUN_RELIABILITY_SQL = f"""
SELECT * EXCLUDE (times), succeeded / nullif(succeeded + failed, 0) AS success_rate,
       times[(len(times) + 1) // 2] AS median_s, times[(95 * len(times) + 99) // 100] AS p95_s
FROM (SELECT dag_id, date_trunc('month', started_at)::DATE AS month_start, count(*) AS runs,
             count(*) FILTER (status = 'SUCCESS') AS succeeded,
             count(*) FILTER (status = 'FAILED') AS failed,
             list_sort(list({_DURATION})
                       FILTER (status = 'SUCCESS' AND finished_at >= started_at)) AS times
      FROM {sql.AUDIT} GROUP BY ALL)
"""


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs stuck in RUNNING for over 24 hours and flag whether their file was processed.

    Age is relative to the latest start time in the table, so results for a snapshot do not depend
    on when it is queried.
    """
    return run_history.find_stuck_runs(
        load(spark, data_dir, "run_audit"), load(spark, data_dir, "processed_files")
    )


STUCK_RUNS_SQL = """
SELECT run_id, dag_id, age_hours, raw_file,
       coalesce(raw_file IN (SELECT raw_file FROM processed_files), false) AS file_processed
FROM (SELECT *, (epoch_us(max(started_at) OVER ()) - epoch_us(started_at)) / 3.6e9 AS age_hours,
             string_split(raw_path, '/')[-1] AS raw_file
      FROM run_audit)
WHERE status = 'RUNNING' AND age_hours > 24
"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time since each feed last succeeded. A stopped feed triggers no other alert."""
    return run_history.compute_freshness(load(spark, data_dir, "run_audit"))


FEED_FRESHNESS_SQL = f"""
SELECT dag_id, last_success_at,
       count(*) FILTER (status = 'FAILED' AND (started_at > last_success_at) IS NOT FALSE)
           AS failures_since,
       (epoch_us(newest) - epoch_us(last_success_at)) / 3.6e9 AS age_hours,
       (age_hours > 48) IS NOT FALSE AS stale
FROM (SELECT *, max(started_at) OVER () AS newest,
             max(started_at) FILTER (status = 'SUCCESS') OVER feed AS last_success_at
      FROM {sql.AUDIT} WINDOW feed AS (PARTITION BY dag_id))
GROUP BY dag_id, last_success_at, newest
"""


def overwritten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs whose output was overwritten by a later run of a different file."""
    return run_history.find_overwritten_runs(
        load(spark, data_dir, "run_audit"), load(spark, data_dir, "run_stats")
    )


OVERWRITTEN_RUNS_SQL = """
SELECT run_id, dag_id, curated_path, first(run_id) OVER newest AS owner_run_id,
       curated_rows AS lost_rows
FROM run_audit LEFT JOIN run_stats USING (run_id)
WHERE status = 'SUCCESS' AND finished_at IS NOT NULL AND raw_path IS NOT NULL
  AND curated_path IS NOT NULL
WINDOW newest AS (PARTITION BY dag_id, curated_path ORDER BY finished_at DESC, run_id DESC)
QUALIFY raw_path <> first(raw_path) OVER newest
"""


def concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that wrote to the same curated folder concurrently."""
    return run_history.find_concurrent_runs(load(spark, data_dir, "run_audit"))


CONCURRENT_RUNS_SQL = """
WITH runs AS (FROM run_audit WHERE finished_at > started_at)
SELECT one.run_id, dag_id, curated_path, count(*) AS overlapping_runs
FROM runs one JOIN runs other USING (dag_id, curated_path)
WHERE one.run_id <> other.run_id
  AND one.started_at < other.finished_at AND other.started_at < one.finished_at
GROUP BY ALL
"""


def missing_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges to backfill for each feed."""
    return run_history.find_missing_dates(
        load(spark, data_dir, "processed_files"), load(spark, data_dir, "run_audit")
    )


MISSING_DATES_SQL = """
WITH covered AS (SELECT DISTINCT dag_id, dt FROM processed_files JOIN run_audit USING (run_id))
SELECT dag_id, one.dt + 1 AS gap_start, min(later.dt) - 1 AS gap_end,
       (min(later.dt) - one.dt - 1)::INT AS missing_days
FROM covered one JOIN covered later USING (dag_id) WHERE later.dt > one.dt
GROUP BY dag_id, one.dt HAVING missing_days > 0
"""


def output_folder_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total bytes of each run's curated folder, or 0 if it is missing."""
    return storage.compute_output_sizes(
        load(spark, data_dir, "run_audit"), load(spark, data_dir, "stored_files")
    )


FOLDER_BYTES_SQL = """
SELECT dag_id, curated_path, count(file_path) AS file_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT dag_id, curated_path FROM run_audit WHERE curated_path IS NOT NULL)
LEFT JOIN stored_files ON starts_with(file_path, dag_id || '/' || curated_path || '/')
GROUP BY ALL
"""


def orphaned_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated folders not referenced by any successful run, with their sizes."""
    return storage.find_orphaned_folders(
        load(spark, data_dir, "run_audit"), load(spark, data_dir, "stored_files")
    )


ORPHANED_FOLDERS_SQL = f"""
WITH claims AS (SELECT dag_id || '/' || curated_path AS claimed, status FROM run_audit)
SELECT *, (SELECT count(*) FROM claims WHERE claimed = folder) AS runs
FROM (SELECT regexp_extract(file_path, '(?s)^(.*?/warehouse/curated/[^/]+)/', 1) AS folder,
             count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
             max(modified_at) AS last_modified_at
      FROM {sql.with_utc_timestamps("stored_files", "modified_at")} GROUP BY ALL)
WHERE folder <> '' AND NOT EXISTS (FROM claims WHERE claimed = folder AND status = 'SUCCESS')
"""


def fragmented_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compaction candidates: output folders that exceed their target data file count.

    The target is one file per 128 MiB, with a minimum of four.
    """
    return storage.find_fragmented_folders(load(spark, data_dir, "stored_files"))


FRAGMENTED_FOLDERS_SQL = r"""
SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, count(*) AS data_files,
       sum(size_bytes)::BIGINT AS total_bytes,
       greatest(4, ceil(total_bytes / 134217728))::BIGINT AS target_files
FROM stored_files WHERE regexp_matches(file_path, '(^|/)[^._/][^/]*\.parquet$')
GROUP BY folder HAVING data_files > target_files
"""


def storage_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rows and bytes written per feed and month, with a running total of bytes."""
    return storage.compute_cost_trend(
        load(spark, data_dir, "run_stats"), load(spark, data_dir, "run_audit")
    )


COST_TREND_SQL = """
SELECT *,
       (sum(bytes_written) OVER (PARTITION BY dag_id ORDER BY month_start))::BIGINT AS bytes_to_date
FROM (SELECT dag_id, date_trunc('month', dt)::DATE AS month_start, count(*) AS runs,
             sum(input_rows)::BIGINT AS input_rows, sum(curated_rows)::BIGINT AS curated_rows,
             sum(curated_bytes + metrics_bytes)::BIGINT AS bytes_written,
             sum(curated_bytes) / nullif(sum(run_stats.curated_rows), 0) AS bytes_per_row
      FROM run_stats LEFT JOIN run_audit USING (run_id) GROUP BY 1, 2)
"""
