"""Batch job plans over the source files listed in raw_files, with contents from raw_lines.

Each plan lands the files as JSON Lines in a project at `output`, runs the job and builds a report
from the stored results.
"""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweir.jobs import runs
from eventweir.jobs.project import RUN_PARTITION_COLUMNS, Project
from eventweir.jobs.transform import (
    TransformSettings,
    iter_batches,
    record_checks,
    create_runs_df,
    write_outputs,
)
from eventweir.operators.audit import RAW_PATH_PREFIX
from eventweir.operators.manifest import filter_unprocessed_files
from eventweir.operators.quality import DROP_RATE_CHECK
from eventweir.operators.ranking import top_n_per_group
from eventweir.plans import sql_fragments as sql
from eventweir.scratch import new_scratch_path
from eventweir.sources.relational import Database
from eventweir.sources.tables import load


def transform_events_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transform every landed file and return each run's statistics.

    Each file produces curated events and daily counts in its run date partition, five check
    results, a statistics row and, last, a manifest row. The counts from all files overwrite the
    daily_metrics table. Failed checks are recorded but do not block the run. `runs.transform_file`
    does the same for a single file, given a root folder, run id, file name and run date.
    """
    project, files_df = _create_project(spark, data_dir, output)
    _populate_landing_folder(project, data_dir, files_df)
    runs.run_in_batches(project, files_df)
    return project.stats.read().select(
        "run_id",
        "raw_file",
        "dt",
        "input_rows",
        "curated_rows",
        "metrics_rows",
        "curated_bytes",
        "metrics_bytes",
    )


# Byte sizes depend on the writer, so the reference query omits them.
RUN_ROW_COUNTS_SQL = f"""
SELECT run_id, raw_file, run_dt AS dt, input_rows, ids AS curated_rows,
       coalesce(metrics_rows, 0) AS metrics_rows
FROM {sql.RUN_TOTALS}
LEFT JOIN (SELECT raw_file, count(DISTINCT (dt, event_type)) AS metrics_rows
           FROM {sql.curated(sql.LANDED)} GROUP BY ALL) USING (raw_file)
"""


def daily_run_newest_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transform the latest file if it is unprocessed and return its metrics.

    The run is audited, retried up to twice on failure, and overwrites its run date partition. If
    the latest file is already in the manifest, older files are not tried and the result is empty.
    """
    project, files_df = _create_project(spark, data_dir, output)
    project.manifest.start_from(load(spark, data_dir, "processed_files"))
    latest_file_df = runs.get_latest_file_if_unprocessed(project, files_df)
    _populate_landing_folder(project, data_dir, latest_file_df)
    runs.run_latest(project, latest_file_df)
    metrics_df = project.metrics.read().join(
        latest_file_df, list(RUN_PARTITION_COLUMNS)
    )
    return metrics_df.select("run_id", "run_dt", "dt", "event_type", "cnt")


NEWEST_FILE_METRICS_SQL = f"""
SELECT run_id, run_dt, dt, event_type, count(*) AS cnt FROM {sql.curated(sql.LANDED)}
WHERE raw_file = (SELECT raw_file FROM raw_files ORDER BY modified_at DESC, raw_file LIMIT 1)
  AND {sql.IS_PENDING}
GROUP BY ALL
"""


def incremental_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transform files not yet in the manifest and report each file as processed or skipped.

    Skipped files keep their manifest entries and have null counts. Files that share a run date do
    not overwrite each other, and rerunning with the same `output` is a no-op.
    """
    project, files_df = _create_project(spark, data_dir, output)
    project.manifest.start_from(load(spark, data_dir, "processed_files"))
    pending_df = filter_unprocessed_files(files_df, project.manifest.read())
    _populate_landing_folder(project, data_dir, pending_df)
    runs.run_pending(project, files_df)

    processed_df = (
        pending_df.select("raw_file", "run_id")
        .join(project.stats.read().select("run_id", "input_rows"), "run_id")
        .join(
            _count_rows_by_key(project.curated.read(), "raw_file", "stored_rows"),
            "raw_file",
            "left",
        )
        .select(
            "raw_file", "input_rows", F.zeroifnull("stored_rows").alias("stored_rows")
        )
    )
    action = F.when(F.isnull("input_rows"), "skipped").otherwise("processed")
    return (
        project.manifest.read()
        .join(files_df, "raw_file", "semi")
        .join(processed_df, "raw_file", "left")
        .select(
            "raw_file",
            "run_id",
            "dt",
            action.alias("action"),
            "input_rows",
            "stored_rows",
        )
    )


INCREMENTAL_RUN_SQL = f"""
SELECT raw_file, coalesce(old.run_id, run.run_id) AS run_id, coalesce(old.dt, run_dt) AS dt,
       CASE WHEN old.dt IS NULL THEN 'processed' ELSE 'skipped' END AS action,
       CASE WHEN old.dt IS NULL THEN input_rows END AS input_rows,
       CASE WHEN old.dt IS NULL THEN ids END AS stored_rows
FROM {sql.RUN_TOTALS} run LEFT JOIN processed_files old USING (raw_file)
"""


def restart_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a crash just before the manifest write, restart and count the stored rows.

    The restart relies only on persisted state. Each run should end with its events stored exactly
    once, five check results, one statistics row, one manifest row and the status SUCCESS.
    """
    project, files_df = _create_project(spark, data_dir, output)
    project.manifest.start_from(load(spark, data_dir, "processed_files"))
    pending_df = filter_unprocessed_files(files_df, project.manifest.read())
    _populate_landing_folder(project, data_dir, pending_df)
    for batch in iter_batches(pending_df):
        runs.start_audit(project, batch)
        write_outputs(project, batch)

    restarted = Project(spark, project.root)
    runs.run_pending(restarted, files_df)

    summary_dfs = [
        _count_rows_by_key(restarted.curated.read(), "raw_file", "curated_rows"),
        restarted.metrics.read()
        .groupBy("raw_file")
        .agg(F.sum("cnt").alias("metrics_total")),
        _count_rows_by_key(restarted.checks.read(), "run_id", "check_rows"),
        _count_rows_by_key(restarted.stats.read(), "run_id", "stats_rows"),
        _count_rows_by_key(restarted.manifest.read(), "raw_file", "manifest_rows"),
        restarted.audit.read().select("run_id", "status"),
    ]
    report_df = reduce(
        lambda acc, df: acc.join(df, df.columns[0], "left"), summary_dfs, pending_df
    )
    return report_df.select(
        "run_id", "raw_file", *[df.columns[1] for df in summary_dfs]
    ).fillna(0)


RESTARTED_RUNS_SQL = f"""
SELECT run_id, raw_file, ids AS curated_rows, ids AS metrics_total, 5::BIGINT AS check_rows,
       1::BIGINT AS stats_rows, 1::BIGINT AS manifest_rows, 'SUCCESS' AS status
FROM {sql.RUN_TOTALS} WHERE {sql.IS_PENDING}
"""


def backfill_run_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each run date partition from its latest file and return the curated events.

    The manifest is ignored. A partition whose latest file is empty is cleared, and partitions
    without a source file are left unchanged.
    """
    project, files_df = _create_project(spark, data_dir, output)
    _populate_landing_folder(project, data_dir, files_df)
    runs.backfill(project, files_df)
    return project.curated.read().select(
        "run_dt", "raw_file", "event_id", "dt", "event_ts", "user_id", "event_type"
    )


BACKFILLED_EVENTS_SQL = f"""
SELECT run_dt, raw_file, event_id, dt, event_ts, user_id, event_type FROM {sql.curated(sql.LANDED)}
WHERE raw_file IN (SELECT first(raw_file ORDER BY modified_at DESC, raw_file)
                   FROM raw_files GROUP BY run_dt)
"""


def enforced_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish only the files that pass the drop rate check and return each run's outcome.

    If a file is empty or drops over five percent of its rows, only its check results and a FAILED
    audit row are written. It stays pending so that it can be redelivered.
    """
    project, files_df = _create_project(spark, data_dir, output)
    _populate_landing_folder(project, data_dir, files_df)
    runs.run_in_batches(
        project,
        files_df,
        TransformSettings(blocking=(DROP_RATE_CHECK,)),
        runs.run_audited,
    )

    drop_rates_df = project.checks.read().filter(F.col("check_name") == DROP_RATE_CHECK)
    manifest_df = project.manifest.read().select(
        "raw_file", F.lit(True).alias("in_manifest")
    )
    return (
        project.audit.read()
        .join(files_df.select("run_id", "raw_file"), "run_id")
        .join(
            drop_rates_df.select("run_id", F.col("observed").alias("drop_pct")),
            "run_id",
            "left",
        )
        .join(
            _count_rows_by_key(project.curated.read(), "raw_file", "published_rows"),
            "raw_file",
            "left",
        )
        .join(manifest_df, "raw_file", "left")
        .select(
            "run_id",
            "raw_path",
            "status",
            "notes",
            "drop_pct",
            "published_rows",
            "in_manifest",
        )
        .fillna({"published_rows": 0, "in_manifest": False})
    )


ENFORCED_RUNS_SQL = f"""
SELECT run_id, 'data/raw/' || raw_file AS raw_path,
       CASE WHEN passed THEN 'SUCCESS' ELSE 'FAILED' END AS status, lower(status) AS notes,
       observed AS drop_pct, CASE WHEN passed THEN ids ELSE 0 END AS published_rows,
       passed AS in_manifest
FROM {sql.check_rows(sql.RUN_TOTALS)} WHERE check_no = 5
"""


def record_quality_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run quality checks on each landed file without transforming it and return the results.

    Five results are recorded per run, even for an empty file. Rechecking a run overwrites them.
    """
    project, files_df = _create_project(spark, data_dir, output)
    _populate_landing_folder(project, data_dir, files_df)
    for batch in iter_batches(files_df):
        record_checks(project, batch)
    return project.checks.read().select(
        "run_id", "check_name", "passed", "observed", "details", "created_at"
    )


# `created_at` differs on every run, so the reference query omits it.
CHECKS_PER_RUN_SQL = f"""
SELECT run_id, check_name, passed, observed, details FROM {sql.check_rows(sql.RUN_TOTALS)}
"""


def audit_each_start(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Run the job three times, injecting a statistics write failure into the first attempt.

    Each pending file should end with one FAILED and one SUCCESS audit row, each with its own run id
    and check results. The third attempt should be a no-op. Metadata tables are stored in `database`
    if one is given.
    """
    project, files_df = _create_project(spark, data_dir, output, database)
    project.manifest.start_from(load(spark, data_dir, "processed_files"))
    pending_df = filter_unprocessed_files(files_df, project.manifest.read())
    _populate_landing_folder(project, data_dir, pending_df)

    failing_project = Project(spark, project.root, database)
    failing_project.stats = _FailingTable()
    for batch in iter_batches(runs.with_new_run_ids(project, pending_df)):
        with suppress(_InjectedError):
            runs.run_audited(
                failing_project, batch, supervision=runs.RunPolicy(retries=0)
            )
    for _ in range(2):
        runs.run_pending(project, runs.with_new_run_ids(project, files_df))

    checks_by_run = project.checks.read().groupBy("run_id")
    summary_dfs = [
        checks_by_run.agg(
            F.count("*").alias("check_rows"),
            F.expr("count_if(NOT passed) checks_failed"),
        ),
        project.stats.read().select("run_id", "curated_rows"),
        project.manifest.read().select("run_id", F.lit(True).alias("in_manifest")),
    ]
    attempts_df = project.audit.read().select(
        F.substr("raw_path", F.lit(len(RAW_PATH_PREFIX) + 1)).alias("raw_file"),
        F.row_number()
        .over(Window.partitionBy("raw_path").orderBy("started_at"))
        .alias("start_no"),
        "run_id",
        "status",
        "notes",
    )
    return (
        reduce(lambda acc, df: acc.join(df, "run_id", "left"), summary_dfs, attempts_df)
        .select(
            *attempts_df.columns,
            "check_rows",
            "checks_failed",
            "curated_rows",
            "in_manifest",
        )
        .fillna({"check_rows": 0, "checks_failed": 0, "in_manifest": False})
    )


# Run ids are regenerated for every attempt, so the reference query omits them.
AUDITED_STARTS_SQL = f"""
SELECT raw_file, start_no, status, lower(status) AS notes, count(*) AS check_rows,
       count(*) FILTER (NOT passed) AS checks_failed,
       CASE WHEN start_no = 2 THEN ids END AS curated_rows, start_no = 2 AS in_manifest
FROM {sql.check_rows(sql.RUN_TOTALS)},
     (VALUES (1, 'FAILED'), (2, 'SUCCESS')) starts(start_no, status)
WHERE {sql.IS_PENDING} GROUP BY ALL
"""


def restore_overwritten_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore output overwritten by a later run for the same date and reconcile the row counts.

    A new store is first seeded with the state that daily runs produce: only the output of the last
    processed file for each run date. `action` is restored or intact.
    """
    project, files_df = _create_project(spark, data_dir, output)
    project.manifest.start_from(load(spark, data_dir, "processed_files"))
    processed_df = files_df.join(
        project.manifest.read().select("raw_file", "processed_at"), "raw_file"
    )
    _populate_landing_folder(project, data_dir, processed_df)
    if not project.curated.subfolders():
        latest_per_date_df = top_n_per_group(
            processed_df, ["run_dt"], 1, F.desc("processed_at"), "raw_file"
        )
        for batch in iter_batches(latest_per_date_df):
            write_outputs(project, batch)

    total_cols = ("rows_after", "metrics_total")
    action = F.when(F.col("restored"), "restored").otherwise("intact").alias("action")
    report_df = runs.restore_overwritten(project, files_df)
    metrics_totals_df = (
        project.metrics.read()
        .groupBy("raw_file")
        .agg(F.sum("cnt").alias("metrics_total"))
    )
    curated_counts_df = _count_rows_by_key(
        project.curated.read(), "raw_file", "rows_after"
    )
    return (
        report_df.join(curated_counts_df, "raw_file", "left")
        .join(metrics_totals_df, "raw_file", "left")
        .select(
            "raw_file", "run_dt", "expected_rows", "rows_before", *total_cols, action
        )
        .fillna(0, total_cols)
    )


RESTORED_FILES_SQL = f"""
SELECT raw_file, run_dt, ids AS expected_rows, kept AS rows_before, ids AS rows_after,
       ids AS metrics_total, CASE WHEN kept < ids THEN 'restored' ELSE 'intact' END AS action
FROM (SELECT *, CASE row_number() OVER (PARTITION BY run_dt ORDER BY processed_at DESC, raw_file)
                WHEN 1 THEN ids ELSE 0 END AS kept
      FROM {sql.RUN_TOTALS} JOIN processed_files USING (raw_file))
"""


class _InjectedError(Exception):
    """Raised deliberately to simulate a write failure."""


class _FailingTable:
    def upsert(self, df: DataFrame) -> None:
        raise _InjectedError("the table refuses all writes during this drill")


def _create_project(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    database: Database | None = None,
) -> tuple[Project, DataFrame]:
    project = Project(spark, output or new_scratch_path(spark, "project"), database)
    return project, load(spark, data_dir, "raw_files")


def _populate_landing_folder(
    project: Project, data_dir: str, files_df: DataFrame
) -> None:
    """Write the listed files to the landing folder, skipping any that already exist."""
    lines_df = load(project.spark, data_dir, "raw_lines")
    landed_files = project.landing.deliveries()
    for batch in iter_batches(files_df):
        runs_to_land = [run for run in batch if run.raw_file not in landed_files]
        runs_df = create_runs_df(project.spark, runs_to_land)
        project.landing.deliver(lines_df.join(F.broadcast(runs_df), "raw_file", "semi"))
        project.landing.deliver_empty([run.raw_file for run in runs_to_land])


def _count_rows_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(count_col))
