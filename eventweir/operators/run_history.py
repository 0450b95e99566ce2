"""Run history queries across the audit table, run statistics, check results and manifest.

Each table is reduced to one row per run before joining on `run_id`, so the joins cannot fan out or
be skewed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.columns import matching_labels, explode_records
from eventweir.functions.paths import base_name
from eventweir.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    month_start,
    seconds_between,
    utc_date,
)
from eventweir.operators.check_history import latest_verdicts
from eventweir.operators.quality import EVENT_SUITE
from eventweir.operators.ranking import add_running_aggregates
from eventweir.operators.skew import join_lookup_table
from eventweir.schemas import FAILED, RUNNING, SUCCESS

_OUTPUT_FOLDER_KEY = ["dag_id", "curated_path"]


def with_dag_id(df: DataFrame, audit: DataFrame, how: str = "inner") -> DataFrame:
    """Add `dag_id` by joining to the audit table on `run_id`."""
    return df.join(audit.select("run_id", "dag_id"), "run_id", how)


def summarize_runs(
    audit: DataFrame, stats: DataFrame, check_results: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return each audited run's status, duration, row counts, check counts and manifest flag."""
    return _join_run_metadata(audit, stats, check_results, manifest).select(
        "run_id",
        "dag_id",
        "status",
        seconds_between("started_at", "finished_at").alias("duration_s"),
        "input_rows",
        "curated_rows",
        "checks_run",
        "checks_failed",
        "in_manifest",
    )


def find_metadata_inconsistencies(
    audit: DataFrame,
    stats: DataFrame,
    check_results: DataFrame,
    manifest: DataFrame,
    expected_checks: int = len(EVENT_SUITE.checks),
) -> DataFrame:
    """Reconcile the separately written metadata tables, returning one row per run and `issue`."""
    reprocessed_files = (
        stats.groupBy("raw_file")
        .agg((F.count("*") > 1).alias("file_run_twice"))
        .filter("file_run_twice")
    )
    stats = join_lookup_table(
        stats.select("run_id", "raw_file"), reprocessed_files, ["raw_file"]
    )
    succeeded = F.col("status") == SUCCESS
    has_stats = F.isnotnull("raw_file")
    issues = matching_labels(
        {
            "no_manifest": succeeded & ~F.col("in_manifest"),
            "no_stats": succeeded & ~has_stats,
            "missing_checks": succeeded & (F.col("checks_run") < expected_checks),
            "stats_without_success": ~succeeded & has_stats,
            "manifest_without_success": ~succeeded & F.col("in_manifest"),
            "file_run_twice": F.col("file_run_twice"),
        }
    )
    run_metadata = _join_run_metadata(audit, stats, check_results, manifest)
    return run_metadata.select("run_id", "dag_id", F.explode(issues).alias("issue"))


def compute_reliability(audit: DataFrame) -> DataFrame:
    """Compute the success rate and exact duration percentiles per feed and UTC month.

    The percentiles cover successful runs only.
    """
    group_cols = ["dag_id", "month_start"]
    runs = audit.withColumn("month_start", month_start(utc_date("started_at")))
    success_count = F.count_if(F.col("status") == SUCCESS)
    failure_count = F.count_if(F.col("status") == FAILED)
    outcomes = runs.groupBy(*group_cols).agg(
        F.count("*").alias("runs"),
        success_count.alias("succeeded"),
        failure_count.alias("failed"),
        F.try_divide(success_count, success_count + failure_count).alias(
            "success_rate"
        ),
    )
    duration_counts = (
        runs.filter(
            (F.col("status") == SUCCESS) & (F.col("finished_at") >= F.col("started_at"))
        )
        .groupBy(
            *group_cols, micros_between("started_at", "finished_at").alias("micros")
        )
        .count()
    )
    percentiles = (
        add_running_aggregates(
            duration_counts, group_cols, ["micros"], sums={"runs": F.col("count")}
        )
        .groupBy(*group_cols)
        .agg(
            _nearest_rank_percentile(50).alias("median_s"),
            _nearest_rank_percentile(95).alias("p95_s"),
        )
    )
    return outcomes.join(percentiles, group_cols, "left")


def find_stuck_runs(
    audit: DataFrame, manifest: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Find RUNNING runs older than `max_age_hours` and flag those whose file is in the manifest.

    Age is measured relative to the latest start time in the audit table.
    """
    age_micros = micros_between("started_at", audit.agg(F.max("started_at")).scalar())
    processed_files = manifest.selectExpr(
        "raw_file", "'' AS spread", "true AS file_processed"
    )
    return (
        audit.filter(
            (F.col("status") == RUNNING)
            & (age_micros > max_age_hours * MICROS_PER_HOUR)
        )
        .withColumns(
            {
                "age_hours": age_micros / MICROS_PER_HOUR,
                "raw_file": base_name(F.col("raw_path")),
            }
        )
        # Salt null join keys: they never match and would otherwise all be shuffled to one task.
        .withColumn(
            "spread", F.when(F.isnull("raw_file"), F.col("run_id")).otherwise("")
        )
        .join(processed_files, ["raw_file", "spread"], "left")
        .select("run_id", "dag_id", "age_hours", "raw_file", "file_processed")
        .fillna({"file_processed": False})
    )


def compute_freshness(audit: DataFrame, max_age_hours: int = 48) -> DataFrame:
    """Return the start time of each feed's last successful run and the number of failures since.

    A feed is `stale` if it has never succeeded, or if its last success started more than
    `max_age_hours` before the latest start time across all feeds.
    """
    last_success_at = F.col("last_success_at")
    started_at = F.col("started_at")
    last_successes = (
        audit.filter(F.col("status") == SUCCESS)
        .groupBy("dag_id")
        .agg(F.max(started_at).alias("last_success_at"))
    )
    failed_since_success = (F.col("status") == FAILED) & (
        last_success_at.isNull() | (started_at > last_success_at)
    )
    age_hours = (
        micros_between(last_success_at, audit.agg(F.max(started_at)).scalar())
        / MICROS_PER_HOUR
    )
    return (
        join_lookup_table(audit, last_successes, ["dag_id"])
        .groupBy("dag_id", "last_success_at")
        .agg(F.count_if(failed_since_success).alias("failures_since"))
        .withColumn("age_hours", age_hours)
        .withColumn(
            "stale", last_success_at.isNull() | (F.col("age_hours") > max_age_hours)
        )
    )


def find_overwritten_runs(audit: DataFrame, stats: DataFrame) -> DataFrame:
    """Find successful runs whose output folder was overwritten by a later run of another file."""
    successful_runs = audit.filter(F.col("status") == SUCCESS).dropna(
        subset=["finished_at", "raw_path", "curated_path"]
    )
    last_writers = (
        successful_runs.groupBy(*_OUTPUT_FOLDER_KEY)
        .agg(
            F.max(F.struct("finished_at", "run_id", "raw_path")).alias("owner"),
            F.count("*").alias("writers"),
        )
        .filter(F.col("writers") > 1)
    )
    return (
        join_lookup_table(successful_runs, last_writers, _OUTPUT_FOLDER_KEY, "inner")
        .filter(F.col("raw_path") != F.col("owner.raw_path"))
        .join(
            stats.select("run_id", F.col("curated_rows").alias("lost_rows")),
            "run_id",
            "left",
        )
        .select(
            "run_id",
            *_OUTPUT_FOLDER_KEY,
            F.col("owner.run_id").alias("owner_run_id"),
            "lost_rows"
        )
    )


def find_concurrent_runs(audit: DataFrame) -> DataFrame:
    """Find runs that wrote to the same folder concurrently, with each run's overlap count.

    To avoid a self-join, a run's overlap count is the number of runs started before its end, minus
    those finished by its start, minus itself. Both counts are running sums over the folder's
    timeline.
    """
    # On equal timestamps, ends sort before starts, so back-to-back runs do not overlap.
    boundary_events = explode_records(
        [
            {"time": F.col("started_at"), "is_start": F.lit(True)},
            {"time": F.col("finished_at"), "is_start": F.lit(False)},
        ]
    )
    is_start = F.col("is_start")
    runs = audit.filter(
        F.isnotnull("curated_path") & (F.col("finished_at") > F.col("started_at"))
    )
    timeline = add_running_aggregates(
        runs.select("run_id", *_OUTPUT_FOLDER_KEY, boundary_events),
        _OUTPUT_FOLDER_KEY,
        ["time", "is_start", "run_id"],
        sums={"starts": is_start.cast("int"), "ends": (~is_start).cast("int")},
    )
    overlap_count = (
        F.sum(F.when(is_start, -F.col("ends_so_far")).otherwise(F.col("starts_so_far")))
        - 1
    )
    return (
        timeline.groupBy("run_id", *_OUTPUT_FOLDER_KEY)
        .agg(overlap_count.alias("overlapping_runs"))
        .filter(F.col("overlapping_runs") > 0)
    )


def find_missing_dates(manifest: DataFrame, audit: DataFrame) -> DataFrame:
    """Find date ranges with no processed file between each feed's first and last processed date."""
    # Each window partition has at most one row per calendar day.
    next_date = F.lead("dt").over(Window.partitionBy("dag_id").orderBy("dt"))
    processed_dates = with_dag_id(manifest, audit).select("dag_id", "dt").distinct()
    return processed_dates.select(
        "dag_id",
        F.date_add("dt", 1).alias("gap_start"),
        F.date_sub(next_date, 1).alias("gap_end"),
        (F.datediff(next_date, "dt") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def _join_run_metadata(
    audit: DataFrame, stats: DataFrame, check_results: DataFrame, manifest: DataFrame
) -> DataFrame:
    check_counts = (
        latest_verdicts(check_results)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("checks_run"),
            F.count_if(~F.col("passed")).alias("checks_failed"),
        )
    )
    manifest_runs = (
        manifest.select("run_id").distinct().withColumn("in_manifest", F.lit(True))
    )
    return (
        audit.join(stats, "run_id", "left")
        .join(check_counts, "run_id", "left")
        .join(manifest_runs, "run_id", "left")
        .fillna({"checks_run": 0, "checks_failed": 0, "in_manifest": False})
    )


def _nearest_rank_percentile(percentile: int) -> Column:
    reaches_percentile = 100 * F.col("runs_so_far") >= percentile * F.col("runs_in_all")
    return F.min(F.when(reaches_percentile, F.col("micros"))) / MICROS_PER_SECOND
