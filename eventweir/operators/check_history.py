"""Analyze the history of data quality check results.

Retried runs record their checks again, so results are deduplicated by run and check. The latest
result is kept, with failures taking precedence on ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import utc_date
from eventweir.operators.quality import DROP_RATE_CHECK, drop_pct, drop_rate_passes
from eventweir.operators.ranking import min_row_per_key, add_running_aggregates

# The metric value is the number directly after the first equals sign in a check's message.
_METRIC_VALUE_PATTERN = r"\A[^=]*=(\d+(?:\.\d+)?)"

# Check messages report percentages to two decimal places.
_REPORTED_PRECISION = 0.01


def latest_attempts(results: DataFrame) -> DataFrame:
    """Return the latest result for each run and check.

    `copies` is the number of recorded attempts, and `flipped` is true if their outcomes differ.
    """
    return min_row_per_key(
        results.withColumn("_age", -F.unix_micros("created_at")),
        ["run_id", "check_name"],
        ["_age", "passed", "details", "created_at"],
        copies=F.count("*"),
        flipped=F.min("passed") != F.max("passed"),
    ).drop("_age")


def latest_verdicts(results: DataFrame) -> DataFrame:
    """Return the same `passed` values as `latest_attempts` without reading messages or sorting."""
    last_failure = F.max(F.when(~F.col("passed"), F.col("created_at")))
    passed = ~last_failure.eqNullSafe(F.max("created_at"))
    return results.groupBy("run_id", "check_name").agg(passed.alias("passed"))


def daily_trend(results: DataFrame) -> DataFrame:
    """Compute the pass rate and worst reported metric value per UTC day and check."""
    return (
        latest_attempts(results)
        .groupBy(utc_date("created_at").alias("check_date"), "check_name")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(~F.col("passed")).alias("failed_runs"),
            (F.count_if("passed") / F.count("*")).alias("pass_rate"),
            F.max(_extract_metric_value()).alias("worst_observed"),
        )
    )


def failure_streaks(
    results: DataFrame, audit: DataFrame, min_runs: int = 2
) -> DataFrame:
    """Find streaks of consecutive runs of a feed that failed the same check.

    Failures are grouped by the running count of passes (gaps and islands). A streak is `ongoing`
    if that count equals the total number of passes.
    """
    history = add_running_aggregates(
        latest_verdicts(results).join(
            audit.select("run_id", "dag_id", "started_at"), "run_id"
        ),
        ["dag_id", "check_name"],
        ["started_at", "run_id"],
        sums={"passes": F.col("passed").cast("int")},
    )
    run_sort_key = F.struct("started_at", "run_id")
    return (
        history.filter(~F.col("passed"))
        .groupBy("dag_id", "check_name", "passes_so_far")
        .agg(
            F.min(run_sort_key)["run_id"].alias("first_run_id"),
            F.max(run_sort_key)["run_id"].alias("last_run_id"),
            F.count("*").alias("runs"),
            (F.col("passes_so_far") == F.max("passes_in_all")).alias("ongoing"),
        )
        .filter(F.col("runs") >= min_runs)
        .drop("passes_so_far")
    )


def replay_drop_rate(stats: DataFrame, thresholds_pct: Sequence[int]) -> DataFrame:
    """Backtest drop-rate thresholds, counting failed runs and withheld rows per run date."""
    input_rows = F.col("input_rows")
    curated_rows = F.col("curated_rows")
    check_failed = ~drop_rate_passes(input_rows, curated_rows, F.col("threshold_pct"))
    return (
        stats.withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
        .groupBy("dt", "threshold_pct")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(check_failed).alias("failed_runs"),
            F.count_if(input_rows <= 0).alias("empty_runs"),
            F.sum(F.when(check_failed, curated_rows).otherwise(0)).alias(
                "withheld_rows"
            ),
        )
    )


def drop_rate_discrepancies(results: DataFrame, stats: DataFrame) -> DataFrame:
    """Find runs whose reported drop rate differs from the rate computed from their statistics.

    A percentage that is null on only one side also counts as a discrepancy.
    """
    reported_pct = F.col("checked_pct")
    computed_pct = F.col("counted_pct")
    both_null = reported_pct.isNull() & computed_pct.isNull()
    rates_match = F.coalesce(
        F.abs(reported_pct - computed_pct) <= _REPORTED_PRECISION, both_null
    )
    return (
        latest_attempts(results.filter(F.col("check_name") == DROP_RATE_CHECK))
        .join(stats, "run_id")
        .select(
            "run_id",
            "raw_file",
            "passed",
            _extract_metric_value().alias("checked_pct"),
            drop_pct(F.col("input_rows"), F.col("curated_rows")).alias("counted_pct"),
        )
        .filter(~rates_match)
    )


def _extract_metric_value() -> Column:
    return F.regexp_extract("details", _METRIC_VALUE_PATTERN, 1).try_cast("double")
