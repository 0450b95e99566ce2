"""Low-cost approximate queries using sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import membership, sampling, sketches
from eventweir.operators.manifest import split_by_manifest
from eventweir.scratch import new_scratch_path
from eventweir.sources.tables import load, saved


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and monthly active users.

    Estimates are nearly exact up to 1,000 users and have a standard error below 1% at higher
    cardinalities.
    """
    daily_sketches = sketches.build_daily_user_sketches(
        load(spark, data_dir, "raw_events")
    )
    return sketches.estimate_active_users(
        saved(daily_sketches, output or new_scratch_path(spark, "daily-users"))
    )


def approx_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drop rate per run date without the cost of exact deduplication.

    A date is flagged `suspect` if the estimate exceeds the drop-rate check's threshold. Only the
    distinct ID count is approximate.
    """
    return sketches.estimate_drop_rate(load(spark, data_dir, "raw_events"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from event time to ingestion, per run date and device."""
    return sketches.estimate_ingest_lag_percentiles(load(spark, data_dir, "raw_events"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users, often bots, that account for at least 0.1% of all rows."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "raw_events"), "user_id")


def approx_seen_before(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of processed event IDs and probe it with the pending IDs.

    There are no false negatives, so only IDs flagged `maybe_seen` need an exact comparison.
    """
    processed, pending = split_by_manifest(
        load(spark, data_dir, "raw_events"), load(spark, data_dir, "processed_files")
    )
    bloom_filter = membership.build_bloom_filter(processed, "event_id")
    stored_filter = saved(bloom_filter, output or new_scratch_path(spark, "seen-ids"))
    return membership.probe_bloom_filter(pending, "event_id", stored_filter)


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of raw rows, stratified by run date, for manual review.

    Each row's `weight` is the number of input rows it represents.
    """
    return sampling.sample_per_group(
        load(spark, data_dir, "raw_events"), ["run_dt"], size, seed
    )
