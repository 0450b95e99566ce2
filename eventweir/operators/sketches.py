"""Approximate aggregations using fixed-size sketches that are built per task and then merged.

The events themselves are never shuffled. Each group's sketches are merged in two stages, so no
single task has to merge them all, even for a date that appears in most input partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.columns import explode_records, salt_bucket
from eventweir.functions.times import (
    micros_between,
    month_start,
    parse_instant,
    week_start,
)
from eventweir.operators.engagement import get_events_with_valid_date
from eventweir.operators.quality import MAX_DROP_PCT, drop_pct
from eventweir.scratch import eager_checkpoint

# A HyperLogLog with 2^k registers has a standard error of 1.04 / sqrt(2^k): 0.8% and 0.3% here.
_USER_SKETCH_BITS = 14
_ID_SKETCH_BITS = 17

# A KLL sketch of this size has a rank error of at most 0.15% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 2048

_MERGE_PARTITIONS = 64
_MAX_FREQUENT_ITEM_SUMMARIES = 10_000


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch, independent of insertion order.

    An unmerged sketch uses an order-dependent estimator, so it is first merged with itself.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def build_daily_user_sketches(raw: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of active users per day, about 16 KB each."""
    return (
        get_events_with_valid_date(raw)
        .groupBy("dt", salt_bucket(_MERGE_PARTITIONS))
        .agg(F.hll_sketch_agg("user_id", _USER_SKETCH_BITS).alias("sketch"))
        .groupBy("dt")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users from `build_daily_user_sketches` output."""
    period_starts = {
        "day": F.col("dt"),
        "week": week_start("dt"),
        "month": month_start("dt"),
    }
    periods = explode_records(
        {"grain": F.lit(grain), "period_start": start}
        for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select("sketch", periods)
        .groupBy("grain", "period_start")
        .agg(estimate_distinct_count(F.hll_union_agg("sketch")).alias("approx_users"))
    )


def estimate_drop_rate(raw: DataFrame, max_pct: float = MAX_DROP_PCT) -> DataFrame:
    """Estimate the curation drop rate per run date, flagging rates above `max_pct` as `suspect`."""
    # Hash the ids first because the sketch ignores empty strings.
    hashed_id = F.when(F.isnotnull("event_id"), F.xxhash64("event_id"))
    approx_distinct_ids = estimate_distinct_count(F.hll_union_agg("sketch"))
    return (
        raw.groupBy("run_dt", salt_bucket(_MERGE_PARTITIONS))
        .agg(
            F.count("*").alias("rows"),
            F.count("event_id").alias("ids"),
            F.hll_sketch_agg(hashed_id, _ID_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("run_dt")
        .agg(
            F.sum("rows").alias("input_rows"),
            (F.sum("rows") - F.sum("ids")).alias("null_ids"),
            F.least(approx_distinct_ids, F.sum("ids")).alias("approx_ids"),
        )
        .withColumn(
            "approx_drop_pct", drop_pct(F.col("input_rows"), F.col("approx_ids"))
        )
        .withColumn("suspect", F.col("approx_drop_pct") > max_pct)
    )


def estimate_ingest_lag_percentiles(
    raw: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate ingestion lag percentiles, in microseconds, per run date and device.

    The sketch stores 64-bit integers, so each percentile is an observed lag with no precision loss.
    """
    lag_micros = micros_between(parse_instant("ts"), parse_instant("ingested_at"))
    percentile_cols = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile}_us"
        )
        for percentile in percentiles
    ]
    return (
        raw.select("run_dt", "device", lag_micros.alias("lag"))
        .groupBy("run_dt", "device", salt_bucket(_MERGE_PARTITIONS))
        .agg(
            F.count("lag").alias("rows"),
            F.kll_sketch_agg_bigint("lag", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .filter(F.col("rows") > 0)
        .groupBy("run_dt", "device")
        .agg(
            F.sum("rows").alias("row_count"),
            F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("run_dt", "device", "row_count", *percentile_cols)
    )


def find_heavy_hitters(
    df: DataFrame, column: str, inverse_support: int = 1000
) -> DataFrame:
    """Find values that account for at least ``1 / inverse_support`` of the column's non-null rows.

    A frequent-items summary yields at most ``2 * inverse_support`` candidates, with no false
    negatives. A second scan counts each candidate and groups all other values into one bucket.
    """
    non_null_values = df.select(column).filter(F.isnotnull(column))
    # Spark merges the per-partition summaries in a single task, so cap the number of partitions.
    candidates = (
        non_null_values.coalesce(_MAX_FREQUENT_ITEM_SUMMARIES)
        .freqItems([column], support=1 / (2 * inverse_support))
        .select(F.explode(f"{column}_freqItems").alias("_candidate"))
    )
    counts = eager_checkpoint(
        non_null_values.join(
            F.broadcast(candidates), F.col(column) == F.col("_candidate"), "left"
        )
        .groupBy(F.col("_candidate").alias(column))
        .agg(F.count("*").alias("approx_rows"))
    )
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("approx_rows")).scalar()
    ).filter(
        F.isnotnull(column)
        & (F.col("approx_rows") * inverse_support >= F.col("total_rows"))
    )
