"""Sessionization: group each user's events into visits separated by an inactivity gap.

Time is divided into buckets as wide as the gap, so a user's events in one bucket always belong to
the same visit. Events are pre-aggregated to one span per bucket, and only those spans are sorted
per user. The time range bounds the number of spans, even for a bot with billions of rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.times import MICROS_PER_MINUTE, micros_between, period_start
from eventweir.operators.skew import prepare_build_side
from eventweir.scratch import eager_checkpoint

DEFAULT_GAP_MICROS = 30 * MICROS_PER_MINUTE


def compute_bucket_spans(
    events: DataFrame, gap_micros: int = DEFAULT_GAP_MICROS
) -> DataFrame:
    """Compute `first_ts` and `last_ts` for each user and time bucket."""
    return (
        events.groupBy("user_id", _time_bucket("event_ts", gap_micros))
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
        .select("user_id", "first_ts", "last_ts")
    )


def fuse(spans: DataFrame, gap_micros: int = DEFAULT_GAP_MICROS) -> DataFrame:
    """Assign each span to a visit by adding its `visit_start`. Spans may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    prev_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (micros_between(prev_end_ts, "first_ts") <= gap_micros).eqNullSafe(
        True
    )
    return (
        spans.withColumn("_opens_at", F.when(~is_within_gap, F.col("first_ts")))
        .withColumn("visit_start", F.max("_opens_at").over(user_window))
        .drop("_opens_at")
    )


def sessionize_events(
    events: DataFrame, gap_micros: int = DEFAULT_GAP_MICROS
) -> DataFrame:
    """Return one row per visit. Events must have a `user_id`, an `event_id` and an `event_ts`.

    `event_count` is the number of distinct event ids in the visit. An id is counted in each bucket
    it occurs in, unless its previous bucket belongs to the same visit. A bot that repeats ids can
    produce a row for every pair of buckets, so duplicate counts are joined by bucket and kept out
    of the per-user window.
    """
    prev_bucket = F.lag("slot").over(
        Window.partitionBy("event_id", "user_id").orderBy("slot")
    )
    span_bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    id_counts_df = eager_checkpoint(
        events.groupBy(
            "event_id", "user_id", _time_bucket("event_ts", gap_micros).alias("slot")
        )
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
        .withColumn("last_seen", prev_bucket)
        .groupBy("user_id", "slot", "last_seen")
        .agg(*span_bounds, F.count("*").alias("ids"))
    )
    spans = id_counts_df.groupBy("user_id", "slot").agg(
        *span_bounds, F.sum("ids").alias("ids")
    )
    duplicate_counts_df = id_counts_df.filter(F.isnotnull("last_seen")).select(
        "user_id", "slot", "last_seen", F.col("ids").alias("repeats")
    )
    in_same_visit = F.col("last_seen") >= _time_bucket("visit_start", gap_micros)
    return (
        fuse(spans, gap_micros)
        .join(prepare_build_side(duplicate_counts_df), ["user_id", "slot"], "left")
        .groupBy("user_id", "slot", "visit_start", "last_ts", "ids")
        .agg(
            F.zeroifnull(F.sum(F.when(in_same_visit, F.col("repeats")))).alias(
                "counted_before"
            )
        )
        .groupBy("user_id", F.col("visit_start").alias("first_ts"))
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum(F.col("ids") - F.col("counted_before")).alias("event_count"),
        )
    )


def _time_bucket(timestamp_col: str, gap_micros: int) -> Column:
    return F.unix_micros(period_start(timestamp_col, gap_micros))
