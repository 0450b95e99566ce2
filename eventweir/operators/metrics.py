"""Aggregate curated events. Daily metrics always use the event's `dt`, never the run date."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.columns import explode_records
from eventweir.operators.curation import GLOBAL_DEDUP_KEYS, curate_events

METRIC_KEY = ("dt", "event_type")


def compute_daily_counts(curated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count events per date and type as `cnt`. Null dates and types form their own groups."""
    return curated.groupBy(*by, *METRIC_KEY).agg(F.count("*").alias("cnt"))


def compute_daily_counts_from_raw(raw: DataFrame) -> DataFrame:
    """Curate and count raw events, reading only the columns that can affect the counts."""
    return compute_daily_counts(curate_events(raw, needed=METRIC_KEY))


def compute_overcount(raw: DataFrame) -> DataFrame:
    """Compare daily counts deduplicated per file with counts deduplicated across all files."""
    unique_counts = compute_daily_counts(
        curate_events(raw, GLOBAL_DEDUP_KEYS, METRIC_KEY)
    ).withColumnRenamed("cnt", "unique_cnt")
    return (
        compute_daily_counts_from_raw(raw)
        .unionByName(unique_counts, allowMissingColumns=True)
        .groupBy(*METRIC_KEY)
        .agg(
            F.sum("cnt").alias("cnt"),
            F.zeroifnull(F.sum("unique_cnt")).alias("unique_cnt"),
        )
        .withColumn(
            "overcount_pct", 100.0 * (F.col("cnt") - F.col("unique_cnt")) / F.col("cnt")
        )
    )


def sum_daily_counts(counts: DataFrame) -> DataFrame:
    """Sum daily counts across runs."""
    return counts.groupBy(*METRIC_KEY).agg(F.sum("cnt").alias("cnt"))


def filter_publishable_counts(counts: DataFrame) -> DataFrame:
    """Drop counts with a null date or event type, since those columns form the target table's key."""
    return counts.dropna(subset=list(METRIC_KEY))


def build_metrics_cube(curated: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count daily events and distinct users for every subset of the dimensions.

    `totalled` is a grouping id with a bit set for each rolled-up dimension, the first being the most
    significant. Native grouping sets would shuffle each user once per subset, so rows are instead
    repartitioned by user and date first, then expanded within each partition.
    """
    grouping_sets = explode_records(
        {
            name: F.when(F.lit(is_included), F.col(name))
            for name, is_included in zip(dimensions, include_flags)
        }
        | {"totalled": F.lit(grouping_id)}
        for grouping_id, include_flags in enumerate(
            product([True, False], repeat=len(dimensions))
        )
    )
    group_cols = ["dt", *dimensions, "totalled"]
    return (
        curated.groupBy("user_id", "dt", *dimensions)
        .agg(F.count("*").alias("cnt"))
        .repartition("user_id", "dt")
        .select("user_id", "dt", "cnt", grouping_sets)
        .groupBy("user_id", *group_cols)
        .agg(F.sum("cnt").alias("cnt"))
        .groupBy(*group_cols)
        .agg(F.sum("cnt").alias("cnt"), F.count("user_id").alias("user_count"))
    )


def compute_week_over_week(counts: DataFrame) -> DataFrame:
    """Compute the week-over-week change and rolling seven-day total for each daily count."""
    # Each window partition holds only one row per calendar day.
    event_type_window = Window.partitionBy("event_type").orderBy(F.unix_date("dt"))
    prior_week_count = F.zeroifnull(
        F.sum("cnt").over(event_type_window.rangeBetween(-7, -7))
    )
    return counts.filter(F.col("dt").isNotNull()).select(
        *METRIC_KEY,
        "cnt",
        prior_week_count.alias("cnt_week_before"),
        F.try_divide(100.0 * (F.col("cnt") - prior_week_count), prior_week_count).alias(
            "change_pct"
        ),
        F.sum("cnt").over(event_type_window.rangeBetween(-6, 0)).alias("cnt_7_days"),
    )
