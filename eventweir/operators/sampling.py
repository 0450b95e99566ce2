"""Deterministic, exact-size random sampling that depends only on row contents and the seed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.columns import nulls_last_sort_key
from eventweir.operators.ranking import top_n_per_group
from eventweir.operators.skew import null_safe_left_join, join_lookup_table

_SAMPLE_ORDER_COLUMNS = ("_finish", "_content")


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per group without replacement and add their sampling `weight`.

    Each row gets an exponentially distributed sort key, and the rows with the smallest keys are
    selected. Keys are derived from a row hash, so the result is independent of partitioning and row
    order, and ranking shuffles only the hashes. Duplicate rows are sampled as separate rows.
    """
    hashed_df = df.withColumn(
        "_content", F.xxhash64(F.lit(seed), nulls_last_sort_key(df.columns))
    )
    hash_counts = hashed_df.groupBy(*group_cols, "_content").agg(
        F.count("*").alias("_copies")
    )
    # Prune by each hash's smallest sort key: if that is not selected, no duplicate can be.
    candidates = (
        top_n_per_group(
            hash_counts.withColumn("_finish", _exponential_spacing(F.lit(1))),
            group_cols,
            sample_size,
            *_SAMPLE_ORDER_COLUMNS
        )
        .withColumn(
            "_nth",
            F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(sample_size)))),
        )
        .withColumn("_finish", _nth_order_statistic())
    )
    weights = df.groupBy(*group_cols).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias("weight")
    )
    sampled_hashes = (
        null_safe_left_join(
            top_n_per_group(
                candidates, group_cols, sample_size, *_SAMPLE_ORDER_COLUMNS
            ),
            weights,
            group_cols,
        )
        .groupBy("_content", "weight")
        .agg(F.count("*").alias("_times"))
    )
    return (
        join_lookup_table(hashed_df, sampled_hashes, ["_content"], "inner")
        .dropDuplicates(["_content"])
        .withColumn("_nth", F.explode(F.sequence(F.lit(1), "_times")))
        .select(*df.columns, "weight")
    )


def _nth_order_statistic() -> Column:
    """Return the n-th smallest sort key among a row's duplicates without generating every key."""
    ranks = F.sequence(F.lit(1), "_nth")
    return F.aggregate(
        ranks, F.lit(0.0), lambda acc, rank: acc + _exponential_spacing(rank)
    )


def _exponential_spacing(rank: Column) -> Column:
    """Return the gap between the order statistics at ``rank - 1`` and `rank`.

    With k duplicates remaining, the gap is exponentially distributed with rate k.
    """
    random_bits = F.xxhash64("_content", rank.cast("bigint"))
    uniform = (F.shiftrightunsigned(random_bits, 11) + 1) / 2.0**53
    return -F.log(uniform) / (F.col("_copies") - rank + 1)
