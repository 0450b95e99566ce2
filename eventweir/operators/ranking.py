"""Skew-safe ranking and running aggregates that never send a whole group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.columns import nulls_last_sort_key
from eventweir.operators.skew import null_safe_left_join
from eventweir.scratch import eager_checkpoint

_RANGE_PARTITION_COL = "_slice"
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def min_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the `order_cols` of each key's first row when sorted by them ascending, nulls last.

    The named `aggregates` are computed over all rows of the key in the same shuffle. With partial
    aggregation, each task emits one row per key regardless of how many duplicates it reads.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.withColumn("_row", nulls_last_sort_key(order_cols))
        .groupBy(*keys)
        .agg(F.min("_row").alias("_row"), *agg_exprs)
        .select(*keys, *[f"_row.`{name}`" for name in order_cols], *aggregates)
    )


def top(rows: DataFrame, n: int, *order_cols: Column | str) -> DataFrame:
    """Return the top `n` rows, with their row number in a leading `place` column.

    Each task keeps only its local top `n`, and the window processes at most `n` rows.
    """
    top_rows = rows.orderBy(*order_cols).limit(n).coalesce(1)
    row_number = F.row_number().over(
        Window.partitionBy(F.spark_partition_id()).orderBy(*order_cols)
    )
    return top_rows.select(row_number.alias("place"), "*")


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], n: int, *order_cols: Column | str
) -> DataFrame:
    """Return the top `n` rows of each group, with their row number in `place`.

    Each input partition sends at most `n` rows to a group's task. Spark pushes this limit down
    itself for small `n` (up to 1,000 by default); for larger `n`, each partition is ranked first.
    """

    def rank_and_limit(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= n)

    if n > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        with_partition_id = rows.withColumn(
            _RANGE_PARTITION_COL, F.spark_partition_id()
        )
        rows = rank_and_limit(
            with_partition_id, *group_cols, _RANGE_PARTITION_COL
        ).select(*rows.columns)
    return rank_and_limit(rows, *group_cols)


def add_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column],
    peaks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima, ordered by `order_cols`, within groups of any size.

    Each entry in `sums` adds ``<name>_so_far``, the running sum including the current row, and
    ``<name>_in_all``, the group total. Each entry in `peaks` adds ``<name>_so_far``, the running
    maximum. `order_cols` should uniquely identify a row within its group.

    Rows are range-partitioned evenly and each partition is aggregated independently. Groups that
    span multiple partitions are then adjusted with offsets from the preceding partitions.
    """
    peaks = peaks or {}
    # Range boundaries are sampled, so checkpoint to keep them stable when the rows are read again.
    partitioned_df = eager_checkpoint(
        rows.withColumns({f"_{name}": expr for name, expr in {**sums, **peaks}.items()})
        .repartitionByRange(*group_cols, *order_cols)
        .withColumn(_RANGE_PARTITION_COL, F.spark_partition_id())
    )
    offsets = _compute_partition_offsets(
        partitioned_df, group_cols, list(sums), list(peaks)
    )

    window = Window.partitionBy(*group_cols, _RANGE_PARTITION_COL).orderBy(*order_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = []
    for name in sums:
        local_agg = F.sum(f"_{name}")
        offset = F.zeroifnull(f"_{name}_before")
        agg_exprs.append(
            (offset + local_agg.over(running_window)).alias(f"{name}_so_far")
        )
        agg_exprs.append(
            F.coalesce(f"_{name}_in_all", local_agg.over(full_window)).alias(
                f"{name}_in_all"
            )
        )
    for name in peaks:
        local_agg = F.max(f"_{name}")
        agg_exprs.append(
            F.greatest(local_agg.over(running_window), f"_{name}_before").alias(
                f"{name}_so_far"
            )
        )
    joined_df = null_safe_left_join(
        partitioned_df, F.broadcast(offsets), [*group_cols, _RANGE_PARTITION_COL]
    )
    return joined_df.select(*rows.columns, *agg_exprs)


def _compute_partition_offsets(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    sums: Sequence[str],
    peaks: Sequence[str],
) -> DataFrame:
    """Compute per-partition offsets and group totals for groups that span multiple partitions.

    Only the first and last group in a partition can cross its boundaries, so the result has at most
    two rows per shuffle partition and is safe to broadcast.
    """
    partition_aggs = partitioned_df.groupBy(*group_cols, _RANGE_PARTITION_COL).agg(
        *[F.sum(f"_{name}").alias(f"_{name}") for name in sums],
        *[F.max(f"_{name}").alias(f"_{name}") for name in peaks],
    )
    window = Window.partitionBy(*group_cols).orderBy(_RANGE_PARTITION_COL)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partition_aggs.select(
            *group_cols,
            _RANGE_PARTITION_COL,
            F.count("*").over(full_window).alias("_slices"),
            *[
                F.sum(f"_{name}").over(preceding_window).alias(f"_{name}_before")
                for name in sums
            ],
            *[
                F.sum(f"_{name}").over(full_window).alias(f"_{name}_in_all")
                for name in sums
            ],
            *[
                F.max(f"_{name}").over(preceding_window).alias(f"_{name}_before")
                for name in peaks
            ],
        )
        .filter(F.col("_slices") > 1)
        .drop("_slices")
    )
