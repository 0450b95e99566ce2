"""Estimate a feed's baseline volume by iterative outlier removal (sigma clipping)."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.operators.skew import estimate_byte_size, join_lookup_table
from eventweir.scratch import eager_checkpoint, checkpoint_with_metrics

_EXACT_DECIMAL = "decimal(38,0)"


def clip_outliers(
    df: DataFrame, group_col: str, value_col: str, n_sigma: int = 3
) -> DataFrame:
    """Add `removed_in_round`, and the `baseline_mean` and `baseline_sd` of each group's inliers.

    Each iteration removes values of the integer `value_col` that are more than `n_sigma` population
    standard deviations from the mean of the remaining values. A group's inliers always form an
    interval, so each iteration is a single aggregation over the groups that have not converged.
    """
    df = eager_checkpoint(df)
    value = F.col(value_col)
    inliers, bounds_per_iteration = df, []
    for iteration in count(1):
        bounds = _fences(inliers, group_col, value, n_sigma).withColumn(
            "pass_no", F.lit(iteration)
        )
        bounds, metrics = checkpoint_with_metrics(
            bounds, bytes=estimate_byte_size(bounds), unsettled=F.count_if("removes")
        )
        bounds_per_iteration.append(bounds)
        if not metrics["unsettled"]:
            break
        unconverged = bounds.filter("removes").select(group_col, "low", "high")
        inliers = join_lookup_table(
            df, unconverged, [group_col], "inner", metrics["bytes"]
        )
        inliers = inliers.filter(value.between(F.col("low"), F.col("high")))

    history = (
        reduce(DataFrame.unionByName, bounds_per_iteration)
        .groupBy(group_col)
        .agg(
            F.sort_array(F.collect_list(F.struct("pass_no", "low", "high"))).alias(
                "_fences"
            ),
            F.max_by("mean", "pass_no").alias("baseline_mean"),
            F.max_by("sd", "pass_no").alias("baseline_sd"),
        )
    )
    violated_bounds = F.filter("_fences", lambda x: ~value.between(x["low"], x["high"]))
    return join_lookup_table(df, history, [group_col]).select(
        *df.columns,
        F.get(violated_bounds, 0)["pass_no"].alias("removed_in_round"),
        "baseline_mean",
        "baseline_sd",
    )


def _fences(df: DataFrame, group_col: str, value: Column, n_sigma: int) -> DataFrame:
    """Compute inclusive `low` and `high` bounds per group; `removes` flags groups with outliers."""
    decimal_value = value.cast(_EXACT_DECIMAL)
    moments = df.groupBy(group_col).agg(
        F.count("*").alias("n"),
        F.try_sum(decimal_value).alias("total"),
        F.try_sum(F.try_multiply(decimal_value, decimal_value)).alias("squares"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("sd"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    bounds = moments.withColumns(
        {
            "low": F.greatest("least", _integer_bound(-1, n_sigma)),
            "high": F.least("greatest", _integer_bound(+1, n_sigma)),
        }
    )
    has_outliers = (F.col("low") > F.col("least")) | (F.col("high") < F.col("greatest"))
    return bounds.select(
        group_col, "mean", "sd", "low", "high", has_outliers.alias("removes")
    )


def _integer_bound(sign: int, n_sigma: int) -> Column:
    """Return the outermost integer within the lower (-1) or upper (+1) clipping threshold.

    Values can fall exactly on the threshold: with nine equal values, a different tenth is exactly
    three sigma from the mean. Floating point is therefore used only to find the nearest integer.
    Exact decimal arithmetic checks whether it is in bounds, unless that overflows 38 digits.
    """
    n = F.col("n").cast(_EXACT_DECIMAL)
    total = F.col("total")
    threshold = F.col("mean") + sign * n_sigma * F.col("sd")
    nearest = F.rint(threshold).try_cast("bigint")
    # The distance from the mean is scaled by n, and the variance by n squared.
    distance = F.try_subtract(F.try_multiply(n, nearest), total)
    variance = F.try_subtract(
        F.try_multiply(n, "squares"), F.try_multiply(total, total)
    )
    exceeds_limit = F.try_multiply(distance, distance) > F.try_multiply(
        variance, F.lit(n_sigma**2)
    )
    out_of_bounds = F.coalesce(
        (F.signum(distance) == sign) & exceeds_limit, sign * (nearest - threshold) > 0
    )
    bound = F.when(out_of_bounds, nearest - sign).otherwise(nearest)
    return F.when(F.col("sd") > 0, bound)
