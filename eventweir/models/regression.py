"""Least-squares models of each feed's output size and input volume.

Both have closed-form solutions based on a few sums, so one aggregation fits all feeds.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.operators.skew import join_lookup_table

_EXACT_DECIMAL = "decimal(38,0)"


def fit_output_size(runs: DataFrame) -> DataFrame:
    """Fit ``curated_bytes = fixed_bytes + bytes_per_row * curated_rows`` for each feed.

    Both coefficients are null unless the feed's runs have at least two distinct row counts.
    """
    has_slope = F.min("curated_rows") < F.max("curated_rows")
    return runs.groupBy("dag_id").agg(
        F.count("*").alias("training_runs"),
        F.when(has_slope, F.regr_intercept("curated_bytes", "curated_rows")).alias(
            "fixed_bytes"
        ),
        F.when(has_slope, F.regr_slope("curated_bytes", "curated_rows")).alias(
            "bytes_per_row"
        ),
    )


def predict_output_size(runs: DataFrame, train_before: date) -> DataFrame:
    """Predict output bytes for runs on or after `train_before`, using each feed's earlier runs."""
    nonempty_runs = runs.filter(F.col("curated_bytes") > 0)
    is_training = F.col("dt") < train_before
    predicted = F.col("fixed_bytes") + F.col("bytes_per_row") * F.col("curated_rows")
    coefficients = fit_output_size(nonempty_runs.filter(is_training))
    return join_lookup_table(
        nonempty_runs.filter(~is_training), coefficients, ["dag_id"]
    ).select(
        "run_id",
        "dag_id",
        "curated_bytes",
        F.zeroifnull("training_runs").alias("training_runs"),
        "bytes_per_row",
        predicted.alias("predicted_bytes"),
    )


def forecast_volume(
    runs: DataFrame, days_ahead: int = 7, min_days: int = 14
) -> DataFrame:
    """Forecast each feed's daily input rows for the days after its last observed date.

    The model has one intercept per weekday and a shared linear trend. The slope is fitted on
    observations centred on their weekday's mean, and each weekday's line passes through that mean.
    The forecast is null for weekdays with no observations.
    """
    day = F.unix_date("dt").cast(_EXACT_DECIMAL)
    volume = F.col("volume")
    n_days = F.count("*")

    def compute_comoment(other: Column) -> Column:
        """Compute the co-moment with `day` in exact decimals to avoid catastrophic cancellation."""
        return (n_days * F.sum(day * other) - F.sum(day) * F.sum(other)).cast(
            "double"
        ) / n_days

    input_rows = F.col("input_rows").cast(_EXACT_DECIMAL)
    daily_volume = runs.groupBy("dag_id", "dt").agg(F.sum(input_rows).alias("volume"))
    sums = F.struct(
        n_days.alias("days"), F.sum(day).alias("day"), F.sum(volume).alias("volume")
    )
    weekday_stats = daily_volume.groupBy(
        "dag_id", F.weekday("dt").alias("weekday")
    ).agg(
        sums.alias("sums"),
        F.max("dt").alias("last_dt"),
        compute_comoment(volume).alias("sxy"),
        compute_comoment(day).alias("sxx"),
    )
    feed_models = weekday_stats.groupBy("dag_id").agg(
        F.sum("sums.days").alias("observed_days"),
        F.max("last_dt").alias("last_dt"),
        F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "sums"))).alias(
            "by_weekday"
        ),
    )
    weekday_sums = F.try_element_at("by_weekday", F.weekday("forecast_dt"))
    day_offset_sum = (
        weekday_sums["days"] * F.unix_date("forecast_dt") - weekday_sums["day"]
    )
    predicted = (
        weekday_sums["volume"] + F.col("slope") * day_offset_sum
    ) / weekday_sums["days"]
    return (
        feed_models.filter(F.col("observed_days") >= min_days)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days_ahead))))
        .withColumn("forecast_dt", F.date_add("last_dt", F.col("ahead")))
        .select(
            "dag_id", "forecast_dt", predicted.alias("predicted_rows"), "observed_days"
        )
    )
