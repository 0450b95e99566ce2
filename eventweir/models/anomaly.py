"""Anomaly detection for incoming files against a baseline of previously processed files.

A file's features are its row count, defect rates, median ingestion lag, and the distance of its
categorical distributions from the baseline. Each feature is compared with its median over the
processed files, scaled by their spread combined with the sampling noise for the file's size.
Medians and quartiles are used because the processed files also include bad ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.columns import is_not_in, explode_records
from eventweir.functions.times import parse_date, parse_instant, seconds_between
from eventweir.operators.profiling import value_counts
from eventweir.operators.ranking import add_running_aggregates
from eventweir.operators.sketches import estimate_distinct_count
from eventweir.operators.skew import null_safe_left_join
from eventweir.schemas import EVENT_TYPES
from eventweir.scratch import eager_checkpoint

CATEGORICAL_FIELDS = ("event_type", "device", "country")
ANOMALY_THRESHOLD = 4.0

_ID_SKETCH_BITS = 16
_IQR_PER_STDDEV = 1.349
# Lower bounds on the spread, so tiny deviations from a history of identical files are not flagged.
_MIN_SHARE_SPREAD = 0.01
_MIN_LOG_SPREAD = 0.1


def extract_file_features(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the raw `value`, transformed `level` and `noise` per file and feature (`trait`)."""
    processed = manifest.select("raw_file", F.lit(True).alias("processed"))
    file_stats = eager_checkpoint(
        _aggregate_file_stats(raw)
        .join(processed, "raw_file", "left")
        .fillna({"processed": False})
    )
    share_cols = [name for name in file_stats.columns if name.endswith("_share")]
    features = [
        _log_scale_feature("size", F.col("row_count"), F.lit(0.0)),
        _log_scale_feature(
            "median_lag_s", F.col("median_lag_s"), 1 / F.sqrt("row_count")
        ),
        *[_share(F.lit(name), F.col(name)) for name in share_cols],
    ]
    file_cols = ["raw_file", "run_dt", "row_count", "processed"]
    drift_features = _compute_distribution_distances(
        raw, file_stats.select(*file_cols)
    ).select(
        *file_cols,
        explode_records(
            [_share(F.concat("field_name", F.lit("_mix")), F.col("distance"))]
        ),
    )
    return (
        file_stats.select(*file_cols, explode_records(features))
        .unionByName(drift_features)
        .dropna(subset="value")
    )


def fit_baseline(features: DataFrame) -> DataFrame:
    """Compute each feature's median value, median level and robust spread over processed files."""
    quartiles = F.percentile_approx("level", [0.25, 0.5, 0.75])
    return (
        features.filter("processed")
        .groupBy("trait")
        .agg(
            F.percentile_approx("value", 0.5).alias("usual_value"),
            quartiles[1].alias("usual_level"),
            ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV).alias("spread"),
        )
    )


def rank_pending_files(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rank pending files by descending anomaly score, each with its most anomalous feature.

    `score` is that feature's distance from the baseline in standard deviations. If no files have
    been processed yet, there is no baseline and every score is 0.
    """
    features = eager_checkpoint(extract_file_features(raw, manifest))
    z_score = F.abs(F.col("level") - F.col("usual_level")) / F.hypot("spread", "noise")
    scored_feature = F.struct(z_score.alias("score"), "trait", "value", "usual_value")
    scored = (
        features.filter(~F.col("processed"))
        .join(F.broadcast(fit_baseline(features)), "trait", "left")
        .groupBy("raw_file", "run_dt", "row_count")
        .agg(F.max(F.when(z_score.isNotNull(), scored_feature)).alias("worst"))
        .select("raw_file", "run_dt", "row_count", "worst.*")
        .fillna({"score": 0.0})
    )
    ranked = add_running_aggregates(
        scored.withColumn("normality", -F.col("score")),
        [],
        ["normality", "raw_file"],
        sums={"files": F.lit(1)},
    )
    is_anomalous = F.col("score") > ANOMALY_THRESHOLD
    return ranked.select(
        F.col("files_so_far").alias("place"),
        *scored.columns,
        is_anomalous.alias("unusual"),
    )


def _aggregate_file_stats(raw: DataFrame) -> DataFrame:
    lag = seconds_between(parse_instant("ts"), parse_instant("ingested_at"))
    defects = {
        "null_user_share": F.isnull("user_id"),
        "null_id_share": F.isnull("event_id"),
        "bad_type_share": is_not_in("event_type", EVENT_TYPES),
        "unreadable_time_share": F.isnull("lag"),
        "other_date_share": ~parse_date("dt").eqNullSafe(F.col("run_dt")),
    }
    distinct_id_count = estimate_distinct_count(
        F.hll_sketch_agg("event_id", _ID_SKETCH_BITS)
    )
    duplicate_count = F.greatest(F.count("event_id") - distinct_id_count, F.lit(0))
    return (
        raw.withColumn("lag", lag)
        .groupBy("raw_file")
        .agg(
            F.min("run_dt").alias("run_dt"),
            F.count("*").alias("row_count"),
            F.percentile_approx("lag", 0.5, 1000).alias("median_lag_s"),
            (duplicate_count / F.count("*")).alias("repeated_id_share"),
            *[
                (F.count_if(defect) / F.count("*")).alias(name)
                for name, defect in defects.items()
            ],
        )
    )


def _compute_distribution_distances(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Compute the total variation distance from the pooled processed rows, per file and field."""
    counts = eager_checkpoint(
        value_counts(raw, CATEGORICAL_FIELDS, ["raw_file"])
        .withColumnRenamed("row_count", "rows")
        .join(files, "raw_file")
    )
    processed_row_count = files.filter("processed").agg(F.sum("row_count")).scalar()
    baseline = (
        counts.filter("processed")
        .groupBy("field_name", "value")
        .agg(F.sum("rows").alias("usual_rows"))
        .withColumn("usual_share", F.col("usual_rows") / processed_row_count)
    )
    excess = F.greatest(
        F.col("rows") / F.col("row_count") - F.zeroifnull("usual_share"), F.lit(0)
    )
    return (
        null_safe_left_join(counts, baseline, ["field_name", "value"])
        .groupBy(*files.columns, "field_name")
        .agg(F.least(F.round(F.sum(excess), 9), F.lit(1.0)).alias("distance"))
    )


def _share(name: Column, share: Column) -> dict[str, Column]:
    """Build a proportion feature on the arcsine scale, where noise depends only on row count."""
    noise = F.hypot(0.5 / F.sqrt("row_count"), F.lit(_MIN_SHARE_SPREAD))
    return {
        "trait": name,
        "value": share,
        "level": F.asin(F.sqrt(share)),
        "noise": noise,
    }


def _log_scale_feature(name: str, value: Column, noise: Column) -> dict[str, Column]:
    """Build a log-scale feature for comparison by ratio, using asinh to allow negative values."""
    return {
        "trait": F.lit(name),
        "value": value.cast("double"),
        "level": F.asinh(value),
        "noise": F.hypot(noise, F.lit(_MIN_LOG_SPREAD)),
    }
