"""Baselines, forecasts and anomaly detection for feeds."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from eventweir.models import anomaly, baseline, failure, regression
from eventweir.operators.run_history import with_dag_id
from eventweir.sources.tables import load

# Training cutoff: models are fitted on runs before this date and score the remaining runs.
TRAIN_BEFORE = date(2025, 4, 1)


def volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's baseline input volume and flag outlier runs using sigma clipping.

    Runs more than three standard deviations from their feed's mean are removed iteratively until
    convergence. Returns one row per run, with the baseline computed from the inliers.
    """
    runs = _load_audited_stats(spark, data_dir).select("run_id", "dag_id", "input_rows")
    return baseline.clip_outliers(runs, "dag_id", "input_rows")


VOLUME_BASELINE_SQL = """
WITH RECURSIVE passes AS (
    SELECT run_id, dag_id, input_rows, 0 AS pass_no, false AS removed, true AS unsettled
    FROM run_stats JOIN run_audit USING (run_id)
    UNION ALL
    SELECT run_id, dag_id, input_rows, pass_no + 1, gap * gap > 9 * scatter,
           bool_or(gap * gap > 9 * scatter) OVER (PARTITION BY dag_id)
    FROM (SELECT *, count(*) OVER feed * input_rows::HUGEINT - sum(input_rows) OVER feed AS gap,
                 count(*) OVER feed * sum(input_rows::HUGEINT * input_rows) OVER feed
                 - sum(input_rows) OVER feed * sum(input_rows) OVER feed AS scatter
          FROM passes WHERE unsettled AND NOT removed WINDOW feed AS (PARTITION BY dag_id))
)
SELECT *, avg(input_rows) FILTER (removed_in_round IS NULL) OVER feed AS baseline_mean,
       stddev_pop(input_rows) FILTER (removed_in_round IS NULL) OVER feed AS baseline_sd
FROM (SELECT run_id, dag_id, input_rows, max(pass_no) FILTER (removed) AS removed_in_round
      FROM passes GROUP BY ALL)
WINDOW feed AS (PARTITION BY dag_id)
"""


def output_size_model(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each recent run's curated bytes from its row count, using a per-feed regression."""
    return regression.predict_output_size(
        _load_audited_stats(spark, data_dir), train_before
    )


OUTPUT_SIZE_SQL = f"""
WITH runs AS (FROM run_stats JOIN run_audit USING (run_id) WHERE curated_bytes > 0),
fits AS (
    SELECT dag_id, count(*) AS fitted, regr_intercept(curated_bytes, curated_rows) AS fixed_bytes,
           CASE WHEN count(DISTINCT curated_rows) > 1
                THEN regr_slope(curated_bytes, curated_rows) END AS bytes_per_row
    FROM runs WHERE dt < '{TRAIN_BEFORE}' GROUP BY dag_id
)
SELECT run_id, dag_id, curated_bytes, coalesce(fitted, 0) AS training_runs, bytes_per_row,
       fixed_bytes + bytes_per_row * curated_rows AS predicted_bytes
FROM runs LEFT JOIN fits USING (dag_id) WHERE dt >= '{TRAIN_BEFORE}'
"""


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each feed's daily input rows for the next week from trend and weekly seasonality.

    Feeds with fewer than 14 observed days are excluded.
    """
    return regression.forecast_volume(_load_audited_stats(spark, data_dir))


VOLUME_FORECAST_SQL = """
WITH daily AS (
    SELECT dag_id, dt, dt - min(dt) OVER (PARTITION BY dag_id) AS x, sum(input_rows) AS y
    FROM run_stats JOIN run_audit USING (run_id) GROUP BY dag_id, dt
), levels AS (
    SELECT dag_id, isodow(dt) AS day_of_week, avg(x) AS mean_x, avg(y) AS mean_y
    FROM daily GROUP BY ALL
), feeds AS (
    SELECT dag_id, count(*) AS observed_days, max(dt) AS last_dt, max(x) AS last_x,
           sum((x - mean_x) * (y - mean_y)) / sum((x - mean_x) ** 2) AS slope
    FROM daily JOIN levels USING (dag_id) WHERE isodow(dt) = day_of_week
    GROUP BY dag_id HAVING count(*) >= 14
)
SELECT future.dag_id, last_dt + ahead AS forecast_dt,
       mean_y + slope * (last_x + ahead - mean_x) AS predicted_rows, observed_days
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS ahead FROM feeds) future
LEFT JOIN levels ON levels.dag_id = future.dag_id AND day_of_week = isodow(last_dt + ahead)
"""


def run_failure_model(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each recent run's failure risk as of its start time, alongside the actual outcome."""
    cutoff = datetime.combine(train_before, time.min, UTC)
    return failure.predict_failure_risk(load(spark, data_dir, "run_audit"), cutoff)


def file_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pending files by anomaly score, using processed files as the baseline.

    `trait` is the most anomalous feature, such as size or null ID rate. `score` is the difference
    between its `value` and the baseline `usual_value`, in standard deviations.
    """
    return anomaly.rank_pending_files(
        load(spark, data_dir, "raw_events"), load(spark, data_dir, "processed_files")
    )


def _load_audited_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_dag_id(
        load(spark, data_dir, "run_stats"), load(spark, data_dir, "run_audit")
    )
