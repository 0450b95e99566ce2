"""Predict a run's failure probability using only information available when it starts.

Failures cluster by feed and in time, so the model is a logistic regression on two features: the
feed's historical failure rate, and whether its most recently finished run failed.
"""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.columns import explode_records
from eventweir.operators.ranking import add_running_aggregates
from eventweir.schemas import FAILED, SUCCESS
from eventweir.scratch import checkpoint_with_metrics

# Pseudo-count of runs used to smooth each feed's failure rate toward the overall rate.
_PRIOR_RUNS = 10
# With no training data, the predicted risk equals the feed's smoothed failure rate.
_PRIOR_WEIGHTS = (0.0, 1.0, 0.0)
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class FailureModel:
    """The overall failure rate and the regression weights (intercept and two coefficients)."""

    base_rate: float
    weights: tuple[float, float, float]

    def risk(self) -> Column:
        """Return the failure probability for each row of `with_feed_history`."""
        intercept, log_odds_coef, last_failed_coef = self.weights
        log_odds = (
            intercept
            + log_odds_coef * _feed_log_odds(self.base_rate)
            + last_failed_coef * F.col("last_failed").cast("int")
        )
        return 1 / (1 + F.exp(-log_odds))


def with_feed_history(audit: DataFrame) -> DataFrame:
    """Return each completed run with features from its feed's history strictly before its start.

    An outcome becomes available when the run finishes, but never before the run starts, even with
    clock skew. This prevents a run's own label from leaking into its features.
    """
    outcome_time = F.when(
        F.isnotnull("finished_at"), F.greatest("started_at", "finished_at")
    )
    events = explode_records(
        [
            {"time": F.col("started_at"), "is_outcome": F.lit(False)},
            {"time": outcome_time, "is_outcome": F.lit(True)},
        ]
    )
    is_outcome = F.col("is_outcome")
    failed = F.col("failed")
    timeline = add_running_aggregates(
        audit.filter(F.col("status").isin(SUCCESS, FAILED))
        .select("run_id", "dag_id", (F.col("status") == FAILED).alias("failed"), events)
        .filter(F.isnotnull("time")),
        ["dag_id"],
        ["time", "is_outcome", "run_id"],
        sums={
            "runs": is_outcome.cast("int"),
            "failures": (is_outcome & failed).cast("int"),
        },
        peaks={
            "last_outcome": F.when(is_outcome, F.col("time")),
            "last_failure": F.when(is_outcome & failed, F.col("time")),
        },
    )
    last_failed = (
        F.col("last_failure_so_far") == F.col("last_outcome_so_far")
    ).eqNullSafe(True)
    return timeline.filter(~is_outcome).select(
        "run_id",
        "dag_id",
        "failed",
        F.col("time").alias("started_at"),
        "runs_so_far",
        "failures_so_far",
        last_failed.alias("last_failed"),
    )


def fit(runs: DataFrame, base_rate: float) -> FailureModel:
    """Fit the model to the output of `with_feed_history`.

    Spark counts runs per feature combination, with log odds binned in steps of 0.1. This collects
    at most a few hundred integer counts regardless of input size, and makes the fit deterministic.
    """
    bins = (
        runs.groupBy(
            F.round(_feed_log_odds(base_rate), 1), F.col("last_failed").cast("int")
        )
        .agg(F.count("*"), F.count_if("failed"))
        .collect()
    )
    log_odds, last_failed, trials, failures = (
        np.array(sorted(bins), float).reshape(-1, 4).T
    )
    features = np.column_stack([np.ones_like(log_odds), log_odds, last_failed])
    return FailureModel(base_rate, _fit_logistic_weights(features, trials, failures))


def predict_failure_risk(audit: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the failure `risk` of each completed run that started at or after `train_before`."""
    is_training = F.col("started_at") < train_before
    runs, metrics = checkpoint_with_metrics(
        with_feed_history(audit),
        runs=F.count_if(is_training),
        failures=F.count_if(is_training & F.col("failed")),
    )
    model = fit(
        runs.filter(is_training), (metrics["failures"] + 1) / (metrics["runs"] + 2)
    )
    return runs.filter(~is_training).select(
        "run_id", "dag_id", "failed", model.risk().alias("risk")
    )


def _feed_log_odds(base_rate: float) -> Column:
    smoothed_failures = F.col("failures_so_far") + _PRIOR_RUNS * base_rate
    return F.log(
        smoothed_failures / (F.col("runs_so_far") + _PRIOR_RUNS - smoothed_failures)
    )


def _fit_logistic_weights(
    features: np.ndarray, trials: np.ndarray, failures: np.ndarray
) -> tuple:
    """Fit weights by Newton's method with a unit Gaussian prior, damped to avoid overshooting."""
    prior = np.array(_PRIOR_WEIGHTS)
    weights = prior.copy()
    for _ in range(_MAX_NEWTON_STEPS):
        risk = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (failures - trials * risk) - (weights - prior)
        hessian = (features.T * (trials * risk * (1 - risk))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(features @ step).max(initial=0.0))
        if np.abs(step).max() < 1e-10:
            break
    return tuple(weights.tolist())
