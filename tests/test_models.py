import random
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest

from eventweir.models.anomaly import rank_pending_files
from eventweir.models.baseline import clip_outliers
from eventweir.models.failure import predict_failure_risk
from eventweir.models.regression import forecast_volume
from eventweir.plans.predictions import run_failure_model
from eventweir.schemas import BIGINT, DATE, PROCESSED_FILES, RUN_AUDIT, STRING, struct
from eventweir.sources.tables import create_literal_df, create_empty_df
from tests.support import MAY_1, at, event, events, sorted_rows, rows, iso_timestamp

VOLUME_SCHEMA = struct(dag_id=STRING, dt=DATE, input_rows=BIGINT)


def expected_clipped_rows(values: list[int]) -> list[tuple]:
    outliers, inliers = [], values
    for iteration in range(1, len(values) + 1):
        mean = Fraction(sum(inliers), len(inliers))
        threshold = 9 * sum((value - mean) ** 2 for value in inliers) / len(inliers)
        outliers += [
            (value, iteration) for value in inliers if (value - mean) ** 2 > threshold
        ]
        inliers = [value for value in inliers if (value - mean) ** 2 <= threshold]
    return outliers + [(value, None) for value in inliers]


def test_sigma_clipping_matches_exact_arithmetic(spark):
    feeds = {
        "single": [5],
        "equal": [2**62 + 1] * 4,
        "cascade": [100] * 30 + [101] * 30 + [10**power for power in range(3, 12)],
        "both sides": [0] * 50 + [-900, 1_000],
        "huge": [10**18 + 10**6 * step for step in range(30)] + [0],
        **{
            f"on the fence {value}": [1_000] * 9 + [value]
            for value in range(1, 4_000, 37)
        },
    }
    records = [
        {"dag_id": feed, "input_rows": v}
        for feed, values in feeds.items()
        for v in values
    ]
    clipped_df = clip_outliers(
        create_literal_df(spark, records, VOLUME_SCHEMA), "dag_id", "input_rows"
    )
    expected = [
        (feed, *row)
        for feed, values in feeds.items()
        for row in expected_clipped_rows(values)
    ]
    assert rows(clipped_df, "dag_id", "input_rows", "removed_in_round") == sorted_rows(
        expected
    )


def test_forecast_matches_least_squares_fit(spark):
    rng = random.Random(1)
    days = [day for day in range(40) if day % 7 != 3 and rng.random() < 0.8]
    volumes = [1_000 + 9 * day + 70 * (day % 7) + rng.randrange(50) for day in days]
    records = [
        {"dag_id": "feed", "dt": MAY_1 + timedelta(day), "input_rows": volume}
        for day, volume in zip(days, volumes)
    ]

    def featurize(day):
        return [day, *[day % 7 == weekday for weekday in range(7)]]

    weights = np.linalg.lstsq([featurize(day) for day in days], volumes)[0]
    forecast_days = range(days[-1] + 1, days[-1] + 8)
    forecast_df = forecast_volume(create_literal_df(spark, records, VOLUME_SCHEMA))
    assert rows(forecast_df, "forecast_dt", "predicted_rows") == [
        (
            MAY_1 + timedelta(day),
            None if day % 7 == 3 else pytest.approx(weights @ featurize(day)),
        )
        for day in forecast_days
    ]


def test_risk_scores_rank_held_out_runs_and_are_calibrated(spark, data_root):
    predictions = rows(run_failure_model(spark, f"{data_root}/sf0.1"), "failed", "risk")
    failed, risk = (np.array(column) for column in zip(*predictions))
    assert failed.sum() >= 100
    roc_auc = (np.sign(risk[failed][:, None] - risk[~failed]).mean() + 1) / 2
    assert roc_auc >= 0.7
    assert abs(risk.mean() - failed.mean()) <= 0.04
    assert (
        rows(run_failure_model(spark, f"{data_root}/sf0.1"), "failed", "risk")
        == predictions
    )


def test_risk_scores_do_not_leak_future_outcomes(spark):
    def predict_risks(status):
        history = [
            ("trained", "main", -9, -8, "SUCCESS"),
            ("varied", "main", 1, 5, status),
            ("overlapping", "main", 3, 9, "SUCCESS"),
            ("touching", "main", 5, 9, "SUCCESS"),
            ("after", "main", 6, 9, "SUCCESS"),
            ("wrong clock", "new", 4, 2, status),
        ]
        records = [
            dict(
                zip(
                    RUN_AUDIT.columns,
                    (run_id, feed, at(hours=start), at(hours=end), outcome),
                )
            )
            for run_id, feed, start, end, outcome in history
        ]
        audit_df = create_literal_df(spark, records, RUN_AUDIT.schema)
        return dict(rows(predict_failure_risk(audit_df, at()), "run_id", "risk"))

    baseline = predict_risks("SUCCESS")
    with_failures = predict_risks("FAILED")
    assert with_failures.pop("after") > baseline.pop("after")
    assert with_failures == baseline and all(0 < risk < 1 for risk in baseline.values())


def test_injected_anomalies_rank_first_and_report_anomalous_feature(spark):
    rng = random.Random(1)

    def make_file_events(name, size=None, **overrides):
        return [
            event(
                f"{name} {i}",
                raw_file=name,
                device=rng.choice(["web", "ios", "android"]),
                user_id=None if rng.random() < 0.01 else i,
                ingested_at=iso_timestamp(hours=10, seconds=rng.randrange(1, 20)),
            )
            | overrides
            for i in range(size or rng.randrange(150, 250))
        ]

    anomalous_files = {
        "size": make_file_events("size", size=8),
        "null_user_share": make_file_events("null_user_share", user_id=None),
        "median_lag_s": make_file_events(
            "median_lag_s", ingested_at=iso_timestamp(hours=20)
        ),
        "device_mix": make_file_events("device_mix", device="toaster"),
        "repeated_id_share": make_file_events("repeated_id_share", event_id="same"),
    }
    normal_files = [make_file_events(f"usual {i}") for i in range(25)]
    raw_df = events(spark, sum([*normal_files, *anomalous_files.values()], []))
    processed = [{"raw_file": f"usual {i}"} for i in range(20)]

    ranked_df = rank_pending_files(
        raw_df, create_literal_df(spark, processed, PROCESSED_FILES.schema)
    )
    ranked_rows = rows(ranked_df, "place", "unusual", "raw_file", "trait")
    assert [row[:2] for row in ranked_rows] == [
        (rank, rank <= 5) for rank in range(1, 11)
    ]
    assert {row[2:] for row in ranked_rows[:5]} == {
        (name, name) for name in anomalous_files
    }

    no_history_df = rank_pending_files(
        raw_df, create_empty_df(spark, PROCESSED_FILES.schema)
    )
    assert rows(no_history_df, "score") == [(0.0,)] * 30
