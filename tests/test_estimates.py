"""Tests that compare sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventweir.operators.sampling import sample_per_group
from eventweir.operators.sketches import (
    estimate_active_users,
    build_daily_user_sketches,
    find_heavy_hitters,
    estimate_ingest_lag_percentiles,
)
from eventweir.plans import estimates
from eventweir.plans import sql_fragments as sql
from eventweir.sources.tables import load
from tests.awkward import generate_edge_case_tables
from tests.support import event, events, rows, run_sql, write_tables


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "ordinary":
        return f"{data_root}/sf0.1"
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=5)
    )


def exact(data_dir, query):
    return run_sql(data_dir, query)[1]


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    expected = exact(
        data_dir,
        f"""SELECT grain, date_trunc(grain, dt)::DATE, count(DISTINCT user_id)
        FROM {sql.TYPED}, unnest(['day', 'week', 'month']) grains(grain)
        WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND dt IS NOT NULL GROUP BY ALL""",
    )
    estimated = rows(estimates.approx_active_users(spark, data_dir))
    for (*period, estimate), (*expected_period, user_count) in zip(
        estimated, expected, strict=True
    ):
        assert period == expected_period
        assert estimate == pytest.approx(user_count, rel=0.05, abs=2)


def test_duplicates_and_row_order_do_not_change_estimate(spark):
    def estimate(df):
        return rows(estimate_active_users(build_daily_user_sketches(df)))

    raw_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "id AS user_id",
        "'e' AS event_id",
        "if(id < 900, '2025-05-01', '2025-05-02') AS dt",
    )
    assert estimate(raw_df.union(raw_df).repartition(5)) == estimate(raw_df)
    assert estimate(raw_df.sortWithinPartitions(F.desc("user_id"))) == estimate(raw_df)


def test_distinct_id_estimates_are_within_two_percent(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT run_dt, count(*), count(*) - count(event_id), count(DISTINCT event_id)
        FROM raw_events GROUP BY ALL""",
    )
    estimated = rows(estimates.approx_duplicate_check(spark, data_dir))
    for row, (run_dt, count, null_count, distinct_count) in zip(
        estimated, expected, strict=True
    ):
        assert row[:3] == (run_dt, count, null_count)
        assert (
            row[3] == pytest.approx(distinct_count, rel=0.02, abs=2)
            and row[3] <= count - null_count
        )
        assert row[4:] == (100 * (count - row[3]) / count, row[4] > 5)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    expected = exact(
        data_dir,
        f"""SELECT run_dt, device, list_sort(list(epoch_us(ingested_ts) - epoch_us(event_ts)))
        FROM {sql.TYPED} WHERE ingested_ts IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL""",
    )
    estimated = rows(estimates.approx_ingest_lag(spark, data_dir))
    for row, (run_dt, device, lags) in zip(estimated, expected, strict=True):
        assert row[:3] == (run_dt, device, len(lags))
        tolerance = 0.005 * len(lags) + 1
        for lag, quantile in zip(row[3:], (0.5, 0.95, 0.99)):
            first = bisect_left(lags, lag) + 1
            last = bisect_right(lags, lag)
            assert (
                first <= last
                and first - tolerance <= quantile * len(lags) <= last + tolerance
            )


def test_lag_beyond_double_precision_stays_exact(spark):
    late_event = event(
        "a", ts="0001-01-01T00:00:00.000001Z", ingested_at="1970-01-01T00:00:00Z"
    )
    lags_df = estimate_ingest_lag_percentiles(events(spark, [late_event]))
    assert rows(lags_df, "p50_us") == [(62_135_596_800_000_000 - 1,)]


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    assert rows(estimates.approx_heavy_users(spark, data_dir)) == exact(
        data_dir,
        """SELECT user_id, count(*), (sum(count(*)) OVER ())::BIGINT AS total FROM raw_events
        WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY 1000 * count(*) >= total""",
    )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(0, 400_000, 1, 40).selectExpr(
        "if(id % 1000 = 0, -1, id) AS value"
    )
    assert rows(find_heavy_hitters(values_df, "value")) == [(-1, 400, 400_000)]


def test_bloom_filter_has_no_false_negatives_and_is_compact(spark, data_dir, tmp_path):
    expected = exact(
        data_dir,
        f"""SELECT event_id, bool_or(NOT pending) FROM (SELECT *, {sql.IS_PENDING} AS pending
        FROM raw_events) WHERE event_id IS NOT NULL GROUP BY ALL HAVING bool_or(pending)""",
    )
    actual = rows(estimates.approx_seen_before(spark, data_dir, f"{tmp_path}/filter"))
    assert [event_id for event_id, _ in actual] == [
        event_id for event_id, _ in expected
    ]
    outcomes = Counter(
        (seen, maybe_seen) for (_, seen), (_, maybe_seen) in zip(expected, actual)
    )
    assert outcomes[True, True] > 0 and outcomes[True, False] == 0
    assert outcomes[False, True] <= 0.005 * outcomes[False, False] + 2

    [(processed_count,)] = exact(
        data_dir, f"SELECT count(*) FROM raw_events WHERE NOT ({sql.IS_PENDING})"
    )
    stored_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("filter/*.parquet")
    )
    assert 0 < stored_bytes < 3 * processed_count + 10_000


def test_stratified_sample_has_expected_size_weights_and_distribution(spark, data_dir):
    raw_rows = rows(load(spark, data_dir, "raw_events"))
    sample = rows(estimates.review_sample(spark, data_dir))
    sizes = Counter(row[-1] for row in raw_rows)
    assert Counter(row[-2] for row in sample) == {
        day: min(n, 100) for day, n in sizes.items()
    }
    assert all(weight == max(1, sizes[day] / 100) for *_, day, weight in sample)
    assert Counter(row[:-1] for row in sample) <= Counter(raw_rows)

    raw_file_index = 10
    expected_counts = Counter()
    for row in raw_rows:
        expected_counts[row[raw_file_index]] += min(1, 100 / sizes[row[-1]])
    sampled_counts = Counter(row[raw_file_index] for row in sample)
    for name, mean in expected_counts.items():
        assert abs(sampled_counts[name] - mean) <= 5 * math.sqrt(mean) + 5


def test_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(2_000).withColumn("group", F.nullif(F.col("id") % 2, F.lit(0)))
    sample = rows(sample_per_group(df, ["group"], 10, seed=1))
    assert rows(sample_per_group(df.repartition(7), ["group"], 10, seed=1)) == sample
    assert rows(sample_per_group(df, ["group"], 10, seed=2)) != sample


def test_duplicate_rows_are_sampled_individually(spark):
    # In each of 200 groups, 100 of the 300 rows are identical.
    df = spark.range(60_000).selectExpr(
        "id % 200 AS group", "greatest(id, 19999) AS value"
    )
    sample_df = sample_per_group(df, ["group"], 30, seed=1)
    counts_df = sample_df.groupBy("group").agg(
        F.count_if(F.col("value") == 19_999).alias("copies")
    )
    [(mean, variance)] = rows(counts_df, F.avg("copies"), F.variance("copies"))
    assert mean == pytest.approx(10, abs=0.7)
    assert variance == pytest.approx(30 * (1 / 3) * (2 / 3) * (270 / 299), rel=0.35)
