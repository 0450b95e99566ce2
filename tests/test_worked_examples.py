"""Tests for reports on small synthetic inputs, with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from eventweir.plans.catalog import discover_plans
from tests.support import (
    MAY_1,
    assert_same_rows,
    at,
    event,
    sorted_rows,
    rows,
    iso_timestamp,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: discover_plans()[name](
        spark, write_tables(tmp_path, **tables)
    )


def assert_rows(result, *expected):
    assert_same_rows(rows(result), sorted_rows(expected))


def may_date(day: int) -> date:
    return MAY_1 + timedelta(day - 1)


def naive_timestamp(hours: float):
    return at(hours=hours).replace(tzinfo=None)


def run(
    run_id,
    start=0,
    end=None,
    status="SUCCESS",
    feed="f",
    raw="data/raw/a",
    folder="out",
):
    finished_at = None if end is None else at(hours=end)
    return run_id, feed, at(hours=start), finished_at, status, raw, folder, None


def stats(run_id, input_rows=100, kept=100, dt=MAY_1, raw_file="a", size=0, hours=0):
    return run_id, dt, raw_file, input_rows, kept, 1, size, 10, at(hours=hours)


def make_quality_result(run_id, passed, hours=0, check_name="c", details=None):
    return run_id, check_name, passed, details, at(hours=hours)


def entry(raw_file, run_id, dt=MAY_1, hours=0):
    return raw_file, dt, run_id, at(hours=hours)


def make_user_event(user_id, day):
    return event("e", user_id=user_id, dt=str(may_date(day)))


def test_weekly_active_users_use_rolling_seven_day_window(report):
    raw_events = [
        make_user_event(1, 1),
        make_user_event(1, 1),
        make_user_event(2, 7),
        make_user_event(2, 8),
        make_user_event(None, 8),
    ]
    result = report("active_users", raw_events=raw_events)
    assert_rows(
        result, (may_date(1), 1, 1, 1), (may_date(7), 1, 2, 1), (may_date(8), 1, 1, 0)
    )


def test_weekly_cohorts_start_on_monday(report):
    raw_events = [
        make_user_event(1, 4),
        make_user_event(2, 1),
        make_user_event(1, 5),
        make_user_event(3, 5),
    ]
    result = report("weekly_retention", raw_events=raw_events)
    assert_rows(
        result,
        (may_date(-2), 0, 2, 2, 1.0),
        (may_date(-2), 1, 1, 2, 0.5),
        (may_date(5), 0, 1, 1, 1.0),
    )


def test_session_ends_at_midnight_utc(report):
    raw_events = [
        event("a", ts=iso_timestamp(hours=1)),
        event("a", ts="2025-05-02T01:00:00+02:00", subreddit=""),
        event("b", ts=iso_timestamp(hours=24), event_type="signup", subreddit=None),
    ]
    assert_rows(
        report("session_summary", raw_events=raw_events),
        (1, "1-1", may_date(1), naive_timestamp(1), naive_timestamp(23), 1, 2, False),
        (1, "1-1", may_date(2), naive_timestamp(24), naive_timestamp(24), 1, 0, True),
    )


def test_top_communities_breaks_ties_by_name_and_limits_to_ten(report):
    raw_events = [
        *[event("1", subreddit=name) for name in "abcdefghijkk"],
        event("2", subreddit="j"),
    ]
    result = report("top_communities", raw_events=raw_events).select(
        "place", "subreddit"
    )
    assert_rows(result, *enumerate("jabcdefghi", 1))


def test_funnel_steps_require_strictly_increasing_timestamps(report):
    journeys = {1: (1, 2, 3), 2: (1, 1, 3), 3: (1, 3, 2)}
    raw_events = [
        event(
            "e", user_id=user_id, event_type=event_type, ts=iso_timestamp(hours=hours)
        )
        for user_id, step_hours in journeys.items()
        for event_type, hours in zip(("view", "click", "signup"), step_hours)
    ]
    assert_rows(report("signup_funnel", raw_events=raw_events), (MAY_1, 3, 2, 1))


def test_cube_distinguishes_null_device_from_total(report):
    cube_df = report(
        "metrics_cube", raw_events=[event("a"), event("a"), event("b", device=None)]
    )
    result = cube_df.filter("totalled IN (5, 7)").select(
        "device", "totalled", "cnt", "user_count"
    )
    assert_rows(result, ("web", 5, 1, 1), (None, 5, 1, 1), (None, 7, 2, 1))


def test_drift_is_measured_against_previous_seven_days(report):
    types_by_day = {
        1: ["view", "view", "view", "click"],
        8: ["view", None],
        16: ["view"],
    }
    raw_events = [
        event("e", event_type=event_type, run_dt=may_date(day))
        for day in types_by_day
        for event_type in types_by_day[day]
    ]
    result = report("event_mix_drift", raw_events=raw_events).drop("raw_file")
    assert_rows(
        result,
        (may_date(1), 4, 0, None),
        (may_date(8), 2, 4, 0.5),
        (may_date(16), 1, 0, None),
    )


def test_column_profile_handles_mixed_and_all_null_columns(report):
    raw_events = [
        event("e", device=device, country=None)
        for device in ("é😀", "é😀", "a", "a", "", None)
    ]
    profile_df = report("column_profile", raw_events=raw_events).filter(
        "field_name IN ('device', 'country')"
    )
    expected = ("device", 6, 1, 1, 3, 2, "a", 2), ("country", 6, 6, 0, 0, None, None, 0)
    assert_rows(profile_df.drop("run_dt"), *expected)


def test_short_dedup_horizon_misses_duplicates_five_days_later(report):
    def make_delivered_event(event_id, ingest_day, run_day):
        return event(
            event_id,
            ingested_at=iso_timestamp(days=ingest_day - 1, hours=9),
            run_dt=may_date(run_day),
        )

    raw_events = [
        make_delivered_event("clock", 5, 5),
        *[make_delivered_event("at once", 1, 1)] * 2,
    ]
    raw_events += [
        make_delivered_event("redelivered", 1, 1),
        make_delivered_event("redelivered", 1, 6),
    ]
    raw_events += [
        make_delivered_event("resent", 1, 1),
        make_delivered_event("resent", 6, 6),
    ]
    result = report("dedup_horizons", raw_events=raw_events).filter(
        "horizon_hours IN (1, 72, 168)"
    )
    assert_rows(result, (1, 1, 1, 1, 1 / 3), (72, 2, 0, 1, 2 / 3), (168, 3, 0, 0, 1.0))


def test_last_sent_finish_message_closes_run_regardless_of_arrival_order(report):
    status_updates = [
        ("new", "FAILED", 5),
        ("new", "RUNNING", 1),
        ("new", "SUCCESS", 4),
    ]
    status_updates += [
        ("new", "RUNNING", 0),
        ("old", "RUNNING", 9),
        ("unknown", "SUCCESS", 9),
    ]
    messages = [
        (message_id, run_id, "f", status, "a", "someday", at(hours=hours))
        for message_id, (run_id, status, hours) in enumerate(status_updates)
    ]
    result = report("audit_upsert", run_audit=[run("old", 0, 1)], run_messages=messages)
    assert_rows(
        result.drop("dag_id", "raw_path"),
        (
            "new",
            naive_timestamp(1),
            naive_timestamp(5),
            "FAILED",
            "warehouse/curated/dt=someday",
            "failed",
        ),
        ("old", naive_timestamp(0), naive_timestamp(1), "SUCCESS", "out", None),
    )


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        ("newest_runs", "run_audit", run),
        ("newest_run_stats", "run_stats", lambda key, hours: stats(key, hours=hours)),
        (
            "newest_processed_files",
            "processed_files",
            lambda key, hours: entry(key, "r", hours=hours),
        ),
    ],
)
def test_latest_five_rows_break_ties_by_code_point(report, name, table, row):
    result = report(name, **{table: [row(key, int(key == "z")) for key in "cbaBAz"]})
    assert_rows(result.select(result.columns[:2]), *enumerate("zABab", 1))


def test_tied_check_results_sort_failures_first_and_keep_duplicates(report):
    results = [
        make_quality_result("r", True),
        make_quality_result("r", False),
        *[make_quality_result("r", False, details="x")] * 2,
    ]
    result = report("newest_check_results", quality_results=results)
    expected = (1, False, "x"), (2, False, "x"), (3, False, None), (4, True, None)
    assert_rows(result.select("place", "passed", "details"), *expected)


def test_overview_and_gap_reports_handle_partially_recorded_runs(report):
    metadata_tables = {
        "run_audit": [run("done", 0, 0.5), run("open", status="RUNNING")],
        "run_stats": [stats("open", 10, 9)],
        "quality_results": [
            make_quality_result("done", False),
            make_quality_result("done", True, hours=1),
        ],
        "processed_files": [entry("a", "done")],
    }
    assert_rows(
        report("run_overview", **metadata_tables).drop("dag_id", "status"),
        ("done", 1800.0, None, None, 1, 0, True),
        ("open", None, 10, 9, 0, 0, False),
    )
    expected_gaps = (
        ("done", "no_stats"),
        ("done", "missing_checks"),
        ("open", "stats_without_success"),
    )
    assert_rows(
        report("bookkeeping_gaps", **metadata_tables).drop("dag_id"), *expected_gaps
    )


def test_check_trend_parses_first_metric_from_latest_attempt(report):
    results = [
        make_quality_result("a", False, details="n=99"),
        make_quality_result("a", True, 1, details="p=1.25 (t=5.00)"),
    ]
    result = report(
        "check_result_trend",
        quality_results=[*results, make_quality_result("b", False)],
    )
    assert_rows(result, (MAY_1, "c", 2, 1, 0.5, 1.25))


def test_run_without_check_result_does_not_break_failure_streak(report):
    audit_rows = [run(run_id, start) for start, run_id in enumerate("abcdefgh")]
    results = [make_quality_result(run_id, run_id in "df") for run_id in "acdefgh"]
    result = report(
        "check_failure_streaks", run_audit=audit_rows, quality_results=results
    )
    assert_rows(result, ("f", "c", "a", "c", 2, False), ("f", "c", "g", "h", 2, True))


def test_drop_rate_equal_to_threshold_passes(report):
    stats_rows = [stats("five", 100, 95), stats("empty", 0, 0), stats("grown", 10, 20)]
    result = report("drop_rate_thresholds", run_stats=stats_rows).drop(
        "dt", "runs", "empty_runs"
    )
    assert_rows(result, (1, 2, 95), (2, 2, 95), (5, 1, 0), (10, 1, 0))


def test_duration_percentiles_use_nearest_rank_over_valid_successful_runs(report):
    audit_rows = [
        run("a", 0, 1),
        run("b", 0, 2),
        run("backwards", 5, 4),
        run("c", 0, 9, "FAILED"),
    ]
    result = report(
        "run_reliability", run_audit=[*audit_rows, run("d", status="RUNNING")]
    )
    assert_rows(result, ("f", MAY_1, 5, 3, 1, 0.75, 3600.0, 7200.0))


def test_run_is_stuck_after_more_than_24_hours(report):
    audit_rows = [
        run("now", 30),
        run("a day", 6, status="RUNNING"),
        run("old", 0, status="RUNNING"),
    ]
    audit_rows.append(run("no file", 5.5, status="RUNNING", raw=None))
    result = report(
        "stuck_runs", run_audit=audit_rows, processed_files=[entry("a", "other")]
    )
    assert_rows(
        result, ("old", "f", 30.0, "a", True), ("no file", "f", 24.5, None, False)
    )


def test_detects_overwritten_and_concurrent_runs_in_shared_output_folder(report):
    audit_rows = [
        run("lost", 0, 2, raw="b"),
        run("same file", 1, 3),
        run("owner", 3, 4),
    ]
    audit_rows.append(run("elsewhere", 0, 9, feed="g"))
    overwritten_df = report(
        "overwritten_runs", run_audit=audit_rows, run_stats=[stats("lost", kept=7)]
    )
    assert_rows(overwritten_df, ("lost", "f", "out", "owner", 7))
    concurrent_df = report("concurrent_runs", run_audit=audit_rows)
    assert_rows(concurrent_df, ("lost", "f", "out", 1), ("same file", "f", "out", 1))


def test_missing_run_dates_ignores_unaudited_runs(report):
    manifest = [entry(str(day), "r", may_date(day)) for day in (1, 2, 6)] + [
        entry("x", "other", may_date(4))
    ]
    result = report("missing_run_dates", run_audit=[run("r")], processed_files=manifest)
    assert_rows(result, ("f", may_date(3), may_date(5), 3))


def test_hidden_and_nested_files_count_toward_folder_size_but_not_fragmentation(report):
    paths = [
        *[f"out/{n}.parquet" for n in range(5)],
        "out/.5.parquet",
        "out/deep/x",
        "out_old/y",
    ]
    files = [(f"f/{path}", 10, at()) for path in paths]
    audit_rows = [run("a"), run("b"), run("c", folder="gone")]
    sizes_df = report("output_folder_bytes", run_audit=audit_rows, stored_files=files)
    assert_rows(sizes_df, ("f", "out", 7, 70), ("f", "gone", 0, 0))
    assert_rows(report("fragmented_folders", stored_files=files), ("f/out", 5, 50, 4))


def test_storage_cost_accumulates_across_months(report):
    stats_rows = [
        stats("a", size=500),
        stats("b", 5, 0, dt=may_date(32)),
        stats("unaudited", size=100),
    ]
    assert_rows(
        report(
            "storage_cost_trend", run_audit=[run("a"), run("b")], run_stats=stats_rows
        ),
        ("f", MAY_1, 1, 100, 100, 510, 5.0, 510),
        ("f", may_date(32), 1, 5, 0, 10, None, 520),
        (None, MAY_1, 1, 100, 100, 110, 1.0, 110),
    )
