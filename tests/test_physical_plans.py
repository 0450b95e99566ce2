"""Tests for the scans and shuffles in the physical plans of the main queries."""

import re

import pytest

from eventweir.operators.curation import (
    compact,
    drop_causes,
    dropped,
    duplicate_conflicts,
)
from eventweir.plans import (
    bookkeeping,
    deliveries,
    engagement,
    ingest,
    metrics,
    quality,
)
from eventweir.sources.tables import load


@pytest.fixture
def explained(spark, data_root, capsys):
    def explain(plan) -> str:
        plan(spark, f"{data_root}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan_text, re.MULTILINE))


def columns_read(plan_text: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan_text)[1])
    )


def test_daily_metrics_shuffles_events_once_and_prunes_columns(explained):
    plan = explained(metrics.daily_metrics)
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "Window"),
    ) == (1, 2, 0)
    assert "PushedFilters: [IsNotNull(event_id)]" in plan and "partial_min" in plan
    assert columns_read(plan).isdisjoint({"subreddit", "device", "country", "run_dt"})


def test_quality_suite_uses_single_scan_of_three_columns(explained):
    plan = explained(quality.quality_suite)
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Expand")) == (1, 0)
    assert columns_read(plan) == {"event_id", "user_id", "event_type"}


def test_typed_events_has_no_shuffle_or_python_udf(explained):
    plan = explained(ingest.typed_events)
    assert "Exchange" not in plan and "Python" not in plan


def test_events_are_aggregated_before_manifest_join(explained):
    tree = explained(deliveries.pending_files).split("\n\n")[0]
    assert tree.index("Join") < tree.index("HashAggregate")


def test_top_n_limit_is_applied_before_shuffle(explained):
    plan = explained(bookkeeping.newest_runs)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert (
        count_plan_nodes(explained(engagement.top_communities), "WindowGroupLimit") == 2
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("report", [compact, drop_causes, dropped, duplicate_conflicts])
def test_deduplication_reports_avoid_shuffle_joins_with_broadcast_disabled(
    explained, report
):
    plan = explained(
        lambda spark, data_dir: report(load(spark, data_dir, "raw_events"))
    )
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
