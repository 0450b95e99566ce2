"""Tests that compare each plan with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from eventweir.plans.catalog import discover_plans
from tests.awkward import generate_edge_case_tables
from tests.definitions import REFERENCE_QUERIES, UNCHECKED_COLUMNS
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    configured,
    rows,
    write_tables,
)

PLANS = discover_plans()

# Spark scheduling overhead dominates on tables this small, so run several plans concurrently.
MAX_CONCURRENT_PLANS = 6


def compare(spark, plan, data_dir, has_input):
    result_df = plan(spark, data_dir)
    if plan in REFERENCE_QUERIES:
        assert_matches_sql(
            result_df.drop(*UNCHECKED_COLUMNS.get(plan, ())),
            data_dir,
            REFERENCE_QUERIES[plan],
        )
    else:
        assert bool(rows(result_df)) == has_input


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def comparisons(request, spark, data_root, tmp_path_factory):
    """Check the plans selected for this dataset and return the completed futures by plan name."""
    dataset, data_dir = request.param, f"{data_root}/sf0.01"
    if dataset != "ordinary":
        tables = generate_edge_case_tables(seed=1) if dataset == "awkward" else {}
        data_dir = write_tables(tmp_path_factory.mktemp(dataset), **tables)

    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    selected_plans = [
        case["name"] for case in cases if case.get("comparisons") == dataset
    ]
    spark_conf = LARGE_DATA_CONF if dataset == "awkward" else {}
    with configured(spark, spark_conf), ThreadPoolExecutor(
        MAX_CONCURRENT_PLANS
    ) as pool:
        return {
            name: pool.submit(
                compare, spark, PLANS[name], data_dir, has_input=dataset != "empty"
            )
            for name in selected_plans
        }


@pytest.mark.parametrize("name", PLANS)
def test_plan(comparisons, name):
    comparisons[name].result()


def test_every_plan_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "plans.md").read_text()
    assert [name for name in PLANS if f"`{name}`" not in guide] == []
