import pytest

from eventweir.operators.constraints import build_constraint_report
from eventweir.operators.quality import (
    DROP_RATE_CHECK,
    EVENT_SUITE,
    AllowedValues,
    DropRate,
    SqlCondition,
    NoDuplicates,
    NotNull,
    Suite,
)
from eventweir.operators.rules import evaluate_rules, learn_allowed_values
from eventweir.schemas import CHECK_RULE, DAILY_METRICS
from eventweir.sources.tables import create_literal_df
from tests.support import MAY_1, event, events, rows


def verdicts(df) -> dict[str, tuple]:
    return {row.check_name: (row.passed, row.details) for row in df.collect()}


def test_valid_events_pass_all_five_checks_in_order(spark):
    raw_df = events(spark, [event("a"), event("b", event_type="vote")])
    assert list(verdicts(EVENT_SUITE.run(raw_df)).items()) == [
        ("non_null_user_id", (True, "user_id: null_count=0")),
        ("non_null_event_id", (True, "event_id: null_count=0")),
        (
            "allowed_event_type",
            (
                True,
                "event_type: bad_values_count=0, "
                "allowed=['view', 'click', 'vote', 'comment', 'signup']",
            ),
        ),
        ("no_duplicate_event_id", (True, "event_id: duplicate_count=0")),
        (DROP_RATE_CHECK, (True, "drop_pct=0.00 (threshold=5.00)")),
    ]


def test_nulls_count_as_duplicate_keys_but_pass_allowed_values(spark):
    raw_df = events(spark, [event(None, event_type=None)] * 3)
    counts = rows(EVENT_SUITE.run(raw_df), "check_no", "bad_count")
    assert counts == [(1, 0), (2, 3), (3, 0), (4, 2), (5, 3)]


def test_empty_input_fails_only_drop_rate_check(spark):
    results = verdicts(EVENT_SUITE.run(events(spark, [])))
    assert results.pop(DROP_RATE_CHECK) == (False, "input_rows=0 (unexpected)")
    assert [passed for passed, _ in results.values()] == [True] * 4


@pytest.mark.parametrize(
    "input_rows, curated_rows, passed, figure",
    [(140, 133, True, "5.00"), (139, 132, False, "5.04"), (10, 12, True, "0.00")],
)
def test_drop_rate_uses_given_curated_row_count(
    spark, input_rows, curated_rows, passed, figure
):
    suite = Suite((DropRate("loss"),), key="id")
    results = verdicts(suite.run(spark.range(input_rows), curated_rows=curated_rows))
    assert results == {"loss": (passed, f"drop_pct={figure} (threshold=5.00)")}


def test_custom_checks_run_per_group_on_any_table(spark):
    numbers_df = spark.range(6).selectExpr("id % 2 AS odd", "nullif(id, 4) AS n")
    suite = Suite(
        (SqlCondition("small", "n < 3"), AllowedValues("listed", "n", (0, 2, None)))
    )
    assert rows(
        suite.run(numbers_df, by=["odd"]), "odd", "check_name", "bad_count"
    ) == [
        (0, "listed", 0),
        (0, "small", 0),
        (1, "listed", 3),
        (1, "small", 2),
    ]


@pytest.mark.parametrize(
    "checks",
    [
        (),
        (NotNull("a", "x"), NotNull("a", "y")),
        (NotNull("a.b", "x"),),
        (NoDuplicates("a"),),
    ],
)
def test_suite_rejects_invalid_check_definitions(checks):
    with pytest.raises(ValueError):
        Suite(checks)


def test_rules_pass_on_empty_input_unless_invalid(spark):
    rules = [
        {"check_name": "sound", "kind": "no_duplicates", "column_name": "device"},
        {"check_name": "unsound", "kind": "non_null", "column_name": "devise"},
    ]
    outcomes_df = evaluate_rules(
        events(spark, []), create_literal_df(spark, rules, CHECK_RULE)
    )
    assert rows(outcomes_df, "bad_count", "outcome") == [
        (0, "passed"),
        (None, "invalid"),
    ]


def test_learns_allowed_value_at_exactly_one_percent_frequency(spark):
    devices = ["web"] * 197 + ["ios"] * 2 + ["watch"] + [None] * 50
    raw_df = events(
        spark, [event("x", device=device, country=None) for device in devices]
    )
    rules_df = learn_allowed_values(raw_df, ["device", "country"])
    assert rules_df.columns == CHECK_RULE.names
    assert rows(rules_df, "column_name", "allowed") == [
        ("country", []),
        ("device", ["ios", "web"]),
    ]


def test_constraint_report_counts_violating_rows(spark):
    records = [{"dt": MAY_1, "event_type": "view", "cnt": cnt} for cnt in (1, 2, None)]
    report_df = build_constraint_report(
        create_literal_df(spark, records, DAILY_METRICS.schema), DAILY_METRICS
    )
    assert rows(
        report_df.filter("NOT passed"), "kind", "column_names", "bad_count"
    ) == [
        ("not_null", "cnt", 1),
        ("primary_key", "dt,event_type", 2),
    ]
