"""Fuzz tests that check thousands of corrupted lines against Python's JSON parser.

All lines and corruptions are synthetic.
"""

import json
import random
from collections import Counter

import pytest

from eventweir.operators.lines import find_malformed_lines, detect_schema_drift
from eventweir.schemas import LANDING_LISTING
from eventweir.sources.tables import TABLE_SCHEMAS, create_literal_df, create_empty_df
from tests.support import sorted_rows, rows

VALID_LINES = [
    '{"event_id": "a\\"b\\u00e4", "user_id": 120, "ts": "10:00:00"}',
    '{"user_id":-7,"event_id":"x:","rate":10.5e2,"ok":true,"none":null}',
    '{"event_id": 31, "app": {"user_id": "deep", "tags": ["a", 100, {}]}}',
    '[{"event_id": "p", "user_id": 9223372036854775807}, {"event_id": "q"}]',
]
MUTATION_CHARS = ["", "", *'{}[]":,\\ \t0159.e-nä']
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "fraction",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
MALFORMED = object()


def generate_corrupted_line(rng: random.Random) -> str:
    text = rng.choice(VALID_LINES)
    for _ in range(rng.randint(1, 2)):
        start = rng.randrange(len(text) + 1)
        text = (
            text[:start]
            + rng.choice(MUTATION_CHARS)
            + text[start + rng.choice([0, 0, 1, 3, 20]) :]
        )
    return text


def parsed(text: str):
    try:
        return json.loads(text) if text.strip() else []
    except ValueError:
        return MALFORMED


def expected_reject_reason(value) -> str | None:
    if value is MALFORMED:
        return "malformed"
    events = value if isinstance(value, list) else [value]
    if not all(isinstance(event, dict) for event in events):
        return "not_object"
    if any(event.get("event_id") is None for event in events):
        return "missing_event_id"
    user_ids = [
        event["user_id"] for event in events if event.get("user_id") is not None
    ]
    if not all(
        type(user_id) is int and -(2**63) <= user_id < 2**63 for user_id in user_ids
    ):
        return "bad_user_id"
    return None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [generate_corrupted_line(rng) for _ in range(10_000)]


@pytest.fixture(scope="module")
def lines(spark, texts):
    records = [
        {"raw_file": "f", "line_no": n, "line": text} for n, text in enumerate(texts)
    ]
    return create_literal_df(spark, records, TABLE_SCHEMAS["raw_lines"]).repartition(4)


def test_reject_reasons_match_python_json_parser(texts, lines):
    expected = [
        (text, reason)
        for text in texts
        if (reason := expected_reject_reason(parsed(text)))
    ]
    assert Counter(rows(find_malformed_lines(lines), "line", "reason")) == Counter(
        expected
    )


def test_schema_drift_matches_python_json_parser(spark, texts, lines):
    objects = [value for value in map(parsed, texts) if isinstance(value, dict)]
    counts = Counter(
        (key, JSON_TYPES[type(value)]) for obj in objects for key, value in obj.items()
    )
    drift_df = detect_schema_drift(lines, create_empty_df(spark, LANDING_LISTING))
    expected = sorted_rows((*field, count) for field, count in counts.items())
    assert rows(drift_df, "field_name", "json_type", "line_count") == expected
