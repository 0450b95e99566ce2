"""Tests for permissive reads and strict validation of the same lines. All lines are synthetic."""

import gzip

import pytest

from eventweir.operators.lines import (
    find_malformed_lines,
    add_line_numbers,
    detect_schema_drift,
)
from eventweir.schemas import LANDING_LISTING
from eventweir.sources.landing import LandingFolder
from eventweir.sources.tables import TABLE_SCHEMAS, create_literal_df, create_empty_df
from tests.support import configured, sorted_rows, line, rows

NULL_ROW = (None, None)

# Each case is a raw line, its expected (event_id, user_id) rows and its reject reason.
LINE_CASES = [
    ('{"event_id": "a", "user_id": 9007199254740993}', [("a", 2**53 + 1)], None),
    (
        '\t{"user_id": null, "new": {"k": 1, "k": 2}, "event_id": "\\u00e4"} ',
        [("ä", None)],
        None,
    ),
    ('{"event_id": 7}', [("7", None)], None),
    ('{"event_id":\r"one line"}', [("one line", None)], None),
    ('[{"event_id": "b"}, {"event_id": "c"}]', [("b", None), ("c", None)], None),
    ("", [], None),
    ("   ", [], None),
    ("[]", [], None),
    ("not json", [NULL_ROW], "malformed"),
    ('{"event_id": "d"', [NULL_ROW], "malformed"),
    ("{'event_id': 'e'}", [NULL_ROW], "malformed"),
    ('{"event_id": "f", "rate": NaN}', [NULL_ROW], "malformed"),
    ('"g", "user_id": 3', [NULL_ROW], "malformed"),
    ("null", [NULL_ROW], "not_object"),
    ('[{"event_id": "h"}, 1]', [NULL_ROW], "not_object"),
    ("{}", [NULL_ROW], "missing_event_id"),
    ('{"EVENT_ID": "i", "user_id": "x"}', [NULL_ROW], "missing_event_id"),
    ('{"event_id": "j", "user_id": "12"}', [("j", None)], "bad_user_id"),
    ('{"user_id": 3.0, "event_id": "k"}', [("k", None)], "bad_user_id"),
    (
        '[{"event_id": "l", "user_id": 9223372036854775808}]',
        [("l", None)],
        "bad_user_id",
    ),
]


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path))


def make_raw_lines_df(spark, texts):
    records = [
        {"raw_file": str(n), "line_no": n, "line": text} for n, text in enumerate(texts)
    ]
    return create_literal_df(spark, records, TABLE_SCHEMAS["raw_lines"])


def test_read_tolerates_malformed_lines(landing, tmp_path):
    for index, (text, _, _) in enumerate(LINE_CASES):
        (tmp_path / str(index)).write_text(text + "\n")
    expected = [
        (str(n), *event)
        for n, (_, events, _) in enumerate(LINE_CASES)
        for event in events
    ]
    assert rows(landing.read(), "raw_file", "event_id", "user_id") == sorted_rows(
        expected
    )


def test_reports_reject_reason_for_each_invalid_line(spark):
    malformed_df = find_malformed_lines(
        make_raw_lines_df(spark, [text for text, _, _ in LINE_CASES])
    )
    expected = [(text, reason) for text, _, reason in LINE_CASES if reason]
    assert rows(malformed_df, "line", "reason") == sorted_rows(expected)


def test_trailing_content_is_malformed_but_read_keeps_first_object(spark, landing):
    lines_df = make_raw_lines_df(
        spark, ['{"event_id": "a"} junk', '{"event_id": "a"},{"event_id": "b"}']
    )
    assert rows(find_malformed_lines(lines_df), "reason") == [("malformed",)] * 2
    landing.deliver(lines_df)
    assert rows(landing.read(), "event_id") == [("a",)] * 2


def test_schema_drift_infers_numeric_types_from_literal_syntax(spark):
    text = (
        '{"a": 1'
        + "0" * 50
        + ', "b": 2.0, "c": 1E2, "d": "3", "d": "", "e9\\":": {"f": 1}}'
    )
    drift_df = detect_schema_drift(
        make_raw_lines_df(spark, [text]), create_empty_df(spark, LANDING_LISTING)
    )
    assert rows(drift_df, "field_name", "json_type", "line_count") == [
        ("a", "integer", 1),
        ("b", "fraction", 1),
        ("c", "fraction", 1),
        ("d", "string", 1),
        ('e9":', "object", 1),
    ]


def test_schema_drift_skips_lines_with_malformed_values(spark):
    malformed_lines = [
        '{"a": "\\q"}',
        '{"a": "\\u12"}',
        '{"a": "tab\t"}',
        '{"a": 012}',
        '{"a": -}',
    ]
    lines_df = make_raw_lines_df(
        spark, [*malformed_lines, '{"b": "\\u00e4\\/", "c": -120, "d": 0}']
    )
    drift_df = detect_schema_drift(lines_df, create_empty_df(spark, LANDING_LISTING))
    assert rows(drift_df, "field_name", "json_type") == [
        ("b", "string"),
        ("c", "integer"),
        ("d", "integer"),
    ]


def test_very_long_lines_are_not_truncated(spark, landing):
    text = 'a "quoted"\nword ' * 100_000
    lines_df = make_raw_lines_df(spark, [line("long", subreddit=text)])
    landing.deliver(lines_df)
    assert rows(landing.read(), "subreddit") == [(text,)]
    assert not rows(find_malformed_lines(lines_df))
    assert (
        len(
            rows(detect_schema_drift(lines_df, create_empty_df(spark, LANDING_LISTING)))
        )
        == 10
    )


def test_reads_plain_files_compressed_files_and_directories(landing, tmp_path):
    (tmp_path / "odd [1] 100%+.jsonl").write_text(line("a") + "\r\n" + line("b"))
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress(line("c").encode()))
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "0.json").write_text(line("d"))
    (tmp_path / "empty.jsonl").touch()
    (tmp_path / ".uploading").write_text(line("e"))

    deliveries = landing.deliveries()
    assert set(deliveries) == {
        "odd [1] 100%+.jsonl",
        "packed.jsonl.gz",
        "parts",
        "empty.jsonl",
    }
    paths = [entry.path for entry in deliveries.values()]
    assert rows(landing.read(paths), "event_id", "raw_file") == [
        ("a", "odd [1] 100%+.jsonl"),
        ("b", "odd [1] 100%+.jsonl"),
        ("c", "packed.jsonl.gz"),
        ("d", "parts"),
    ]
    assert len(landing.read([deliveries["parts"].path]).inputFiles()) == 1


def test_lines_are_numbered_across_splits_and_part_files(spark, landing, tmp_path):
    texts = ["" if number % 9 == 0 else f"ä {number}" for number in range(1, 2_001)]
    (tmp_path / "whole").write_text("\n".join(texts))
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts" / "a").write_text("\n".join(texts[:700]))
    (tmp_path / "parts" / "b").write_text("\n".join(texts[700:]))

    split_conf = {
        "spark.sql.files.maxPartitionBytes": "3k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with configured(spark, split_conf):
        assert landing.lines().select("split").distinct().count() > 8
        assert rows(add_line_numbers(landing.lines())) == [
            (name, *row)
            for name in ("parts", "whole")
            for row in enumerate(texts, start=1)
        ]


def test_supports_empty_raw_file_name(spark, tmp_path):
    landing = LandingFolder(spark, str(tmp_path))
    landing.deliver(spark.sql("SELECT '' AS raw_file, '{}' AS line"))
    assert rows(landing.read(), "raw_file") == [("",)] and set(
        landing.deliveries()
    ) == {""}
