from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from eventweir.functions import paths, times
from eventweir.schemas import BIGINT, STRING, struct
from eventweir.sources.tables import create_literal_df
from tests.support import configured, rows

VALID_TIMESTAMPS = {
    "2025-05-03T09:12:44.120573Z": datetime(2025, 5, 3, 9, 12, 44, 120573),
    "2025-05-03T09:12:44.1234569Z": datetime(2025, 5, 3, 9, 12, 44, 123456),
    "2025-05-03T09:12:44": datetime(2025, 5, 3, 9, 12, 44),
    "2025-05-03T01:00:00+05:30": datetime(2025, 5, 2, 19, 30),
    "1969-12-31T15:59:59.5-08:00": datetime(1969, 12, 31, 23, 59, 59, 500000),
    "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
}
INVALID_TIMESTAMPS = [
    *[
        "2025-02-30T00:00:00Z",
        "2025-05-03T25:00:00Z",
        "2025-05-03T09:12:60Z",
        "2025-05-03",
    ],
    *[
        "2025-05-03 09:12:44",
        "2025-05-03T09:12:44.Z",
        "2025-05-03T09:12:44+0530",
        "1746403200123",
    ],
    *[
        "2025-05-03T09:12:44UTC",
        "2025-05-03T09:12:44Z\n",
        " 2025-05-03T09:12:44Z",
        "now",
        "",
        None,
    ],
]


def evaluate(spark, texts, expression) -> list:
    records = [
        {"position": position, "text": text} for position, text in enumerate(texts)
    ]
    df = create_literal_df(spark, records, struct(position=BIGINT, text=STRING))
    return [value for _, value in rows(df, "position", expression)]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_parsing_is_strict_in_any_time_zone_and_ansi_mode(spark, zone, ansi):
    with configured(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        timestamp_col = times.parse_instant("text")
        assert evaluate(spark, VALID_TIMESTAMPS, timestamp_col) == list(
            VALID_TIMESTAMPS.values()
        )
        assert set(evaluate(spark, INVALID_TIMESTAMPS, timestamp_col)) == {None}
        dates = evaluate(spark, VALID_TIMESTAMPS, times.utc_date(timestamp_col))
        assert dates == [value.date() for value in VALID_TIMESTAMPS.values()]


def test_parse_date_returns_null_for_invalid_or_partial_dates(spark):
    texts = [
        "2024-02-29",
        "2025-02-29",
        "2025-5-1",
        "2025-05",
        "2025-05-01 ",
        "0000-01-01",
    ]
    assert evaluate(spark, texts, times.parse_date("text")) == [
        date(2024, 2, 29),
        *[None] * 5,
    ]


def test_weeks_start_on_monday(spark):
    week_starts = evaluate(
        spark, ["2025-05-04", "2025-05-05"], times.week_start(F.to_date("text"))
    )
    assert week_starts == [date(2025, 4, 28), date(2025, 5, 5)]


def test_parses_path_components(spark):
    texts = ["a/b/ç.txt", "plain", "/rooted", "a//"]
    path = F.col("text")
    assert evaluate(spark, texts, paths.base_name(path)) == [
        "ç.txt",
        "plain",
        "rooted",
        "",
    ]
    assert evaluate(spark, texts, paths.parent(path)) == ["a/b", "", "", "a/"]
    assert evaluate(spark, ["a//c"], paths.path_prefixes(path)) == [["a", "a/", "a//c"]]
    assert evaluate(spark, ["a+b%20c%2541"], paths.percent_decode(path)) == ["a+b c%41"]
