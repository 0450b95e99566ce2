"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from eventweir.schemas import DELIVERED_EVENT, RAW_FIELDS
from eventweir.sources.tables import TABLE_SCHEMAS, create_literal_df

MAY_1 = date(2025, 5, 1)

# Disable automatic broadcast joins and AQE partition coalescing to exercise large-input code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

ARROW_SCHEMAS = {
    name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()
} | {
    "events": pa.schema(
        {"event_id": pa.int64(), "user_id": pa.int64(), "event_type": pa.string()}
    ),
    "lineitem": pa.schema({"l_orderkey": pa.int64(), "l_linenumber": pa.int32()}),
}


def at(**offset) -> datetime:
    """Return the timestamp at the given offset from 2025-05-01 00:00 UTC."""
    return datetime(2025, 5, 1, tzinfo=UTC) + timedelta(**offset)


def iso_timestamp(**offset) -> str:
    return at(**offset).isoformat().replace("+00:00", "Z")


def event(event_id, **fields) -> dict:
    """Build a synthetic delivered event from valid defaults, overridden by `fields`."""
    defaults = {
        "event_id": event_id,
        "ts": "2025-05-01T10:00:00Z",
        "dt": "2025-05-01",
        "user_id": 1,
        "session_id": "1-1",
        "event_type": "view",
        "subreddit": "gardens",
        "device": "web",
        "country": "NZ",
        "ingested_at": "2025-05-01T10:00:05Z",
        "raw_file": "a.jsonl",
        "run_dt": MAY_1,
    }
    return defaults | fields


def line(event_id, **fields) -> str:
    """Serialize an `event` as the raw JSON line a producer would send."""
    record = event(event_id, **fields)
    return json.dumps({name: record[name] for name in (*RAW_FIELDS, *fields)})


def events(spark, records):
    return create_literal_df(spark, records, DELIVERED_EVENT)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables as Parquet; omitted tables are empty. Rows are dicts or tuples."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in ARROW_SCHEMAS.items():
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(df, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted_rows(zip(*[column.to_pylist() for column in table.columns]))


def sorted_rows(records) -> list[tuple]:
    def normalize_timestamp(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    def sort_key(record):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in record]

    return sorted(
        (tuple(map(normalize_timestamp, record)) for record in records), key=sort_key
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir`; return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in ARROW_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), sorted_rows(result.fetchall())


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(rows(df), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def get_file_mtimes(folder) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, so tests can detect writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
