"""Raw file ingestion and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.operators import curation, lines, profiling
from eventweir.plans import sql_fragments as sql
from eventweir.schemas import RAW_FIELDS
from eventweir.scratch import new_scratch_path
from eventweir.sources.landing import LandingFolder
from eventweir.sources.partitioned import PartitionedStore
from eventweir.sources.tables import load


def scan_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw_lines to a landing folder as JSON Lines and read it back with the fixed schema.

    Each row includes its source file. Malformed lines become rows of nulls, so they still count.
    """
    landing = LandingFolder(spark, new_scratch_path(spark, "landing"))
    landing.deliver(load(spark, data_dir, "raw_lines"))
    return landing.read()


SCANNED_EVENTS_SQL = f"SELECT * FROM {sql.SCANNED}"


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that the scan would parse as nulls, partitioned by reason.

    Each row has the full line, source file and line number, for reporting to the producer. The
    `reason` is malformed, not_object, missing_event_id or bad_user_id.
    """
    bad_lines = lines.find_malformed_lines(load(spark, data_dir, "raw_lines"))
    path = output or new_scratch_path(spark, "bad-lines")
    quarantine = PartitionedStore(
        spark, path, bad_lines.schema, ("reason",), writers=16
    )
    quarantine.create(bad_lines)
    return quarantine.read()


BAD_LINES_SQL = rf"""
SELECT raw_file, line_no, line, CASE
    WHEN NOT json_valid(line) THEN 'malformed'
    WHEN objects IS NULL THEN 'not_object'
    WHEN len(list_filter(objects, lambda event: (event ->> 'event_id') IS NULL)) > 0
        THEN 'missing_event_id'
    WHEN len(list_filter(objects, lambda event: (event ->> 'user_id') IS NOT NULL AND NOT (
            regexp_full_match((event -> 'user_id')::VARCHAR, '-?\d+')
            AND try_cast(event ->> 'user_id' AS BIGINT) IS NOT NULL))) > 0
        THEN 'bad_user_id' END AS reason
FROM {sql.PARSED_LINES} WHERE reason IS NOT NULL
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types observed in raw data, and when each first appeared.

    Returns one row per top-level key and JSON type. If `in_schema` is false, the scan drops the
    key, which may indicate a renamed field.
    """
    return lines.detect_schema_drift(
        load(spark, data_dir, "raw_lines"), load(spark, data_dir, "raw_files")
    )


SCHEMA_DRIFT_SQL = f"""
WITH objects AS MATERIALIZED (
    SELECT * FROM raw_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
), fields AS (
    SELECT raw_file, line_no, unnest(json_keys(line)) AS field_name,
           unnest(json_type(line, '$.*')) AS kind
    FROM objects
)
SELECT field_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
                 WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction'
                 ELSE lower(kind) END AS json_type,
       field_name IN {RAW_FIELDS} AS in_schema, count(DISTINCT (raw_file, line_no)) AS line_count,
       count(DISTINCT raw_file) AS file_count, min(run_dt) AS first_run_dt
FROM fields LEFT JOIN raw_files USING (raw_file) GROUP BY ALL
"""


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw events with timestamps and dates parsed; unparseable values become null."""
    events = curation.cast_event_types(load(spark, data_dir, "raw_events"))
    return events.select("raw_file", "run_dt", *RAW_FIELDS, "event_ts", "ingested_ts")


TYPED_EVENTS_SQL = (
    f"SELECT raw_file, run_dt, {sql.FIELDS}, event_ts, ingested_ts FROM {sql.TYPED}"
)


def parse_failures_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable timestamps and dates per file; both are null after casting.

    Each file has a row for ts, ingested_at and dt, with an `example` of an unparseable value.
    """
    return profiling.count_parse_failures(load(spark, data_dir, "raw_events"))


PARSE_FAILURES_SQL = f"""
SELECT raw_file, field_name, count(*) AS row_count, count(*) - count(value) AS missing,
       count(value) FILTER (fails) AS unreadable, min(value) FILTER (fails) AS example
FROM (SELECT *, CASE WHEN field_name = 'dt' THEN {sql.day("value")} IS NULL
                     ELSE {sql.parse_timestamp("value")} IS NULL END AS fails
      FROM {sql.unpivot_fields("raw_events", "raw_file", ("ts", "ingested_at", "dt"))})
GROUP BY ALL
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of event lateness for each run date.

    Returns one row per run date and `days_late`, which is negative for future-dated events and
    null for events with a missing or unparseable date.
    """
    return profiling.late_arrivals(load(spark, data_dir, "raw_events"))


LATE_ARRIVALS_SQL = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY run_dt) AS share
FROM (SELECT run_dt, (run_dt - dt)::INT AS days_late, count(*) AS row_count,
             count(DISTINCT raw_file) AS file_count
      FROM {sql.TYPED} GROUP BY ALL)
"""


def event_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events whose `dt`, used for aggregation, differs from their timestamp's UTC date.

    Returns one row per pair of dates. A one-day difference usually means that a client derives
    the event date from local time.
    """
    return profiling.find_date_mismatches(load(spark, data_dir, "raw_events"))


DATE_MISMATCHES_SQL = f"""
SELECT dt, event_ts::DATE AS ts_date, count(*) AS row_count, count(DISTINCT event_id) AS event_count
FROM {sql.TYPED} WHERE dt <> event_ts::DATE GROUP BY ALL
"""
