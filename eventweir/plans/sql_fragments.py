"""Shared fragments for the SQL definitions. All timestamps are timezone-naive UTC."""

from eventweir.schemas import EVENT_TYPES, RAW_FIELDS

FIELDS = ", ".join(RAW_FIELDS)
IS_INVALID_TYPE = f"event_type NOT IN {EVENT_TYPES}"
IS_PENDING = "raw_file NOT IN (SELECT raw_file FROM processed_files)"


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-](0\d|1[0-8]):[0-5]\d)?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' THEN
        try_cast(regexp_extract({expr}, '^.{{19}}(\.\d{{1,6}})?') AS TIMESTAMP)
        - to_minutes(CASE WHEN {expr}[-6] IN ('+', '-')
                          THEN ({expr}[-6] || '1')::INT
                               * (60 * {expr}[-5:-4]::INT + {expr}[-2:]::INT)
                          ELSE 0 END) END"""


def day(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d')
        AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"""


def with_utc_timestamps(table: str, *timestamp_cols: str) -> str:
    """Return a subquery over `table` with `timestamp_cols` converted to timezone-naive UTC."""
    utc_exprs = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_cols
    )
    return f"(SELECT * REPLACE ({utc_exprs}) FROM {table})"


def cast_event_types(events: str) -> str:
    return f"""(SELECT * REPLACE ({day("dt")} AS dt), {parse_timestamp("ts")} AS event_ts,
        {parse_timestamp("ingested_at")} AS ingested_ts FROM {events})"""


def rank_duplicates(events: str, keys: str = "raw_file, event_id") -> str:
    """Rank duplicate events by key. Curation keeps the row where `copy_no` is 1."""
    return f"""(SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {parse_timestamp("ingested_at")},
        {parse_timestamp("ts")}, {FIELDS}, raw_file, run_dt) AS copy_no FROM {events})"""


def curated(events: str, keys: str = "raw_file, event_id") -> str:
    return cast_event_types(
        f"""(SELECT * EXCLUDE (copy_no) FROM {rank_duplicates(events, keys)}
        WHERE event_id IS NOT NULL AND copy_no = 1)"""
    )


def check_aggregates(count_col: str = "*") -> str:
    """Return the aggregates for the five checks, counting rows where `count_col` is not null."""
    return f"""count({count_col}) AS input_rows,
        count({count_col}) - count(user_id) AS null_users,
        count({count_col}) - count(event_id) AS null_ids,
        count(*) FILTER ({IS_INVALID_TYPE}) AS bad_types,
        count(DISTINCT event_id) AS ids"""


def check_rows(aggregates: str) -> str:
    """Expand each row of a `check_aggregates` subquery into five check result rows."""
    allowed = str(list(EVENT_TYPES)).replace("'", "''")
    return f"""(SELECT *, coalesce(observed <= tolerated, false) AS passed,
        CASE WHEN check_no < 5 THEN printf(wording, observed::BIGINT)
             ELSE coalesce(printf(wording, observed), 'input_rows=0 (unexpected)') END AS details
    FROM (SELECT *, [null_users, null_ids, bad_types, input_rows - ids - (null_ids > 0)::INT,
                     100 * (input_rows - ids) / nullif(input_rows, 0)][check_no] AS observed
          FROM {aggregates}, (VALUES
            (1, 'non_null_user_id', 0, 'user_id: null_count=%d'),
            (2, 'non_null_event_id', 0, 'event_id: null_count=%d'),
            (3, 'allowed_event_type', 0, 'event_type: bad_values_count=%d, allowed={allowed}'),
            (4, 'no_duplicate_event_id', 0, 'event_id: duplicate_count=%d'),
            (5, 'drop_rate_guardrail', 5, 'drop_pct=%.2f (threshold=5.00)')
          ) checks(check_no, check_name, tolerated, wording)))"""


def unpivot_fields(
    events: str, id_cols: str, fields: tuple[str, ...] = RAW_FIELDS
) -> str:
    """Unpivot to one row per event and field, with `id_cols`, field_name and value."""
    selects = [
        f"SELECT {id_cols}, '{name}' AS field_name, {name}::VARCHAR AS value FROM {events}"
        for name in fields
    ]
    return f"({' UNION ALL '.join(selects)})"


TYPED = cast_event_types("raw_events")
CURATED = curated("raw_events")
AUDIT = with_utc_timestamps("run_audit", "started_at", "finished_at")
MESSAGES = with_utc_timestamps("run_messages", "sent_at")
MANIFEST = with_utc_timestamps("processed_files", "processed_at")
RESULTS = with_utc_timestamps("quality_results", "created_at")

LATEST_RESULTS = f"""(SELECT * FROM {RESULTS} QUALIFY row_number() OVER (
    PARTITION BY run_id, check_name ORDER BY created_at DESC, passed, details) = 1)"""

# One row per non-blank line. `objects` is null unless the line is a JSON object or array of objects.
PARSED_LINES = r"""(SELECT *, CASE WHEN len(list_filter(items, lambda item:
            json_type(item) IS DISTINCT FROM 'OBJECT')) = 0 THEN items END AS objects
    FROM (SELECT *, CASE WHEN NOT json_valid(line) THEN NULL
                         WHEN json_type(line) = 'ARRAY' THEN json_extract(line, '$[*]')
                         ELSE [line::JSON] END AS items
          FROM raw_lines WHERE NOT regexp_full_match(line, '[ \t\r\n]*')))"""

_USER_ID = r"""CASE WHEN regexp_full_match((event -> 'user_id')::VARCHAR, '-?\d+')
    THEN try_cast(event ->> 'user_id' AS BIGINT) END"""
_EXTRACTED = ", ".join(
    f"{_USER_ID} AS {name}" if name == "user_id" else f"event ->> '{name}' AS {name}"
    for name in RAW_FIELDS
)
SCANNED = f"""(SELECT raw_file, {_EXTRACTED}
    FROM (SELECT raw_file, unnest(coalesce(objects, [NULL::JSON])) AS event FROM {PARSED_LINES}))"""

LANDED = f"(SELECT * FROM {SCANNED} JOIN raw_files USING (raw_file))"

# One row of check aggregates per landed file, including empty files.
RUN_TOTALS = f"""(SELECT run_id, raw_file, run_dt, {check_aggregates("scanned.raw_file")}
    FROM raw_files LEFT JOIN {SCANNED} scanned USING (raw_file) GROUP BY ALL)"""
