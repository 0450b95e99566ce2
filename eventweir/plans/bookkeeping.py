"""Plans that maintain and validate the pipeline metadata tables and show their latest rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventweir import schemas
from eventweir.operators import audit, check_history, constraints, inspection
from eventweir.plans import sql_fragments as sql
from eventweir.schemas import (
    BIGINT,
    BOOLEAN,
    CHECK_RESULT,
    RUN_AUDIT,
    TableSpec,
    extend_schema,
)
from eventweir.scratch import new_scratch_path
from eventweir.sources.keyed import ParquetTable
from eventweir.sources.tables import load

_LATEST_RESULTS_SPEC = TableSpec(
    "quality_results",
    extend_schema(CHECK_RESULT, copies=BIGINT, flipped=BOOLEAN),
    key=("run_id", "check_name"),
    nullable=("details",),
)

_CONSTRAINED_TABLES = {
    "run_audit": schemas.RUN_AUDIT,
    "published_metrics": schemas.DAILY_METRICS,
    "quality_results": schemas.QUALITY_RESULTS,
    "processed_files": schemas.PROCESSED_FILES,
    "run_stats": schemas.RUN_STATS,
}


def audit_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert run start and finish messages into the audit table and return it.

    A start message inserts a RUNNING row for a new run, and the latest finish message updates an
    existing run. The upsert is idempotent and tolerates late or duplicate messages.
    """
    messages_df = load(spark, data_dir, "run_messages")
    table = ParquetTable(spark, RUN_AUDIT, output or new_scratch_path(spark, "audit"))
    table.start_from(load(spark, data_dir, "run_audit"))
    table.upsert(audit.build_audit_upserts(table.read(), messages_df))
    return table.read()


UPDATED_AUDIT_SQL = f"""
WITH usable AS (FROM {sql.MESSAGES} WHERE run_id IS NOT NULL AND sent_at IS NOT NULL),
runs AS (
    FROM {sql.AUDIT}
    UNION ALL
    SELECT run_id, dag_id, sent_at, NULL, status, 'data/raw/' || raw_file,
           'warehouse/curated/dt=' || run_dt, 'started'
    FROM usable ANTI JOIN run_audit USING (run_id) WHERE status = 'RUNNING' AND dag_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY message_id) = 1
), finishes AS (
    SELECT run_id, status AS outcome, sent_at FROM usable WHERE status IN ('SUCCESS', 'FAILED')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT run_id, dag_id, started_at, coalesce(sent_at, finished_at) AS finished_at,
       coalesce(outcome, status) AS status, raw_path, curated_path,
       coalesce(lower(outcome), notes) AS notes
FROM runs LEFT JOIN finishes USING (run_id)
"""


def audit_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start messages that would violate audit table constraints, with the reasons."""
    return audit.find_start_violations(
        load(spark, data_dir, "run_messages"), load(spark, data_dir, "run_audit")
    )


START_VIOLATIONS_SQL = f"""
WITH starts AS (
    SELECT *, min(message_id) OVER (PARTITION BY run_id) AS first_message,
           run_id IN (SELECT run_id FROM run_audit) AS audited
    FROM run_messages WHERE status = 'RUNNING'
)
FROM (SELECT message_id, run_id, unnest([
    CASE WHEN run_id IS NULL THEN 'null_run_id' END,
    CASE WHEN dag_id IS NULL THEN 'null_dag_id' END,
    CASE WHEN sent_at IS NULL THEN 'null_started_at' END,
    CASE WHEN audited THEN 'existing_key' END,
    CASE WHEN run_id IS NOT NULL AND message_id > first_message THEN 'repeated_key' END,
    CASE WHEN {sql.day("run_dt")} IS NULL THEN 'bad_run_date' END]) AS violation FROM starts)
WHERE violation IS NOT NULL
"""


def bookkeeping_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five tables' primary key and NOT NULL constraints before a database load."""
    reports = [
        constraints.build_constraint_report(load(spark, data_dir, table), spec)
        for table, spec in _CONSTRAINED_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, reports)


TABLE_CONSTRAINTS_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{kind}' AS kind, '{columns}' AS column_names,
        count(*) - count({count_expr}) AS bad_count, count(*) AS row_count, bad_count = 0 AS passed
        FROM {table}"""
    for table, spec in _CONSTRAINED_TABLES.items()
    for kind, columns, count_expr in [
        ("primary_key", ",".join(spec.key), f"DISTINCT row({', '.join(spec.key)})"),
        *[("not_null", name, name) for name in spec.required],
    ]
)


def quality_results_latest_attempt(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the check results by run and check, then write and return them.

    The latest attempt is kept. `flipped` marks checks that both passed and failed across attempts.
    """
    table = ParquetTable(
        spark, _LATEST_RESULTS_SPEC, output or new_scratch_path(spark, "check-results")
    )
    table.replace(
        check_history.latest_attempts(load(spark, data_dir, "quality_results"))
    )
    return table.read()


LATEST_ATTEMPTS_SQL = f"""
FROM {sql.LATEST_RESULTS}
JOIN (SELECT run_id, check_name, count(*) AS copies, count(DISTINCT passed) = 2 AS flipped
      FROM quality_results GROUP BY ALL) USING (run_id, check_name)
"""


def newest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently started runs."""
    return inspection.newest_runs(load(spark, data_dir, "run_audit"))


def newest_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recent check results."""
    return inspection.newest_check_results(load(spark, data_dir, "quality_results"))


def newest_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and byte counts of the five most recent runs."""
    return inspection.newest_stats(load(spark, data_dir, "run_stats"))


def newest_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently processed files."""
    return inspection.newest_files(load(spark, data_dir, "processed_files"))


_NEWEST_ROWS_TEMPLATE = "SELECT (row_number() OVER (ORDER BY {}))::INT AS place, * FROM {} QUALIFY place <= {}"
NEWEST_RUNS_SQL = _NEWEST_ROWS_TEMPLATE.format("started_at DESC, run_id", sql.AUDIT, 5)
NEWEST_CHECK_RESULTS_SQL = _NEWEST_ROWS_TEMPLATE.format(
    "created_at DESC, run_id, check_name, passed, details", sql.RESULTS, 20
)
NEWEST_RUN_STATS_SQL = _NEWEST_ROWS_TEMPLATE.format(
    "created_at DESC, run_id", sql.with_utc_timestamps("run_stats", "created_at"), 5
)
NEWEST_PROCESSED_FILES_SQL = _NEWEST_ROWS_TEMPLATE.format(
    "processed_at DESC, raw_file", sql.MANIFEST, 5
)
