"""Run lifecycle tracking in the audit table: RUNNING at start, then SUCCESS or FAILED."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.columns import matching_labels
from eventweir.functions.times import parse_date, seconds_between
from eventweir.operators.ranking import min_row_per_key
from eventweir.operators.skew import join_lookup_table
from eventweir.schemas import FAILED, RUN_AUDIT, RUNNING, SUCCESS

# Prefixes of the input and output paths recorded in audit rows, relative to the project root.
RAW_PATH_PREFIX = "data/raw/"
CURATED_PATH_PREFIX = "warehouse/curated/dt="


def started(
    runs: DataFrame, at: Column, curated_prefix: str = CURATED_PATH_PREFIX
) -> DataFrame:
    """Build RUNNING audit rows from (run_id, dag_id, raw_file, run_dt) rows."""
    return runs.select(
        "run_id",
        "dag_id",
        at.alias("started_at"),
        F.lit(None).cast("timestamp_ltz").alias("finished_at"),
        F.lit(RUNNING).alias("status"),
        F.concat(F.lit(RAW_PATH_PREFIX), "raw_file").alias("raw_path"),
        F.concat(F.lit(curated_prefix), F.col("run_dt").cast("string")).alias(
            "curated_path"
        ),
        F.lit("started").alias("notes"),
    )


def mark_finished(audit_rows: DataFrame, status: Column, at: Column) -> DataFrame:
    """Mark audit rows as finished with `status`, leaving rows unchanged where it is null."""
    final_values = {"status": status, "finished_at": at, "notes": F.lower(status)}
    updates = {
        name: F.when(status.isNull(), F.col(name)).otherwise(value)
        for name, value in final_values.items()
    }
    return audit_rows.withColumns(updates).select(*RUN_AUDIT.columns)


def build_audit_upserts(audit: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the audit rows to insert or update from status messages.

    A run missing from the audit table is inserted from its first valid start message. Both new and
    existing runs are updated from the most recently sent finish message, regardless of arrival
    order.
    """
    start_messages = _filter_valid_messages(messages, RUNNING).filter(
        F.isnotnull("dag_id")
    )
    order_cols = ["message_id", "dag_id", "sent_at", "raw_file", "run_dt"]
    inserts = (
        started(
            min_row_per_key(start_messages, ["run_id"], order_cols), F.col("sent_at")
        )
        .join(audit, "run_id", "anti")
        .withColumn("is_new", F.lit(True))
    )
    outcomes = (
        _filter_valid_messages(messages, SUCCESS, FAILED)
        .groupBy("run_id")
        .agg(_latest_finish_report())
    )
    upserts = (
        inserts.unionByName(audit, allowMissingColumns=True)
        .join(outcomes, "run_id", "left")
        .filter(F.col("is_new") | F.isnotnull("finish"))
    )
    return mark_finished(upserts, F.col("finish.status"), F.col("finish.sent_at"))


def aggregate_run_states(messages: DataFrame) -> DataFrame:
    """Aggregate messages into each run's status, start and finish times, and duration.

    This is a single min/max aggregation, so it also supports streaming DataFrames and does not
    depend on message arrival order.
    """
    first_start = F.min(F.when(F.col("status") == RUNNING, F.col("sent_at")))
    return (
        _filter_valid_messages(messages, RUNNING, SUCCESS, FAILED)
        .groupBy("run_id")
        .agg(first_start.alias("started_at"), _latest_finish_report())
        .select(
            "run_id",
            F.coalesce("finish.status", F.lit(RUNNING)).alias("status"),
            "started_at",
            F.col("finish.sent_at").alias("finished_at"),
            seconds_between("started_at", "finish.sent_at").alias("duration_s"),
        )
    )


def find_start_violations(messages: DataFrame, audit: DataFrame) -> DataFrame:
    """Return one row per start message and audit table constraint it would violate on insert."""
    start_messages = messages.filter(F.col("status") == RUNNING)
    key_conflicts = (
        start_messages.filter(F.isnotnull("run_id"))
        .groupBy("run_id")
        .agg(F.min("message_id").alias("first_message"), F.count("*").alias("reports"))
        .join(audit.select("run_id", F.lit(True).alias("audited")), "run_id", "left")
        .filter(F.col("audited") | (F.col("reports") > 1))
        .drop("reports")
    )
    violations = matching_labels(
        {
            "null_run_id": F.isnull("run_id"),
            "null_dag_id": F.isnull("dag_id"),
            "null_started_at": F.isnull("sent_at"),
            "existing_key": F.col("audited"),
            "repeated_key": F.col("message_id") > F.col("first_message"),
            "bad_run_date": parse_date("run_dt").isNull(),
        }
    )
    return join_lookup_table(start_messages, key_conflicts, ["run_id"]).select(
        "message_id", "run_id", F.explode(violations).alias("violation")
    )


def _filter_valid_messages(messages: DataFrame, *statuses: str) -> DataFrame:
    matches_status = F.col("status").isin(*statuses)
    return messages.filter(
        matches_status & F.isnotnull("run_id") & F.isnotnull("sent_at")
    )


def _latest_finish_report() -> Column:
    message = F.struct("sent_at", "message_id", "status")
    return F.max(F.when(F.col("status") != RUNNING, message)).alias("finish")
