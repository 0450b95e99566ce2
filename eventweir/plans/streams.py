"""Streaming jobs that replay stored tables, with a stop and restart halfway through."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.plans import sql_fragments as sql
from eventweir.scratch import new_scratch_path
from eventweir.sources.landing import LandingFolder
from eventweir.sources.tables import load
from eventweir.streaming.dedup import BoundedDedup, ExactDedup
from eventweir.streaming.ingest import Ingest
from eventweir.streaming.job import split_by_condition
from eventweir.streaming.metrics import DailyMetrics
from eventweir.streaming.monitors import QualityWindows, RunStatus
from eventweir.streaming.visits import UserVisits


def stream_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest JSON Lines and return input and stored row counts per file.

    Files listed in the manifest are skipped. Each event ID is stored once per file, even if the
    file arrives in multiple parts.
    """
    scratch_path = new_scratch_path(spark, "stream-ingest")
    landing = LandingFolder(spark, f"{scratch_path}/landing")
    job = Ingest(landing, scratch_path, load(spark, data_dir, "processed_files"))
    for lines in split_by_condition(load(spark, data_dir, "raw_lines")):
        landing.deliver(lines)
        job.catch_up(landing.arrivals())
    return job.result()


INGESTED_FILES_SQL = f"""
SELECT raw_file, count(*) AS input_rows, count(DISTINCT event_id) AS stored_rows
FROM {sql.SCANNED} WHERE {sql.IS_PENDING} GROUP BY ALL
"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event ID across files and restarts.

    The first record seen for each ID is kept and never updated.
    """
    job = ExactDedup(spark, new_scratch_path(spark, "stream-dedup"))
    return job.replay(load(spark, data_dir, "raw_events"))


def stream_dedup_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate with three days of state retention and return accepted and rejected rows.

    Earlier run dates are replayed first.
    """
    raw_events = load(spark, data_dir, "raw_events")
    mean_run_day = raw_events.agg(F.avg(F.unix_date("run_dt"))).first()[0]
    job = BoundedDedup(spark, new_scratch_path(spark, "stream-bounded-dedup"))
    return job.replay(
        raw_events, arrives_first=F.unix_date("run_dt") <= F.lit(mean_run_day)
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily metrics incrementally from a stream. The final result matches the batch job."""
    job = DailyMetrics(spark, new_scratch_path(spark, "stream-metrics"))
    return job.replay(load(spark, data_dir, "raw_events"))


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the null and allowed-value checks over 30-minute ingestion-time windows."""
    raw_events = load(spark, data_dir, "raw_events")
    job = QualityWindows(spark, new_scratch_path(spark, "stream-quality"))
    return job.replay(
        raw_events.select("event_id", "user_id", "event_type", "ingested_at")
    )


QUALITY_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 30 MINUTE, ingested_ts) AS window_start, count(*) AS row_count,
       count(*) - count(user_id) AS null_user, count(*) - count(event_id) AS null_id,
       count(*) FILTER ({sql.IS_INVALID_TYPE}) AS bad_type, null_user + null_id + bad_type = 0 AS passed
FROM {sql.TYPED} GROUP BY window_start
"""


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest status and duration from out-of-order status messages."""
    job = RunStatus(spark, new_scratch_path(spark, "stream-status"))
    return job.replay(load(spark, data_dir, "run_messages"))


RUN_STATUS_SQL = f"""
SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s
FROM (SELECT run_id,
             first(status ORDER BY status = 'RUNNING', sent_at DESC, message_id DESC) AS status,
             min(sent_at) FILTER (report.status = 'RUNNING') AS started_at,
             max(sent_at) FILTER (report.status <> 'RUNNING') AS finished_at
      FROM {sql.MESSAGES} report
      WHERE run_id IS NOT NULL AND sent_at IS NOT NULL
        AND report.status IN ('RUNNING', 'SUCCESS', 'FAILED')
      GROUP BY run_id)
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream by user. A late event may merge two sessions."""
    raw_events = load(spark, data_dir, "raw_events")
    job = UserVisits(spark, new_scratch_path(spark, "stream-visits"))
    return job.replay(raw_events.select("event_id", "user_id", "ts"))
