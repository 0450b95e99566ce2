"""Compute, store, publish and compare daily metrics."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.jobs.metrics_upsert import MetricsUpsert
from eventweir.operators import metrics
from eventweir.operators.curation import curate_events
from eventweir.plans import sql_fragments as sql
from eventweir.schemas import DAILY_METRICS, PROCESSED_FILES
from eventweir.scratch import eager_checkpoint, new_scratch_path
from eventweir.sources.keyed import ParquetTable
from eventweir.sources.partitioned import PartitionedStore
from eventweir.sources.relational import Database, JdbcTable
from eventweir.sources.tables import load

CUBE_DIMENSIONS = ("event_type", "device", "country")
JDBC_URL_SETTING = "spark.eventweir.jdbcUrl"


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated events by event date and type, the warehouse's primary metric.

    Deduplication is per file, so redelivered events are counted again; see `metrics_overcount`.
    Events without a date or type are grouped under null.
    """
    return metrics.compute_daily_counts_from_raw(load(spark, data_dir, "raw_events"))


DAILY_METRICS_SQL = (
    f"SELECT dt, event_type, count(*) AS cnt FROM {sql.CURATED} GROUP BY ALL"
)


def publish_daily_metrics(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite the database's daily_metrics table with recomputed counts and return its rows.

    If `database` is omitted, use the session's ``spark.eventweir.jdbcUrl``. If neither is set,
    do a trial run against a new in-process database, which is only reachable in local mode.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    database = database or (Database(url) if url else Database.in_process())
    table = JdbcTable(spark, DAILY_METRICS, database)
    table.start_from(load(spark, data_dir, "published_metrics"))
    table.replace(metrics.filter_publishable_counts(daily_metrics(spark, data_dir)))
    return table.read()


PUBLISHED_METRICS_SQL = f"""
SELECT * FROM ({DAILY_METRICS_SQL}) WHERE dt IS NOT NULL AND event_type IS NOT NULL
"""


def metrics_by_run_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write counts partitioned by run date, overwrite the latest partition and return all rows.

    Late-arriving events can spread one event date's counts across multiple partitions.
    """
    raw_events = load(spark, data_dir, "raw_events")
    counts = eager_checkpoint(
        metrics.compute_daily_counts(curate_events(raw_events), by=["run_dt"])
    )
    path = output or new_scratch_path(spark, "metrics")
    store = PartitionedStore(spark, path, counts.schema, ("run_dt",))
    store.replace(counts, "dt", files=1)
    # Only one row per run date is collected to the driver.
    id_counts = dict(raw_events.groupBy("run_dt").agg(F.count("event_id")).collect())
    for run_dt in [run_dt for run_dt, id_count in id_counts.items() if not id_count]:
        store.replace_with_nothing(store.folder(run_dt))
    store.replace(
        counts.filter(F.col("run_dt") == max(id_counts, default=None)), "dt", files=1
    )
    return store.read()


METRICS_BY_RUN_DATE_SQL = f"""
SELECT run_dt, dt, event_type, count(*) AS cnt FROM {sql.CURATED} GROUP BY ALL
"""


def daily_metrics_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add pending files' counts to the published metrics via upsert and return all rows.

    The files are recorded in the manifest, so reruns are idempotent. Each row's `action` is
    inserted, updated or unchanged.
    """
    root = output or new_scratch_path(spark, "metrics-upsert")
    table = ParquetTable(spark, DAILY_METRICS, f"{root}/{DAILY_METRICS.name}")
    manifest = ParquetTable(spark, PROCESSED_FILES, f"{root}/{PROCESSED_FILES.name}")
    table.start_from(load(spark, data_dir, "published_metrics"))
    manifest.start_from(load(spark, data_dir, "processed_files"))

    job = MetricsUpsert(table, manifest, f"{root}/journal")
    changes = job.run(load(spark, data_dir, "raw_events"), run_id=str(uuid.uuid4()))
    report = table.read().join(changes.drop("cnt"), list(metrics.METRIC_KEY), "left")
    return report.fillna({"added": 0, "action": "unchanged"})


UPSERTED_METRICS_SQL = f"""
SELECT dt, event_type, coalesce(old.cnt, 0) + coalesce(fresh.cnt, 0) AS cnt,
       coalesce(fresh.cnt, 0) AS added,
       CASE WHEN old.cnt IS NULL THEN 'inserted' WHEN fresh.cnt IS NULL THEN 'unchanged'
            ELSE 'updated' END AS action
FROM published_metrics old
FULL JOIN (SELECT dt, event_type, count(*) AS cnt FROM {sql.CURATED}
           WHERE {sql.IS_PENDING} AND dt IS NOT NULL AND event_type IS NOT NULL
           GROUP BY ALL) fresh USING (dt, event_type)
"""


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of daily event and user counts by event type, device and country.

    Rolled-up dimensions are null. The `totalled` grouping ID distinguishes them from missing
    values: its bit values are 4 for event type, 2 for device and 1 for country.
    """
    required_columns = ("dt", "user_id", *CUBE_DIMENSIONS)
    return metrics.build_metrics_cube(
        curate_events(load(spark, data_dir, "raw_events"), needed=required_columns),
        CUBE_DIMENSIONS,
    )


METRICS_CUBE_SQL = f"""
SELECT dt, event_type, device, country, grouping(event_type, device, country)::INT AS totalled,
       count(*) AS cnt, count(DISTINCT user_id) AS user_count
FROM {sql.CURATED} GROUP BY dt, CUBE (event_type, device, country)
"""


def metrics_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts with the same weekday a week earlier to detect outages and spikes."""
    return metrics.compute_week_over_week(daily_metrics(spark, data_dir))


WEEK_OVER_WEEK_SQL = f"""
WITH counts AS ({DAILY_METRICS_SQL})
SELECT today.dt, today.event_type, today.cnt,
       coalesce(max(past.cnt) FILTER (past.dt = today.dt - 7), 0) AS cnt_week_before,
       100 * (today.cnt - cnt_week_before) / nullif(cnt_week_before, 0) AS change_pct,
       (sum(past.cnt) FILTER (past.dt > today.dt - 7))::BIGINT AS cnt_7_days
FROM counts today JOIN counts past
  ON past.event_type IS NOT DISTINCT FROM today.event_type
 AND past.dt BETWEEN today.dt - 7 AND today.dt
GROUP BY 1, 2, 3
"""


def metrics_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each daily count comes from events duplicated across files."""
    return metrics.compute_overcount(load(spark, data_dir, "raw_events"))


OVERCOUNT_SQL = f"""
SELECT dt, event_type, count(*) FILTER (per_file) AS cnt,
       count(*) FILTER (NOT per_file) AS unique_cnt, 100 * (cnt - unique_cnt) / cnt AS overcount_pct
FROM (SELECT dt, event_type, true AS per_file FROM {sql.CURATED}
      UNION ALL
      SELECT dt, event_type, false FROM {sql.curated("raw_events", "event_id")})
GROUP BY dt, event_type
"""
