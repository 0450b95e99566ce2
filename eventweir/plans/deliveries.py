"""Queries for pending files and duplicate file deliveries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.operators import manifest, redelivery
from eventweir.plans import sql_fragments as sql
from eventweir.schemas import PROCESSED_FILES
from eventweir.scratch import new_scratch_path
from eventweir.sources.keyed import ParquetTable
from eventweir.sources.tables import load

# Fallback for run messages without a timestamp. Fixed so that results are deterministic.
DEFAULT_CLOCK = datetime(2025, 6, 1, tzinfo=UTC)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered files that are not yet in the manifest, with their row counts."""
    return manifest.summarize_pending_files(
        load(spark, data_dir, "raw_events"), load(spark, data_dir, "processed_files")
    )


PENDING_FILES_SQL = f"""
SELECT raw_file, min(run_dt) AS run_dt, count(*) AS input_rows
FROM raw_events WHERE {sql.IS_PENDING} GROUP BY raw_file
"""


def manifest_insert_if_absent(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Insert files from successful run messages into the manifest and return the manifest.

    Existing rows are left unchanged, so replaying messages is idempotent.
    `inserted` flags rows that were not in processed_files.
    """
    table = ParquetTable(
        spark, PROCESSED_FILES, output or new_scratch_path(spark, "manifest")
    )
    initial_manifest = load(spark, data_dir, "processed_files")
    table.start_from(initial_manifest)
    existing_files = initial_manifest.select("raw_file", F.lit(False).alias("inserted"))
    run_messages = load(spark, data_dir, "run_messages")
    table.insert_absent(manifest.build_manifest_entries(run_messages, F.lit(clock)))
    return (
        table.read().join(existing_files, "raw_file", "left").fillna({"inserted": True})
    )


EXTENDED_MANIFEST_SQL = f"""
SELECT *, false AS inserted FROM {sql.MANIFEST}
UNION ALL
SELECT raw_file, {sql.day("run_dt")} AS dt, run_id, coalesce(sent_at, TIMESTAMP '2025-06-01'), true
FROM {sql.MESSAGES}
WHERE status = 'SUCCESS' AND raw_file IS NOT NULL AND run_id IS NOT NULL AND dt IS NOT NULL
  AND {sql.IS_PENDING}
QUALIFY row_number() OVER (PARTITION BY raw_file ORDER BY message_id) = 1
"""


def redelivered_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files that share at least five event IDs.

    The manifest tracks only file names, so it cannot detect these redeliveries. An `overlap` of 1
    means the smaller file's IDs are a subset of the other's; `same_ids` means the sets are equal.
    """
    return redelivery.find_overlapping_files(load(spark, data_dir, "raw_events"))


FILE_PAIRS_SQL = """
WITH ids AS (
    SELECT *, count(*) OVER (PARTITION BY raw_file) AS id_count
    FROM (SELECT DISTINCT raw_file, event_id FROM raw_events WHERE event_id IS NOT NULL)
)
SELECT a.raw_file AS file_a, b.raw_file AS file_b, count(*) AS shared_ids,
       count(*) / min(least(a.id_count, b.id_count)) AS overlap,
       count(*) = max(greatest(a.id_count, b.id_count)) AS same_ids
FROM ids a JOIN ids b ON a.event_id = b.event_id AND a.raw_file < b.raw_file
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def redelivery_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping files into connected components that must be reprocessed together.

    Returns one row per file. The group ID is the group's first file name in sort order. A file
    below the overlap threshold with every other file forms its own group.
    """
    return redelivery.group_overlapping_files(load(spark, data_dir, "raw_events"))


FILE_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({FILE_PAIRS_SQL}),
links AS (SELECT file_a, file_b FROM pairs UNION ALL SELECT file_b, file_a FROM pairs),
reach(raw_file, other) AS (
    SELECT DISTINCT raw_file, raw_file FROM raw_events
    UNION
    SELECT raw_file, file_b FROM reach JOIN links ON other = file_a
)
SELECT raw_file, min(other) AS group_id, count(*) AS group_files FROM reach GROUP BY raw_file
"""
