"""Track processed files in a manifest. Files are identified by name only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.times import parse_date
from eventweir.operators.ranking import min_row_per_key
from eventweir.operators.skew import join_lookup_table
from eventweir.schemas import SUCCESS


def filter_unprocessed_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the rows of `files` (one per file) whose `raw_file` is not in the manifest."""
    # Avoid an anti-join: Spark may push it below the aggregation behind `files` and join every event.
    processed_files = manifest.select("raw_file", F.lit(True).alias("_known"))
    return (
        files.join(processed_files, "raw_file", "left")
        .filter(F.isnull("_known"))
        .drop("_known")
    )


def summarize_pending_files(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the run date and row count of each pending file."""
    files = raw.groupBy("raw_file").agg(
        F.min("run_dt").alias("run_dt"), F.count("*").alias("input_rows")
    )
    return filter_unprocessed_files(files, manifest)


def split_by_manifest(
    raw: DataFrame, manifest: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `raw` into rows from processed files and rows from pending files.

    Rows are joined to the pending file names, a lookup that stays small as the manifest grows.
    """
    pending_files = filter_unprocessed_files(
        raw.select("raw_file").distinct(), manifest
    )
    flagged_events = join_lookup_table(
        raw, pending_files.withColumn("_pending", F.lit(True)), ["raw_file"]
    )
    return (
        flagged_events.filter(F.isnull("_pending")).select(*raw.columns),
        flagged_events.filter(F.isnotnull("_pending")).select(*raw.columns),
    )


def build_manifest_entries(messages: DataFrame, default_ts: Column) -> DataFrame:
    """Build one manifest row per file from its first valid success message.

    `default_ts` is used as the processing time when a message has no `sent_at`.
    """
    candidates = (
        messages.filter(F.col("status") == SUCCESS)
        .withColumns(
            {
                "dt": parse_date("run_dt"),
                "processed_at": F.coalesce("sent_at", default_ts),
            }
        )
        .dropna(subset=["raw_file", "run_id", "dt"])
    )
    entries = min_row_per_key(
        candidates, ["raw_file"], ["message_id", "dt", "run_id", "processed_at"]
    )
    return entries.drop("message_id")
