"""Add the counts from pending files to a published metrics table, exactly once per file.

Incrementing counts is not idempotent, and the table and manifest cannot be updated atomically.
The job therefore first writes a journal of the resulting totals and the files they include.
Applying the journal is idempotent, so the next run replays it if the previous one was interrupted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.operators.manifest import (
    summarize_pending_files,
    filter_unprocessed_files,
)
from eventweir.operators.metrics import (
    METRIC_KEY,
    compute_daily_counts_from_raw,
    filter_publishable_counts,
)
from eventweir.operators.skew import estimate_byte_size, join_lookup_table
from eventweir.schemas import DAILY_METRICS, PROCESSED_FILES
from eventweir.scratch import eager_checkpoint, checkpoint_with_metrics
from eventweir.sources.keyed import KeyedTable, ParquetTable


class MetricsUpsert:
    """Incremental upsert job for a metrics table and its manifest. Only one may run at a time."""

    def __init__(self, metrics: KeyedTable, manifest: KeyedTable, journal_dir: str):
        self.metrics = metrics
        self.manifest = manifest
        self._totals = ParquetTable(
            metrics.spark, DAILY_METRICS, f"{journal_dir}/totals"
        )
        self._files = ParquetTable(
            metrics.spark, PROCESSED_FILES, f"{journal_dir}/files"
        )

    def run(self, raw: DataFrame, run_id: str) -> DataFrame:
        """Upsert counts from pending files in `raw`; return changes with `added` and `action`."""
        if self._files.exists() and not self._is_applied():
            self._apply_journal()

        pending_df = summarize_pending_files(raw, self.manifest.read())
        pending_df, stats = checkpoint_with_metrics(
            pending_df, files=F.count("*"), bytes=estimate_byte_size(pending_df)
        )
        events_df = join_lookup_table(
            raw, pending_df, ["raw_file"], "semi", stats["bytes"]
        )
        changes_df = eager_checkpoint(
            filter_publishable_counts(compute_daily_counts_from_raw(events_df))
            .withColumnRenamed("cnt", "added")
            .join(self.metrics.read(), list(METRIC_KEY), "left")
            .withColumn(
                "action", F.when(F.isnull("cnt"), "inserted").otherwise("updated")
            )
            .withColumn("cnt", F.zeroifnull("cnt") + F.col("added"))
        )
        if stats["files"]:
            self._totals.replace(changes_df)
            entries_df = pending_df.withColumns(
                {"dt": F.col("run_dt"), "run_id": F.lit(run_id)}
            )
            # This write commits the journal: from here on, its files can be recovered by a replay.
            self._files.replace(entries_df)
            self._apply_journal()
        return changes_df

    def _is_applied(self) -> bool:
        return filter_unprocessed_files(
            self._files.read(), self.manifest.read()
        ).isEmpty()

    def _apply_journal(self) -> None:
        self.metrics.upsert(self._totals.read())
        self.manifest.insert_absent(self._files.read())
