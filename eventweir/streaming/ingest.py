"""Streaming ingestion from the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventweir.operators.curation import FILE_EVENT_KEY, deduplicate_events, with_id
from eventweir.operators.manifest import filter_unprocessed_files
from eventweir.schemas import (
    BIGINT,
    DATE,
    TIMESTAMP,
    RAW_EVENT,
    STRING,
    extend_schema,
    struct,
)
from eventweir.scratch import cached
from eventweir.sources.landing import LandingFolder
from eventweir.streaming.batch_log import BatchIndex, BatchLog
from eventweir.streaming.job import StreamJob

_EVENT_SCHEMA = extend_schema(
    RAW_EVENT, dt=DATE, raw_file=STRING, event_ts=TIMESTAMP, ingested_ts=TIMESTAMP
)


class Ingest(StreamJob):
    """Appends one typed row per file and event id to the `events` store as data arrives.

    The input is the landing folder's `arrivals` stream. Files listed in `manifest` were already
    processed by a batch job and are skipped. New rows are deduplicated against the store itself,
    which is read only when a file spans multiple batches.
    """

    def __init__(self, landing: LandingFolder, folder: str, manifest: DataFrame):
        spark = landing.spark
        super().__init__(spark, folder)
        self.events = BatchLog(spark, f"{folder}/events", _EVENT_SCHEMA)
        self._files = BatchLog(
            spark, f"{folder}/files", struct(raw_file=STRING, input_rows=BIGINT)
        )
        self._index = BatchIndex(spark, f"{folder}/file_index", "raw_file", STRING)
        self._landing = landing
        self._manifest = manifest

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)

    def result(self) -> DataFrame:
        """Return the `input_rows` and `stored_rows` counts for each file."""
        input_counts_df = (
            self._files.read()
            .groupBy("raw_file")
            .agg(F.sum("input_rows").alias("input_rows"))
        )
        stored_counts_df = (
            self.events.read()
            .groupBy("raw_file")
            .agg(F.count("*").alias("stored_rows"))
        )
        return input_counts_df.join(stored_counts_df, "raw_file", "left").fillna(
            {"stored_rows": 0}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The collect is bounded by the number of files per micro-batch.
        paths = [
            row.path
            for row in filter_unprocessed_files(batch_df, self._manifest).collect()
        ]
        raw_df = self._landing.read(paths)
        with cached(
            deduplicate_events(raw_df, FILE_EVENT_KEY, copies=F.count("*"))
        ) as deduplicated_df:
            counts_df = deduplicated_df.groupBy("raw_file").agg(
                F.sum("copies").alias("input_rows")
            )
            self._files.write(batch_id, counts_df)
            files_df, new_events_df = self._files.read([batch_id]), with_id(
                deduplicated_df
            )
            self._index.note(batch_id, files_df)
            if previous_batch_ids := self._index.sharing(batch_id, files_df):
                new_events_df = new_events_df.join(
                    self.events.read(previous_batch_ids), list(FILE_EVENT_KEY), "anti"
                )
            self.events.write(batch_id, new_events_df)
