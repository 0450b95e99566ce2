"""Streaming deduplication by event id, with unbounded or bounded state."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventweir.operators.curation import with_id
from eventweir.operators.horizons import arrival_time
from eventweir.schemas import (
    BIGINT,
    DELIVERED_EVENT,
    TIMESTAMP,
    STRING,
    extend_schema,
    struct,
)
from eventweir.scratch import cached
from eventweir.sources import filesystem
from eventweir.sources.tables import create_empty_df
from eventweir.streaming.batch_log import BatchLog
from eventweir.streaming.job import StreamJob

_MAX_ARRIVAL_SCHEMA = struct(latest_micros=BIGINT)
_ARRIVAL_KEY = ["event_id", "arrived_at"]


class ExactDedup(StreamJob):
    """Appends the first row for each event id to a table. State grows with the number of ids."""

    has_large_state = True

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        deduplicated_df = _deduplicate_arrow_batches(stream).dropDuplicates(
            ["event_id"]
        )
        return deduplicated_df.writeStream.format("parquet").option("path", self._table)

    def result(self) -> DataFrame:
        if not filesystem.exists(self.spark, self._table):
            return create_empty_df(self.spark, DELIVERED_EVENT)
        return self.spark.read.schema(DELIVERED_EVENT).parquet(self._table)

    @property
    def _table(self) -> str:
        return f"{self.folder}/events"


class BoundedDedup(StreamJob):
    """Deduplicates within `horizon` of arrival time, so state is bounded by the event rate.

    Every row is stored with an `outcome`, unless it is dropped as a duplicate of a stored row:

    * ``accepted``: the id is not in the state store. Duplicates further apart than the horizon
      may both be accepted.
    * ``late``: the row is more than the horizon behind the latest arrival in previous batches.
      Its id may have been evicted from state, so the row is quarantined for a batch merge.
    * ``null_event_id``: the row cannot be deduplicated.
    """

    has_large_state = True

    def __init__(
        self, spark: SparkSession, folder: str, horizon: timedelta = timedelta(days=3)
    ):
        super().__init__(spark, folder)
        self.horizon_micros = horizon // timedelta(microseconds=1)
        schema = extend_schema(DELIVERED_EVENT, arrived_at=TIMESTAMP, outcome=STRING)
        self._rows = BatchLog(spark, f"{folder}/events", schema, ("outcome",))
        self._clock = BatchLog(spark, f"{folder}/clock", _MAX_ARRIVAL_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        arrivals_df = stream.withColumn("arrived_at", arrival_time())
        deduplicated_df = (
            _deduplicate_arrow_batches(arrivals_df, greatest="arrived_at")
            .withWatermark("arrived_at", f"{self.horizon_micros} microseconds")
            .dropDuplicatesWithinWatermark(["event_id"])
        )
        # Spark drops late rows silently, so also pass every input row to the sink.
        combined_df = deduplicated_df.withColumn(
            "_first_seen", F.lit(True)
        ).unionByName(arrivals_df.withColumn("_first_seen", F.lit(False)))
        return combined_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._rows.read().drop("batch_id")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_micros = F.unix_micros("arrived_at")
        latest_micros = self._latest_micros_before(batch_id)
        # This cutoff is never earlier than Spark's watermark, so it covers every row Spark drops.
        is_late = arrival_micros <= max(0, latest_micros - self.horizon_micros)
        reject_reason = F.when(F.isnull("event_id"), "null_event_id").when(
            is_late, "late"
        )
        with cached(batch_df) as cached_df:
            is_first_seen = F.col("_first_seen")
            accepted_df = cached_df.filter(is_first_seen).drop("_first_seen")
            max_arrival_df = accepted_df.agg(
                F.greatest(F.max(arrival_micros), F.lit(latest_micros)).alias(
                    "latest_micros"
                )
            )
            # Spark's watermark may lag by a batch, so don't mark rows it accepted as late.
            rejected_df = cached_df.filter(
                ~is_first_seen & reject_reason.isNotNull()
            ).drop("_first_seen")
            late_df = with_id(rejected_df).join(
                accepted_df.filter(is_late), _ARRIVAL_KEY, "anti"
            )
            null_id_df = rejected_df.filter(F.isnull("event_id"))
            quarantined_df = late_df.unionByName(null_id_df).withColumn(
                "outcome", reject_reason
            )
            self._rows.write(
                batch_id,
                quarantined_df.unionByName(
                    accepted_df.withColumn("outcome", F.lit("accepted"))
                ),
            )
            self._clock.write(batch_id, max_arrival_df)

    def _latest_micros_before(self, batch_id: int) -> int:
        """Return the running maximum arrival time persisted by the previous batch, or 0."""
        previous_row = self._clock.read([batch_id - 1]).first()
        return previous_row["latest_micros"] if previous_row else 0


def _deduplicate_arrow_batches(
    stream: DataFrame, greatest: str | None = None
) -> DataFrame:
    """Drop rows without an event id and deduplicate by id within each Arrow batch.

    Keeps the first row per id, or the row with the highest value in the `greatest` column.
    Streaming deduplication has no map-side combine, so a single task would receive every duplicate
    of a hot key. The built-in ways to pre-aggregate a stream all need a second state store.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(greatest, "descending")]) if greatest else batch
            ids = batch["event_id"]
            yield batch.take(pc.index_in(pc.unique(ids), value_set=ids))

    return with_id(stream).mapInArrow(deduplicate, stream.schema)
