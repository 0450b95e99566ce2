"""Incremental daily metrics that always match the batch result for the rows processed so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventweir.functions.columns import nulls_last_sort_key
from eventweir.functions.times import parse_date
from eventweir.operators.curation import (
    FILE_EVENT_KEY,
    select_dedup_candidates,
    with_id,
)
from eventweir.operators.metrics import METRIC_KEY
from eventweir.operators.skew import null_safe_left_join
from eventweir.schemas import (
    BIGINT,
    DAILY_METRICS,
    DELIVERED_EVENT,
    STRING,
    TableSpec,
    extend_schema,
)
from eventweir.sources.keyed import ParquetTable
from eventweir.sources.tables import create_empty_df
from eventweir.streaming.batch_log import RETAINED_REVISIONS, BatchIndex, BatchLog
from eventweir.streaming.job import StreamJob

_COUNTS_SPEC = TableSpec(
    "daily_metrics",
    extend_schema(DAILY_METRICS.schema, batch_id=BIGINT),
    key=METRIC_KEY,
    nullable=METRIC_KEY,
)


class DailyMetrics(StreamJob):
    """Counts curated events per day and event type.

    A later duplicate may take precedence over a row already counted and have a different day or
    type. The earlier count is then retracted, which a streaming aggregation cannot do. Each stored
    count records the last batch applied to it, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = self._best_copies(create_empty_df(spark, DELIVERED_EVENT)).schema
        self._precedence = [name for name in schema.names if name not in FILE_EVENT_KEY]
        self._copies = BatchLog(spark, f"{folder}/copies", schema)
        self._files = BatchIndex(spark, f"{folder}/file_index", "raw_file", STRING)
        self._counts = ParquetTable(spark, _COUNTS_SPEC, f"{folder}/daily_metrics")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)

    def result(self) -> DataFrame:
        return self._counts.read().filter(F.col("cnt") > 0).drop("batch_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._copies.write(batch_id, self._best_copies(batch_df))
        new_df = self._copies.read([batch_id])
        deltas_df = new_df.select(*METRIC_KEY, F.lit(1).alias("vote"))
        self._files.note(batch_id, new_df)
        if previous_batch_ids := self._files.sharing(batch_id, new_df):
            previous_df = self._copies.read(previous_batch_ids)
            deltas_df = deltas_df.unionByName(
                self._losers(new_df, previous_df).withColumn("vote", F.lit(-1))
            )
        changes_df = deltas_df.groupBy(parse_date("dt").alias("dt"), "event_type").agg(
            F.sum("vote").alias("change")
        )
        self._counts.upsert(
            null_safe_left_join(changes_df, self._counts.read(), METRIC_KEY)
            .filter(~F.col("batch_id").eqNullSafe(batch_id))
            .withColumn("cnt", F.zeroifnull("cnt") + F.col("change"))
            .withColumn("batch_id", F.lit(batch_id))
        )
        self._counts.compact(beyond=RETAINED_REVISIONS)

    def _losers(self, new_df: DataFrame, previous_df: DataFrame) -> DataFrame:
        """Return the day and event type to retract for each previously counted id.

        They come from whichever ranks lower: the new row or the best previous row.
        """
        sort_key = nulls_last_sort_key(self._precedence)
        return (
            new_df.select(*FILE_EVENT_KEY, sort_key.alias("new"))
            .join(
                previous_df.select(*FILE_EVENT_KEY, sort_key.alias("old")),
                list(FILE_EVENT_KEY),
            )
            .groupBy(*FILE_EVENT_KEY)
            .agg(F.greatest(F.min("new"), F.min("old")).alias("loser"))
            .select("loser.dt", "loser.event_type")
        )

    @staticmethod
    def _best_copies(raw_df: DataFrame) -> DataFrame:
        return select_dedup_candidates(
            with_id(raw_df), FILE_EVENT_KEY, needed=METRIC_KEY
        )
