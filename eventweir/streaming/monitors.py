"""Streaming aggregations that upsert into a keyed table.

They use no watermark because late rows must always be counted. State is one row per 30-minute
window or per run, and each batch writes only the rows it changed.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventweir.functions.times import MICROS_PER_MINUTE, parse_instant, period_start
from eventweir.operators.audit import aggregate_run_states
from eventweir.operators.quality import EVENT_SUITE
from eventweir.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    STRING,
    TableSpec,
    struct,
)
from eventweir.sources.keyed import ParquetTable
from eventweir.streaming.job import StreamJob


class Monitor(StreamJob):
    spec: TableSpec

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = ParquetTable(spark, self.spec, f"{folder}/{self.spec.name}")

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per table key."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._update)
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _update(self, updates_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(updates_df)
        self._table.compact()


class QualityWindows(Monitor):
    """Aggregates row-level quality checks per 30-minute window of ingestion time.

    Rows with unparseable timestamps are grouped into a single null window.
    """

    max_state_partitions = 32
    window_micros = 30 * MICROS_PER_MINUTE
    spec = TableSpec(
        "quality_windows",
        struct(
            window_start=TIMESTAMP,
            row_count=BIGINT,
            null_user=BIGINT,
            null_id=BIGINT,
            bad_type=BIGINT,
            passed=BOOLEAN,
        ),
        key=("window_start",),
        nullable=("window_start",),
    )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        checks = {
            "null_user": EVENT_SUITE["non_null_user_id"],
            "null_id": EVENT_SUITE["non_null_event_id"],
            "bad_type": EVENT_SUITE["allowed_event_type"],
        }
        window_start = period_start(parse_instant("ingested_at"), self.window_micros)
        return (
            stream.groupBy(window_start.alias("window_start"))
            .agg(
                F.count("*").alias("row_count"),
                *[
                    F.count_if(check.offends()).alias(name)
                    for name, check in checks.items()
                ],
            )
            .withColumn("passed", F.greatest(*checks) == 0)
        )


class RunStatus(Monitor):
    """Tracks each run's latest status from start and finish messages, which may be out of order."""

    has_large_state = True
    spec = TableSpec(
        "run_status",
        struct(
            run_id=STRING,
            status=STRING,
            started_at=TIMESTAMP,
            finished_at=TIMESTAMP,
            duration_s=DOUBLE,
        ),
        key=("run_id",),
        nullable=("started_at", "finished_at", "duration_s"),
    )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return aggregate_run_states(stream)
