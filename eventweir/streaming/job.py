"""Base class for streaming jobs: output and checkpoint location, and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventweir.concurrency import configured

# State that grows with the number of events or runs belongs on disk rather than in the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A job that persists all state in `folder`, so a new instance resumes from the checkpoint.

    Spark keeps one state store per shuffle partition and commits each in every batch. Jobs with
    small state set `max_state_partitions` to limit that overhead.
    """

    has_large_state = False
    max_state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the query and its sink, without a trigger or checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "1 minute", or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).trigger(**trigger)
        # The outer context blocks other jobs' overrides while this job reads the session config.
        with configured(self.spark, {}), configured(self.spark, self._settings()):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(self, df: DataFrame, arrives_first: Column | None = None) -> DataFrame:
        """Stream a static DataFrame through the job, restarting halfway, and return the `result`.

        Rows are split by `arrives_first`, or by hash by default, in which case the second half
        contains many late rows and duplicates.
        """
        input_path = f"{self.folder}/inbox"
        for split_df in split_by_condition(df, arrives_first):
            split_df.write.mode("append").parquet(input_path)
            self.catch_up(self.spark.readStream.schema(df.schema).parquet(input_path))
        return self.result()

    def _settings(self) -> dict[str, str]:
        conf = self.spark.conf
        defaults = _ROCKSDB_STATE_STORE_CONF if self.has_large_state else {}
        settings = {
            name: value
            for name, value in defaults.items()
            if conf.get(name, None) is None
        }
        if (
            self.max_state_partitions
            and int(conf.get(_SHUFFLE_PARTITIONS_SETTING)) > self.max_state_partitions
        ):
            settings[_SHUFFLE_PARTITIONS_SETTING] = str(self.max_state_partitions)
        return settings


def split_by_condition(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows matching `condition` (an even row hash by default) and all others."""
    if condition is None:
        condition = F.xxhash64(*df.columns) % 2 == 0
    return df.filter(condition), df.filter(~condition.eqNullSafe(True))
