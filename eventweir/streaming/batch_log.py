"""Parquet output partitioned by micro-batch."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from eventweir.schemas import BIGINT, TIMESTAMP, TableSpec, extend_schema, struct
from eventweir.sources.keyed import ParquetTable
from eventweir.sources.partitioned import PartitionedStore

# Streaming jobs compact a keyed table's log once it exceeds this many revisions.
RETAINED_REVISIONS = 4


class BatchLog:
    """Exactly-once sink: a batch replayed after a restart overwrites its own partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioned_by: tuple[str, ...] = (),
    ):
        self._columns = schema.names
        self._partitioned_by = partitioned_by
        self._store = PartitionedStore(
            spark,
            path,
            extend_schema(schema, batch_id=BIGINT),
            ("batch_id", *partitioned_by),
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        writer = df.select(*self._columns).write.partitionBy(*self._partitioned_by)
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self._store.folder(batch_id))

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch_id` column."""
        if batch_ids is None:
            return self._store.read()
        return self._store.read(
            [self._store.folder(batch_id) for batch_id in batch_ids]
        )


class BatchIndex:
    """Maps `key` values to the batches containing them, so only relevant batches are read.

    The index is compacted every few batches, so the number of files to read stays bounded.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, key_type: DataType):
        schema = struct(**{key: key_type}, batch_id=BIGINT, noted_at=TIMESTAMP)
        spec = TableSpec("batch_index", schema, key=(key, "batch_id"), clock="noted_at")
        self._key = key
        self._table = ParquetTable(spark, spec, path)

    def sharing(self, batch_id: int, df: DataFrame) -> list[int]:
        """Return the ids of batches before `batch_id` that contain any key in `df`."""
        previous_df = self._table.read().filter(F.col("batch_id") < batch_id)
        matched_df = previous_df.join(
            df.select(self._key).distinct(), self._key, "semi"
        )
        return [
            row.batch_id for row in matched_df.select("batch_id").distinct().collect()
        ]

    def note(self, batch_id: int, df: DataFrame) -> None:
        """Upsert the distinct keys of `df` into the index under `batch_id`."""
        keys_df = df.select(self._key).distinct()
        self._table.upsert(keys_df.withColumn("batch_id", F.lit(batch_id)))
        self._table.compact(beyond=RETAINED_REVISIONS)
