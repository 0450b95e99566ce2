"""Parquet stores with Hive-style partitioning."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.functions.columns import salt_bucket
from eventweir.schemas import BIGINT, FILE_LISTING, extend_schema
from eventweir.sources import filesystem
from eventweir.sources.tables import create_literal_df, create_empty_df

DEFAULT_FILES_PER_FOLDER = 4
ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class PartitionedStore:
    """A Parquet dataset with a fixed `schema`, in nested ``column=value`` folders under `path`.

    `create` and `append` shuffle each partition into up to `writers` tasks. Spark splits
    oversized tasks further.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioned_by: tuple[str, ...]
    writers: int = DEFAULT_FILES_PER_FOLDER

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the whole store, or list and read only the given partition folders."""
        return self._scan("parquet", self.schema, folders).select(*self.schema.names)

    def files(self, folders: Sequence[str] | None = None) -> DataFrame:
        """List each data file's partition, path, size and modification time without opening it."""
        partition_columns = {
            name: self.schema[name].dataType for name in self.partitioned_by
        }
        listing_df = self._scan(
            "binaryFile", extend_schema(FILE_LISTING, **partition_columns), folders
        )
        return listing_df.select(
            *self.partitioned_by,
            F.col("path").alias("file_path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )

    def create(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Create the store, failing if its path already exists.

        With only a few partitions, the `rebalance` shuffle is not worth its cost.
        """
        self._write(self._gathered(rows) if rebalance else rows, "errorifexists")

    def append(self, rows: DataFrame) -> None:
        self._write(self._gathered(rows), "append")

    def replace(
        self,
        rows: DataFrame,
        spread_by: str,
        files: int | None = None,
        row_counts: Mapping[tuple, int] | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Overwrite the partitions present in `rows`, leaving all others unchanged.

        Each partition is split into `files` files by hash of `spread_by`. The default is four
        files, or one per `rows_per_file` rows if that is more, so large partitions are spread
        across tasks. `row_counts` gives estimated row counts for potentially large partitions.
        """
        if rows_per_file < 1 or files is not None and files < 1:
            raise ValueError(
                "a folder needs at least one file, and a file at least one row"
            )
        row_counts = row_counts or {}
        file_counts = {
            values: math.ceil(count / rows_per_file)
            for values, count in row_counts.items()
        }
        files, file_counts = (
            (files, {}) if files else (DEFAULT_FILES_PER_FOLDER, file_counts)
        )
        num_tasks = max(
            files,
            self.spark.sparkContext.defaultParallelism,
            math.ceil(sum(row_counts.values()) / rows_per_file),
        )
        # Assign a partition's files to consecutive tasks so that no two are merged into one.
        file_index = F.pmod(F.xxhash64(spread_by), F.col("_files"))
        task_id = F.pmod(
            F.hash(*self.partitioned_by) + file_index, F.lit(num_tasks)
        ).cast("int")
        repartitioned_df = self._with_file_count(
            rows, files, file_counts
        ).repartitionById(num_tasks, task_id)
        self._write(repartitioned_df, "overwrite")

    def folder(self, value: object) -> str:
        """Return the path for a date or numeric value of the first partition column."""
        return f"{self.path}/{self.partitioned_by[0]}={value}"

    def subfolders(self, folder: str | None = None) -> dict[str, str]:
        """Map partition value strings to their paths directly under `folder` or the store root."""
        entries = filesystem.list_entries(self.spark, folder or self.path)
        return {
            unquote(entry.name.partition("=")[2]): entry.path
            for entry in entries
            if "=" in entry.name
        }

    def replace_with_nothing(self, folder: str) -> None:
        """Overwrite one partition with an empty DataFrame, which `replace` cannot do."""
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partitioned_by)
        empty_df.write.mode("overwrite").parquet(folder)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        salt = salt_bucket(self.writers, self.schema.names).alias("_writer")
        salted_df = rows.select(*self.schema.names, salt)
        return salted_df.hint("rebalance", *self.partitioned_by, "_writer")

    def _with_file_count(
        self, rows: DataFrame, files: int, file_counts: Mapping[tuple, int]
    ) -> DataFrame:
        large_partitions = [
            dict(zip(self.partitioned_by, values), _files=count)
            for values, count in file_counts.items()
            if count > files
        ]
        if not large_partitions:
            return rows.withColumn("_files", F.lit(files))
        # Safe to broadcast: at most one row per write task, and already held in driver memory.
        schema = extend_schema(rows.select(*self.partitioned_by).schema, _files=BIGINT)
        overrides_df = F.broadcast(
            create_literal_df(self.spark, large_partitions, schema)
        )
        return rows.join(overrides_df, list(self.partitioned_by), "left").fillna(
            {"_files": files}
        )

    def _write(self, rows: DataFrame, mode: str) -> None:
        writer = rows.select(*self.schema.names).write.partitionBy(*self.partitioned_by)
        writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _scan(
        self, file_format: str, schema: StructType, folders: Sequence[str] | None
    ) -> DataFrame:
        requested_paths = [self.path] if folders is None else folders
        paths = [
            filesystem.escape_glob(path)
            for path in requested_paths
            if filesystem.exists(self.spark, path)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(paths, file_format, schema, basePath=self.path)
