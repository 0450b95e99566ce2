"""Storage layout for a feed's data files and metadata tables."""

from pyspark.sql import SparkSession

from eventweir import schemas
from eventweir.concurrency import run_concurrently
from eventweir.schemas import DATE, STRING, TableSpec, extend_schema
from eventweir.sources.keyed import KeyedTable, ParquetTable
from eventweir.sources.landing import LandingFolder
from eventweir.sources.partitioned import PartitionedStore
from eventweir.sources.relational import Database, JdbcTable

# Directories relative to the project root.
LANDING_FOLDER = "data/raw"
CURATED_FOLDER = "warehouse/curated"
METRICS_FOLDER = "warehouse/metrics"
TABLES_FOLDER = "warehouse/tables"

# The partition column is named run_dt because dt would shadow each event's own date.
RUN_PARTITION_COLUMNS = ("run_dt", "raw_file")
RUN_METRICS_SCHEMA = extend_schema(
    schemas.DAILY_METRICS.schema, run_dt=DATE, raw_file=STRING
)


class Project:
    """A feed's landing directory, two Parquet stores and five keyed tables.

    The tables are stored in `database` if one is given, and as Parquet under `root` otherwise.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: Database | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.landing = LandingFolder(spark, f"{self.root}/{LANDING_FOLDER}")
        self.curated = PartitionedStore(
            spark,
            f"{self.root}/{CURATED_FOLDER}",
            schemas.TYPED_EVENT,
            RUN_PARTITION_COLUMNS,
        )
        self.metrics = PartitionedStore(
            spark,
            f"{self.root}/{METRICS_FOLDER}",
            RUN_METRICS_SCHEMA,
            RUN_PARTITION_COLUMNS,
        )
        self.audit = self._table(schemas.RUN_AUDIT)
        self.daily_metrics = self._table(schemas.DAILY_METRICS)
        self.checks = self._table(schemas.QUALITY_RESULTS)
        self.manifest = self._table(schemas.PROCESSED_FILES)
        self.stats = self._table(schemas.RUN_STATS)
        self.unpublished = self._parquet_table(schemas.UNPUBLISHED_RUNS)

    @property
    def tables(self) -> list[KeyedTable]:
        return [self.audit, self.daily_metrics, self.checks, self.manifest, self.stats]

    def create_tables(self) -> None:
        """Create any missing tables."""
        run_concurrently(
            self.spark, *[table.create_if_missing for table in self.tables]
        )

    def compact_tables(self) -> None:
        """Compact the Parquet tables' logs. No other job may be writing to the project."""
        for table in self.tables:
            if isinstance(table, ParquetTable):
                table.compact(beyond=1)

    def _table(self, spec: TableSpec) -> KeyedTable:
        if self.database:
            return JdbcTable(self.spark, spec, self.database)
        return self._parquet_table(spec)

    def _parquet_table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(
            self.spark, spec, f"{self.root}/{TABLES_FOLDER}/{spec.name}"
        )
