"""Interface for tables with a primary key, and a Parquet implementation."""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.schemas import STRING, TableSpec, extend_schema
from eventweir.sources import filesystem
from eventweir.sources.tables import create_empty_df

# Some clusters disable the _SUCCESS marker, but a revision is only committed once it has one.
_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class KeyedTable(ABC):
    """A table with atomic, idempotent writes.

    A write fails and leaves the table unchanged if the input has duplicate keys or lacks a required
    value. Nullable columns and the `clock` timestamp column may be omitted.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created or written to."""

    @abstractmethod
    def create_if_missing(self) -> None:
        """Create an empty table if it does not already exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""

    @abstractmethod
    def upsert(self, rows: DataFrame) -> None:
        """Insert `rows`, replacing existing rows with the same key."""

    @abstractmethod
    def insert_absent(self, rows: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""

    def holds(self, column: str, value: str) -> bool:
        """Return whether any row has `value` in `column`, using predicate pushdown."""
        return not self.read().filter(F.col(column) == value).isEmpty()

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table from another with the same key, unless it already exists."""
        if not self.exists():
            self.replace(rows)

    def _conforming(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the table schema. Constraint violations raise on evaluation."""
        spec = self.spec
        # Unlike a window, groupBy partially aggregates duplicate keys before the shuffle.
        aggregates = [
            "count(*) AS _copies",
            *[f"first({name}) AS {name}" for name in spec.values],
        ]
        per_key = self._laid_out(rows).groupBy(*spec.key).agg(*map(F.expr, aggregates))
        error_msg = (
            f"'{spec.name} repeats the key ' || to_json(struct({', '.join(spec.key)}))"
        )
        return per_key.filter(f"assert_true(_copies = 1, {error_msg}) IS NULL").select(
            *spec.columns
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        input_cols = set(rows.columns)
        return rows.selectExpr(
            *[self._value(name, name in input_cols) for name in self.spec.columns]
        )

    def _value(self, name: str, is_present: bool) -> str:
        data_type = self.spec.schema[name].dataType.simpleString()
        expr = f"CAST({name if is_present else 'NULL'} AS {data_type})"
        if name == self.spec.clock:
            expr = f"coalesce({expr}, current_timestamp())"
        elif name in self.spec.required:
            expr = f"coalesce({expr}, raise_error('{self.spec.name}.{name} must not be null'))"
        return f"{expr} AS {name}"


class ParquetTable(KeyedTable):
    """A keyed table backed by an append-only Parquet log, for projects without a database.

    Each write adds a numbered ``revision=`` directory, committed by Spark's ``_SUCCESS`` marker.
    Reads merge revisions back to the last `replace` and return the latest row per key. As a result,
    a write stores only its own rows, failed writes are never visible, and previously read
    DataFrames remain valid.
    """

    _EMPTY, _WHOLE, _CHANGES = "empty", "whole", "changes"
    _REVISION = re.compile(r"revision=(\d+)-\w+-(\w+)")

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        super().__init__(spark, spec)
        self.path = path

    def exists(self) -> bool:
        return bool(self._live_revisions())

    def create_if_missing(self) -> None:
        if not self.exists():
            self._add_revision(
                create_empty_df(self.spark, self.spec.schema), self._EMPTY
            )

    def start_from(self, rows: DataFrame) -> None:
        if not self.exists():
            self._add_revision(self._laid_out(rows), self._WHOLE)

    def read(self) -> DataFrame:
        spec = self.spec
        revisions = self._filled_revisions()
        # The base revision holds most rows. It is not shuffled as long as the changes are small.
        base = self._log(revisions[-1:]).select(*spec.columns)
        if len(revisions) < 2:
            return base
        changes = self._log(revisions[:-1])
        join_condition = [base[name].eqNullSafe(changes[name]) for name in spec.key]
        unchanged = base.join(changes, join_condition, "anti")
        if len(revisions) > 2:
            latest = F.max_by(F.struct(*spec.values), "revision").alias("_newest")
            changes = (
                changes.groupBy(*spec.key).agg(latest).select(*spec.key, "_newest.*")
            )
        return unchanged.unionByName(changes.select(*spec.columns))

    def replace(self, rows: DataFrame) -> None:
        self._add_revision(self._conforming(rows), self._WHOLE)

    def upsert(self, rows: DataFrame) -> None:
        self._add_revision(self._conforming(rows), self._CHANGES)

    def insert_absent(self, rows: DataFrame) -> None:
        existing_keys = self._log(self._filled_revisions()).select(*self.spec.key)
        new_rows = self._conforming(rows).join(
            existing_keys, list(self.spec.key), "anti"
        )
        self._add_revision(new_rows.select(*self.spec.columns), self._CHANGES)

    def compact(self, beyond: int = 32) -> None:
        """Compact the log if it exceeds `beyond` revisions. Unsafe with concurrent writers."""
        if len(self._filled_revisions()) > beyond:
            self._add_revision(self.read().hint("rebalance"), self._WHOLE)

    def _log(self, revisions: list[str]) -> DataFrame:
        schema = extend_schema(self.spec.schema, revision=STRING)
        if not revisions:
            return create_empty_df(self.spark, schema)
        paths = [filesystem.escape_glob(f"{self.path}/{name}") for name in revisions]
        return self.spark.read.load(paths, "parquet", schema, basePath=self.path)

    def _revisions_newest_first(self) -> Iterator[re.Match]:
        names = filesystem.list_names_descending(self.spark, self.path)
        return filter(None, map(self._REVISION.fullmatch, names))

    def _live_revisions(self) -> list[str]:
        committed = []
        for revision in self._revisions_newest_first():
            if filesystem.exists(self.spark, f"{self.path}/{revision[0]}/_SUCCESS"):
                committed.append(revision[0])
                if revision[2] == self._WHOLE:
                    break
        return committed

    def _filled_revisions(self) -> list[str]:
        return [
            name for name in self._live_revisions() if not name.endswith(self._EMPTY)
        ]

    def _add_revision(self, rows: DataFrame, kind: str) -> None:
        latest = next(self._revisions_newest_first(), None)
        revision_number = int(latest[1]) + 1 if latest else 1
        # The random component prevents concurrent writers from using the same directory.
        revision_dir = (
            f"{self.path}/revision={revision_number:09d}-{uuid.uuid4().hex[:8]}-{kind}"
        )
        rows.write.option(_WRITE_SUCCESS_MARKER, True).parquet(revision_dir)
