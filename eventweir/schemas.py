"""Schemas for events and pipeline metadata tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# The event types that producers may send.
EVENT_TYPES = ("view", "click", "vote", "comment", "signup")

# Run statuses in the audit table.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema`, overriding existing column types and appending new columns."""
    return struct(**({field.name: field.dataType for field in schema} | columns))


# The ten fields of a raw event, as sent by producers.
RAW_EVENT = struct(
    event_id=STRING,
    ts=STRING,
    dt=STRING,
    user_id=BIGINT,
    session_id=STRING,
    event_type=STRING,
    subreddit=STRING,
    device=STRING,
    country=STRING,
    ingested_at=STRING,
)
RAW_FIELDS = tuple(RAW_EVENT.names)
DELIVERED_EVENT = extend_schema(RAW_EVENT, raw_file=STRING, run_dt=DATE)
TYPED_EVENT = extend_schema(
    DELIVERED_EVENT, dt=DATE, event_ts=TIMESTAMP, ingested_ts=TIMESTAMP
)


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints for a table with a primary key.

    Columns are NOT NULL unless listed in `nullable`. `clock` names a timestamp column that
    defaults to the write time.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    clock: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.nullable]

    @property
    def values(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]


RUN_AUDIT = TableSpec(
    "run_audit",
    struct(
        run_id=STRING,
        dag_id=STRING,
        started_at=TIMESTAMP,
        finished_at=TIMESTAMP,
        status=STRING,
        raw_path=STRING,
        curated_path=STRING,
        notes=STRING,
    ),
    key=("run_id",),
    nullable=("finished_at", "raw_path", "curated_path", "notes"),
)

DAILY_METRICS = TableSpec(
    "daily_metrics",
    struct(dt=DATE, event_type=STRING, cnt=BIGINT),
    key=("dt", "event_type"),
)

CHECK_RESULT = struct(
    run_id=STRING,
    check_name=STRING,
    passed=BOOLEAN,
    details=STRING,
    created_at=TIMESTAMP,
)
QUALITY_RESULTS = TableSpec(
    "quality_results",
    extend_schema(CHECK_RESULT, observed=DOUBLE),
    key=("run_id", "check_name"),
    nullable=("details", "observed"),
    clock="created_at",
)

PROCESSED_FILES = TableSpec(
    "processed_files",
    struct(raw_file=STRING, dt=DATE, run_id=STRING, processed_at=TIMESTAMP),
    key=("raw_file",),
    clock="processed_at",
)

RUN_STATS = TableSpec(
    "run_stats",
    struct(
        run_id=STRING,
        dt=DATE,
        raw_file=STRING,
        input_rows=BIGINT,
        curated_rows=BIGINT,
        metrics_rows=BIGINT,
        curated_bytes=BIGINT,
        metrics_bytes=BIGINT,
        created_at=TIMESTAMP,
    ),
    key=("run_id",),
    clock="created_at",
)

# Runs of an unfinished job whose counts are stored but not yet published to daily_metrics.
UNPUBLISHED_RUNS = TableSpec(
    "unpublished_runs", struct(raw_file=STRING, run_dt=DATE), key=("raw_file",)
)

# Schema of Spark's binaryFile source.
FILE_LISTING = struct(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BinaryType()
)

LANDING_LISTING = struct(
    raw_file=STRING, run_id=STRING, run_dt=DATE, modified_at=TIMESTAMP
)

CHECK_RULE = struct(
    check_name=STRING,
    kind=STRING,
    column_name=STRING,
    allowed=ArrayType(STRING),
    max_bad_pct=DOUBLE,
)
