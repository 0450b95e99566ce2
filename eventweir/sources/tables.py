"""The input tables: one Parquet file or folder per table, named ``<table>.parquet``."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from eventweir import schemas
from eventweir.schemas import BIGINT, TIMESTAMP, STRING, struct

TABLE_SCHEMAS = {
    "raw_events": schemas.DELIVERED_EVENT,
    "raw_lines": struct(raw_file=STRING, line_no=BIGINT, line=STRING),
    "raw_files": schemas.LANDING_LISTING,
    "processed_files": schemas.PROCESSED_FILES.schema,
    "run_audit": schemas.RUN_AUDIT.schema,
    "run_stats": schemas.RUN_STATS.schema,
    "quality_results": schemas.CHECK_RESULT,
    "run_messages": struct(
        message_id=BIGINT,
        run_id=STRING,
        dag_id=STRING,
        status=STRING,
        raw_file=STRING,
        run_dt=STRING,
        sent_at=TIMESTAMP,
    ),
    "stored_files": struct(file_path=STRING, size_bytes=BIGINT, modified_at=TIMESTAMP),
    "published_metrics": schemas.DAILY_METRICS.schema,
    "check_rules": schemas.CHECK_RULE,
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, using its declared schema, if any, to avoid a schema inference job."""
    reader = spark.read
    if table_name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[table_name])
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def saved(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist, and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of job arguments, whose size is known to the optimiser."""
    arrow_table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return (
        spark.createDataFrame(arrow_table, schema)
        if arrow_table.num_rows
        else create_empty_df(spark, schema)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the result combines the metrics for each key in a single shuffle, without joins.
    """
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from joins and unions."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)
