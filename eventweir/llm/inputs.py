"""Input helpers shared by the corpus operators.

Row-wise operators return one row per input row, regardless of its id. Operators that compare rows
need a unique id, so they call `deduplicate_by_id` first. Every operator selects only its documented
columns, so extra input columns cannot collide with internal column names.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_BYTES_PER_SLICE = 4 << 20
_ROWS_PER_OUTPUT_BATCH = 500


def deduplicate_by_id(
    df: DataFrame, id_column: str, content_column: str = "text"
) -> DataFrame:
    """Drop null ids and keep the row with the smallest `content_column` value for each id.

    The duplicate check reads only the ids, so full rows are not shuffled if the ids are unique.
    """
    non_null_df = df.where(F.col(id_column).isNotNull())
    id_counts_df = non_null_df.groupBy(id_column).agg(F.count("*").alias("copies"))
    if id_counts_df.where(F.col("copies") > 1).count() == 0:
        return non_null_df
    row = F.col("row")
    id_window = Window.partitionBy(row[id_column]).orderBy(
        row[content_column].asc_nulls_last(), F.to_json(row)
    )
    ranked_df = non_null_df.select(F.struct("*").alias("row")).withColumn(
        "n", F.row_number().over(id_window)
    )
    return ranked_df.where(F.col("n") == 1).select("row.*")


def temp_column_name(df: DataFrame, name: str) -> str:
    """Pad `name` with underscores so it cannot collide with any column in `df`."""
    return name + "_" * max(map(len, df.columns))


def whole(column: str) -> Column:
    """Sanitize a text column for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition as an iterator of Arrow batches of a few megabytes each.

    `func` yields a list of columns for each output batch.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(chain.from_iterable(map(_slices, batches))):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of tuples, with arrays as NumPy arrays."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        records = chain.from_iterable(
            zip(*map(_values, batch.columns)) for batch in batches
        )
        for results in batched(func(records), _ROWS_PER_OUTPUT_BATCH):
            yield list(zip(*results))

    return map_slices(df, map_partition, schema)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > _BYTES_PER_SLICE:
        yield from _slices(batch.slice(0, batch.num_rows // 2))
        yield from _slices(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def _values(column: pa.Array) -> list | np.ndarray:
    is_list = pa.types.is_list(column.type)
    return column.to_numpy(zero_copy_only=False) if is_list else column.to_pylist()
