"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not the case after an aggregation. It also detects that a side is small enough to broadcast
only after shuffling the large side. `join_lookup_table` handles both cases.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from eventweir.functions.columns import any_null, salt_bucket
from eventweir.scratch import eager_checkpoint, checkpoint_with_metrics

SALT_COL = "_shard"
SALT_BUCKETS_COL = "_shards"

_HASH_TABLE_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8
_MAX_HOT_KEYS = 1_000
_MAX_SALT_BUCKETS = 100_000
_SAMPLE_FRACTION = 0.01
_SAMPLED_ROWS_PER_BUCKET = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to 1,000 of the most frequent keys, each with its salt bucket count.

    Frequencies are estimated from a sample, which affects only partitioning and never the result
    rows. A key is included only if it occurs many times in the sample itself.
    """
    num_buckets = F.least(
        F.ceil(F.count("*") / _SAMPLED_ROWS_PER_BUCKET), F.lit(_MAX_SALT_BUCKETS)
    )
    return (
        df.select(*keys)
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(num_buckets.cast("int").alias(SALT_BUCKETS_COL))
        .filter(F.col(SALT_BUCKETS_COL) > 1)
        .orderBy(F.desc(SALT_BUCKETS_COL), *keys)
        .limit(_MAX_HOT_KEYS)
    )


def salt_hot_keys(
    df: DataFrame,
    hot_keys_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add `SALT_BUCKETS_COL` and `SALT_COL` to salt the hot keys. Other keys get 1 and 0."""
    num_buckets = F.col(SALT_BUCKETS_COL)
    salt = F.when(num_buckets > 1, salt_bucket(num_buckets, spread_by)).otherwise(0)
    return _with_salt_bucket_count(df, hot_keys_df, keys).withColumn(SALT_COL, salt)


def estimate_byte_size(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of `df` as an in-memory hash table."""
    fixed_bytes = F.lit(_HASH_TABLE_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    return F.zeroifnull(F.sum(sum(map(_variable_bytes, df.schema), fixed_bytes)))


def prepare_build_side(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and add a join hint based on its estimated size.

    It is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise it feeds a
    sort-merge join directly from a shuffle, so AQE can split the other side's skewed partitions.
    Unlike `join_lookup_table`, this scans the other side only once.
    """
    df, metrics = checkpoint_with_metrics(df, bytes=estimate_byte_size(df))
    can_broadcast = metrics["bytes"] <= _get_broadcast_threshold(df.sparkSession)
    return F.broadcast(df) if can_broadcast else df.hint("merge")


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table that has one row per key.

    The lookup table is checkpointed and measured, unless the caller has already done so and passes
    the `estimate_byte_size` result as `lookup_bytes`. If it fits within
    ``spark.sql.autoBroadcastJoinThreshold``, it is broadcast to avoid shuffling `df`. Otherwise
    both sides are shuffled and hot keys are salted. `how` must be left, inner, semi or anti.
    """
    if lookup_bytes is None:
        lookup_df, metrics = checkpoint_with_metrics(
            lookup_df, bytes=estimate_byte_size(lookup_df)
        )
        lookup_bytes = metrics["bytes"]
    if lookup_bytes <= _get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)

    hot_keys_df = eager_checkpoint(find_hot_keys(df, keys))
    all_salts = F.explode(F.sequence(F.lit(0), F.col(SALT_BUCKETS_COL) - 1))
    replicated_df = (
        _with_salt_bucket_count(lookup_df, hot_keys_df, keys)
        .withColumn(SALT_COL, all_salts)
        .drop(SALT_BUCKETS_COL)
    )
    joined_df = salt_hot_keys(df, hot_keys_df, keys).join(
        replicated_df.hint("merge"), [*keys, SALT_COL], how
    )
    return joined_df.drop(SALT_COL, SALT_BUCKETS_COL)


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    distinct_cols: Mapping[str, Sequence[str]],
    varying: Sequence[str] = (),
) -> DataFrame:
    """Return each key that is duplicated or contains a null, with its row count as `copies`.

    Each entry of `distinct_cols` adds a distinct count over the columns it lists. Each `varying`
    column becomes a flag for whether the key has multiple values in it. Values are hashed and
    shuffled once. Hot keys are salted by those hashes to keep each bucket's set small, and only
    duplicate candidates reach the second aggregation.
    """
    hashes = [
        _null_safe_hash(columns).alias(name) for name, columns in distinct_cols.items()
    ]
    hashed_df = df.select(
        *keys, *hashes, *[_null_safe_hash([name]).alias(name) for name in varying]
    )
    salts = {name: F.pmod(name, F.col(SALT_BUCKETS_COL)) for name in distinct_cols}
    bucket_hashes = {
        name: F.when(salt == F.col(SALT_COL), F.col(name))
        for name, salt in salts.items()
    }
    return (
        _with_salt_bucket_count(hashed_df, find_hot_keys(df, keys), keys)
        .withColumn(SALT_COL, F.explode(F.array_distinct(F.array(*salts.values()))))
        .groupBy(*keys, SALT_BUCKETS_COL, SALT_COL)
        .agg(
            F.count(next(iter(bucket_hashes.values()))).alias("copies"),
            *[
                F.size(F.collect_set(value)).alias(name)
                for name, value in bucket_hashes.items()
            ],
            *[F.array(F.min(name), F.max(name)).alias(name) for name in varying],
        )
        .filter((F.col(SALT_BUCKETS_COL) > 1) | (F.col("copies") > 1) | any_null(keys))
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in ("copies", *distinct_cols)],
            *[
                (F.min(F.col(name)[0]) < F.max(F.col(name)[1])).alias(name)
                for name in varying
            ],
        )
    )


def collect_value_sets(df: DataFrame, key: str, column: str) -> DataFrame:
    """Collect the distinct `values` of `column` per key. Hot keys get one row per salt bucket."""
    return (
        _with_salt_bucket_count(df.select(key, column), find_hot_keys(df, [key]), [key])
        .groupBy(
            key,
            SALT_BUCKETS_COL,
            F.pmod(F.xxhash64(column), F.col(SALT_BUCKETS_COL)).alias(SALT_COL),
        )
        .agg(F.collect_set(column).alias("values"))
    )


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on `keys` using null-safe equality, so null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, "left").drop(
        *right_keys.values()
    )


def _null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash `columns` with null flags, since Spark's hash skips nulls and loses their position."""
    return F.xxhash64(
        *[expr for name in columns for expr in (F.isnull(name), F.col(name))]
    )


def _variable_bytes(field: StructField) -> Column:
    match field.dataType:
        case StringType() | BinaryType():
            return F.zeroifnull(F.octet_length(field.name))
        case StructType() | ArrayType() | MapType():
            return F.zeroifnull(F.octet_length(F.to_json(field.name)))
        case _:
            return F.lit(0)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _with_salt_bucket_count(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return null_safe_left_join(df, F.broadcast(hot_keys_df), keys).fillna(
        {SALT_BUCKETS_COL: 1}
    )
