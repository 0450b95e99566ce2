"""A Bloom filter stored as a table so that it can scale beyond a single machine's memory.

This is a blocked Bloom filter (Putze, Sanders and Singler, WEA 2007): each value hashes to one row
and sets one bit in each of that row's eight words. It is built with an aggregation and probed with
an equi-join. It uses about two bytes per value, with a false positive rate of about 0.1% and no
false negatives.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BITS_PER_POSITION = 6
_VALUES_PER_BLOCK = 32


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter of the column's non-null values, storing the block count in `blocks`."""
    values = df.select(column).filter(F.isnotnull(column))
    distinct_count = values.agg(F.approx_count_distinct(column)).first()[0]
    num_blocks = max(1, math.ceil(distinct_count / _VALUES_PER_BLOCK))
    return (
        values.groupBy(_block_index(column, num_blocks).alias("block"))
        .agg(*[F.bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()])
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return each distinct non-null value of the column with a `maybe_seen` membership flag."""
    first_row = bloom_filter.select("blocks").first()
    num_blocks = first_row["blocks"] if first_row else 1
    bits_set = [
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(column).items()
    ]
    return (
        df.select(column)
        .filter(F.isnotnull(column))
        .distinct()
        .withColumn("block", _block_index(column, num_blocks))
        .join(bloom_filter, "block", "left")
        .select(column, F.least(*bits_set).eqNullSafe(True).alias("maybe_seen"))
    )


def _block_index(column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_blocks))


def _bit_masks(column: str) -> dict[str, Column]:
    hash_value = F.xxhash64(F.lit("bits"), column)
    one = F.lit(1).cast("bigint")
    masks = {}
    for index, word in enumerate(_WORD_COLUMNS):
        bit_position = F.shiftright(hash_value, index * _BITS_PER_POSITION).bitwiseAND(
            63
        )
        masks[word] = F.call_function("shiftleft", one, bit_position.cast("int"))
    return masks
