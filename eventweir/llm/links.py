"""Exact link counts and clusters from candidate buckets, without materializing pairs.

A cluster of n near-duplicates has n^2/2 links and collides again in every hash table. To avoid
repeating that work, items that share buckets are grouped under a partition key (`home`), and each
group is split into blocks of bounded size. Two blocks that share any bucket are compared once, as
a matrix. Each comparison emits a count and at most one edge per item. Exact duplicates are treated
as a single item throughout.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.llm.inputs import map_records
from eventweir.operators.components import connected_components
from eventweir.operators.skew import prepare_build_side
from eventweir.scratch import eager_checkpoint

BLOCK_ROWS = 1024

_BLOCK_BYTES = 4 << 20
_PROBE_BLOCKS_PER_TASK = 2
_MIN_LOAD = 1 / 128

# Takes the payloads of two blocks and returns a boolean matrix marking the pairs that match.
CompareFn = Callable[[tuple[bytes, ...], tuple[bytes, ...]], np.ndarray]


def deduplicate_by_fingerprint(members_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Group by `fingerprint` and `extra_cols`, with the minimum `id` as `item` and count as `copies`."""
    return (
        members_df.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint", *extra_cols)
        .agg(F.min("id").alias("item"), F.count("*").alias("copies"))
    )


def assign_partition_keys(
    entries_df: DataFrame, *key_cols: str, listing: str = "bucket"
) -> DataFrame:
    """Assign a partition key (`home`) to each item that shares a `bucket` with another item.

    The `listing` values of the item's shared buckets are collected into `shared`. The partition key
    is the minimum hash of any item in those buckets, so nearly all members of a large bucket get
    the same key despite chance collisions in other buckets.
    """
    min_hashes_df = (
        entries_df.groupBy("bucket")
        .agg(F.min(F.xxhash64(*key_cols)).alias("leader"), F.count("*").alias("items"))
        .filter(F.col("items") > 1)
        .drop("items")
    )
    return (
        entries_df.join(prepare_build_side(min_hashes_df), "bucket")
        .groupBy(*key_cols)
        .agg(F.min("leader").alias("home"), F.collect_list(listing).alias("shared"))
    )


def verify_candidate_pairs(
    entries_df: DataFrame,
    with_payload: Callable[[DataFrame], DataFrame],
    compare: CompareFn,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare each pair of items that share a bucket once, returning (item, links, root) rows.

    `entries_df` holds (bucket, item) rows. `with_payload` adds `copies` and the binary `payload` to
    a DataFrame with an `item` column. An item's `links` sum to the total `copies` of the items it
    matches, and its (item, root) edges connect it to all of them.
    """
    candidates_df = eager_checkpoint(
        with_payload(assign_partition_keys(entries_df, "item"))
    )
    blocks_df = _assign_blocks(candidates_df, block_rows)
    replicated_df = blocks_df.join(
        prepare_build_side(_schedule_block_comparisons(blocks_df)), "block"
    )
    block_cols = ("block", "item", "copies", "payload")
    build_df = blocks_df.select(
        F.col("block").alias("host"), F.lit(0).alias("turn"), *block_cols
    )
    is_probe = (F.col("block") != F.col("host")).alias("is_guest")
    partitioned_df = (
        build_df.unionByName(replicated_df.select("host", "turn", *block_cols))
        .select("host", "turn", is_probe, *block_cols)
        .repartition("host", "turn")
        .sortWithinPartitions("host", "turn", "is_guest", "block")
    )
    schema = "item long, links long, root long"
    return eager_checkpoint(
        map_records(partitioned_df, lambda rows: _compare_blocks(rows, compare), schema)
    )


def assign_components(
    members_df: DataFrame, items_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return each member's `id`, `n_links` and the minimum id in its connected component as `root`."""
    components_df = connected_components(links_df, "item", "root").withColumnRenamed(
        "node", "item"
    )
    exact_links_df = items_df.select(
        "item", "fingerprint", (F.col("copies") - 1).alias("links")
    )
    linked_df = (
        exact_links_df.unionByName(links_df.drop("root"), allowMissingColumns=True)
        .unionByName(components_df, allowMissingColumns=True)
        .groupBy("item")
        .agg(
            F.max("fingerprint").alias("fingerprint"),
            F.sum("links").alias("n_links"),
            F.coalesce(F.min("root"), "item").alias("root"),
        )
        .filter(F.col("n_links") > 0)
    )
    return (
        members_df.select("id", "fingerprint")
        .join(prepare_build_side(linked_df), "fingerprint", "left")
        .select(
            "id",
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("root", "id").alias("root"),
        )
    )


def _assign_blocks(candidates_df: DataFrame, block_rows: int) -> DataFrame:
    """Add each row's `block` id and the block's `load`, its size as a fraction of a full block."""
    load = F.greatest(
        F.count("*") / block_rows, F.sum(F.octet_length("payload")) / _BLOCK_BYTES
    )
    loads_df = (
        candidates_df.groupBy("home")
        .agg(load.alias("load"))
        .filter(F.col("load") > _MIN_LOAD)
    )
    n_blocks = F.ceil("load")
    return (
        candidates_df.join(prepare_build_side(loads_df), "home", "left")
        .fillna({"load": _MIN_LOAD})
        .withColumn(
            "block", F.xxhash64("home", F.pmod(F.xxhash64("home", "item"), n_blocks))
        )
        .withColumn("load", F.col("load") / n_blocks)
    )


def _schedule_block_comparisons(blocks_df: DataFrame) -> DataFrame:
    """Return the (host, turn) batches that each `block` must be replicated to.

    When two blocks share a bucket, the larger is the build block (`host`) and the smaller is the
    probe. Probes are split into batches (`turn`) of bounded load, each of which also needs the
    build block. The build block's row for batch 0 is omitted because the caller adds it.
    """
    bucket_blocks_df = blocks_df.select(
        F.explode("shared").alias("bucket"), "load", "block"
    ).distinct()
    rank = F.struct("load", "block")
    window = Window.partitionBy("host").orderBy("block")
    batch_id = F.floor(F.sum("load").over(window) / _PROBE_BLOCKS_PER_TASK).cast("int")
    return (
        bucket_blocks_df.join(
            bucket_blocks_df.select("bucket", rank.alias("other")), "bucket"
        )
        .filter(rank < F.col("other"))
        .select(F.col("other.block").alias("host"), "block", "load")
        .distinct()
        .withColumn("turn", batch_id)
        .select("host", "turn", F.explode(F.array("block", "host")).alias("block"))
        .filter((F.col("block") != F.col("host")) | (F.col("turn") > 0))
        .distinct()
    )


@dataclass(frozen=True)
class _Block:
    items: np.ndarray
    copies: np.ndarray
    payloads: tuple[bytes, ...]


def _compare_blocks(
    rows: Iterable[tuple], compare: CompareFn
) -> Iterator[tuple[int, int, int]]:
    """Compare each build block with itself and its probes, holding two blocks in memory at a time."""
    for (_, batch_id, is_probe, _), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        *_, items, copies, payloads = zip(*group)
        block = _Block(np.array(items), np.array(copies), payloads)
        if not is_probe:
            build_block = block
        if is_probe:
            yield from _summarize_links(
                build_block, block, compare(build_block.payloads, payloads)
            )
        elif batch_id == 0 and len(items) > 1:
            yield from _summarize_links(
                build_block, build_block, np.triu(compare(payloads, payloads), 1)
            )


def _summarize_links(
    left: _Block, right: _Block, matches: np.ndarray
) -> Iterable[tuple[int, int, int]]:
    rows, columns = np.nonzero(matches)
    if not len(rows):
        return ()
    items, item_indices = np.unique(
        np.append(left.items, right.items), return_inverse=True
    )
    src = item_indices[rows]
    dst = item_indices[len(left.items) + columns]
    link_counts = np.zeros(len(items), np.int64)
    np.add.at(link_counts, src, right.copies[columns])
    np.add.at(link_counts, dst, left.copies[rows])

    roots = np.arange(len(items))
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        roots = roots[roots]
    has_links = link_counts > 0
    return zip(
        items[has_links].tolist(),
        link_counts[has_links].tolist(),
        items[roots[has_links]].tolist(),
    )
