"""Near-duplicate text detection using a MinHash LSH forest with exact Jaccard verification.

Each tree is a trie over several MinHash values. It is stored as a sorted list of leaves, so every
node is a contiguous range of rows. See Bawa et al., "LSH Forest: Self-Tuning Indexes for
Similarity Search" (WWW 2005).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from eventweir.llm.inputs import map_records, map_slices, deduplicate_by_id, whole
from eventweir.llm.links import (
    BLOCK_ROWS,
    deduplicate_by_fingerprint,
    assign_components,
    verify_candidate_pairs,
)
from eventweir.llm.words import hash_ngrams, hash_words
from eventweir.operators.skew import prepare_build_side
from eventweir.scratch import eager_checkpoint

_LABEL_BYTES = 2
_SHINGLES_PER_MATMUL = 512
_CELLS_PER_MATMUL = 4 << 20


@dataclass(frozen=True)
class LshForestConfig:
    """Dimensions and search depth settings for the LSH forest.

    The match prefix is shortened until a pair exactly at `threshold` is found with probability
    `target_recall`. If the parent node has at most `small_node` leaves, the prefix is shortened by
    up to `spare_levels` more levels, which improves recall for only a few extra comparisons.
    """

    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    small_node: int = 8
    spare_levels: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.recall(1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach that recall at that threshold"
            )

    def recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at `depth` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def prefix_depths(self, paths: np.ndarray) -> np.ndarray:
        """Return the search depth for each leaf, or 0 if it is the only leaf in its node.

        `paths` holds the sorted leaves, one row each: the tree index followed by the labels. The
        first and last nodes may extend beyond this batch, so they are never treated as small.
        """
        prefix_matches = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1)
        match_lengths = np.append(0, prefix_matches.sum(axis=1) - 1)
        depths = np.full(len(paths), self.depth, np.int32)
        for depth in range(self.depth - 1, 0, -1):
            if self.recall(depth + 1) < self.target_recall:
                depths[:] = depth
            elif self.recall(depth + 1 + self.spare_levels) < self.target_recall:
                node_ids = np.cumsum(match_lengths < depth)
                is_small = np.bincount(node_ids) <= self.small_node
                is_small[[1, -1]] = False
                depths[is_small[node_ids]] = depth
        is_singleton = (match_lengths < depths) & (
            np.append(match_lengths[1:], 0) < depths
        )
        is_singleton[[0, -1]] = False
        return np.where(is_singleton, 0, depths)


def cluster_near_duplicates(
    docs_df: DataFrame,
    config: LshForestConfig = LshForestConfig(),
    shingle_size: int = 5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster (doc_id, text) rows whose shingle sets meet the Jaccard similarity threshold.

    Returns one row per document with `doc_id`, `class_id` (the minimum id in its connected
    component), `n_links` (the number of matching documents, including exact duplicates) and `kept`
    (true for the minimum id in each cluster).

    Text is lowercased and split on whitespace. A text shorter than `shingle_size` words forms a
    single shingle. Null or blank texts never match. Null and duplicate ids are handled by
    `deduplicate_by_id`.
    """
    deduped_df = deduplicate_by_id(docs_df.select("doc_id", "text"), "doc_id")
    texts_df = deduped_df.select(
        F.col("doc_id").cast("long").alias("item"), whole("text")
    )
    signatures_df = eager_checkpoint(
        _compute_minhash_signatures(texts_df, config, shingle_size)
    )
    items_df = eager_checkpoint(deduplicate_by_fingerprint(signatures_df, "signature"))
    buckets_df = eager_checkpoint(_assign_lsh_buckets(items_df, config))

    def shingle_records(records: Iterable[tuple]) -> Iterator[tuple]:
        for *rest, text in records:
            yield *rest, hash_shingles(text, shingle_size).tobytes()

    def with_shingles(candidates_df: DataFrame) -> DataFrame:
        with_counts_df = candidates_df.join(items_df.select("item", "copies"), "item")
        candidate_texts_df = texts_df.join(prepare_build_side(with_counts_df), "item")
        schema = "item long, copies long, home long, shared array<long>, payload binary"
        projected_df = candidate_texts_df.select(
            "item", "copies", "home", "shared", "text"
        )
        return map_records(projected_df, shingle_records, schema)

    links_df = verify_candidate_pairs(
        buckets_df,
        with_shingles,
        lambda a, b: pairwise_jaccard(a, b) >= config.threshold,
        block_rows,
    )
    return assign_components(signatures_df, items_df, links_df).select(
        F.col("id").alias("doc_id"),
        F.col("root").alias("class_id"),
        "n_links",
        (F.col("id") == F.col("root")).alias("kept"),
    )


def hash_shingles(text: str, size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's word shingles."""
    word_hashes = hash_words(text.lower().split())
    hashes = np.sort(hash_ngrams(word_hashes, max(min(size, len(word_hashes)), 1)))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def pairwise_jaccard(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
    """Return the Jaccard similarity matrix for serialized `hash_shingles` arrays.

    Intersection sizes are computed as a product of incidence matrices.
    """
    shingle_sets = left if left is right else [*left, *right]
    hashes = np.frombuffer(b"".join(shingle_sets), np.int64)
    sizes = np.array([len(payload) // hashes.itemsize for payload in shingle_sets])
    order = np.argsort(hashes)
    rows, hashes = np.repeat(np.arange(len(shingle_sets)), sizes)[order], hashes[order]
    # Skip shingles that occur in only one set, since they cannot be in any intersection.
    is_duplicate = np.append(False, hashes[1:] == hashes[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    rows = rows[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    overlap = np.zeros((len(left), len(right)))
    n_columns = columns.max(initial=-1) + 1
    chunk_size = _CELLS_PER_MATMUL // len(shingle_sets)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap += incidence[: len(left)] @ incidence[-len(right) :].T
    if left is right:
        np.fill_diagonal(overlap, sizes)
    return overlap / (sizes[: len(left), None] + sizes[-len(right) :] - overlap)


def _compute_minhash_signatures(
    texts_df: DataFrame, config: LshForestConfig, shingle_size: int
) -> DataFrame:
    """Return each text's `id`, shingle set `fingerprint` and `signature` (a label per MinHash)."""
    rng = np.random.default_rng(config.seed)
    multipliers, offsets = rng.integers(
        1 << 32, size=(2, config.trees * config.depth), dtype="u4"
    )
    multipliers |= 1

    def compute_signature(hashes: np.ndarray) -> bytes:
        min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_MATMUL):
            permuted = (
                hashes[start : start + _SHINGLES_PER_MATMUL, None].astype("u4")
                * multipliers
            )
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        # The high bits of a minimum are zero, so mix the bits before truncating to 16.
        return (min_hashes * multipliers >> 16).astype(np.uint16).tobytes()

    def hash_records(records: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in records:
            if len(hashes := hash_shingles(text, shingle_size)):
                yield doc_id, xxh3_128_digest(hashes), compute_signature(hashes)
            else:
                yield doc_id, None, None

    return map_records(
        texts_df, hash_records, "id long, fingerprint binary, signature binary"
    )


def _assign_lsh_buckets(items_df: DataFrame, config: LshForestConfig) -> DataFrame:
    """Return (bucket, item) rows mapping each leaf to its search node, skipping singletons.

    Leaves are range-partitioned with the item as the last sort key, so a skewed node is spread
    across as many tasks as it needs.
    """
    path_bytes = config.depth * _LABEL_BYTES
    paths = [
        F.concat(
            F.lit(tree.to_bytes(_LABEL_BYTES)),
            F.substring("signature", start + 1, path_bytes),
        )
        for tree, start in enumerate(range(0, config.trees * path_bytes, path_bytes))
    ]
    leaves_df = items_df.select(F.explode(F.array(*paths)).alias("path"), "item")
    # A selective numeric leading key makes the sort much faster. Hashing the shortest search
    # prefix keeps each node contiguous.
    prefix_hash = F.xxhash64(
        F.substring("path", 1, (_min_prefix_depth(config) + 1) * _LABEL_BYTES)
    )
    sort_keys = (prefix_hash, "path", "item")
    sorted_df = leaves_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )

    def assign_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            fixed_paths = batch["path"].cast(pa.binary(path_bytes + _LABEL_BYTES))
            labels = np.frombuffer(
                fixed_paths.buffers()[1], np.uint16, len(batch) * (config.depth + 1)
            )
            depths = config.prefix_depths(labels.reshape(len(batch), -1))
            yield [*batch.filter(depths > 0).columns, depths[depths > 0]]

    node_prefix = F.substring("path", F.lit(1), (F.col("depth") + 1) * _LABEL_BYTES)
    depths_df = map_slices(
        sorted_df, assign_depths, "path binary, item long, depth int"
    )
    return depths_df.select(F.xxhash64(node_prefix).alias("bucket"), "item")


def _min_prefix_depth(config: LshForestConfig) -> int:
    valid_depths = [
        d
        for d in range(1, config.depth + 1)
        if config.recall(d) >= config.target_recall
    ]
    return max(valid_depths[-1] - config.spare_levels, 1)
