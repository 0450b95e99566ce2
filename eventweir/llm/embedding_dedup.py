"""Near-duplicate vector detection using random-hyperplane locality-sensitive hashing (LSH).

Two vectors at an angle theta fall on the same side of a random hyperplane with probability
1 - theta/pi (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", STOC 2002).
Vectors that share a bucket in at least one hash table are compared exactly.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.inputs import map_records, map_slices, deduplicate_by_id
from eventweir.llm.links import (
    BLOCK_ROWS,
    deduplicate_by_fingerprint,
    assign_components,
    verify_candidate_pairs,
)
from eventweir.operators.skew import prepare_build_side
from eventweir.scratch import eager_checkpoint, checkpoint_with_metrics

_VECTORS_PER_MATMUL = 1024


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: the number of hash tables and the number of hyperplanes per table."""

    count: int
    bits: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float
    ) -> "HashTables":
        """Choose enough bits to make random collisions rare and enough tables for `miss_rate`."""
        bits = min(max(num_vectors.bit_length() + 6, 16), 62)
        collision_probability = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            math.ceil(
                math.log(miss_rate) / math.log1p(-min(collision_probability, 0.999))
            ),
            bits,
        )

    def codes(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of hash codes, packing each vector's sign bits into one int per table."""
        shape = (vectors.shape[1], self.count * self.bits)
        hyperplanes = np.random.default_rng(self.seed).standard_normal(shape)
        for start in range(0, len(vectors), _VECTORS_PER_MATMUL):
            signs = (
                _rescale_vectors(vectors[start : start + _VECTORS_PER_MATMUL])
                @ hyperplanes
                > 0
            )
            yield signs.reshape(-1, self.count, self.bits) @ (1 << np.arange(self.bits))


def cluster_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-6,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster (vec_id, embedding, label) rows into connected components of near-duplicates.

    Vectors are linked if they share a label and their cosine similarity is at least `threshold`.
    Returns one row per vector: `vec_id`, `n_links`, `component_id` (the smallest id in its
    component) and `kept` (whether it has that id). There are no false positives. A pair exactly at
    the threshold is missed with probability `miss_rate` regardless of input size, and more similar
    pairs far less often.

    A vector is never linked if its label is null, if it is null, empty or all zeros, or if it has a
    null or non-finite element. Vectors of different dimensions are never linked. Null and duplicate
    ids are handled by `deduplicate_by_id`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    deduped_df = deduplicate_by_id(
        embeddings_df.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    fingerprinted_df = _add_fingerprints(deduped_df)
    items_df, stats = checkpoint_with_metrics(
        deduplicate_by_fingerprint(fingerprinted_df, "label", "vector"),
        count=F.count("*"),
    )
    buckets_df = _assign_lsh_buckets(
        items_df, HashTables.sized_for(stats["count"], threshold, miss_rate)
    )

    def attach_payloads(candidates_df: DataFrame) -> DataFrame:
        candidate_items_df = items_df.join(prepare_build_side(candidates_df), "item")
        return map_records(
            candidate_items_df.select(
                "item", "copies", "home", "shared", "label", "vector"
            ),
            lambda records: (
                (*rest, label + vector.tobytes()) for *rest, label, vector in records
            ),
            "item long, copies long, home long, shared array<long>, payload binary",
        )

    links = verify_candidate_pairs(
        eager_checkpoint(buckets_df),
        attach_payloads,
        lambda a, b: _cosine_match_mask(a, b, threshold),
        block_rows,
    )
    return assign_components(fingerprinted_df, items_df, links).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("root").alias("component_id"),
        (F.col("id") == F.col("root")).alias("kept"),
    )


def _add_fingerprints(embeddings_df: DataFrame) -> DataFrame:
    """Add a fingerprint (null for invalid rows) and hash `label` and dimension into 32 bytes."""
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    )
    hash_columns = [
        F.xxhash64(F.lit(salt), "label", vector).alias(f"half_{salt}")
        for salt in (0, 1)
    ]
    label_key = F.concat_ws(":", F.size(vector), F.col("label").cast("string"))
    return embeddings_df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, F.struct(*hash_columns)).alias("fingerprint"),
        F.unhex(F.sha2(label_key, 256)).alias("label"),
        vector.alias("vector"),
    )


def _assign_lsh_buckets(items_df: DataFrame, tables: HashTables) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            dimensions = batch["vector"].value_lengths()
            for dimension in dimensions.unique():
                group = batch.filter(pc.equal(dimensions, dimension))
                vectors = group["vector"].flatten().to_numpy().reshape(len(group), -1)
                yield [
                    group["item"],
                    group["label"],
                    list(np.vstack([*tables.codes(vectors)])),
                ]

    schema = "item long, label binary, codes array<long>"
    return (
        map_slices(items_df.select("item", "label", "vector"), hash_batches, schema)
        .select("item", "label", F.posexplode("codes").alias("table", "code"))
        .select(F.xxhash64("label", "table", "code").alias("bucket"), "item")
    )


def _cosine_match_mask(
    left: Sequence[bytes], right: Sequence[bytes], threshold: float
) -> np.ndarray:
    """Return a mask of same-label pairs whose float64 cosine similarity is at least `threshold`."""
    mask = np.zeros((len(left), len(right)), bool)
    for label in {payload[:32] for payload in left} & {
        payload[:32] for payload in right
    }:
        (left_indices, a), (right_indices, b) = _decode_vectors(
            label, left
        ), _decode_vectors(label, right)
        norms = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        mask[np.ix_(left_indices, right_indices)] = a @ b.T / norms >= threshold
    return mask


def _decode_vectors(
    label: bytes, payloads: Sequence[bytes]
) -> tuple[list[int], np.ndarray]:
    indices = [i for i, payload in enumerate(payloads) if payload.startswith(label)]
    vectors = [np.frombuffer(payloads[i], offset=len(label)) for i in indices]
    return indices, _rescale_vectors(np.array(vectors))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is lossless, so that squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
