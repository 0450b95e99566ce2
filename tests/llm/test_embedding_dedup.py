import math

import numpy as np
import pytest

from eventweir.llm.embedding_dedup import HashTables, cluster_embeddings
from tests.llm import brute_force
from tests.support import rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit_vector_at_angle(angle: float) -> list[float]:
    return [math.cos(angle), math.sin(angle), 0.0]


@pytest.mark.usefixtures("as_if_large")
def test_chains_and_multi_block_dense_cluster_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 32))
    dense_cluster = centroids[0] + rng.normal(size=(150, 32)) * 0.12
    small_clusters = np.repeat(centroids, 3, axis=0) + rng.normal(size=(120, 32)) * 0.14
    vectors = [
        *dense_cluster.tolist(),
        *small_clusters.tolist(),
        *dense_cluster[:20].tolist(),
    ]
    vectors += [unit_vector_at_angle(0.19 * step) for step in rng.permutation(25)]
    records = [
        (vec_id, vector, int(vec_id % 7 == 0)) for vec_id, vector in enumerate(vectors)
    ]
    result_df = cluster_embeddings(spark.createDataFrame(records, SCHEMA), block_rows=8)
    expected = brute_force.groups(
        range(len(records)), brute_force.find_cosine_pairs(records)
    )
    assert rows(result_df) == [(*row, row[0] == row[2]) for row in expected]


def test_invalid_or_incomparable_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    records = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    records += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in records]
    records += [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        (31, [1e-300, 2e-300], 1),
    ]
    embeddings_df = spark.createDataFrame([*records, (None, [1.0, 2.0], 1)], SCHEMA)
    result_df = cluster_embeddings(
        embeddings_df.selectExpr("*", "'x' AS item", "'y' AS vector", "0 AS kept")
    )
    assert rows(result_df) == [*singletons, (30, 1, 30, True), (31, 1, 30, False)]


def test_handles_empty_input(spark):
    assert rows(cluster_embeddings(spark.createDataFrame([], SCHEMA))) == []


@pytest.mark.parametrize("vectors", [0, 10**4, 10**10])
def test_false_negative_rate_is_bounded_at_any_input_size(vectors):
    tables = HashTables.sized_for(vectors, 0.98, 1e-6)
    assert (1 - (1 - math.acos(0.98) / math.pi) ** tables.bits) ** tables.count <= 1e-6
