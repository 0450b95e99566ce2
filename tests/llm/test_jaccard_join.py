import numpy as np
import pytest

from eventweir.llm import plans
from eventweir.llm.jaccard_join import LshForestConfig, cluster_near_duplicates
from eventweir.sources.tables import load
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, replace_random_words, prose
from tests.support import rows


def assert_equals_brute_force(result_df, texts):
    expected = brute_force.groups(texts, brute_force.find_jaccard_pairs(texts))
    assert rows(result_df, "doc_id", "n_links", "class_id") == expected
    assert rows(result_df.filter("kept"), "doc_id") == sorted(
        {(root,) for *_, root in expected}
    )


def test_sample_corpus_matches_brute_force(spark, data_root):
    texts = dict(
        rows(load(spark, f"{data_root}/sf0.01", "documents"), "doc_id", "text")
    )
    assert_equals_brute_force(
        plans.near_duplicates(spark, f"{data_root}/sf0.01"), texts
    )


@pytest.mark.usefixtures("as_if_large")
def test_dense_cluster_chain_and_shared_passage_match_brute_force(spark):
    texts = [
        replace_random_words(prose("crowd", 150), seed, seed % 4) for seed in range(120)
    ]
    for step in range(15):
        texts.append(
            replace_random_words(texts[-1] if step else prose("chain", 150), step, 2)
        )
    texts += [f"{prose(seed, 25)} {prose('passage', 100)}" for seed in range(60)]
    result_df = cluster_near_duplicates(documents(spark, texts), block_rows=8)
    assert_equals_brute_force(result_df, dict(enumerate(texts)))


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    pair_at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\nWORDS",
        *pair_at_threshold,
        long_text,
    ]
    texts = dict(enumerate([*texts, replace_random_words(long_text, 1, 100)]))
    records = [*texts.items(), (4, texts[4]), (5, "zebra"), (None, texts[4])]
    docs_df = spark.createDataFrame(records, DOCUMENT_SCHEMA).selectExpr(
        "*", "0 AS item", "'x' AS kept"
    )
    assert_equals_brute_force(cluster_near_duplicates(docs_df), texts)


def test_handles_empty_input(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []


def test_prefix_depth_meets_target_recall_and_decreases_for_small_nodes():
    forest = LshForestConfig(small_node=2)
    assert forest.recall(7) < forest.target_recall <= forest.recall(6)
    leaves = [
        "000000000",
        "011110000",
        "011111111",
        "022220000",
        "022222200",
        "022222211",
    ]
    paths = np.array(
        [list(map(int, leaf)) for leaf in [*leaves, "022222222", "099999999"]]
    )
    assert forest.prefix_depths(paths).tolist() == [6, 4, 4, 0, 6, 6, 6, 6]


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForestConfig(threshold=0.1, trees=4)
