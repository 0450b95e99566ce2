import random

import pytest

from eventweir.llm import plans
from eventweir.llm.line_dedup import remove_repeated_lines
from eventweir.sources.tables import load
from tests.llm.brute_force import without_repeated_lines
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, replace_random_words, prose
from tests.support import rows


def test_sample_corpus_matches_brute_force(spark, data_root):
    texts = dict(
        rows(load(spark, f"{data_root}/sf0.001", "documents"), "doc_id", "text")
    )
    result_df = plans.deduplicated_lines(spark, f"{data_root}/sf0.001")
    assert dict(rows(result_df, "doc_id", "text")) == without_repeated_lines(texts)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_lines_near_similarity_threshold_match_brute_force(spark, threshold):
    rng = random.Random(0)
    lines = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 12))) for _ in range(300)
    ]
    for length in (10, 40, 70, 90, 400):
        lines += [
            replace_random_words(prose(length, length), n, n * length // 200)
            for n in range(80)
        ]
    rng.shuffle(lines)
    texts = {index - 50: "\n".join(lines[index::100]) for index in range(100)}
    result_df = remove_repeated_lines(documents(spark, texts), threshold, slot_bits=6)
    assert dict(rows(result_df, "doc_id", "text")) == without_repeated_lines(
        texts, threshold
    )


def test_handles_edge_case_rows(spark):
    long_line = " ".join(map(str, range(100_000)))
    records = [
        (1, "a b c d\n\n \nA  B\tc d e\na b c\n"),
        (2, None),
        (3, ""),
        (4, "d c b a"),
        (4, "d c b a"),
        (None, "no id"),
        (5, f"{long_line}\n{long_line} more"),
        (6, "again\n" * 50_000),
    ]
    docs_df = spark.createDataFrame(records, DOCUMENT_SCHEMA)
    name_collision_df = docs_df.selectExpr(
        "*", "7 AS row", "map(1, 2) AS kept", "'old' AS n_removed"
    )
    result_df = remove_repeated_lines(name_collision_df)
    assert result_df.columns == name_collision_df.columns
    assert rows(result_df.drop("kept")) == [
        (1, "a b c d\n\n \na b c\n", 7, 1),
        (2, None, 7, 0),
        (3, "", 7, 0),
        (4, "", 7, 1),
        (5, long_line, 7, 1),
        (6, "again\n", 7, 49_999),
    ]


def test_handles_empty_input(spark):
    assert rows(remove_repeated_lines(documents(spark, []))) == []


def test_word_sets_are_not_left_cached(spark):
    spark.catalog.clearCache()
    result_df = remove_repeated_lines(documents(spark, {1: "a b", 2: "b a\nc"}))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert rows(result_df, "doc_id", "text") == [(1, "a b"), (2, "c")]
