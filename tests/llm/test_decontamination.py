import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from eventweir.llm.decontamination import (
    align,
    find_benchmark_matches,
    detect_contamination,
)
from eventweir.llm.words import hash_plain_words, plain_words
from tests.llm.brute_force import alignment_score
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, prose, words
from tests.support import rows

ITEM_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=25).map(np.array)


@settings(deadline=None, database=None)
@given(item=SEQUENCES, passage=SEQUENCES)
def test_alignment_score_matches_brute_force(item, passage):
    score, start, end = align(item, passage)
    assert (
        score
        == alignment_score(item, passage)
        == alignment_score(item, passage[start:end])
    )


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text() | st.text("abAB İß_\n.")))
@example(texts=[prose(1, 50_000), "", "x" * 200_000, prose(1)])
@example(texts=[" ".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))])
def test_word_hashes_are_unique_and_position_independent(texts):
    hashes, offsets = hash_plain_words(texts)
    words_per_text = list(map(plain_words, texts))
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    all_words = [word for text_words in words_per_text for word in text_words]
    pairs = set(zip(all_words, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(all_words)) == len(set(hashes.tolist()))


def test_matches_do_not_cross_document_boundaries(spark):
    item = words("item", 10)
    docs_df = documents(
        spark, [" ".join(item[:5]), " ".join(item[5:]), " ".join(item)]
    ).coalesce(1)
    matches_df = find_benchmark_matches(
        docs_df, spark.createDataFrame([(1, " ".join(item))], ITEM_SCHEMA)
    )
    assert rows(matches_df, "doc_id", "first_word", "end_word") == [(2, 0, 10)]


@pytest.mark.usefixtures("as_if_large")
def test_flags_edited_copies_at_any_frequency_without_false_positives(spark):
    item = words("item", 40)
    contaminated = [
        item,
        [f"{word.upper()}," for word in item],
        [word if index % 5 else "changed" for index, word in enumerate(item)],
        [word for index, word in enumerate(item) if index % 6],
        [*item[:20], *words("aside", 9), *item[20:]],
        [*item[20:], *item[:20]],
        item[10:25],
    ]
    contaminated += [contaminated[2]] * 100
    clean = [item[:5], sorted(item), *[[]] * 100]
    passages = enumerate([*contaminated, *clean])
    texts = [
        f"{prose(n, 600)} {' '.join(passage)} {prose(-n - 1000)}"
        for n, passage in passages
    ]
    benchmark_df = spark.createDataFrame(
        [(5, " ".join(item)), (6, prose("unused"))], ITEM_SCHEMA
    )
    actual = rows(detect_contamination(documents(spark, texts), benchmark_df))
    assert [row[1] for row in actual] == [True] * len(contaminated) + [False] * len(
        clean
    )
    assert actual[0] == (0, True, 1, 5, 80, 1.0, 600, 640)
    assert actual[-1] == (len(texts) - 1, False, 0, None, None, None, None, None)


def test_handles_edge_case_rows(spark):
    short_text = "what is the answer"
    long_item_words = words("long", 2_000)
    items = [
        (1, short_text),
        (1, short_text),
        (None, short_text),
        (2, None),
        (3, "the"),
        (4, " ".join(long_item_words)),
    ]
    records = [
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (None, short_text),
        (4, "what is the time"),
    ]
    records.append((5, f"{prose(5, 200_000)} {' '.join(long_item_words[-30:])}"))
    docs_df = spark.createDataFrame(records, DOCUMENT_SCHEMA).selectExpr(
        "*", "0 AS item_id", "0 AS score"
    )
    matches_df = find_benchmark_matches(
        docs_df, spark.createDataFrame(items, ITEM_SCHEMA)
    )
    expected = [(3, 1, 4), (3, None, 4), (5, 4, 200_030)]
    assert rows(matches_df, "doc_id", "item_id", "end_word") == expected


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [prose(1)])
    benchmark_df = spark.createDataFrame([(1, prose(1))], ITEM_SCHEMA)
    assert rows(
        detect_contamination(docs_df, benchmark_df.limit(0)), "contaminated"
    ) == [(False,)]
    assert rows(detect_contamination(docs_df.limit(0), benchmark_df)) == []
