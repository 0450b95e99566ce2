import json
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventweir.llm import plans
from eventweir.llm.bpe import decode, encode, encode_texts
from eventweir.llm.pieces import get_splitter
from eventweir.llm.token_counts import TokenCounter, count_tokens
from eventweir.llm.transducers import transduce
from eventweir.llm.vocabulary import DEFAULT_FILE, load_vocabulary
from eventweir.sources.tables import load
from tests.llm.brute_force import sha256
from tests.llm.corpus import DOCUMENT_SCHEMA, prose
from tests.support import rows

FRAGMENTS = [
    *" \n\t'strvelaé1.-😀\xa0\x1c中²\0",
    "  ",
    "'ll",
    "aaaa",
    "====",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), st.text()
)


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return load_vocabulary(str(path))


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


def get_reference_token_ids(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_transducer_composes_chunks_when_states_never_converge():
    symbols = np.random.default_rng(0).integers(7, size=5_000)
    outputs = transduce(lambda states, inputs: ((states + inputs) % 7,) * 2, symbols)
    assert outputs.tolist() == (np.cumsum(symbols) % 7).tolist()


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(TEXTS, min_size=1, max_size=8),
    window_chars=st.sampled_from([9, 10_000]),
)
def test_ids_and_counts_match_reference_tokenizer(
    vocabulary, library, counter, texts, window_chars
):
    splitter = get_splitter(vocabulary.special_tokens, window_chars)
    expected = get_reference_token_ids(library, texts)
    assert encode_texts(texts, vocabulary, splitter).to_pylist() == expected
    counts = np.zeros(len(texts), int)
    for window in splitter.windows(texts):
        np.add.at(counts, window.text_of_segment, counter.per_segment(window))
    assert counts.tolist() == list(map(len, expected))


def test_counts_and_round_trips_edge_case_rows(spark, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 100_001,
        "=" * 7_001,
        prose(1, 500_000),
    ]
    records = [*enumerate(texts), (7, "twice"), (7, "twice"), (None, "no id")]
    docs_df = spark.createDataFrame(records, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS n_tokens", "2 AS ids"
    )
    expected_ids = get_reference_token_ids(library, [text for _, text in records])
    assert rows(count_tokens(docs_df, vocabulary)) == [
        (doc_id, len((text or "").encode()), len(tokens), len(tokens) > 1024)
        for (doc_id, text), tokens in zip(records, expected_ids)
    ]
    round_trip_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert rows(round_trip_df) == [(doc_id, text or "") for doc_id, text in records]
    assert count_tokens(docs_df.limit(0), vocabulary).isEmpty()
    assert encode(docs_df.limit(0), vocabulary).isEmpty()
    assert rows(
        encode(docs_df.filter("doc_id = 0"), vocabulary, with_decoded=True)
    ) == [(0, [], "")]


def test_decode_handles_truncated_invalid_and_null_ids(spark, vocabulary, library):
    truncated_ids = get_reference_token_ids(library, ["😀 ok"])[0][1:]
    id_lists = [truncated_ids, [50256, 99_999, 31373], [], None, [None, -1, 31373]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists[:3]]
    assert rows(decode(encoded_df, vocabulary)) == list(
        enumerate([*expected, "", "hello"])
    )


def test_rejects_tokenizer_with_normalizer(path, tmp_path):
    modified_path = tmp_path / "lower.json"
    modified_path.write_text(
        json.dumps(json.loads(path.read_bytes()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(str(modified_path))


def test_sample_corpus_matches_reference_tokenizer(spark, data_root, library):
    data_dir = f"{data_root}/sf0.01"
    docs = rows(load(spark, data_dir, "documents"), "doc_id", "text")
    expected_ids = get_reference_token_ids(library, [text for _, text in docs])
    expected = [
        (doc_id, len(tokens), sha256(",".join(map(str, tokens))), sha256(text))
        for (doc_id, text), tokens in zip(docs, expected_ids)
    ]
    assert rows(plans.bpe_round_trip(spark, data_dir)) == expected
    counts = rows(plans.token_counts(spark, data_dir), "doc_id", "n_tokens")
    assert counts == [row[:2] for row in expected]
