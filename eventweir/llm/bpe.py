"""Byte-level BPE encoding and decoding for DataFrames.

Output matches the tokenizers library without added special tokens, truncation or padding. Each
input row produces one output row, even if it is a duplicate or has a null id. No shuffle is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.inputs import map_slices, whole
from eventweir.llm.pieces import NO_SPECIAL, Splitter, Window, get_splitter
from eventweir.llm.vocabulary import Vocabulary


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each (doc_id, text) row, returning `doc_id` and the token `ids`.

    Null text is treated as empty, and special token strings are encoded as those tokens.
    `with_decoded` adds a `decoded` column with the result of `decode`, computed in the same pass.
    """
    splitter = get_splitter(vocabulary.special_tokens)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        token_bytes = pa.array(vocabulary.tokens)
        for batch in batches:
            ids = encode_texts(batch["text"].to_pylist(), vocabulary, splitter)
            yield [
                batch["doc_id"],
                ids,
                *([_decode_ids(ids, token_bytes)] if with_decoded else []),
            ]

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_slices(
        docs_df.select(F.col("doc_id").cast("long"), whole("text")),
        encode_batches,
        schema,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each (doc_id, ids) row, returning `doc_id` and `text` with special tokens included.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        token_bytes = pa.array(vocabulary.tokens)
        for batch in batches:
            yield [batch["doc_id"], _decode_ids(batch["ids"], token_bytes)]

    valid_ids = F.filter(
        "ids", lambda token_id: token_id.between(0, len(vocabulary.tokens) - 1)
    )
    ids = F.coalesce(valid_ids, F.array()).cast("array<int>").alias("ids")
    input_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return map_slices(input_df, decode_batches, "doc_id long, text string")


def encode_texts(
    texts: Sequence[str], vocabulary: Vocabulary, splitter: Splitter
) -> pa.ListArray:
    """Return the token ids for each text. Requires at least one text."""
    ids = []
    token_counts = np.zeros(len(texts), np.int64)
    for window in splitter.windows(texts):
        window_ids, segment_counts = _encode_window(window, vocabulary)
        ids.append(window_ids)
        np.add.at(token_counts, window.text_of_segment, segment_counts)
    return _to_list_array(np.concatenate(ids), token_counts)


def _encode_window(
    window: Window, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and the count per segment. BPE merges run once per distinct piece."""
    offsets = window.piece_offsets.astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(window.data)]
    pieces = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    lengths = pc.binary_length(pieces.dictionary).to_numpy()
    piece_bytes = np.frombuffer(pieces.dictionary.buffers()[2], np.uint8, lengths.sum())
    ids, piece_indices = vocabulary.merge(piece_bytes, lengths)
    ids_per_piece = _to_list_array(
        ids, np.bincount(piece_indices, minlength=len(lengths))
    ).take(pieces.indices)

    segment_bounds = ids_per_piece.offsets.to_numpy()[
        np.searchsorted(offsets, window.segment_offsets)
    ]
    special_ids = window.special_after_segment
    has_special = special_ids != NO_SPECIAL
    flat_ids = np.insert(
        ids_per_piece.values.to_numpy(),
        segment_bounds[1:][has_special],
        special_ids[has_special],
    )
    return flat_ids, np.diff(segment_bounds) + has_special


def _decode_ids(ids: pa.ListArray, token_bytes: pa.BinaryArray) -> list[str]:
    tokens_per_row = _to_list_array(
        token_bytes.take(ids.flatten()), ids.value_lengths().to_numpy()
    )
    return [
        data.decode(errors="replace")
        for data in pc.binary_join(tokens_per_row, b"").to_pylist()
    ]


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
