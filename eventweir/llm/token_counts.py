"""Exact token counts from a tokenizer compiled to finite-state transducers.

One transducer marks pre-tokenization boundaries (`pieces`), and a second reads the marked bytes and
emits the number of tokens each byte completes. Both are vectorized across chunks (`transducers`).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.inputs import map_slices, whole
from eventweir.llm.pieces import NO_SPECIAL, Window, get_splitter
from eventweir.llm.transducers import transduce
from eventweir.llm.vocabulary import Vocabulary

# An input symbol is a byte value, with this flag set on the last byte of each piece.
_PIECE_END = 256
_SYMBOL_BITS = 9
_TABLE_BITS = 22
_MAX_CACHED_STATES = 400_000
_TRANSITION_DTYPE = np.dtype([("key", "i8"), ("target", "i4"), ("emitted", "i4")])


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_tokens: int = 1024
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` for each (doc_id, text) row.

    Null text is treated as empty, and each special token counts as one token. Duplicate rows and
    rows with a null ID are counted as usual. Does not trigger a shuffle.
    """
    splitter = get_splitter(vocabulary.special_tokens)

    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            for window in splitter.windows(batch["text"].to_pylist()):
                np.add.at(counts, window.text_of_segment, counter.per_segment(window))
            yield [batch["doc_id"], pc.binary_length(batch["text"]), counts]

    texts = docs.select(F.col("doc_id").cast("long"), whole("text"))
    counts = map_slices(
        texts, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


class TokenCounter:
    """Count BPE tokens with a deterministic transducer whose transitions emit token counts.

    A state represents the pending bytes since the last finalized token boundary. BPE has bounded
    lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so the state
    space is finite, but it is too large to enumerate. As in a lazy DFA regex engine, transitions
    are compiled on first use and cached in a fixed-size table.
    """

    def __init__(self, vocabulary: Vocabulary):
        tokens = vocabulary.tokens
        self._vocabulary = vocabulary
        self._token_lengths = np.array(list(map(len, tokens)))
        self._beginnings = {
            token[:end] for token in tokens for end in range(len(token))
        }
        self._forget()

    def per_segment(self, window: Window) -> np.ndarray:
        """Return the token count of each segment, including any trailing special token."""
        if len(self._pending) > _MAX_CACHED_STATES:
            self._forget()
        symbols = window.data.astype(np.int16)
        symbols[window.piece_offsets[1:] - 1] += _PIECE_END
        cumulative_counts = np.zeros(len(symbols) + 1, np.int64)
        np.cumsum(transduce(self._step, symbols), out=cumulative_counts[1:])
        has_special_token = window.special_after_segment != NO_SPECIAL
        return np.diff(cumulative_counts[window.segment_offsets]) + has_special_token

    def _forget(self) -> None:
        self._pending, self._states = [b""], {b"": 0}
        self._table = np.zeros(1 << _TABLE_BITS, _TRANSITION_DTYPE)
        self._table["key"] = -1

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states.astype(np.int64) << _SYMBOL_BITS | symbols
        transitions = self._table.take(_hash_slots(keys))
        cache_misses = np.flatnonzero(transitions["key"] != keys)
        if len(cache_misses):
            new_keys, inverse_idx = np.unique(keys[cache_misses], return_inverse=True)
            self._table[_hash_slots(new_keys)] = compiled = self._compile(new_keys)
            transitions[cache_misses] = compiled[inverse_idx]
        return transitions["target"], transitions["emitted"]

    def _compile(self, keys: np.ndarray) -> np.ndarray:
        """Compile the transitions for the given packed (state, symbol) keys.

        Any token that extends past the pending bytes must start at a suffix that is a prefix of
        some vocabulary token. The bytes before that split are encoded independently of later
        input. Tokens shared by the encodings of all such candidate prefixes are final.
        """
        texts, prefixes, prefix_counts = [], [], []
        for key in keys.tolist():
            text = self._pending[key >> _SYMBOL_BITS] + (key & 0xFF).to_bytes()
            if key & _PIECE_END:
                candidates = [text]
            elif text in self._beginnings:
                candidates = []
            else:
                candidates = [
                    text[:i]
                    for i in range(len(text) + 1)
                    if text[i:] in self._beginnings
                ]
            texts.append(text)
            prefixes += candidates
            prefix_counts.append(len(candidates))

        transitions = np.zeros(len(keys), _TRANSITION_DTYPE)
        transitions["key"] = keys
        transitions["emitted"], consumed = self._agreed(
            prefixes, np.array(prefix_counts)
        )
        transitions["target"] = [
            self._state(text[i:]) for text, i in zip(texts, consumed.tolist())
        ]
        return transitions

    def _agreed(
        self, prefixes: list[bytes], counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of tokens and bytes shared by all encodings in each prefix group.

        `counts` holds the number of consecutive prefixes in each group.
        """
        lengths = np.fromiter(map(len, prefixes), np.int64, len(prefixes))
        ids, prefix_idx = self._vocabulary.merge(
            np.frombuffer(b"".join(prefixes), np.uint8), lengths
        )
        ends = (
            np.cumsum(self._token_lengths[ids])
            - (np.cumsum(lengths) - lengths)[prefix_idx]
        )
        group = np.repeat(np.arange(len(counts)), counts)[prefix_idx]
        boundaries, occurrences = np.unique(group << 32 | ends, return_counts=True)
        group, ends = np.divmod(
            boundaries[occurrences == counts[boundaries >> 32]], 1 << 32
        )
        shared_bytes = np.zeros(len(counts), np.int64)
        np.maximum.at(shared_bytes, group, ends)
        return np.bincount(group, minlength=len(counts)), shared_bytes

    def _state(self, pending: bytes) -> int:
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
        return state


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    """Map keys to cache slots with Fibonacci hashing (the multiplier is 2^32 / golden ratio)."""
    return keys.astype(np.uint32) * np.uint32(0x9E3779B1) >> 32 - _TABLE_BITS
