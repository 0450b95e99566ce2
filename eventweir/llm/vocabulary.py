"""Byte-level BPE vocabulary loading and vectorized encoding."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

DEFAULT_FILE = "byte_bpe_50k.json"

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by ID, special tokens, and merge rules sorted by pair key."""

    tokens: list[bytes]
    special_tokens: dict[str, int]
    id_of_byte: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    id_of_rank: np.ndarray

    def merge(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words concatenated in `data`, returning token IDs and their word indices.

        Each iteration merges all occurrences of each word's lowest-ranked pair. Words with no
        merges left are removed from the working arrays, and ranks are recomputed only for pairs
        adjacent to a merge.
        """
        symbols = self.id_of_byte.take(data)
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=np.int32(-1)) != 0)
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            finished.append((symbols[finished_idx], word_ids[finished_idx]))

            merge_idx = _drop_overlapping_merges(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_idx] = self.id_of_rank[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(symbols, word_ids, stale_idx)
        token_ids, token_word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(token_word_ids, kind="stable")
        return token_ids[order], token_word_ids[order]

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index, using binary search."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        keys = _pair_keys(symbols[indices], symbols[next_indices])
        pair_idx = np.searchsorted(self.pair_keys, keys)
        is_same_word = (next_indices > indices) & (
            word_ids[indices] == word_ids[next_indices]
        )
        is_merge = is_same_word & (self.pair_keys[pair_idx] == keys)
        return np.where(is_merge, self.pair_ranks[pair_idx], _NO_MERGE)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a `tokenizers` JSON file, defaulting to `DEFAULT_FILE` in ``$TOKENIZER_DIR``.

    Raises ValueError for unsupported settings that would affect tokenization, such as a normalizer.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    spec = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    ids = spec["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    alphabet = _byte_alphabet()
    to_latin_1 = {ord(char): byte for byte, char in enumerate(alphabet)}
    tokens = [b""] * (max((ids | special_ids).values()) + 1)
    for token, token_id in (ids | special_ids).items():
        translated = token.translate(to_latin_1)
        tokens[token_id] = (
            token.encode() if token in special_ids else translated.encode("latin-1")
        )

    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    merges = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    # Append a sentinel larger than any key so that binary search results stay in bounds.
    keys = np.append(_pair_keys(merges[:, 0], merges[:, 1]), np.iinfo(np.int64).max)
    ranks = np.argsort(keys).astype(np.int32)
    id_of_byte = np.array([ids[char] for char in alphabet], np.int32)
    return Vocabulary(
        tokens, special_ids, id_of_byte, keys[ranks], ranks, merges[:, 2].copy()
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_merges(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run (as in ``aaaa``), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Map visible bytes to their own character and the rest to code points from U+0100 upward."""
    substitutes = map(chr, range(256, 512))
    is_visible = [char.isprintable() and char != " " for char in map(chr, range(256))]
    return [chr(byte) if is_visible[byte] else next(substitutes) for byte in range(256)]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or spec.get("normalizer"))
        and not any(map(model.get, model_options))
        and not any(
            token.get(name) for token in spec["added_tokens"] for name in token_options
        )
    )
