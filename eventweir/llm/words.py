"""64-bit hashing of words and word n-grams."""

import re
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_WORD_PATTERN = re.compile(r"[^\W_]+")

# 2^64 divided by the golden ratio, the standard odd multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Characters hashed per window, sized to keep the arrays in the CPU cache.
_WINDOW_CHARS = 1 << 16


def plain_words(text: str) -> list[str]:
    """Split the text into lowercase alphanumeric words."""
    return _WORD_PATTERN.findall(text.lower())


def hash_words(words: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def hash_plain_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash the `plain_words` of all texts, returning the hashes and the text boundary offsets.

    This avoids creating a Python object per word, so it is several times faster than `hash_words`.
    The two functions produce different hash values.
    """
    lowercased = [text.lower() for text in texts]
    joined = " ".join(["", *lowercased, ""])
    hashes, starts, offset = [], [], 0
    while offset < len(joined):
        next_space = joined.find(" ", offset + _WINDOW_CHARS)
        end = next_space if next_space >= 0 else len(joined)
        window_hashes, window_starts = _hash_window(joined[offset:end])
        hashes.append(window_hashes)
        starts.append(offset + window_starts)
        offset = end
    text_starts = np.cumsum([0, *(len(text) + 1 for text in lowercased)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per word n-gram, or an empty array if there are fewer than `n` words."""
    count = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        ngram_hashes += word_hashes[offset : offset + count].view(np.uint64)
        _mix(ngram_hashes)
    return ngram_hashes.view(np.int64)


def _hash_window(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's polynomial hash and start offset. `text` must begin with a space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
    char_hashes = _mix(_mix(alphabet.astype(np.uint64))) * np.char.isalnum(
        alphabet.view("U1")
    )
    terms = char_hashes.take(code_points)
    is_word_char = terms != 0
    starts = np.flatnonzero(is_word_char[1:] > is_word_char[:-1]) + 1
    powers = np.full(len(terms), _HASH_MULTIPLIER).cumprod()
    sums = np.add.reduceat(terms * powers, starts)
    # Divide by the power at each word's start offset to make its hash position-independent.
    inverse = np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    return _mix(sums * powers[-starts] * inverse).view(np.int64), starts


def _mix(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of each hash in place. Only 0 maps to 0."""
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes
