r"""Pre-tokenization for byte-level BPE: splits text into pieces that merges cannot cross.

The pieces are the matches of the byte-level split pattern, implemented as a finite-state transducer::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

from eventweir.llm.transducers import transduce

NO_SPECIAL = -1
WINDOW_CHARS = 2 << 20

_LETTER_CLASSES = ("letter", "stmd", "rv", "e", "l")
_WHITESPACE_CLASSES = (" ", "blank")
_CHAR_CLASSES = ("mark", "'", "digit", *_WHITESPACE_CLASSES, *_LETTER_CLASSES)
_STATES = (
    "start",
    "word",
    "number",
    "marks",
    " ",
    "blank",
    "… ",
    "…blank",
    "'",
    "'rv",
    "'l",
)
_CONTRACTIONS = {
    ("'", "stmd"): "start",
    ("'", "rv"): "'rv",
    ("'", "l"): "'l",
    ("'rv", "e"): "start",
    ("'l", "l"): "start",
}

# Transducer output flags: a piece starts at the current character, or at the previous one.
_HERE, _BEFORE = 1, 2

# The start of a whitespace run is always a piece boundary, so long texts can be split there safely.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \n]")


@dataclass(frozen=True)
class Window:
    """A batch of independently tokenized text segments, a few megabytes in total."""

    data: np.ndarray
    piece_offsets: np.ndarray
    segment_offsets: np.ndarray
    text_of_segment: np.ndarray
    special_after_segment: np.ndarray


def get_splitter(
    special_tokens: Mapping[str, int], window_chars: int = WINDOW_CHARS
) -> "Splitter":
    """Create a splitter for a vocabulary whose `special_tokens` map token strings to ids."""
    return Splitter(special_tokens, _character_classes(), window_chars)


class Splitter:
    """Splits texts on special tokens, then pre-tokenizes the segments between them into pieces."""

    def __init__(
        self,
        special_tokens: Mapping[str, int],
        char_classes: np.ndarray,
        window_chars: int,
    ):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_ids = dict(special_tokens)
        self._classes = char_classes
        self._window_chars = window_chars
        self._targets, self._outputs = _transition_table()

    def windows(self, texts: Iterable[str]) -> Iterator[Window]:
        """Yield the texts, in order, as windows of UTF-8 bytes with piece offsets."""
        segments, n_chars = [], 0
        for text_index, text in enumerate(texts):
            for segment, special_id in self._segments(text):
                segments.append((segment, text_index, special_id))
                n_chars += len(segment) + 1
                if n_chars >= self._window_chars:
                    yield self._window(*zip(*segments))
                    segments, n_chars = [], 0
        if segments:
            yield self._window(*zip(*segments))

    def _segments(self, text: str) -> Iterator[tuple[str, int]]:
        parts = self._special.split(text)
        for plain_text, special_token in zip(parts[::2], [*parts[1::2], None]):
            start = 0
            while boundary := _SAFE_SPLIT_PATTERN.search(
                plain_text, start + self._window_chars
            ):
                yield plain_text[start : boundary.start()], NO_SPECIAL
                start = boundary.start()
            yield plain_text[start:], self._special_ids.get(special_token, NO_SPECIAL)

    def _window(
        self, segments: tuple[str], text_indices: tuple[int], special_ids: tuple[int]
    ) -> Window:
        # Append a sentinel character as its own segment to terminate the last piece.
        joined = "".join(segments) + "."
        symbols = self._classes.take(
            np.frombuffer(joined.encode("utf-32-le"), np.int32)
        )
        segment_starts = np.cumsum([0, *map(len, segments)])
        symbols[segment_starts] += len(_CHAR_CLASSES)
        outputs = transduce(self._step, symbols)
        is_piece_start = (outputs & _HERE).astype(bool)
        is_piece_start[:-1] |= outputs[1:] >= _BEFORE

        data = np.frombuffer(joined.encode(), np.uint8)
        offsets = np.flatnonzero(data & 0xC0 != 0x80)
        piece_offsets = offsets[np.flatnonzero(is_piece_start)]
        return Window(
            data[:-1],
            piece_offsets,
            offsets[segment_starts],
            np.array(text_indices),
            np.array(special_ids),
        )

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = states + symbols
        return self._targets.take(transitions), self._outputs.take(transitions)


def _transition_table() -> tuple[np.ndarray, np.ndarray]:
    """Build the flattened next-state and output tables, with one row per state.

    Each row lists every character class twice: first within a segment, then at a segment start.
    """
    transitions = []
    for state in _STATES:
        pending_flag = _BEFORE if state in ("'rv", "'l") else 0
        transitions += [_transition(state, char_class) for char_class in _CHAR_CLASSES]
        transitions += [
            (_initial_state_for(char_class), _HERE | pending_flag)
            for char_class in _CHAR_CLASSES
        ]
    row_offsets = [
        _STATES.index(target) * 2 * len(_CHAR_CLASSES) for target, _ in transitions
    ]
    return np.array(row_offsets, np.intp), np.array(
        [output for _, output in transitions], np.int16
    )


def _transition(state: str, char_class: str) -> tuple[str, int]:
    if (state, char_class) in _CONTRACTIONS:
        return _CONTRACTIONS[state, char_class], 0
    if char_class in _WHITESPACE_CLASSES and state.endswith(_WHITESPACE_CLASSES):
        return f"…{char_class}", 0
    # After repeated whitespace or an incomplete contraction, the previous character starts a piece.
    if fallback_state := {
        "… ": " ",
        "…blank": "blank",
        "'rv": "word",
        "'l": "word",
    }.get(state):
        target, output = _transition(fallback_state, char_class)
        return target, output | _BEFORE
    run_state = "marks" if char_class == "'" else _initial_state_for(char_class)
    if state in (" ", run_state) or (state, run_state) == ("'", "marks"):
        return run_state, 0
    return _initial_state_for(char_class), _HERE


def _initial_state_for(char_class: str) -> str:
    return (
        "word"
        if char_class in _LETTER_CLASSES
        else {"digit": "number", "mark": "marks"}.get(char_class, char_class)
    )


@cache
def _character_classes() -> np.ndarray:
    """Map each code point to its character class, using the tokenizers library's Unicode version."""
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, len(char_classes))]))
    for name, pattern in {
        "letter": r"\p{L}",
        "digit": r"\p{N}",
        "blank": r"\s",
    }.items():
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        char_classes[list(map(ord, matched_chars))] = _CHAR_CLASSES.index(name)
    for pattern in ("'", " ", "stmd", "rv", "e", "l"):
        char_classes[list(map(ord, pattern))] = _CHAR_CLASSES.index(pattern)
    return char_classes
