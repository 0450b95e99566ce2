"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def groups(ids, edges) -> list[tuple]:
    """Return (id, degree, smallest id in its connected component) per node, sorted by id."""
    parent = {node: node for node in ids}
    degree = Counter()

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        degree.update((src, dst))
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return [(node, degree[node], find(node)) for node in sorted(ids)]


def find_jaccard_pairs(texts: dict, threshold=0.8, shingle_size=5) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        if words := (text or "").lower().split():
            starts = range(max(len(words) - shingle_size + 1, 1))
            shingles[doc_id] = {
                tuple(words[start : start + shingle_size]) for start in starts
            }
            for shingle in shingles[doc_id]:
                inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (len(shingles[a]) + len(shingles[b]) - n) >= threshold
    ]


def find_cosine_pairs(rows, threshold=0.98) -> list[tuple]:
    vectors_by_group = defaultdict(dict)
    for vec_id, vector, label in rows:
        values = np.array(vector or [0], float)
        if label is not None and np.isfinite(values).all() and values.any():
            vectors_by_group[label, len(values)][vec_id] = values / np.linalg.norm(
                values
            )
    return [
        (a, b)
        for unit_vectors in vectors_by_group.values()
        for a, b in combinations(unit_vectors, 2)
        if unit_vectors[a] @ unit_vectors[b] >= threshold
    ]


def without_repeated_lines(texts: dict, threshold=0.8) -> dict:
    seen_word_sets, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        unique_lines = []
        for line in [] if text is None else text.split("\n"):
            words = frozenset(re.findall(r"\S+", line.lower(), re.ASCII))
            if not any(
                len(words & seen) / len(words | seen) >= threshold
                for seen in seen_word_sets
            ):
                unique_lines.append(line)
            if words:
                seen_word_sets.add(words)
        result[doc_id] = None if text is None else "\n".join(unique_lines)
    return result


def alignment_score(item, passage) -> int:
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


def lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_line in left:
        prev_row, row = row, [0]
        for j, right_line in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_line == right_line
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def _extract_digits(match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_card_number(match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PERSONAL_DATA_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(_extract_digits(m)) <= 15),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def compute_span_digest(text, rules) -> tuple:
    """Return the span count for each rule, followed by the SHA-256 of the sorted span list."""
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    counts = Counter(kind for _, _, kind, _ in spans)
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return *[counts[kind] for kind in rules], sha256(serialized_spans)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
