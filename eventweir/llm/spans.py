"""Regex span extraction with character offsets, using only Spark SQL expressions.

A span is a struct of `start` and `end` (code point offsets, end exclusive), `rank` and `kind` (the
sort order and name of its kind), `is_base` (whether a fixed rule found it) and a `score`.
Spans of the same kind never overlap, but spans of different kinds may.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.functions.columns import let

CONTEXT_CHARS = 40

_BLOCK_SIZE = 256


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches with `start`, `end`, `value` and `before` (left context)."""

    def add_offsets(values: Column, gaps: Column) -> Column:
        def build_match(ends: Column, value: Column, index: Column) -> Column:
            return F.struct(
                (ends[index] - F.length(value)).alias("start"),
                ends[index].alias("end"),
                value.alias("value"),
                F.substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return let(
            let(segment_lengths, _cumulative_sums),
            lambda ends: F.transform(
                values, lambda value, index: build_match(ends, value, index)
            ),
        )

    def add_offsets_if_matched(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets_if_matched)


def match_to_span(
    match: Column, rank: Column, kind: Column, is_base: Column, score: Column
) -> Column:
    """Convert a match to a span struct. Spans sort by `start`, then by `rank`."""
    return F.struct(
        match["start"].alias("start"),
        rank.alias("rank"),
        match["end"].alias("end"),
        kind.alias("kind"),
        is_base.alias("is_base"),
        score.cast("double").alias("score"),
    )


def span_digest(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a hash of the base spans, and all spans as ``kind:start:end``."""

    def serialize(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(spans, lambda s: s["is_base"])
    digest = F.sha2(serialize(base_spans), 256).alias("base_sha256")
    return [*map(count_kind, base_kinds), digest, serialize(spans).alias("spans")]


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with ``[KIND]``, merging overlaps. `spans` must be sorted."""

    def make_state(output: Column, offset: Column) -> Column:
        return F.struct(output.alias("done"), offset.alias("at"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["at"] + 1, span["start"] - acc["at"])
        redacted = F.concat(
            acc["done"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        output = F.when(span["start"] >= acc["at"], redacted).otherwise(acc["done"])
        return make_state(output, F.greatest(acc["at"], span["end"]))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr(text, acc["at"] + 1))

    return F.aggregate(
        spans, make_state(F.lit(""), F.lit(0)), redact_span, append_remainder
    )


def _cumulative_sums(values: Column) -> Column:
    """Compute cumulative sums in blocks, because each append copies the entire array."""

    def append_sum(acc: Column, value: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + value)

    def prefix_scan(numbers: Column, initial: Column) -> Column:
        return F.aggregate(numbers, F.array(initial), append_sum)

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        offsets = F.slice(prefix_scan(totals, F.lit(0)), 1, F.size(blocks))
        sums = F.zip_with(
            blocks,
            offsets,
            lambda b, offset: F.slice(prefix_scan(b, offset), 2, _BLOCK_SIZE),
        )
        return F.flatten(sums)

    block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK_SIZE))
    return let(
        F.transform(block_starts, lambda start: F.slice(values, start, _BLOCK_SIZE)),
        scan_blocks,
    )
