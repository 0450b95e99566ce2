"""Detect exact and fuzzy matches of benchmark items in training text using seed-and-extend.

Rare word n-grams (seeds) are the join keys between corpus passages and benchmark items. Each
candidate pair is scored by word-level local alignment (Smith and Waterman, 1981), ignoring case and
punctuation. The corpus is scanned twice, and only the candidate passages are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.llm.inputs import map_records, map_slices, deduplicate_by_id, whole
from eventweir.llm.words import hash_ngrams, hash_plain_words
from eventweir.operators.skew import prepare_build_side
from eventweir.scratch import eager_checkpoint, checkpoint_with_metrics

# Score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, EDIT = 2, 1

# To bound alignment cost, long items are split into overlapping parts and long texts into passages.
_PART_WORDS, _PART_OVERLAP = 256, 64
_PASSAGE_WORDS = 512

# Smoothing term added to the corpus word count, so that every word in a tiny corpus counts as rare.
_PRIOR_WORDS = 1_000_000

_BLOOM_SHIFTS = (0, 18, 36)
_BLOOM_MAX_BITS = 1 << 28


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and matching.

    An n-gram of `seed_words` words is a seed if its probability under the corpus word frequencies
    is at most `seed_chance`, or if it is the rarest in some window of `sure_words` words of its
    item. Any verbatim span of that length is therefore found, however often it was leaked.

    A match must score at least as high as a verbatim copy of a `share` fraction of the item. That
    length is capped at `enough_words`, with a minimum of `sure_words` (or the whole item if it is
    shorter).
    """

    seed_words: int = 3
    seed_chance: float = 1e-8
    sure_words: int = 8
    enough_words: int = 13
    share: float = 0.5

    def least_score(self, item_length: int) -> float:
        required_words = max(
            min(self.share * item_length, self.enough_words), self.sure_words
        )
        return MATCH * min(required_words, item_length)


def detect_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag each (doc_id, text) row as `contaminated` if it matches a benchmark (item_id, text) row.

    `n_items` is the number of matched items. The remaining columns describe the best match, as in
    `find_benchmark_matches`, and are null for clean documents.
    """
    docs_df = deduplicate_by_id(docs_df.select("doc_id", "text"), "doc_id")
    match_columns = ("item_id", "score", "similarity", "first_word", "end_word")
    best_matches_df = (
        _copies(docs_df, benchmark_df, config)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min(F.struct(-F.col("score"), *match_columns)).alias("best"),
        )
    )
    return (
        docs_df.select("doc_id")
        .join(best_matches_df, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("best").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            *[f"best.{name}" for name in match_columns],
        )
    )


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching (`doc_id`, `item_id`) pair.

    `score` is the best alignment score, and `similarity` is its ratio to the score of a verbatim
    copy. For items over 256 words, both refer to the best-matching part. The match spans the word
    offsets [`first_word`, `end_word`) in the document. Ties go to the earliest alignment.

    Null texts and items shorter than a seed never match. Items with the same id, including null,
    are treated as variants of one item. Null and duplicate document ids are handled by
    `deduplicate_by_id`.
    """
    return _copies(
        deduplicate_by_id(docs_df.select("doc_id", "text"), "doc_id"),
        benchmark_df,
        config,
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in `passage`.

    Each DP cell is packed as `score * scale + start`, so taking a maximum propagates both values.
    """
    scale = len(passage) + 1
    zero_score_row = np.arange(scale)
    gap_penalties = zero_score_row * (EDIT * scale)
    row, best = zero_score_row, zero_score_row.copy()
    for match_scores in np.where(
        item[:, None] == passage, MATCH * scale, -EDIT * scale
    ):
        candidates = np.maximum(row - EDIT * scale, zero_score_row)
        np.maximum(candidates[1:], row[:-1] + match_scores, out=candidates[1:])
        row = np.maximum.accumulate(candidates + gap_penalties) - gap_penalties
        np.maximum(best, row, out=best)
    end = int(np.argmax(best // scale))
    return *divmod(int(best[end]), scale), end


def _copies(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    texts_df = docs_df.select(F.col("doc_id").cast("long"), whole("text"))
    parts_df, stats = checkpoint_with_metrics(
        _parts(benchmark_df, config.seed_words),
        longest=F.zeroifnull(F.max(F.size("words"))),
        words=F.zeroifnull(F.sum(F.size("words"))),
    )
    word_filter = _build_bloom_filter(
        parts_df.select(F.explode("words").alias("hash")), stats["words"]
    )
    seeds_df = prepare_build_side(
        _select_seed_ngrams(parts_df, _count_words(texts_df, word_filter), config)
    )
    seed_filter = _build_bloom_filter(
        seeds_df.select(F.col("gram").alias("hash")), stats["words"]
    )
    passages_df = eager_checkpoint(
        _extract_candidate_passages(
            texts_df, seed_filter, config.seed_words, 2 * stats["longest"]
        )
    )

    candidate_pairs_df = (
        passages_df.select("doc_id", "passage", F.explode("grams").alias("gram"))
        .join(seeds_df, "gram")
        .select("doc_id", "passage", "part")
        .distinct()
        .join(prepare_build_side(parts_df.drop("grams")), "part")
        .join(passages_df.hint("merge"), ["doc_id", "passage"])
        .select("doc_id", "item_id", "words", "offset", "passage_words")
    )

    def score_pairs(records: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, item_id, item, offset, passage in records:
            score, start, end = align(item, passage)
            if score >= config.least_score(len(item)):
                similarity = score / (MATCH * len(item))
                yield doc_id, item_id, score, similarity, offset + start, offset + end

    schema = "doc_id long, item_id long, score int, similarity double, first_word int, end_word int"
    match_columns = ("score", "similarity", "first_word", "end_word")
    best_match = F.min_by(
        F.struct(*match_columns),
        F.struct(-F.col("score"), "end_word", *match_columns[1:3]),
    )
    matches_df = (
        map_records(candidate_pairs_df, score_pairs, schema)
        .groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
    )
    return matches_df.select("doc_id", "item_id", "best.*")


def _parts(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    def split_items(records: Iterable[tuple]) -> Iterator[tuple]:
        for item_id, text in records:
            words, _ = hash_plain_words([text])
            for start in range(
                0, max(len(words) - _PART_OVERLAP, 1), _PART_WORDS - _PART_OVERLAP
            ):
                part = words[start : start + _PART_WORDS]
                yield item_id, part, hash_ngrams(part, ngram_size)

    items_df = benchmark_df.select(F.col("item_id").cast("long"), whole("text"))
    parts_df = map_records(
        items_df, split_items, "item_id long, words array<long>, grams array<long>"
    )
    return parts_df.distinct().withColumn("part", F.xxhash64("item_id", "words"))


def _count_words(texts_df: DataFrame, word_filter: np.ndarray) -> DataFrame:
    """Count each word that passes the Bloom filter. The null `word` row holds the corpus total."""

    def count_batch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            words, _ = hash_plain_words(batch["text"].to_pylist())
            yield np.unique(
                words[_probe_bloom_filter(word_filter, words)], return_counts=True
            )
            yield [[None], [len(words)]]

    partial_counts_df = map_slices(
        texts_df.select("text"), count_batch_words, "word long, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _select_seed_ngrams(
    parts_df: DataFrame, word_counts_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the seed n-grams as (gram, part) rows.

    Rarity is estimated from unigram frequencies. Using the n-gram's own frequency would make the
    most frequently leaked passages look common.
    """
    word_counts_df, stats = checkpoint_with_metrics(
        word_counts_df, words=F.zeroifnull(F.max("count"))
    )
    word_probability = (F.zeroifnull("count") + 1) / (stats["words"] + _PRIOR_WORDS)
    part_window = Window.partitionBy("part").orderBy("place")
    lookahead = max(config.sure_words - config.seed_words, 0)
    sliding_window = part_window.rowsBetween(0, lookahead)
    is_full_window = (F.count("*").over(sliding_window) > lookahead) | (
        F.col("place") == 0
    )
    rarity = F.col("rarity")
    return (
        parts_df.select(
            "part", F.posexplode(F.arrays_zip("words", "grams")).alias("place", "at")
        )
        .select(
            "part",
            "place",
            F.col("at.words").alias("word"),
            F.col("at.grams").alias("gram"),
        )
        .join(prepare_build_side(word_counts_df), "word", "left")
        .withColumn(
            "rarity",
            F.sum(-F.log(word_probability)).over(
                part_window.rowsBetween(0, config.seed_words - 1)
            ),
        )
        .filter(F.col("gram").isNotNull())
        .withColumn(
            "rarest", F.when(is_full_window, F.max(rarity).over(sliding_window))
        )
        .withColumn(
            "to_beat", F.min("rarest").over(part_window.rowsBetween(-lookahead, 0))
        )
        .filter(
            (rarity >= -math.log(config.seed_chance)) | (rarity >= F.col("to_beat"))
        )
        .select("gram", "part")
        .distinct()
    )


def _extract_candidate_passages(
    texts_df: DataFrame, seed_filter: np.ndarray, ngram_size: int, context_words: int
) -> DataFrame:
    """Extract passages whose `grams` pass the Bloom filter, plus `context_words` on each side."""

    def iter_passages(batch: pa.RecordBatch) -> Iterator[tuple]:
        doc_ids = batch["doc_id"].to_pylist()
        words, offsets = hash_plain_words(batch["text"].to_pylist())
        ngrams = hash_ngrams(words, ngram_size)
        hits = _probe_bloom_filter(seed_filter, ngrams)
        # Drop n-grams that cross a document boundary.
        hits = hits[
            hits + ngram_size <= offsets[np.searchsorted(offsets, hits, "right")]
        ]
        while len(hits):
            doc_index = np.searchsorted(offsets, hits[0], "right") - 1
            doc_start, doc_end = offsets[doc_index : doc_index + 2]
            num_hits = np.searchsorted(hits, min(hits[0] + _PASSAGE_WORDS, doc_end))
            passage_hits = hits[:num_hits]
            hits = hits[num_hits:]
            start = max(passage_hits[0] - context_words, doc_start)
            end = min(passage_hits[-1] + context_words, doc_end)
            location = (
                doc_ids[doc_index],
                passage_hits[0] - doc_start,
                start - doc_start,
            )
            yield *location, words[start:end], np.unique(ngrams[passage_hits])

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            if passages := list(iter_passages(batch)):
                yield list(zip(*passages))

    schema = "doc_id long, passage long, offset long, passage_words array<long>, grams array<long>"
    return map_slices(texts_df, extract_passages, schema)


def _build_bloom_filter(hashes_df: DataFrame, capacity: int) -> np.ndarray:
    """Build a Bloom filter on the `hash` column, sized for `capacity` values, capped at 32 MiB."""
    num_bits = min(1 << (max(capacity, 1) * 256).bit_length(), _BLOOM_MAX_BITS)
    bit_positions = [
        F.shiftright("hash", shift).bitwiseAND(num_bits - 1) for shift in _BLOOM_SHIFTS
    ]
    slot_masks = (
        hashes_df.select(F.explode(F.array(*bit_positions)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).cast("int").alias("slot"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    for shift in _BLOOM_SHIFTS:
        bit_positions = hashes[indices] >> shift & len(bloom_filter) * 64 - 1
        indices = indices[
            bloom_filter[bit_positions >> 6] >> (bit_positions & 63) & 1 == 1
        ]
    return indices
