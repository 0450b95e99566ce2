"""Corpus-wide removal of near-duplicate lines in pure Spark SQL.

This is an exact set-similarity join with the prefix, length and positional filters of Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008), and the bitmap filter of
Sandes et al. (Information Systems, 2020). A line is removed if any earlier line matches it, so
matching uses semi-joins that stop at the first match and never materialize line pairs.
"""

import math
import operator
from collections.abc import Callable
from functools import reduce
from itertools import chain

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.concurrency import configured
from eventweir.functions.columns import let
from eventweir.llm.inputs import deduplicate_by_id, temp_column_name
from eventweir.llm.links import assign_partition_keys
from eventweir.llm.unrolled import array_xor
from eventweir.operators.skew import prepare_build_side
from eventweir.scratch import cached, eager_checkpoint

_LINE_KEY = ("doc_id", "line_no")
_OTHER_WHITESPACE = "\t\r\f\v"

# Hash aggregation is fastest when all keys fit in the first-level hash map, which this sizes.
_FAST_HASH_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"

# The filters compare doubles. This tolerance keeps rounding errors from rejecting a valid pair.
_EPSILON = 1e-6
_LENGTH_CLASS_RATIO = 1.5

# One 64-bit parity bitmap cannot distinguish sets larger than this, so they get a second bitmap.
_NARROW_TOKENS = 72
_SKETCH_COLUMNS = ("size", "parity", "half_parity")
_PARITY_BIT_SQL = "shiftleft(1L, int({0} & 63))"
_HALF_PARITY_BIT_SQL = "shiftleft(shiftright({0}, 6) & 1, int({0} & 63))"

# Each shuffled field takes eight bytes, so these columns are packed in pairs for the largest shuffle.
_PACKED_COLUMNS = {
    "bucket_and_line": ("bucket", "line_no"),
    "size_and_position": ("size", "position"),
}


def remove_repeated_lines(
    docs_df: DataFrame,
    threshold: float = 0.8,
    count_as: str = "n_removed",
    slot_bits: int = 18,
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line from (doc_id, text, ...) rows.

    Two lines match if their sets of lowercased, whitespace-separated words have a Jaccard
    similarity of at least `threshold`. Lines are ordered by `doc_id`, then by line number; the
    earlier line may itself be removed. Blank lines are kept.

    Returns all input columns, with `text` deduplicated and the number of removed lines in the
    `count_as` column. Null text stays null. Null and duplicate ids are handled by
    `deduplicate_by_id`. Word frequencies use 2^`slot_bits` counters, which only affects performance.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    docs_df = deduplicate_by_id(docs_df, "doc_id")
    retained_df = prepare_build_side(
        _find_lines_to_keep(docs_df.select("doc_id", "text"), threshold, slot_bits)
    )
    temp_col = temp_column_name(docs_df, "kept")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.coalesce(temp_col, F.array())
        other_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), retained_indices
        )
        indices = F.concat(
            retained_indices, F.filter(other_indices, lambda i: ~lines[i].rlike(r"\S"))
        )
        text = F.array_join(
            F.transform(F.sort_array(indices), lambda i: lines[i]), "\n"
        )
        n_removed = (F.size(lines) - F.size(indices)).cast("long")
        return F.struct(text.alias("text"), n_removed.alias("removed"))

    result = F.when(F.isnotnull("text"), let(F.split("text", "\n"), rebuild_text))
    return (
        docs_df.join(retained_df.toDF("doc_id", temp_col), "doc_id", "left")
        .withColumn(temp_col, result)
        .withColumns(
            {
                "text": F.col(f"{temp_col}.text"),
                count_as: F.zeroifnull(f"{temp_col}.removed"),
            }
        )
        .drop(temp_col)
    )


def _find_lines_to_keep(
    texts_df: DataFrame, threshold: float, slot_bits: int
) -> DataFrame:
    """Return, per document, the indices of non-blank lines that match no earlier line."""
    with cached(_hash_line_words(texts_df), StorageLevel.DISK_ONLY) as word_sets_df:
        unique_lines_df = eager_checkpoint(
            _deduplicate_word_sets(word_sets_df, threshold, slot_bits)
        )
    entries_df = eager_checkpoint(_find_candidate_entries(unique_lines_df, threshold))
    duplicates_df = _verify_candidates(
        eager_checkpoint(_build_candidate_lines(entries_df, texts_df)), threshold
    )
    is_first = F.col("is_first")
    return (
        unique_lines_df.select(*_LINE_KEY, F.lit(True).alias("is_first"))
        .unionByName(duplicates_df.select(*_LINE_KEY, F.lit(False).alias("is_first")))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.array_except(
                F.collect_list(F.when(is_first, F.col("line_no"))),
                F.collect_set(F.when(~is_first, F.col("line_no"))),
            ).alias("kept")
        )
    )


def _split_words(line: Column) -> Column:
    """Split a line into lowercase words, leaving empty strings for repeated whitespace.

    Splits on a single space because splitting on a regex pattern is slower.
    """
    has_other_whitespace = reduce(operator.or_, map(line.contains, _OTHER_WHITESPACE))
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(line, r"\s", " ")
    ).otherwise(line)
    return F.split(F.lower(normalized), " ")


def _hash_line_words(texts_df: DataFrame) -> DataFrame:
    """Return one row per line with the distinct `hashes` of its words."""
    hashes = F.transform(_split_words(F.col("line")), lambda word: F.xxhash64(word))
    distinct_hashes = F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))
    lines_df = texts_df.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines_df.select(*_LINE_KEY, distinct_hashes.alias("hashes"))


def _build_token_order_table(word_sets_df: DataFrame, slot_bits: int) -> Column:
    """Build per-slot XOR masks that make a hash's high byte increase with its slot's frequency.

    The join is exact under any token order. A fixed-size lookup table approximates rarest-first
    order without joining every word in the corpus to its count.
    """
    counts_df = (
        word_sets_df.select(F.explode("hashes").alias("hash"))
        .groupBy(_hash_slot(F.col("hash"), slot_bits).alias("slot"))
        .count()
    )
    all_slots_df = word_sets_df.sparkSession.range(1 << slot_bits).selectExpr(
        "int(id) slot", "1L count"
    )
    frequency_bin = F.floor(F.least(F.log2(F.sum("count")) * 6, F.lit(255))) - 128
    high_byte = F.shiftright(
        F.shiftleft(F.col("slot").cast("long"), 64 - slot_bits), 56
    )
    masks_df = (
        counts_df.unionByName(all_slots_df)
        .groupBy("slot")
        .agg(F.shiftleft(frequency_bin.bitwiseXOR(high_byte), 56).alias("flips"))
    )
    lookup_df = masks_df.agg(
        F.sort_array(F.collect_list(F.struct("slot", "flips")))["flips"]
    )
    with configured(
        word_sets_df.sparkSession, {_FAST_HASH_MAP_BITS_CONF: str(max(slot_bits, 10))}
    ):
        return eager_checkpoint(lookup_df).scalar()


def _deduplicate_word_sets(
    word_sets_df: DataFrame, threshold: float, slot_bits: int
) -> DataFrame:
    """Return the first line per word set, with its sketch and its rarest tokens as `prefix`."""
    order_table = _build_token_order_table(word_sets_df, slot_bits)

    def to_sort_key(word_hash: Column) -> Column:
        # Spark only uses a primitive array sort when the element type is non-nullable.
        return F.zeroifnull(
            F.get("rarity", _hash_slot(word_hash, slot_bits)).bitwiseXOR(word_hash)
        )

    tokens, size = F.col("tokens"), F.size("tokens")
    prefix = F.slice(
        tokens, 1, (size - F.ceil(size * threshold - _EPSILON) + 1).cast("int")
    )
    return (
        word_sets_df.filter(F.size("hashes") > 0)
        .withColumn("rarity", order_table)
        .select(
            *_LINE_KEY, F.sort_array(F.transform("hashes", to_sort_key)).alias("tokens")
        )
        .select(
            F.struct(*_LINE_KEY).alias("line"),
            F.xxhash64(tokens).alias("fingerprint"),
            size.alias("size"),
            array_xor("tokens", _PARITY_BIT_SQL).alias("parity"),
            F.when(
                size > _NARROW_TOKENS, array_xor("tokens", _HALF_PARITY_BIT_SQL)
            ).alias("half_parity"),
            F.transform(prefix, lambda token: F.hash(token)).alias("prefix"),
        )
        .groupBy("fingerprint", *_SKETCH_COLUMNS, "prefix")
        .agg(F.min("line").alias("line"))
        .select("line.*", *_SKETCH_COLUMNS, "prefix")
    )


def _hash_slot(word_hash: Column, slot_bits: int) -> Column:
    return F.shiftrightunsigned(word_hash, 64 - slot_bits).cast("int")


def _find_candidate_entries(unique_lines_df: DataFrame, threshold: float) -> DataFrame:
    """Return an entry for each line and `bucket` in which that line has a candidate match.

    A bucket combines a prefix token with a length class, and two lines are joined in the class of
    the longer one. The later the first shared token appears in the prefix, the lower the maximum
    size of a match, so most tokens need only one class.
    """

    def get_length_class(size: Column) -> Column:
        return F.floor(F.ln(size) / math.log(_LENGTH_CLASS_RATIO))

    size = F.col("size")
    own_class = F.col("own_class")
    max_size = F.floor(
        (size - F.col("position")) * ((1 + threshold) / threshold) - size + _EPSILON
    )
    classes = F.sequence(
        own_class,
        F.when(max_size > size, get_length_class(max_size)).otherwise(own_class),
    )
    entries_df = (
        unique_lines_df.withColumn("own_class", get_length_class(size))
        .select(
            *_LINE_KEY,
            *_SKETCH_COLUMNS,
            own_class,
            F.posexplode("prefix").alias("position", "token"),
        )
        .withColumn("class", F.explode(classes))
        .select(
            *_LINE_KEY,
            *_SKETCH_COLUMNS,
            "position",
            F.hash("token", "class").alias("bucket"),
        )
    )
    passthrough_cols = ("doc_id", "parity", "half_parity")
    packed_cols = [
        F.shiftleft(F.col(high).cast("long"), 32)
        .bitwiseOR(F.col(low))
        .alias(packed_name)
        for packed_name, (high, low) in _PACKED_COLUMNS.items()
    ]
    packed_df = entries_df.select(*passthrough_cols, *packed_cols)
    is_same_line = _fields_equal("doc_id") & _fields_equal("line_no", _unpack_field)
    join_condition = (
        _fields_equal("bucket", _unpack_field)
        & _passes_filters(threshold, _unpack_field)
        & ~is_same_line
    )
    candidates_df = packed_df.alias("a").join(
        packed_df.hint("merge").alias("b"), join_condition, "semi"
    )
    unpacked_cols = [
        _unpack_field(f"a.{name}").alias(name)
        for name in chain(*_PACKED_COLUMNS.values())
    ]
    return candidates_df.select(*passthrough_cols, *unpacked_cols)


def _unpack_field(field: str) -> Column:
    """Extract a qualified field such as ``a.size`` from its packed column."""
    side, name = field.split(".")
    packed_name = next(key for key, names in _PACKED_COLUMNS.items() if name in names)
    packed = F.col(f"{side}.{packed_name}")
    # An unsigned shift leaves the upper bytes zero, so radix sort can skip them.
    high = F.shiftrightunsigned(packed, 32)
    low = packed.bitwiseAND(0x7FFFFFFF).cast("int")
    return high if name == _PACKED_COLUMNS[packed_name][0] else low


def _passes_filters(threshold: float, field: Callable[[str], Column] = F.col) -> Column:
    """Build the bitmap, length and positional filters that matches pass at their rarest shared token."""
    size_a, size_b = field("a.size"), field("b.size")
    min_overlap = (size_a + size_b) * (threshold / (1 + threshold)) - _EPSILON
    max_distance = (size_a + size_b) * ((1 - threshold) / (1 + threshold)) + _EPSILON
    length_filter = (
        F.least(size_a, size_b) >= F.greatest(size_a, size_b) * threshold - _EPSILON
    )
    max_overlap = F.least(size_a - field("a.position"), size_b - field("b.position"))

    # Each token flips one parity bit, so the Hamming distance is a lower bound on unshared tokens.
    parity_diff, half_diff = [
        F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))
        for name in _SKETCH_COLUMNS[1:]
    ]
    wide_distance = F.bit_count(half_diff) + F.bit_count(
        parity_diff.bitwiseXOR(half_diff)
    )
    return (
        (F.bit_count(parity_diff) <= max_distance)
        & length_filter
        & (max_overlap >= min_overlap)
        & (F.zeroifnull(wide_distance) <= max_distance)
    )


def _build_candidate_lines(entries_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return each candidate line with its partition key (`home`), `shared` entries and `words`."""
    entry_structs_df = entries_df.withColumn(
        "entry", F.struct("bucket", "position", *_SKETCH_COLUMNS)
    )
    doc_candidates_df = (
        assign_partition_keys(entry_structs_df, *_LINE_KEY, listing="entry")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("line_no", "home", "shared")).alias("suspects"))
    )

    def with_words(lines: Column) -> Column:
        def get_words(candidate: Column) -> Column:
            return F.array_remove(
                F.array_distinct(_split_words(lines[candidate["line_no"]])), ""
            )

        return F.transform(
            "suspects",
            lambda candidate: candidate.withField("words", get_words(candidate)),
        )

    candidate_texts_df = texts_df.join(prepare_build_side(doc_candidates_df), "doc_id")
    return candidate_texts_df.select(
        "doc_id", F.inline(let(F.split("text", "\n"), with_words))
    )


def _verify_candidates(candidates_df: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate lines that match an earlier line by exact Jaccard similarity.

    A line's words are shuffled once per partition key (`home`) that holds a candidate match, rather
    than once per shared token. A cluster of near-duplicates shares one partition key, where the
    first comparison usually matches.
    """
    entries_df = candidates_df.select(*_LINE_KEY, "home", F.inline("shared"))
    bounds_df = entries_df.groupBy("bucket", "home").agg(
        F.min("doc_id").alias("first_doc"),
        (F.min("size") * threshold - _EPSILON).alias("least_size"),
        (F.max("size") / threshold + _EPSILON).alias("greatest_size"),
    )
    is_later = F.struct("a.doc_id", "a.line_no") > F.struct("b.doc_id", "b.line_no")
    is_candidate = (
        _fields_equal("bucket")
        & _fields_equal("home")
        & _passes_filters(threshold)
        & is_later
    )
    probe_keys_df = (
        entries_df.drop("home")
        .join(prepare_build_side(bounds_df), "bucket")
        .filter(F.col("doc_id") >= F.col("first_doc"))
        .filter(F.col("size").between(F.col("least_size"), F.col("greatest_size")))
        .alias("a")
        .join(entries_df.hint("merge").alias("b"), is_candidate, "semi")
        .select(*_LINE_KEY, "home")
        .distinct()
    )
    sketch_cols = [F.col("shared")[0][name].alias(name) for name in _SKETCH_COLUMNS]
    word_sets_df = candidates_df.select(
        *_LINE_KEY, "home", "words", *sketch_cols, F.lit(0).alias("position")
    )
    total_size = F.size("a.words") + F.size("b.words")
    overlap = F.size(F.array_intersect("a.words", "b.words"))
    is_similar = let(overlap, lambda count: count / (total_size - count) >= threshold)
    probe_df = probe_keys_df.join(
        word_sets_df.drop("home").hint("merge"), list(_LINE_KEY)
    ).alias("a")
    reference_df = word_sets_df.hint("merge").alias("b")
    join_condition = (
        _fields_equal("home") & _passes_filters(threshold) & is_later & is_similar
    )
    return probe_df.join(reference_df, join_condition, "semi")


def _fields_equal(name: str, field: Callable[[str], Column] = F.col) -> Column:
    return field(f"a.{name}") == field(f"b.{name}")
