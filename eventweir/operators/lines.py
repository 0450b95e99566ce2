"""Inspect raw JSON lines before permissive parsing turns invalid data into nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions import json_text
from eventweir.functions.columns import pushdown_barrier
from eventweir.operators.skew import join_lookup_table
from eventweir.schemas import RAW_FIELDS
from eventweir.scratch import eager_checkpoint

_ID_FIELDS_SCHEMA = "array<struct<event_id string, user_id variant>>"


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based, per-file `line_no` to the output of `LandingFolder.lines`.

    Only the splits are sorted. A line's number comes from the line counts of earlier splits and its
    position in its own split, so a large file is never fully sorted or read by a single task.
    """
    # Positions depend on how the files were split, so checkpoint them before reading them twice.
    lines = eager_checkpoint(lines)
    split_size = F.col("size")
    first_position = F.col("first_position")
    lines_before = (
        F.sum(split_size).over(Window.partitionBy("raw_file").orderBy("split"))
        - split_size
    )
    offsets = (
        lines.groupBy("raw_file", "split")
        .agg(F.count("*").alias("size"), F.min("position").alias("first_position"))
        .select("split", (lines_before + 1 - first_position).alias("offset"))
    )
    line_no = F.col("position") + F.col("offset")
    return join_lookup_table(lines, offsets, ["split"]).select(
        "raw_file", line_no.alias("line_no"), "line"
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return rows whose `line` loses data when parsed, each with the first matching `reason`."""
    line, parsed = F.col("line"), F.col("_parsed")
    events = parsed["value"]
    json_array = F.when(json_text.starts_with_bracket(line, "["), line).otherwise(
        F.concat(F.lit("["), line, F.lit("]"))
    )
    reason = (
        F.when(~json_text.is_valid_json(line, parsed), "malformed")
        .when(events.isNull() | F.exists(events, F.isnull), "not_object")
        .when(
            F.exists(events, lambda event: event["event_id"].isNull()),
            "missing_event_id",
        )
        .when(F.exists(events, _has_bad_user_id), "bad_user_id")
    )
    return (
        lines.filter(~json_text.is_blank(line))
        .withColumn("_parsed", json_text.parse_json_line(json_array, _ID_FIELDS_SCHEMA))
        .select(*lines.columns, pushdown_barrier(reason).alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def detect_schema_drift(
    lines: DataFrame, file_listing: DataFrame, known_fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Report counts and the first run date of each top-level field and type in JSON object lines."""
    line, shape = F.col("line"), F.col("shape")
    is_valid = json_text.is_valid_json(
        shape, json_text.parse_json_line(shape, "struct<event_id string>")
    )
    field_counts_per_file = (
        lines.filter(json_text.starts_with_bracket(line, "{"))
        .groupBy("raw_file", json_text.shape(line).alias("shape"))
        .count()
        .select(
            "raw_file",
            "count",
            F.inline(F.when(is_valid, json_text.top_level_field_types(shape))),
        )
        .groupBy("raw_file", "field_name", "json_type")
        .agg(F.sum("count").alias("line_count"))
    )
    return (
        field_counts_per_file.join(
            file_listing.select("raw_file", "run_dt"), "raw_file", "left"
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.col("field_name").isin(*known_fields).alias("in_schema"),
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("file_count"),
            F.min("run_dt").alias("first_run_dt"),
        )
    )


def _has_bad_user_id(event: Column) -> Column:
    """Check whether `user_id` is neither a 64-bit integer nor null.

    A variant is BIGINT only if it was written as an in-range integer. VOID represents JSON null.
    """
    return ~F.schema_of_variant(event["user_id"]).isin("BIGINT", "VOID")
