"""Curate raw events: cast types, drop null ids and deduplicate.

Deduplication keeps the earliest ingested row. Ties are broken by event time and then by the raw
fields in order (ascending, nulls last), so every rerun keeps exactly the same row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.columns import concat_matching_labels
from eventweir.functions.times import parse_date, parse_instant
from eventweir.operators.ranking import min_row_per_key
from eventweir.operators.skew import (
    SALT_COL,
    SALT_BUCKETS_COL,
    find_hot_keys,
    find_duplicate_keys,
    salt_hot_keys,
)
from eventweir.schemas import RAW_FIELDS

# The id comes first because sorts compare a prefix of the first key, and file names share a prefix.
FILE_EVENT_KEY = ("event_id", "raw_file")
GLOBAL_DEDUP_KEYS = ("event_id",)

# The event's content, excluding its id and ingestion time.
PAYLOAD_COLUMNS = tuple(
    name for name in RAW_FIELDS if name not in ("event_id", "ingested_at")
)


def cast_event_types(raw: DataFrame) -> DataFrame:
    """Add `event_ts` and `ingested_ts` and cast `dt` to a date. Unparseable values become null."""
    return _with_timestamps(raw).withColumn("dt", parse_date("dt"))


def with_id(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_id").isNotNull())


def get_dedup_order_columns(
    raw: DataFrame, keys: Sequence[str], needed: Sequence[str] | None = None
) -> list[str]:
    """Return the columns used to rank duplicates, in priority order.

    Tie-breakers after the last `needed` column cannot affect any needed value, so they are pruned
    to avoid reading and shuffling them.
    """
    extra_cols = [name for name in raw.columns if name not in RAW_FIELDS]
    order_cols = [
        name
        for name in ("ingested_ts", "event_ts", *RAW_FIELDS, *extra_cols)
        if name not in keys
    ]
    if needed is None:
        return order_cols
    return order_cols[: 1 + max(order_cols.index(name) for name in needed)]


def select_dedup_candidates(
    raw: DataFrame,
    keys: Sequence[str],
    needed: Sequence[str] | None = None,
    **aggregates: Column
) -> DataFrame:
    """Like `deduplicate_events`, but keep `dt` as a string for ranking against later duplicates."""
    return min_row_per_key(
        _with_timestamps(raw),
        keys,
        get_dedup_order_columns(raw, keys, needed),
        **aggregates
    )


def deduplicate_events(
    raw: DataFrame,
    keys: Sequence[str],
    needed: Sequence[str] | None = None,
    **aggregates: Column
) -> DataFrame:
    """Return one typed row per key (including null keys), with `aggregates` over all its rows."""
    return select_dedup_candidates(raw, keys, needed, **aggregates).withColumn(
        "dt", parse_date("dt")
    )


def curate_events(
    raw: DataFrame,
    keys: Sequence[str] = FILE_EVENT_KEY,
    needed: Sequence[str] | None = None,
) -> DataFrame:
    """Drop null ids, cast types and deduplicate on `keys` (event id and file by default)."""
    return deduplicate_events(with_id(raw), keys, needed)


def dropped(raw: DataFrame, keys: Sequence[str] = FILE_EVENT_KEY) -> DataFrame:
    """Return the original rows that `curate_events` drops, each with its `reason`.

    Hot keys are salted and ranked within each bucket, then the top rows are ranked across buckets.
    The retained rows of all other keys, nearly all the input, are filtered out after one shuffle.
    """
    order_cols = [F.asc_nulls_last(name) for name in get_dedup_order_columns(raw, keys)]
    has_id = F.isnotnull("event_id")
    is_candidate = F.col("_leads")
    bucket_window = Window.partitionBy(*keys, SALT_COL).orderBy(*order_cols)
    candidate_window = Window.partitionBy(
        *keys, F.when(~is_candidate, F.col(SALT_COL))
    ).orderBy(*order_cols)
    reason = F.when(has_id, "duplicate").otherwise("null_event_id")
    return (
        salt_hot_keys(
            _with_timestamps(raw), find_hot_keys(raw, keys), keys, spread_by=raw.columns
        )
        .withColumn("_leads", has_id & (F.row_number().over(bucket_window) == 1))
        .filter(~is_candidate | (F.col(SALT_BUCKETS_COL) > 1))
        .withColumn(
            "_survives", is_candidate & (F.row_number().over(candidate_window) == 1)
        )
        .filter(~F.col("_survives"))
        .select(*raw.columns, reason.alias("reason"))
    )


def drop_causes(raw: DataFrame) -> DataFrame:
    """Count dropped rows by cause for each file that has any.

    For each id, duplicates that match in every field are `exact_copies`. Of the remaining rows,
    those that differ only in ingestion time are `resends`. All others but one are `conflicts`.
    """
    row_count, distinct_count, version_count = map(
        F.col, ("copies", "different", "versions")
    )
    has_id = F.isnotnull("event_id")
    cause_counts = {
        "null_ids": F.when(~has_id, row_count),
        "exact_copies": F.when(has_id, row_count - distinct_count),
        "resends": F.when(has_id, distinct_count - version_count),
        "conflicts": F.when(has_id, version_count - 1),
    }
    distinct_cols = {
        "different": [*PAYLOAD_COLUMNS, "ingested_at"],
        "versions": PAYLOAD_COLUMNS,
    }
    return (
        find_duplicate_keys(raw, FILE_EVENT_KEY, distinct_cols)
        .groupBy("raw_file")
        .agg(
            *[
                F.zeroifnull(F.sum(count)).alias(cause)
                for cause, count in cause_counts.items()
            ]
        )
        .filter(F.greatest(*cause_counts) > 0)
    )


def compact(raw: DataFrame) -> DataFrame:
    """Deduplicate across files, returning one typed row per id with `copies` and `file_count`."""
    deduped_per_file = select_dedup_candidates(
        with_id(raw), FILE_EVENT_KEY, copies=F.count("*")
    )
    aggregates = {"copies": F.sum("copies"), "file_count": F.count("*")}
    deduped = min_row_per_key(
        deduped_per_file,
        GLOBAL_DEDUP_KEYS,
        get_dedup_order_columns(raw, GLOBAL_DEDUP_KEYS),
        **aggregates
    )
    return deduped.withColumn("dt", parse_date("dt"))


def get_new_events(raw: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Return one typed row for each id in `raw` that is not in `existing_events`."""
    return curate_events(raw, GLOBAL_DEDUP_KEYS).join(
        existing_events.select("event_id"), "event_id", "anti"
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Classify each duplicated id by `kind`: exact duplicate, resend or payload conflict."""
    distinct_cols = {
        "file_count": ["raw_file"],
        "versions": PAYLOAD_COLUMNS,
        "arrivals": ["ingested_at"],
    }
    kind = F.when(F.col("versions") > 1, "conflict").when(
        F.col("arrivals") > 1, "resent"
    )
    return find_duplicate_keys(
        with_id(raw), GLOBAL_DEDUP_KEYS, distinct_cols, varying=PAYLOAD_COLUMNS
    ).select(
        "event_id",
        "copies",
        "file_count",
        "versions",
        concat_matching_labels({name: F.col(name) for name in PAYLOAD_COLUMNS}).alias(
            "differing_fields"
        ),
        kind.otherwise("exact").alias("kind"),
    )


def _with_timestamps(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {"event_ts": parse_instant("ts"), "ingested_ts": parse_instant("ingested_at")}
    )
