"""Plans that build curated stores and report on dropped, duplicate and quarantined rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.operators import curation, horizons
from eventweir.operators.manifest import split_by_manifest
from eventweir.operators.quality import EVENT_SUITE
from eventweir.plans import sql_fragments as sql
from eventweir.schemas import BIGINT, BOOLEAN, RAW_FIELDS, TYPED_EVENT, extend_schema
from eventweir.scratch import new_scratch_path
from eventweir.sources.partitioned import ROWS_PER_FILE, PartitionedStore
from eventweir.sources.tables import load

HORIZON_HOURS = (1, 6, 24, 72, 168, 720)


def curated_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_folder: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Curate the raw events, overwrite their run date partitions and return the stored rows.

    The store has one typed row per source file and event id. Each event keeps its own `dt`
    regardless of its `run_dt` partition. Each partition is written as `files_per_folder` files,
    which defaults to four or one per `rows_per_file` rows, whichever is greater.
    """
    raw_df = load(spark, data_dir, "raw_events")
    path = output or new_scratch_path(spark, "curated")
    store = PartitionedStore(spark, path, TYPED_EVENT, ("run_dt",))
    # Only one row per run date is collected to the driver.
    counts_by_date = dict(raw_df.groupBy("run_dt").agg(F.count("event_id")).collect())
    row_counts = {(run_dt,): count for run_dt, count in counts_by_date.items()}
    store.replace(
        curation.curate_events(raw_df),
        "event_id",
        files_per_folder,
        row_counts,
        rows_per_file,
    )
    for run_dt in [run_dt for run_dt, count in counts_by_date.items() if not count]:
        store.replace_with_nothing(store.folder(run_dt))
    return store.read().select(
        "raw_file", "run_dt", *RAW_FIELDS, "event_ts", "ingested_ts"
    )


CURATED_EVENTS_SQL = f"""
SELECT raw_file, run_dt, {sql.FIELDS}, event_ts, ingested_ts FROM {sql.CURATED}
"""


def compact_by_event_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate events by id across all files and write them partitioned by event date.

    Late and redelivered events are stored once, in their event date's partition. Events without a
    parseable date go to a separate partition.
    """
    schema = extend_schema(TYPED_EVENT, copies=BIGINT, file_count=BIGINT)
    store = PartitionedStore(
        spark, output or new_scratch_path(spark, "compacted"), schema, ("dt",)
    )
    store.create(curation.compact(load(spark, data_dir, "raw_events")))
    return store.read().select(
        "event_id",
        "dt",
        "event_ts",
        "user_id",
        "event_type",
        "raw_file",
        "copies",
        "file_count",
    )


COMPACTED_EVENTS_SQL = f"""
SELECT event_id, dt, event_ts, user_id, event_type, raw_file, copies, file_count
FROM {sql.curated("raw_events", "event_id")}
JOIN (SELECT event_id, count(*) AS copies, count(DISTINCT raw_file) AS file_count
      FROM raw_events GROUP BY ALL) USING (event_id)
"""


def merge_new_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new event ids from pending files into a store of processed events and return it.

    The merge is insert-only and reads only the event ids from the target.
    """
    processed_df, pending_df = split_by_manifest(
        load(spark, data_dir, "raw_events"), load(spark, data_dir, "processed_files")
    )
    schema = extend_schema(TYPED_EVENT, inserted=BOOLEAN)
    store = PartitionedStore(
        spark, output or new_scratch_path(spark, "merged"), schema, ("run_dt",)
    )
    for source_df, inserted in ((processed_df, False), (pending_df, True)):
        new_events_df = curation.get_new_events(source_df, store.read())
        store.append(new_events_df.withColumn("inserted", F.lit(inserted)))
    return store.read().select(
        "event_id", "raw_file", "dt", "event_ts", "user_id", "event_type", "inserted"
    )


_EVENTS_WITH_INSERT_FLAG = f"(SELECT *, {sql.IS_PENDING} AS inserted FROM raw_events)"
MERGED_EVENTS_SQL = f"""
SELECT event_id, raw_file, dt, event_ts, user_id, event_type, inserted
FROM {sql.curated(_EVENTS_WITH_INSERT_FLAG, "event_id, inserted")}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY inserted) = 1
"""


def dropped_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows dropped by curation, with the reason, partitioned by run date.

    `reason` is null_event_id or duplicate. Dropped and curated rows add up to the input, so these
    rows account for each file's drop rate.
    """
    dropped_df = curation.dropped(load(spark, data_dir, "raw_events"))
    path = output or new_scratch_path(spark, "dropped")
    store = PartitionedStore(spark, path, dropped_df.schema, ("run_dt",), writers=16)
    store.create(dropped_df)
    return store.read().select("raw_file", "run_dt", *RAW_FIELDS, "reason")


DROPPED_ROWS_SQL = f"""
SELECT raw_file, run_dt, {sql.FIELDS},
       CASE WHEN event_id IS NULL THEN 'null_event_id' ELSE 'duplicate' END AS reason
FROM {sql.rank_duplicates("raw_events")} WHERE event_id IS NULL OR copy_no > 1
"""


def drop_causes_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's dropped rows by cause: null ids, exact duplicates, resends or conflicts.

    Exact duplicates and resends are harmless producer retries. The other two causes lose data.
    """
    return curation.drop_causes(load(spark, data_dir, "raw_events"))


DROP_CAUSES_SQL = f"""
SELECT raw_file, input_rows - with_id AS null_ids, with_id - different AS exact_copies,
       different - versions AS resends, versions - ids AS conflicts
FROM (SELECT raw_file, count(*) AS input_rows, count(event_id) AS with_id,
             count(DISTINCT ({sql.FIELDS})) FILTER (event_id IS NOT NULL) AS different,
             count(DISTINCT (event_id, {", ".join(curation.PAYLOAD_COLUMNS)}))
                 FILTER (event_id IS NOT NULL) AS versions,
             count(DISTINCT event_id) AS ids
      FROM raw_events GROUP BY raw_file)
WHERE ids < input_rows
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate event ids as exact duplicates, resends or conflicts.

    The result has one row per duplicated id. Which record is kept matters only when `kind` is
    conflict, in which case `differing_fields` lists the conflicting columns.
    """
    return curation.duplicate_conflicts(load(spark, data_dir, "raw_events"))


_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in curation.PAYLOAD_COLUMNS
)
DUPLICATE_CONFLICTS_SQL = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT raw_file) AS file_count,
       count(DISTINCT ({", ".join(curation.PAYLOAD_COLUMNS)})) AS versions,
       concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_fields,
       CASE WHEN versions > 1 THEN 'conflict' WHEN count(DISTINCT [ingested_at]) > 1 THEN 'resent'
            ELSE 'exact' END AS kind
FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""


def dedup_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate ids each dedup horizon catches, to size streaming state retention."""
    return horizons.evaluate_dedup_horizons(
        load(spark, data_dir, "raw_events"), HORIZON_HOURS
    )


DEDUP_HORIZONS_SQL = f"""
WITH arrivals AS (
    SELECT event_id, run_dt, epoch_us(CASE WHEN ingested_ts < run_dt + 2 THEN ingested_ts
                                           ELSE run_dt::TIMESTAMP END) AS arrived
    FROM {sql.TYPED} WHERE event_id IS NOT NULL
), clocks AS (
    SELECT run_dt, coalesce(max(max(arrived)) OVER (
        ORDER BY run_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS clock
    FROM arrivals GROUP BY run_dt
), judged AS (
    SELECT *, greatest(0, clock - horizon_hours * 3600000000) AS watermark
    FROM arrivals JOIN clocks USING (run_dt), unnest({list(HORIZON_HOURS)}) horizons(horizon_hours)
), ids AS (
    SELECT horizon_hours, bool_or(arrived <= watermark) AS late,
           coalesce(max(watermark) FILTER (arrived > watermark) - horizon_hours * 3600000000
                    >= first(arrived ORDER BY run_dt, arrived DESC) FILTER (arrived > watermark),
                    false) AS twice
    FROM judged GROUP BY event_id, horizon_hours HAVING count(*) > 1
)
SELECT horizon_hours, count(*) FILTER (NOT twice AND NOT late) AS caught_ids,
       count(*) FILTER (twice) AS accepted_twice_ids,
       count(*) FILTER (late AND NOT twice) AS late_ids, caught_ids / count(*) AS caught_share
FROM ids GROUP BY horizon_hours
"""


def quarantine_failing_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row to ``verdict=clean`` or ``verdict=quarantine``, and return the latter.

    `failed_checks` lists what is wrong with a row. Unlike curation, this keeps no copy of an id
    that repeats within its file.
    """
    flagged_df = EVENT_SUITE.flag(load(spark, data_dir, "raw_events"), by=["raw_file"])
    verdict = F.when(F.col("failed_checks") == "", "clean").otherwise("quarantine")
    routed_df = flagged_df.withColumn("verdict", verdict)
    path = output or new_scratch_path(spark, "checked-rows")
    store = PartitionedStore(spark, path, routed_df.schema, ("verdict",))
    store.create(routed_df, rebalance=False)
    quarantined_df = store.read([store.folder("quarantine")])
    return quarantined_df.select("raw_file", "run_dt", *RAW_FIELDS, "failed_checks")


FAILING_ROWS_SQL = f"""
SELECT raw_file, run_dt, {sql.FIELDS}, concat_ws(',',
    CASE WHEN user_id IS NULL THEN 'non_null_user_id' END,
    CASE WHEN event_id IS NULL THEN 'non_null_event_id' END,
    CASE WHEN {sql.IS_INVALID_TYPE} THEN 'allowed_event_type' END,
    CASE WHEN count(event_id) OVER (PARTITION BY raw_file, event_id) > 1
         THEN 'no_duplicate_event_id' END) AS failed_checks
FROM raw_events QUALIFY failed_checks <> ''
"""
