"""Data quality checks and profiling for raw events and other tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.operators import constraints, profiling, rules
from eventweir.operators.curation import cast_event_types
from eventweir.operators.manifest import split_by_manifest
from eventweir.operators.quality import CONSISTENCY_SUITE, DROP_RATE_CHECK, EVENT_SUITE
from eventweir.plans import sql_fragments as sql
from eventweir.schemas import RAW_FIELDS
from eventweir.scratch import eager_checkpoint, new_scratch_path
from eventweir.sources.tables import load, saved

LEARNED_FIELDS = ("event_type", "device", "country")


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standard checks on all raw events and return each result and message.

    The checks count null user IDs, null event IDs, unknown event types and duplicate IDs, and
    measure the curation drop rate. Failed checks are returned as rows and never raise.
    """
    results = EVENT_SUITE.run(load(spark, data_dir, "raw_events"))
    return results.select("check_no", "check_name", "passed", "observed", "details")


QUALITY_SUITE_SQL = f"""
SELECT check_no, check_name, passed, observed, details
FROM {sql.check_rows(f"(SELECT {sql.check_aggregates()} FROM raw_events)")}
"""


def quality_suite_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standard checks per raw file in a single pass."""
    results = EVENT_SUITE.run(load(spark, data_dir, "raw_events"), by=["raw_file"])
    return results.select("raw_file", "check_name", "passed", "observed", "input_rows")


CHECKS_PER_FILE_SQL = f"""
SELECT raw_file, check_name, passed, observed, input_rows
FROM {sql.check_rows(f"(SELECT raw_file, {sql.check_aggregates()} FROM raw_events GROUP BY ALL)")}
"""


def quality_suite_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the suite on the events table, which is not curated and so has no drop rate check."""
    results = EVENT_SUITE.without(DROP_RATE_CHECK).run(load(spark, data_dir, "events"))
    return results.select("check_no", "check_name", "passed", "bad_count", "details")


EVENTS_TABLE_CHECKS_SQL = f"""
SELECT check_no, check_name, passed, observed::BIGINT AS bad_count, details
FROM {sql.check_rows(f"(SELECT {sql.check_aggregates()} FROM events)")} WHERE check_no < 5
"""


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with inconsistent fields (e.g. from clock skew) per run date."""
    results = CONSISTENCY_SUITE.run(
        cast_event_types(load(spark, data_dir, "raw_events")), by=["run_dt"]
    )
    return results.select("run_dt", "check_name", "passed", "bad_count", "input_rows")


CONSISTENCY_CHECKS_SQL = f"""
SELECT run_dt, check_name, count(*) FILTER (fails) = 0 AS passed,
       count(*) FILTER (fails) AS bad_count, count(*) AS input_rows
FROM (SELECT run_dt,
             unnest(['ingested_after_event', 'dated_before_delivery', 'session_of_own_user'])
                 AS check_name,
             unnest([ingested_ts < event_ts, dt > run_dt + 1,
                     session_id NOT LIKE user_id || '-%']) AS fails
      FROM {sql.TYPED})
GROUP BY ALL
"""


def rule_driven_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule in check_rules against all raw events.

    A rule with an unknown kind or column is reported as invalid, and the others still run.
    """
    outcomes = rules.evaluate_rules(
        load(spark, data_dir, "raw_events"), load(spark, data_dir, "check_rules")
    )
    return outcomes.select("check_name", "bad_count", "outcome")


RULE_OUTCOMES_SQL = f"""
WITH counted AS (
    SELECT check_name, max_bad_pct, count(field_name) AS row_count,
           CASE WHEN column_name IN {RAW_FIELDS} THEN CASE kind
               WHEN 'non_null' THEN count(field_name) - count(value)
               WHEN 'allowed_values'
                   THEN count(value) FILTER (NOT coalesce(list_contains(allowed, value), false))
               WHEN 'no_duplicates'
                   THEN count(field_name) - count(DISTINCT [value]) FILTER (field_name IS NOT NULL)
           END END AS bad_count
    FROM check_rules
    LEFT JOIN {sql.unpivot_fields("raw_events", "raw_file")} ON field_name = column_name
    GROUP BY check_name, kind, column_name, max_bad_pct
)
SELECT check_name, bad_count,
       CASE WHEN bad_count IS NULL THEN 'invalid'
            WHEN 100 * bad_count <= coalesce(max_bad_pct, 0) * row_count THEN 'passed'
            ELSE 'failed' END AS outcome
FROM counted
"""


def learned_allowed_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn allowed values from processed files, store them as rules, and check pending files.

    A value is allowed if it accounts for at least 1% of its field's non-null values. Returns one
    row per pending file and field. The stored rules use the check_rules schema.
    """
    raw_events = load(spark, data_dir, "raw_events")
    counts = eager_checkpoint(raw_events.groupBy("raw_file", *LEARNED_FIELDS).count())
    processed, pending = split_by_manifest(
        counts, load(spark, data_dir, "processed_files")
    )
    learned_rules = rules.learn_allowed_values(
        processed, LEARNED_FIELDS, weight="count"
    )
    stored_rules = saved(
        learned_rules, output or new_scratch_path(spark, "learned-rules")
    )
    return rules.evaluate_rules(
        pending, stored_rules, LEARNED_FIELDS, ["raw_file"], "count"
    ).select(
        "raw_file",
        "field_name",
        F.size("allowed").cast("bigint").alias("allowed_count"),
        "row_count",
        "bad_count",
        (F.col("outcome") == "passed").alias("passed"),
    )


LEARNED_VALUE_CHECKS_SQL = f"""
WITH cells AS (FROM {sql.unpivot_fields("raw_events", "raw_file", LEARNED_FIELDS)}),
learned AS (
    SELECT field_name, value AS allowed FROM cells WHERE value IS NOT NULL AND NOT ({sql.IS_PENDING})
    GROUP BY field_name, value
    QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY field_name)
)
SELECT raw_file, cells.field_name,
       (SELECT count(*) FROM learned WHERE field_name = cells.field_name) AS allowed_count,
       count(*) AS row_count, count(value) - count(allowed) AS bad_count, bad_count = 0 AS passed
FROM cells LEFT JOIN learned ON learned.field_name = cells.field_name AND allowed = value
WHERE {sql.IS_PENDING} GROUP BY raw_file, cells.field_name
"""


def disallowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disallowed event types with their counts and first and last run dates."""
    return profiling.find_disallowed_values(load(spark, data_dir, "raw_events"))


DISALLOWED_VALUES_SQL = f"""
SELECT event_type, count(*) AS row_count, count(DISTINCT raw_file) AS file_count,
       min(run_dt) AS first_run_dt, max(run_dt) AS last_run_dt
FROM raw_events WHERE {sql.IS_INVALID_TYPE} GROUP BY ALL
"""


def composite_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate composite keys in lineitem."""
    lineitem = load(spark, data_dir, "lineitem")
    return constraints.find_key_violations(lineitem, ["l_orderkey", "l_linenumber"])


KEY_VIOLATIONS_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS row_count,
       CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'null_key'
            ELSE 'duplicate_key' END AS violation
FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1 OR violation = 'null_key'
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field per run date.

    Reports null, empty and distinct counts, the maximum length and the most frequent value. All
    statistics are exact and computed on the unparsed strings.
    """
    return profiling.column_profile(
        load(spark, data_dir, "raw_events"), RAW_FIELDS, ["run_dt"]
    )


COLUMN_PROFILE_SQL = f"""
SELECT run_dt, field_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY run_dt, field_name, value) AS frequency
      FROM {sql.unpivot_fields("raw_events", "run_dt")})
GROUP BY ALL
"""


def event_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each file's event type distribution against the preceding week.

    `distance` is the total variation distance: 0 for identical distributions and 1 for disjoint
    ones. It is null if nothing was delivered in the baseline week.
    """
    return profiling.compute_distribution_drift(load(spark, data_dir, "raw_events"))


MIX_DRIFT_SQL = """
WITH counts AS (SELECT run_dt, raw_file, event_type, count(*) AS n FROM raw_events GROUP BY ALL),
sides AS (
    SELECT run_dt, raw_file, event_type, n AS own, 0 AS usual FROM counts
    UNION ALL
    SELECT file.run_dt, file.raw_file, event_type, 0, n
    FROM (SELECT DISTINCT run_dt, raw_file FROM counts) file
    JOIN counts ON file.run_dt - counts.run_dt BETWEEN 1 AND 7
), mixes AS (
    SELECT run_dt, raw_file, sum(own) AS own_rows, sum(usual) AS usual_rows,
           (sum(sum(own)) OVER file)::BIGINT AS row_count,
           (sum(sum(usual)) OVER file)::BIGINT AS baseline_rows
    FROM sides GROUP BY run_dt, raw_file, event_type WINDOW file AS (PARTITION BY run_dt, raw_file)
)
SELECT run_dt, raw_file, row_count, baseline_rows,
       sum(abs(own_rows / row_count - usual_rows / nullif(baseline_rows, 0))) / 2 AS distance
FROM mixes GROUP BY run_dt, raw_file, row_count, baseline_rows
"""


def defects_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defective events by device and country."""
    return profiling.count_defects_by_segment(
        load(spark, data_dir, "raw_events"), ["device", "country"]
    )


SEGMENT_DEFECTS_SQL = f"""
SELECT device, country, count(*) AS row_count, count(*) - count(user_id) AS null_user,
       count(*) - count(event_id) AS null_id, count(*) FILTER ({sql.IS_INVALID_TYPE}) AS bad_type,
       count(*) - count(event_ts) AS bad_time,
       100 * count(*) FILTER (user_id IS NULL OR event_id IS NULL OR {sql.IS_INVALID_TYPE}
                              OR event_ts IS NULL) / count(*) AS defect_pct
FROM {sql.TYPED} GROUP BY ALL
"""
