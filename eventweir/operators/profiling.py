"""Profile raw events and trace the sources of data quality issues.

All operators use partial aggregation before the shuffle, so skew in files, dates or values adds
no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.columns import pushdown_barrier, is_not_in
from eventweir.functions.times import parse_date, parse_instant, utc_date
from eventweir.operators.skew import null_safe_left_join
from eventweir.schemas import EVENT_TYPES
from eventweir.scratch import eager_checkpoint


def value_counts(
    df: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count rows per `field_name` and `value` (cast to string), including nulls.

    If `df` is pre-aggregated, `weight` names the column that holds each row's count.
    """
    string_cols = [F.col(name).cast("string") for name in fields]
    row_weight = F.col(weight) if weight else F.lit(1)
    return (
        df.select(*by, *string_cols, row_weight.alias("row_count"))
        .unpivot([*by, "row_count"], list(fields), "field_name", "value")
        .groupBy(*by, "field_name", "value")
        .agg(F.sum("row_count").alias("row_count"))
    )


def column_profile(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute null, empty and distinct counts, maximum length and most frequent value per field."""
    value, count = F.col("value"), F.col("row_count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        value_counts(df, fields, by)
        .groupBy(*by, "field_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
    )


def count_parse_failures(raw: DataFrame) -> DataFrame:
    """Count missing and unparseable values per file and date/time field, with an `example`."""
    parsers = {"ts": parse_instant, "ingested_at": parse_instant, "dt": parse_date}
    # Valid values collapse into one group per file, so the string `min` only sees invalid values.
    pattern_counts = raw.groupBy(
        "raw_file",
        *[F.isnull(name).alias(f"{name}_missing") for name in parsers],
        *[
            F.when(parse(name).isNull(), F.col(name)).alias(name)
            for name, parse in parsers.items()
        ],
    ).count()
    count = F.col("count")
    field_stats = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.sum(count).alias("row_count"),
            F.sum(F.when(F.col(f"{name}_missing"), count).otherwise(0)).alias(
                "missing"
            ),
            F.sum(F.when(F.isnotnull(name), count).otherwise(0)).alias("unreadable"),
            F.min(name).alias("example"),
        )
        for name in parsers
    ]
    file_stats = pattern_counts.groupBy("raw_file").agg(
        F.array(*field_stats).alias("fields")
    )
    return file_stats.select("raw_file", F.inline("fields"))


def find_disallowed_values(
    raw: DataFrame, column: str = "event_type", allowed: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Return each value not in `allowed`, with its row count, file count and run date range."""
    return (
        raw.filter(is_not_in(column, allowed))
        .groupBy(column)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("raw_file").alias("file_count"),
            F.min("run_dt").alias("first_run_dt"),
            F.max("run_dt").alias("last_run_dt"),
        )
    )


def count_defects_by_segment(raw: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Count rows with each defect per segment, along with the percentage that have any defect."""
    defect_conditions = {
        "null_user": F.isnull("user_id"),
        "null_id": F.isnull("event_id"),
        "bad_type": is_not_in("event_type", EVENT_TYPES),
        "bad_time": parse_instant("ts").isNull(),
    }
    return (
        raw.withColumns(defect_conditions)
        .groupBy(*segment_cols)
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(name).alias(name) for name in defect_conditions],
            (100.0 * F.count_if(F.greatest(*defect_conditions)) / F.count("*")).alias(
                "defect_pct"
            ),
        )
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Count rows by run date and arrival delay, in days since the event date."""
    days_late = F.datediff("run_dt", parse_date("dt")).alias("days_late")
    counts = raw.groupBy("run_dt", days_late).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("raw_file").alias("file_count"),
    )
    # Each window partition holds only one row per calendar day.
    total_rows = F.sum("row_count").over(Window.partitionBy("run_dt"))
    return counts.withColumn("share", F.col("row_count") / total_rows)


def find_date_mismatches(raw: DataFrame) -> DataFrame:
    """Count rows and events whose `dt` differs from the UTC date of `ts`, grouped by both dates."""
    return (
        raw.select(
            "event_id", "dt", pushdown_barrier(parse_instant("ts")).alias("event_ts")
        )
        .withColumn("dt", pushdown_barrier(parse_date("dt")))
        .withColumn("ts_date", utc_date("event_ts"))
        .filter(F.col("dt") != F.col("ts_date"))
        .groupBy("dt", "ts_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_count"),
        )
    )


def compute_distribution_drift(
    raw: DataFrame, column: str = "event_type", lookback_days: int = 7
) -> DataFrame:
    """Compute each file's total variation `distance` from the preceding days' value distribution.

    Both distributions sum to 1, so the distance equals the sum of the positive differences between
    file and baseline shares. Values that appear only in the baseline can therefore be omitted.
    """
    value_count = F.col("rows")
    counts = eager_checkpoint(
        raw.groupBy("run_dt", "raw_file", column).agg(F.count("*").alias("rows"))
    )
    following_days = F.explode(
        F.sequence(F.date_add("run_dt", 1), F.date_add("run_dt", lookback_days))
    )
    baseline = (
        counts.groupBy("run_dt", column)
        .agg(F.sum(value_count).alias("rows"))
        .select(following_days.alias("run_dt"), column, value_count)
    )
    baseline_counts = baseline.groupBy("run_dt", column).agg(
        F.sum(value_count).alias("usual_rows")
    )
    baseline_totals = baseline.groupBy("run_dt").agg(
        F.sum(value_count).alias("baseline_rows")
    )
    file_totals = counts.groupBy("run_dt", "raw_file").agg(
        F.sum(value_count).alias("row_count")
    )

    share_diff = value_count / F.col("row_count") - F.zeroifnull("usual_rows") / F.col(
        "baseline_rows"
    )
    distance = F.least(F.sum(F.greatest(share_diff, F.lit(0.0))), F.lit(1.0))
    return (
        null_safe_left_join(counts, baseline_counts, ["run_dt", column])
        .join(file_totals, ["run_dt", "raw_file"])
        .join(baseline_totals, "run_dt", "left")
        .groupBy("run_dt", "raw_file", "row_count", "baseline_rows")
        .agg(F.when(F.isnotnull("baseline_rows"), distance).alias("distance"))
        .fillna({"baseline_rows": 0})
    )
