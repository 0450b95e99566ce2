"""Table-driven data-quality rules that can be changed without a release.

A rule has a `check_name`, a `kind`, a `column_name`, an `allowed` list and `max_bad_pct`, the
maximum percentage of failing rows. Rules are joined to value counts rather than compiled into
expressions, so any number of rules needs only one scan. For pre-aggregated input, `weight` names
the column that holds the row counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.operators.profiling import value_counts
from eventweir.schemas import RAW_FIELDS
from eventweir.scratch import eager_checkpoint

NON_NULL, ALLOWED_VALUES, NO_DUPLICATES = KINDS = (
    "non_null",
    "allowed_values",
    "no_duplicates",
)


def evaluate_rules(
    df: DataFrame,
    rules: DataFrame,
    fields: Sequence[str] = RAW_FIELDS,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each rule with its `row_count`, `bad_count` and `outcome` (passed, failed or invalid).

    A rule is invalid if its kind is unknown or its column is not in `fields`. If `group_cols` is
    given, valid rules are evaluated per group; the grouping columns must not contain nulls.
    """
    kind, field = F.col("kind"), F.col("field_name")
    is_valid = (kind.isin(*KINDS) & field.isin(*fields)).eqNullSafe(True)
    rules = rules.withColumnRenamed("column_name", "field_name")
    allowed_values = rules.filter(is_valid & (kind == ALLOWED_VALUES)).select(
        "check_name",
        "field_name",
        F.explode(F.array_distinct("allowed")).alias("value"),
    )
    counts = _count_rule_field_values(
        rules.filter(is_valid), df, fields, group_cols, weight
    )
    counts = eager_checkpoint(
        _collapse_unlisted_values(counts, allowed_values, group_cols)
    )
    totals = counts.groupBy(*group_cols, "field_name").agg(
        *[F.sum(name).alias(name) for name in ("row_count", "_nulls", "_values")]
    )
    match_counts = (
        counts.join(allowed_values, ["field_name", "value"])
        .groupBy(*group_cols, "check_name")
        .agg(F.sum("row_count").alias("_matches"))
    )

    row_count = F.col("row_count")
    bad_count = (
        F.when(kind == NON_NULL, F.col("_nulls"))
        .when(kind == ALLOWED_VALUES, row_count - F.col("_nulls") - F.col("_matches"))
        .otherwise(row_count - F.col("_values"))
    )
    within_threshold = 100.0 * bad_count <= F.zeroifnull("max_bad_pct") * row_count
    outcome = (
        F.when(~is_valid, "invalid")
        .when(within_threshold, "passed")
        .otherwise("failed")
    )
    rules_with_totals = (
        rules.filter(is_valid).join(totals, "field_name")
        if group_cols
        else rules.join(totals, "field_name", "left")
    )
    return (
        rules_with_totals.join(match_counts, [*group_cols, "check_name"], "left")
        .fillna(0, ["row_count", "_nulls", "_values", "_matches"])
        .select(
            *group_cols,
            *rules.columns,
            row_count,
            F.when(is_valid, bad_count).alias("bad_count"),
            outcome.alias("outcome"),
        )
    )


def learn_allowed_values(
    df: DataFrame,
    fields: Sequence[str],
    min_pct: float = 1.0,
    weight: str | None = None,
) -> DataFrame:
    """Infer one rule per field, allowing values in at least `min_pct` percent of its non-null rows.

    Each list therefore has at most ``100 / min_pct`` values, and is empty if no value qualifies.
    """
    if min_pct <= 0:
        raise ValueError("min_pct must be positive, or the lists would have no bound")
    counts = eager_checkpoint(
        value_counts(df, fields, weight=weight).filter(F.isnotnull("value"))
    )
    totals = counts.groupBy("field_name").agg(F.sum("row_count").alias("_total"))
    allowed_values = (
        counts.join(F.broadcast(totals), "field_name")
        .filter(100.0 * F.col("row_count") >= min_pct * F.col("_total"))
        .groupBy("field_name")
        .agg(F.sort_array(F.collect_list("value")).alias("allowed"))
    )
    fields_df = df.sparkSession.tvf.explode(F.lit(list(fields))).toDF("field_name")
    return fields_df.join(allowed_values, "field_name", "left").select(
        F.concat(F.lit("learned_"), "field_name").alias("check_name"),
        F.lit(ALLOWED_VALUES).alias("kind"),
        F.col("field_name").alias("column_name"),
        F.coalesce("allowed", F.array().cast("array<string>")).alias("allowed"),
        F.lit(0.0).alias("max_bad_pct"),
    )


def _count_rule_field_values(
    rules: DataFrame,
    df: DataFrame,
    fields: Sequence[str],
    group_cols: Sequence[str],
    weight: str | None,
) -> DataFrame:
    """Compute `value_counts` for the fields referenced by `rules`. Other fields are not read."""
    needs_values = F.bool_or(F.col("kind") != NON_NULL)
    # Collects at most one row per field to the driver.
    needs_values_by_field = dict(
        rules.groupBy("field_name").agg(needs_values).collect()
    )
    # For fields with only null checks, replace non-null values with a constant to reduce shuffle.
    masked_cols = {
        name: F.when(F.col(name).isNotNull(), "")
        for name in fields
        if not needs_values_by_field.get(name)
    }
    return value_counts(
        df.withColumns(masked_cols),
        sorted(needs_values_by_field) or fields[:1],
        group_cols,
        weight,
    )


def _collapse_unlisted_values(
    counts: DataFrame, allowed_values: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate counts per field and value, collapsing values not listed by any rule into null."""
    listed_values = allowed_values.select(
        "field_name", "value", F.col("value").alias("_listed")
    ).distinct()
    return (
        counts.join(listed_values, ["field_name", "value"], "left")
        .groupBy(*group_cols, "field_name", "_listed")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("row_count"))).alias("_nulls"),
            F.count("*").alias("_values"),
        )
        .withColumnRenamed("_listed", "value")
    )
