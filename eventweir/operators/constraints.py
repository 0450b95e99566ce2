"""Validate primary key and NOT NULL constraints on storage that does not enforce them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.columns import any_null, explode_records
from eventweir.schemas import TableSpec


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with `row_count` and `violation`."""
    violation = F.when(any_null(keys), "null_key").when(
        F.col("row_count") > 1, "duplicate_key"
    )
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .withColumn("violation", violation)
        .filter(F.col("violation").isNotNull())
    )


def build_constraint_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per table constraint, with the number of rows a database would reject."""
    key_counts = df.groupBy(*spec.key).agg(
        F.count("*").alias("_copies"),
        *[
            F.count_if(F.col(name).isNull()).alias(f"_null_{name}")
            for name in spec.required
        ],
    )
    violation_counts = {
        ("primary_key", ",".join(spec.key)): F.sum(F.col("_copies") - 1)
    }
    violation_counts |= {
        ("not_null", name): F.sum(f"_null_{name}") for name in spec.required
    }
    totals = key_counts.agg(
        F.zeroifnull(F.sum("_copies")).alias("row_count"),
        F.array(*[F.zeroifnull(count) for count in violation_counts.values()]).alias(
            "_refused"
        ),
    )
    constraints = explode_records(
        {
            "kind": F.lit(kind),
            "column_names": F.lit(names),
            "bad_count": F.col("_refused")[index],
        }
        for index, (kind, names) in enumerate(violation_counts)
    )
    report = totals.select(
        F.lit(spec.name).alias("table_name"), constraints, "row_count"
    )
    return report.withColumn("passed", F.col("bad_count") == 0)
