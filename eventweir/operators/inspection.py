"""Query the latest rows of each pipeline metadata table, with deterministic tie-breaking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.operators.ranking import top


def newest_runs(audit: DataFrame, count: int = 5) -> DataFrame:
    return top(audit, count, F.desc("started_at"), "run_id")


def newest_check_results(results: DataFrame, count: int = 20) -> DataFrame:
    tie_breakers = ["run_id", "check_name", "passed", F.asc_nulls_last("details")]
    return top(results, count, F.desc("created_at"), *tie_breakers)


def newest_stats(stats: DataFrame, count: int = 5) -> DataFrame:
    return top(stats, count, F.desc("created_at"), "run_id")


def newest_files(manifest: DataFrame, count: int = 5) -> DataFrame:
    return top(manifest, count, F.desc("processed_at"), "raw_file")
