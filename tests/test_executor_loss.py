"""Tests that simulate executor loss by dropping all shuffle output and cached data mid-job."""

import pytest
from pyspark.sql import functions as F

from eventweir.operators.ranking import add_running_aggregates
from eventweir.plans import daily_runs
from eventweir.sources.keyed import ParquetTable
from tests.definitions import UNCHECKED_COLUMNS
from tests.support import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    context = spark.sparkContext._jsc.sc()
    spark_env = context.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_info in context.getRDDStorageInfo():
        spark_env.blockManager().master().removeRdd(rdd_info.id(), True)


def test_transform_job_recovers_from_executor_loss(spark, data_root, monkeypatch):
    original_upsert = ParquetTable.upsert

    def upsert_with_executor_loss(table, rows):
        original_upsert(table, rows)
        simulate_executor_loss(spark)

    monkeypatch.setattr(ParquetTable, "upsert", upsert_with_executor_loss)
    plan = daily_runs.transform_events_job
    data_dir = f"{data_root}/sf0.001"
    result_df = plan(spark, data_dir).drop(*UNCHECKED_COLUMNS[plan])
    assert_matches_sql(result_df, data_dir, daily_runs.RUN_ROW_COUNTS_SQL)


@pytest.mark.usefixtures("as_if_large")
def test_sampled_range_bounds_are_stable_after_executor_loss(spark):
    numbered_df = add_running_aggregates(
        spark.range(20_000), [], ["id"], sums={"rows": F.lit(1)}
    )
    expected = [(i, i + 1, 20_000) for i in range(20_000)]
    assert sorted(numbered_df.collect()) == expected
    simulate_executor_loss(spark)
    assert sorted(numbered_df.collect()) == expected
