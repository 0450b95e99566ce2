from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from eventweir import scratch
from eventweir.schemas import (
    BIGINT,
    CHECK_RESULT,
    DAILY_METRICS,
    QUALITY_RESULTS,
    struct,
)
from eventweir.sources.keyed import ParquetTable
from eventweir.sources.partitioned import PartitionedStore
from eventweir.sources.tables import create_literal_df
from tests.support import MAY_1, configured, rows


def make_daily_metrics_df(spark, *event_counts):
    records = [
        {"dt": MAY_1, "event_type": event_type, "cnt": cnt}
        for event_type, cnt in event_counts
    ]
    return create_literal_df(spark, records, DAILY_METRICS.schema)


def content(table) -> list[tuple]:
    return rows(table.read(), "event_type", "cnt")


def test_compaction_preserves_rows_and_earlier_snapshots(spark, tmp_path):
    table = ParquetTable(spark, DAILY_METRICS, str(tmp_path))
    table.upsert(make_daily_metrics_df(spark, ("view", 1)))
    snapshot_df = table.read()
    table.upsert(make_daily_metrics_df(spark, ("view", 2), ("vote", 3)))
    table.compact(beyond=1)
    assert content(table) == [("view", 2), ("vote", 3)]
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 1
    assert rows(snapshot_df, "cnt") == [(1,)]


def test_table_works_with_success_markers_disabled(spark, tmp_path):
    table = ParquetTable(spark, DAILY_METRICS, str(tmp_path))
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        table.replace(make_daily_metrics_df(spark, ("view", 1)))
    assert content(table) == [("view", 1)]


def test_files_per_partition_scale_with_row_count_unless_specified(spark, tmp_path):
    store = PartitionedStore(
        spark, str(tmp_path), struct(id=BIGINT, part=BIGINT), ("part",)
    )
    numbers_df = spark.range(1_400).withColumn(
        "part", F.least(F.floor(F.col("id") / 200), F.lit(2))
    )
    sizing_options = {
        "row_counts": {(0,): 200, (1,): 200, (2,): 1_000},
        "rows_per_file": 100,
    }
    store.replace(numbers_df, "id", files=3, **sizing_options)
    assert rows(store.files().groupBy("part").count()) == [(0, 3), (1, 3), (2, 3)]
    store.replace(numbers_df, "id", **sizing_options)

    assert rows(store.read()) == rows(numbers_df)
    assert rows(store.files().groupBy("part").count()) == [(0, 4), (1, 4), (2, 10)]
    bytes_on_disk = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert rows(store.files(), F.sum("size_bytes")) == [(bytes_on_disk,)]
    assert store.files([store.folder(99)]).isEmpty()


def test_scratch_path_follows_session_config(spark, tmp_path):
    scratch.get_shared_folder(spark)
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            assert scratch.new_scratch_path(spark, "trial").startswith(str(tmp_path))


def test_cluster_requires_shared_scratch_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
