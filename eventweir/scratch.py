"""Checkpointing and caching for intermediate results that must survive executor loss.

Most results are written to the cluster's shared directory, set by ``spark.checkpoint.dir``. The
library never cleans it up, so configure a retention policy.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventweir.concurrency import configured

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, shuffle files remain until the next full GC, which can be up to 30 minutes later.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session uses a ``local[...]`` master, with no separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="eventweir-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/eventweir/{prefix}-{uuid.uuid4().hex}"


def eager_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating lineage and letting Spark clean up shuffle files."""
    get_shared_folder(rows.sparkSession)
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df = rows.select("*")
    return df.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the named aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return eager_checkpoint(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist `rows` within the context, keeping lineage so lost partitions can be recomputed.

    Rows are cached as a single struct column. With separate columns, Spark would spend longer
    dictionary-encoding unique IDs and timestamps than computing the rows.
    """
    cached_df = rows.select(F.struct("*").alias("row")).persist(level)
    try:
        yield cached_df.select("row.*")
    finally:
        cached_df.unpersist()
