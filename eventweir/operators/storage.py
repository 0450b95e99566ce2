"""Storage usage reports: bytes per folder and feed, orphaned folders and compaction candidates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.paths import base_name, parent, path_prefixes
from eventweir.functions.times import month_start
from eventweir.operators.run_history import with_dag_id
from eventweir.schemas import SUCCESS

TARGET_FILE_BYTES = 128 * 1024 * 1024

_CURATED_FOLDER_PATTERN = r"(?s)\A(.*?/warehouse/curated/[^/]+)/"


def compute_folder_sizes(files_df: DataFrame) -> DataFrame:
    """Compute the recursive `file_count` and `total_bytes` of each `folder` in a file listing.

    Files are aggregated by parent folder first, then rolled up to every ancestor.
    """
    path = F.col("file_path")
    parent_totals_df = (
        files_df.filter(path.contains("/"))
        .groupBy(parent(path).alias("folder"))
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    )
    return (
        parent_totals_df.withColumn("folder", F.explode(path_prefixes(F.col("folder"))))
        .groupBy("folder")
        .agg(
            F.sum("file_count").alias("file_count"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )


def compute_output_sizes(audit_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Compute the size of each curated folder referenced by a run, or 0 if it is missing."""
    return (
        audit_df.filter(F.isnotnull("curated_path"))
        .select("dag_id", "curated_path")
        .distinct()
        .withColumn("folder", F.concat_ws("/", "dag_id", "curated_path"))
        .join(compute_folder_sizes(files_df), "folder", "left")
        .drop("folder")
        .fillna(0, ["file_count", "total_bytes"])
    )


def find_orphaned_folders(audit_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Find curated folders that contain files but are not referenced by any successful run.

    `runs` counts the failed or unfinished runs that reference the folder. Nothing is deleted.
    """
    folder = F.regexp_extract("file_path", _CURATED_FOLDER_PATTERN, 1).alias("folder")
    run_counts_df = audit_df.groupBy(
        F.concat("dag_id", F.lit("/"), "curated_path").alias("folder")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == SUCCESS).alias("successes"),
    )
    return (
        files_df.groupBy(folder)
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .join(run_counts_df, "folder", "left")
        .fillna(0, ["runs", "successes"])
        .filter((F.col("folder") != "") & (F.col("successes") == 0))
        .drop("successes")
    )


def find_fragmented_folders(
    files_df: DataFrame, min_files: int = 4, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Find folders that have too many small Parquet data files for their total size."""
    path = F.col("file_path")
    is_hidden = F.left(base_name(path), F.lit(1)).isin(".", "_")
    target_files = F.greatest(
        F.lit(min_files), F.ceil(F.col("total_bytes") / target_file_bytes)
    )
    return (
        files_df.filter(path.endswith(".parquet") & ~is_hidden)
        .groupBy(parent(path).alias("folder"))
        .agg(F.count("*").alias("data_files"), F.sum("size_bytes").alias("total_bytes"))
        .withColumn("target_files", target_files)
        .filter(F.col("data_files") > F.col("target_files"))
    )


def compute_cost_trend(stats_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Aggregate rows and bytes written by feed and month. Unaudited runs share a null `dag_id`."""
    # Each window partition holds only one row per month.
    cumulative_window = Window.partitionBy("dag_id").orderBy("month_start")
    return (
        with_dag_id(stats_df, audit_df, "left")
        .groupBy("dag_id", month_start("dt").alias("month_start"))
        .agg(
            F.count("*").alias("runs"),
            F.sum("input_rows").alias("input_rows"),
            F.sum("curated_rows").alias("curated_rows"),
            (F.sum("curated_bytes") + F.sum("metrics_bytes")).alias("bytes_written"),
            F.try_divide(F.sum("curated_bytes"), F.sum("curated_rows")).alias(
                "bytes_per_row"
            ),
        )
        .withColumn("bytes_to_date", F.sum("bytes_written").over(cumulative_window))
    )
