"""Export a project snapshot as plain Parquet tables for the built-in plans."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.jobs.project import Project
from eventweir.jobs.runs import DEFAULT_RUN_POLICY, list_landing_files
from eventweir.operators.lines import add_line_numbers
from eventweir.operators.skew import join_lookup_table
from eventweir.sources import filesystem
from eventweir.sources.tables import TABLE_SCHEMAS


def export(
    project: Project,
    data_dir: str,
    feed: str = DEFAULT_RUN_POLICY.feed,
    include_raw_data: bool = False,
) -> None:
    """Write the project's metadata tables and data file listing to `data_dir`.

    The output tables must not already exist. `feed` is the feed name used in the audit table. With
    `include_raw_data`, the landing files are also exported, as raw lines and as events, for plans
    that analyse the data itself.
    """
    tables = {
        "run_audit": project.audit.read(),
        "run_stats": project.stats.read(),
        "quality_results": project.checks.read(),
        "processed_files": project.manifest.read(),
        "published_metrics": project.daily_metrics.read(),
        "stored_files": _list_data_files(project, feed),
    }
    if include_raw_data:
        tables |= _build_delivery_tables(project)
    for name, df in tables.items():
        df.select(*TABLE_SCHEMAS[name].names).write.parquet(
            f"{data_dir}/{name}.parquet"
        )


def _list_data_files(project: Project, feed: str) -> DataFrame:
    """List the data files, replacing the project root in each path with the feed name."""
    root = unquote(filesystem.to_uri_path(project.spark, project.root))
    relative_path = F.substring_index("file_path", f"{root}/", -1)
    files_df = project.curated.files().unionByName(project.metrics.files())
    return files_df.withColumn("file_path", F.concat(F.lit(f"{feed}/"), relative_path))


def _build_delivery_tables(project: Project) -> dict[str, DataFrame]:
    """Build the raw file, line and event tables from the landing directory.

    Processed files take their run ID and date from the manifest. Unprocessed files use the values
    assigned by `list_landing_files`.
    """
    manifest_df = project.manifest.read().select(
        "raw_file", F.struct("run_id", "dt").alias("entry")
    )
    listing = (
        list_landing_files(project)
        .join(manifest_df, "raw_file", "left")
        .withColumn("run_id", F.coalesce("entry.run_id", "run_id"))
        .withColumn("run_dt", F.coalesce("entry.dt", "run_dt"))
    )
    run_dates_df = listing.select("raw_file", "run_dt")
    return {
        "raw_files": listing,
        "raw_lines": add_line_numbers(project.landing.lines()),
        "raw_events": join_lookup_table(
            project.landing.read(), run_dates_df, ["raw_file"], "inner"
        ),
    }
