"""Transform job: converts landed files into curated events, metrics and run metadata.

A *run* processes one file, and a whole batch of runs executes as one Spark job. The JSON is parsed
once, and a single shuffle both deduplicates events and computes the data quality counts.

The outputs are not written in one transaction. Instead, every write is idempotent, overwriting any
earlier attempt of the same run. The manifest row is written last, so a file without one is
reprocessed.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.concurrency import run_concurrently
from eventweir.jobs.project import RUN_PARTITION_COLUMNS, Project
from eventweir.operators import metrics
from eventweir.operators.curation import (
    FILE_EVENT_KEY,
    curate_events,
    deduplicate_events,
    with_id,
)
from eventweir.operators.quality import EVENT_SUITE, Suite
from eventweir.schemas import DATE, STRING, struct
from eventweir.scratch import cached, eager_checkpoint
from eventweir.sources.partitioned import ROWS_PER_FILE, PartitionedStore
from eventweir.sources.tables import create_literal_df, union_by_name

# Bounds the data that a job collects or broadcasts. Larger backlogs are split into several batches.
RUNS_PER_BATCH = 10_000

_RUN_SCHEMA = struct(run_id=STRING, raw_file=STRING, run_dt=DATE)


@dataclass(frozen=True)
class Run:
    run_id: str
    raw_file: str
    run_dt: date


@dataclass(frozen=True)
class TransformSettings:
    """Configuration for the transform job.

    Checks are advisory unless listed in `blocking`: a run that fails a blocking check publishes
    nothing. With `replace_run_date`, a batch also overwrites other files' output for its run dates.
    The daily_metrics table receives this job's counts, or those of all stored runs if
    `cumulative_metrics` is set. `defer_metrics` postpones that write until `publish_deferred`.
    `files_per_folder` and `rows_per_file` are passed to `PartitionedStore.replace`.
    """

    suite: Suite = EVENT_SUITE
    blocking: tuple[str, ...] = ()
    files_per_folder: int | None = None
    rows_per_file: int = ROWS_PER_FILE
    runs_per_batch: int = RUNS_PER_BATCH
    replace_run_date: bool = False
    cumulative_metrics: bool = False
    defer_metrics: bool = False

    def __post_init__(self) -> None:
        if self.suite.key != "event_id":
            raise ValueError("the suite of a transform job must have the key event_id")
        if unknown_checks := set(self.blocking) - {
            check.name for check in self.suite.checks
        }:
            raise ValueError(f"the suite has no checks called {sorted(unknown_checks)}")


DEFAULT_SETTINGS = TransformSettings()


def parse_run_date(text: str) -> date:
    """Parse a yyyy-MM-dd date, raising ValueError for any other format."""
    run_date = date.fromisoformat(text)
    if run_date.isoformat() != text:
        raise ValueError(f"a run date is written yyyy-MM-dd, not {text!r}")
    return run_date


def iter_batches(
    runs_df: DataFrame, batch_size: int = RUNS_PER_BATCH
) -> Iterator[Sequence[Run]]:
    """Iterate over the runs in `runs_df` in batches of up to `batch_size`."""
    rows = runs_df.select(*_RUN_SCHEMA.names).toLocalIterator()
    return batched((Run(*row) for row in rows), batch_size)


def create_runs_df(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Create a DataFrame for a batch, small enough to broadcast and to write without a shuffle."""
    _validate_batch(runs)
    return create_literal_df(spark, map(asdict, runs), _RUN_SCHEMA).coalesce(1)


def transform(
    project: Project,
    runs: Sequence[Run],
    settings: TransformSettings = DEFAULT_SETTINGS,
) -> list[Run]:
    """Process the runs and return those that were published."""
    published_runs = write_outputs(project, runs, settings)
    if published_runs:
        manifest_df = create_runs_df(project.spark, published_runs).withColumnRenamed(
            "run_dt", "dt"
        )
        project.manifest.insert_absent(manifest_df)
    return published_runs


def write_outputs(
    project: Project,
    runs: Sequence[Run],
    settings: TransformSettings = DEFAULT_SETTINGS,
) -> list[Run]:
    """Write all `transform` outputs except the manifest rows, and return the accepted runs."""
    spark, suite = project.spark, settings.suite
    with cached(
        deduplicate_events(
            _read_raw_files(project, runs), FILE_EVENT_KEY, **suite.tallies()
        )
    ) as deduped_df:
        totals_df = _join_file_counts(
            spark, runs, suite.totals(deduped_df, ["raw_file"])
        )
        check_results_df = suite.verdicts(totals_df.coalesce(1))
        for check_name in settings.blocking:
            totals_df = totals_df.filter(suite[check_name].passed())
        accepted_row_counts = {
            Run(row.run_id, row.raw_file, row.run_dt): row.curated_rows
            for row in totals_df.collect()
        }
        curated_df = with_id(deduped_df).join(
            F.broadcast(totals_df.select(*RUN_PARTITION_COLUMNS)), "raw_file"
        )
        _, counts_df = run_concurrently(
            spark,
            lambda: project.checks.upsert(check_results_df),
            lambda: eager_checkpoint(
                metrics.compute_daily_counts(curated_df, RUN_PARTITION_COLUMNS)
            ),
        )
        if accepted_row_counts:
            _store(project, curated_df, counts_df, accepted_row_counts, settings)
            run_concurrently(
                spark,
                lambda: _publish_or_defer_metrics(
                    project, totals_df, counts_df, settings
                ),
                lambda: project.stats.upsert(
                    _compute_run_stats(
                        project, totals_df, counts_df, accepted_row_counts
                    )
                ),
            )
    return list(accepted_row_counts)


def publish_deferred(
    project: Project, settings: TransformSettings = DEFAULT_SETTINGS
) -> None:
    """Publish the stored counts of all deferred runs, including those from interrupted jobs."""
    deferred_df = project.unpublished.read()
    # Safe to collect: there is only one row per calendar date.
    if run_dates := [
        row.run_dt for row in deferred_df.select("run_dt").distinct().collect()
    ]:
        counts_df = project.metrics.read(
            [project.metrics.folder(run_date) for run_date in run_dates]
        )
        _publish_metrics(
            project,
            counts_df.join(deferred_df, list(RUN_PARTITION_COLUMNS), "semi"),
            settings,
        )
        project.unpublished.replace(deferred_df.limit(0))


def restore(
    project: Project,
    runs: Sequence[Run],
    settings: TransformSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rewrite the curated events and counts of runs whose output is missing or incomplete.

    Other files' output and all run metadata are left unchanged. Returns each run's `raw_file`,
    `run_dt`, `expected_rows`, `rows_before` and a `restored` flag.
    """
    spark = project.spark
    run_dates = {run.run_dt for run in runs}
    runs_df = F.broadcast(create_runs_df(spark, runs))

    def read_stored_counts(store: PartitionedStore, count_col: Column) -> DataFrame:
        stored_df = store.read([store.folder(run_date) for run_date in run_dates])
        return stored_df.join(runs_df, list(RUN_PARTITION_COLUMNS), "semi").select(
            "raw_file", count_col
        )

    event_keys_df = (
        with_id(_read_raw_files(project, runs)).select(*FILE_EVENT_KEY).distinct()
    )
    count_dfs = [
        event_keys_df.select("raw_file", F.lit(1).alias("expected_rows")),
        read_stored_counts(project.curated, F.lit(1).alias("rows_before")),
        read_stored_counts(project.metrics, F.col("cnt").alias("counted")),
    ]
    sum_exprs = [
        F.zeroifnull(F.sum(df.columns[1])).alias(df.columns[1]) for df in count_dfs
    ]
    report_df = _join_file_counts(
        spark, runs, union_by_name(count_dfs).groupBy("raw_file").agg(*sum_exprs)
    ).withColumn("restored", F.least("rows_before", "counted") < F.col("expected_rows"))
    if incomplete_runs := {
        Run(*row[:3]): row.expected_rows
        for row in report_df.filter("restored").collect()
    }:
        with cached(
            curate_events(_read_raw_files(project, list(incomplete_runs))).join(
                runs_df, "raw_file"
            )
        ) as curated_df:
            counts_df = metrics.compute_daily_counts(curated_df, RUN_PARTITION_COLUMNS)
            _store(
                project,
                curated_df,
                counts_df,
                incomplete_runs,
                replace(settings, replace_run_date=False),
            )
    return report_df.drop("run_id", "counted")


def record_checks(
    project: Project, runs: Sequence[Run], suite: Suite = EVENT_SUITE
) -> None:
    """Run only the data quality checks and record the results. Unchecked fields are not parsed."""
    totals_df = _join_file_counts(
        project.spark, runs, suite.count(_read_raw_files(project, runs), ["raw_file"])
    )
    project.checks.upsert(suite.verdicts(totals_df.coalesce(1)))


def _validate_batch(runs: Sequence[Run]) -> None:
    if len(runs) > RUNS_PER_BATCH:
        raise ValueError(f"a batch has at most {RUNS_PER_BATCH} runs; see batches()")
    if min(
        len({run.run_id for run in runs}), len({run.raw_file for run in runs})
    ) < len(runs):
        raise ValueError(
            "the runs of a batch must differ in their ids and in their files"
        )


def _read_raw_files(project: Project, runs: Sequence[Run]) -> DataFrame:
    _validate_batch(runs)
    landed_files = project.landing.locate([run.raw_file for run in runs])
    if missing_files := [
        run.raw_file for run in runs if run.raw_file not in landed_files
    ]:
        raise FileNotFoundError(
            f"not in {project.landing.path}: {', '.join(missing_files)}"
        )
    return project.landing.read(list(landed_files.values()))


def _join_file_counts(
    spark: SparkSession, runs: Sequence[Run], file_counts_df: DataFrame
) -> DataFrame:
    """Eagerly join each run to its file's counts, defaulting to 0 for empty files."""
    counts_by_file = {row["raw_file"]: row.asDict() for row in file_counts_df.collect()}
    counts_schema = file_counts_df.drop("raw_file").schema
    zero_counts = dict.fromkeys(counts_schema.names, 0)
    records = [
        counts_by_file.get(run.raw_file, zero_counts) | asdict(run) for run in runs
    ]
    return create_literal_df(spark, records, StructType([*_RUN_SCHEMA, *counts_schema]))


def _store(
    project: Project,
    curated_df: DataFrame,
    counts_df: DataFrame,
    row_counts: dict[Run, int],
    settings: TransformSettings,
) -> None:
    partition_sizes = {
        (run.run_dt, run.raw_file): count for run, count in row_counts.items() if count
    }
    num_files = settings.files_per_folder
    run_concurrently(
        project.spark,
        lambda: project.curated.replace(
            curated_df, "event_id", num_files, partition_sizes, settings.rows_per_file
        ),
        lambda: project.metrics.replace(counts_df, "dt", files=1),
    )
    for store in (project.curated, project.metrics):
        _clear_stale_partitions(
            store, row_counts.keys(), partition_sizes.keys(), settings.replace_run_date
        )


def _publish_or_defer_metrics(
    project: Project, runs: DataFrame, counts_df: DataFrame, settings: TransformSettings
) -> None:
    if settings.defer_metrics:
        project.unpublished.upsert(runs)
    else:
        _publish_metrics(project, counts_df, settings)


def _publish_metrics(
    project: Project, counts_df: DataFrame, settings: TransformSettings
) -> None:
    run_counts_df = project.metrics.read() if settings.cumulative_metrics else counts_df
    project.daily_metrics.replace(
        metrics.filter_publishable_counts(metrics.sum_daily_counts(run_counts_df))
    )


def _clear_stale_partitions(
    store: PartitionedStore,
    runs: Collection[Run],
    written_partitions: Collection[tuple[date, str]],
    replace_run_date: bool,
) -> None:
    """Empty the partitions that the runs replace but wrote no rows to."""
    run_partitions = {(run.run_dt, run.raw_file) for run in runs}
    for run_dt in {
        dt
        for dt, _ in (
            run_partitions
            if replace_run_date
            else run_partitions - set(written_partitions)
        )
    }:
        for raw_file, folder in store.subfolders(store.folder(run_dt)).items():
            if (run_dt, raw_file) not in written_partitions and (
                replace_run_date or (run_dt, raw_file) in run_partitions
            ):
                store.replace_with_nothing(folder)


def _compute_run_stats(
    project: Project, totals_df: DataFrame, counts_df: DataFrame, runs: Collection[Run]
) -> DataFrame:
    def get_file_sizes(store: PartitionedStore, name: str) -> DataFrame:
        folders = [store.folder(run_dt) for run_dt in {run.run_dt for run in runs}]
        return store.files(folders).select(
            *RUN_PARTITION_COLUMNS, F.col("size_bytes").alias(name)
        )

    stat_dfs = [
        totals_df.select(*_RUN_SCHEMA.names, "input_rows", "curated_rows"),
        counts_df.select(*RUN_PARTITION_COLUMNS, F.lit(1).alias("metrics_rows")),
        get_file_sizes(project.curated, "curated_bytes"),
        get_file_sizes(project.metrics, "metrics_bytes"),
    ]
    stat_columns = [
        "input_rows",
        "curated_rows",
        "metrics_rows",
        "curated_bytes",
        "metrics_bytes",
    ]
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in stat_columns]
    return (
        union_by_name(stat_dfs)
        .groupBy(F.col("run_dt").alias("dt"), "raw_file")
        .agg(F.max("run_id").alias("run_id"), *sum_exprs)
        .filter(F.isnotnull("run_id"))
    )
