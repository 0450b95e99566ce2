"""Select the files to transform and record an audit trail for each run.

The functions take a *listing*: a DataFrame of raw_file, run_id, run_dt and modified_at with one
row per landing file. `list_landing_files` builds one from the landing directory.
"""

import logging
import re
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.jobs.project import CURATED_FOLDER, Project
from eventweir.jobs.transform import (
    DEFAULT_SETTINGS,
    Run,
    TransformSettings,
    iter_batches,
    parse_run_date,
    publish_deferred,
    restore,
    create_runs_df,
    transform,
)
from eventweir.operators import audit
from eventweir.operators.manifest import filter_unprocessed_files
from eventweir.operators.ranking import top_n_per_group
from eventweir.schemas import FAILED, LANDING_LISTING, SUCCESS
from eventweir.sources.relational import Database
from eventweir.sources.tables import create_literal_df, union_by_name

log = logging.getLogger(__name__)

_FILENAME_DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\d")


@dataclass(frozen=True)
class RunPolicy:
    """The `feed` name recorded in audit rows, and the retry settings for failed batches."""

    feed: str = "events"
    retries: int = 2
    retry_delay_s: float = 0.0


DEFAULT_RUN_POLICY = RunPolicy()


@dataclass
class JobOutcome:
    """Counts of runs that were published, and of runs that failed a check or had no readable file."""

    published: int = 0
    refused: int = 0


def transform_file(
    spark: SparkSession,
    root: str,
    run_id: str,
    raw_file: str,
    run_date: date | str,
    database: Database | None = None,
    settings: TransformSettings = DEFAULT_SETTINGS,
) -> bool:
    """Overwrite a run date partition from one file, and return whether it was published.

    The file is transformed even if it was already processed. This is the entry point for
    schedulers that handle their own gating, auditing and retries.
    """
    parsed_date = run_date if isinstance(run_date, date) else parse_run_date(run_date)
    run = Run(run_id, raw_file, parsed_date)
    project = Project(spark, root, database)
    return bool(transform(project, [run], replace(settings, replace_run_date=True)))


def run_latest(
    project: Project,
    listing: DataFrame,
    settings: TransformSettings = DEFAULT_SETTINGS,
    supervision: RunPolicy = DEFAULT_RUN_POLICY,
) -> JobOutcome:
    """Process the latest file if it is not in the manifest, overwriting its run date partition."""
    pending_df = get_latest_file_if_unprocessed(project, listing)
    overwrite_settings = replace(settings, replace_run_date=True)
    return run_in_batches(
        project,
        pending_df,
        overwrite_settings,
        partial(run_audited, supervision=supervision),
    )


def run_pending(
    project: Project,
    listing: DataFrame,
    settings: TransformSettings = DEFAULT_SETTINGS,
    supervision: RunPolicy = DEFAULT_RUN_POLICY,
) -> JobOutcome:
    """Process every file not in the manifest, keeping other files' output for the same run date.

    This also resumes interrupted runs, since an unfinished run has no manifest row.
    """
    project.create_tables()
    reconcile_audit(project)
    pending_df = filter_unprocessed_files(listing, project.manifest.read())
    return run_in_batches(
        project, pending_df, settings, partial(run_audited, supervision=supervision)
    )


def backfill(
    project: Project, listing: DataFrame, settings: TransformSettings = DEFAULT_SETTINGS
) -> JobOutcome:
    """Rebuild each listed run date from its latest file, regardless of the manifest.

    Older files for the same date are skipped because their output would be overwritten.
    """
    overwrite_settings = replace(settings, replace_run_date=True)
    latest_per_date_df = top_n_per_group(listing, ["run_dt"], 1, *_latest_first_order())
    return run_in_batches(project, latest_per_date_df, overwrite_settings)


def restore_overwritten(
    project: Project, listing: DataFrame, settings: TransformSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Restore the output of listed, processed files overwritten by a later run for the same date.

    These files are in the manifest, so they would otherwise never be reprocessed. See `restore`
    for the return value.
    """
    processed_df = listing.join(project.manifest.read(), "raw_file", "semi")
    batches = iter_batches(processed_df, settings.runs_per_batch)
    result_dfs = [restore(project, runs, settings) for runs in batches]
    return union_by_name(result_dfs or [restore(project, [], settings)])


def run_in_batches(
    project: Project,
    listing: DataFrame,
    settings: TransformSettings = DEFAULT_SETTINGS,
    process_batch: Callable[
        [Project, Sequence[Run], TransformSettings], list[Run]
    ] = transform,
) -> JobOutcome:
    """Process all listed runs as one job, overwriting daily_metrics once with their counts.

    A multi-batch job records each batch's runs as unpublished before writing their manifest rows,
    and publishes at the end. If it is interrupted, the next job publishes those runs with its own.
    """
    batches = iter_batches(listing, settings.runs_per_batch)
    first_two_batches = list(islice(batches, 2))
    defer_metrics = (
        len(first_two_batches) > 1 or not project.unpublished.read().isEmpty()
    )
    outcome = JobOutcome()
    for runs in chain(first_two_batches, batches):
        published_count = len(
            process_batch(project, runs, replace(settings, defer_metrics=defer_metrics))
        )
        outcome.published += published_count
        outcome.refused += len(runs) - published_count
    if defer_metrics:
        publish_deferred(project, settings)
    return outcome


def run_audited(
    project: Project,
    runs: Sequence[Run],
    settings: TransformSettings = DEFAULT_SETTINGS,
    supervision: RunPolicy = DEFAULT_RUN_POLICY,
) -> list[Run]:
    """Execute the runs, record their status in the audit table, and return those that succeeded.

    Retries reuse the same run IDs. An individual run is marked FAILED if it fails a blocking check,
    or if its file is missing or remains unreadable. If any other error persists, the whole batch
    is marked FAILED and the error is re-raised.
    """
    audit_df = start_audit(project, runs, supervision.feed)
    try:
        published_runs = _transform_with_retries(project, runs, settings, supervision)
    except Exception:
        _close_audit(project, audit_df, succeeded=[])
        raise
    _close_audit(project, audit_df, succeeded=published_runs)
    return published_runs


def start_audit(
    project: Project, runs: Sequence[Run], feed: str = DEFAULT_RUN_POLICY.feed
) -> DataFrame:
    """Mark the runs as RUNNING, and return their audit rows."""
    audit_df = audit.started(
        create_runs_df(project.spark, runs).withColumn("dag_id", F.lit(feed)),
        at=F.lit(datetime.now(UTC)),
        curated_prefix=f"{CURATED_FOLDER}/run_dt=",
    )
    project.audit.upsert(audit_df)
    return audit_df


def reconcile_audit(project: Project) -> None:
    """Mark runs as SUCCESS if they were interrupted after writing their manifest row."""
    completed_df = (
        project.manifest.read()
        .groupBy("run_id")
        .agg(F.max("processed_at").alias("done_at"))
    )
    stale_audit_df = (
        project.audit.read()
        .filter(F.isnull("finished_at"))
        .join(completed_df, "run_id")
    )
    if not stale_audit_df.isEmpty():
        project.audit.upsert(
            audit.mark_finished(stale_audit_df, F.lit(SUCCESS), F.col("done_at"))
        )


def get_latest_file_if_unprocessed(project: Project, listing: DataFrame) -> DataFrame:
    """Return the latest file's listing row, or an empty DataFrame if it is in the manifest."""
    latest_rows = listing.orderBy(*_latest_first_order()).limit(1).toArrow().to_pylist()
    pending_rows = [
        row
        for row in latest_rows
        if not project.manifest.holds("raw_file", row["raw_file"])
    ]
    return create_literal_df(project.spark, pending_rows, LANDING_LISTING)


def list_landing_files(project: Project, run_date: date | None = None) -> DataFrame:
    """List the landing files and assign run IDs using `with_new_run_ids`.

    A file's run date is `run_date` if given, falling back to the date in the file name and then to
    its UTC modification date.
    """
    records = [
        {
            "raw_file": filename,
            "run_dt": run_date
            or _parse_filename_date(filename)
            or entry.modified_at.date(),
            "modified_at": entry.modified_at,
        }
        for filename, entry in project.landing.deliveries().items()
    ]
    return with_new_run_ids(
        project, create_literal_df(project.spark, records, LANDING_LISTING)
    )


def with_new_run_ids(project: Project, listing: DataFrame) -> DataFrame:
    """Assign each file a new run ID, so that earlier failures remain in the audit table.

    Files with an interrupted run, one still open in the audit table, reuse that run's ID instead.
    """
    interrupted_df = (
        project.audit.read()
        .filter(F.isnull("finished_at"))
        .groupBy(
            F.substr("raw_path", F.lit(len(audit.RAW_PATH_PREFIX) + 1)).alias(
                "raw_file"
            )
        )
        .agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("stopped_run"))
    )
    new_run_id = F.md5(F.concat(F.lit(uuid.uuid4().hex), "raw_file"))
    return (
        listing.join(interrupted_df, "raw_file", "left")
        .withColumn("run_id", F.coalesce("stopped_run", new_run_id))
        .select(*LANDING_LISTING.names)
    )


def _transform_with_retries(
    project: Project,
    runs: Sequence[Run],
    settings: TransformSettings,
    supervision: RunPolicy,
) -> list[Run]:
    retries_left, available_files, unreadable_files = supervision.retries, set(), set()
    while True:
        try:
            available_files = (
                project.landing.locate([run.raw_file for run in runs]).keys()
                - unreadable_files
            )
            return transform(
                project,
                [run for run in runs if run.raw_file in available_files],
                settings,
            )
        except Exception as error:
            if missing_files := available_files - project.landing.deliveries().keys():
                log.error(
                    "%s vanished; the batch goes on without",
                    ", ".join(sorted(missing_files)),
                )
                unreadable_files |= missing_files
            elif retries_left:
                log.warning(
                    "the batch failed; %d retries are left", retries_left, exc_info=True
                )
                retries_left -= 1
                time.sleep(supervision.retry_delay_s)
            elif (
                failed_file := project.landing.blamed_by(error)
            ) and failed_file not in unreadable_files:
                log.error(
                    "%s cannot be read; the batch goes on without it",
                    failed_file,
                    exc_info=True,
                )
                unreadable_files.add(failed_file)
            else:
                raise


def _close_audit(
    project: Project, audit_df: DataFrame, succeeded: Sequence[Run]
) -> None:
    outcomes_df = audit_df.join(
        F.broadcast(create_runs_df(project.spark, succeeded)), "run_id", "left"
    )
    status = F.when(F.isnotnull("raw_file"), SUCCESS).otherwise(FAILED)
    project.audit.upsert(
        audit.mark_finished(outcomes_df, status, F.current_timestamp())
    )


def _latest_first_order() -> list[Column]:
    return [F.desc("modified_at"), F.asc("raw_file")]


def _parse_filename_date(filename: str) -> date | None:
    match = _FILENAME_DATE_PATTERN.search(filename)
    try:
        return parse_run_date(match[0]) if match else None
    except ValueError:
        return None
