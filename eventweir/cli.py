"""Command-line interface: run ``python -m eventweir COMMAND`` or ``spark-submit`` this file.

The master, the shared directory and all other Spark settings come from the Spark configuration.
"""

import argparse
import inspect
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventweir.jobs import runs
from eventweir.jobs.export import export
from eventweir.jobs.project import Project
from eventweir.jobs.transform import TransformSettings, parse_run_date
from eventweir.operators import inspection
from eventweir.operators.quality import (
    DROP_RATE_CHECK,
    EVENT_SUITE,
    MAX_DROP_PCT,
    DropRate,
)
from eventweir.plans.catalog import discover_plans
from eventweir.sources.landing import FILES_PER_BATCH
from eventweir.sources.partitioned import ROWS_PER_FILE
from eventweir.sources.relational import Database
from eventweir.streaming.ingest import Ingest

PASSWORD_ENV_VAR = "EVENTWEIR_DB_PASSWORD"

# Exit code for a run that failed a blocking check or had no readable file.
# Errors exit with 1, and invalid arguments with 2.
EXIT_REJECTED = 3


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"eventweir-{args.command}")
    spark = builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()
    return args.action(spark, args) or 0


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create any missing metadata tables."""
    _build_project(spark, args).create_tables()


def _transform(spark: SparkSession, args: argparse.Namespace) -> int:
    """Transform one file, without consulting the manifest or writing an audit row."""
    published = runs.transform_file(
        spark,
        args.root,
        args.run_id,
        args.raw_file,
        args.date,
        _build_database(args),
        _settings(args),
    )
    return 0 if published else EXIT_REJECTED


def _daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Transform the latest landing file, unless it has already been processed."""
    project = _build_project(spark, args)
    listing = runs.list_landing_files(project, args.date)
    if args.run_id:
        listing = listing.withColumn("run_id", F.lit(args.run_id))
    return _report_outcome(
        runs.run_latest(project, listing, _settings(args), _build_run_policy(args))
    )


def _pending(spark: SparkSession, args: argparse.Namespace) -> int:
    """Transform all unprocessed landing files."""
    project = _build_project(spark, args)
    listing = runs.list_landing_files(project, args.date)
    return _report_outcome(
        runs.run_pending(project, listing, _settings(args), _build_run_policy(args))
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild a range of run dates, each from its latest file."""
    project = _build_project(spark, args)
    listing = runs.list_landing_files(project).filter(
        F.col("run_dt").between(args.first, args.last)
    )
    return _report_outcome(runs.backfill(project, listing, _settings(args)))


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the output of processed files overwritten by a later run for the same date."""
    project = _build_project(spark, args)
    processed_df = project.manifest.read().withColumnRenamed("dt", "run_dt")
    available_df = processed_df.join(
        runs.list_landing_files(project), "raw_file", "semi"
    )
    print(
        runs.restore_overwritten(project, available_df).filter("restored").count(),
        "restored",
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream landing files into warehouse/stream."""
    project = _build_project(spark, args)
    job = Ingest(
        project.landing, f"{project.root}/warehouse/stream", project.manifest.read()
    )
    job.start(
        project.landing.arrivals(args.files_per_batch), args.every
    ).awaitTermination()


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest runs, check results, statistics and processed files."""
    project = _build_project(spark, args)
    for table, get_latest in (
        (project.audit, inspection.newest_runs),
        (project.checks, inspection.newest_check_results),
        (project.stats, inspection.newest_stats),
        (project.manifest, inspection.newest_files),
    ):
        print(table.spec.name)
        get_latest(table.read()).show(truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the logs of the Parquet metadata tables. No other job may be running."""
    _build_project(spark, args).compact_tables()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a project snapshot as input tables for plans."""
    export(_build_project(spark, args), args.data_dir, args.feed, args.deliveries)


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in plan on a directory of Parquet tables."""
    options = {"output": args.output} if args.output else {}
    result_df = args.plan(spark, args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)


def _report_outcome(outcome: runs.JobOutcome) -> int:
    print(f"{outcome.published} published, {outcome.refused} refused")
    return EXIT_REJECTED if outcome.refused else 0


def _build_project(spark: SparkSession, args: argparse.Namespace) -> Project:
    return Project(spark, args.root, _build_database(args))


def _build_database(args: argparse.Namespace) -> Database | None:
    if not args.jdbc_url:
        return None
    credentials = {"user": args.db_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value}
    return Database(
        args.jdbc_url, properties, driver=args.jdbc_driver, fetch_size=args.fetch_size
    )


def _settings(args: argparse.Namespace) -> TransformSettings:
    return TransformSettings(
        suite=EVENT_SUITE.replacing(DropRate(DROP_RATE_CHECK, args.max_drop_pct)),
        blocking=tuple(args.block_on),
        files_per_folder=args.files,
        rows_per_file=args.rows_per_file,
        cumulative_metrics=args.cumulative_metrics,
    )


def _build_run_policy(args: argparse.Namespace) -> runs.RunPolicy:
    return runs.RunPolicy(args.feed, args.retries, args.retry_delay)


def _build_parser() -> argparse.ArgumentParser:
    project_parser = argparse.ArgumentParser(add_help=False)
    project_parser.add_argument(
        "root", help="the project's folder; deliveries land in its data/raw"
    )
    project_parser.add_argument(
        "--jdbc-url", help="keep the tables in this database, not as Parquet"
    )
    project_parser.add_argument(
        "--jdbc-driver", metavar="CLASS", help="such as org.postgresql.Driver"
    )
    project_parser.add_argument(
        "--fetch-size", type=int, default=Database.fetch_size, metavar="ROWS"
    )
    project_parser.add_argument(
        "--db-user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )

    write_parser = argparse.ArgumentParser(add_help=False, parents=[project_parser])
    write_parser.add_argument(
        "--files", type=int, help="Parquet files per delivery; default: by size"
    )
    write_parser.add_argument(
        "--rows-per-file",
        type=int,
        default=ROWS_PER_FILE,
        help="without --files, a delivery gets one file per so many rows, and at least four",
    )
    write_parser.add_argument(
        "--block-on",
        action="append",
        default=[],
        choices=[check.name for check in EVENT_SUITE.checks],
        help="publish nothing of a file that fails this check; may be repeated",
    )
    write_parser.add_argument(
        "--max-drop-pct",
        type=float,
        default=MAX_DROP_PCT,
        help="the limit of the drop-rate check",
    )
    write_parser.add_argument(
        "--cumulative-metrics",
        action="store_true",
        help="publish the counts of all stored runs, not only of those just processed",
    )

    feed_parser = argparse.ArgumentParser(add_help=False)
    feed_parser.add_argument(
        "--feed", default=runs.DEFAULT_RUN_POLICY.feed, help="the dag_id of audit rows"
    )

    audit_parser = argparse.ArgumentParser(
        add_help=False, parents=[write_parser, feed_parser]
    )
    audit_parser.add_argument(
        "--date", type=parse_run_date, help="default: the date in the file name"
    )
    audit_parser.add_argument(
        "--retries", type=int, default=runs.DEFAULT_RUN_POLICY.retries
    )
    audit_parser.add_argument(
        "--retry-delay", type=float, default=120.0, metavar="SECONDS"
    )

    parser = argparse.ArgumentParser(
        prog="eventweir", description="Curate and check event files."
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, action, *parents) -> argparse.ArgumentParser:
        summary = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("init", _init, project_parser)
    transform_parser = add_command("transform", _transform, write_parser)
    transform_parser.add_argument("--run-id", required=True)
    transform_parser.add_argument(
        "--raw-file", required=True, help="its name in the landing folder"
    )
    transform_parser.add_argument(
        "--date", required=True, type=parse_run_date, help="yyyy-MM-dd"
    )
    add_command("daily", _daily, audit_parser).add_argument(
        "--run-id", help="default: a new one"
    )
    add_command("pending", _pending, audit_parser)
    backfill_parser = add_command("backfill", _backfill, write_parser)
    backfill_parser.add_argument(
        "--first", required=True, type=parse_run_date, help="yyyy-MM-dd"
    )
    backfill_parser.add_argument(
        "--last", required=True, type=parse_run_date, help="inclusive"
    )
    add_command("restore", _restore, project_parser)
    stream_parser = add_command("stream", _stream, project_parser)
    stream_parser.add_argument(
        "--every", help='such as "1 minute"; without it, catch up and stop'
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    add_command("inspect", _inspect, project_parser)
    add_command("compact", _compact, project_parser)
    export_parser = add_command("export", _export, project_parser, feed_parser)
    export_parser.add_argument("data_dir", help="a new folder for the tables")
    export_parser.add_argument(
        "--deliveries", action="store_true", help="copy the landed events too"
    )
    _add_plan_subparsers(add_command("plan", _plan))
    return parser


def _add_plan_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for name, plan in sorted(discover_plans().items()):
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(plan=plan, output=None)
        subparser.add_argument("data_dir", help="the folder of the Parquet tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        subparser.add_argument("--show", type=int, default=20, metavar="ROWS")
        if "output" in inspect.signature(plan).parameters:
            subparser.add_argument(
                "--output", metavar="FOLDER", help="where to keep what it stores"
            )


if __name__ == "__main__":
    sys.exit(main())
