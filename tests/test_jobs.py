"""Tests for the batch jobs, run against plain files in a landing folder."""

import gzip
import os
from pathlib import Path

import pytest

from eventweir.cli import EXIT_REJECTED, main
from eventweir.jobs import runs, transform
from eventweir.jobs.metrics_upsert import MetricsUpsert
from eventweir.jobs.project import Project
from eventweir.jobs.runs import JobOutcome, RunPolicy, list_landing_files
from eventweir.jobs.transform import Run, TransformSettings
from eventweir.operators.quality import DROP_RATE_CHECK
from eventweir.plans.catalog import discover_plans
from tests.support import MAY_1, event, events, get_file_mtimes, line, rows


class SimulatedCrash(BaseException):
    """Simulates the job process being killed, bypassing the job's error handling."""


@pytest.fixture
def project(spark, tmp_path):
    return Project(spark, str(tmp_path))


def write_landing_file(project, name, *lines, at=0):
    path = Path(project.landing.path, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines))
    os.utime(path, (at, at))


def inject_failures(monkeypatch, target, method, error, times) -> list:
    """Patch a method to raise on its first `times` calls and return a list recording every call."""
    calls, original = [], getattr(target, method)

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) <= times:
            raise error
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method, wrapper)
    return calls


def snapshot_tables(project) -> list:
    """Return the rows of every table, excluding wall-clock timestamps and byte sizes."""
    ignored_columns = ["started_at", "finished_at", "created_at", "processed_at"]
    ignored_columns += ["curated_bytes", "metrics_bytes"]
    tables = [project.curated, project.metrics, *project.tables]
    return [rows(table.read().drop(*ignored_columns)) for table in tables]


@pytest.mark.parametrize("text", ["2025-02-30", "20250501", "2025-5-1", "../x", ""])
def test_rejects_malformed_run_date_before_writing(spark, tmp_path, text):
    with pytest.raises(ValueError):
        runs.transform_file(spark, str(tmp_path), "r1", "in.jsonl", text)
    assert not get_file_mtimes(tmp_path)


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="in.jsonl"):
        runs.transform_file(spark, str(tmp_path), "r1", "in.jsonl", "2025-05-01")


def test_rejects_duplicate_file_in_batch_before_writing(project):
    write_landing_file(project, "in", line("a"))
    mtimes_before = get_file_mtimes(project.root)
    with pytest.raises(ValueError, match="must differ"):
        transform.transform(project, [Run("r1", "in", MAY_1), Run("r2", "in", MAY_1)])
    assert get_file_mtimes(project.root) == mtimes_before


def test_daily_run_processes_only_latest_file_and_is_idempotent(project):
    write_landing_file(project, "skipped", line("a"), at=1)
    write_landing_file(project, "first", line("b"), at=2)
    assert runs.run_latest(project, list_landing_files(project, MAY_1)) == JobOutcome(
        published=1
    )
    mtimes_before = get_file_mtimes(project.root)
    assert runs.run_latest(project, list_landing_files(project, MAY_1)) == JobOutcome()
    assert get_file_mtimes(project.root) == mtimes_before

    write_landing_file(project, "second", line("c"), at=3)
    runs.run_latest(project, list_landing_files(project, MAY_1))
    assert rows(project.curated.read(), "event_id") == [("c",)]
    assert rows(project.metrics.read(), "raw_file") == [("second",)]
    audit_df = project.audit.read().filter("finished_at > started_at")
    assert rows(audit_df, "raw_path", "curated_path", "status", "notes") == [
        (
            f"data/raw/{name}",
            "warehouse/curated/run_dt=2025-05-01",
            "SUCCESS",
            "success",
        )
        for name in ("first", "second")
    ]


def test_retries_twice_with_same_run_id(project, monkeypatch):
    write_landing_file(project, "in", line("a"))
    calls = inject_failures(
        monkeypatch, project.stats, "upsert", OSError("no space"), times=2
    )
    runs.run_audited(project, [Run("r1", "in", MAY_1)])
    assert len(calls) == 3
    assert rows(project.audit.read(), "run_id", "status") == [("r1", "SUCCESS")]
    assert (project.checks.read().count(), project.curated.read().count()) == (5, 1)


def test_failure_is_audited_and_raised_when_retries_are_exhausted(project, monkeypatch):
    write_landing_file(project, "in", line("a"))
    inject_failures(monkeypatch, runs, "transform", OSError("no space"), times=3)
    with pytest.raises(OSError):
        runs.run_audited(project, [Run("r1", "in", MAY_1)])
    assert rows(project.audit.read(), "status", "notes") == [("FAILED", "failed")]
    assert project.manifest.read().isEmpty()


@pytest.mark.parametrize("size", [1, 2, 10_000])
def test_backlog_is_processed_exactly_once_for_any_batch_size(project, size):
    write_landing_file(project, "a_2025-05-01", line("a"))
    write_landing_file(project, "b_2025-05-01", line("a"))
    write_landing_file(project, "empty")
    outcome = runs.run_pending(
        project, list_landing_files(project), TransformSettings(runs_per_batch=size)
    )
    assert outcome == JobOutcome(published=3)
    assert rows(project.curated.read(), "run_dt", "event_id") == [(MAY_1, "a")] * 2
    assert rows(project.daily_metrics.read()) == [(MAY_1, "view", 2)]

    mtimes_before = get_file_mtimes(project.root)
    assert runs.run_pending(project, list_landing_files(project)) == JobOutcome()
    assert get_file_mtimes(project.root) == mtimes_before


def test_restart_after_crash_at_any_step_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    baseline, crashed = (
        Project(spark, str(tmp_path / name)) for name in ("calm", "stopped")
    )
    for project in (baseline, crashed):
        write_landing_file(project, "in", line("a"), line("a"), line("b"))
        write_landing_file(project, "empty")
    listing = list_landing_files(baseline, MAY_1)
    runs.run_pending(baseline, listing)

    for target, method in [
        (crashed.stats, "upsert"),
        (crashed.manifest, "insert_absent"),
        (runs, "_close_audit"),
    ]:
        inject_failures(monkeypatch, target, method, SimulatedCrash(), times=1)
        with pytest.raises(SimulatedCrash):
            runs.run_pending(crashed, listing)
        assert rows(crashed.audit.read(), "status") == [("RUNNING",)] * 2
    runs.run_pending(Project(spark, crashed.root), listing)
    assert snapshot_tables(crashed) == snapshot_tables(baseline)


def test_rejected_runs_do_not_affect_rest_of_batch(project):
    write_landing_file(project, "good", line("a", user_id=None))
    write_landing_file(project, "lossy", line("b"), line("b"))
    batch = [Run(name, name, MAY_1) for name in ("good", "lossy", "vanished")]
    assert (
        runs.run_audited(project, batch, TransformSettings(blocking=(DROP_RATE_CHECK,)))
        == batch[:1]
    )
    assert rows(project.audit.read(), "run_id", "status") == [
        ("good", "SUCCESS"),
        ("lossy", "FAILED"),
        ("vanished", "FAILED"),
    ]
    assert rows(project.checks.read().groupBy("run_id").count()) == [
        ("good", 5),
        ("lossy", 5),
    ]
    for table in (project.curated, project.metrics, project.stats, project.manifest):
        assert rows(table.read(), "raw_file") == [("good",)]


def test_unreadable_files_do_not_block_the_backlog(project):
    write_landing_file(project, "good", line("a"))
    # Simulate gzip files that were truncated in transit.
    truncated_gzip = gzip.compress(line("b").encode())[:-20]
    for name in ("cut off 100%.jsonl.gz", "parts/0.json.gz"):
        write_landing_file(project, name)
        Path(project.landing.path, name).write_bytes(truncated_gzip)

    listing = list_landing_files(project)
    outcome = runs.run_pending(project, listing, supervision=RunPolicy(retries=0))
    assert outcome == JobOutcome(published=1, refused=2)
    assert rows(project.audit.read(), "raw_path", "status") == [
        ("data/raw/cut off 100%.jsonl.gz", "FAILED"),
        ("data/raw/good", "SUCCESS"),
        ("data/raw/parts", "FAILED"),
    ]
    assert rows(project.manifest.read(), "raw_file") == [("good",)]


def test_backfill_overwrites_only_partitions_in_range_even_with_empty_input(project):
    for day in (1, 2, 3):
        write_landing_file(project, f"old_2025-05-0{day}", line(f"old {day}"), at=1)
    runs.run_pending(project, list_landing_files(project))
    mtimes_before = get_file_mtimes(project.curated.folder("2025-05-03"))
    write_landing_file(project, "new_2025-05-01", line("new 1"), at=2)
    write_landing_file(project, "new_2025-05-02", at=2)

    for _ in range(2):
        assert (
            main(["backfill", project.root, "--first=2025-05-01", "--last=2025-05-02"])
            == 0
        )
        assert rows(project.curated.read(), "event_id") == [("new 1",), ("old 3",)]
        assert project.metrics.read().count() == 2
    assert get_file_mtimes(project.curated.folder("2025-05-03")) == mtimes_before


def test_rerunning_quality_checks_upserts_one_row_per_check(project):
    for user_id in (None, 1):
        write_landing_file(project, "in", line("a", user_id=user_id))
        transform.record_checks(project, [Run("r1", "in", MAY_1)])
    assert rows(project.checks.read(), "passed") == [(True,)] * 5


def test_crash_before_manifest_write_does_not_double_count_metrics(
    project, monkeypatch
):
    job = MetricsUpsert(
        project.daily_metrics, project.manifest, f"{project.root}/journal"
    )
    initial_events = [event("a"), event("b")]
    inject_failures(
        monkeypatch, project.manifest, "insert_absent", SimulatedCrash(), times=1
    )
    with pytest.raises(SimulatedCrash):
        job.run(events(project.spark, initial_events), "r1")

    raw_df = events(project.spark, [*initial_events, event("c", raw_file="next.jsonl")])
    assert rows(job.run(raw_df, "r2"), "added", "action") == [(1, "updated")]
    assert rows(job.run(raw_df, "r3")) == []
    assert rows(project.daily_metrics.read()) == [(MAY_1, "view", 3)]
    assert rows(project.manifest.read(), "run_id") == [("r1",), ("r2",)]


def test_published_metrics_are_overwritten_unless_cumulative(project):
    for name, options, count in [
        ("a", [], 1),
        ("b", [], 1),
        ("c", ["--cumulative-metrics"], 3),
    ]:
        write_landing_file(project, name, line(name))
        main(["pending", project.root, *options])
        assert rows(project.daily_metrics.read()) == [(MAY_1, "view", count)]


def test_plans_run_against_exported_project(spark, tmp_path):
    project = Project(spark, f"{tmp_path}/my feed")
    data_dir = f"{tmp_path}/snapshot"
    write_landing_file(project, "done 100%", line("a"), "", "garbage")
    lenient_options = ["--block-on", DROP_RATE_CHECK, "--max-drop-pct=50"]
    assert main(["pending", project.root, "--date=2025-05-01", *lenient_options]) == 0
    write_landing_file(project, "new_2025-05-02", line("a"))
    main(["export", project.root, data_dir, "--deliveries"])

    def run_plan(name, *columns):
        return rows(discover_plans()[name](spark, data_dir), *columns)

    assert run_plan("quarantine_bad_lines") == [
        ("done 100%", 3, "garbage", "malformed")
    ]
    assert run_plan("pending_files") == [("new_2025-05-02", MAY_1.replace(day=2), 1)]
    assert run_plan("late_arrivals", "days_late") == [(0,), (1,), (None,)]
    written_bytes = run_plan("newest_run_stats", "curated_bytes")
    assert run_plan("output_folder_bytes", "total_bytes") == written_bytes != [(0,)]
    assert run_plan("bookkeeping_gaps") == []


def test_command_line(project, capsys, data_root):
    write_landing_file(project, "events_2025-05-01.jsonl", line("a"), at=1)
    write_landing_file(project, "events_2025-05-02.jsonl", line(None), at=2)
    assert main(["init", project.root]) == 0
    assert all(table.exists() for table in project.tables)
    assert main(["daily", project.root, "--block-on", DROP_RATE_CHECK]) == EXIT_REJECTED
    assert main(["pending", project.root, "--feed", "forum"]) == 0
    assert main(["compact", project.root]) == 0
    assert main(["inspect", project.root]) == 0
    assert main(["plan", "quality_suite", f"{data_root}/sf0.001"]) == 0
    stdout = capsys.readouterr().out
    for expected in (
        "0 published, 1 refused",
        "2 published, 0 refused",
        "forum",
        "check_no",
    ):
        assert expected in stdout


def test_transform_command_processes_single_file(project):
    write_landing_file(project, "in", *map(line, "abcdefgh"))
    command = ["transform", project.root, "--run-id=r1", "--raw-file=in", "--files=1"]
    with pytest.raises(SystemExit):
        main([*command, "--date=2025-5-1"])
    assert main([*command, "--date=2025-05-01"]) == 0
    assert [len(table) for table in snapshot_tables(project)] == [8, 1, 0, 1, 5, 1, 1]
    assert project.curated.files().count() == 1


def test_crash_between_batches_does_not_lose_metrics(project):
    def crash_on_second_batch(project, batch, settings):
        if project.manifest.exists():
            raise SimulatedCrash
        return transform.transform(project, batch, settings)

    for name in "ab":
        write_landing_file(project, name, line(name))
    with pytest.raises(SimulatedCrash):
        settings = TransformSettings(runs_per_batch=1)
        runs.run_in_batches(
            project, list_landing_files(project), settings, crash_on_second_batch
        )
    runs.run_pending(project, list_landing_files(project))
    assert rows(project.daily_metrics.read()) == [(MAY_1, "view", 2)]
    assert project.unpublished.read().isEmpty()


def test_audit_retains_failed_run_and_restore_recovers_overwritten_data(
    project, capsys
):
    write_landing_file(project, "first", line("a"), line("a"), at=1)
    daily_command = ["daily", project.root, "--date=2025-05-01"]
    assert main([*daily_command, "--block-on", DROP_RATE_CHECK]) == EXIT_REJECTED
    assert main(daily_command) == 0
    assert rows(project.audit.read(), "status") == [("FAILED",), ("SUCCESS",)]
    assert project.checks.read().count() == 10

    write_landing_file(project, "second", line("b"), at=2)
    assert main([*daily_command, "--run-id=mine"]) == 0
    assert project.manifest.holds("run_id", "mine")
    main(["restore", project.root])
    assert rows(project.curated.read(), "event_id") == [("a",), ("b",)]
    mtimes_before = get_file_mtimes(project.root)
    main(["restore", project.root])
    assert get_file_mtimes(project.root) == mtimes_before
    assert capsys.readouterr().out.endswith("1 restored\n0 restored\n")


def test_landing_folder_is_relisted_only_when_file_is_missing(project, monkeypatch):
    listing_calls = inject_failures(
        monkeypatch, project.landing, "deliveries", None, times=0
    )
    write_landing_file(project, "stays", line("a"))
    runs.run_pending(project, list_landing_files(project))
    assert len(listing_calls) == 1

    write_landing_file(project, "goes", line("b"))
    listing = list_landing_files(project)
    Path(project.landing.path, "goes").unlink()
    assert runs.run_pending(project, listing) == JobOutcome(refused=1)
