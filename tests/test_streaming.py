"""Tests for streaming jobs that restart after every delivery and may replay micro-batches."""

import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from eventweir.cli import main
from eventweir.plans import streams
from eventweir.schemas import PROCESSED_FILES
from eventweir.sources.landing import LandingFolder
from eventweir.sources.tables import TABLE_SCHEMAS, load, create_empty_df
from eventweir.streaming.batch_log import RETAINED_REVISIONS
from eventweir.streaming.dedup import BoundedDedup, ExactDedup
from eventweir.streaming.ingest import Ingest
from eventweir.streaming.metrics import DailyMetrics
from eventweir.streaming.monitors import QualityWindows, RunStatus
from eventweir.streaming.visits import UserVisits
from tests.support import (
    ARROW_SCHEMAS,
    MAY_1,
    at,
    configured,
    event,
    events,
    get_file_mtimes,
    line,
    rows,
    iso_timestamp,
)


class StreamHarness:
    """Feeds records to a streaming job, recreating the job for each delivery."""

    def __init__(self, spark, folder: Path, job_class, table_name="raw_events"):
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.job = lambda: job_class(spark, str(folder / "job"))
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
            str(self.inbox)
        )
        self.schema = ARROW_SCHEMAS[table_name]

    def deliver(self, *records, batch_twice=True):
        table = pa.Table.from_pylist(list(records), self.schema)
        pq.write_table(table, self.inbox / f"{uuid.uuid4()}.parquet")
        self.job().catch_up(self.stream)
        if batch_twice:
            delete_last_commit(self.job().folder)
            self.job().catch_up(self.stream)
        return self.job().result()


def delete_last_commit(folder) -> None:
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    commits_dir = Path(folder, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def plain(**offset):
    return at(**offset).replace(tzinfo=None)


def make_stream_event(event_id, day, **overrides):
    defaults = {
        "ingested_at": iso_timestamp(days=day),
        "run_dt": MAY_1 + timedelta(day),
    }
    return event(event_id, **defaults | overrides)


def test_ingest_resumes_and_writes_nothing_without_new_input(spark, tmp_path):
    parts_dir = tmp_path / "data" / "raw" / "big.jsonl"
    parts_dir.mkdir(parents=True)
    landing = LandingFolder(spark, str(parts_dir.parent))
    job = Ingest(
        landing,
        f"{tmp_path}/warehouse/stream",
        create_empty_df(spark, PROCESSED_FILES.schema),
    )
    for part_index, lines in enumerate(
        [[line("a"), line("a"), "{"], [line("a"), line("b")]]
    ):
        (parts_dir / str(part_index)).write_text("\n".join(lines))
        main(["stream", str(tmp_path)])
        delete_last_commit(job.folder)
        main(["stream", str(tmp_path)])
    assert rows(job.result()) == [("big.jsonl", 5, 2)]
    assert rows(job.events.read(), "event_id", "dt") == [("a", MAY_1), ("b", MAY_1)]

    mtimes_before = get_file_mtimes(tmp_path)
    main(["stream", str(tmp_path)])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_exact_dedup_state_persists_across_restarts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ExactDedup)
    harness.deliver(event("a", device="first"), event(None))
    result = harness.deliver(
        event("a", device="again", ts="1970"), event("", device="first")
    )
    assert rows(result, "event_id", "device") == [("", "first"), ("a", "first")]


def test_exact_dedup_emits_one_complete_input_row_per_id(spark, data_root):
    raw_rows = rows(load(spark, f"{data_root}/sf0.01", "raw_events"))
    emitted_rows = rows(streams.stream_dedup_events(spark, f"{data_root}/sf0.01"))
    assert [row[0] for row in emitted_rows] == sorted(
        {row[0] for row in raw_rows} - {None}
    )
    assert set(emitted_rows) <= set(raw_rows)


def test_bounded_dedup_evicts_expired_ids_and_flags_late_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, BoundedDedup)
    harness.deliver(
        make_stream_event("a", 0),
        make_stream_event("fast clock", 0, ingested_at="2035-01-01T00:00:00Z"),
    )
    harness.deliver(
        make_stream_event("a", 2), make_stream_event("b", 2), make_stream_event(None, 2)
    )
    harness.deliver(make_stream_event("c", 20))
    result = harness.deliver(
        make_stream_event("a", 21),
        make_stream_event("straggler", 17),
        make_stream_event("in time", 18),
    )

    assert rows(result, "event_id", "outcome") == [
        ("a", "accepted"),
        ("a", "accepted"),
        ("b", "accepted"),
        ("c", "accepted"),
        ("fast clock", "accepted"),
        ("in time", "accepted"),
        ("straggler", "late"),
        (None, "null_event_id"),
    ]
    state_df = spark.read.format("statestore").load(
        f"{harness.job().folder}/checkpoint"
    )
    assert rows(state_df, "key.event_id") == [("a",), ("c",), ("in time",)]


def test_bounded_dedup_preserves_all_ids_and_null_id_rows(spark, data_root):
    raw_df = load(spark, f"{data_root}/sf0.01", "raw_events")
    result = streams.stream_dedup_bounded_state(spark, f"{data_root}/sf0.01")
    assert set(rows(result, "event_id")) == set(rows(raw_df, "event_id"))
    null_id_filter = "event_id IS NULL"
    assert rows(result.filter(null_id_filter), *raw_df.columns) == rows(
        raw_df.filter(null_id_filter)
    )
    accepted_ids = rows(result.filter("outcome = 'accepted'"), "event_id")
    assert len(accepted_ids) < 1.01 * len(set(accepted_ids))


def test_higher_priority_duplicate_moves_count_to_its_date(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, DailyMetrics)
    assert rows(harness.deliver(event("a"))) == [(MAY_1, "view", 1)]
    preferred_event = event("a", dt=None, ingested_at=iso_timestamp())
    assert rows(harness.deliver(preferred_event)) == [(None, "view", 1)]
    result = harness.deliver(
        preferred_event, event("a", ingested_at=None), event("a", raw_file="b.jsonl")
    )
    assert rows(result) == [(MAY_1, "view", 1), (None, "view", 1)]


def test_late_invalid_row_still_fails_its_quality_window(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, QualityWindows)
    harness.deliver(
        event("a", ingested_at=iso_timestamp()),
        event("b", ingested_at=iso_timestamp(minutes=30)),
    )
    result = harness.deliver(
        event(None, ingested_at=iso_timestamp(minutes=30, microseconds=-1)),
        event("c", ingested_at="?"),
    )
    assert rows(result, "window_start", "row_count", "passed") == [
        (plain(), 2, False),
        (plain(minutes=30), 1, True),
        (None, 1, True),
    ]


def test_late_start_message_does_not_reopen_run(spark, tmp_path):
    def make_run_message(message_id, status, seconds):
        sent_at = at(seconds=seconds)
        return {
            "message_id": message_id,
            "run_id": "r",
            "status": status,
            "sent_at": sent_at,
        }

    harness = StreamHarness(spark, tmp_path, RunStatus, "run_messages")
    harness.deliver(make_run_message(2, "FAILED", 9))
    result = harness.deliver(
        make_run_message(3, "RUNNING", 1.5), make_run_message(1, "SUCCESS", 9)
    )
    assert rows(result, "status", "duration_s") == [("FAILED", 7.5)]


def test_late_rows_merge_and_extend_sessions(spark, tmp_path):
    def make_event_at(event_id, minutes):
        """Build an event offset by `minutes` from midnight at the start of a new week."""
        return event(event_id, ts=iso_timestamp(days=4, minutes=minutes))

    def to_minute_offset(timestamp):
        return (timestamp - plain(days=4)) / timedelta(minutes=1)

    def collect_sessions(result):
        return [
            (to_minute_offset(first_ts), to_minute_offset(last_ts), count)
            for first_ts, last_ts, count in rows(
                result, "first_ts", "last_ts", "event_count"
            )
        ]

    harness = StreamHarness(spark, tmp_path, UserVisits)
    result = harness.deliver(
        make_event_at("a", -20), make_event_at("a", 40), make_event_at("b", 71)
    )
    assert collect_sessions(result) == [(-20, -20, 1), (40, 40, 1), (71, 71, 1)]
    assert collect_sessions(harness.deliver(make_event_at("c", 10))) == [
        (-20, 40, 2),
        (71, 71, 1),
    ]
    assert collect_sessions(harness.deliver(make_event_at("d", -50))) == [
        (-50, 40, 3),
        (71, 71, 1),
    ]


def test_starting_job_preserves_session_config(spark, tmp_path):
    conf_before = spark.conf.getAll
    StreamHarness(spark, tmp_path, ExactDedup).deliver(event("a"), batch_twice=False)
    assert spark.conf.getAll == conf_before


def test_state_partitions_are_capped_regardless_of_shuffle_partitions(spark, tmp_path):
    with configured(spark, {"spark.sql.shuffle.partitions": "5000"}):
        StreamHarness(spark, tmp_path, QualityWindows).deliver(
            event("a"), batch_twice=False
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    state_store_dirs = list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))
    assert len(state_store_dirs) == QualityWindows.max_state_partitions


def test_late_duplicate_does_not_replace_on_time_event_in_either_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, BoundedDedup)
    harness.deliver(make_stream_event("clock", 20), batch_twice=False)
    duplicates = [
        make_stream_event("x", 1),
        make_stream_event("x", 21),
        make_stream_event("y", 21),
        make_stream_event("y", 1),
    ]
    result = harness.deliver(*duplicates, batch_twice=False).filter(
        "event_id != 'clock'"
    )
    assert rows(result, "event_id", "arrived_at", "outcome") == [
        (event_id, plain(days=day), outcome)
        for event_id in "xy"
        for day, outcome in [(1, "late"), (21, "accepted")]
    ]


def test_ingest_does_not_open_files_in_manifest(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    # Deliberately corrupt archive, so any attempt to scan it fails.
    (tmp_path / "raw" / "done.gz").write_bytes(b"no archive")
    (tmp_path / "raw" / "new [1] 100%").write_text(line("a"))
    landing = LandingFolder(spark, f"{tmp_path}/raw")
    job = Ingest(landing, f"{tmp_path}/job", spark.sql("SELECT 'done.gz' AS raw_file"))
    job.catch_up(landing.arrivals())
    assert rows(job.result()) == [("new [1] 100%", 1, 1)]


@pytest.mark.parametrize("job_class", [DailyMetrics, UserVisits])
def test_files_read_per_batch_do_not_grow_over_time(
    spark, tmp_path, monkeypatch, job_class
):
    job = job_class(spark, str(tmp_path))
    file_counts = []
    original_load = DataFrameReader.load

    def load_spy(*args, **kwargs):
        df = original_load(*args, **kwargs)
        file_counts[-1] += len(df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "load", load_spy)
    for batch_id in range(3 + RETAINED_REVISIONS):
        file_counts.append(0)
        row = event(
            f"e{batch_id}",
            raw_file=f"f{batch_id}",
            ts=iso_timestamp(days=batch_id, hours=12),
        )
        job.apply(events(spark, [row]), batch_id)
    assert file_counts[-2:] == file_counts[1:3]
