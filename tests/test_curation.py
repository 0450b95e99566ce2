import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventweir.operators import curation
from eventweir.operators.metrics import (
    compute_daily_counts,
    compute_daily_counts_from_raw,
)
from eventweir.plans import curation as plans
from tests.awkward import generate_edge_case_tables
from tests.support import MAY_1, event, events, get_file_mtimes, rows, write_tables


def test_dedup_keeps_earliest_row_by_parsed_ingestion_timestamp(spark):
    duplicates = [
        event("x", device="unreadable", ingested_at="0"),
        event("x", device="later", ingested_at="2025-05-01T08:00:00Z"),
        event("x", device="first", ingested_at="2025-05-01T09:00:00+05:30"),
    ]
    assert rows(curation.curate_events(events(spark, duplicates)), "device") == [
        ("first",)
    ]


def test_dedup_keeps_one_whole_row_and_orders_nulls_last(spark):
    duplicates = [
        event("x", user_id=None, country="AA"),
        event("x", user_id=9, country=None),
    ]
    assert rows(
        curation.curate_events(events(spark, duplicates)), "user_id", "country"
    ) == [(9, None)]


def test_dedup_matches_event_ids_exactly_and_per_file_by_default(spark):
    raw_df = events(
        spark, [*map(event, ["x", "X", "x ", "", None]), event("x", raw_file="b.jsonl")]
    )
    assert curation.curate_events(raw_df).count() == 5
    assert curation.curate_events(raw_df, curation.GLOBAL_DEDUP_KEYS).count() == 4


def test_curation_is_invariant_to_row_order_and_exact_duplicates(spark):
    records = generate_edge_case_tables(seed=2)["raw_events"]
    shuffled_df = events(spark, records[::-1] + records).repartition(5)
    assert rows(curation.curate_events(shuffled_df)) == rows(
        curation.curate_events(events(spark, records))
    )


def test_union_of_curated_and_dropped_rows_equals_input(spark):
    raw_df = events(spark, generate_edge_case_tables(seed=3)["raw_events"])
    dropped_df = curation.cast_event_types(curation.dropped(raw_df).drop("reason"))
    assert rows(dropped_df.unionByName(curation.curate_events(raw_df))) == rows(
        curation.cast_event_types(raw_df)
    )


def test_daily_counts_do_not_require_tie_breakers_after_event_type(spark):
    raw_df = events(spark, generate_edge_case_tables(seed=4)["raw_events"])
    pruned_df = raw_df.drop("subreddit", "device", "country", "run_dt")
    assert rows(compute_daily_counts_from_raw(pruned_df)) == rows(
        compute_daily_counts(curation.curate_events(raw_df))
    )


def test_rerun_overwrites_its_run_date_partitions_even_with_empty_output(
    spark, tmp_path
):
    days = [MAY_1.replace(day=day) for day in (1, 2, 3)]
    initial_events = [event(f"old {day}", run_dt=day) for day in days]
    rerun_events = [event("new", run_dt=days[0]), event(None, run_dt=days[1])]
    output_dir = str(tmp_path / "store")
    plans.curated_events(
        spark, write_tables(tmp_path / "first", raw_events=initial_events), output_dir
    )
    stored_df = plans.curated_events(
        spark, write_tables(tmp_path / "next", raw_events=rerun_events), output_dir
    )
    assert rows(stored_df, "run_dt", "event_id", "dt") == [
        (days[0], "new", MAY_1),
        (days[2], "old 2025-05-03", MAY_1),
    ]


def test_union_of_clean_and_quarantined_rows_equals_input(spark, data_root, tmp_path):
    plans.quarantine_failing_rows(spark, f"{data_root}/sf0.001", f"{tmp_path}/rows")
    raw_df = spark.read.parquet(f"{data_root}/sf0.001/raw_events.parquet")
    clean_df = spark.read.parquet(f"{tmp_path}/rows/verdict=clean")
    quarantined_df = spark.read.parquet(f"{tmp_path}/rows/verdict=quarantine")
    assert rows(clean_df.union(quarantined_df), *raw_df.columns) == rows(raw_df)
    assert clean_df.filter(F.col("failed_checks") != "").isEmpty()


def test_report_rejects_non_empty_output_directory(spark, data_root, tmp_path):
    (tmp_path / "precious").touch()
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        plans.dropped_rows(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before
