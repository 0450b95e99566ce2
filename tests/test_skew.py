"""Tests for correctness and task balance when one hot key holds a third of the rows."""

import random
import re
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from eventweir.operators import curation, redelivery, visits
from eventweir.operators.components import connected_components
from eventweir.operators.quality import EVENT_SUITE
from eventweir.operators.ranking import add_running_aggregates, top_n_per_group
from eventweir.operators.skew import find_hot_keys, join_lookup_table
from eventweir.schemas import BIGINT, struct
from eventweir.sources.tables import create_literal_df
from tests.support import at, configured, event, events, sorted_rows, rows

ROWS = 150_000


@pytest.fixture
def skewed(spark):
    return spark.range(0, ROWS, 1, 24).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


@pytest.fixture
def skewed_events(skewed):
    """Return events where a third of the rows are identical and a sixth have a null event_id."""
    fields = {name: F.lit(value) for name, value in event("").items()}
    event_id = F.when(F.col("id") % 6 != 1, F.col("key").cast("string"))
    return skewed.withColumns(fields | {"event_id": event_id}).drop("id", "key")


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_only_the_hot_key(skewed):
    assert rows(find_hot_keys(skewed, ["key"]), "key") == [(0,)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, ROWS, 2).selectExpr("id AS key", "id + 1 AS value")
    assert rows(join_lookup_table(skewed, lookup_df, ["key"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(ROWS).toDF("key")
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(skewed.join(lookup_df, "key")) > 1 / 3
        assert (
            largest_task_share(join_lookup_table(skewed, lookup_df, ["key"], "inner"))
            < 1 / 5
        )


def test_lookup_join_broadcasts_only_if_measured_size_is_below_threshold(
    spark, skewed, capsys
):
    lookup_df = spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS value")
    for threshold, expect_broadcast in [("1m", True), ("50KB", False)]:
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            join_lookup_table(skewed, lookup_df, ["key"]).explain()
        assert ("SortMergeJoin" not in capsys.readouterr().out) == expect_broadcast


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_carry_across_partitions(skewed):
    numbers_df = skewed.filter("id < 9000").selectExpr(
        "id", "nullif(key % 50, 0) AS group"
    )
    result = add_running_aggregates(
        numbers_df,
        ["group"],
        ["id"],
        sums={"n": F.col("id") % 5},
        peaks={"top": F.col("id") % 777},
    )
    groups = {}
    for row_id, group in rows(numbers_df):
        groups.setdefault(group, []).append(row_id)
    expected = []
    for group, row_ids in groups.items():
        sums = list(accumulate(row_id % 5 for row_id in row_ids))
        maxima = accumulate((row_id % 777 for row_id in row_ids), max)
        expected += [
            (n, group, s, sums[-1], maximum)
            for n, s, maximum in zip(row_ids, sums, maxima)
        ]
    assert rows(result) == sorted_rows(expected)
    assert largest_task_share(result.filter("n_so_far >= 0")) < 1 / 3


def test_deduplication_drops_all_but_one_row_for_hot_id(skewed_events):
    drop_counts_df = (
        curation.dropped(skewed_events).groupBy("event_id", "reason").count()
    )
    assert rows(drop_counts_df) == [
        ("0", "duplicate", ROWS // 3 - 1),
        (None, "null_event_id", ROWS // 6),
    ]


def test_all_rows_for_hot_id_are_flagged_as_duplicates(skewed_events):
    assert rows(
        EVENT_SUITE.flag(skewed_events, ["raw_file"]).groupBy("failed_checks").count()
    ) == [
        ("", ROWS // 2),
        ("no_duplicate_event_id", ROWS // 3),
        ("non_null_event_id", ROWS // 6),
    ]


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1_500, leaf) for leaf in range(1_000, 2_000)],
        (7, 7),
    ]
    edges_df = create_literal_df(
        spark, [{"a": a, "b": b} for a, b in edges], struct(a=BIGINT, b=BIGINT)
    )
    assert rows(connected_components(edges_df, "a", "b")) == [
        *[(node, 0) for node in range(1, 300)],
        *[(node, 1_000) for node in range(1_001, 2_000)],
    ]


def test_placeholder_ids_in_every_file_generate_no_candidate_pairs(spark, monkeypatch):
    candidate_dfs = []
    generate_pairs = redelivery._proposed_pairs

    def proposed_pairs_spy(bundles):
        candidate_dfs.append(generate_pairs(bundles))
        return candidate_dfs[-1]

    monkeypatch.setattr(redelivery, "_proposed_pairs", proposed_pairs_spy)
    # All files have the same four ids, and a fifth that only files 0 and 1 share.
    raw_df = spark.range(20_000).selectExpr(
        "string(id) AS raw_file",
        "explode(array('', '0-0', 'null', 'n/a', string(greatest(id, 1)))) AS event_id",
    )
    assert rows(redelivery.find_overlapping_files(raw_df)) == [("0", "1", 5, 1.0, True)]
    assert candidate_dfs[0].count() == 1


def test_file_pairs_match_brute_force_when_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(redelivery, "_FILES_PER_BLOCK", 3)
    rng = random.Random(1)
    files = {
        f"{n:02}": {str(int(rng.paretovariate(0.5))) for _ in range(25)}
        for n in range(40)
    }
    raw_df = events(
        spark, [event(key, raw_file=name) for name, ids in files.items() for key in ids]
    )
    all_pairs = [(a, b, len(files[a] & files[b])) for a, b in combinations(files, 2)]
    actual = rows(
        redelivery.find_overlapping_files(raw_df), "file_a", "file_b", "shared_ids"
    )
    assert actual == [pair for pair in all_pairs if pair[2] >= 5]
    assert 0 < len(actual) < len(all_pairs)


def test_sharded_version_count_is_exact_for_hot_id(skewed):
    fields = {name: F.lit(value) for name, value in event("").items()}
    overrides = {
        "event_id": F.col("key").cast("string"),
        "user_id": F.col("id") % 3_000,
    }
    raw_df = skewed.withColumns(fields | overrides).drop("id", "key")
    hot_row_count = ROWS // 3
    expected_conflict = ("0", hot_row_count, 1, 1_000, "user_id", "conflict")
    assert rows(curation.duplicate_conflicts(raw_df)) == [expected_conflict]
    assert rows(curation.drop_causes(raw_df)) == [
        ("a.jsonl", 0, hot_row_count - 1_000, 0, 999)
    ]


def test_six_placeholder_ids_in_most_files_generate_few_candidate_pairs(
    spark, monkeypatch
):
    candidate_dfs = []
    generate_pairs = redelivery._proposed_pairs

    def proposed_pairs_spy(bundles):
        candidate_dfs.append(generate_pairs(bundles))
        return candidate_dfs[-1]

    monkeypatch.setattr(redelivery, "_proposed_pairs", proposed_pairs_spy)
    rng = random.Random(1)
    files = {
        f"{n:03}": {key for key in "abcdef" if rng.random() < 0.95} for n in range(800)
    }
    files |= {"x": set("abcdz"), "y": set("abcdz")}
    raw_df = events(
        spark, [event(key, raw_file=name) for name, ids in files.items() for key in ids]
    )
    group_ids = {name: name for name in files}
    for _ in range(3):
        for a, b in combinations(files, 2):
            if len(files[a] & files[b]) >= 5:
                group_ids[a] = group_ids[b] = min(group_ids[a], group_ids[b])
    assert (
        dict(rows(redelivery.group_overlapping_files(raw_df), "raw_file", "group_id"))
        == group_ids
    )
    assert candidate_dfs[0].count() < len(files)


@pytest.mark.usefixtures("as_if_large")
def test_large_top_n_ranks_within_input_partitions_first(skewed, capsys):
    top_n_df = top_n_per_group(skewed.filter("key < 2"), ["key"], 1_500, F.desc("id"))
    top_n_df.explain()
    assert re.search(r"hashpartitioning\(key#\w+, _slice#", capsys.readouterr().out)
    expected = [(ROWS - 3 * rank, 0, rank) for rank in range(1, 1_501)]
    assert rows(top_n_df) == sorted_rows([*expected, (1, 1, 1)])


@pytest.mark.usefixtures("as_if_large")
def test_session_window_gets_one_row_per_time_bucket_when_bot_repeats_ids(
    spark, monkeypatch
):
    # Two sessions of 20 half-hour buckets each, with an event id for every pair of buckets.
    buckets = [*range(20), *range(30, 50)]
    records = [
        (1, str(pair), at(minutes=30 * bucket))
        for pair in combinations(buckets, 2)
        for bucket in pair
    ]
    original_fuse, window_row_counts = visits.fuse, []

    def fuse_spy(spans, gap_micros):
        window_row_counts.append(spans.count())
        return original_fuse(spans, gap_micros)

    monkeypatch.setattr(visits, "fuse", fuse_spy)
    events_df = spark.createDataFrame(
        records, "user_id long, event_id string, event_ts timestamp"
    )
    assert (
        rows(visits.sessionize_events(events_df), "event_count")
        == [(20 * 19 // 2 + 20 * 20,)] * 2
    )
    assert window_row_counts == [len(buckets)]
