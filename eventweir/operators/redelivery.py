"""Detect redelivered files that contain the same events under different file names.

A self-join on event id would be quadratic for a placeholder id that appears in every file. Two
optimizations avoid this while keeping the result exact:

* Ids that appear in exactly the same set of files are collapsed into one *bundle*, whose `weight`
  is its id count. A file delivered three times yields one bundle, regardless of its event count.
* Two files that share five ids still share at least one after each excludes its four most frequent
  ids (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006). Candidate pairs are generated
  from the remaining ids, and the frequent ids are then looked up only for those candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.columns import explode_records
from eventweir.operators.components import connected_components
from eventweir.operators.curation import with_id
from eventweir.operators.ranking import top_n_per_group
from eventweir.operators.skew import (
    SALT_BUCKETS_COL,
    join_lookup_table,
    collect_value_sets,
)
from eventweir.scratch import eager_checkpoint

MIN_SHARED_IDS = 5

_FILES_PER_BLOCK = 256
_HIGH_FANOUT_THRESHOLD = 32
_MEMBERSHIP_KEY = ["raw_file", "bundle"]


def find_overlapping_files(
    raw: DataFrame, min_shared: int = MIN_SHARED_IDS
) -> DataFrame:
    """Find file pairs that share at least `min_shared` ids.

    `overlap` is the fraction of the smaller file's ids that are shared.
    """
    ids_per_file = _get_ids_per_file(raw)
    bundles = _build_bundles(with_id(ids_per_file))
    frequent_bundles = _find_frequent_bundles(bundles, min_shared)
    prefix_bundles = bundles.join(frequent_bundles, _MEMBERSHIP_KEY, "anti").withColumn(
        "is_linked", F.lit(False)
    )
    pairs = _find_overlapping_pairs(
        bundles, frequent_bundles, prefix_bundles, min_shared
    )
    id_counts = eager_checkpoint(
        ids_per_file.groupBy("raw_file").agg(F.sum("count").alias("ids"))
    )
    shared_ids = F.col("shared_ids")
    return (
        pairs.join(id_counts.toDF("file_a", "ids_a"), "file_a")
        .join(id_counts.toDF("file_b", "ids_b"), "file_b")
        .select(
            "file_a",
            "file_b",
            shared_ids,
            (shared_ids / F.least("ids_a", "ids_b")).alias("overlap"),
            (shared_ids == F.greatest("ids_a", "ids_b")).alias("same_ids"),
        )
    )


def group_overlapping_files(
    raw: DataFrame, min_shared: int = MIN_SHARED_IDS
) -> DataFrame:
    """Label each file with the id (minimum file name) and size of its group of overlapping files.

    A bundle of at least `min_shared` ids connects all of its files, so one edge from each to the
    first file is enough. In smaller bundles with high fan-out, each file is first compared with a
    hub file. Files linked to the hub are already in the same connected component, so only the
    remaining files generate candidate pairs.
    """
    bundles = _build_bundles(with_id(_get_ids_per_file(raw)))
    meets_threshold = F.col("weight") >= min_shared
    star_edges = bundles.filter(meets_threshold).select("first_file", "raw_file")
    small_bundles = bundles.filter(~meets_threshold)
    frequent_bundles = _find_frequent_bundles(small_bundles, min_shared)
    prefix_bundles = small_bundles.join(
        frequent_bundles, _MEMBERSHIP_KEY, "anti"
    ).withColumn("is_linked", F.lit(False))
    if not (
        high_fanout_bundles := prefix_bundles.filter(
            F.col("spread") > _HIGH_FANOUT_THRESHOLD
        )
    ).isEmpty():
        hub_edges = _find_hub_edges(small_bundles, high_fanout_bundles, min_shared)
        star_edges = star_edges.union(hub_edges.select("hub", "raw_file"))
        prefix_bundles = prefix_bundles.join(
            hub_edges, _MEMBERSHIP_KEY, "left"
        ).withColumn("is_linked", F.isnotnull("hub"))
    pairs = _find_overlapping_pairs(
        small_bundles, frequent_bundles, prefix_bundles, min_shared
    ).select("file_a", "file_b")
    components = connected_components(pairs.union(star_edges), "file_a", "file_b").toDF(
        "raw_file", "group_id"
    )

    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_files")
    )
    files = (
        raw.select("raw_file")
        .distinct()
        .join(components, "raw_file", "left")
        .withColumn("group_id", F.coalesce("group_id", "raw_file"))
    )
    grouped_files = join_lookup_table(files, group_sizes, ["group_id"]).fillna(
        {"group_files": 1}
    )
    return grouped_files.select("raw_file", "group_id", "group_files")


def _get_ids_per_file(raw: DataFrame) -> DataFrame:
    """Return one row per file and potentially shared id, plus a `count` of each file's other ids.

    The other ids are counted under a null id, so only the first shuffle processes every id.
    """
    is_shared = (F.size("values") > 1) | (F.col(SALT_BUCKETS_COL) > 1)
    id_file_pairs = collect_value_sets(with_id(raw), "event_id", "raw_file").select(
        F.when(is_shared, F.col("event_id")).alias("event_id"),
        F.explode("values").alias("raw_file"),
    )
    return eager_checkpoint(id_file_pairs.groupBy("event_id", "raw_file").count())


def _build_bundles(ids_per_file: DataFrame) -> DataFrame:
    """Return one row per bundle and file, with the bundle's `weight`, `spread` and `first_file`.

    A set of files is fingerprinted by its size (`spread`) and the XOR of 128-bit file name hashes,
    so the set is never collected. Each bundle is identified by its minimum event id.
    """
    hashes = {f"hash_{seed}": F.xxhash64(F.lit(seed), "raw_file") for seed in (1, 2)}
    representatives = (
        ids_per_file.groupBy("event_id")
        .agg(
            F.count("*").alias("spread"),
            F.min("raw_file").alias("first_file"),
            *[F.bit_xor(expr).alias(name) for name, expr in hashes.items()],
        )
        .filter(F.col("spread") > 1)
        .groupBy(*hashes, "spread", "first_file")
        .agg(F.min("event_id").alias("event_id"), F.count("*").alias("weight"))
        .drop(*hashes)
    )
    members = join_lookup_table(
        ids_per_file.drop("count"), representatives, ["event_id"], "inner"
    )
    return eager_checkpoint(members.withColumnRenamed("event_id", "bundle"))


def _find_frequent_bundles(bundles: DataFrame, min_shared: int) -> DataFrame:
    """Find the frequent bundles that each file can exclude from candidate pair generation."""
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("raw_file").orderBy("place")
    )
    return eager_checkpoint(
        top_n_per_group(
            bundles, ["raw_file"], min_shared - 1, F.desc("spread"), "bundle"
        )
        .withColumn("weight_so_far", cumulative_weight)
        .filter(F.col("weight_so_far") < min_shared)
        .select("raw_file", "bundle")
    )


def _find_hub_edges(
    bundles: DataFrame, high_fanout_bundles: DataFrame, min_shared: int
) -> DataFrame:
    """Find the files in each high-fan-out bundle that share at least `min_shared` ids with its hub.

    The `hub` is the member file with the highest total weight across `bundles`.
    """
    file_weights = bundles.groupBy("raw_file").agg(F.sum("weight").alias("riches"))
    hubs = (
        join_lookup_table(high_fanout_bundles, file_weights, ["raw_file"], "inner")
        .groupBy("bundle")
        .agg(F.max_by("raw_file", F.struct("riches", "raw_file")).alias("hub"))
    )
    candidate_edges = eager_checkpoint(
        join_lookup_table(
            high_fanout_bundles.select("bundle", "raw_file"), hubs, ["bundle"], "inner"
        )
    )
    verified_edges = (
        candidate_edges.select("raw_file", "hub")
        .distinct()
        .join(bundles, "raw_file")
        .join(
            bundles.select(F.col("raw_file").alias("hub"), "bundle"), ["hub", "bundle"]
        )
        .groupBy("raw_file", "hub")
        .agg(F.sum("weight").alias("shared_ids"))
        .filter(F.col("shared_ids") >= min_shared)
    )
    return eager_checkpoint(
        candidate_edges.join(verified_edges, ["raw_file", "hub"], "semi")
    )


def _find_overlapping_pairs(
    bundles: DataFrame,
    frequent_bundles: DataFrame,
    prefix_bundles: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Return the candidate pairs from `prefix_bundles` that share at least `min_shared` ids."""
    candidate_pairs = eager_checkpoint(_proposed_pairs(prefix_bundles))
    both_directions = explode_records(
        [
            {"raw_file": F.col("file_a"), "partner": F.col("file_b")},
            {"raw_file": F.col("file_b"), "partner": F.col("file_a")},
        ]
    )
    frequent_matches = (
        candidate_pairs.select("file_a", "file_b", both_directions)
        .join(frequent_bundles, "raw_file")
        .join(bundles.withColumnRenamed("raw_file", "partner"), ["partner", "bundle"])
        .select("file_a", "file_b", "bundle", "weight")
        .distinct()
        .drop("bundle")
    )
    return (
        candidate_pairs.unionByName(frequent_matches)
        .groupBy("file_a", "file_b")
        .agg(F.sum("weight").alias("shared_ids"))
        .filter(F.col("shared_ids") >= min_shared)
    )


def _proposed_pairs(bundles: DataFrame) -> DataFrame:
    """Generate candidate pairs of files that share a bundle, with their total shared weight.

    Within a bundle, a pair is skipped if both files have `is_linked` set. Bundles with many files
    are split into blocks to limit join skew.
    """
    num_blocks = F.ceil(F.col("spread") / _FILES_PER_BLOCK)
    members = bundles.select(
        "bundle",
        F.pmod(F.xxhash64("raw_file"), num_blocks).alias("block"),
        F.col("raw_file").alias("member"),
        "is_linked",
        "weight",
    )
    unlinked_files = bundles.filter(~F.col("is_linked")).select(
        "bundle",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        "raw_file",
    )
    pair_cols = ("member", "raw_file")
    return (
        members.join(unlinked_files, ["bundle", "block"])
        .filter(F.col("is_linked") | (F.col("member") < F.col("raw_file")))
        .groupBy(
            F.least(*pair_cols).alias("file_a"), F.greatest(*pair_cols).alias("file_b")
        )
        .agg(F.sum("weight").alias("weight"))
    )
