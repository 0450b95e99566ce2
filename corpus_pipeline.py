"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the output of the previous stage, and the directory of the
input tables. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.columns import pushdown_barrier
from eventweir.llm.bpe import encode
from eventweir.llm.decontamination import find_benchmark_matches
from eventweir.llm.inputs import deduplicate_by_id, temp_column_name
from eventweir.llm.jaccard_join import cluster_near_duplicates
from eventweir.llm.line_dedup import remove_repeated_lines
from eventweir.llm.plans import quality_by_source, token_digest
from eventweir.llm.vocabulary import load_vocabulary
from eventweir.operators.skew import prepare_build_side
from eventweir.scratch import new_scratch_path
from eventweir.sources.tables import load, saved


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic and empty documents, using the `labels` table as training data."""
    quality_df = quality_by_source(docs, load(spark, sf_dir, "labels"))
    return _exclude_documents(docs, quality_df.filter(~F.col("keep")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones, and drop documents left blank as a result."""
    removed_col = temp_column_name(docs, "removed")
    deduped_df = remove_repeated_lines(docs, count_as=removed_col)
    has_removed_lines = F.col(removed_col) > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(has_removed_lines, F.length("text")).otherwise(
            F.col("n_chars")
        )
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    should_keep = pushdown_barrier(~has_removed_lines | F.col("text").rlike(r"\S"))
    return (
        deduped_df.withColumn(removed_col, should_keep)
        .filter(F.col(removed_col))
        .drop(removed_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return _exclude_documents(
        docs, cluster_near_duplicates(docs).filter(~F.col("kept"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match an item in the `benchmark` table."""
    return _exclude_documents(
        docs, find_benchmark_matches(docs, load(spark, sf_dir, "benchmark"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token count, round-trip digests and token `ids` for each document."""
    return encode(docs, load_vocabulary(), with_decoded=True).select(
        *token_digest(), "ids"
    )


PIPELINE_STAGES = [
    ("quality", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, saving each stage's output to shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_ids_df = prepare_build_side(rejected_df.select("doc_id"))
    return deduplicate_by_id(docs, "doc_id").join(rejected_ids_df, "doc_id", "anti")
