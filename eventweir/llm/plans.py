"""Query plans that run each corpus operator on its full table in `data_dir` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.llm import pii, secret_scan
from eventweir.llm.bpe import encode
from eventweir.llm.decontamination import detect_contamination
from eventweir.llm.embedding_dedup import cluster_embeddings
from eventweir.llm.html_extraction import extract_main_text
from eventweir.llm.jaccard_join import cluster_near_duplicates
from eventweir.llm.line_dedup import remove_repeated_lines
from eventweir.llm.quality import score_quality
from eventweir.llm.spans import span_digest
from eventweir.llm.token_counts import count_tokens
from eventweir.llm.vocabulary import load_vocabulary
from eventweir.sources.tables import load


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding a 1,024-token context window."""
    return count_tokens(load(spark, data_dir, "documents"), load_vocabulary(tokenizer))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    docs = load(spark, data_dir, "documents")
    return encode(docs, load_vocabulary(tokenizer), with_decoded=True).select(
        token_digest()
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links (cosine threshold 0.98) and connected component."""
    return cluster_embeddings(load(spark, data_dir, "embeddings"))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII spans, such as addresses, card numbers and names, in each document."""
    annotated = pii.detect_pii(load(spark, data_dir, "documents"))
    return annotated.select("doc_id", *span_digest(F.col("spans"), pii.BASE_KINDS))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    return remove_repeated_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that copy a benchmark item and return each document's best match."""
    return detect_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links (Jaccard threshold 0.8 over five-word shingles)."""
    return cluster_near_duplicates(load(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    return extract_main_text(load(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `keep` flag and quality posteriors."""
    return quality_by_source(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans of passwords, keys and other random strings in each document."""
    annotated = secret_scan.detect_secrets(load(spark, data_dir, "documents"))
    return annotated.select(
        "doc_id", *span_digest(F.col("spans"), secret_scan.BASE_KINDS)
    )


def quality_by_source(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents that have no URL, using `source` as the host and `lang` as the path."""
    return score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def token_digest() -> list[Column]:
    """Return columns for the document id, token count, and hashes of the token ids and decoded text."""
    return [
        F.col("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
