"""Document quality scoring that combines a text classifier with host and path priors.

Each host's proportion of good documents has a Beta prior centred on the corpus proportion, and each
path's has one centred on its host's. Both prior strengths are estimated from the corpus by the
method of moments (empirical Bayes), so sites with few documents are shrunk towards the parent level.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.inputs import map_records, deduplicate_by_id, whole
from eventweir.llm.quality_evidence import MAX_TRAINING_ROWS, train_text_model
from eventweir.operators.skew import join_lookup_table
from eventweir.scratch import eager_checkpoint, checkpoint_with_metrics

# Prior strength bounds, in documents. The minimum still shrinks a single-document site; the maximum
# effectively falls back to the parent level.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9

# Cap the site prior so that strong enough text evidence can always override it.
_MAX_SITE_CONFIDENCE = 0.99


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return `doc_id`, a `keep` flag and the underlying scores for each (doc_id, text) row.

    `host` and `path` identify a document's source; the `urls` module derives them from a URL. A
    document is kept if its posterior `quality` is at least `min_quality` and it is not `toxic`.
    `text_quality` is the text-only score, and `host_quality` and `path_quality` are the posterior
    proportions of good documents in its host and path. See `train_text_model` for the `labels` schema.

    Null or blank text gets quality 0 and is excluded from site statistics. A null host or path is
    treated as a regular group. Null and duplicate ids are handled by `deduplicate_by_id`.
    """
    host = host.cast("string")
    path = path.cast("string")
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(host).alias("host"),
        F.xxhash64(host, F.isnull(host), path).alias("path"),
        "text",
    )
    keyed_docs = deduplicate_by_id(keyed_docs, "doc_id")
    model = train_text_model(keyed_docs, labels, max_training_rows)

    def score_records(records: Iterable[tuple]) -> Iterator[tuple]:
        for *keys, text in records:
            yield *keys, model.log_odds(text) if text.strip() else None, model.is_toxic(
                text
            )

    schema = "doc_id long, host long, path long, log_odds double, toxic boolean"
    text_scores = map_records(
        keyed_docs.withColumn("text", whole("text")), score_records, schema
    )
    scored_docs = with_site_posteriors(text_scores, model.prior_log_odds)
    keep = (F.col("quality") >= min_quality) & ~F.col("toxic")
    score_columns = ("quality", "text_quality", "host_quality", "path_quality")
    return scored_docs.select("doc_id", keep.alias("keep"), *score_columns, "toxic")


def with_site_posteriors(text_scores: DataFrame, prior_log_odds: float) -> DataFrame:
    """Add the quality score columns to (host, path, log_odds) rows.

    The input log-odds assume `prior_log_odds`, which is replaced by the posterior of the document's
    path. Site posteriors are leave-one-out, so a document's own text is not counted twice.
    """
    text_quality = F.col("text_quality")
    text_scores, corpus_stats = checkpoint_with_metrics(
        text_scores.withColumn("text_quality", _sigmoid(F.col("log_odds"))),
        mean=F.coalesce(F.avg(text_quality), F.lit(0.5)),
        variance=F.zeroifnull(F.var_pop(text_quality)),
    )
    mean = F.lit(corpus_stats["mean"])
    variance = corpus_stats["variance"]
    path_stats = eager_checkpoint(
        text_scores.filter(text_quality.isNotNull())
        .groupBy("host", "path")
        .agg(F.count("*").alias("path_docs"), F.sum(text_quality).alias("path_good"))
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_docs").alias("host_docs"), F.sum("path_good").alias("host_good")
    )
    host_stats, host_strength = _estimate_prior_strength(
        host_stats, "host", mean, variance
    )

    def estimate_host_quality(excluded_docs: Column, excluded_good: Column) -> Column:
        remaining_counts = (
            F.col("host_docs") - excluded_docs,
            F.col("host_good") - excluded_good,
        )
        return _smoothed_mean(*remaining_counts, mean, host_strength)

    path_prior_mean = estimate_host_quality(F.col("path_docs"), F.col("path_good"))
    site_stats = join_lookup_table(path_stats, host_stats, ["host"]).drop("host")
    site_stats, path_strength = _estimate_prior_strength(
        site_stats, "path", path_prior_mean, variance
    )

    host_quality = estimate_host_quality(F.lit(1), text_quality)
    remaining_counts = F.col("path_docs") - 1, F.col("path_good") - text_quality
    path_quality = _smoothed_mean(*remaining_counts, host_quality, path_strength)
    prior = F.greatest(
        F.lit(1 - _MAX_SITE_CONFIDENCE),
        F.least(path_quality, F.lit(_MAX_SITE_CONFIDENCE)),
    )
    quality = _sigmoid(F.col("log_odds") - prior_log_odds + F.log(prior / (1 - prior)))
    return join_lookup_table(text_scores, site_stats, ["path"]).select(
        *text_scores.columns,
        F.zeroifnull(quality).alias("quality"),
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality"),
    )


def _estimate_prior_strength(
    groups: DataFrame, level: str, prior_mean: Column, variance: float
) -> tuple[DataFrame, float]:
    """Return the checkpointed groups and their prior strength as a pseudo-count of documents.

    If a fraction rho of the document `variance` is between groups, the mean of n documents has an
    expected squared deviation from `prior_mean` of variance * (1 + (n - 1) * rho) / n, and the prior
    strength is 1 / rho - 1.
    """
    doc_count = F.col(f"{level}_docs")
    good_count = F.col(f"{level}_good")
    groups, metrics = checkpoint_with_metrics(
        groups,
        excess=F.zeroifnull(
            F.sum(doc_count * (good_count / doc_count - prior_mean) ** 2 - variance)
        ),
        most=F.zeroifnull(F.sum((doc_count - 1) * variance)),
    )
    if min(metrics.values()) <= 0:
        return groups, _STRONGEST_PRIOR
    return groups, min(
        max(metrics["most"] / metrics["excess"] - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _smoothed_mean(
    doc_count: Column, good_count: Column, prior_mean: Column, strength: float
) -> Column:
    return (good_count + prior_mean * strength) / (doc_count + strength)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
