"""Learn a lexicon of abusive words from document-level toxicity labels.

Each word is modelled as either neutral (occurring in toxic documents at the base rate) or abusive
(occurring almost only in toxic documents). Its prior is the fraction of abusive words with the same
stem (empirical Bayes), so a rare inflection can be learned from one or two occurrences.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.logistic import sigmoid
from eventweir.operators.ranking import top_n_per_group
from eventweir.scratch import checkpoint_with_metrics

MAX_CANDIDATES = 200_000

_STEM_CHARS = 4
_WORDS_NAMED_PER_DOC = 4

# Expected and minimum toxic rate among documents that contain an abusive word.
_EXPECTED_SHARE, _LEAST_SHARE = 0.95, 0.8

# Smoothing per stem: a pseudo-count of words, and their prior probability of being abusive.
_PRIOR_WORDS, _PRIOR_CHANCE = 2, 1e-3
_PRIOR_RANGE = (1e-4, 0.9)
_NUM_ITERATIONS = 10


def learn_toxic_words(
    examples: DataFrame, max_candidates: int = MAX_CANDIDATES
) -> frozenset[str]:
    """Learn abusive words from (doc_id, toxic, words) rows of distinct, space-separated words.

    Only the top `max_candidates` words by evidence are evaluated. Every rare word in a heavily
    duplicated toxic text also looks abusive, so each document contributes only its top few words.
    Rows with a null `toxic` label are ignored. Returns an empty set unless both classes occur.
    """
    occurrences = examples.filter(F.col("toxic").isNotNull()).select(
        "doc_id", "toxic", F.explode(F.split("words", " ")).alias("word")
    )
    word_counts, metrics = checkpoint_with_metrics(
        occurrences.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("docs")
        ),
        share=F.zeroifnull(F.sum("toxic") / F.sum("docs")),
    )
    if not 0 < metrics["share"] < _EXPECTED_SHARE:
        return frozenset()
    candidates = _score_candidate_words(
        word_counts, metrics["share"], max_candidates
    ).toArrow()
    posteriors = _compute_posteriors(
        *[candidates[name].to_numpy() for name in ("evidence", "stem", "kin")]
    )
    if not len(
        selected := candidates.filter(posteriors >= 0.5).select(["word", "evidence"])
    ):
        return frozenset()
    abusive_words = F.broadcast(examples.sparkSession.createDataFrame(selected))
    matches = occurrences.filter(F.col("toxic") > 0.5).join(abusive_words, "word")
    top_words = top_n_per_group(
        matches, ["doc_id"], _WORDS_NAMED_PER_DOC, F.desc("evidence"), "word"
    )
    return frozenset(row.word for row in top_words.select("word").distinct().collect())


def _score_candidate_words(
    word_counts: DataFrame, base_rate: float, limit: int
) -> DataFrame:
    """Return the top `limit` candidate words by log-likelihood ratio (`evidence`).

    Each row also has the hashed `stem` and the number of other words with that stem (`kin`).
    """
    toxic_count = F.col("toxic")
    doc_count = F.col("docs")
    toxic_log_ratio = math.log(_EXPECTED_SHARE / base_rate)
    clean_log_ratio = math.log((1 - _EXPECTED_SHARE) / (1 - base_rate))
    evidence = (
        toxic_count * toxic_log_ratio + (doc_count - toxic_count) * clean_log_ratio
    )
    stemmed = word_counts.withColumn(
        "stem", F.xxhash64(F.substring("word", 1, _STEM_CHARS))
    )
    stem_counts = stemmed.groupBy("stem").agg((F.count("*") - 1).alias("kin"))
    return (
        stemmed.filter(toxic_count >= _LEAST_SHARE * doc_count)
        .join(stem_counts, "stem")
        .select("word", evidence.alias("evidence"), "stem", "kin")
        .orderBy(F.desc("evidence"), "word")
        .limit(limit)
    )


def _compute_posteriors(
    evidence: np.ndarray, stems: np.ndarray, n_variants: np.ndarray
) -> np.ndarray:
    """Compute each word's probability of being abusive, using a leave-one-out prior per stem."""
    _, stem_idx = np.unique(stems, return_inverse=True)
    prior = np.full(len(evidence), _PRIOR_CHANCE)
    for _ in range(_NUM_ITERATIONS):
        posteriors = sigmoid(evidence + np.log(prior / (1 - prior)))
        n_abusive_variants = np.bincount(stem_idx, posteriors)[stem_idx] - posteriors
        prior = (n_abusive_variants + _PRIOR_WORDS * _PRIOR_CHANCE) / (
            n_variants + _PRIOR_WORDS
        )
        prior = prior.clip(*_PRIOR_RANGE)
    return posteriors
