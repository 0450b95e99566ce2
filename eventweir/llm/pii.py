"""Weakly supervised PII detection using only Spark SQL expressions.

No hand-labelled spans are required. Regex, gazetteer and context labelers vote on every candidate
in the corpus, expectation-maximisation estimates each labeler's reliability from their agreement
(Dawid and Skene, 1979), and the resulting soft labels train one classifier per PII kind (Ratner et
al., "Data Programming", NeurIPS 2016). Training needs only the count of each distinct vote and
feature vector, of which there are at most a few thousand per kind regardless of corpus size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.columns import let
from eventweir.llm.logistic import fit_logistic, sigmoid
from eventweir.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind
from eventweir.llm.spans import find_matches, match_to_span

BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.rule)

# Classifier features in addition to the votes: regexes on the candidate and on the preceding text.
_VALUE_FEATURES = (r"\A.{16}", r"\A.{24}", "[ ]", "[-(]")
_CONTEXT_FEATURES = (r"[:=] *\z", r"[\p{L}\p{N}#]\z")

# Prior on each labeler's reliability: its mean, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.9, 10
_RELIABILITY_RANGE = (0.55, 0.99)
_PROBABILITY_WITHOUT_VOTES = 0.05
_MASKED_VOTES_WEIGHT = 0.25
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class PiiKindModel:
    """Labeler reliabilities and classifier weights (intercept first) for one PII kind."""

    reliabilities: dict[str, float]
    weights: list[float]


def detect_pii(
    docs: DataFrame,
    model: Mapping[str, PiiKindModel] | None = None,
    min_score: float = 0.6,
    kinds: Sequence[PiiKind] = PII_KINDS,
) -> DataFrame:
    """Add or replace a `spans` column with the sorted PII spans in `text`; see the `spans` module.

    A candidate that passes its kind's rule is always included. Any other candidate needs a
    classifier score of at least `min_score`, and its kind gets a ``_like`` suffix if it failed a
    rule. If `model` is omitted, one is trained on `docs`. Null text yields no spans, and all rows
    are preserved regardless of id.
    """
    model = model or train_span_model(docs, kinds)

    def select_spans(kind: PiiKind, matches: Column) -> Column:
        intercept, *weights = model[kind.name].weights
        rank = kinds.index(kind)

        def score_match(match: Column, features: Column) -> Column:
            terms = F.zip_with(
                features, F.lit(weights), lambda value, weight: value * weight
            )
            log_odds = F.aggregate(
                terms, F.lit(intercept), lambda acc, term: acc + term
            )
            is_base = features[0] == 1
            name = F.when(features[0] < 0, f"{kind.name}_like").otherwise(kind.name)
            span_rank = F.when(is_base, rank).otherwise(len(kinds) + rank)
            return match_to_span(
                match, span_rank, name, is_base, 1 / (1 + F.exp(-log_odds))
            )

        spans = F.transform(
            matches,
            lambda m: let(_extract_features(kind, m), lambda x: score_match(m, x)),
        )
        return F.filter(spans, lambda s: s["is_base"] | (s["score"] >= min_score))

    return docs.withColumn(
        "spans", F.sort_array(_flat_map_candidates(kinds, select_spans))
    )


def train_span_model(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> dict[str, PiiKindModel]:
    """Train one model per PII kind on all candidates in the `text` column."""

    def featurize(kind: PiiKind, matches: Column) -> Column:
        name = F.lit(kind.name).alias("kind")
        return F.transform(
            matches,
            lambda m: F.struct(name, _extract_features(kind, m).alias("features")),
        )

    candidates = docs.select(F.inline(_flat_map_candidates(kinds, featurize)))
    pattern_counts = sorted(candidates.groupBy("kind", "features").count().collect())
    num_features = len(LABELERS) + len(_VALUE_FEATURES) + len(_CONTEXT_FEATURES)
    model = {}
    for kind in kinds:
        kind_rows = [
            (*features, count)
            for name, features, count in pattern_counts
            if name == kind.name
        ]
        matrix = np.array(kind_rows, float).reshape(-1, num_features + 1)
        model[kind.name] = _fit_kind_model(matrix[:, :-1], matrix[:, -1])
    return model


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability and each vote pattern's probability of being PII with EM.

    Reliability is accuracy excluding abstentions. Labelers are assumed to make independent errors
    and to be better than chance.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_ITERATIONS):
        posteriors = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        updated = ((correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / total_votes).clip(
            *_RELIABILITY_RANGE
        )
        if np.allclose(updated, reliabilities, atol=1e-7):
            break
        reliabilities = updated
    return reliabilities, np.where(
        votes.any(axis=1), posteriors, _PROBABILITY_WITHOUT_VOTES
    )


def _fit_kind_model(features: np.ndarray, counts: np.ndarray) -> PiiKindModel:
    """Fit one kind's model, adding vote-masked rows so it also learns to classify without votes."""
    reliabilities, soft_labels = estimate_reliabilities(
        features[:, : len(LABELERS)], counts
    )
    masked_features = features * (np.arange(features.shape[1]) >= len(LABELERS))
    weights = fit_logistic(
        np.vstack([features, masked_features]),
        np.tile(soft_labels, 2),
        np.append(counts, counts * _MASKED_VOTES_WEIGHT),
        ridge=0.05,
    )
    return PiiKindModel(dict(zip(LABELERS, reliabilities.tolist())), weights.tolist())


def _extract_features(kind: PiiKind, match: Column) -> Column:
    value_features = [match["value"].rlike(pattern) for pattern in _VALUE_FEATURES]
    context_features = [match["before"].rlike(pattern) for pattern in _CONTEXT_FEATURES]
    return F.concat(
        kind.votes(match),
        F.array(*value_features, *context_features).cast("array<int>"),
    )


def _flat_map_candidates(
    kinds: Sequence[PiiKind], func: Callable[[PiiKind, Column], Column]
) -> Column:
    """Apply `func` to each kind's candidates in the `text` column and concatenate the results."""
    text = F.col("text").cast("string")
    groups = []
    for prefilter in dict.fromkeys(kind.needs for kind in kinds):
        results = [
            func(k, find_matches(text, k.pattern))
            for k in kinds
            if k.needs == prefilter
        ]
        groups.append(
            F.when(text.rlike(prefilter), F.concat(*results)).otherwise(F.array())
        )
    return F.concat(*groups)
