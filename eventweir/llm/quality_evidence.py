"""Text-only quality and toxicity model, trained on labelled documents.

Low-quality text is detected from language-independent features: symbols, uppercase, lists and
repetition. Toxicity is detected with a small lexicon learned from the documents labelled toxic.
"""

import math
import operator
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.inputs import map_records, whole
from eventweir.llm.logistic import fit_logistic
from eventweir.llm.toxic_words import learn_toxic_words
from eventweir.llm.words import plain_words
from eventweir.scratch import eager_checkpoint

MAX_TRAINING_ROWS = 20_000

_NUM_FEATURES = 14
_Z_SCORE_LIMIT = 6
_MIN_SPREAD = 0.05

# Toxic words also have benign uses, so require multiple occurrences, and more for longer texts.
_TOXIC_USES, _WORDS_PER_TOXIC_USE = 2, 2_000


def _classify_char(char: str) -> int:
    checks = (
        char.isupper(),
        char.isalpha(),
        char.isdigit(),
        char.isspace(),
        char in ".,;:?'\"()-",
    )
    return (*checks, True).index(True)


_CHAR_CLASSES = np.array(
    [_classify_char(chr(code)) for code in range(0x10000)], np.uint8
)


@dataclass(frozen=True)
class TextModel:
    """A linear quality classifier over text features, plus a lexicon of toxic words."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior_log_odds: float
    toxic_words: frozenset[str]

    def log_odds(self, text: str) -> float:
        """Return the log-odds that `text` is good quality, under the training set's class prior."""
        z_scores = _clipped_z_scores(
            extract_text_features(text), self.centre, self.spread
        )
        return float(self.weights[0] + z_scores @ self.weights[1:])

    def is_toxic(self, text: str) -> bool:
        words = plain_words(text)
        toxic_count = sum(map(self.toxic_words.__contains__, words))
        return toxic_count >= _TOXIC_USES + len(words) // _WORDS_PER_TOXIC_USE


def train_text_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> TextModel:
    """Train on at most `max_training_rows` labelled documents, sampled by a hash of their id.

    `labels` has `doc_id`, `quality` and optionally `toxic`; each label is 0, 1 or null for unknown.
    Duplicate labels are averaged. Without both good and bad examples, every text is scored as good.
    """
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None)
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(
            F.avg(F.col("quality").cast("double")).alias("quality"),
            F.avg(toxic.cast("double")).alias("toxic"),
        )
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_training_rows)
    )

    def featurize(records: Iterable[tuple]) -> Iterator[tuple]:
        for *id_and_labels, text in records:
            if text.strip():
                yield *id_and_labels, extract_text_features(text), " ".join(
                    set(plain_words(text))
                )

    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = eager_checkpoint(
        map_records(
            labelled_docs.select(
                F.col("doc_id").cast("long"), "quality", "toxic", whole("text")
            ),
            featurize,
            "doc_id long, quality double, toxic double, features array<double>, words string",
        )
    )
    training_table = (
        examples.filter(F.col("quality").isNotNull())
        .drop("words")
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.array(training_table["features"].to_pylist()).reshape(
        -1, _NUM_FEATURES
    )
    classifier_params = _fit_quality_classifier(
        features, training_table["quality"].to_numpy()
    )
    return TextModel(*classifier_params, learn_toxic_words(examples))


def extract_text_features(text: str) -> list[float]:
    """Compute character, word and line ratio features. `text` must contain at least one word.

    Word ratios are smoothed so that very short texts do not produce outliers.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
    upper, lower, digits, _, punctuation, symbols = np.bincount(
        _CHAR_CLASSES.take(code_points, mode="clip"), minlength=6
    ).tolist()
    words, lines = text.split(), text.splitlines()
    counts = Counter(words)
    visible_chars = upper + lower + digits + punctuation + symbols
    smoothed_word_count = len(words) + 5
    return [
        upper / (upper + lower + 10),
        digits / (visible_chars + 20),
        punctuation / (visible_chars + 20),
        symbols / (visible_chars + 20),
        math.sqrt(symbols / (visible_chars + 20)),
        math.log((visible_chars + 25) / smoothed_word_count),
        sum(n for word, n in counts.items() if len(word) == 1 and not word.isalnum())
        / smoothed_word_count,
        (sum(n for word, n in counts.items() if len(word) <= 3) + 1.5)
        / smoothed_word_count,
        sum(map(operator.eq, words, words[1:])) / smoothed_word_count,
        sum(map(operator.eq, words, words[2:])) / smoothed_word_count,
        (max(counts.values()) - 1) / smoothed_word_count,
        math.log(len(words) / len(counts)) / math.log(smoothed_word_count),
        (len(lines) - len(set(lines))) / (len(lines) + 5),
        1 - (sum(map(len, set(lines))) + 100) / (sum(map(len, lines)) + 100),
    ]


def _clipped_z_scores(features, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    return ((features - mean) / std).clip(-_Z_SCORE_LIMIT, _Z_SCORE_LIMIT)


def _fit_quality_classifier(features: np.ndarray, labels: np.ndarray) -> tuple:
    if not 0 < labels.sum() < len(labels):
        default_log_odds = math.log(99)
        weights = np.append(default_log_odds, np.zeros(_NUM_FEATURES))
        return (
            np.zeros(_NUM_FEATURES),
            np.ones(_NUM_FEATURES),
            weights,
            default_log_odds,
        )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), _MIN_SPREAD)
    z_scores = _clipped_z_scores(features, mean, std)
    weights = fit_logistic(z_scores, labels, np.ones(len(labels)), ridge=0.5)
    return mean, std, weights, math.log(labels.sum() / (1 - labels).sum())
