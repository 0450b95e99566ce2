"""Secret detection with regex rules and token randomness scores, using only Spark SQL expressions.

Two first-order character-level Markov chains are trained, one on random strings and one on ordinary
identifiers. A token is flagged as a secret if it is much more likely under the first than the second.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.columns import let
from eventweir.llm.spans import find_matches, match_to_span

BASE_KINDS = ("assign", "access", "hex")
MAX_TRAINING_DOCS = 2_000

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"
_MIN_ASSIGNED_CHARS = 8

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+",
    "/",
    "_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"

# Interpolation weights for smoothing transitions with the character-class and uniform distributions.
_CLASS_WEIGHT, _EVEN_WEIGHT = 0.15, 0.02
_SAMPLES_PER_DOC = 12

# Common source code terms, so the model learns identifiers even if the corpus contains none.
_CODE_WORDS = (
    "abstract account adapter application array async authentication backend block buffer build "
    "cache callback check client column config connection context controller count create data "
    "default delete document element error event exception execute factory field file filter "
    "format function get global group handler helper http image index input instance item java "
    "json key length library list load local manager max message method module name network "
    "number object option output package parameter path private project property provider public "
    "query queue read request response result schema server service session set size source start "
    "status stream string system table test thread timeout type update user util value view "
    "window worker write"
).split()


@dataclass(frozen=True)
class MarkovClassifier:
    """Log-likelihood ratios (random string vs. ordinary identifier) for each character bigram."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score `token` in nats; positive means likely random. Skips characters outside the alphabet."""
        ratios_csv = ",".join(f"{ratio:.3f}" for ratio in self.log_ratios.ravel())
        lookup = F.split(F.lit(ratios_csv), ",").cast("array<float>")
        return F.aggregate(
            _bigram_ids(token),
            F.lit(0.0),
            lambda acc, bigram_id: acc + lookup[bigram_id],
        )


def detect_secrets(
    docs: DataFrame,
    model: MarkovClassifier | None = None,
    min_ratio: float = 12.0,
    min_ratio_per_char: float = 0.3,
) -> DataFrame:
    """Add or replace a `spans` column with the sorted secret spans in `text`; see the `spans` module.

    Base spans cover an entire assignment of 8 or more characters to a name like ``password``
    (``assign``), an access key id (``access``), or 32 or more hex digits (``hex``). A token of 16 or
    more characters that contains a letter is a ``random`` span if its log-likelihood ratio (`score`)
    meets both thresholds. If `model` is omitted, one is trained on `generate_training_samples(docs)`.

    Null text yields no spans, and all rows are preserved regardless of id.
    """
    model = model or train_markov_classifier(generate_training_samples(docs))
    text = F.col("text").cast("string")

    def to_base_spans(kind: str, matches: Column) -> Column:
        span_fields = (
            F.lit(BASE_KINDS.index(kind)),
            F.lit(kind),
            F.lit(True),
            F.lit(None),
        )
        return F.transform(matches, lambda match: match_to_span(match, *span_fields))

    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 1))
            >= _MIN_ASSIGNED_CHARS
        )

    def score_match(match: Column) -> Column:
        ratio = F.when(
            match["value"].rlike("[A-Za-z]"), model.log_likelihood_ratio(match["value"])
        )
        return match_to_span(
            match, F.lit(len(BASE_KINDS)), F.lit("random"), F.lit(False), ratio
        )

    def is_random(span: Column) -> Column:
        scaled_threshold = (span["end"] - span["start"]) * min_ratio_per_char
        return span["score"] >= F.greatest(F.lit(min_ratio), scaled_threshold)

    spans = F.concat(
        to_base_spans(
            "assign",
            F.filter(find_matches(text, _ASSIGNMENT_PATTERN), meets_min_length),
        ),
        to_base_spans("access", find_matches(text, _ACCESS_KEY_PATTERN)),
        to_base_spans("hex", find_matches(text, _HEX_PATTERN)),
        F.filter(
            F.transform(find_matches(text, _TOKEN_PATTERN), score_match), is_random
        ),
    )
    return docs.withColumn("spans", F.sort_array(spans))


def train_markov_classifier(samples: DataFrame) -> MarkovClassifier:
    """Train both Markov chains on (token, is_random) rows, ignoring rows where either is null.

    Only the bigram counts are collected to the driver, at most 2 * 66^2 rows.
    """
    bigrams = samples.dropna(subset=["token", "is_random"]).select(
        F.col("is_random").cast("int"),
        F.explode(_bigram_ids(F.col("token"))).alias("pair"),
    )
    counts = np.zeros((2, len(_ALPHABET) ** 2))
    for is_random, bigram_id, count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random, bigram_id] = count
    identifier_probs, random_probs = map(
        _transition_probabilities, counts.reshape(2, len(_ALPHABET), -1)
    )
    return MarkovClassifier(np.log(random_probs / identifier_probs))


def generate_training_samples(
    docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> DataFrame:
    """Generate synthetic (token, is_random) rows for use when no labelled tokens are available.

    Negative samples are phrases formatted as identifiers. Their words come from common source code
    terms and from at most `max_docs` documents, sampled by a hash of their text. Positive samples
    are digests of the same phrases, encoded in common key formats.
    """
    texts = docs.select(F.col("text").cast("string")).withColumn(
        "seed", F.xxhash64("text")
    )
    sampled_seeds = texts.select("seed").distinct().orderBy("seed").limit(max_docs)
    corpus_words = texts.join(F.broadcast(sampled_seeds), "seed", "semi").select(
        "seed",
        F.regexp_extract_all("text", F.lit(r"(?U)\b[A-Za-z]{2,20}\b"), 0).alias(
            "words"
        ),
    )
    code_words = docs.sparkSession.range(max(max_docs // 2, 100)).select(
        F.col("id").alias("seed"), F.lit(_CODE_WORDS).alias("words")
    )

    def sample_phrases(words: Column) -> Column:
        def sample_word(sample_id: Column, position: int) -> Column:
            index = F.pmod(
                F.xxhash64("seed", sample_id, F.lit(position)), F.size(words)
            )
            return F.lower(words[index.cast("int")])

        sample_ids = F.sequence(F.lit(1), F.lit(_SAMPLES_PER_DOC))
        triples = F.transform(
            sample_ids,
            lambda n: F.concat_ws(" ", *[sample_word(n, k) for k in range(3)]),
        )
        return F.when(F.size(words) > 0, triples)

    phrases = corpus_words.unionByName(code_words).select(
        F.explode(let(F.col("words"), sample_phrases)).alias("phrase")
    )
    phrase = F.col("phrase")
    tokens = F.array(
        _choose_by_hash(_identifier_variants(phrase), phrase),
        _choose_by_hash(_keys(phrase), phrase),
    )
    samples = phrases.distinct().select(
        F.posexplode(tokens).alias("is_random", "token")
    )
    return samples.select("token", F.col("is_random").cast("boolean"))


def _identifier_variants(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    numeric_suffix = F.pmod(F.hash(phrase), F.lit(2100)).cast("string")
    return [
        *[join_words(phrase, separator) for separator in ("", "_", "-", "/")],
        join_words(F.initcap(phrase), ""),
        F.concat(F.lit("get"), join_words(F.initcap(phrase), "")),
        join_words(F.upper(phrase), "_"),
        join_words(F.concat_ws(" ", phrase, numeric_suffix), "_"),
    ]


def _keys(phrase: Column) -> list[Column]:
    digest = F.sha2(phrase, 256)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/", "")
    short_hex = F.substring(digest, 1, 40)
    url_safe = F.translate(base64, "+/", "-_")
    return [
        short_hex,
        F.upper(short_hex),
        base64,
        url_safe,
        base62,
        F.upper(base62),
        F.lower(base62),
    ]


def _choose_by_hash(choices: list[Column], seed: Column) -> Column:
    return F.elt(
        F.pmod(F.hash(seed, F.lit(len(choices))), F.lit(len(choices))) + 1, *choices
    )


def _bigram_ids(token: Column) -> Column:
    """Return the id of each character bigram in `token`."""

    def encode_bigrams(char_ids: Column) -> Column:
        left_ids = F.slice(char_ids, 1, F.greatest(F.size(char_ids) - 1, F.lit(0)))
        return F.transform(
            left_ids,
            lambda char_id, index: char_id * len(_ALPHABET) + char_ids[index + 1],
        )

    ascii_to_id = F.lit([_ALPHABET.find(chr(code)) for code in range(128)])
    char_ids = F.transform(
        F.split(token, ""), lambda char: F.get(ascii_to_id, F.ascii(char))
    )
    return let(F.filter(char_ids, lambda char_id: char_id >= 0), encode_bigrams)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(next | previous), with class backoff to avoid false positives on unseen bigrams."""
    membership = np.array(
        [[char in char_class for char_class in _CHAR_CLASSES] for char in _ALPHABET],
        float,
    )
    class_transitions = membership.T @ counts @ membership + 1
    class_transitions /= class_transitions.sum(axis=1, keepdims=True)
    backoff_probs = (
        membership @ (class_transitions / membership.sum(axis=0)) @ membership.T
    )
    bigram_probs = (counts + backoff_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    interpolated = (1 - _CLASS_WEIGHT) * bigram_probs + _CLASS_WEIGHT * backoff_probs
    return (1 - _EVEN_WEIGHT) * interpolated + _EVEN_WEIGHT / len(_ALPHABET)
