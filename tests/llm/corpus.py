"""Helpers for generating small synthetic test corpora."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_STOP_WORDS = "the of and to in a is it".split()


def words(seed, count: int) -> list[str]:
    """Generate synthetic prose-like words, about 30% of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(seed, count: int = 80) -> str:
    return " ".join(words(seed, count)).capitalize() + "."


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Replace up to `num_edits` randomly chosen words in the text with new ones."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), min(num_edits, len(tokens))):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(spark, texts):
    """Create a documents DataFrame from a dict keyed by id, or a list whose indices are the ids."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(list(pairs), DOCUMENT_SCHEMA).coalesce(2)
