"""Column helpers for slash-separated paths, treated as plain strings without normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Return the part after the last slash, or the whole path if there is no slash."""
    return F.substring_index(path, "/", -1)


def parent(path: Column) -> Column:
    """Return the part before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def path_prefixes(path: Column) -> Column:
    """Return all prefixes of a path, e.g. ``[a, a/b, a/b/c]`` for ``a/b/c``."""
    depth = F.size(F.split(path, "/"))
    return F.transform(
        F.sequence(F.lit(1), depth),
        lambda num_parts: F.call_function(
            "substring_index", path, F.lit("/"), num_parts
        ),
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes. Unlike form decoding, this preserves plus signs."""
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
