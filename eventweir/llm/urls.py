"""Extract URL components. Malformed URLs never raise, and missing components are empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)"
)


def url_host(url: Column) -> Column:
    """Return the lowercase host, without the port."""
    return F.lower(F.regexp_replace(_extract_url_part(url, 1), r"\.?(:[0-9]*)?$", ""))


def url_path(url: Column) -> Column:
    """Return the path, without the query string or fragment."""
    return _extract_url_part(url, 2)


def url_section(url: Column) -> Column:
    """Return the top-level directory of the path."""
    return F.regexp_extract(url_path(url), "^/([^/]*)/", 1)


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PATTERN, group_idx
    )
