"""Extract the main text of web pages by diffing each page against pages with neighbouring URLs.

Pages on the same host that are adjacent in path order almost always share a template. Their lines
are aligned by longest common subsequence (LCS), and the shared lines are removed. This catches
boilerplate that the markup does not identify, while `markup` removes boilerplate that varies from
page to page.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.inputs import map_records, deduplicate_by_id, whole
from eventweir.llm.markup import parse_page
from eventweir.llm.urls import url_host, url_path
from eventweir.llm.words import hash_words
from eventweir.operators.ranking import add_running_aggregates
from eventweir.operators.skew import prepare_build_side
from eventweir.scratch import eager_checkpoint

# A neighbour sharing at least this fraction of a page's characters is a duplicate, so it cannot
# help identify the template.
_DUPLICATE_PAGE_THRESHOLD = 0.95

# A line marked up as article content is removed only if all non-duplicate neighbours contain it
# and there are at least this many of them.
_MIN_VOTES_TO_OVERRIDE_MARKUP = 4


class _PageOutline(NamedTuple):
    page_id: int
    place: int
    path: str
    is_declared: bool
    hashes: np.ndarray
    lengths: np.ndarray


def extract_main_text(
    pages_df: DataFrame, neighbours: int = 4, run_pages: int = 256
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `n_chars` for each (page_id, url, html) row.

    The text has one line per HTML block; see `template_lines` for which lines are removed. Null or
    empty HTML produces empty text. Pages with no host or no neighbours are cleaned using markup
    only. Null and duplicate ids are handled by `deduplicate_by_id`.
    """
    pages_df = deduplicate_by_id(
        pages_df.select("page_id", "url", "html"), "page_id", "html"
    )
    template_lines_df = prepare_build_side(
        template_lines(pages_df, neighbours, run_pages)
    )
    url = F.make_valid_utf8(F.col("url").cast("string"))
    parsed_df = map_records(
        pages_df.select(F.col("page_id").cast("long"), url, whole("html")),
        lambda records: (
            (*page_fields, parse_page(html).lines) for *page_fields, html in records
        ),
        "page_id long, url string, lines array<string>",
    )
    line_indices = F.transform("lines", lambda _, i: i)
    content_indices = F.array_except(
        line_indices, F.coalesce("template_lines", F.array())
    )
    text = F.array_join(F.transform(content_indices, lambda i: F.get("lines", i)), "\n")
    extracted_df = parsed_df.join(template_lines_df, "page_id", "left").select(
        "page_id", "url", text.alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def template_lines(
    pages_df: DataFrame, neighbours: int = 4, run_pages: int = 256
) -> DataFrame:
    """Return the `template_lines` indices of each page that has any. Expects deduplicated pages.

    Each page is compared with up to `neighbours` pages on either side in path order, excluding
    duplicates. A line is part of the template if it appears in a majority of the neighbours that
    share the longest directory prefix with the page. Lines are shuffled only as hashes. Each host
    is split into overlapping chunks of `run_pages` pages, which does not affect the result.
    """

    def build_outlines(records: Iterable[tuple]) -> Iterator[tuple]:
        for *page_fields, html in records:
            lines, is_declared = parse_page(html)
            if lines:
                yield *page_fields, is_declared, hash_words(lines), list(
                    map(len, lines)
                )

    url = F.make_valid_utf8(F.col("url").cast("string"))
    url_columns = url_host(url).alias("host"), url_path(url).alias("path")
    input_df = pages_df.select(
        F.col("page_id").cast("long"), *url_columns, whole("html")
    )
    outlines_df = map_records(
        input_df.filter(F.col("host") != ""),
        build_outlines,
        "page_id long, host string, path string, is_declared boolean, hashes array<long>, "
        "lengths array<int>",
    )
    numbered_df = add_running_aggregates(
        eager_checkpoint(outlines_df),
        ["host"],
        ["path", "page_id"],
        {"pages": F.lit(1)},
    )
    position = F.col("pages_so_far")
    chunk_ids = F.sequence(
        *[
            F.floor((position + direction * neighbours) / run_pages)
            for direction in (-1, 1)
        ]
    )
    chunked_df = (
        numbered_df.withColumn("place", position)
        .select("host", F.explode(chunk_ids).alias("run"), *_PageOutline._fields)
        .repartition("host", "run")
        .sortWithinPartitions("host", "run", "place")
    )

    def diff_pages(records: Iterable[tuple]) -> Iterator[tuple]:
        for (_, chunk_id), rows in groupby(records, itemgetter(0, 1)):
            chunk = [_PageOutline(*row[2:]) for row in rows]
            for i, page in enumerate(chunk):
                neighbour_pages = (
                    chunk[max(i - neighbours, 0) : i]
                    + chunk[i + 1 : i + 1 + neighbours]
                )
                if page.place // run_pages == chunk_id and (
                    line_indices := _find_template_lines(page, neighbour_pages)
                ):
                    yield page.page_id, line_indices

    return map_records(
        chunked_df, diff_pages, "page_id long, template_lines array<int>"
    )


def longest_common_subsequence(
    lines: Sequence[int], other_lines: Sequence[int]
) -> list[int]:
    """Return the indices in `lines` of a longest common subsequence with `other_lines`."""
    common_lines = set(lines).intersection(other_lines)
    indices = [i for i, line in enumerate(lines) if line in common_lines]
    left = [lines[i] for i in indices]
    right = [line for line in other_lines if line in common_lines]
    if left == right:
        return indices
    return [indices[i] for i in _hirschberg(np.array(left), np.array(right), 0)]


def _find_template_lines(
    page: _PageOutline, neighbour_pages: Sequence[_PageOutline]
) -> list[int]:
    line_hashes = page.hashes.tolist()
    directories = page.path.split("/")[:-1]
    comparisons = []
    for neighbour in neighbour_pages:
        shared_indices = longest_common_subsequence(
            line_hashes, neighbour.hashes.tolist()
        )
        if (
            not shared_indices
            or page.lengths[shared_indices].sum()
            < _DUPLICATE_PAGE_THRESHOLD * page.lengths.sum()
        ):
            comparisons.append(
                (
                    len(commonprefix([directories, neighbour.path.split("/")[:-1]])),
                    shared_indices,
                )
            )
    if page.is_declared:
        min_votes = max(len(comparisons), _MIN_VOTES_TO_OVERRIDE_MARKUP)
    else:
        max_prefix_length = max(
            (prefix_length for prefix_length, _ in comparisons), default=0
        )
        comparisons = [
            comparison
            for comparison in comparisons
            if comparison[0] == max_prefix_length
        ]
        min_votes = len(comparisons) // 2 + 1
    votes = np.bincount(
        np.array([i for _, shared_indices in comparisons for i in shared_indices], int)
    )
    return np.flatnonzero(votes >= min_votes).tolist()


def _hirschberg(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    """Compute a longest common subsequence in linear space (Hirschberg, 1975)."""
    if not len(left) or not len(right):
        return []
    if len(left) == 1 or np.array_equal(left, right):
        return list(range(offset, offset + len(left))) if left[0] in right else []
    middle = len(left) // 2
    forward_lengths = _lcs_lengths(left[:middle], right)
    backward_lengths = _lcs_lengths(left[middle:][::-1], right[::-1])[::-1]
    split_index = int(np.argmax(forward_lengths + backward_lengths))
    prefix_indices = _hirschberg(left[:middle], right[:split_index], offset)
    return prefix_indices + _hirschberg(
        left[middle:], right[split_index:], offset + middle
    )


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    row = np.zeros(len(right) + 1, np.int32)
    for line in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == line)))
    return row
