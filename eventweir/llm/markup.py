"""Visible text extraction from HTML pages, with markup-based boilerplate removal."""

import operator
import re
from collections import Counter
from functools import reduce
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void (no end tag), ignored (no readable text), heading and block-level.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)

# Maps a start tag to the open block elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar social sponsor sponsored subscribe".split()
)
_QUALIFIERS = frozenset("category has no tag with without".split())
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Context bit flags, inherited by an element's descendants.
_HIDDEN, _FURNITURE, _HEADER, _HEADING, _ARTICLE, _MAIN, _LINK = (
    1 << bit for bit in range(7)
)


class Page(NamedTuple):
    """Text lines in document order, and whether they came from an article or main element."""

    lines: list[str]
    is_declared: bool


def parse_page(html: str) -> Page:
    """Extract one line per block element, decoding entities and collapsing whitespace.

    Returns only the article text if there is any, then falls back to the main element, and finally
    to all lines except link-only ones. Malformed input never raises an error.
    """
    parser = _PageParser()
    # Treat marked sections as comments, as browsers do. HTMLParser would reject unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_line()
    for region in (_ARTICLE, _MAIN):
        if lines := [line for line, flags in parser.lines if flags & region]:
            return Page(lines, True)
    is_link = [flags & (_LINK | _HEADING) == _LINK for _, flags in parser.lines]
    return Page(
        [line for (line, _), skip in zip(parser.lines, is_link) if not skip], False
    )


class _OpenElement(NamedTuple):
    tag: str
    within: int
    block: str


class _PageParser(HTMLParser):
    """Collects each text line with the context flags common to all of its words."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[str, int]] = []
        self._open = [_OpenElement("", 0, "")]
        self._open_counts: Counter[str] = Counter()
        self._parts: list[tuple[str, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in _BLOCK_TAGS or tag == "br") and not self._open[-1].within & _HIDDEN:
            self.end_line()
        if tag in _BLOCK_TAGS:
            while (
                block := self._open[-1].block
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block)
        if tag not in _VOID_TAGS:
            _, flags, block = self._open[-1]
            flags = _context_flags(tag, dict(attrs), flags)
            self._open.append(
                _OpenElement(tag, flags, tag if tag in _BLOCK_TAGS else block)
            )
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].within & _HIDDEN:
            self.end_line()
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        flags = self._open[-1].within
        is_byline = flags & (_HEADER | _HEADING) == _HEADER
        if not flags & (_HIDDEN | _FURNITURE) and not is_byline:
            self._parts.append((data, flags))

    def end_line(self) -> None:
        parts, self._parts = self._parts, []
        if parts and (line := " ".join("".join(data for data, _ in parts).split())):
            # Ignore separators so that a delimited list of links still counts as link-only.
            word_flags = [flags for data, flags in parts if any(map(str.isalnum, data))]
            self.lines.append(
                (line, reduce(operator.and_, word_flags or [parts[0][1]]))
            )


def _context_flags(
    tag: str, attributes: dict[str, str | None], parent_flags: int
) -> int:
    role = attributes.get("role")
    if tag in _IGNORED_TAGS or attributes and _is_hidden(attributes):
        return parent_flags | _HIDDEN
    if tag == "main" or role == "main":
        return parent_flags & _HIDDEN | _MAIN
    keywords = (
        _extract_class_and_id_words(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    if tag == "header" or "header" in keywords:
        return parent_flags | (
            _HEADER if parent_flags & (_ARTICLE | _MAIN) else _FURNITURE
        )
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or keywords & _BOILERPLATE_WORDS
    ):
        return parent_flags | _FURNITURE
    if tag == "article" or role == "article":
        # Treat a nested article as a user comment, which is boilerplate.
        return parent_flags | (_FURNITURE if parent_flags & _ARTICLE else _ARTICLE)
    if tag in _HEADING_TAGS:
        return parent_flags | _HEADING
    return parent_flags | _LINK if tag == "a" and "href" in attributes else parent_flags


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _extract_class_and_id_words(attributes: dict[str, str | None]) -> set[str]:
    """Return the first and last word of each class and id, skipping names like ``has-sidebar``."""
    keywords = set()
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)]
        if words and _QUALIFIERS.isdisjoint(words):
            keywords |= {words[0], words[-1]}
    return keywords
