import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm import plans
from eventweir.llm.html_extraction import longest_common_subsequence, extract_main_text
from eventweir.llm.markup import parse_page
from eventweir.sources.tables import load
from tests.llm.brute_force import lcs_length
from tests.llm.corpus import prose
from tests.support import rows

PAGE_SCHEMA = "page_id long, url string, html string"
LINES = st.lists(st.integers(0, 5), max_size=20)
MARKUP = [
    *"<>/&;#!-[ x\"'=",
    "<p>",
    "</p>",
    "<li>",
    "<![",
    "<script>",
    "<article>",
    "<a href>",
]


@settings(deadline=None, database=None)
@given(ours=LINES, theirs=LINES)
def test_lcs_returns_common_subsequence_of_maximum_length(ours, theirs):
    indices = longest_common_subsequence(ours, theirs)
    remaining = iter(theirs)
    assert indices == sorted(set(indices)) and all(
        ours[index] in remaining for index in indices
    )
    assert len(indices) == lcs_length(ours, theirs)


@settings(deadline=None, database=None)
@given(parts=st.lists(st.sampled_from(MARKUP)))
def test_parse_page_tolerates_malformed_markup(parts):
    assert all(line == line.strip() != "" for line in parse_page("".join(parts)).lines)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a&amp;b&nbsp;&#233;\n <b>c</b>d<p>e<br>f", ["a&b é cd", "e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->own',
            ["own"],
        ),
        (
            '<p class="ad">buy<p>own<ul><li class="promo">buy<li>item</ul>',
            ["own", "item"],
        ),
        (
            '<div class="has-sidebar"><p>own</p><div id="cookieNotice">ok?</div></div>',
            ["own"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/a">About</a></div><p>see <a href>it',
            ["see it"],
        ),
        (
            "out<article><header><h1>Title</h1>by me</header><p>own<article>reply",
            ["Title", "own"],
        ),
        ("<form><main><p>own</p><form>search</form></main></form><footer>end", ["own"]),
        ("<p>own</p><p>* * *</p><p hidden>unseen</p>", ["own", "* * *"]),
        pytest.param("<div>" * 50_000 + "deep", ["deep"], id="deeply nested"),
    ],
)
def test_parse_page_extracts_content_lines(markup, lines):
    assert parse_page(markup).lines == lines


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("run_pages", [3, 256])
def test_page_diffing_removes_boilerplate_without_markup_hints(spark, run_pages):
    def build_page(section, body):
        lines = [
            "Welcome to the site",
            f"All about {section}",
            *body,
            "All rights reserved",
        ]
        return "".join(f"<div>{line}</div>" for line in lines)

    bodies = [[prose(seed, 30), prose(-seed - 1, 20)] for seed in range(18)]
    bodies[3] = bodies[2]
    sections = ["blog"] * 10 + ["shop"] * 2
    records = [
        (n, f"http://a.test/{s}/{n}", build_page(s, bodies[n]))
        for n, s in enumerate(sections)
    ]
    records += [
        (
            n,
            f"https://B.test:80/{n}?x=1",
            f"<article>{build_page('news', bodies[n])}</article>",
        )
        for n in range(12, 18)
    ]
    result_df = extract_main_text(
        spark.createDataFrame(records, PAGE_SCHEMA), run_pages=run_pages
    )
    assert rows(result_df, "page_id", "text") == [
        (n, "\n".join(body)) for n, body in enumerate(bodies)
    ]


def test_handles_edge_case_rows(spark):
    long_html = "".join(f"<p>line {line_number}" for line_number in range(30_000))
    records = [(1, None, "<p>😀 a"), (2, "", None), (3, "::", ""), (None, "x", "y")]
    records += [(4, "http://a.test/1", long_html)] * 2 + [
        (5, "http://a.test/1", long_html)
    ]
    pages_df = spark.createDataFrame(records, PAGE_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS host"
    )
    text = "\n".join(f"line {line_number}" for line_number in range(30_000))
    assert rows(extract_main_text(pages_df)) == [
        (1, None, "😀 a", 3),
        (2, "", "", 0),
        (3, "::", "", 0),
        *[(page_id, "http://a.test/1", text, len(text)) for page_id in (4, 5)],
    ]
    assert rows(extract_main_text(pages_df.limit(0))) == []


def test_extracts_article_text_from_sample_pages(spark, data_root):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = [
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        ]
        return "\n".join(filter(None, lines))

    pages = rows(load(spark, f"{data_root}/sf0.1", "pages"), "page_id", "html")
    actual = rows(plans.main_texts(spark, f"{data_root}/sf0.1"), "page_id", "text")
    assert actual == [(page_id, extract_article(page)) for page_id, page in pages]
