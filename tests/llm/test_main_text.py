"""Tests for main text extraction. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.llm import reports
from landfall.llm.corpus import TABLES, read_table
from landfall.llm.main_text import ElementStats, extract, extract_main_text
from landfall.runtime import create_local_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import get_executed_plan, generate_prose

LINES = generate_prose(1, 96).splitlines()
TITLE = "<h1>A title</h1>"
BODY = "".join(f"<p>{line}</p>" for line in LINES)
FIRST_HALF, SECOND_HALF = (
    "".join(f"<p>{line}" for line in half) for half in (LINES[:5], LINES[5:])
)
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a>" * 6 + "</ul>"
READER_COMMENT_HTML = (
    f"<div><a href='/u'>Reader</a><p>{generate_prose(2, 25)}</p></div>"
)
HTML_FRAGMENTS = (
    "< > </ <! <![ <!-- --> <? & &# ; ' = / p a div td li h1 main script x".split()
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{LINKS}</header><main><article><header>{TITLE}</header>{BODY}
        <footer>Filed under news</footer></article><section id=comments>{READER_COMMENT_HTML * 40}</section></main>
        <aside><p>{generate_prose(3, 400)}</p></aside><form><label>Mail</label><input></form>""",
    "class names": f"""<div class='page has-sidebar'><div class=cookieNotice>{generate_prose(3, 300)}</div>
        <div class=post>{TITLE}{FIRST_HALF}<div class='ad-slot'>{generate_prose(4, 50)}</div>{SECOND_HALF}</div>
        <div id=sidebar-2>{generate_prose(5, 300)}</div></div>""",
    "no names at all": f"""<div>{LINKS}</div><div>We use cookies here.</div>
        <div><div>{TITLE}{BODY}{LINKS}</div><div>{READER_COMMENT_HTML * 3}</div></div>
        <div>All rights reserved. <a href=/>Terms</a></div>""",
    "headline apart": f"<div>{LINKS}</div><div><div>{TITLE}</div><div><div>{BODY}</div></div></div><p>Legal",
    "split in two": f"""<div>{LINKS}</div><div>{TITLE}<div class=text>{FIRST_HALF}</div>
        <div><a href=/buy>Buy now</a></div><div class=text>{SECOND_HALF}</div></div>""",
    "own header": f"<div class=header>Site</div><div><div class=post-header>{TITLE}</div>{BODY}</div>",
    "unnamed comments": f"<main><article>{TITLE}{BODY}</article><div>{READER_COMMENT_HTML * 200}</div></main>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{'<br>'.join(LINES)}<tr><td>Small print</table>",
    "all in one form": f"<form><nav>{LINKS}</nav><div>{TITLE}{BODY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract(LAYOUTS[layout]).split("\n") == ["A title", *LINES]


def test_prefers_full_article_with_headline_over_unlabeled_comments():
    page = f"<div><h1>Site</h1></div><div>{TITLE}{BODY * 2}</div><div>{READER_COMMENT_HTML * 200}</div>"
    assert extract(page).split("\n") == ["A title", *LINES * 2]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;lt;\n\t<b>b</b><i>c</i>&nbsp;&#233;&#x1F600; </p><p></p>",
            "a &lt; bc é😀",
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p><p>y'</script><!-- <p>z -->seen",
            "seen",
        ),
        (
            "<p>one<p hidden>two<p style='display: none'>three<p>four</b></div>",
            "one\nfour",
        ),
        (
            "<p>See <a href=/ title='a>b'>this long link</a>.<ul><li>x<li>y</ul>",
            "See this long link.\nx\ny",
        ),
        ("<p>Cut off, R&D<a href='/", "Cut off, R&D"),
        ("<p>Ends in R&D", "Ends in R&D"),
        (
            "<pre><span class=comment># kept</span></pre><h2 id=social-media>Kept</h2>",
            "# kept\nKept",
        ),
        ("<nav>Home</nav><footer>Legal</footer>", ""),
        (LINKS, ""),
    ],
)
def test_small_pages(page, text):
    assert extract(page) == text


def test_links_and_tags_reduce_text_density():
    all_stats = [
        ElementStats(400, 0, 2, 0),
        ElementStats(400, 0, 8, 0),
        ElementStats(400, 200, 8, 4),
        ElementStats(400, 400, 8, 8),
    ]
    densities = [
        stats.density(body=ElementStats(5000, 500, 100, 30)) for stats in all_stats
    ]
    assert densities == sorted(set(densities), reverse=True) and densities[-1] == 0


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    text = extract("".join(fragments))
    assert text == text.strip() and "\n\n" not in text


def test_extracts_article_element_from_sample_pages(spark, sample_data):
    expected = []
    for page_id, url, page in collect_rows(read_table(spark, sample_data, "pages")):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    texts_df = reports.page_texts(spark, sample_data)
    assert (
        "Exchange" not in get_executed_plan(texts_df)
        and get_executed_plan(texts_df).count("_extract_batch") == 1
    )
    assert_rows(texts_df, expected)


def test_handles_edge_cases_and_empty_input(spark):
    nested_html = "<div><b>" * 20_000 + "deep"
    long_html = "<p>word word</p>" * 50_000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", nested_html),
        (3, None, long_html),
    ]
    rows.append((4, "u", f"<p>a&#{'9' * 5000};b"))
    pages_df = create_local_df(spark, rows, TABLES["pages"]).withColumns(
        {"text": F.lit(1), "n_chars": F.lit("x")}
    )
    expected_texts = ["", "", "", "deep", "\n".join(["word word"] * 50_000), "a�b"]
    assert_rows(
        extract_main_text(pages_df),
        [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
