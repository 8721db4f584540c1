"""Tests for main text extraction from synthetic HTML pages."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadstone.llm import queries
from loadstone.llm.html_extraction import extract_main_text, extract_page_text
from loadstone.sources.parquet_files import load_table
from tests.comparison import assert_rows_equal
from tests.llm.corpora import generate_prose
from tests.samples import table

ONE = generate_prose(1, 60)
TWO = generate_prose(2, 45)
NOISE = generate_prose("noise", 25)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><h2>Part</h2><ul><li>first<li>second</ul><p>{TWO}<p>End."
ARTICLE_TEXT = f"Title\n{ONE}\nPart\nfirst\nsecond\n{TWO}\nEnd."
LINKS = (
    "<ul>"
    + "<li><a href='/x'>Some other story, with a long and punctuated title.</a>" * 30
    + "</ul>"
)

LAYOUTS = {
    "semantic tags": f"""<head><title>{NOISE}</title><style>p{{}}</style></head><header><h1>Site</h1></header>
        <nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article><aside><p>{NOISE}</aside></main><footer>{NOISE}</footer>""",
    "named regions": f"""<body class="has-sidebar menu-open"><div id="cookieNotice">{NOISE}</div>
        <div class="post tag-social">{ARTICLE_HTML}<div class="ad-slot">{NOISE}</div></div>
        <div id="comments">{f"<article><p>{NOISE}</article>" * 40}</div>""",
    "unnamed regions": f"""<div class="a">{LINKS}</div><div class="b">{ARTICLE_HTML}</div>
        <div class="c"><h3>About</h3><p>{NOISE}</p></div><div class="d">Copyright, all rights.</div>""",
    "named article": f"""<div class=post><div class=post-header>{ARTICLE_HTML.replace("</h1>", "</h1></div><div>")}</div></div>
        <div class=x><p>{NOISE}</div>""",
    "outweighed article": f"<article class=comments-open>{ARTICLE_HTML}</article><ol class=comments>{f'<li>{NOISE}' * 40}",
    "table layout": f"<table><tr><td class=l>{LINKS}<td class=m>{ARTICLE_HTML}<tr><td class=f>Printed today.</table>",
    "bare body": f"{LINKS}{ARTICLE_HTML}<form><label>{NOISE}</label><button>Send</button></form>",
    "wrapping form": f"<form><div class=top>{LINKS}</div><div>{ARTICLE_HTML}</div><p hidden>{NOISE}</p></form>",
    "deep nesting": "<div>" * 5_000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp; b&#233;&#xE9;&nbsp;&lt;i&gt;\n\tc<br>d </p>",
            "a &amp; béé <i> c d",
        ),
        (
            "<p>un<b>bro<p>ken</b> wo<i>rd</i><script>'</p>'</script><!-- <p>no -->s",
            "unbro\nken words",
        ),
        (
            f"<div class=ad>{NOISE}</div><article><h1>Hi</h1><p>Yes</article><footer>{NOISE}</footer>",
            "Hi\nYes",
        ),
        (
            f"<article><header><h1><a href=x>Head</a></h1></header><div><p>{ONE}</div><footer>Tags",
            f"Head\n{ONE}",
        ),
        (
            f"<article><p>{ONE}<table><tr><td>1<td>2</table><blockquote>Said</blockquote>",
            f"{ONE}\n1\n2\nSaid",
        ),
        (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
        ("<![if odd]>plain text<![ broken>", "plain text"),
    ],
)
def test_blocks_are_decoded_and_joined(html, text):
    assert extract_page_text(html) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> </div> <div> <a <svg> </svg> <![ <!-- &#0 & > < x <hr/>".split()
        )
    )
)
def test_malformed_html_yields_normalized_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_page_text(" ".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows_and_long_pages(spark):
    paragraphs = [generate_prose(seed, 30) for seed in range(3_000)]
    rows = [
        (1, None, "old"),
        (2, "", None),
        *[(None, ARTICLE_HTML, "old")] * 2,
        (3, "<p>" + "<p>".join(paragraphs), "old"),
    ]
    pages_df = table(spark, "page_id bigint, html string, text string", *rows)
    expected = [
        (1, ""),
        (2, ""),
        (None, ARTICLE_TEXT),
        (None, ARTICLE_TEXT),
        (3, "\n".join(paragraphs)),
    ]
    assert_rows_equal(extract_main_text(pages_df).drop("html"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, data_dir):
    expected = []
    for page_id, url, html in load_table(spark, data_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, data_dir), expected)
