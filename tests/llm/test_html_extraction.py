"""Test main text extraction on synthetic HTML pages with known article text."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skymart.llm import queries
from skymart.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.comparison import values
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.made_up import frame

BLOCKS = [
    "A title",
    generate_text(1),
    "Short.",
    "A heading",
    generate_text(2, 120),
    generate_text(3, 40),
    "The end.",
]
TAGS = ["h1", "p", "p", "h2", "p", "p", "p"]
TEXT = "\n".join(BLOCKS)
ARTICLE = "\n".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(TAGS, BLOCKS))
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a></li>' for i in range(8))
    + "</ul>"
)
USER_COMMENTS = "".join(
    f"<div><b>reader {i}</b><p>{generate_text(i, 150)}</p></div>" for i in range(10, 14)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}</article>"
    f"<aside><p>{generate_text(4, 300)}</p></aside></main><footer>{generate_text(5)}</footer>",
    "nameless": f"<div>{MENU}<div>We use cookies.</div></div><div><div>{ARTICLE}</div>"
    f"<div><h3>More</h3>{MENU}</div></div><div><span>&copy;</span> <span>Site</span></div>",
    "nameless with comments": f"<div>{MENU}</div><div><div>{ARTICLE}</div><div><h3>Replies</h3>{USER_COMMENTS}</div></div>",
    "nameless with notice": f"<div><p>{generate_text(6, 90)}</p></div>{MENU}<div>{ARTICLE}</div><div>{generate_text(7, 80)}</div>",
    "only divisions": f"<div>{MENU}</div><div><div>{'</div><div>'.join(BLOCKS)}</div></div><div>Site</div>",
    "sections": f"{MENU}<div><section>{ARTICLE.replace('<h2>', '</section><section><h2>')}</section></div>{MENU}",
    "flat": f"<body>{MENU}{ARTICLE}{MENU}<div><i>Imprint</i></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td><b>Buy</b> now</table>",
    "comments": f'<div class="post has-comments">{ARTICLE}</div><div id="userComments">{USER_COMMENTS}</div>',
    "wrapped": f'<form><div class="sidebar-left"><div class="sidebar">{generate_text(6)}</div><div>{ARTICLE}</div></form>',
    "wordy header": f"<header><h1>Site</h1><p>{generate_text(8, 2000)}</p></header><a name=top><article>{ARTICLE}</article>",
    "named": f"<div class=story>{ARTICLE}</div><div class=x>{f'<p>{generate_text(8, 400)}</p>' * 3}</div>",
    "unclosed menu": f"<nav>{MENU}<article>{ARTICLE}</article>",
    "interrupted": "<article><header>"
    + ARTICLE.replace("</h1>", "</h1><p>By someone</p></header>").replace(
        "<h2>",
        f'<div class="ad-slot">{generate_text(7)}</div><p hidden>x<script>"<p>no</p>"</script></p>{MENU}<h2>',
    )
    + "<form><label>Name</label><textarea>Say</textarea></form></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(
            f"<html><head><title>Site</title><style>p {{}}</style></head>{LAYOUTS[layout]}"
        )
        == TEXT
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a &amp;amp; b&#33;\n\t&lt;i&gt; un<b>bro</b>ken<!-- c --> <a href=x>link</a><br>next<li>item"
    assert main_text(page) == "a &amp; b! <i> unbroken link\nnext\nitem"


def test_drops_incomplete_markup_at_end_of_truncated_page():
    for suffix in (
        '<a href="htt',
        "<!-- an <b>unended</b> comment",
        "<script>let a",
        "<a " * 100_000,
    ):
        assert main_text(f"<p>1 < 2 {suffix}") == "1 < 2"


def test_smoothing_keeps_short_line_only_between_long_lines():
    smoothed = smooth(np.array([0, 0, 1.5, 0, 0, 0, 5, 5, 1.5, 5, 5, 0, 0]), 1.0)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        6,
        7,
        8,
        9,
        10,
    ]


FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <b> <nav> </nav> <h1> </body> <![x <!-- &#x <br/> <p/> <svg>"


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS.split()) | st.text(max_size=5)).map("".join))
def test_malformed_html_produces_normalized_lines(page):
    text = main_text(page)
    assert text == "" or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracted_text_matches_sample_page_articles(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    for page in queries.page_texts(spark, sample_dir).join(pages, "page_id").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        normalized_blocks = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        assert page.text == "\n".join(filter(None, normalized_blocks))


def test_extraction_handles_edge_case_pages(spark):
    long_text = generate_text(1, 250_000)
    cases = [
        (None, ""),
        ("", ""),
        (MENU, ""),
        ("😀", "😀"),
        ("😀", "😀"),
        ("<div>" * 5_000 + long_text, long_text),
    ]
    cases.append((f"<p>a &#{'9' * 5_000}; b", "a \ufffd b"))
    pages = with_conflicting_columns(
        frame(spark, "html string, expected string, text int, url string", cases)
    )
    checks_df = extract_main_text(pages).selectExpr(
        "text = expected", "n_chars = length(expected)"
    )
    assert values(checks_df) == [(True, True)] * len(cases)
    assert extract_main_text(pages.limit(0)).collect() == []
