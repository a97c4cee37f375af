"""Tests for HTML text extraction. All pages are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest

from tallywing.llm import queries
from tallywing.llm.html_text import extract
from tests.helpers import assert_rows

LINK_LIST_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(8)
    )
    + "</ul>"
)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("plain  text", "plain text"),
        (LINK_LIST_HTML, ""),
        (
            "<p>a&amp;b&#233;&#x1F600;&lt;p&gt;\n\t c<b>d</b>e<br>f</p>",
            "a&bé😀<p> cde f",
        ),
        (
            '<article><h2 id="discussion">Discussion</h2><p>It works.</p></article>',
            "Discussion It works.",
        ),
        (
            '<article><pre>x = 1 <span class="comment"># one</span><div class="ad">Buy</div></pre>',
            "x = 1 # one",
        ),
        ("<![odd]><p>a</p></div></p><![if x]>", "a"),
        ("<p>a&#" + "9" * 5000 + ";</p>", "a�"),
    ],
)
def test_extracts_text_from_html_snippets(page, text):
    assert extract(page) == text


@pytest.mark.parametrize(
    "unit", ["<div>word ", "<p><b>word ", "<span>word </i>", "<div><p>word</p></div>"]
)
def test_large_and_deeply_nested_pages_parse_in_linear_time(unit):
    start_time = time.process_time()
    assert extract(unit * 30_000) == " ".join(["word"] * 30_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("unit", ["<a ", "<!--"])
def test_repeated_unterminated_markup_parses_in_linear_time(unit):
    assert extract("<p>word</p>" + unit * 100_000) == "word"


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.html_extraction(spark, data_dir), expected)
