"""Tests for main-text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.html_content import extract_page_text, subtree_digests
from riskloom.llm.html_tree import parse_page
from riskloom.llm.site_templates import extract_main_text
from tests.comparison import assert_same_rows
from tests.llm.odd_rows import LONG_TEXT

SCHEMA = "page_id bigint, url string, html string"


def text_of(page_html):
    return extract_page_text(parse_page(page_html), set(), set())[0]


def make_article_text(n):
    return f"Story {n} tells at some length what happened on day {n} of the journey."


def make_unmarked_page(n, extra_html=""):
    """Build a page whose boilerplate is detectable only by its repetition across pages."""
    return (
        f'<div class="c{n}"><p>Welcome to  the harbour gazette</p></div>'
        f"<div><h2>Title {n}</h2><p>{make_article_text(n)}</p>{extra_html}<div>Tell a friend</div></div>"
        f"<div>Offer of the week number {n % 2}</div>"
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n\tb&nbsp;&amp;amp; <b>c</b><x>d</x> &#233;&lt;p&gt;<p>e",
            "a b &amp; cd é<p>\ne",
        ),
        ("<p><b>open<br><p>next</b> one</p>", "open\nnext one"),
        ("<div>a<br>b<br> <br>c<hr>d</div>", "a b\nc\nd"),
        (
            '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>c -->yes',
            "yes",
        ),
        ('<P title="a>b">1 < 2 <3</P>', "1 < 2 <3"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        (
            "<header><h1>Site</h1></header><nav>Home</nav><p>x</p><footer>f</footer>",
            "x",
        ),
        ('<p>x</p><div id="readerComments"><p>First, and much longer!</p></div>', "x"),
        (
            '<article><p>x</p><aside>y</aside><form>z</form><p class="ad">b</article>Rest',
            "x",
        ),
        (
            '<form><div class="sidebar-left"><article><header><h1>T</h1></header>x',
            "T\nx",
        ),
        ("<article><h1>T</h1>x</article><article><h3>Teaser</h3></article>", "T\nx"),
        (
            '<div class="has-sidebar"><p>x <a href=/>long link</a><p hidden>y</div>',
            "x long link",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><div><p>The text</div>",
            "The text",
        ),
        ("<nav>Only a menu</nav>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(15),
)
def test_html_parsing_follows_browser_rules(page, text):
    assert text_of(page) == text


@given(
    st.lists(
        st.sampled_from('< > </ p li a article main nav <!-- = " x &'.split() + [" "])
    )
)
def test_handles_malformed_html(fragments):
    page = parse_page("".join(fragments))
    digests = set(subtree_digests(page))
    text, _ = extract_page_text(page, digests, digests)
    assert text == "\n".join(" ".join(line.split()) for line in text.splitlines())


def test_removes_recurring_subtrees_per_host(frame, as_if_large):
    quote = "<p>A sentence that three stories quote.</p>"
    urls = ["http://Gazette.example/a", "https://me@gazette.example:8080?b"]
    rows = [(n, urls[n % 2], make_unmarked_page(n, quote * (n < 3))) for n in range(10)]
    rows.append((10, "https://other.example/", make_unmarked_page(10)))
    texts = {
        row.page_id: row.text
        for row in extract_main_text(frame(SCHEMA, rows)).collect()
    }
    for n in range(10):
        assert texts[
            n
        ] == f"Title {n}\n{make_article_text(n)}" + f"\n{text_of(quote)}" * (n < 3)
    assert "Welcome to the harbour" in texts[10] and "Tell a friend" in texts[10]


def test_duplicate_articles_are_not_treated_as_boilerplate(frame):
    rows = [
        (
            n,
            "http://mirror.example/",
            f"<div>Visitor {n // 2}</div><div><p>{make_article_text(0)}</p></div>",
        )
        for n in range(20)
    ]
    assert all(
        make_article_text(0) in row.text
        for row in extract_main_text(frame(SCHEMA, rows)).collect()
    )


def test_preserves_all_edge_case_rows(frame):
    rows = [(1, None, None), (2, "no host", ""), (3, "http://a/", "<p>\U0001f600")] * 2
    rows.append((None, "http://a/", f"<p>{LONG_TEXT}"))
    pages_df = frame(SCHEMA, rows).selectExpr(
        "*", "1 AS host", "2 AS text", "3 AS recurring"
    )
    expected = [
        (i, url, (page or "")[3:], len((page or "")[3:])) for i, url, page in rows
    ]
    assert_same_rows(extract_main_text(pages_df).drop("template_subtrees"), expected)
    assert extract_main_text(frame(SCHEMA, [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark, small_dir):
    def extract_article(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_corpus_table(spark, small_dir, "pages").collect()
    expected = [(page.page_id, extract_article(page.html)) for page in pages]
    assert_same_rows(
        queries.page_texts(spark, small_dir).select("page_id", "text"), expected
    )
