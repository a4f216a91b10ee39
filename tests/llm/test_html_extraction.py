"""Articles of pages that are made up for the test, read alone and by the consensus of their host."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surveil.llm.html_extraction import extract_articles, extract_page_article
from surveil.llm.html_page import Page
from surveil.llm.queries import page_articles
from tests.llm.corpus import generate_text, read_parquet_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = "A long stretch of words that belongs to no article at all. " * 9
TAGS = "a article div h1 h2 header main nav p pre section span td th".split()
HTML_FRAGMENTS = [
    *(f"<{prefix}{tag}>" for tag in TAGS for prefix in ("", "/")),
    *(
        f'<{tag} id="{name}">'
        for tag in ("div", "p", "section", "span")
        for name in ("ad", "comments", "lead", "post")
    ),
    *("word ", "Comments ", "Advertisement "),
]


def generate_words(seed: int, n_words: int) -> str:
    return " ".join(generate_text(seed, n_words).split())


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<article><h1>A &amp; B</h1><p>c<b>d</b>\n e&nbsp;&#233;<br>f<p>&lt;g&gt;</article>",
            "A & B cd e é f <g>",
        ),
        (
            '<title>t</title><script>a="</p><p>x"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            f"<nav>{LONG_TEXT}</nav><main><p>short</p></main><aside><p>{LONG_TEXT}</aside><footer>{LONG_TEXT}",
            "short",
        ),
        (
            f'<div class="post"><p>own</p><div id="comments"><article><p>{LONG_TEXT}</article></div></div>',
            "own",
        ),
        (
            '<article>a<div class="ad-slot">buy</div>b<form><p>sign up</form><p hidden>c<p>d</article>',
            "a b d",
        ),
        (
            '<p>one <span class="ad">x<span>y</span>z</span> two <span class="k">three</span>',
            "one two three",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1>by me</header><p>text</article>",
            "T text",
        ),
        (
            '<div><p>see <a href="/">this</a> now<ul><li><a href="/1">x</a><li><a href="/2">y</a></ul>',
            "see this now",
        ),
        (
            "<div><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><pre> f  g</pre></div>",
            "a b c d e f g",
        ),
        (
            f"<article><h1>T</h1><section><p>{LONG_TEXT}</section><section><p>end</section></article>",
            f"T {LONG_TEXT}end",
        ),
        (
            '<form><div class="has-sidebar"><div class="entry"><p>kept</div><div class="sidebar">no</div>',
            "kept",
        ),
        ("<DIV></span></p>1 < 2 </b>and <3</DIV><div", "1 < 2 and <3"),
        (
            '<div id="a"><p>own long text</div><div id="b"><p>other words</div><div id="c">further',
            "own long text",
        ),
        (
            f"<table><tr><td>left column<td><p>{LONG_TEXT}<p>end<td>right column</table>",
            f"{LONG_TEXT}end",
        ),
        (
            f'<div class="k"><h1>T</h1><div class="q"><div>{LONG_TEXT}</div><div>end</div></div></div>',
            f"T {LONG_TEXT}end",
        ),
        (
            '<div class="row"><div class="col-8"><p>the main text</div><div class="col-4"><p>beside it',
            "the main text",
        ),
        (
            "<div>a long notice</div><div><h1>Title</h1><p>and its text</div><div>closing line",
            "Title and its text",
        ),
        (
            f'<div class="post comments-open"><p>own</p></div><div class="comments-open"><p>{LONG_TEXT}',
            "own",
        ),
        (
            '<article class="ad-free"><p>own</p><div class="ads-on"><p>buy</div></article>',
            "own",
        ),
        (
            f"<header><h1>Site</h1></header><main><header><h1>T</h1>by me</header><div><p>{LONG_TEXT}end",
            f"T {LONG_TEXT}end",
        ),
        (
            f'<main><h1>T</h1><section id="past"><p>{LONG_TEXT}</section><section id="now"><p>end</section>',
            f"T {LONG_TEXT}end",
        ),
        (
            "<article><header><div><h1>T</h1><p>by me</p></div></header><p>text</article>",
            "T text",
        ),
        (
            '<article><header><h1>T</h1><p class="lead">first<p class="byline">by me</header><p>text',
            "T first text",
        ),
        (
            f'<div class="k"><h1>T</h1><p>{LONG_TEXT}</p><div class="q"><p>{LONG_TEXT * 20}end</div></div>',
            f"T {LONG_TEXT * 21}end",
        ),
        (
            f'<div><h1>T</h1><div class="intro"><p>first</div><div class="q"><p>{LONG_TEXT}end</div>',
            f"T first {LONG_TEXT}end",
        ),
        (
            f'<div><h1>T</h1><div class="b"><p>{LONG_TEXT}end</div></div><div class="c"><p>{LONG_TEXT * 2}',
            f"T {LONG_TEXT}end",
        ),
        (
            f"<article><h1>T</h1><p>own</p><section><h2>3 Comments</h2><div><p>{LONG_TEXT}</div></section>",
            "T own",
        ),
        (
            f'<div class="a"><p>own</p></div><div class="b"><h3>Kommentare (2)</h3><p>{LONG_TEXT}</div>',
            "own",
        ),
        (
            "<article><h2>Comments</h2><p>explain code</article>",
            "Comments explain code",
        ),
        (
            f"<article><p>{LONG_TEXT}end</p><article><p>a reply</article><article><p>another</article>",
            f"{LONG_TEXT}end",
        ),
        (
            f"<article><p>{LONG_TEXT}</p><div><small>Advertisement</small><p>buy this</div><p>end</article>",
            f"{LONG_TEXT}end",
        ),
        (
            f'<div itemprop="articleBody"><p>own</div><div itemprop="comment"><p>{LONG_TEXT}</div>',
            "own",
        ),
        (
            '<article><pre><code>x = 1 <span class="hljs-comment"># why</span></code></pre></article>',
            "x = 1 # why",
        ),
        (
            '<article><p>a</p><table><tr class="header"><th>b<tr><td>c</table></article>',
            "a b c",
        ),
        ('<nav><a href="/">Home</a><main><p>text</main>', "text"),
        ("<!--><script>x</script id=1><p>text</p><!-- x --!>", "text"),
        pytest.param(
            f"<p>a &#{'9' * 5000}; &#{'0' * 5000}65;",
            "a \ufffd A",
            id="references with many digits",
        ),
        (
            f'<div class="k"><div class="j"><h1>T</h1>by me</div><div class="q"><p>{LONG_TEXT}end</div>',
            f"T {LONG_TEXT}end",
        ),
        (
            f'<div class="k"><div class="j"><h1>Site</h1></div><div class="q"><h1>T</h1><p>{LONG_TEXT}end',
            f"T {LONG_TEXT}end",
        ),
        (
            '<article>see<p><a href="/">a</a></p><div><a href="/">buy</a></div><table><td><a href="/">b</a>',
            "see a b",
        ),
        ("plain text", "plain text"),
        (f'<nav>{LONG_TEXT}</nav><div class="cookie-notice"><p>{LONG_TEXT}</div>', ""),
    ],
)
def test_extracts_article_from_single_page(markup, expected):
    assert extract_page_article(Page(markup)) == (expected, False)


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<ul>x",
        '<a b="',
        "</p>",
        "<!--",
        "<script ",
        "<b hidden></p>x<p>y",
        "<nav><main>",
        "&#00",
    ],
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_page_article(
        Page(f"<article>{LONG_TEXT * 999}</article>" + piece * 60_000)
    )[0].startswith(LONG_TEXT)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=60))
def test_extracted_words_are_subsequence_of_input(fragments):
    remaining = iter(fragments)
    assert all(
        f"{word} " in remaining
        for word in extract_page_article(Page("".join(fragments)))[0].split()
    )


def test_host_consensus_corrects_extraction_and_removes_boilerplate(
    spark, no_broadcast
):
    def make_page(page_id: int, n_words: int) -> str:
        article = f'<div class="x p-10{page_id}"><p>{generate_words(page_id, n_words)}</p><div class="z">Subscribe today</div></div>'
        return f'<div class="w">{article}</div><div class="y"><p>{generate_words(-page_id, 40)}</p></div>'

    word_counts = {n: 5 if n == 1 else 200 for n in range(1, 7)}
    rows = [
        (n, f"https://News.example/{n}", make_page(n, n_words))
        for n, n_words in word_counts.items()
    ]
    rows += [
        (7, "https://other.example/1", make_page(1, 5)),
        (8, "https://news.example/", "<main>another layout</main>"),
    ]
    assert collect_sorted_rows(
        extract_articles(make_df(spark, PAGES_SCHEMA, *rows)),
        "page_id",
        "text",
        "by_consensus",
    ) == [
        *[(n, generate_words(n, n_words), True) for n, n_words in word_counts.items()],
        (7, generate_words(-1, 40), False),
        (8, "another layout", False),
    ]


def test_drops_title_shared_by_all_host_pages_as_site_name(spark):
    def make_page(page_id: int, title: str) -> str:
        return f'<div class="w"><div class="t"><h1>{title}</h1></div><div class="x"><p>{generate_words(page_id, 90)}</div></div>'

    rows = [(n, "https://named.example/", make_page(n, "The Site")) for n in range(3)]
    rows += [
        (n, "https://titled.example/", make_page(n, f"Title {n}")) for n in range(3, 6)
    ]
    assert collect_sorted_rows(
        extract_articles(make_df(spark, PAGES_SCHEMA, *rows)), "page_id", "text"
    ) == [
        *[(n, generate_words(n, 90)) for n in range(3)],
        *[(n, f"Title {n} {generate_words(n, 90)}") for n in range(3, 6)],
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_words(1, 100_000)
    tied_markup = '<div class="a"><div>ab</div></div><div class="b"><div>cd</div></div>'
    rows = [
        (None, None, "<p>😀"),
        (1, "", None),
        (2, "x", ""),
        (3, "y", f"<p>{long_text}"),
        *[(4, "z", tied_markup)] * 3,
    ]
    assert collect_sorted_rows(
        extract_articles(
            with_conflicting_columns(make_df(spark, PAGES_SCHEMA, *rows))
        ).drop("by_consensus")
    ) == [
        (None, None, "😀", 1),
        (1, "", "", 0),
        (2, "x", "", 0),
        (3, "y", long_text, len(long_text)),
        *[(4, "z", "ab", 2)] * 3,
    ]
    assert extract_articles(make_df(spark, PAGES_SCHEMA)).isEmpty()


def test_extracts_articles_from_corpus_pages(spark, small):
    def extract_expected_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page["page_id"], extract_expected_text(page["html"]))
        for page in read_parquet_rows(small, "pages")
    ]
    assert (
        collect_sorted_rows(page_articles(spark, small), "page_id", "text") == expected
    )
