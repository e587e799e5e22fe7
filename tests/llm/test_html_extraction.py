"""Tests for per-host template detection and boilerplate removal. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapehouse.llm.dom import parse_page
from tapehouse.llm.html_extraction import extract_main_text
from tapehouse.llm.queries import page_main_texts, read_table
from tapehouse.llm.wrappers import Wrapper, extract_main_texts, simple_tree_matching
from tapehouse.sources.scratch import create_summary_df
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text

PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}


def extract_page_texts(*pages):
    return extract_main_texts([parse_page(page) for page in pages])


def unmarked_page(seed):
    """Return a page without semantic markup and its expected article text."""
    paragraphs = [generate_text(10 * seed + n, 30) for n in range(1 + seed % 4)]
    banner = "<div>Closed on Sundays</div>" * (seed % 2)
    page = (
        f"<div>The Daily Example</div>{banner}<div><a href=/>{generate_text(-seed, 4)}</a></div>"
        f"<div><h1>Story {seed}</h1><p>{'<p>'.join(paragraphs)}<p>Tell a friend</div>"
        f"<div>{generate_text(-1000, 80)}</div>"
    )
    return page, " ".join([f"Story {seed}", *paragraphs])


def test_tree_matching_preserves_labels_order_and_hierarchy():
    wrapper = Wrapper()
    wrapper.add(
        parse_page("<div><p></p><ul></ul></div><section></section><main></main>")
    )
    page = parse_page(
        "<main></main><div><ul></ul><pre></pre></div><section><p></p></section>"
    )
    matching = simple_tree_matching(wrapper.root, page)
    assert matching.weight == 4
    assert [pair[:2] for pair in matching.children] == [(0, 1), (1, 2)]


def test_removes_constant_nodes_only_when_repeated_across_pages():
    pages, articles = zip(*map(unmarked_page, range(1, 9)))
    assert extract_page_texts(*pages) == list(articles)
    assert "Tell a friend" in extract_page_texts(pages[0])[0]


def test_duplicate_articles_are_not_treated_as_template():
    pages, articles = zip(*map(unmarked_page, [1] * 30 + [2, 3]))
    assert extract_page_texts(*pages) == list(articles)


@pytest.mark.parametrize(
    "tag, others", [("p", []), ("h1", ["<div><p>No such page</div>"])]
)
def test_short_articles_in_large_template_are_not_treated_as_duplicates(tag, others):
    articles = [(f"Story {n}", generate_text(n, 100)) for n in range(8)]
    pages = [
        f"<div><{tag}>{title}</{tag}><p>{body}</div><div><p>{generate_text(-1, 800)}</div>"
        for title, body in articles
    ]
    assert extract_page_texts(*pages, *others)[:8] == list(map(" ".join, articles))


def test_preserves_articles_when_host_has_only_near_duplicates():
    paragraphs = [generate_text(n, 60) for n in range(10)]
    endings = [generate_text(100 + n, 30) for n in range(8)]
    dated_pages = [
        f"<div>Day {n}</div><div><p>{'<p>'.join(paragraphs)}</div>" for n in range(8)
    ]
    edited_pages = [
        f"<div><p>{'<p>'.join([*paragraphs, ending])}</div>" for ending in endings
    ]
    assert extract_page_texts(*dated_pages) == [" ".join(paragraphs)] * 8
    assert extract_page_texts(*edited_pages) == [
        " ".join([*paragraphs, ending]) for ending in endings
    ]


def test_learns_separate_template_for_each_host_layout():
    articles = [generate_text(n, 40) for n in range(6)]
    div_pages = [
        f"<div class=a>Hello</div><div class=b><p>{text}</div>" for text in articles[:3]
    ]
    table_pages = [f"<table><tr><td>Welcome<td>{text}</table>" for text in articles[3:]]
    assert extract_page_texts(*div_pages, *table_pages) == articles


def test_removes_boilerplate_by_markup_without_repetition():
    page = """<html><head><title>T</title><style>p {}</style></head><body class="with-sidebar">
        <header><h1>Site</h1></header><nav>Menu</nav><div id="cookie-notice">Accept</div>
        <form><div class="has-sidebar"><main><article><header><h1>Fish &amp; chips</h1></header>
        <p>A <b>cri</b>sp\n\t<a href=x>batter</a>&#33;<br>Second&nbsp;line<script>x("</p>")</script>
        <div class="ad-slot">Buy</div><ul><li>Salt<li>Vinegar</ul><p hidden>Secret</p><!-- note -->
        <ol><li><a href=y>Another story</a></ol>
        <section id="comments"><article><p>A reader's far longer opinion</p></article></section>
        <p>The end &lt;3</article></main><aside>More</aside></div></form><footer>Bye</footer>"""
    assert extract_page_texts(page) == [
        "Fish & chips A crisp batter! Second line Salt Vinegar The end <3"
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        ("just text", "just text"),
        ("<nav>only a menu</nav>", ""),
        ("<![if x]><![odd]></p></div><p>a</b>b", "ab"),
        ("<div>x" * 5_000, " ".join("x" * 5_000)),
        ("<div>x</div>" * 5_000, " ".join("x" * 5_000)),
        ("<b>" * 20_000 + "x" + "</i>" * 20_000, "x"),
    ],
    ids=["plain", "no article", "broken", "deep", "wide", "unclosed"],
)
def test_handles_edge_case_markup(page, text):
    assert extract_page_texts(page, page) == [text, text]


@given(
    st.lists(
        st.sampled_from(
            "< > <p> </p> <li> <td> <nav> </a> <a <! <? &# x - [ <svg>".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    (text,) = extract_page_texts("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_multi_cohort_host_and_edge_case_rows(spark):
    cases = [
        (n, f"https://WWW.big.example:80/{n}", *unmarked_page(n)) for n in range(1, 120)
    ]
    long_text = generate_text(0, 100_000)
    cases += [
        cases[0],
        (200, None, None, ""),
        (None, "?", "", ""),
        (201, None, long_text, long_text),
    ]
    pages_df = create_summary_df(
        spark, [case[:3] for case in cases], PAGE_COLUMNS
    ).repartition(3)
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS text", "3 AS cohorts")
    result = extract_main_text(pages_df, cohort_bytes=250_000).collect()
    assert_same_rows(result, [(page_id, url, text) for page_id, url, _, text in cases])
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_long_page_or_many_duplicates_do_not_affect_other_pages(spark):
    base_cases = [unmarked_page(n) for n in range(1, 9)]
    page, article = unmarked_page(12)
    long_page = [
        part.replace(generate_text(120, 30), generate_text(0, 500_000))
        for part in (page, article)
    ]
    extra_cases = {
        "plain": [],
        "long": [long_page],
        "copies": [(page, article)] * 3_000,
        "near": [
            (f"{page}<div class=hits>Hit {n}</div>", article) for n in range(3_000)
        ],
        "layouts": [
            (
                page
                + "".join(f"<div class={'xy'[int(bit)]}></div>" for bit in f"{n:b}"),
                article,
            )
            for n in range(20, 620)
            for page, article in [unmarked_page(n)]
        ],
    }
    cases = [
        (host, *case)
        for host, extra in extra_cases.items()
        for case in [*base_cases, *extra]
    ]
    rows = [
        (n, f"https://{host}.example/{n}", page)
        for n, (host, page, _) in enumerate(cases)
    ]
    result = extract_main_text(create_summary_df(spark, rows, PAGE_COLUMNS)).collect()
    assert len(result) == len(cases)
    assert [row.url for row in result if row.text != cases[row.page_id][2]] == []


def test_page_main_texts_returns_each_article(spark, sample_corpus):
    expected = []
    for page_id, url, page in read_table(spark, sample_corpus, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_main_texts(spark, sample_corpus).collect(), expected)
