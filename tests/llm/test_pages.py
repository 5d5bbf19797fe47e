"""Test that main text extraction keeps page content and removes site boilerplate."""

import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm.pages import extract_main_text
from nightledger.llm.pages.alignment import lcs_positions
from nightledger.llm.pages.lines import extract_page_lines
from nightledger.llm.queries import page_texts
from nightledger.session import create_small_df
from tests.llm.support import (
    assert_columns_survive,
    collect_by_id,
    corpus_database,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset

PAGE_DDL = "page_id bigint, url string, html string"
BOILERPLATE_TEXTS = "Home and news", "We use biscuits", "All rights kept"


def make_non_semantic_page(*paragraphs):
    """Build an HTML page with no semantic tags to distinguish the article from boilerplate."""
    return "".join(
        f"<div>{line}</div>"
        for line in (*BOILERPLATE_TEXTS[:2], *paragraphs, BOILERPLATE_TEXTS[2])
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;amp; &#233;<br>e<p>f",
            ["a bc d &amp; é", "e", "f"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<nav><ul><li>m<li>n</ul></nav><header>h</header>a<aside>s</aside><footer>f",
            ["a"],
        ),
        (
            '<div class="top-ad">x</div><div class="load has-sidebar">a</div><form>f</form>',
            ["a"],
        ),
        ('<p>a <span class="ad">x</span> b<span hidden>y</span></p>', ["a b"]),
        ("x<h1>t</h1><article><header>by</header><p>a</article><p>y", ["t", "by", "a"]),
        (
            '<main><p>a</p><div id="comments"><article><p>c</p></article></div></main>',
            ["a"],
        ),
        ("<form><nav>m</nav><article><p>a</p></article></form>", ["a"]),
        (
            'x<div class="sidebar-left"><article><h1>t</h1><p>a</article></div>',
            ["t", "a"],
        ),
        (
            '<div><a href="/">Home</a> <a>News</a></div><div>see <a>this</a></div>',
            ["see this"],
        ),
        ("<p>1 < 2 <![odd[ x ]]>AT&T</i></p><p>b<a href='cut", ["1 < 2 AT&T", "b"]),
        ("<p>ends in R&D", ["ends in R&D"]),
        pytest.param("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"], id="deep"),
    ],
)
def test_extract_page_lines(markup, expected):
    assert [line.text for line in extract_page_lines(markup)] == expected


@given(*[st.lists(st.integers(0, 5), max_size=14)] * 2)
@settings(max_examples=400, deadline=None)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    positions = lcs_positions(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in remaining for position in positions)


def test_diffing_alone_removes_boilerplate_when_host_spans_partitions(stressed):
    articles = {
        n: [generate_text(n, 30), generate_text(1_000 + n, 20)] for n in range(90)
    }
    rows = [
        (n, f"http://big.example/{n}", make_non_semantic_page(*paragraphs))
        for n, paragraphs in articles.items()
    ]
    extracted_df = extract_main_text(
        create_small_df(stressed, rows, PAGE_DDL), use_markup=False
    )
    assert collect_by_id(extracted_df, "text", "page_id") == {
        n: "\n".join(paragraphs) for n, paragraphs in articles.items()
    }


def test_reference_page_is_nearest_non_duplicate_path_on_same_host(spark):
    a, b, c, d, e = (generate_text(seed, 60) for seed in range(5))
    pages = [
        ("http://s.example/news/1", make_non_semantic_page("News desk", a), a),
        (
            "https://S.example:8080/news/2?x=/shop#top",
            make_non_semantic_page("News desk", b),
            b,
        ),
        ("http://s.example/news/2/", make_non_semantic_page("News desk", b), b),
        ("http://s.example/shop/1", make_non_semantic_page("Basket", c), c),
        ("http://s.example/shop/20", make_non_semantic_page("Basket", d), d),
        ("http://s.example/shop/21", make_non_semantic_page("Basket", d), d),
        ("http://s.example/shop/3", make_non_semantic_page("Basket", e), e),
        (
            "http://alone.example/news/1",
            make_non_semantic_page(b),
            "\n".join([*BOILERPLATE_TEXTS[:2], b, BOILERPLATE_TEXTS[2]]),
        ),
    ]
    rows = [(n, url, markup) for n, (url, markup, _) in enumerate(pages)]
    extracted_df = extract_main_text(create_small_df(spark, rows, PAGE_DDL))
    assert collect_by_id(extracted_df, "text", "page_id") == {
        n: text for n, (_, _, text) in enumerate(pages)
    }


def test_removes_boilerplate_from_all_consecutive_duplicates(stressed):
    articles = dict.fromkeys(range(10, 40), generate_text(0, 40)) | {
        50: generate_text(1, 40)
    }
    rows = [
        (n, f"//s.example/{n}", make_non_semantic_page(text))
        for n, text in articles.items()
    ]
    extracted_df = extract_main_text(create_small_df(stressed, rows, PAGE_DDL))
    assert collect_by_id(extracted_df, "text", "page_id") == articles


def test_consecutive_near_duplicates_use_nearest_distinct_page_as_reference(stressed):
    article, pages = generate_text(0, 200), []

    def add_page(url, *paragraphs, section=()):
        pages.append(
            (url, make_non_semantic_page(*section, *paragraphs), "\n".join(paragraphs))
        )

    for n in range(10, 40):
        add_page(f"//dated.example/{n}", article, f"Day {n}", section=["News desk"])
        add_page(f"//query.example/show?id={n}", article, f"Day {n}")
    add_page("//dated.example/50", generate_text(1, 40), section=["News desk"])
    add_page("//dated.example/60", generate_text(2, 40))
    add_page("//query.example/show?id=50", generate_text(1, 40))
    # Three pages that also contain the full article separate these near-duplicates from a usable reference.
    add_page("//far.example/0", generate_text(1, 40))
    for n in range(4, 9):
        add_page(f"//far.example/{n}", article, f"Day {n}")
    longer_pages = [
        (
            f"//far.example/{n}",
            make_non_semantic_page(article, generate_text(n, 100)),
            None,
        )
        for n in (1, 2, 3)
    ]
    for n in range(3):
        full_text = "\n".join(
            [*BOILERPLATE_TEXTS[:2], article, f"Day {n}", BOILERPLATE_TEXTS[2]]
        )
        pages.append(
            (
                f"//copies.example/{n}",
                make_non_semantic_page(article, f"Day {n}"),
                full_text,
            )
        )
    rows = [(n, url, markup) for n, (url, markup, _) in enumerate(pages + longer_pages)]
    texts = collect_by_id(
        extract_main_text(create_small_df(stressed, rows, PAGE_DDL)), "text", "page_id"
    )
    assert [
        url for n, (url, _, expected) in enumerate(pages) if texts[n] != expected
    ] == []


def test_same_path_page_is_used_as_reference_only_as_fallback(spark):
    expected = {n: generate_text(n, 40) for n in range(5)}
    rows = [
        (n, f"//forum.example/show?id={n}", make_non_semantic_page(text))
        for n, text in expected.items()
    ]
    for n, relative_url in ((5, "long?page=1"), (6, "long?page=2"), (7, "short")):
        blocks = f"A {relative_url[:4]} story", generate_text(n, 40)
        rows.append(
            (n, f"//paper.example/{relative_url}", make_non_semantic_page(*blocks))
        )
        expected[n] = "\n".join(blocks)
    assert (
        collect_by_id(
            extract_main_text(create_small_df(spark, rows, PAGE_DDL)), "text", "page_id"
        )
        == expected
    )


def test_keeps_shared_article_prose_but_removes_shared_buttons(spark):
    body = "<article><p>{}</p><p>A quoted line.</p><div>Print this</div></article>"
    rows = [
        (n, f"//s.example/{n}", body.format(generate_text(n, 40))) for n in range(2)
    ]
    extracted_df = extract_main_text(create_small_df(spark, rows, PAGE_DDL)).select(
        "text", "n_shared"
    )
    assert to_multiset(extracted_df) == to_multiset(
        (f"{generate_text(n, 40)}\nA quoted line.", 1) for n in range(2)
    )


def test_extract_main_text_handles_edge_case_rows(spark):
    paragraphs = [f"paragraph {n}" for n in range(30_000)]
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (2, "", "<p>a<p>b"),
        (None, "x.example", None),
    ]
    rows += [
        (3, "x.example/3", ""),
        (4, "x.example/4", make_non_semantic_page(*paragraphs)),
    ]
    rows += [(5, "x.example/5", make_non_semantic_page("A page of its very own."))]
    extracted_df = extract_main_text(
        with_clashing_columns(create_small_df(spark, rows, PAGE_DDL))
    )
    texts = ["a", "a", "a\nb", "", "", "\n".join(paragraphs), "A page of its very own."]
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(
        zip((row[0] for row in rows), texts)
    )
    assert_columns_survive(extracted_df)
    assert extract_main_text(create_small_df(spark, [], PAGE_DDL)).isEmpty()


def test_sample_page_texts_match_article_content(spark, sample):
    def extract_article(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return text, len(text)

    pages = corpus_database(sample).execute("FROM pages").fetchall()
    assert to_multiset(page_texts(spark, sample)) == to_multiset(
        (n, url, *extract_article(markup)) for n, url, markup in pages
    )
