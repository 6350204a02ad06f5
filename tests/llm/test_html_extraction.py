"""HTML extraction tests. All sites and pages are synthetic, and malformed markup is deliberate."""

import random
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose, random_sentence, with_conflicting_columns
from tests.support.compare import nulls_first, collect_sorted_rows
from tillstream.llm.pages.extraction import extract_main_text
from tillstream.llm.pages.wrappers import extract_texts
from tillstream.llm.queries import page_texts, read_corpus_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
TERMS = prose(random.Random(0), 25)


def article(rng: random.Random) -> list[str]:
    return [
        random_sentence(rng, 5),
        *(prose(rng, 3) for _ in range(rng.randint(2, 12))),
    ]


def to_html_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def marked_page(rng: random.Random, blocks: list[str]) -> str:
    """Build a page with semantic markup and boilerplate text that varies between pages."""
    return (
        f"<html><head><title>{blocks[0]}</title><script>var a = '</p>'</script></head><body>"
        f"<header>{prose(rng, 1)}</header><nav><a href=/>{prose(rng, 1)}</a></nav><!-- note -->"
        f"<article><header><h1>{blocks[0]}</h1></header>{to_html_paragraphs(blocks[1:2])}"
        f"<div class='inlineAd'>{prose(rng, 2)}</div>{to_html_paragraphs(blocks[2:])}</article>"
        f"<section id=comments><article>{to_html_paragraphs([prose(rng, 60)])}</article></section>"
        f"<aside>{prose(rng, 9)}</aside><form>{prose(rng, 1)}</form><footer>{prose(rng, 1)}"
    )


def unmarked_page(rng: random.Random, blocks: list[str]) -> str:
    """Build a page of plain <div>s whose boilerplate is only detectable by comparing pages."""
    banner = "<div><p>We are closed on Sunday.</p></div>" * rng.randint(0, 1)
    comments = "".join(
        f"<div><p>{prose(rng, 3)}</p></div>" for _ in range(rng.randint(0, 12))
    )
    return (
        f"{banner}<div><ul><li><a href=/a>{prose(rng, 1)}</a><li><a href=/b>Home</a></ul></div>"
        f"<div><h1>{blocks[0]}</h1><div>{to_html_paragraphs(blocks[1:])}<p>Write to the editors.</p>"
        f"<div>{rng.choice(['Buy hats.', 'Buy shoes.'])}</div></div></div>"
        f"<div>{comments}</div><div><p>{TERMS}</p></div>"
    )


def table_page(rng: random.Random, blocks: list[str]) -> str:
    """Build a table-layout page with <div> paragraphs and comments longer than the article."""
    body = "".join(f"<div>{block}</div>" for block in blocks[1:])
    comments = to_html_paragraphs([prose(rng, 3) for _ in range(12)])
    return (
        f"<table><tr><td><a href=/>{prose(rng, 1)}</a><td><div class='with-sidebar'>"
        f"<h1>{blocks[0]}</h1>{body}</div><div class=x7>{comments}</div><tr><td>{TERMS}</table>"
    )


def flat_page(rng: random.Random, blocks: list[str]) -> str:
    """Build a page of sibling <div>s with non-semantic class names and a short random teaser."""
    body = "".join(f"<div class=b>{block}</div>" for block in blocks[1:])
    teaser = f"<div class=a>{random_sentence(rng, 4)}</div>"
    return f"{teaser}<h1>{blocks[0]}</h1>{body}<div class=c>{TERMS}</div>"


@pytest.mark.parametrize(
    "layout, count",
    [
        (marked_page, 1),
        (marked_page, 9),
        (unmarked_page, 30),
        (table_page, 9),
        (flat_page, 9),
    ],
)
def test_extracts_only_article_text(layout, count):
    rng = random.Random(1)
    articles = [article(rng) for _ in range(count)]
    texts = extract_texts([layout(rng, blocks) for blocks in articles])
    assert texts == ["\n\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize("layout", [marked_page, unmarked_page, table_page, flat_page])
def test_spilling_to_disk_matches_in_memory_extraction(monkeypatch, layout):
    rng = random.Random(5)
    pages = [layout(rng, article(rng)) for _ in range(30)] + [
        "<article>" + "<div>x" * 3000,
        "",
    ]
    in_memory_texts = extract_texts(pages)
    monkeypatch.setattr("tillstream.llm.pages.spool.MEMORY_CHARACTERS", len(pages[0]))
    assert extract_texts(pages) == in_memory_texts


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_boilerplate():
    rng = random.Random(2)
    original = article(rng)
    articles = (
        [original] * 20
        + [[*original, random_sentence(rng, 4)] for _ in range(10)]
        + [article(rng)]
    )
    texts = extract_texts([marked_page(rng, blocks) for blocks in articles])
    assert texts == ["\n\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a &amp; b&#33;\n\t&lt;c&gt; </p><p> </p><p>x<b>y</b><br>z",
            "a & b! <c>\n\nxy z",
        ),
        (
            "<article><p><b>one<br><p>two<ul><li>3<li>4</ul>five</article>",
            "one\n\ntwo\n\n3\n\n4\n\nfive",
        ),
        ("<form><main><p>inside</p></main></form>", "inside"),
        (
            "<p>a<span hidden><span>b</span>c</span>d<![if x]><noscript>e</noscript>",
            "ad",
        ),
        ("just text", "just text"),
        ("<nav>menu</nav>", ""),
        ("<article>" + "<div>x" * 3000, "\n\n".join("x" * 3000)),
    ],
    ids=["blocks", "unclosed", "frame", "unseen", "bare", "no article", "deep"],
)
def test_handles_markup_edge_cases(html, text):
    assert extract_texts([html]) == [text]


TAGS = "p|/p|div|/div|li|td|tr|h1|a href=x|/a|article|svg|script".split("|")
MARKUP = st.sampled_from([*(f"<{tag}>" for tag in TAGS), "<![", "<!--", "<", "&#", "x"])


@settings(deadline=None)
@given(st.lists(st.lists(MARKUP).map("".join), max_size=4))
def test_malformed_markup_yields_one_result_per_page(pages):
    assert len(extract_texts(pages)) == len(pages)


def test_handles_host_skew_edge_cases_extra_columns_and_empty_input(spark):
    rng = random.Random(3)
    rows, expected = [], []

    def add_page(
        page_id: int | None, url: str | None, layout, blocks: list[str]
    ) -> None:
        rows.append((page_id, url, layout(rng, blocks)))
        expected.append((page_id, url, "\n\n".join(blocks)))

    for i in range(300):
        add_page(i, f"https://Hot.example:80/{i}", unmarked_page, article(rng))
    add_page(None, None, marked_page, article(rng))
    add_page(
        300, "not a url", marked_page, [random_sentence(rng, 9) for _ in range(20_000)]
    )
    add_page(301, "http://small.example/", lambda *_: None, [])
    add_page(302, "http://small.example/", lambda *_: "", [])
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:2], PAGES_SCHEMA)
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == sorted(
        expected + expected[:2], key=nulls_first
    )
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "sizes", [[3 << 20] * 8, [9 << 20] + [0] * 4], ids=["all", "one"]
)
def test_removes_boilerplate_paragraph_from_large_pages(spark, sizes):
    rng = random.Random(4)
    rows, expected = [], []
    for page_id, size in enumerate(sizes):
        blocks = article(rng)
        body = to_html_paragraphs([*blocks, "Write to the editors."])
        html = f"<script>{'x' * size}</script><article>{body}</article>"
        rows.append((page_id, f"https://large.example/{page_id}", html))
        expected.append((page_id, "\n\n".join(blocks)))
    texts_df = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert collect_sorted_rows(texts_df, "page_id", "text") == expected


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    def extract_with_regex(page: str) -> str:
        parts = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    expected = [
        (page_id, extract_with_regex(page), len(extract_with_regex(page)))
        for page_id, page in pages
    ]
    assert (
        collect_sorted_rows(page_texts(spark, sample_dir), "page_id", "text", "n_chars")
        == expected
    )
