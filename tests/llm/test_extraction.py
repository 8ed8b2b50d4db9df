"""Tests for main text extraction from web pages. All sites, articles and comments are synthetic."""

import html
import re
from collections import Counter

import pytest

from permitlake.llm.extraction import (
    TemplateSettings,
    extract_main_text,
    extract_article_text,
)
from permitlake.llm.queries import page_articles
from permitlake.operators.frames import create_literal_df
from permitlake.sources.tables import read_table
from tests.llm.support import LONG_TEXT, prose, with_clashing_columns
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def blocks(page_id: int) -> list[str]:
    return [
        prose(("title", page_id), 5),
        *(prose((page_id, i), 60) for i in range(1 + page_id % 4)),
    ]


def make_html_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def unlabelled_page(page_id: int) -> str:
    """Build a page without semantic markup. Some pages have more comment text than article text."""
    title, *body = blocks(page_id)
    comments = "".join(
        f'<div class="r"><div class="u">{prose((page_id, i), 2)}</div><p>{prose((i, page_id, 0), 50)}</p></div>'
        for i in range(page_id % 5)
    )
    return f"""<html><body><div class="w"><div class="t"><a href="/">{prose(page_id, 4)}</a></div>
        <div class="k"><p>{prose("about this site", 150)}</p></div>
        <div class="m"><h1>{title}</h1><div class="b">{make_html_paragraphs(body)}<p>Join our club today.</p></div>
        <div class="c"><h3>Your views</h3>{comments}</div></div>
        <div class="s">{prose(("teaser", page_id), 15)}</div></div></body></html>"""


def labelled_page(page_id: int) -> str:
    title, *body = blocks(page_id)
    return f"""<body class="has-sidebar"><header><h1>The site</h1></header><div id="cookieNotice">We use cookies.</div>
        <div class="wrap with-sidebar"><main><article><header><h1>{title}</h1><p>By someone</p></header>
        {make_html_paragraphs(body)}<div class="ad-slot">{prose(page_id, 30)}</div><form><p>Sign up</p></form></article>
        <section id="comments"><article>{prose(-page_id, 400)}</article></section></main>
        <aside>{prose(page_id, 300)}</aside></div><footer>Legal</footer>"""


def table_page(page_id: int) -> str:
    return f"<table><tr><td><a href=/>{prose(page_id, 9)}</a><td>{make_html_paragraphs(blocks(page_id))}<tr><td>Since 1999</table>"


@pytest.mark.parametrize(
    "deduction",
    [TemplateSettings(), TemplateSettings(broadcast_tokens=0)],
    ids=["broadcast", "shuffled"],
)
def test_infers_and_removes_template_per_host(spark, deduction):
    layouts = [
        ("a.example", unlabelled_page),
        ("b.example", labelled_page),
        ("B.example:80", table_page),
    ]
    rows = [
        (i, f"https://{layouts[i % 3][0]}/{i}", layouts[i % 3][1](i)) for i in range(60)
    ]
    actual = collect_sorted_rows(
        extract_main_text(create_literal_df(spark, rows, PAGE_SCHEMA), deduction),
        "page_id",
        "text",
    )
    assert actual == [(i, "\n\n".join(blocks(i))) for i in range(60)]


def test_single_page_extraction_drops_comments_but_keeps_inline_boilerplate():
    assert extract_article_text(unlabelled_page(4)) == "\n\n".join(
        [*blocks(4), "Join our club today."]
    )
    assert extract_article_text(labelled_page(4)) == "\n\n".join(blocks(4))


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p> a\n b &amp;amp; &#233;&copy;<b>c</b><br>d<p>e", "a b &amp; é©c d\n\ne"),
        (
            "<script>var t='</p><p>no';</script><style>p{}</style><!-- <p>no --><p title='a>b'>x < y",
            "x < y",
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d<p hidden>no</p></div></article>",
            "a\n\nb\n\nc\n\nd",
        ),
        (
            "<form><div><p>a whole page in a form</p></div></form>",
            "a whole page in a form",
        ),
        (
            "<div class=ad3f><h1>a</h1><p>b c</p><ul><li><a href=/>more</a></ul></div><div class=ad3>no",
            "a\n\nb c",
        ),
        (
            "<div><section><p>a much longer part</p></section><section><p>b</section>",
            "a much longer part\n\nb",
        ),
        ("no markup at all", "no markup at all"),
        ("<nav>menu</nav><script>never ends", ""),
        (f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_handles_malformed_and_unusual_html(markup, expected):
    assert extract_article_text(markup) == expected


def test_duplicate_articles_and_common_lines_are_not_treated_as_template(spark):
    common_line = prose("common line", 12)
    shared_blocks = blocks(3)
    articles_by_host = {
        "copies.example": [shared_blocks] * 8,
        "versions.example": [[*shared_blocks, f"update {i}"] for i in range(8)],
        "lines.example": [[common_line] * (i > 1) + blocks(i) for i in range(8)],
    }
    pages = [
        (host, texts)
        for host, articles in articles_by_host.items()
        for texts in articles
    ]
    rows = [
        (i, f"//{host}", f"<nav>x</nav><div>{make_html_paragraphs(texts)}</div>")
        for i, (host, texts) in enumerate(pages)
    ]
    actual = collect_sorted_rows(
        extract_main_text(create_literal_df(spark, rows, PAGE_SCHEMA)),
        "page_id",
        "text",
    )
    assert actual == [(i, "\n\n".join(texts)) for i, (_, texts) in enumerate(pages)]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "<p>a"),
        (None, "::", "<p>b"),
        (3, "http://c.example", f"<p>{LONG_TEXT}"),
    ]
    rows += [(2, "http://d.example", markup) for markup in (None, None, "", "", "<")]
    result_df = extract_main_text(
        with_clashing_columns(create_literal_df(spark, rows, PAGE_SCHEMA)).selectExpr(
            "*", "1 AS text"
        )
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(
        (page_id, url, (page or "").removeprefix("<p>")) for page_id, url, page in rows
    )
    assert extract_main_text(create_literal_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_query_extracts_article_text_blocks(spark, larger_data):
    expected = []
    for page_id, url, markup in collect_sorted_rows(
        read_table(spark, larger_data, "pages")
    ):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_articles(spark, larger_data)) == expected
