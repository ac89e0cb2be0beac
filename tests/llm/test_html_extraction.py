"""Tests for HTML main-text extraction. All pages are synthetic and outside the training set."""

from __future__ import annotations

import re
from html import unescape

import pytest

from knotwork.llm.html_blocks import extract_text_blocks
from knotwork.llm.html_extraction import (
    load_example_pages,
    extract_main_text,
    fit_block_tree,
    label_blocks,
    strip_region_markup,
)
from knotwork.llm.queries import page_texts
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import assert_rows_equal, frame, rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BLOCKS = [
    " ".join(generate_text(n, n_words).split()) + "."
    for n, n_words in enumerate([4, 60, 3, 35, 22])
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{text}</p>" for text in BLOCKS[1:])
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 2)}</a>" for n in range(5))
    + "</ul>"
)
BOILERPLATE = f"<p>{generate_text('chatter', 45)}.</p>"
SIDEBAR = f"<div class=sidebar>{BOILERPLATE}</div>"
PAGE_LAYOUTS = [
    f"<header>{BOILERPLATE}</header>{MENU}<main>{ARTICLE}<aside>{BOILERPLATE}</aside></main>{BOILERPLATE}",
    f"<div class=CookieNotice>{BOILERPLATE}</div><div>{ARTICLE}</div><div id=comments>{BOILERPLATE}</div>",
    f"<div class='has-sidebar'><article>{ARTICLE}<form>{BOILERPLATE}</form></article>{BOILERPLATE}</div>",
    f"{MENU}<div>Sign in</div><div>{ARTICLE}</div>{MENU}<div>All rights reserved</div>",
    f"{MENU}<div class='content-sidebar-wrap'><article>{ARTICLE}</article>{SIDEBAR}</div>",
    f"<div class='layout sidebar-right'>{MENU}<div>{ARTICLE}</div>{SIDEBAR}</div>",
    f"<article class='post comments-open'>{ARTICLE}</article><div id=comments>{BOILERPLATE * 9}</div>",
    f"<article>{ARTICLE.replace('<p>', '<section id=search-algorithms><p>', 1)}</article>{SIDEBAR}",
    "<article><header><h1>{}</h1><p>{}</header><h2>{}</h2><p>{}<p>{}</article>".format(
        *BLOCKS
    ),
    MENU
    + "<div><h1>{}</h1><p>{}</div><div><h1>{}</h1><p>{}<p>{}</div>".format(*BLOCKS),
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(label_blocks(load_example_pages(spark)))


def extract_article_text(html: str) -> str:
    parts = re.split(
        "<p>|</h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    blocks = (" ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts)
    return "\n\n".join(filter(None, blocks))


def test_extracts_article_from_every_page(spark, data_dir):
    pages = table(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (*page[:2], text := extract_article_text(page[2]), len(text)) for page in pages
    ]
    assert_rows_equal(rows(page_texts(spark, data_dir)), expected)


def test_extracts_articles_without_region_markup(spark, data_dir, tree):
    pages = table(data_dir, "pages", "page_id", "url", "html")
    stripped_df = frame(
        spark,
        [(*page[:2], strip_region_markup(page[2])) for page in pages],
        PAGES_SCHEMA,
    )
    expected = [(*page[:2], extract_article_text(page[2])) for page in pages]
    assert_rows_equal(rows(extract_main_text(stripped_df, tree)), expected)


def test_counts_words_in_languages_without_spaces(spark, tree):
    texts = [
        "河边的老磨坊在春天重新开放，孩子们可以看到水车怎样转动。" * size
        for size in (3, 2, 4)
    ]
    page = MENU + "".join(f"<div>{text}</div>" for text in texts) + MENU
    result_df = extract_main_text(frame(spark, [(1, "", page)], PAGES_SCHEMA), tree)
    assert rows(result_df) == [(1, "", "\n\n".join(texts))]


def test_short_block_is_kept_within_prose_and_dropped_near_links(spark, tree):
    short_text = "Back soon, we hope."
    long_text = BLOCKS[1]
    within_prose = "".join(
        f"<div>{text}</div>" for text in (long_text, short_text, long_text)
    )
    near_links = f"<div>{long_text}</div>{MENU}<div>{short_text}</div>"
    pages = [
        (n, "", MENU + html + MENU) for n, html in enumerate((within_prose, near_links))
    ]
    actual = rows(extract_main_text(frame(spark, pages, PAGES_SCHEMA), tree))
    assert [text.split("\n\n") for _, _, text in actual] == [
        [long_text, short_text, long_text],
        [long_text],
    ]


def test_unseen_layouts(spark, tree):
    pages_df = frame(
        spark, [(n, "", html) for n, html in enumerate(PAGE_LAYOUTS)], PAGES_SCHEMA
    )
    actual = rows(extract_main_text(pages_df, tree))
    assert [text.split("\n\n") for _, _, text in actual] == [BLOCKS] * len(PAGE_LAYOUTS)


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<P>a <B>b</B>c<br>d\n&nbsp;e<p>&lt;&#233;&amp;amp;", ["a bc d e", "<é&amp;"]),
        (
            "<script>'</p>'</script>a<!-- <p>b --><style>p{}</style><title>t</title>",
            ["a"],
        ),
        ("<p title='1 > 0' x=\"'\">1 < 2</p></div></b>", ["1 < 2"]),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p>c<svg/><img src=x>d",
            ["cd"],
        ),
        ("a<p>b<a href='never closed", ["a", "b"]),
        ("a<!-- never closed <p>b", ["a"]),
    ],
)
def test_malformed_markup(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_edge_case_rows(spark, tree):
    long_page = "<article>" + "<div><span>" * 20_000 + f"<p>{BLOCKS[1]}" * 5_000
    duplicate_page = (4, "u", PAGE_LAYOUTS[0])
    main_text = "\n\n".join(BLOCKS)
    pages = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", MENU),
        (3, "u", long_page),
        duplicate_page,
        duplicate_page,
    ]
    expected_texts = [
        "",
        "",
        "",
        "\n\n".join([BLOCKS[1]] * 5_000),
        main_text,
        main_text,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(frame(spark, pages, f"{PAGES_SCHEMA}, text STRING")),
        tree,
    )
    assert_rows_equal(
        rows(result_df),
        [(*page[:2], text) for page, text in zip(pages, expected_texts)],
    )


def test_empty_pages_or_training_examples(spark, tree):
    assert rows(extract_main_text(frame(spark, [], PAGES_SCHEMA), tree)) == []
    assert fit_block_tree(label_blocks(load_example_pages(spark).limit(0))) is False
