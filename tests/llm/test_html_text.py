"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embergrid.llm import queries
from embergrid.llm.html_text import extract_main_text, main_text
from tests.llm.corpora import create_df_with_conflicting_columns
from tests.support import create_df

LONG_PARAGRAPH = (
    "The crew walked to the ridge and saw that the fire had turned, as it was expected to do in the wind. "
    * 3
)
LONG_PARAGRAPH = LONG_PARAGRAPH.strip()
OTHER_PARAGRAPH = LONG_PARAGRAPH.replace("ridge", "river")
MEDIUM_PARAGRAPH = "It was the first of the fires in that valley, and it is not likely to be the last one."
KEYWORDS = "cheap flights hotels cars cruises deals coupons discounts bargains offers vouchers sales"
MENU_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a></ul>"
BODY_HTML = f"<h1>Title</h1><p>Short.<p>{LONG_PARAGRAPH}</p><p>{KEYWORDS}</p><p>End."
FRAGMENTS = (
    "<p> </p> <div> </div> <article> <h1> <li> <br> <td> < > <! <![ <? &# ; x \n".split(
        " "
    )
)
ARTICLE_BLOCKS = ["Title", "Short.", LONG_PARAGRAPH, KEYWORDS, "End."]
PARAGRAPHS_HTML = f"<p>{LONG_PARAGRAPH}<p>{OTHER_PARAGRAPH}</p>"
THREAD_HTML = (
    f"<div><b>ann</b> wrote:<p>{MEDIUM_PARAGRAPH}</p><a href=#reply>Reply</a></div>"
    * 20
)


def blocks(page: str) -> list[str]:
    return main_text(page).split("\n\n")


@pytest.mark.parametrize(
    "paragraphs, kept",
    [
        (
            [LONG_PARAGRAPH, "Short.", "Brief.", OTHER_PARAGRAPH],
            [LONG_PARAGRAPH, "Short.", "Brief.", OTHER_PARAGRAPH],
        ),
        ([MENU_HTML, "Short.", LONG_PARAGRAPH, "Brief.", MENU_HTML], [LONG_PARAGRAPH]),
        (
            [MENU_HTML, MEDIUM_PARAGRAPH, "Short.", LONG_PARAGRAPH],
            [MEDIUM_PARAGRAPH, "Short.", LONG_PARAGRAPH],
        ),
        ([MEDIUM_PARAGRAPH, MENU_HTML, LONG_PARAGRAPH], [LONG_PARAGRAPH]),
        ([MENU_HTML, MEDIUM_PARAGRAPH, MENU_HTML], [MEDIUM_PARAGRAPH]),
        (
            [LONG_PARAGRAPH, KEYWORDS, OTHER_PARAGRAPH],
            [LONG_PARAGRAPH, OTHER_PARAGRAPH],
        ),
        ([LONG_PARAGRAPH, f"<a href=/x>{OTHER_PARAGRAPH}</a>"], [LONG_PARAGRAPH]),
        (
            [
                MENU_HTML,
                "<h2>Title</h2>",
                LONG_PARAGRAPH,
                "<h2>See also</h2>",
                MENU_HTML,
            ],
            ["Title", LONG_PARAGRAPH],
        ),
    ],
)
def test_classifies_blocks_by_density_and_context_without_semantic_markup(
    paragraphs, kept
):
    assert blocks("".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)) == kept


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1><p>{OTHER_PARAGRAPH}</header><nav>{MENU_HTML}</nav><article>{BODY_HTML}</article><footer>{OTHER_PARAGRAPH}</footer>",
        f"<div id=cookieNotice>{OTHER_PARAGRAPH}</div><main>{BODY_HTML}<section class=comments><article>{OTHER_PARAGRAPH * 9}</section></main>",
        f"<main><article>{BODY_HTML}</article><div>{OTHER_PARAGRAPH}</div></main><aside><article><h1>More</h1></article></aside>",
        f'<div class="page has-sidebar"><div class=post-body>{BODY_HTML}</div><div class=sidebar>{OTHER_PARAGRAPH}</div></div>',
        f"<form id=page>{MENU_HTML}<div id=content>{BODY_HTML}</div><button>Send</button></form>",
        f"<div class=a1>{MENU_HTML}</div><div class=b2>{BODY_HTML}</div><div class=c3><p>{OTHER_PARAGRAPH}</div>",
        f"<div>{BODY_HTML}</div><div>{f'<div><p>A reader wrote:<p>{OTHER_PARAGRAPH}</div>' * 9}</div>",
        f"<div>{MENU_HTML}</div><div>{BODY_HTML.replace('</h1>', '</h1><div>')}</div></div><div>All rights reserved</div>",
        f"<div>Call us</div><div><h1>Title</h1>{''.join(f'<div>{block}</div>' for block in ARTICLE_BLOCKS[1:])}</div>",
        f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>All rights reserved</table>",
        f"<article>{BODY_HTML}<div class=ad>{OTHER_PARAGRAPH}</div><form>{OTHER_PARAGRAPH}</form><h2>Related</h2>{MENU_HTML}</article>",
        f"<article>{BODY_HTML.replace('<h1>Title</h1>', '<header><h1><a href=/>Title</a></h1></header>')}</article>",
        f"<article>{BODY_HTML}<p hidden>no</p><script>'</p>'</script><!-- <p>no --><style>p{{}}</style><![if x]><p cl",
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert blocks(page) == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    "page",
    [
        f"<article><section><h1>Title</h1>{PARAGRAPHS_HTML}</section><section>{PARAGRAPHS_HTML}</section></article>",
        f"<article><header><h1>Title</h1>{PARAGRAPHS_HTML}</header><div>{PARAGRAPHS_HTML}</div></article>",
        f"<main><div class=intro><h1>Title</h1>{PARAGRAPHS_HTML}</div><div class=ad>{PARAGRAPHS_HTML}</div><div>{PARAGRAPHS_HTML}</div></main>",
        f"{MENU_HTML}<div><div><h1>Title</h1>{PARAGRAPHS_HTML}</div><div><a href=/x>Buy now</a></div><div>{PARAGRAPHS_HTML}</div></div>",
        f"<div><div><h1>Title</h1>{PARAGRAPHS_HTML * 2}</div><div><h3>About us</h3>{PARAGRAPHS_HTML}</div></div>",
        f"<div><div>{MENU_HTML}</div><div><h1>Title</h1>{PARAGRAPHS_HTML * 2}</div><div>{PARAGRAPHS_HTML}</div></div>",
    ],
)
def test_extracts_multi_section_article_without_adjacent_content(page):
    assert blocks(page) == [
        "Title",
        LONG_PARAGRAPH,
        OTHER_PARAGRAPH,
        LONG_PARAGRAPH,
        OTHER_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<div><h1>Title</h1><div class=byline>By Ann</div><div class=entry-content>{PARAGRAPHS_HTML}</div></div>",
        f"<header><h1>Site</h1></header><article><header><h2>Title</h2></header>{PARAGRAPHS_HTML}</article>",
        f"<main><header><h1>Site</h1><p>Our motto</header><article><h2>Title</h2>{PARAGRAPHS_HTML}</article></main>",
        f"<main><div id=logo><h1>Site</h1></div><div class=post><h2>Title</h2>{PARAGRAPHS_HTML}</div><div>{MEDIUM_PARAGRAPH}</div></main>",
        f"<div class=sidebar-left><div class=post><h2>Title</h2>{PARAGRAPHS_HTML}</div><div class=sidebar>{MEDIUM_PARAGRAPH}</div></div>",
        f"<form><div class=menu>{MENU_HTML}</div><div><h2>Title</h2>{PARAGRAPHS_HTML}</div></form>",
        f"<article><h2 id=side-effects>Title</h2>{PARAGRAPHS_HTML}</article>",
        f"<article><h1>Title</h1><ins class=ad-slot>{MEDIUM_PARAGRAPH}</ins><span class=sponsored>Buy</span>{PARAGRAPHS_HTML}</article>",
        f"<article><h1>Title</h1>{PARAGRAPHS_HTML}<div aria-label=Advertisement>{MEDIUM_PARAGRAPH}</div><p aria-hidden=true>x</article>",
        f"<div><h1>Title</h1>{PARAGRAPHS_HTML}<h3>What you think</h3>{THREAD_HTML}</div>",
        f"<article><h2>Title</h2>{PARAGRAPHS_HTML}</article><div>{THREAD_HTML}</div>",
        f"<main><h1>Title</h1>{PARAGRAPHS_HTML}<div><h3>Comments (2)</h3>{PARAGRAPHS_HTML}</div><ol class=commentlist><li>Yes</ol></main>",
    ],
)
def test_keeps_title_and_removes_boilerplate_ads_and_comments(page):
    assert blocks(page) == ["Title", LONG_PARAGRAPH, OTHER_PARAGRAPH]


@pytest.mark.parametrize(
    "page",
    [
        f"<h1>Title</h1><p>{OTHER_PARAGRAPH}</p><div class=content>{PARAGRAPHS_HTML}</div>",
        f"<nav>{MENU_HTML}</nav><h1>Title</h1><div class=byline>By Ann</div><p>{OTHER_PARAGRAPH}</p><article>{PARAGRAPHS_HTML}</article>",
        f"<div class=content><h1>Title</h1><p>{OTHER_PARAGRAPH}<p>{LONG_PARAGRAPH}</div><p>{OTHER_PARAGRAPH}</p><footer>{LONG_PARAGRAPH}</footer>",
        f"<nav>{MENU_HTML}</nav><div><h1>Title</h1><p>{OTHER_PARAGRAPH}<p>{LONG_PARAGRAPH}</div><div><p>{OTHER_PARAGRAPH}</div>",
        f"<article><h1>Title</h1><p>{OTHER_PARAGRAPH}<p>{LONG_PARAGRAPH}</article><section><p>{OTHER_PARAGRAPH}<p>{KEYWORDS}</section>",
    ],
    ids=[
        "lead",
        "lead after a byline",
        "last paragraph",
        "second box",
        "further section",
    ],
)
def test_keeps_content_blocks_outside_main_container(page):
    assert blocks(page) == ["Title", OTHER_PARAGRAPH, LONG_PARAGRAPH, OTHER_PARAGRAPH]


@pytest.mark.parametrize(
    "paragraph, kept", [(MEDIUM_PARAGRAPH, [MEDIUM_PARAGRAPH]), (KEYWORDS, [])]
)
def test_classifies_article_blocks_between_link_lists_by_stop_words(paragraph, kept):
    page = f"<article><h1>Title</h1><p>{LONG_PARAGRAPH}</p>{MENU_HTML}<p>{paragraph}</p>{MENU_HTML}<p>{OTHER_PARAGRAPH}</article>"
    assert blocks(page) == ["Title", LONG_PARAGRAPH, *kept, OTHER_PARAGRAPH]


def test_heading_before_navigation_is_not_used_as_title():
    assert blocks(
        f"<h1>Site</h1><nav>{MENU_HTML}</nav><article>{PARAGRAPHS_HTML}</article>"
    ) == [LONG_PARAGRAPH, OTHER_PARAGRAPH]


@pytest.mark.parametrize(
    "page",
    [
        f"<footer>{PARAGRAPHS_HTML}</footer>",
        f"<div id=comments><div class=comment>{PARAGRAPHS_HTML}",
        THREAD_HTML,
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert main_text(page) == ""


def test_handles_entities_whitespace_and_line_breaks():
    page = "<article><p> a&amp;b &lt;i&gt;\n\t&#233;&nbsp;&#x1F525; wi<b>ld</b><br>fire <br> <br>next</article>"
    assert blocks(page) == ["a&b <i> é 🔥 wild fire", "next"]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_produces_trimmed_blocks(parts):
    text = main_text("".join(parts))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_handles_null_empty_deeply_nested_and_duplicate_pages(spark):
    nested_page = "<div>" * 20_000 + f"<article>{f'<p><b>{LONG_PARAGRAPH}' * 3000}"
    pages = [
        (1, None),
        (None, ""),
        (2, MENU_HTML),
        (3, nested_page),
        (4, LONG_PARAGRAPH),
        (4, LONG_PARAGRAPH),
        (5, f"{LONG_PARAGRAPH} &#{'9' * 5000};"),
    ]
    extracted = extract_main_text(
        create_df_with_conflicting_columns(spark, pages, "page_id bigint, html string")
    )
    expected = [
        "",
        "",
        "",
        "\n\n".join([LONG_PARAGRAPH] * 3000),
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        f"{LONG_PARAGRAPH} �",
    ]
    assert [row.text for row in extract_main_text(extracted).collect()] == expected
    assert extract_main_text(create_df(spark, [], "html string")).collect() == []


def test_extracts_articles_from_sample_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    for row in pages.join(
        queries.page_texts(spark, data_dir), "page_id", "left"
    ).collect():
        paragraphs = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1].split(
            "<p>"
        )
        plain_paragraphs = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", paragraph)).split())
            for paragraph in paragraphs
        )
        assert row.text == "\n\n".join(
            filter(None, plain_paragraphs)
        ) and row.n_chars == len(row.text)
