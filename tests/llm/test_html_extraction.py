"""Tests for main-text extraction on synthetic pages with various layouts."""

import random

import pytest

from tablewarden.llm.html_blocks import extract_text_blocks
from tablewarden.llm.html_extraction import extract_main_text, extract_page_text
from tablewarden.sources.literals import create_literal_df
from tests.helpers import get_executed_plan, rows

PARAGRAPHS = [
    "The river rose overnight, and by morning the lower meadow was gone. Nobody had expected it, least of all us.",
    "Short.",
    "We moved the sheep uphill, counted them twice, and waited. The water stayed for nine days, then left at once.",
    "What remained was mud, fence posts, and a smell that lasted until June. The grass, however, never grew better.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
TITLE = "<h1>The flood</h1>"
LINKS = "<ul>" + '<li><a href="/x">Some other story, perhaps.</a></li>' * 8 + "</ul>"
COMMENT_TEXT = "Great post, thanks! I had a flood once, too, and it was much, much worse. Ask my sister."
COMMENT_PARAGRAPHS = f"<p>{COMMENT_TEXT}</p>" * 9
COMMENT_DIVS = f"<div class=c3><b>Ann</b><p>{COMMENT_TEXT * 3}</p></div>" * 30
COMMENT_LIST = (
    "<h3>Thoughts</h3><ol>"
    + f"<li><div>Ann</div><p>{COMMENT_TEXT}</p></li>" * 9
    + "</ol>"
)
COMMENT_ARTICLES = "<h2>Thoughts</h2>" + f"<article><p>{COMMENT_TEXT}</p></article>" * 3
NESTED_BODY = BODY.replace("<p>", "<div><div><p>").replace("</p>", "</p></div></div>")
BODY_HALVES = [
    "".join(f"<p>{paragraph}</p>" for paragraph in half)
    for half in (PARAGRAPHS[:2], PARAGRAPHS[2:])
]
ARTICLE = TITLE + BODY
ARTICLE_AS_DIVS = ARTICLE.replace("<p>", "<div class=line>").replace("</p>", "</div>")
HEAD = '<!DOCTYPE html><title>Tab</title><style>p{}</style><script>var t="</p><p>no";</script></head><!-- <p>no -->'

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE}</article><aside>{COMMENT_PARAGRAPHS}</aside>",
    "article with header": f"<main><article><header>{TITLE}</header><div>{BODY}</div><footer>By me.</footer></article>",
    "labelled": f'<div id="cookieBar">We use cookies.</div><div class="post">{ARTICLE}</div><div id=comments>{COMMENT_PARAGRAPHS}',
    "unlabelled": f"<div class=a>{LINKS}</div><div class=b>Buy now!</div><div class=c>{ARTICLE}</div><div>(c) us.</div>",
    "bare divs": f"<div>{LINKS}</div><div><div>Buy now!</div></div><div>{ARTICLE}</div><div>All rights reserved.</div>",
    "divs as paragraphs": f"<div class=a>Buy now!</div><div class=b>{ARTICLE_AS_DIVS.replace('h1', 'h2')}</div>",
    "no wrapper": f"<body><div class=a>Buy now!</div>{ARTICLE}<div class=b><p>All rights reserved.</div>",
    "table": f"<table><tr><td class=l>{LINKS}Buy now!<td class=m>{ARTICLE}<tr><td>All rights reserved.</table>",
    "misleading wrapper": f'<form><div class="has-sidebar"><div>{ARTICLE}</div><div class=sidebar>{COMMENT_PARAGRAPHS}</div></form>',
    "tagged article": f'<div>{LINKS * 3}</div><article class="post tag-social">{ARTICLE}</article>',
    "clutter within": f'<article>{TITLE}<div class="ad">Buy.</div>{BODY}{LINKS}<form><p>Name?</form><ol id=replies>No.',
    "unclosed": f"<nav>{LINKS}</nav><article>{TITLE}<p><b>{'<br><p>'.join(PARAGRAPHS)}</article><footer>&copy; us",
    "hidden": f'<article><p hidden>No.</p><div style="display: none">No.</div><svg><text>No.</text></svg>{ARTICLE}',
    "hidden inline": "<article>"
    + ARTICLE.replace("Short.", "Short.<span hidden>No <span>no</span> no.</span>"),
    "inline adverts": f"<article>{TITLE}<span class=ad>Buy now, please.</span>{BODY}<ins class=adsbygoogle>Buy.</ins>",
    "custom elements": f"<article>{TITLE}<cookie-banner><p>We use cookies.</cookie-banner>{BODY}<amp-ad>Buy.</amp-ad>",
    "articles in the article": f"<article>{ARTICLE}<section>{COMMENT_ARTICLES}</section></article>",
    "articles after the article": f"<main><article>{ARTICLE}</article><section>{COMMENT_ARTICLES}</section></main>",
    "articles after an unmarked story": f"<div>{ARTICLE}</div><div>{COMMENT_ARTICLES}</div>",
    "section after the article": f"<main><article>{ARTICLE}</article><section><h2>Thoughts</h2>{COMMENT_PARAGRAPHS}</section>",
    "main by role": f"<div role=main>{ARTICLE}</div><div>{COMMENT_PARAGRAPHS}</div>",
    "long unlabelled comments": f"<div><div class=c1>{ARTICLE}</div><div class=c2>{COMMENT_DIVS}</div></div>",
    "unlabelled comments within": f"<div class=c1>{ARTICLE}<div class=c2><h3>Thoughts</h3>{COMMENT_DIVS}</div></div>",
    "unlabelled list of comments": f"<div class=c1>{ARTICLE}</div><div class=c2>{COMMENT_LIST}</div>",
    "unlabelled sidebar": f"<div><div class=c1>{ARTICLE}</div><div class=c2><h3>About</h3><p>{COMMENT_TEXT * 2}</div></div>",
    "unlabelled notice": f"<div class=c id=a1><p>{COMMENT_TEXT * 2}</div><div class=c id=a2>{ARTICLE}</div>",
    "sections": f"<section>{LINKS}</section><section><p>Buy!</section><section>{ARTICLE}</section><section><p>(c) us.",
    "wrapped paragraphs": f"<div>{LINKS}</div><div>{TITLE}{NESTED_BODY}</div><div>(c) us.</div>",
    "split by an advert": f"<div>{TITLE}<div>{BODY_HALVES[0]}</div><div class=ad>Buy.</div><div>{BODY_HALVES[1]}</div></div>",
    "title in its own wrapper": f"<div><div class=c1>{TITLE}</div><div class=c2>{BODY}</div></div><div>(c) us.</div>",
    "header of an unmarked story": f"<div class=post><header>{TITLE}</header><div>{BODY}</div></div><div>(c) us.</div>",
    "labelled header": f"<div><div class=post-header>{TITLE}</div><div class=post-body>{BODY}</div></div><p>(c) us.",
    "site names as titles": f"<div><h1>Site</h1>{LINKS}</div><div>{ARTICLE}</div><div><h1>Site</h1>(c) us.</div>",
    "site name above a lesser title": f"<div><header><h1>Site</h1></header><div>{ARTICLE.replace('h1', 'h2')}</div><p>Us",
    "lines in a cell": f"<table><tr><td>{LINKS}<td>{TITLE}{'<br><br>'.join(PARAGRAPHS)}<tr><td>All rights reserved.",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(HEAD + LAYOUTS[layout]).split("\n") == [
        "The flood",
        *PARAGRAPHS,
    ]


def test_preserves_all_block_types_in_article():
    blocks = "<h2>Sub</h2><ul><li>one<li>two</ul><blockquote>q</blockquote><table><tr><td>c</table><pre>x\n y</pre>"
    assert extract_page_text(f"<div class=text>{BODY}{blocks}</div>").split("\n")[
        4:
    ] == ["Sub", "one", "two", "q", "c", "x y"]


def test_preserves_mid_sentence_elements_with_boilerplate_classes():
    page = '<p>See <a href=x class=related>this</a> and <span class="notice">that</span>, <img hidden>then go.</p>'
    assert extract_page_text(page) == "See this and that, then go."


def test_trailing_lists_and_tables_are_not_classified_as_comments():
    trailing_html = (
        "<h2>End</h2><ul>"
        + "<li>Step<p>Do it.</p><ul><li>how</ul>" * 3
        + "</ul><table>"
        + "<tr><td>a<td>b" * 3
    )
    lines = extract_page_text(
        f"<div>{ARTICLE}{trailing_html}</table></div><div>(c) us.</div>"
    ).split("\n")
    assert lines[5:] == ["End", *["Step", "Do it.", "how"] * 3, *["a", "b"] * 3]


def test_page_with_only_header_and_navigation_returns_empty_text():
    assert (
        extract_page_text(
            f"<header><h1>Site</h1><p>All the news, every day.</p></header>{LINKS}"
        )
        == ""
    )


def test_random_markup_yields_subsequence_of_text_blocks():
    tags = "a article div form h1 h2 header li main my-ad nav p section span table td".split()
    attributes = ["", "", " class=ad", " class=c1", " hidden", " href=x", " role=main"]
    fragments = [f"<{tag}{attribute}>" for tag in tags for attribute in attributes] + [
        f"</{tag}>" for tag in tags
    ] * 5
    rng = random.Random(1)
    for _ in range(2000):
        page = "".join(rng.choices(fragments + ["Ann", "<br>", *PARAGRAPHS] * 15, k=40))
        blocks = (block.text for block in extract_text_blocks(page))
        assert all(line in blocks for line in extract_page_text(page).splitlines())


def test_preserves_deeply_nested_text():
    assert extract_page_text("<div>" * 5000 + ARTICLE).split("\n") == [
        "The flood",
        *PARAGRAPHS,
    ]


def test_entities_are_decoded_once_and_inline_markup_does_not_split_text():
    page = '<p title="a>b"> 1 < 2 &amp;lt;\n &#x1F600;&#0065;&eacute; un<b>bro</b>ken <a href=x>link</a>. </p>'
    assert extract_page_text(page) == "1 < 2 &lt; 😀Aé unbroken link."


@pytest.mark.parametrize(
    "junk",
    ["<div>", "</div>", "<", "<a b='", "<svg>", "<!--", "&#" + "9" * 5000, "<li><ul>"],
)
def test_adversarial_markup_is_parsed_in_linear_time(junk):
    assert extract_page_text(BODY + junk * (100_000 // len(junk))).startswith(
        PARAGRAPHS[0]
    )


def test_handles_edge_case_rows_without_shuffle(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, "plain"),
        (4, "plain"),
        (None, BODY * 5000),
    ]
    pages_df = create_literal_df(
        spark, [(*page, 7) for page in pages], "page_id long, html string, text int"
    )
    result_df = extract_main_text(pages_df).select("page_id", "text")
    assert rows(result_df) == [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "plain"),
        (4, "plain"),
        (None, "\n".join(PARAGRAPHS * 5000)),
    ]
    assert "Exchange" not in get_executed_plan(result_df)
    assert rows(extract_main_text(pages_df.limit(0))) == []
