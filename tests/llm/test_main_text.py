"""Tests for main text extraction from HTML. All pages are synthetic."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm.main_text import extract_main_text, extract_page_text
from tests.support import assert_rows_equal, create_df

FIRST_PARAGRAPH = "The river rose overnight, and by dawn the lower fields, the mill and both roads lay under water."
SECOND_PARAGRAPH = "Nobody was hurt. The ferry, which had been idle for years, carried the children to school."
BOILERPLATE_TEXT = "Read more offers, deals and prizes here, today only."
HTML_FRAGMENTS = [
    *"<>/\"'= &;x",
    "<p",
    "</p>",
    "<a href",
    "<li>",
    "<!--",
    "<script>",
    "</div>",
    "<nav>",
]
HTML_FRAGMENTS += ["<h1>", "<main>", "<article>", "<svg>", "<b hidden>", "</b>"]
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">All the news, views, and more.</a></ul>'


@pytest.mark.parametrize(
    "page",
    [
        f"""<html><head><title>No</title><style>p {{}}</style><script>let a = "<p>{BOILERPLATE_TEXT}</p>";</script></head>
        <header>{BOILERPLATE_TEXT}</header><nav>{MENU_HTML}</nav><!-- <p>{BOILERPLATE_TEXT}</p> --><div class="ad">{BOILERPLATE_TEXT}</div>
        <article><h1>Flood</h1><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</p><aside>{BOILERPLATE_TEXT}</aside></article><footer>{BOILERPLATE_TEXT}""",
        f"""<div id=top>{MENU_HTML}</div><div class=a><div class=b><H2>Flood</H2><div class=c>{FIRST_PARAGRAPH}</div>
        <div class=c>{SECOND_PARAGRAPH}</div></div><div class=d>{BOILERPLATE_TEXT}</div></div><div class=e>{BOILERPLATE_TEXT}</div>""",
        f"""<main><div class="post tag-social"><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p hidden>{BOILERPLATE_TEXT}<p>{SECOND_PARAGRAPH}
        <form><label>{BOILERPLATE_TEXT}</label></form></div><div id="comments">{f"<p>{FIRST_PARAGRAPH} {BOILERPLATE_TEXT}</p>" * 30}</div></main>""",
        f"<form><table><tr><td class=l>{MENU_HTML}<td class=r title='a > b'>Flood<br>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table></form>",
        f"""<header><h1>Gazette</h1></header><article><header><h1>Flood</h1></header>
        <div><p>{FIRST_PARAGRAPH}</p><div class="cookie-notice">{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}</p></div></article>""",
        f"""<div class=a><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <div class=b>{f"<div class=c><p>{FIRST_PARAGRAPH} {BOILERPLATE_TEXT}</p></div>" * 5}</div>""",
    ],
    ids=[
        "semantic",
        "meaningless classes",
        "long comments",
        "table in a form",
        "own header",
        "unnamed comments",
    ],
)
def test_extracts_only_article_text(page):
    assert (
        extract_page_text(page, 0.2) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


BODY_HTML = f"<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>Flood</h1>{BODY_HTML}"
TEASER = f"<article class=t><h3><a href=x>More</a></h3><p>{BOILERPLATE_TEXT} {BOILERPLATE_TEXT}</article>"
LAYOUTS = {
    "title in its own box": f"{MENU_HTML}<div class=w><div class=h><h1>Flood</h1></div><div class=b>{BODY_HTML}</div></div>",
    "title above the body": f"<div class=w><h1>Flood</h1><div class=b>{BODY_HTML}</div></div><div class=z>{BOILERPLATE_TEXT}</div>",
    "entry header": f"<div class=post><div class=entry-header><h1>Flood</h1></div><div class=b>{BODY_HTML}</div></div>",
    "header of the main part": f"<header>{BOILERPLATE_TEXT}</header><main><header><h1>Flood</h1></header>{BODY_HTML}</main>",
    "linked title": f"<article><h1><a href=/flood>Flood</a></h1>{BODY_HTML}</article>",
    "linked site name": f"<div class=a><h1><a href='/'>Gazette</a></h1><p>{BOILERPLATE_TEXT}</div><div><h2>Flood</h2>{BODY_HTML}</div>",
    "site name first": f"<div class=a><h1>Gazette</h1><p>{BOILERPLATE_TEXT}</div><main>{ARTICLE_HTML}</main>",
    "anchor of a heading": f"<article><h1 id=social-notice><span id=comments>Flood</span></h1>{BODY_HTML}</article>",
    "wrapper named for its sidebar": f"<div class=content-sidebar><main>{ARTICLE_HTML}</main></div><div class=z>{BOILERPLATE_TEXT}</div>",
    "class that names a state": f"<div class=z>{BOILERPLATE_TEXT}</div><article class='post comments-open'>{ARTICLE_HTML}</article>",
    "teasers": f"<article>{ARTICLE_HTML}</article><div class=more>{TEASER * 6}</div>",
    "coloured code": f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<pre><span class=comment>{SECOND_PARAGRAPH}</span></pre></article>",
    "unclosed inline advert": f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span class=ad>{BOILERPLATE_TEXT}<p>{SECOND_PARAGRAPH}</article>",
    "content named for its sidebar": f'<div class="content right-sidebar">{ARTICLE_HTML}</div>',
    "such content and a stray line": f'<div class="content right-sidebar"><article>{ARTICLE_HTML}</article></div><div>Loading',
    "form and a stray line": f"<form><article>{ARTICLE_HTML}</article></form><div>Loading</div>",
    "form without an article": f"<form><div><h2>Flood</h2>{BODY_HTML}</div></form><div>Loading</div>",
    "wholly misnamed wrapper": f"<div class=sidebar><article>{ARTICLE_HTML}</article></div><div>Loading</div>",
    "form in the article": f"<article>{ARTICLE_HTML}<form><p>{BOILERPLATE_TEXT} {BOILERPLATE_TEXT}</p><input></form></article>",
    "sibling comments": f"<article>{ARTICLE_HTML}</article><h2>Comments</h2><article><p>{FIRST_PARAGRAPH} {BOILERPLATE_TEXT}</p></article>",
    "sibling comments without a heading": f"<article>{ARTICLE_HTML}</article>{f'<article><p>{FIRST_PARAGRAPH} {BOILERPLATE_TEXT}</article>' * 9}",
    "section of comments": f"<article>{ARTICLE_HTML}<section><h2>Comments (2)</h2><p>{BOILERPLATE_TEXT}<p>{FIRST_PARAGRAPH}</section></article>",
    "named comments in the article": f"<article>{ARTICLE_HTML}<div class=comment-list><p>{FIRST_PARAGRAPH} {BOILERPLATE_TEXT}</div></article>",
    "no names at all": f"<div>{MENU_HTML}</div><div>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div>{BOILERPLATE_TEXT}</div>",
    "menu beside the paragraphs": f"<div>{MENU_HTML}{ARTICLE_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_and_title_across_layouts(layout):
    assert (
        extract_page_text(LAYOUTS[layout], 0.2)
        == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "start",
    [
        "div class=adSlot",
        "div id=userComments",
        "ins class=adsbygoogle",
        "div role=dialog",
        "div aria-hidden=true",
        "div style='Visibility: hidden'",
        "div class=ad data-to=/shop/",
    ],
)
def test_removes_boilerplate_between_paragraphs(start):
    page = f"<div><p>{FIRST_PARAGRAPH}</p><{start}>{BOILERPLATE_TEXT}</{start.split()[0]}><p>{SECOND_PARAGRAPH}</div>"
    assert extract_page_text(page, 0.2) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "insert",
    [
        "<button><div>Share</div></button>",
        '<svg><g><path d="m0 0"/><text>icon</text></g></svg>',
        "<select><option>one<option>two</select>",
        f"<span hidden><span>{BOILERPLATE_TEXT}</span><br>{BOILERPLATE_TEXT}</span>",
        f"<a class=sponsored href=x>{BOILERPLATE_TEXT}</a>",
        "</section>",
    ],
)
def test_non_content_markup_does_not_split_surrounding_sentence(insert):
    assert (
        extract_page_text(
            f"<p>{FIRST_PARAGRAPH[:9]}{insert}{FIRST_PARAGRAPH[9:]}<p>{SECOND_PARAGRAPH}",
            0.2,
        )
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    ("part", "lines"),
    [
        (
            '<section id="related-work"><h2>Related work</h2><p>None.</p></section>',
            ["Related work", "None."],
        ),
        (
            f'<div id="social-impact"><h2>Impact</h2><p>{SECOND_PARAGRAPH}</p></div>',
            ["Impact", SECOND_PARAGRAPH],
        ),
        (
            '<p>It fell to <span class="share-price">12 dollars</span> on Monday',
            ["It fell to 12 dollars on Monday"],
        ),
        ('<h2><a href="#after">Afterwards</a></h2>', ["Afterwards"]),
        (
            '<ul><li><a href="/a">The first source</a><li><a href="/b">Another</a></ul>',
            ["The first source", "Another"],
        ),
        (
            f"<h2>Comments</h2><h3>Ann</h3><p>{BOILERPLATE_TEXT}</p><h2>Update</h2><p>Dry again.",
            ["Update", "Dry again."],
        ),
        (f'<div class="related-posts"><h3>More</h3>{MENU_HTML}</div>', []),
    ],
)
def test_keeps_article_sections_despite_boilerplate_like_attributes_and_links(
    box, part, lines
):
    page = f"<nav>{MENU_HTML}</nav><{box}>{ARTICLE_HTML}{part}</{box}><footer>{BOILERPLATE_TEXT}</footer>"
    assert extract_page_text(page, 0.2).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        *lines,
    ]


@given(
    st.lists(
        st.lists(st.text("ab ,.", min_size=1).map("x{}x".format), min_size=1),
        min_size=2,
        max_size=5,
    )
)
def test_selects_by_text_density_without_semantic_hints(containers):
    containers = [
        [" ".join(text.split()) for text in container] for container in containers
    ]

    def score(container: list[str]) -> float:
        length = len("".join(container))
        n_punctuation = sum(map("".join(container).count, ",."))
        return math.sqrt(
            length / len(container) * (1 + n_punctuation / len(container)) * length
        )

    page = "".join(
        f"<div class={class_name}><p>{'<p>'.join(container)}</div>"
        for class_name, container in zip("vwxyz", containers, strict=False)
    )
    expected_containers = [
        container
        for container in containers
        if 0.3 * score(container) >= 0.2 * max(map(score, containers))
    ]
    assert extract_page_text(page, 0.2).split("\n") == sum(expected_containers, [])


def test_keeps_short_blocks_inside_article():
    items = [f"item {i}" for i in range(15)]
    page = f"{MENU_HTML}<div><p>{FIRST_PARAGRAPH}</p><ul><li>{'<li>'.join(items)}</ul><p>Yes</p><p><a href=x>More</a></p></div>"
    assert extract_page_text(page, 0.2).split("\n") == [
        FIRST_PARAGRAPH,
        *items,
        "Yes",
        "More",
    ]


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize("count", [5, 60])
def test_keeps_short_blocks_regardless_of_distance_from_paragraphs(box, count):
    items = [f"item {i}" for i in range(count)]
    trailing_html = f"<ul><li>{'<li>'.join(items)}</ul><aside>{BOILERPLATE_TEXT}</aside><h2>Levels</h2><table><tr><td>Mill<td>3 m</table>"
    page = f"{MENU_HTML}<{box}>{ARTICLE_HTML}{trailing_html}</{box}><div class=z>{BOILERPLATE_TEXT}</div>"
    assert extract_page_text(page, 0.2).split("\n") == [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        *items,
        "Levels",
        "Mill",
        "3 m",
    ]


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p> caf&eacute;\n\t&amp;lt; <i>in</i>line 1 < 2 &#x41;&lt;b&gt; </p>"
    assert extract_page_text(page, 0.2) == "café &lt; inline 1 < 2 A<b>"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments), 0.2).split("\n")
    )


def test_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("bare", "bare"),
        ("bare", "bare"),
        (f"<nav>{MENU_HTML}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        (
            f'<div class="ad">{BOILERPLATE_TEXT}</div><article><p>Hi</article><footer>{FIRST_PARAGRAPH}',
            "Hi",
        ),
        ("<div>" * 50_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (FIRST_PARAGRAPH + "<b hidden>" * 50_000 + BOILERPLATE_TEXT, FIRST_PARAGRAPH),
        (f"<p>{FIRST_PARAGRAPH}" * 8000, "\n".join([FIRST_PARAGRAPH] * 8000)),
    ]
    schema = "page_id long, html string, text string"
    result = extract_main_text(
        create_df(spark, [(None, html, "old") for html, _ in cases], schema)
    )
    assert_rows_equal(result, [(None, *case) for case in cases])
    assert extract_main_text(create_df(spark, [], schema)).collect() == []
