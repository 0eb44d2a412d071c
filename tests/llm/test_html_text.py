"""Tests for article extraction on synthetic page layouts and the supplied dataset."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dugout.llm.html_blocks import parse_page
from dugout.llm.html_paths import build_tag_paths
from dugout.llm.html_text import extract, main_text
from dugout.llm.jobs import page_texts
from dugout.llm.tables import PAGES
from tests.llm.texts import random_text, with_clashing_columns
from tests.support import dicts, query_duckdb, collect_sorted_tuples

BODY = [
    f"{random_text(15, n)}, {random_text(12, n + 10)}. {random_text(9, n + 20)}."
    for n in range(3)
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BODY)
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(30))
COMMENTS_HTML = "".join(
    f"<div><p>{random_text(60, n)}, {random_text(40, n)}!</p></div>" for n in range(8)
)
ARTICLE_HTML = f"<h1>Title</h1>{PARAGRAPHS}"
COMMENT_TEXTS = [
    f"{random_text(50, n + 30)}, {random_text(50, n + 60)}!" for n in range(25)
]


def render_each(template, texts=COMMENT_TEXTS):
    return "".join(template.format(n=n, text=text) for n, text in enumerate(texts))


THREAD_HTML = render_each(
    "<div><div>user{n} 3 May 2020</div><p>{text}</p><a href=#r>Reply</a></div>"
)

LAYOUTS = {
    "no hints at all": f"""<div><ul>{LINKS}</ul></div><div><div>Buy two, get one free!</div></div>
        <div class=c><h1>Title</h1>{PARAGRAPHS}</div><div class=z>All rights reserved.</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h2>Title</h2>{PARAGRAPHS}
        <tr><td>Printed on Monday.</table>""",
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>
        <header><h1>Title</h1></header><div>{PARAGRAPHS}</div><aside>{COMMENTS_HTML}</aside>
        <form><p>Your name, please.</p><button>Send</button></form></article></main>
        <footer>{COMMENTS_HTML}</footer>""",
    "comments longer than the article": f"""<body class="has-sidebar"><div id=cookie-notice>We use
        cookies, like everyone.</div><div class="post with-sidebar"><h1>Title</h1><p>{BODY[0]}
        <div class="ad-slot">Buy now, pay later.</div><p>{BODY[1]}<p hidden>Unseen.
        <p>{BODY[2]}</div><section id="comments">{COMMENTS_HTML}</section>""",
    "wrapped in a form": f"""<form id=page><nav><ul>{LINKS}</ul></nav>
        <div><h1>Title</h1>{PARAGRAPHS}</div><footer>All rights reserved.</footer></form>""",
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div><h3>25 responses</h3>{THREAD_HTML}</div>",
    "comments in a list": f"<div>{ARTICLE_HTML}</div><div><ol>{render_each('<li>user{n}<p>{text}')}</ol></div>",
    "comments inside the article": f"<article>{ARTICLE_HTML}<section><h2>Replies</h2>{THREAD_HTML}</article>",
    "comments marked as articles": f"""<div>{ARTICLE_HTML}</div>
        <div>{render_each("<article><footer>user{n}</footer><p>{text}</article>")}</div>""",
    "a title of the comments": f"<div>{ARTICLE_HTML}<h3 class=comments-title>No comments</h3></div>",
    "teasers": f"""<div>{ARTICLE_HTML}</div>
        <div>{render_each("<div><h3><a href=/{n}>Story {n}</a></h3><p>{text}</div>")}</div>""",
    "notices on the article's tags": f"""<div><p>We use cookies. Accept?</div><ul>{LINKS}</ul>
        <div>{ARTICLE_HTML}</div><div><p>Copyright 2020. All rights reserved.</div>""",
    "a wrapper named like furniture": f"""<div class=content-sidebar-wrap><div class=content>{ARTICLE_HTML}
        </div><div class=sidebar>{COMMENTS_HTML}</div></div>""",
    "an article named like furniture": f"<article class='post comments-open'>{ARTICLE_HTML}</article>",
    "a header without an article tag": f"""<div id=header><h1>Site</h1></div><nav>{LINKS}</nav>
        <div class=post><header><h1>Title</h1></header><div>{PARAGRAPHS}</div></div>""",
    "the site's name in a header": f"""<div><header><h1>Site</h1></header>
        <div><h2>Title</h2>{PARAGRAPHS}</div></div>""",
    "names in camel case": f"<div>{ARTICLE_HTML}<div id=commentBox>{COMMENTS_HTML}</div></div>",
    "inline furniture": f"""<div><h1>Title<span hidden>a<span>b</span>c</span></h1>{PARAGRAPHS}
        <cookie-banner>Accept, please.</cookie-banner><a class=share href=/>Share</div>""",
    "wrapped paragraphs": f"<div><h1>Title</h1>{render_each('<div id=x{n}ad7><p>{text}</div>', BODY)}",
    "an article in two containers": f"""<div class=text><h1>Title</h1><p>{BODY[0]}<p>{BODY[1]}</div>
        <ul>{LINKS}</ul><div class=text><p>{BODY[2]}</div>""",
    "a lesser headline in a form": f"<form><article><h2>Title</h2>{PARAGRAPHS}</form><p>Imprint.",
    "a lesser headline in a named wrapper": f"""<div class="page sidebar-right"><article>
        <h2>Title</h2>{PARAGRAPHS}</article><div class=sidebar>{COMMENTS_HTML}</div></div><p>Imprint.""",
    "a body named like furniture": f"""<article><h1>Title</h1>
        <div class="article-body ad-free">{PARAGRAPHS}</div></article>""",
    "a linked headline": f"<article><h1><a href=/self>Title</a></h1>{PARAGRAPHS}</article>",
    "a long sidebar first": f"""<div class=sidebar><h2>About</h2>{COMMENTS_HTML}</div>
        <div><h2>Title</h2>{PARAGRAPHS}</div>""",
    "comments under an unknown name": f"<div>{ARTICLE_HTML}</div><div class=kommentare>{COMMENTS_HTML}</div>",
    "a thread at the article's end": f"<article>{ARTICLE_HTML}<div id=xq_thread>{COMMENTS_HTML}</div></article>",
    "adverts under an unknown name": f"""<article><h1>Title</h1><p>{BODY[0]}<div class=werbung>
        Jetzt kaufen, später zahlen!</div><p>{BODY[1]}
        <div class=pub><p>Soldes !</div><p>{BODY[2]}""",
}

# Article content that could be mistaken for comments or boilerplate.
THREAD_LIKE_LAYOUTS = {
    "sections": render_each("<section><h2>Spring 202{n}</h2><p>{text}</section>", BODY),
    "steps": f"<ol>{render_each('<li><b>Step {n}</b><p>{text}', BODY)}</ol>",
    "figures": render_each(
        "<div><figure><figcaption>In 202{n}</figure><p>{text}</div>", BODY
    ),
    "a dated table": f"<table>{render_each('<tr><th>202{n}<td>{text}', BODY)}</table>",
    "a timeline": f"<ul>{render_each('<li><b>202{n}</b><p>{text}', BODY)}</ul><p>{BODY[0]}",
    "a listing": "<pre>x = 1 <span class=comment># one</span></pre>",
    "a heading's anchor": f"<h2 id=related-work>Related work</h2><p>{BODY[0]}",
    "a section's anchor": f"<section id=using-the-menu><h2>Using the menu</h2><p>{BODY[0]}",
    "a section's id": f"<section id=related-work><h2>Related work</h2><p>{BODY[0]}</section>",
    "a section's short id": f"<section id=cookies><p>{BODY[0]}</section>",
    "a long note in a box": f"<div class=note><p>{COMMENT_TEXTS[0]}</div><p>{BODY[0]}",
    "a deeply nested list": f"{'<ul><li>' * 40}deep{'</ul>' * 40}",
    "an image's class": f"<p><img class=banner>{BODY[0]}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract(LAYOUTS[layout]).split("\n\n") == ["Title", *BODY]


@pytest.mark.parametrize("tag", ["div", "article"])
@pytest.mark.parametrize("part", THREAD_LIKE_LAYOUTS)
def test_article_content_is_not_removed_as_boilerplate(part, tag):
    article = ARTICLE_HTML + THREAD_LIKE_LAYOUTS[part]
    page = f"<ul>{LINKS}</ul><{tag}>{article}</{tag}><div>{THREAD_HTML}</div>"
    assert extract(page).split() == re.sub("<[^>]*>", " ", article).split()


def test_keeps_short_intro_before_long_nested_sections():
    terms = f"<dl>{render_each('<dt>Term {n}<dd><p>{text}')}</dl>"
    inner_html = f"<section id=files><h3>Files</h3>{terms}</section>"
    article = f"<h1>Title</h1><p>In short.<ul><li><p>one</ul><section><h2>Use</h2><p>So.{inner_html}"
    page = f"<ul>{LINKS}</ul><div>{article}</div><div>All rights reserved.</div>"
    assert extract(page).split() == re.sub("<[^>]*>", " ", article).split()


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{}</div><div>{}</div>",
        "<article><div class=a>{}</div><div class=b>{}</div>",
    ],
)
def test_extracts_article_split_across_containers(layout):
    assert extract(layout.format(ARTICLE_HTML, PARAGRAPHS)).split("\n\n") == [
        "Title",
        *BODY,
        *BODY,
    ]


def test_keeps_short_article_with_misleading_class_name():
    page = "<div class=comments-open><h1>Title</h1><p>All is well.</div><div class=ad>Buy!</div>"
    assert extract(page) == "Title\n\nAll is well."


def test_boilerplate_class_lowers_score_but_threshold_controls_removal():
    ad_html = "<div class=ad>Buy now, pay later.</div>"
    assert "Buy" not in extract(ad_html + ARTICLE_HTML) and not extract(ad_html)
    assert "Buy" in extract(ad_html + ARTICLE_HTML, threshold=0)


def reference_select_blocks(markup, threshold):
    """Select blocks by tag path score, assuming a flat article where all blocks are siblings."""
    page = parse_page(markup)
    paths = [*map(build_tag_paths(page).get, (block.element for block in page.blocks))]
    scores = {}
    for path in paths:
        texts = [
            block.text
            for block, block_path in zip(page.blocks, paths)
            if block_path is path
        ]
        length = len("".join(texts))
        punctuation_count = 1 + len(re.findall("[.,]", "".join(texts)))
        scores[path] = math.sqrt(length * punctuation_count / len(texts))
    for _ in scores:
        for i, path in enumerate(paths):
            for j in range(max(i - 3, 0), min(i + 4, len(paths))):
                propagated_score = scores[paths[j]] * math.exp(-((i - j) ** 2) / 18)
                scores[path] = max(scores[path], propagated_score)
    min_score = threshold * max(scores.values())
    return [
        block.text
        for block, path in zip(page.blocks, paths)
        if scores[path] >= min_score
    ]


@given(
    st.lists(
        st.tuples(st.sampled_from("abcdefghij"), st.integers(1, 30)),
        min_size=1,
        max_size=30,
    ),
    st.sampled_from([0.31, 0.61, 0.83, 0.97]),
)
def test_block_selection_matches_reference_path_scoring(blocks, threshold):
    page = "".join(
        f"<p class={css_class}>{'word, ' * length}" for css_class, length in blocks
    )
    assert extract(page, threshold).split("\n\n") == reference_select_blocks(
        page, threshold
    )


def test_extracts_posts_from_thread_only_page():
    assert set(COMMENT_TEXTS) <= set(
        extract(f"<div><h1>Title</h1>{THREAD_HTML}</div>").split("\n\n")
    )


def test_keeps_lists_blockquotes_and_tables_inside_article():
    inner_html = "<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>Said</blockquote>"
    inner_html += "<table><td>7</table>"
    page = f"<div><ul>{LINKS}</ul></div><div class=story>{PARAGRAPHS}{inner_html}<p>End</div>"
    assert extract(page).split("\n\n") == [
        *BODY,
        "Part",
        "one",
        "two",
        "Said",
        "7",
        "End",
    ]


def test_strips_markup_and_decodes_entities_once():
    page = """<title>no</title><style>p{}</style><script>var t = "</p><p>no";</script><!-- <p>no -->
        <P title="a > b">One <b>bo</b>ld\n\t&amp;amp; &#233;&nbsp;<a href=x>link</a>,<br>1 < 2.
        <svg><text>no</text></svg><p>Two &lt;b&gt;"""
    assert extract(page) == "One bold &amp; é link, 1 < 2.\n\nTwo <b>"


@pytest.mark.parametrize(
    "page", [None, "", "<p> </p>", f"<nav>{LINKS}</nav><footer>Bye.</footer>"]
)
def test_page_without_article_returns_empty_string(page):
    assert extract(page) == ""


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "</div>",
        "<a ",
        '<a b="',
        "<!--",
        "<svg>",
        "&#9",
        "<",
        "<div>a<p>b.</div><div>c",
    ],
)
def test_pathological_repeats_take_linear_time(unit):
    assert extract(f"<p>{BODY[0]}</p>" + unit * 50_000).count(BODY[0]) <= 1


TAGS = "<p> </p> <li> <nav> <main> <div> </div> <h1> <header> <form> <article> <x-ad>".split()


@given(st.lists(st.sampled_from([*"<>/=\"' &;#ax1.", *TAGS])))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    for block in extract("".join(fragments)).split("\n\n"):
        assert block == " ".join(block.split())


def test_extracts_exact_article_text_from_supplied_pages(spark, medium_tables):
    results_by_id = {
        row["page_id"]: row for row in dicts(page_texts(spark, medium_tables))
    }
    pages = query_duckdb(medium_tables, "FROM pages")
    assert len(results_by_id) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert list(results_by_id[page["page_id"]].values())[1:] == [
            page["url"],
            text,
            len(text),
        ]
        assert extract(re.sub('class="[^"]*"', 'class="qzx"', page["html"])) == text


def test_main_text_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "", "plain"),
        (2, "", PARAGRAPHS * 5000),
    ]
    pages_df = with_clashing_columns(spark.createDataFrame(rows, PAGES.schema))
    texts = collect_sorted_tuples(
        pages_df.withColumn("text", main_text("html")), "page_id text"
    )
    assert texts == [(None, "plain"), (1, ""), (1, ""), (2, "\n\n".join(BODY * 5000))]
    assert pages_df.filter("page_id > 5").select(main_text("html")).collect() == []
