"""Tests for main text extraction by tag-path ratios. Pages are synthetic, some deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyveil.llm import jobs
from tallyveil.llm.extraction import extract_main_text, main_text
from tallyveil.operators.frames import literal_frame as frame
from tests.llm.corpus import generate_prose, read_records, with_conflicting_columns
from tests.support import to_multiset, to_tuples

PARAGRAPHS = [
    " ".join(generate_prose(n, num_words).split())
    for n, num_words in enumerate((70, 3, 45, 90))
]
ARTICLE_HTML = "<h1>A title</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE_TEXT = "\n".join(["A title", *PARAGRAPHS])
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_prose(n, 6)}</a>' for n in range(12))
    + "</ul>"
)
BLURB_HTML = f"<p>{generate_prose(50, 25)}</p>"
COMMENT_THREAD_HTML = "".join(
    f"<div><b>user{n}</b><p>{generate_prose(60 + n, 50)}</p></div>" for n in range(8)
)
ESSAY_HTML = "".join(f"<p>{generate_prose(70 + n, 80)}</p>" for n in range(8))
AFTER_LEAD_HTML = "".join(f"<p>{text}</p>" for text in PARAGRAPHS[1:])

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{BLURB_HTML}</header><nav>{LINKS_HTML}</nav>
        <main><article>{ARTICLE_HTML}<aside>{BLURB_HTML}</aside><footer>{BLURB_HTML}</footer></article>
        <section id="comments"><article><p>{generate_prose(9, 900)}</p></article></section></main>
        <form>{BLURB_HTML}<label>Name</label><button>Send.</button></form><footer>{BLURB_HTML}</footer>""",
    "telling names": f"""<div class="page has-sidebar"><div id="cookieNotice">{BLURB_HTML}</div>
        <div class="post">{ARTICLE_HTML}<div class="ad_300">{BLURB_HTML}</div>{LINKS_HTML}</div>
        <div class="sidebar"><p>{generate_prose(9, 400)}</p></div></div>""",
    "meaningless names": f"""<div class="c1">{LINKS_HTML}</div><div class="c2">{BLURB_HTML}</div>
        <div class="c3">{ARTICLE_HTML}</div><div class="c4">{COMMENT_THREAD_HTML}</div><div class="c5">{BLURB_HTML}</div>""",
    "no names": f"<div>{LINKS_HTML}</div><div>{BLURB_HTML}</div><div>{ARTICLE_HTML}</div><div>{COMMENT_THREAD_HTML}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}{BLURB_HTML}<td>{ARTICLE_HTML}<tr><td>{generate_prose(7, 9)}</table>",
    "one form": f"<form><div class='menu'>{LINKS_HTML}</div><div class='x'>{ARTICLE_HTML}</div></form>{BLURB_HTML}",
    "misleading wrapper": f"""<div class="content-sidebar-wrap"><article class="tag-social">{ARTICLE_HTML}
        </article><div class="sidebar">{BLURB_HTML}</div></div><div>{BLURB_HTML}</div>""",
    "teasers": f"<div class='x'>{ARTICLE_HTML}</div><div>{f'<article>{BLURB_HTML}</article>' * 4}</div>",
    "paragraphs as layout": f"<div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div class='y'>{BLURB_HTML}</div>",
    "sections": f"""<main><div class="post-header"><h1>A title</h1></div>
        {"".join(f"<section><p>{text}<p></section>" for text in PARAGRAPHS)}
        <section class="c7">{COMMENT_THREAD_HTML}</section></main>""",
    "unclosed": f"<head><title>Site</title><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML.replace('</p>', '<b>')}",
    "announced comments": f"<article>{ARTICLE_HTML}<div><h3>8 Comments</h3>{ESSAY_HTML}</div></article>",
    "nested articles": f"<article>{ARTICLE_HTML}{COMMENT_THREAD_HTML.replace('div>', 'article>')}</article>",
    "compound names": f"""<article>{ARTICLE_HTML}<div class="adbox">{BLURB_HTML}</div>
        <div class="commentlist">{COMMENT_THREAD_HTML}</div></article>""",
    "labelled advert": f"<article>{ARTICLE_HTML}<div class='k3'>Advertisement{BLURB_HTML}</div></article>",
    "hidden from readers": f"<article>{ARTICLE_HTML}<div aria-hidden='true'>{BLURB_HTML}</div></article>",
    "role": f"<div role='main'>{ARTICLE_HTML.replace('h1>', 'h2>')}</div><div class='y'>{ESSAY_HTML}</div>",
    "microdata": f"""<div itemprop="articleBody">{ARTICLE_HTML.replace("h1>", "h2>")}</div>
        <div class="y">{ESSAY_HTML}</div>""",
    "article beside more text": f"<main><article>{ARTICLE_HTML}</article><div>{ESSAY_HTML}</div></main>",
    "custom tags": f"""<site-header>{BLURB_HTML}</site-header><app-post>{ARTICLE_HTML}</app-post>
        <cookie-banner>{BLURB_HTML}</cookie-banner>""",
    "linked headline": f"<div>{ARTICLE_HTML.replace('<h1>', '<h1><a href=/a>')}</div>{LINKS_HTML}",
    "id from the headline": f"<article>{ARTICLE_HTML.replace('<h1>', '<h1 id=binary-search>')}</article>",
    "boxed headline and lead": f"""<div class="x"><div class="entry-title"><h1>A title</h1></div>
        <div class="standfirst">{PARAGRAPHS[0]}</div><div class="k">{AFTER_LEAD_HTML}</div>
        <div class="y">{BLURB_HTML}</div></div><div class="intro">{BLURB_HTML}</div>""",
    "boxed site name": f"""<div class="x"><div class="title"><h1>Site</h1></div>
        <div class="k">{ARTICLE_HTML}</div><div class="y">{BLURB_HTML}</div></div>""",
    "boxed site name above an article": f"""<div class="x"><div class="title"><h1>Site</h1></div>
        <div class="intro">{BLURB_HTML}</div><article>{ARTICLE_HTML.replace("h1>", "h2>")}</article></div>""",
    "serial ids": f"""<div class="x"><h1>A title</h1>
        {"".join(f"<div id=p{n}>{text}</div>" for n, text in enumerate(PARAGRAPHS))}</div>
        <div class="y">{BLURB_HTML}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_includes_headings_lists_tables_and_code():
    extra_html = """<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>Said.</p></blockquote>
        <table><tr><th>a<td>1</table><pre><code>x <span class="comment"># y</span></code></pre>"""
    expected = f"{ARTICLE_TEXT}\nPart\none\ntwo\nSaid.\na\n1\nx # y"
    assert (
        main_text(
            f"<div class='x'>{ARTICLE_HTML}{extra_html}</div><div class='y'>{BLURB_HTML}</div>"
        )
        == expected
    )


def test_includes_short_lead_from_separate_container():
    page = f"<main><h1>A title</h1><div class='lead'>In short.</div><div>{ESSAY_HTML}</div></main>"
    assert main_text(page) == f"A title\nIn short.\n{main_text(ESSAY_HTML)}"


def test_keeps_text_list_and_drops_link_list():
    page = f"<article>{ARTICLE_HTML}<ul><li>one<li>two</ul>{LINKS_HTML}</article>"
    assert main_text(page) == f"{ARTICLE_TEXT}\none\ntwo"


def test_comments_heading_does_not_mark_article_as_boilerplate():
    page = f"<div class='x'>{ARTICLE_HTML}<h2>Comments</h2></div><div class='y'>{BLURB_HTML}</div>"
    assert main_text(page) == ARTICLE_TEXT


def test_misnested_link_does_not_extend_into_article():
    assert (
        main_text(f"<a href=x><b><div>Home</b></a></div>{ARTICLE_HTML}") == ARTICLE_TEXT
    )


def test_decodes_entities_and_collapses_whitespace():
    page = """<P title="a > b">  Caf&eacute; &amp;amp; &#x4E2D;&#25991; &lt;b&gt;,\n\t<i>ha</i>lf
        <a href=x>way</a><!-- <p>no</p> --><script>let p = "</p>";</script><span hidden>no</span>
        1 < 2.</P><style>p {}</style>"""
    assert main_text(page) == "Café &amp; 中文 <b>, half way 1 < 2."


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<nav>{LINKS_HTML}</nav><article></article><footer>{BLURB_HTML}</footer>",
            "",
        ),
        (
            f"<div class='ad'>{BLURB_HTML}</div><article><p>A</p></article><footer>{BLURB_HTML}",
            "A",
        ),
        (LINKS_HTML, ""),
        ("<b><p>One</b> block.</p>", "One block."),
        (
            "<div class='a'>Same, text.</div><div class='b'>Same, text.</div>",
            "Same, text.\n" * 2,
        ),
        ("<div>" * 20_000 + "Deep.", "Deep."),
        ("<b>" * 40_000 + "<div>" * 40_000 + "</b>" * 40_000 + "Deep.", "Deep."),
        ("<![unknown]>Text &#" + "9" * 5000 + ";", "Text \ufffd"),
    ],
    ids=[
        "furniture",
        "one letter",
        "links",
        "misnested",
        "tie",
        "deep",
        "tangled",
        "illegal",
    ],
)
def test_handles_edge_case_pages(page, expected):
    assert main_text(page) == expected.strip()


@given(
    st.lists(
        st.sampled_from(
            re.findall("<[^>]*>|.", LAYOUTS["table"][-200:] + "<!&#;'\"=/[-")
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert text == "\n".join(
        filter(None, (" ".join(line.split()) for line in text.split("\n")))
    )


def test_handles_null_duplicate_and_very_long_pages(spark):
    rows = [
        (None, None),
        (1, ""),
        *[(2, "<p>\U00020bb7.</p>")] * 2,
        (3, ARTICLE_HTML * 900),
    ]
    pages = with_conflicting_columns(
        frame(spark, rows, "page_id long, html string"), "text", "n_chars"
    )
    long_text = "\n".join([ARTICLE_TEXT] * 900)
    assert to_multiset(
        extract_main_text(pages).select("page_id", "text", "n_chars")
    ) == {
        (None, "", 0): 1,
        (1, "", 0): 1,
        (2, "\U00020bb7.", 2): 2,
        (3, long_text, len(long_text)): 1,
    }


def test_extracts_articles_from_sample_pages(spark, larger_sample_dir):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_records(larger_sample_dir, "pages")
    }
    actual = jobs.main_text(spark, larger_sample_dir)
    assert dict(to_tuples(actual.select("page_id", "text"))) == expected
