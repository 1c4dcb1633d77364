import html
import re

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from strandfront.llm import queries
from strandfront.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import (
    by_id,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

# The pages and their reader comments are synthetic test data.
FIRST = generate_prose(1, 40)
SECOND = generate_prose(2, 30)
OTHER = generate_prose(3, 90)
BODY_HTML = (
    f"<p>{FIRST}</p><h2>Part two</h2><ul><li>One<li>Two</ul><blockquote><p>Quoted</p></blockquote>"
    f"<table><tr><td>A cell<td>42</table><p>See <a href=/x>this <b>link</b></a>: {SECOND}<p>End"
)
BODY_TEXT = (
    f"{FIRST}\nPart two\nOne\nTwo\nQuoted\nA cell\n42\nSee this link: {SECOND}\nEnd"
)
MENU_HTML = "<ul>" + "<li><a href=/>Some section</a></li>" * 30 + "</ul>"
COMMENTS_HTML = f"<div><b>A reader</b><p>{OTHER}</p></div>" * 6
TEASERS_HTML = f"<article><h3>More</h3><p>{SECOND}</article>" * 5
LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1><p>{OTHER}</p></header><nav>{MENU_HTML}</nav><main><article><header><h1>Title"
    f"</h1></header><div>{BODY_HTML}</div><aside>{OTHER}</aside><footer>Tags</footer><section><article>{OTHER}</article>"
    f"</section></article></main><div>{OTHER}</div><form><label>{OTHER}</label></form><footer>{OTHER}</footer>",
    "class names": f"<div id=cookieBar><p>{OTHER}</p></div><div class='page has-sidebar'><div class=post><h1>Title</h1>"
    f"<div class=ad-slot>{OTHER}</div><div class=text>{BODY_HTML}</div><div id=comments><h3>Replies</h3>{COMMENTS_HTML}</div>"
    f"</div><div class=sidebar><p>{OTHER}</p></div></div>",
    "no hints": f"<div>{MENU_HTML}</div><div class=a><h1>Title</h1>{BODY_HTML}</div><div class=b>{COMMENTS_HTML}</div><div>© Us.</div>",
    "no names": f"<div>{MENU_HTML}</div><div>Buy now.</div><div><h1>Title</h1>{BODY_HTML}</div><div><p>© Us, 2020.</p></div>",
    "layout table": f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{BODY_HTML}</td><tr><td colspan=2>All rights reserved.</table>",
    "form around all": f"<form><div class=content-sidebar-wrap><div><h1>Title</h1>{BODY_HTML}</div>{MENU_HTML}</div></form>",
    "bare": f"<title>Site</title><h1>Title</h1>{BODY_HTML}",
    "links in the article": f"<article><h1><a href=/>Title</a></h1><div>{MENU_HTML}</div>{BODY_HTML}</article>",
    "teasers": f"<main><article class=comments-open><h1>Title</h1>{BODY_HTML}</article><div>{TEASERS_HTML}</div></main>",
    "two headlines": f"<div class=a><h1>Site</h1><p>All the news, every day.</p></div>{MENU_HTML}<div class=b><h1>Title</h1>"
    f"</div><div class=c>{BODY_HTML}</div><div class=d><h3>About</h3><p>Just us.</p></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == f"Title\n{BODY_TEXT}"
    )


PARAGRAPHS = [f"<p>{generate_prose(seed, 35)}.</p>" for seed in range(10, 16)]
LEAD = "<p>A short lead, to begin with.</p>"
OUTRO = "<p>That is all, for now.</p>"
PAGE_TEMPLATE = f"<nav>{MENU_HTML}</nav>{{}}<footer>© Us.</footer>"
# Double brackets mark boilerplate that must be excluded from the extracted text.
ARTICLES = {
    "telling ids": f"<article><h1>T</h1>{PARAGRAPHS[0]}<section id=related-work><h2>Related work</h2>{PARAGRAPHS[1]}</section>"
    f"<section id=side-effects><h2>Side effects</h2>{LEAD}</section><section id=discussion>{PARAGRAPHS[2]}</section>"
    f"<section id=market-share><h2>Market share</h2>{PARAGRAPHS[3]}</section>[[<section id=comments><h2>Comments</h2>{PARAGRAPHS[4]}"
    "</section>]]</article>",
    "utility classes": f"<h1>T</h1><div class='prose overflow-hidden'>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div>",
    "layout classes": f"<main><h1>T</h1><div class='content right-sidebar'>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div></main>",
    "a misleading class alone": f"<h1>T</h1><div class=right-sidebar>{PARAGRAPHS[0]}{PARAGRAPHS[1]}{PARAGRAPHS[2]}</div>",
    **{
        f"lead, body and ending in {wrapper}": f"<{wrapper}><div class=lead><h1>T</h1>{LEAD}</div><div class=body>"
        f"{''.join(PARAGRAPHS)}</div><div class=outro>{OUTRO}{PARAGRAPHS[0]}</div></{wrapper}>"
        for wrapper in ("span", "div", "main", "article")
    },
    "a short ending": f"<div><h1>T</h1><div class=lead>{LEAD}</div><div class=body>{PARAGRAPHS[0]}{PARAGRAPHS[1]}{PARAGRAPHS[2]}</div>"
    f"<div class=outro>{OUTRO}</div></div>",
    "an open button": f"[[<nav><button>Menu</nav><ul><li><button>A<li><a href=/>B</a></ul>]]<div>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div>",
    "an open hidden span": f"[[<div><span hidden>Skip</div>]]<p>Seen.[[<span style='display:none'>no]]{PARAGRAPHS[0]}",
    "an open button in the body": f"[[<button>Menu]]<article><h1>T</h1>{PARAGRAPHS[0]}</article>",
    "adverts of any name": f"<div class=story><h1>T</h1>{PARAGRAPHS[0]}[[<div class=k>{generate_prose(5, 35)}</div>]]{PARAGRAPHS[1]}"
    f"[[<div class=m>{LEAD}</div>]]{PARAGRAPHS[2]}[[<div class=n>{PARAGRAPHS[5][:-4]} <a href=/>Order</a></div>]]{PARAGRAPHS[3]}</div>",
    "boxes of the article": f"<article><h1>T</h1>{PARAGRAPHS[0]}<div class=callout>{LEAD}</div><div class=hd><h2>Two</h2></div>"
    f"<div class=steps><ol><li>Mix<li>Bake</ol></div><div class=grey>{PARAGRAPHS[1]}</div>{PARAGRAPHS[2]}<div class=conclusion>{OUTRO}"
    "</div></article>",
    "a headed first part": f"<main><div class=a><h1>T</h1>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div><div class=b>{PARAGRAPHS[2]}</div></main>",
    "no headline": f"<div class=body>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div><div class=outro>{OUTRO}</div>[[<div>{LEAD}</div>]]",
    "a list of comments": f"<article><h1>T</h1>{PARAGRAPHS[0]}[[<h3>2 responses</h3><ol><li>{PARAGRAPHS[1]}<li>{PARAGRAPHS[2]}</ol>]]</article>",
    "comments and adverts of any name": f"<article><h1>T</h1>{PARAGRAPHS[0]}[[<div class=partner>Buy shoes, today!</div>]]{PARAGRAPHS[1]}"
    f"[[<div class=box>Try it, for free.</div><h2>Your views</h2><div class=voices>{COMMENTS_HTML}</div>]]</article>",
    "comments of one block each": f"<article><h1>T</h1>{PARAGRAPHS[0]}{PARAGRAPHS[1]}[[<section class=talk><h2>3 comments</h2>"
    + f"<div class=v>{PARAGRAPHS[2]}</div>" * 3
    + "</section>]]</article>",
    "wrapped exhibits": f"<article><h1>T</h1>{PARAGRAPHS[0]}<div class=scroll><table><tr><td>1<td>2</table></div>{PARAGRAPHS[1]}"
    f"<div class=highlight><pre>x = 1</pre></div><div>{LEAD}</div>{PARAGRAPHS[2]}</article>",
    "chapters": f"<article><h1>T</h1>{PARAGRAPHS[0]}{PARAGRAPHS[1]}"
    + f"<div class=part><h2>Part</h2>{PARAGRAPHS[2]}</div>" * 3
    + "</article>",
    "wrapped paragraphs": f"<article><h1>T</h1>{PARAGRAPHS[0]}"
    + f"<div class=unit>{PARAGRAPHS[1]}{PARAGRAPHS[2]}</div>" * 3
    + "</article>",
    "a header of the post": f"<div class=post><header><h1>T</h1></header>{PARAGRAPHS[0]}{PARAGRAPHS[1]}</div>",
    "just a headline": f"[[<div class=ad>{OTHER}</div>]]<article><h1>The title</h1></article>",
    "an empty article": f"[[<div class=ad>{generate_prose(4, 15)}</div>]]<article></article>",
}


def find_extraction_mismatches():
    for name, markup in ARTICLES.items():
        text_nodes = re.split("<[^>]*>", re.sub(r"\[\[.*?\]\]", "", markup))
        if main_text(
            PAGE_TEMPLATE.format(re.sub(r"\[\[|\]\]", "", markup))
        ) != "\n".join(filter(None, text_nodes)):
            yield name


def test_extracts_full_article_regardless_of_class_names_and_ids():
    assert list(find_extraction_mismatches()) == []


def test_extraction_depends_on_ratios_and_threshold(monkeypatch):
    page = f"<div class=a>Home, again.</div><div class=b>{BODY_HTML}</div><div class=ad>Buy.</div>"
    assert (main_text(page), main_text(page, threshold=0)) == (
        BODY_TEXT,
        f"Home, again.\n{BODY_TEXT}\nBuy.",
    )
    monkeypatch.setattr(
        "strandfront.llm.html_text._fused_ratio", lambda path, nodes: 1.0
    )
    assert len(list(find_extraction_mismatches())) > 1


def test_extracts_article_without_headline_using_ratios_only():
    page = f"<div class=a>Home | News</div><div class=b>{BODY_HTML}</div><div class=c>{SECOND[:40]}</div>"
    assert main_text(page) == BODY_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t&amp;lt; &eacute;&#x1F600;&#65; <i>b</i>c &lt;p&gt; </p>",
            "a &lt; é😀A bc <p>",
        ),
        (
            "<p>a<script>x = '</p><p>no'</script><style>p {}</style><!-- <p>no</p> -->b</p>",
            "ab",
        ),
        (
            "<P TITLE='a > b'>a<br>b<span hidden>no</span><button>no</button><p style='display: none'>no<p>c",
            "a\nb\nc",
        ),
        ("</div><p><b>a<p>b</span></p></p> <![if x]>", "a\nb"),
        ("1 < 2", "1 < 2"),
        pytest.param(
            f"<h2 id=related-work>a&#{'9' * 5000};", "a\ufffd", id="overlong reference"
        ),
        ("<nav>Home</nav><div class=ad>Buy.</div><footer>© Us.</footer>", ""),
    ],
)
def test_html_parsing_matches_browser_behavior(page, text):
    assert main_text(page) == text


@examples(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&#;/![-=' x9",
                *"<p> <td> </li> <h1> <main> <script> </div> <![".split(),
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in main_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_pages_and_conflicting_columns(spark):
    pages = [
        (0, None),
        (1, ""),
        (2, "<div>" * 20_000 + "deep"),
        (3, "<p>Line." * 50_000),
        (4, "x"),
        (4, "x"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, html string"), "TEXT"
    )
    texts = [row.text for row in by_id(extract_main_text(pages_df), "page_id")]
    assert texts == ["", "", "deep", "\n".join(["Line."] * 50_000), "x", "x"]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_page_texts_on_sample_pages(spark, sample_tables):
    rows = by_id(queries.page_texts(spark, sample_tables), "page_id")
    for page, row in zip(read_sample_rows(sample_tables, "pages"), rows, strict=True):
        text_nodes = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(node).split()) for node in text_nodes if node.strip()
        )
        assert row == (page["page_id"], page["url"], text, len(text))
