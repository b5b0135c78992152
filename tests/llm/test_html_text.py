import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusfreq.llm import queries
from corpusfreq.llm.html_text import composite_density, extract_main_text, main_text
from corpusfreq.llm.tables import SCHEMAS
from tests.helpers import make_df, sort_rows, get_executed_plan, read_records, rows
from tests.llm.made_up import generate_sentence, with_clashing_columns
from tests.llm.made_up_pages import STYLES, generate_page

RNG = random.Random(1)
ONE, TWO, THREE, REMARK = (generate_sentence(RNG, size) for size in (50, 35, 60, 90))
BODY = f"<p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title {ONE} Short. {TWO}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS_HTML = f'<div><a href="/u">someone</a><p>{REMARK}</p></div>' * 4

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>"
        f"</header>{BODY}<footer>Filed under x</footer></article><section id=comments>"
        f"<article>{COMMENTS_HTML}</article></section></main><aside>{THREE}</aside><footer>Bye</footer>"
    ),
    "named": (
        f'<div class="page has-sidebar"><div id=siteHeader>Site</div><div class=cookie-bar>{THREE}'
        f"</div><div class=post><h1>Title</h1><div class=text>{BODY}</div></div>"
        f"<div class=commentList>{COMMENTS_HTML}</div><div class=sidebar>{LINKS}</div></div>"
    ),
    "unnamed": (
        f"<div class=a>{LINKS}</div><div class=b>We store things on your device.</div>"
        f"<div class=c><h1>Title</h1>{BODY}</div><div class=d>{LINKS}<p>Imprint and more</p></div>"
    ),
    "unnamed with longer remarks": (
        f"<div class=a>{LINKS}</div><div class=c><h1>Title</h1>{BODY}</div>"
        f"<div class=e>{COMMENTS_HTML}</div>"
    ),
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<td>{LINKS}<tr><td>Imprint</table>",
    "loose text": (
        f"<div>{LINKS}</div><div class=x>Title<br>{ONE}<br><br>Short.<hr>{TWO}</div><div>Bye</div>"
    ),
    "inserts": (
        f"<article><h1>Title</h1><p>{ONE}</p><div class=ad>Buy now.</div><p>Short.<p hidden>No."
        f"<form>Join us<input></form><div>{LINKS}</div><p>{TWO}<button>Share</button></article>"
    ),
    "all in a form": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "wrapper": f"<nav>{LINKS}</nav><div class=sidebar-left><div><h2>Title</h2>{BODY}</div></div>",
    "sections": (
        f"<nav>{LINKS}</nav><div><section><h2>Title</h2><p>{ONE}</p></section><section>"
        f"<h2>Short.</h2><p><a href=/>{TWO[:9]}</a>{TWO[9:]}</p></section></div>"
    ),
    "two columns": (
        f"<nav>{LINKS}</nav><div><h1>Title</h1><div class=col><p>{ONE}</p><p>Short.</p></div>"
        f"<div class=col><p>{TWO}</p></div></div><div>{LINKS}</div>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Tab</title><style>p{}</style><script>x="</p><p>no"</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body><!-- c -->{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize(
    "body", [BODY, f"<p>{ONE} Short. {TWO}</p>"], ids=["blocks", "one block"]
)
@pytest.mark.parametrize("title", ["h1", "h2"])
def test_prefers_main_article_over_teaser(tag, body, title):
    teaser = (
        f"<{tag}><h1>Next</h1><p>{THREE[:150]}</p><a href=/next>Read on</a></{tag}>"
    )
    article = f"<div><{title}>Title</{title}>{body}</div>"
    assert main_text(f"<nav>{LINKS}</nav>{teaser}{article}") == ARTICLE_TEXT
    assert main_text(f"<nav>{LINKS}</nav>{article}{teaser}") == ARTICLE_TEXT


@pytest.mark.parametrize(
    "rest",
    [
        "<article><h1>More</h1>{}</article>",
        "<article><h2>More</h2>{}</article>",
        "<div class=rest><p>More</p>{}</div>",
    ],
)
@pytest.mark.parametrize(
    "blocks", [[THREE], [THREE, REMARK, THREE]], ids=["shorter", "longer"]
)
def test_extracts_multipart_article_in_full(rest, blocks):
    second_part = rest.format("".join(f"<p>{block}</p>" for block in blocks))
    page = f"<nav>{LINKS}</nav><article><h1>Title</h1>{BODY}</article>{second_part}"
    assert main_text(page) == " ".join([ARTICLE_TEXT, "More", *blocks])


def test_density_threshold_filters_similar_sibling_elements():
    parts = [f"<h1>Title</h1>{BODY}", f"<p>{THREE}</p>", "<p><b><i>x</i></b></p>" * 9]
    page = "".join(f"<article class=part>{part}</article>" for part in parts)
    assert main_text(f"<nav>{LINKS}</nav>{page}") == f"{ARTICLE_TEXT} {THREE}"


def test_keeps_short_lines_adjacent_to_densest_article_element():
    article = (
        f"<header><h1>Title</h1></header><div>{BODY}</div><div><p>The end.</p></div>"
    )
    assert (
        main_text(f"<nav>{LINKS}</nav><article>{article}</article>")
        == f"{ARTICLE_TEXT} The end."
    )


@pytest.mark.parametrize("style", STYLES)
def test_extraction_accuracy_on_random_layouts(style):
    rng = random.Random(style)
    pages = [generate_page(rng, style) for _ in range(200)]
    assert sum(main_text(markup) == text for markup, text in pages) >= 0.98 * len(pages)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a<b>b</b> <a href=x>c</a>,\n\t d</p><p>e<br>f", "ab c, d e f"),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;&eacute; AT&T", "<b> &amp; é😀é AT&T"),
        (
            "<article><h1>T</h1><h2 id=social-ads>Kept</h2><ul><li>a<li>b</ul></article>",
            "T Kept a b",
        ),
        ("plain text", "plain text"),
        (f"<nav>{LINKS}</nav><footer>Bye</footer>", ""),
        ("</div><![bogus]><p>a</span></p></p>b", "a b"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"a&#{'9' * 5000};", "a\ufffd"),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        (
            f"<p>{ONE}<ul>{'<li><a href=/>a</a> is what it is' * 2}",
            ONE + " a is what it is" * 2,
        ),
    ],
    ids="inline references slug plain empty broken deep endless code glossary".split(),
)
def test_handles_markup_edge_cases(markup, text):
    assert main_text(markup) == text


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.from_regex(
            r"</?(p|p role=main|a href=x|h1|li|td|div|body|main|article|svg|nav)/?>|[x<&]|<!",
            fullmatch=True,
        )
    )
)
def test_handles_arbitrary_markup_without_error(fragments):
    assert main_text("".join(fragments)).count("x") <= "".join(fragments).count("x")


def test_links_lower_composite_density():
    plain, mixed, links = (
        composite_density(400, 4, 100 * n, n, 0.2) for n in (0, 2, 4)
    )
    assert plain > mixed > links == 0


def test_handles_edge_case_rows(spark, unusual):
    data = [
        (page_id, None, text and f"<p>{html.escape(text)}") for page_id, text in unusual
    ]
    pages_df = with_clashing_columns(make_df(spark, SCHEMAS["pages"], data)).selectExpr(
        "*", "1 AS text"
    )
    result_df = extract_main_text(pages_df)
    expected = [(page_id, " ".join((text or "").split())) for page_id, text in unusual]
    assert rows(result_df.select("page_id", "text")) == sort_rows(expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_query_returns_article_text_for_each_page(spark, medium_dir):
    expected = []
    for page in read_records(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(queries.main_texts(spark, medium_dir)) == sorted(expected)
