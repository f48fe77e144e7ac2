"""Test that the full article is extracted from a variety of synthetic HTML layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronoledger.llm.main_text import extract_main_text, main_text
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support.comparing import values

FIRST, SECOND, THIRD, OTHER = (prose(n, 35) for n in range(4))
ARTICLE_TEXT = f"Title {FIRST} Part {SECOND} one two {THIRD} Short."
BODY_HTML = (
    f"<p>{FIRST}<h2>Part</h2><p class=lead>{SECOND}</p><ul><li>one<li><i>tw</i>o</ul>"
    f"<blockquote><p>{THIRD}</blockquote><p><a href=/more>Short.</a>"
)
LINKS_HTML = "".join(
    f"<li><a href='/{n}'>Section number {n}, with more.</a>" for n in range(30)
)
COMMENTS_HTML = f"<div><b>Reader</b><p>{OTHER}</p></div>" * 12

LAYOUTS = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1><p>A motto.</p></header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article><header><h1>Title</h1></header>{BODY_HTML}<aside>{OTHER}</aside>
        <div class="adSlot">Buy this, now.</div><footer>Filed under things.</footer>
        <section><article><p>{OTHER}</p></article></section></article></main>
        <form><p>Join our list.</p><button>Go</button></form><footer>{OTHER}</footer>""",
    "named divs": f"""<body class="has-sidebar"><div id=cookie-notice><p>{OTHER}</div>
        <div id=header>Site</div><div class=wrap><div class=content><h1>Title</h1>
        <div class=text>{BODY_HTML}</div><div id=comments>{COMMENTS_HTML}</div></div>
        <div class=sidebar><p>{OTHER}</div></div>""",
    "nameless divs": f"""<div class=a><ul>{LINKS_HTML}</ul></div><div class=b>We care, truly.</div>
        <div class=c><div class=d><h1>Title</h1>{BODY_HTML}</div><div class=e><p>About us.</div></div>
        <p>Made by nobody.""",
    "bare divs": f"""<div><ul>{LINKS_HTML}</ul></div><div><p>We care, truly.</div>
        <div><h1>Title</h1>{BODY_HTML}</div><div><h3>Readers say</h3>{COMMENTS_HTML}</div>
        <div><p>{OTHER}<p>Made by nobody.</div>""",
    "numbered classes": f"""<div class=c1>{OTHER}</div><div class=c2><div class=c3ad9><h1>Title</h1>
        {BODY_HTML}</div><div class=c4>{COMMENTS_HTML.replace("<div>", "<div class=c5>")}</div></div>""",
    "unnamed comments inside": f"""<article><h1>Title</h1><div class=a>{BODY_HTML}</div>
        {COMMENTS_HTML.replace("<div>", "<div class=b>").replace(OTHER, OTHER[:99])}</article>""",
    "a div for each paragraph": f"""<div><ul>{LINKS_HTML}</ul></div><div><h1>Title</h1>
        <div>{FIRST}</div><h2>Part</h2><div>{SECOND}</div><div>one two</div><div>{THIRD}</div>
        <div>Short.</div></div><div>Made by nobody.</div>""",
    "sections": f"""<div><h1>Title</h1><p>{FIRST}<section><h2>Part</h2><p>{SECOND}</section>
        <section><h2>one two</h2><p>{THIRD}<p>Short.</section></div><div>Made by nobody.</div>""",
    "table": f"""<table><tr><td class=l><ul>{LINKS_HTML}</ul><td class=m><h1>Title</h1>{BODY_HTML}
        <tr><td class=z>Since 1999.</table>""",
    "article in an article": f"<article><article><h1>Title</h1>{BODY_HTML}</article></article>",
    "wrapped in a form": f"""<form><div class=with-sidebar><div class=menu>{LINKS_HTML}</div>
        <div class=post><h1>Title</h1>{BODY_HTML}</div><div class=sidebar>{OTHER}</div></div></form>""",
    "a form without a main heading": f"""<form><nav>{LINKS_HTML}</nav>
        <div><h2>Title</h2>{BODY_HTML}</div></form><form><p>{OTHER}</form>""",
    "classes that only describe": f"""<div class="page hasSidebar"><h2>Title</h2>
        <div class="category-social comments-open with-ads">{BODY_HTML}</div>
        <div class="menu menu-open">{OTHER}</div></div>""",
    "custom elements": f"""<app-root><cookie-banner><p>{OTHER}</p></cookie-banner>
        <site-page><h1>Ti<tool-tip>tle</tool-tip></h1>{BODY_HTML}</site-page>
        <site-sidebar><p>{OTHER}</p></site-sidebar></app-root>""",
    "inline adverts": f"""<article><h1>Title</h1><ins class=adsbygoogle>Buy this, now.</ins>
        {BODY_HTML}<span class=ad>Cheap!</span></article>""",
    "a linked title": f"""<div><h1><a href=/>Site</a></h1></div>
        <article><h1><a href=/title>Title</a></h1>{BODY_HTML}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_and_removes_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("plain < text", "plain < text"),
        ("<p> a\n\t&lt;b&gt;&nbsp;&amp;amp; &#233;&#x1F600; </p>", "a <b> &amp; é😀"),
        ("<p>un<b>bro</b>ken<br>line<p>next", "unbroken line next"),
        ("<p title='a > b'>x<!-- <p>no --><script>'</p>'</script>y", "xy"),
        (
            "<p>a<span hidden>b</span><svg><text>c</text></svg><i style='display: none'>d",
            "a",
        ),
        ("<P>a</b></div>b<![odd]><SCRIPT>never closed", "ab"),
        ("<p>cut <a href='x", "cut"),
        ("<p><a href=x>a <a href=y>b</a> and plain text", "a b and plain text"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
        (f"<article><p>Hi.</article><footer>{OTHER}</footer>", "Hi."),
        ("<div class=a><p>Tied.</div><div class=b><p>Tied.</div>", "Tied. Tied."),
        (f"<nav>{LINKS_HTML}</nav><div>{LINKS_HTML}</div><footer>{OTHER}</footer>", ""),
    ],
    ids=lambda value: value[:30],
)
def test_extracted_text_matches_browser_rendering(html, expected):
    assert main_text(html) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"&# !-x", "<p>", "<li>", "<td>", "</p>", "<a ", "<svg>"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_full_text_regardless_of_page_size_and_nesting_depth(spark):
    html_docs = [
        None,
        "",
        "<p>é😀",
        "<p>é😀",
        f"<p>{FIRST}" * 5000,
        "<div>" * 20_000 + "Deep.",
    ]
    pages = with_conflicting_columns(
        table(spark, "page_id long, html string", enumerate(html_docs)), "TEXT"
    )
    expected_texts = ["", "", "é😀", "é😀", " ".join([FIRST] * 5000), "Deep."]
    assert values(extract_main_text(pages), "page_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in enumerate(expected_texts)
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
