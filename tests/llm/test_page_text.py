"""Main text of pages: a plain reading of the sample pages' articles, and pages of other makes."""

import html
import re
import time

from quarry.llm.page_text import main_text, page_texts, run_page_texts

SCHEMA = "page_id bigint, url string, html string, text string, n_chars string"


def plain_reading(page):
    """The sample pages have one article element without anything foreign in it."""
    article = re.search(r"<article>(.*?)</article>", page, re.S)[1]
    blocks = re.split(r"</?(?:p|h1)>", article)
    return "\n".join(x for b in blocks if (x := " ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split())))


def test_sample_pages(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = run_page_texts(spark, sf001).collect()
    assert {r.page_id: r.text for r in found} == {i: plain_reading(p) for i, p in pages.items()}
    assert all(r.n_chars == len(r.text) for r in found)


def test_other_pages():
    long = "This sentence is part of the story and goes on for a while, as stories do. " * 4
    page = f"""<html><head><title>T</title></head><body class="has-sidebar"><div id="site-header"><a href="/">Home</a></div>
    <ul class="menu"><li><a href="/a">A</a><li><a href="/b">B</a></ul>
    <div class=story><h2>Head&shy;line &amp;amp; more</h2><p>{long}<p>Short.<p><a href="x">A link</a> within {long}
    <ul><li>one<li>two</ul><table><tr><td>1<td>2</table><form><p>Mail? <input></form><script>if (a<b) c("</div>")</script></div>
    <div class="links"><a href="1">more</a> <a href="2">more</a> <a href="3">more</a></div>
    <section class="comments"><p>{long}</section><aside>{long}</aside><footer>{long}</footer>"""
    story = long.strip()
    assert main_text(page).split("\n") == ["Head\xadline &amp; more", story, "Short.", f"A link within {story}", "one", "two", "1", "2"]


def sentences(n_chars, word="story"):
    return (f"{word} " * n_chars)[: n_chars - 1] + "."


MENU = '<nav><ul>' + '<li><a href="/x">Topic</a></li>' * 20 + "</ul></nav>"


def test_article_in_uneven_parts():
    long, short = f"<p>{sentences(200)}</p>", f"<p>{sentences(100)}</p>"
    sections = f"<section><h2>A</h2>{long * 10}</section><section><h2>B</h2>{short * 8}<div>{sentences(20)}</div></section>"
    expected = ["A", *[sentences(200)] * 10, "B", *[sentences(100)] * 8, sentences(20)]
    for menu in ("", MENU):
        for kind in ("article", "div"):
            assert main_text(f"<body>{menu}<{kind}>{sections}</{kind}></body>").split("\n") == expected
        lead = f"<p>{sentences(80, 'lead')}</p>"
        assert main_text(f"<body>{menu}{lead}<div>{long * 10}</div></body>").split("\n") == [sentences(80, "lead"), *[sentences(200)] * 10]


def test_links_beside_the_article_stay_out():
    links = "<ul>" + '<li><a href="/x">Another page</a></li>' * 9 + "</ul>"
    replies = f'<section class="comments">{f"<p>{sentences(300)}</p>" * 9}</section>'
    page = f"<body>{MENU}<article><div>{f'<p>{sentences(200)}</p>' * 3}</div>{links}</article><div>{links}{replies}</div></body>"
    assert main_text(page).split("\n") == [sentences(200)] * 3


def test_names_of_wrappers_and_headings():
    story = f'<h2 id="social-history">Social history</h2><p id="related">{sentences(150)}</p>' * 3
    rest = f'<div class="sidebar"><p>{sentences(150, "aside")}</p></div><div id="comments"><article class="comment"><p>{sentences(900, "reply")}</p></article></div>'
    expected = ["Social history", sentences(150)] * 3
    for name in ('class="layout has-sidebar"', 'id="page" class="no-sidebar"'):
        for kind in ("article", "main"):
            assert main_text(f"<body><div {name}><{kind}>{story}</{kind}></div>{rest}</body>").split("\n") == expected
            assert main_text(f"<body><div {name}><{kind}>{story}</{kind}>{rest}</div></body>").split("\n") == expected
        assert main_text(f"<body>{MENU}<div {name}><div>{story}</div></div></body>").split("\n") == expected


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "plain  text", 4: "<p>a<!-- b", 5: "<nav>menu</nav>", 6: "<div>" * 3000 + "deep", 7: "a < b", 8: "<p>x&nbsp;y</p>" * 2, 9: "</p></div><b>q"}
    found = page_texts(spark.createDataFrame([(i, None, p, "x", "y") for i, p in pages.items()], SCHEMA)).collect()
    assert {r.page_id: r.text for r in found} == {1: "", 2: "", 3: "plain text", 4: "a", 5: "", 6: "deep", 7: "a < b", 8: "x y\nx y", 9: "q"}
    assert page_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_broken_markup_takes_time_in_proportion():
    size = 1_000_000
    pages = {
        "<b": "x", "<a ": "x", '<a b="': "x", "<a b='>\"": None, "</i>": "x", "<!--": "x", "<b>": "x", "<li><ul>": "x", "<i><p></p>": "x", "<!": "x",
    }
    for piece, expected in pages.items():
        start = time.perf_counter()
        found = main_text("<p>x</p>" + piece * (size // len(piece)))
        assert expected is None or found == expected, piece
        assert time.perf_counter() - start < 20, piece
    nested = "<div>" * 50_000 + "x" + "</i>" * 50_000
    assert main_text(nested) == "x"


def test_foreign_parts_beside_the_article_stay_out():
    story = "".join(f"<p>{sentences(200)}</p>" for _ in range(6))
    other = f"<p>{sentences(180, 'other')}</p>"
    parts = {
        "privacy notice": f'<div class="gdpr-box">{other}</div>',
        "teasers": f'<div class="more"><div><h3><a href="/2">Another story</a></h3>{other}</div><div><a href="/3"><h3>A third</h3></a>{other}</div></div>',
        "author": f'<div class="author-box">{other}</div>',
        "legal": f'<div class="legal">{other}</div>',
        "comments": f'<div id="responses">{other * 20}</div>',
    }
    for name, part in parts.items():
        for kind in ("article", "div"):
            assert main_text(f"<body>{MENU}<{kind}>{story}</{kind}>{part}</body>").split("\n") == [sentences(200)] * 6, name


def test_names_within_the_article_that_only_sound_foreign():
    lines = [sentences(200), sentences(90, "work"), sentences(90, "past"), sentences(200)]
    page = f'<p>{lines[0]}</p><p class="related-work">{lines[1]}</p><div class="social-history"><p>{lines[2]}</p></div><p>{lines[3]}</p>'
    assert main_text(f"<body>{MENU}<article>{page}</article></body>").split("\n") == lines
