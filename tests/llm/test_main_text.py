"""Main text of pages that are made up for these tests."""

import pytest

from postlens.llm.main_text import with_main_text
from postlens.llm.markup import Node, blocks

PAGES = "page_id long, url string, html string, host string"


def texts(spark, pages):
    rows = [(k, url, html, "x") for k, (url, html) in enumerate(pages)]
    found = with_main_text(spark.createDataFrame(rows, PAGES).repartition(3), "text")
    assert found.columns == ["page_id", "url", "html", "host", "text"]
    return [r.text for r in found.orderBy("page_id").collect()]


def read(html):
    return [b.text for b in blocks(html, Node())]


@pytest.mark.parametrize("html, want", [
    ("<p>a <b>b</b>c<i>d</i>\n e</p>", ["a bcd e"]),
    ("<p>one<p>two<br>three<ul><li>x<li>y</ul>z", ["one", "two three", "x", "y", "z"]),
    ("5 < 6 &amp; 7 &gt; 6 &#228;&nbsp;&euro; &lt;b&gt;", ["5 < 6 & 7 > 6 ä € <b>"]),
    ("<script>var a = '<p>no</p>';</script><STYLE>p{}</STYLE><!-- <p>no</p> -->yes<script>never closed <p>no", ["yes"]),
    ("<p title='a > b'>quoted</p><p class=\"open>text</p>", ["quoted", "text"]),
    ("text <!-- never closed <p>no", ["text"]), ("cut off <p", ["cut off"]), ("a</b></p></div>b", ["a", "b"]),
    ("<table><tr><td>1<td>2<tr><td>3</table>", ["1 2", "3"]), ("", []), ("  <div> </div> ", []),
    ("<div>" * 3000 + "deep" + "</div>" * 3000, ["deep"]), ("x" * 300_000, ["x" * 300_000]),
])
def test_blocks(html, want):
    assert read(html) == want


def test_purpose_of_elements(spark):
    page = """<html><head><title>T</title></head><body><header><p>Site</p></header><nav><ul><li><a href=/>Home</a></ul></nav>
        <div class="cookie-notice"><p>We use cookies.</div><div class="ad">Buy!</div>
        <main class="with-sidebar"><article class="post"><header><h1>Title &amp; more</h1></header><p>First.</p><div class="share-buttons">Share</div>
        <p>Second<br>line.</p><form><label>Mail</label><input></form><ul><li>Item</ul>
        <section id="comments"><article><p>Nice post!</p></article></section><footer>Tags</footer></article></main>
        <aside>More</aside><footer>&copy; Site</footer></body></html>"""
    plain = "<div class='ad'><p>Buy!</p></div><h1>Title</h1><div><p>Text.</p></div><div id='sidebarLeft'>Links</div>"
    unclosed = "<div class=ad>Buy!<article><p>Text.</p></article>"
    found = texts(spark, [("https://a.example/1", page), ("https://b.example/1", plain), (None, unclosed), ("no host", None), ("https://c.example", "")])
    assert found == ["Title & more\nFirst.\nSecond line.\nItem", "Title\nText.", "Text.", "", ""]


def test_repeated_parts_of_a_site_are_cut(spark):
    def page(k):
        return f"<div class=x1><p>Welcome to our site</p></div><div class=x2><h2>Story {k}</h2><p>Words {k} of it.</p><p>The end.</p></div><div class=x3>Call us</div>"
    site = [(f"https://s.example/{k}", page(k)) for k in range(12)]
    same = [(f"https://t.example/{k}", page(0)) for k in range(12)]
    one = [("https://u.example/", page(1))]
    found = texts(spark, site + same + one)
    assert found[:12] == [f"Story {k}\nWords {k} of it.\nThe end." for k in range(12)]
    # Copies of one page say nothing about its parts.
    assert set(found[12:24]) == {"Welcome to our site\nStory 0\nWords 0 of it.\nThe end.\nCall us"}
    assert found[24].startswith("Welcome") and found[24].endswith("Call us")


def test_no_pages(spark):
    assert texts(spark, []) == []
