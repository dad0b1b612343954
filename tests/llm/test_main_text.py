"""Main text of made-up pages, with and without an article element."""

from __future__ import annotations

import time

import pytest

from farebox.llm.main_text import extract, main_text

LONG = "This is a long sentence of an article that goes on for quite a while, as they do."
PAGES = {
    f"<html><head><title>T</title></head><body class='nav'><nav><li>Menu</nav><header>Site</header><article><header>"
    f"<h1>Big\n news</h1></header><p>{LONG}<br>More &amp; &lt;b&gt;<p class=ad>Buy</p><p>Te.</p><script>var a='</p>'</script>"
    "<form>Mail <input></form></article><div id=comments><p>" + LONG + "</p></div><footer>&copy;</footer></body></html>":
        f"Big news\n{LONG} More & <b>\nTe.",
    f"<div class='top-menu'>A</div><div>Home</div><div>x</div><div>y</div><div>{LONG}</div><div>So.</div><div>{LONG}</div>"
    "<div>z</div><div>1</div><div>2</div>": f"y\n{LONG}\nSo.\n{LONG}\nz",
    f"<p>{LONG}</p><p>{LONG}</p><ul><li>One</li><li>Two</li><li>Three</li><li>Four</li></ul><p>{LONG}</p><div>z</div><div>1</div>":
        f"{LONG}\n{LONG}\nOne\nTwo\nThree\nFour\n{LONG}\nz",
    f"<div class='content has-sidebar'><article><p>{LONG}</p></article></div><div id=comments><article>Nice.</article></div>": LONG,
    f"<article class='post comments-open'><p>{LONG}</p></article>": LONG,
    f"<ul><li class=nav-item>Home<li class=nav-item>News</ul><article><p>{LONG}</p></article>": LONG,
    f"<ul><li class=nav-item>Home<li class=nav-item>News</ul><p>{LONG}</p><p>End.</p>": f"{LONG}\nEnd.",
    f"<form id=page><div class=menu>Home</div><p>{LONG}</p></form>": LONG,
    "<p>Short": "Short", "": "", "<<<": "<<<", "a < b": "a < b", "<!-- <p>x</p>": "",
    "<main><p>a&nbsp;\t b</p><aside>no</aside>c</main>d": "a b\nc",
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    assert main_text(page) == PAGES[page]


def test_extract_keeps_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, "<p>x", "old"), (1, "<p>x", "old"), (2, None, None)], "id long, html string, text string")
    assert sorted(map(tuple, extract(pages).collect())) == [(1, "x"), (1, "x"), (2, "")]
    assert extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("unit", ['<p "', "<p '", "<script ", "<!a", '<a "<b>" ', "<li>"])
def test_pages_of_unclosed_tags_take_linear_time(unit):
    # Made-up malformed pages; with repeated scans to the end, each would take an hour.
    start = time.process_time()
    main_text(unit * (1_000_000 // len(unit)))
    assert time.process_time() - start < 20
