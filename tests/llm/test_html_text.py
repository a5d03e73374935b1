"""Main text of made-up pages, from well-formed articles to broken markup."""

from __future__ import annotations

import pytest

from tillroll.llm.html_text import extract_main_text, main_text, page_blocks

LONG = "The river rose by a metre overnight and the lower bridge stayed closed until the water had gone down again. " * 2
PAGES = {
    "article": (
        "<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t='</p><p>x';</script></head>"
        "<body><nav><ul><li><a href=/>Home</a></li><li><a href=/b>All  news</a></li></ul></nav><!-- <p>gone</p> -->"
        "<div class='ad'>Buy this fine umbrella today, as it will surely rain again tomorrow in the whole valley</div>"
        "<article><header><h1>Flood &amp; bridge</h1></header><p><b>Wet.<br><p>One\n\t two&nbsp;three &lt;b&gt; &copy;</p>"
        f"<p>{LONG}</p><form><p>Sign up</p><input></form><section class='comments'><p>{LONG}</p></section></article>"
        f"<aside><p>{LONG}</p></aside><footer>&copy; 2024 Someone</footer></body></html>",
        f"Flood & bridge\nWet.\nOne two three <b> ©\n{LONG.strip()}"),
    "no marks": (
        "<body><div><a href=/>Home</a></div><div><a href=/x>About us</a></div>"
        f"<div>{LONG}</div><div>So it was.</div><div>{LONG}</div><div><a href=/>Imprint</a></div>",
        f"{LONG.strip()}\nSo it was.\n{LONG.strip()}"),
    "truncated": ("<nav>a</nav><article><p>First &am</p><p>Second &quo", "First &am\nSecond &quo"),
    "links only": ("<ul><li><a>one two three</a><li><a>four five</a><li><a>six</a></ul>", ""),
    "plain text": ("", ""),
    "null": (None, ""),
    "head without end tag": (f"<head><meta charset=utf-8><title>T</title><body><article><p>{LONG}</article>", LONG.strip()),
    "text ends the head": (f"<head><title>T</title>{LONG}<p>{LONG}", f"{LONG.strip()}\n{LONG.strip()}"),
    "unclosed button": (f"<article><button>Share<p>{LONG}</p></article>", LONG.strip()),
    "unclosed button in a block": (f"<article><div><button>Share</div>{LONG}</article>", LONG.strip()),
    "blocks in a button": (f"<article><p>One<button><div>Share</div><p>it</p></button><p>{LONG}</article>", f"One\n{LONG.strip()}"),
    "unclosed select": (f"<article><select><option>A<option>B<p>{LONG}</p></article>", LONG.strip()),
    "self-closed drawing": (f"<article><svg/><p>{LONG}</p></article>", LONG.strip()),
    "drawing": (f"<article><p>One <svg><title>t</title><g><path/><text>x</text></g></svg>two<p>{LONG}</article>",
                f"One two\n{LONG.strip()}"),
    "article in a form": (f"<body><form><nav>Home</nav><article><p>{LONG}</article></form>", LONG.strip()),
    "page in a form": (f"<body><form><div><a>Home</a></div><div>{LONG}</div><div>{LONG}</div></form>",
                       f"{LONG.strip()}\n{LONG.strip()}"),
    "main part in furniture": (f"<div class=with-sidebar><main><p>{LONG}</main></div>", LONG.strip()),
    "article in furniture": (f"<div class=with-sidebar><article><p>{LONG}</article></div>", LONG.strip()),
    "article and comments": (f"<article><p>{LONG}</article><div id=comments><article><p>{LONG}</article></div>", LONG.strip()),
    "content in a wrapper named for its sidebar": (
        f"<div class='site right-sidebar'><div class=entry-content><p>{LONG}</div><div class=sidebar>Our shop</div></div>",
        LONG.strip()),
    "wrapper named for its sidebar": (
        f"<div class=right-sidebar><p>{LONG}<p>{LONG}<div class=share-buttons>Share</div></div>", f"{LONG.strip()}\n{LONG.strip()}"),
    "content without sidebar": (f"<div class='content no-sidebar'><p>{LONG}</div>", LONG.strip()),
    "related work": (f"<article><p>{LONG}<section class=related-work><h2>Related work</h2><p>{LONG}</section></article>",
                     f"{LONG.strip()}\nRelated work\n{LONG.strip()}"),
    "related posts": (f"<article><p>{LONG}<div class=related-posts><p>{LONG[:60]}</div></article>", LONG.strip()),
    "heading in a named header": (f"<article><div class=entry-header><h1>Flood</h1></div><p>{LONG}</article>", f"Flood\n{LONG.strip()}"),
    "named parts": (
        f"<div id=siteHeader>Our town</div><div class=main-nav>Home</div><div class=post-body><p>{LONG}</div>"
        f"<div class=comment-list><div class=comment-body>{LONG * 3}</div></div><div class=site-footer>Since 1990</div>", LONG.strip()),
    "long comments without marks": (f"<div>{LONG}</div><div id=comments><p>{LONG}<p>{LONG}<p>{LONG}</div>", LONG.strip()),
    "list of links after the text": (
        f"<article><p>{LONG}<p>{LONG}<ul><li><a>Rain again</a><li><a>A new bridge</a><li><a>Old mills</a><li><a>Boats</a></ul></article>",
        f"{LONG.strip()}\n{LONG.strip()}"),
    "links between text": (f"<article><p>{LONG}<p><a>The map of the river</a><p>{LONG}</article>",
                           f"{LONG.strip()}\nThe map of the river\n{LONG.strip()}"),
    "unclosed script": ("<article>Text<script>var a = '<p>b</p>'", "Text"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def test_blocks_count_words_and_links():
    blocks = page_blocks("<p>a <a>b c</a> d<span>e</span><div>f</div>g")
    assert [(b.text, b.words, b.linked) for b in blocks] == [("a b c de", 4, 2), ("f", 1, 0), ("g", 1, 0)]


def test_table_keeps_its_other_columns(spark):
    rows = [(1, "u", html, "old") for html, _ in PAGES.values()]
    pages = spark.createDataFrame(rows + [rows[0]], "page_id bigint, url string, html string, text string")
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "url", "text"]
    assert sorted(r["text"] for r in out.collect()) == sorted([*(t for _, t in PAGES.values()), PAGES["article"][1]])
    assert extract_main_text(pages.limit(0)).count() == 0
