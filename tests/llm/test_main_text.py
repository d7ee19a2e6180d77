"""Main text of pages that the tests make up."""

from __future__ import annotations

import pytest

from centwise.llm.main_text import extract_main_text, main_text

LONG = "A sentence with some words, a comma, and an end. " * 8
ARTICLE = f"<h1>On  tests</h1><p>{LONG}<p>Short &amp; <b>bo</b>ld,<br>next&nbsp;line.</p><ul><li>one<li><a href=x>two</a></ul><p>The end."
WANT = "\n".join(["On tests", LONG.strip(), "Short & bold, next line.", "one", "two", "The end."])
AROUND = [
    "<nav><ul><li><a href=/>Home, sweet home, and so on</a></ul></nav>", "<header><h2>Site</h2></header>", "<footer>&copy; Somebody</footer>",
    f"<aside>{LONG}</aside>", f"<div class='ad-box'>{LONG}</div>", f"<form><p>{LONG}</form>", '<script>var t="</p>";</script>', "<style>p{}</style>",
    f"<section id=userComments><article class=comment><p>{LONG * 3}</article></section>", f"<div role=alert>{LONG}</div>", f"<div hidden>{LONG}</div>",
    "<!-- a note --><div id='cookie-notice'>We use, as all do, cookies.</div>",
]


@pytest.mark.parametrize("opening, ending", [("<article>", "</article>"), ("<div class='page with-sidebar'>", "</div>"), ("<main><div><section>", "</section></div></main>")])
def test_article_is_found_among_other_parts(opening, ending):
    page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{''.join(AROUND)}{opening}{ARTICLE}{ending}{''.join(reversed(AROUND))}"
    assert main_text(page) == WANT
    assert main_text(page + "</body></html>") == WANT


def test_parts_of_an_article_stay_together():
    parts = f"<div><p>{LONG * 4}</p></div><h2>Next</h2><div><p>{LONG}</p></div>between<div><a href=x>more of this</a></div>"
    texts = [(LONG * 4).strip(), "Next", LONG.strip(), "between"]
    assert main_text(f"<body><div>{parts}</div></body>") == "\n".join(texts)
    assert main_text(f"<body><article>{parts}</article></body>") == "\n".join([*texts, "more of this"])


@pytest.mark.parametrize("html, want", [
    (None, ""), ("", ""), ("plain  text\n", "plain text"), ("<nav>menu</nav>", ""), ("<p>a<p>b", "a\nb"), ("a < b &lt; c </p></div>", "a < b < c"),
    ("<div class=widget><p>all there is</p></div>", "all there is"), ("<article>cut off <b", "cut off"), ("<div>" * 5000 + "deep", "deep"),
])
def test_odd_pages(html, want):
    assert main_text(html) == want


def test_rows_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, ARTICLE, 7, "u"), (1, ARTICLE, 7, "u"), (2, None, None, None)], "page_id long, html string, text int, url string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "u", WANT, len(WANT))] * 2 + [(2, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
