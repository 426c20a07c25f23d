"""Main text of pages whose text is known, whole and broken ones; all pages are made up."""

from __future__ import annotations

import pytest

from plantpulse.llm.main_text import main_text, with_main_text

LONG = "It was a fine day for all of us and we went to the sea with the first bus in the morning."
OTHER = "Then it rained on the way home and we had to wait for a bus that was late by an hour."

CASES = {
    "article": (
        f"<html><head><title>Sea</title><style>p{{}}</style><script>var a = '</p><p>{LONG}';</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
        f"<div class='ad'>Buy the best of it all now!</div><article><h1>A day</h1><p>{LONG}<p>Short.</article><footer>&copy; all of us</footer></body></html>",
        ["A day", LONG, "Short."],
    ),
    "no semantic elements": (
        f"<div><a href=1>Home</a> <a href=2>News</a></div><div><h2>A day</h2><p>{LONG}</p><p>Short.</p><p>{OTHER}</p><p>The end.</p></div><div><a href=3>Imprint</a></div>",
        ["A day", LONG, "Short.", OTHER, "The end."],
    ),
    "advert between short paragraphs": (
        "<main><p>One.</p><div class='advert-box'>Buy this</div><p>Two.</p><aside>Also read</aside><p>Three.</p></main>",
        ["One.", "Two.", "Three."],
    ),
    "comments and forms": (
        f"<body class='has-sidebar comments-open'><div id=story><p>{LONG}</p></div><div id='comments'><p>{OTHER}</p></div>"
        f"<form><p>{OTHER}</p><button>Send</button></form></body>",
        [LONG],
    ),
    "references and white space": ("<article><p>a&nbsp;&lt;b&gt;\n\t c&#228; &amp;amp;<br>d</p></article>", ["a <b> cä &amp; d"]),
    "cut off": (f"<article><p>{LONG}</p><p>It goes on <b>and <a href='x", [LONG, "It goes on and"]),
    "comment left open": (f"<article><p>{LONG}</p><!-- <p>hidden</p>", [LONG]),
    "no markup": ("just a line", ["just a line"]),
    "no stop words known": ("<p>Сегодня был прекрасный день, и мы поехали к морю на первом автобусе рано утром, пока все спали.</p><p>Да.</p>", None),
    "headings in links": (f"<article><h1><a href=/1>A day</a></h1><p>{LONG}</p><ul><li><a href=2>More days</a></li></ul></article>", ["A day", LONG]),
    "empty": ("", []),
}


@pytest.mark.parametrize("name", CASES)
def test_known_pages(name):
    page, expected = CASES[name]
    if expected is None:
        assert main_text(page).count("\n\n") == 1
    else:
        assert main_text(page) == "\n\n".join(expected)


def test_other_columns_stay_and_nulls_are_empty(spark):
    rows = [(1, f"<p>{LONG}</p>", "old", "x"), (1, f"<p>{LONG}</p>", "old", "x"), (None, None, None, None), (2, "", "old", "y"), (3, f"<p>{LONG * 20000}</p>", None, "z")]
    pages = spark.createDataFrame(rows, "page_id long, html string, TEXT string, n_chars_ string")
    out = with_main_text(pages)
    assert out.columns == ["page_id", "n_chars_", "text", "n_chars"]
    found = sorted((r["page_id"] or 0, r["n_chars_"], r["text"][:20], r["n_chars"]) for r in out.collect())
    long = LONG[:20]
    assert found == [(0, None, "", 0), (1, "x", long, len(LONG)), (1, "x", long, len(LONG)), (2, "y", "", 0), (3, "z", long, len(LONG) * 20000)]
    assert with_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<div>", "<a href=\"", "<script>", "<!--", "</p>", "<p><b>x<br>"])
def test_hostile_markup_takes_linear_time(part):
    main_text(part * 50_000)
