"""Main texts of web pages.  All pages written here are made up for the tests."""

import pytest

from basketry.llm.html_text import extracted, main_text

LONG = "Rain fell on the harbour all morning, and the boats, tied up in rows, knocked softly against the wall."
OTHER = "By noon the market had opened, with fish, bread and early pears, and people came down from the hill."

PAGES = {
    "tagged parts": (
        f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{margin:0}}</style><script>var t = "</p>";</script></head>
        <body><header>Daily News</header><nav><ul><li><a href="/">Home</a></li></ul></nav>
        <article><header><h1>Harbour&nbsp;day</h1></header><p>{LONG}<p>Short.</p><blockquote>{OTHER}</blockquote></article>
        <aside>{OTHER}</aside><form><label>Mail</label><p>{OTHER}</p></form><footer>&copy; News</footer>""",
        f"Harbour day\n\n{LONG}\n\nShort.\n\n{OTHER}",
    ),
    "named parts": (
        f"""<body class="has-sidebar"><div id="top-header"><h2>Daily</h2></div><div class="cookie-notice"><p>{OTHER}</p></div>
        <div id="main-content"><h1>Harbour</h1><p>{LONG}</p><p>{OTHER}</p><ul><li>one</li><li>two</li></ul></div>
        <div class="sidebar">{OTHER}</div><div class="adBanner">{OTHER}</div>
        <section id="comments"><div class="comment"><p>{LONG} {LONG}</p></div></section></body>""",
        f"Harbour\n\n{LONG}\n\n{OTHER}\n\none\n\ntwo",
    ),
    "menus without a name": (
        f"""<div><a href=a>One</a> <a href=b>Two</a> <a href=c>Three</a></div>
        <div><p>{LONG}</p><p>{OTHER} <a href=d>More</a></p></div>""",
        f"{LONG}\n\n{OTHER} More",
    ),
    "white space and references": (
        "<p>a\n\t b<br>c <b>bold</b>er &lt;p&gt; &amp;amp; &#233;&eacute;</p><!-- <p>no</p> --><pre>x\n  y</pre>",
        "a b c bolder <p> &amp; éé\n\nx y",
    ),
    "open ends": (f"<article><p title='a > b'>{LONG}<p>End <b", f"{LONG}\n\nEnd"),
    "no markup": ("tea & milk < 3", "tea & milk < 3"),
    "only a menu": ("<nav><a href='/'>Home</a></nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, text = PAGES[name]
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<div>", "<p>", "<li>", "</b>", "<a ", "<!-- ", "<a b='", "<title>", "a<b ", "&amp", "<table><tr><td>"])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    assert isinstance(main_text(part * 20_000), str)


def test_every_row_is_extracted(spark):
    rows = [(i, name, page, "extra") for i, (name, (page, _)) in enumerate(PAGES.items())] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extracted(pages).collect()
    assert sorted((r["url"], r["text"], r["n_chars"]) for r in found) == sorted(
        (name, text, len(text)) for name, (_, text) in PAGES.items() for _ in range(2)
    )
    assert extracted(pages.limit(0)).collect() == []
