import pytest

from churnlake.llm.html_text import extract_text, main_text

LONG = "This paragraph has many words and hardly any markup, as an article does. " * 3


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<html><body></body></html>", ""),
        ("just text", "just text"),
        ("<article><p>a &amp; b&nbsp;&#233;\n  c</p><p>d<br>e</p></article>", "a & b é c\nd e"),
        ("<article><p>never closed <b>bold<p>next", "never closed bold\nnext"),
        ("<script>var t='</p>';</script><style>p{}</style><!-- no --><p>shown</p>", "shown"),
    ],
)
def test_small_pages(html, text):
    assert main_text(html) == text


def test_only_the_article_stays():
    page = f"""<html><head><title>T</title></head><body><header>Site</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">{LONG}</div>
    <div id="main"><article><h1>Title</h1><p>{LONG}</p><p>Short.</p><ul><li>item</li></ul><div class="ad">Buy</div><p>{LONG}</p></article></div>
    <aside>{LONG}</aside><section class="comments"><p>{LONG}</p></section><form>Mail<input></form>
    <footer>&copy; Site</footer></body></html>"""
    assert main_text(page).split("\n") == ["Title", LONG.strip(), "Short.", "item", LONG.strip()]


def test_all_sections_and_the_title_stay():
    sections = f"<section><h2>One</h2>{f'<p>{LONG}</p>' * 8}</section><section><h2>Two</h2><p>{LONG}</p></section>"
    want = ["Title", "One", *[LONG.strip()] * 8, "Two", LONG.strip()]
    assert main_text(f"<body class='has-sidebar'><article><h1>Title</h1>{sections}</article></body>").split("\n") == want
    assert main_text(f"<body><h1>Title</h1><div class='content'>{sections}</div></body>").split("\n") == want
    assert main_text("<p>one<br/>two</p>") == "one two"


@pytest.mark.parametrize(
    ("start", "end"), [("<p class='notice'>", "<p>"), ("<ul><li class='ad'>", "<li>"), ("<dl><dd class='ad'>", "<dd>"),
                       ("<table><tr><td class='ad'>", "<td>")]
)
def test_an_aside_without_end_tag_hides_only_itself(start, end):
    assert main_text(f"<article>{start}Note{end}{LONG}{end}more</article>") == f"{LONG.strip()}\nmore"


@pytest.mark.parametrize("name", ["comment-list", "comment-body", "ad-slot", "site-header", "cookie-bar", "related-posts"])
def test_asides_with_other_words_in_their_class(name):
    if name in ("related-posts", "comment-list", "comment-body"):
        page = f"<h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p></div><div class='{name}'><p>{LONG * 3}</p></div>"
    else:
        page = f"<div class='{name}'><p>Some words</p></div><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p></div>"
    assert main_text(page).split("\n") == ["Title", LONG.strip(), LONG.strip()]


def test_headers_and_wrappers_that_hold_content():
    article = f"<header><h1>Title</h1></header><p>{LONG}</p>"
    assert main_text(f"<header>Site</header><article>{article}</article>").split("\n") == ["Title", LONG.strip()]
    page = f"<div class='with-sidebar'><div class='post-header'><h1>Title</h1></div><p>{LONG}</p></div>"
    assert main_text(page).split("\n") == ["Title", LONG.strip()]


def test_every_page_has_a_row(spark):
    rows = [(1, "u", "<p>été</p>"), (1, "u", "<p>été</p>"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [tuple(r) for r in extract_text(pages).collect()]
    assert sorted(found, key=str) == sorted([(1, "u", "été", 3), (1, "u", "été", 3), (None, None, "", 0)], key=str)
    assert extract_text(pages.limit(0)).count() == 0
