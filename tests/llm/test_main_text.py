"""Article text of pages made up for the test."""

import pytest

from reelrank.llm.main_text import article_text, extract_main_text, text_blocks, train_tree

LONG = "Rain fell on the harbour all morning and the boats stayed in, one beside the other, until noon came."
PAGE = f"""<!DOCTYPE html><html><head><title>Harbour &amp; rain</title><style>p {{}}</style><script>var a = "</p><p>x";</script></head>
<body class="has-sidebar"><header class="top"><a href="/">Home</a></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site work, as you may know. <button>OK</button></div>
<!-- <p>hidden</p> --><article><header><h1>Harbour &amp; rain</h1></header><p>{LONG}</p><div class="ad">Buy two boats, pay for one.</div>
<p>Short.<br>Line  with&nbsp;<b>bold</b> <a href="x?a=1>0">link</a> in it</p><p>{LONG.replace("noon", "caf&eacute; time")}</article>
<aside><p>Related: {LONG}</p></aside><section id="comments"><p>{LONG}</p></section><form>Name <input></form>
<footer>&copy; Harbour Press, all rights reserved</footer></body></html>"""


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(spark)


def test_article_without_the_rest(tree):
    assert article_text(PAGE, tree) == "\n".join([
        "Harbour & rain", LONG, "Short. Line with bold link in it", LONG.replace("noon", "café time")])


def test_page_without_an_article_element(tree):
    page = f"<div class=menu><a href=/>Home</a> <a href=/n>News</a></div><div><h2>A day at sea</h2><p>{LONG}<p>{LONG}</div>"
    assert article_text(page, tree) == f"A day at sea\n{LONG}\n{LONG}"


@pytest.mark.parametrize("around", [
    'class="layout has-sidebar"', 'class="post no-comments"', 'id="related-work"', "id=navy", 'class="page-header"', 'data-id="menu"'])
def test_names_around_an_article_do_not_hide_it(tree, around):
    assert article_text(f"<body><div {around}><article><p>{LONG}</p><p>{LONG}</p></article></div>", tree) == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("names", ['class="layout has-sidebar"', 'class="post no-comments"', 'id="related-work"', "id=navy"])
def test_parts_of_names_say_nothing(tree, names):
    assert article_text(f"<body><div {names}><p>{LONG}</p><p>{LONG}</p></div>", tree) == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("names", ['class="comment-list"', "id=comments", 'class="box related-posts"', 'aria-label="Related articles"'])
def test_articles_of_others_stay_out(tree, names):
    page = f"<main><p>{LONG}</p><p>{LONG}</p></main><section {names}><article><p>{LONG}</p></article></section>"
    assert article_text(page, tree) == f"{LONG}\n{LONG}"


def test_captions_formulas_and_links_of_an_article_stay(tree):
    page = (f"<article><h1>Tides</h1><p>{LONG}</p><figure><img src=a.png><figcaption>The harbour at noon</figcaption></figure>"
            "<p>The height is <math><mi>h</mi><mo>=</mo><msup><mi>t</mi><mn>2</mn></msup>"
            "<annotation encoding='application/x-tex'>h=t^2</annotation></math> at first, as everyone on the quay knows.</p>"
            "<ul><li><a href=/1>Tables of the tides</a></li><li><a href=/2>A map of all moorings</a></li><li><a href=/3>Charts</a></li></ul>"
            f"<p>{LONG}</p></article>")
    assert article_text(page, tree).split("\n") == [
        "Tides", LONG, "The harbour at noon", "The height is h=t2 at first, as everyone on the quay knows.",
        "Tables of the tides", "A map of all moorings", "Charts", LONG]


def test_short_parts_of_an_article_stay(tree):
    page = f"<nav><a href=/>Home</a></nav><article><h1>Tides</h1><p>By Ann</p><p>{LONG}</p><p><a href=/t>Tables</a></p><p>End.</p></article>"
    assert article_text(page, tree).split("\n") == ["Tides", "By Ann", LONG, "Tables", "End."]


@pytest.mark.parametrize("page", [
    "<form action=/><nav><a href=/>Home</a></nav><article><p>{0}</p><p>{0}</p></article><footer>Press</footer></form>",
    "<form action=/><div class=menu><a href=/>Home</a></div><div><p>{0}</p><p>{0}</p></div></form>",
    "<form action=/><header>Harbour</header><div><p>{0}</p><p>{0}</p></div></form>",
    "<a href=/>Home</a><p><a href=/n>News</a></p><form action=/><p>{0}</p><p>{0}</p></form>",
    "<div><p>{0}</p><p>{0}</p></div><form>Your name <input> Tell us what you think of this page and of the harbour <input></form>"])
def test_a_form_around_the_page_is_no_form_of_fields(tree, page):
    assert article_text(page.format(LONG), tree) == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("page", ["", "<", "<p", "<p class='", "</p></div>", "a < b", "<script>x", "<!--", "<" * 20_000, "<a b='" * 5000])
def test_broken_pages_do_not_fail(page):
    text_blocks(page)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, "u", None, 1), (2, None, "", 1), (2, None, "", 1)], "page_id bigint, url string, html string, text int")
    assert sorted(map(tuple, extract_main_text(df).collect()), key=str) == [(1, "u", "", 0), (2, None, "", 0), (2, None, "", 0)]
    assert extract_main_text(df.limit(0)).count() == 0
