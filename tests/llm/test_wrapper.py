"""Extraction on made-up pages: template text goes, articles stay whole, odd markup does no harm."""

import random

from pyspark.sql import functions as F

from levylens.llm import wrapper as w

PAGE = """<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header class="site">Site {i}</header><nav><ul><li><a href="/">Home {i}</a></li></ul></nav><div class="cookie-notice">We use {i}</div>
<div id="wrap"><div class="intro">Welcome to the daily news</div><h1>Title {i}</h1><p>First&nbsp;&amp; {i}
 line<br>goes <b>on<p>Second {i}<!-- no --><script>x({i})</script></p><table><tr><td>a{i}<td>b{i}</table>
<form>Search {i}</form><div>Read our terms</div></div><section id="comments"><p>Nice {i}</p></section><aside>More {i}</aside><footer>&copy; {i}</footer>"""


def test_template_of_a_host_is_removed():
    got = w.main_texts([PAGE.format(i=i) for i in range(8)])
    assert got == [f"Title {i}\nFirst & {i} line goes on\nSecond {i}\na{i}\nb{i}" for i in range(8)]


def test_few_or_equal_pages_show_no_template():
    want = "Welcome to the daily news\nTitle 1\nFirst & 1 line goes on\nSecond 1\na1\nb1\nRead our terms"
    assert w.main_texts([PAGE.format(i=1)] * 30) == [want] * 30


def test_articles_keep_their_header_and_lose_comments():
    page = ("<body><p>Outside</p><article><header><h1>Head</h1></header><p>Te<i>x</i>t</p><ul><li>one<li>two</ul>"
            "<div class='comments'><article>Reply</article></div></article></body>")
    assert w.main_texts([page]) == ["Head\nText\none\ntwo"]


def test_names_that_only_resemble_boilerplate_hide_nothing():
    for page in ("<article class='post comments-open'><p>Text</p></article>", "<div class='content has-sidebar'><p>Text</p></div>",
                 "<div class='banner'><main><p>Text</p></main></div>", "<div id='sidebar'><article><p>Text</p></article></div><footer>x</footer>"):
        assert w.main_texts([page]) == ["Text"]
    assert w.main_texts(["<p>Text</p><div class='site-footer'>a</div><div class='comment-list'><article>b</article></div>"]) == ["Text"]


def test_constant_siblings_and_late_blocks_are_template():
    """The first pages are blank or lack the notice; it stands among paragraphs of the same tag."""
    own = [f"<p>Text {i}</p><p>All rights reserved</p><p>End {i}</p><div>Rate this page</div>" for i in range(20)]
    pages = [None, "<p>Text x</p><p>End x</p>", *own]
    assert w.main_texts(pages) == ["", "Text x\nEnd x", *(f"Text {i}\nEnd {i}" for i in range(20))]
    assert w.main_texts(pages, learn=False)[2] == "Text 0\nAll rights reserved\nEnd 0\nRate this page"


def pairs_by_trying_all(a, b):
    """The most node pairs that keep tags, parents and the order of siblings, by trying every choice."""
    if a.tag != b.tag:
        return 0

    def rest(i, j):
        if i == len(a.kids) or j == len(b.kids):
            return 0
        return max(rest(i + 1, j), rest(i, j + 1), pairs_by_trying_all(a.kids[i], b.kids[j]) + rest(i + 1, j + 1))

    return 1 + rest(0, 0)


def test_tree_matching_pairs_the_most():
    rng = random.Random(6)

    def tree(depth):
        node = w.Slot(rng.choice("xy"))
        node.kids = [tree(depth - 1) for _ in range(rng.randint(0, 4))] if depth else []
        return node

    for _ in range(60):
        a, b = tree(2), tree(2)
        b.tag = a.tag
        score, pairs = w.match(a, b)
        assert score == len(pairs) == pairs_by_trying_all(a, b)


def test_odd_markup():
    odd = [None, "", " \n ", "plain text", "<![if !IE]>a<![endif]><p>b", "<", "<p", "</p></div>x", "<script>never closed <p>x</p>",
           "<div>" * 3000 + "deep" + "</div>" * 3000, "<p>" + "long " * 200_000, "a&#0;&#xD800;&bogus;&lt;b", "<!DOCTYPE", "<?php x ?>y"]
    got = w.main_texts(odd)
    assert got[:6] == ["", "", "", "plain text", "a\nb", "<"] and got[7] == "x" and got[9] == "deep" and len(got[10]) == 999_999


def test_every_row_of_a_large_host_comes_back(spark):
    rows = [(i, "http://a.com/x", PAGE.format(i=i)) for i in range(120)] + [(None, None, None), (5, "http://a.com/x", PAGE.format(i=5)), (7, "http://b.com", "<p>z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"host": F.lit(1), "text": F.lit(2)})
    got = w.extract_pages(pages, 20).collect()
    assert len(got) == 123
    assert all(r.text == f"Title {r.page_id}\nFirst & {r.page_id} line goes on\nSecond {r.page_id}\na{r.page_id}\nb{r.page_id}"
               for r in got if r.url == "http://a.com/x")
    assert {r.text for r in got if r.url != "http://a.com/x"} == {"", "z"}
    assert w.extract_pages(pages.limit(0)).count() == 0
