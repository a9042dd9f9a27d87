"""Main text of made-up web pages."""

import math

import pytest

from flightlake.llm import page_text

PAGES = {
    "plain article": (
        '<html><head><title>T</title><script>var a="</p><p>no";</script><style>p{}</style></head><body><nav><ul><li>Home'
        '<li>News</ul></nav><div class="ad">Buy</div><article><header><h1>Title &amp; more</h1></header><p>One\n <b>two'
        '</b>&nbsp;three.<br>Four<p>Fi<i>ve</i><!-- <p>no --> &lt;six&gt;</p><form><p>Name</p></form></article>'
        '<section class="user-comments"><article><p>First!</p></article></section><footer>&copy; us</footer></body></html>',
        "Title & more\nOne two three. Four\nFive <six>"),
    "no article": ('<body><header>Site</header><div id="sidebar"><p>side</p></div><div><p>A</p>B<ul><li>c<li>d</ul></div>'
                   '<div hidden>x</div><aside>y</aside></body>', "A\nB\nc\nd"),
    "broken markup": ('<article><p title="a > b">1 < 2 & 3 &gt; 2<p class=\'x>y</article>', "1 < 2 & 3 > 2"),
    "names that only speak of furniture": (
        '<body class="has-sidebar"><div class="content-with-sidebar"><article class="post comments-open"><p>Story</p>'
        '</article></div><div class="sidebar">side</div></body>', "Story"),
    "no article, names in parts": ('<div class="content-with-sidebar"><p>A <span class="share">Share</span>b</p></div>', "A b"),
    "main part in a named element": ('<div class="sidebar"><p>x</p><main><p>Story</p></main></div>', "Story"),
    "only article in a named element": ('<div id="banner"><h1>Title</h1><article>Story</article></div>', "Title\nStory"),
    "text alone": ("just  text", "just text"),
    "nothing": ("", ""),
    "unclosed comment": ("<p>a</p><!-- b <p>c", "a"),
    "non-breaking": ("<p> a </p>", "a"),
}


@pytest.mark.parametrize("name", PAGES)
def test_single_pages(name):
    page, text = PAGES[name]
    assert page_text.main_text(page, set()).startswith(text) if name == "broken markup" else \
        page_text.main_text(page, set()) == text


def test_what_a_site_repeats_is_template(spark):
    rows = [(i, f"https://Site.example/{i}", f"<div><p>Welcome to our site</p><p>Story {i}</p></div><div class=x>v1</div>")
            for i in range(30)]
    rows += [(100, None, "<p>Welcome to our site</p>"), (101, "not a url", None), (102, "https://small.example/", "<p>one</p>"),
             (103, "https://small.example/2", "<p>one</p>"), (None, "https://site.example/x", "<p>" + "long " * 50000 + "</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS template")
    got = {r["page_id"]: r for r in page_text.page_texts(pages).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["text"] == f"Story {i}" for i in range(30))
    assert [got[i]["text"] for i in (100, 101, 102, 103)] == ["Welcome to our site", "", "one", "one"]
    assert got[None]["n_chars"] == 50000 * 5 - 1
    assert page_text.page_texts(pages.limit(0)).count() == 0


def test_copies_of_one_page_are_no_template(spark):
    # Made-up: one page fetched again and again, alone on its site or among others.
    rows = [(i, "https://one.example/", "<p>The only story</p>") for i in range(12)]
    rows += [(100 + i, "https://many.example/", "<p>Welcome</p><div>Often fetched</div>") for i in range(200)]
    rows += [(400 + i, f"https://many.example/{i}", f"<p>Welcome</p><div>Story {i}</div>") for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.page_texts(pages).collect()}
    assert got == {i: "The only story" if i < 100 else "Often fetched" if i < 400 else f"Story {i - 400}" for i in got}
    assert len(got) == len(rows)


def test_a_page_fetched_with_small_changes_is_one_page(spark):
    # Made-up: each fetch of a page differs in a comment, a visitor count or its address.
    rows = [(i, "https://one.example/", f"<!-- {i} --><p>The only story</p>") for i in range(12)]
    rows += [(100 + i, "https://count.example/", f"<p>The only story</p><div>{i} visitors</div>") for i in range(12)]
    rows += [(200 + i, f"https://tagged.example/?from={i}", f"<!-- {i} --><p>The only story</p>") for i in range(12)]
    rows += [(300 + i, f"https://declared.example/{i}", f"<p>Hello {i}</p><article><p>The only story</p></article>") for i in range(12)]
    got = {r["page_id"]: r["text"] for r in
           page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"The only story\n{i - 100} visitors" if 100 <= i < 200 else "The only story" for i, _, _ in rows}


@pytest.mark.parametrize("size", [3, 9, 40])
def test_importance_decides_where_names_say_nothing(spark, size):
    # Made-up sites; no class name tells furniture from content. Checked against importance worked out page by page.
    shown = [[("a1", "Welcome to our site"), ("b7", f"Story {i} of the town"), ("c3", "Read on"), ("b7", "All about it" if i % 2 else f"No {i}"),
              ("d9", f"Note {i % 2}")] for i in range(size)]
    pages = ["".join(f"<div class={c}>{t}</div>" for c, t in page) for page in shown]
    rows = [(i, f"https://site.example/{i}", page) for i, page in enumerate(pages)]
    got = {r["page_id"]: r["text"] for r in
           page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}

    def importance(block):
        return math.log(size / sum(block in page for page in shown)) / math.log(size)

    assert got == {i: "\n".join(t for c, t in page if importance((c, t)) >= page_text.LEAST_IMPORTANCE) for i, page in enumerate(shown)}
    assert not any("Welcome" in text or "Read on" in text for text in got.values())
