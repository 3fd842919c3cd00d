"""Main text of hand-made pages, URL rules by hand, and learned URL verdicts on a clear-cut set."""

from __future__ import annotations

from pyspark.sql import functions as F

from legible.llm import main_text, queries, urls

PAGE = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{}</style></head><body class="home">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu, one.</a></ul></nav><div class="cookie-notice">We use cookies.</div>
%s<aside>More, of this.</aside><section id="comments"><p>First! I, too, think so, and so on.</p></section>
<footer>&copy; me</footer><script>var p = "</p><p>no";</script></body></html>"""
BODY = """<h1>A  title</h1><p>One, two,\n three&nbsp;&eacute;. <b>Bold</b>er<br>next<p>Short.<!-- > no --><form><input>Name</form>
<ul><li>first, item<li>second</ul>"""
TEXT = "A title\nOne, two, three é. Bolder next\nShort.\nfirst, item\nsecond"


def test_main_text():
    assert main_text.main_text(PAGE % f"<article>{BODY}</article>") == TEXT
    assert main_text.main_text(PAGE % f"<div class='story'>{BODY}</div>") == TEXT
    assert main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""
    assert main_text.main_text("plain < text &lt;b&gt;") == "plain < text <b>"
    assert main_text.main_text("<article><p>cut, off</p") == "cut, off"


def test_names_only_weigh():
    # Made-up pages that call the article's surroundings by misleading names, with and without an article element.
    for body in (f"<article>{BODY}</article>", f"<div class='story'>{BODY}</div>"):
        for wrapper in ("div class='content-sidebar-wrap'", "div id=main-menu-page", "form action='/'", "div class='has-sidebar'><div class='ad-free'"):
            closing = "</div>" * 2 if wrapper.count("<") else f"</{wrapper.split()[0]}>"
            assert main_text.main_text(PAGE % f"<{wrapper}>{body}{closing}") == TEXT, wrapper
        whole = PAGE.replace('<body class="home">', '<body class="home"><form>').replace("</body>", "</form></body>")
        assert main_text.main_text(whole % body) == TEXT


def test_menus_lose_to_short_articles():
    entry = "<li><a href='/x'>A long entry of a menu, which tells much more than the article does, and goes on.</a>"
    for list_of_links in (f"<ul>{entry * 5}</ul>", f"<div class='menu'><p>{entry * 5}</div>"):
        assert main_text.main_text(PAGE % f"{list_of_links}<article><h1>New</h1><p>Short one.</article>") == "New\nShort one."
    links = "<ul><li><a href='/1'>See this, too</a><li><a href='/2'>And that</a></ul>"
    assert main_text.main_text(PAGE % f"<article><p>Some text, with a <a href='/'>link</a>.</p>{links}</article>") == "Some text, with a link."


def test_long_comments_are_no_article():
    comments = "<div class='comments'>" + "<div><p>I think, as others do, that this is right; but, well, who knows?</p></div>" * 30 + "</div>"
    assert main_text.main_text(PAGE % f"<div><p>A short story, told well.</p></div>{comments}") == "A short story, told well."


def test_main_text_column(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "<p>x" * 20_000)], "page_id int, html string")
    got = {r.page_id: r.t for r in df.select("page_id", main_text.extract(F.col("html")).alias("t")).collect()}
    assert got == {1: "", 2: "", 3: "\n".join("x" * 20_000)}


def test_rules_and_parts(spark):
    cases = [
        ("HTTP://WWW.Example.ORG/es/a?b#c", "www.example.org", "/es/a", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://a.com/fr/x", "a.com", "/fr/x", "com/fr/", "allow"),
        ("http://a.com/fr", "a.com", "/fr", None, None),
        ("http://a.org?x=/es/", "a.org", "", None, None),
        ("//a.org/x", "", "", None, None),
        (None, "", "", None, None),
        ("", "", "", None, None),
    ]
    df = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(cases)], "page_id int, url string, rule string")
    for row in urls.judge(df, queries.URL_RULES).collect():
        _, host, path, rule, verdict = cases[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")
    assert urls.judge(df.limit(0), queries.URL_RULES).count() == 0


def test_trees_learn_how_urls_are_written(spark):
    # Made-up URLs: those to block have many parameters and digits.
    bad = [(f"http://x{i}.net/{i * 7919}/{i}?a={i}&b={i}&c=1", 1) for i in range(300)]
    good = [(f"http://site{i % 9}.net/news/story-{'abcdefghij'[i % 10]}", 0) for i in range(300)]
    rows = spark.createDataFrame(bad + good, "url string, label int")
    rows = rows.withColumns({"host": urls.host(F.col("url")), "path": urls.path(F.col("url"))})
    held = F.crc32("url") % 3 == 0
    scored = urls.block_probability(rows.filter(held), rows.filter(~held))
    right = scored.filter((F.col("block_score") >= 0.5) == (F.col("label") == 1)).count()
    assert right >= 0.95 * scored.count()
    plan = scored._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
