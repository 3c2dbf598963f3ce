"""URL verdicts and main texts of made-up pages."""

from __future__ import annotations

import re
from html import unescape

import pytest

from tillroll.llm.extraction import extract_main_text, page_main_text
from tillroll.llm.html_blocks import text_blocks
from tillroll.llm.urls import judge_urls, page_url_verdicts

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}


def test_rules_hosts_and_paths(spark):
    urls = [
        ("HTTP://WWW.Example.NET/en/A?x=/b#c", "www.example.net", "/en/A", "example.net/en/", "allow"),
        ("http://example.net/EN/a", "example.net", "/EN/a", "net/", "block"),
        ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
        ("http://m.example.com/de/1", "m.example.com", "/de/1", "example.com/de/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://?q://x", "", "", None, "allow"),
        ("no-scheme/net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("ftp://é.org/\n/x", "é.org", "/\n/x", None, "allow"),
        ("http://deep.org" + "/a" * 3000, "deep.org", "/a" * 3000, None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u[0], "x", 5) for i, u in enumerate(urls)], "page_id long, url string, host string, n int")
    got = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [u[1:] for u in urls]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_block_bad_branches_only(spark):
    urls = [f"http://big-casino.org/p/{i}" for i in range(30)]
    urls += [f"http://news.org/story/{i}-{'casino' if i % 9 == 0 else 'town'}" for i in range(60)]
    urls += [f"http://news.org/ads/{i}-town" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: (r.verdict, r.template) for r in judge_urls(pages, {}).collect()}
    assert {got[u] for u in urls[:30]} == {("block", "p/*")}
    assert {got[u] for u in urls[30:90]} == {("allow", "story/*")}
    assert {got[u] for u in urls[90:]} == {("block", "ads/*")}


@pytest.mark.parametrize("above", ["", "a/b/c/d/e/f/g/h/i/"])
def test_small_bad_sections_are_told_apart_at_any_depth(spark, above):
    names = ["casino", *(f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(39))]
    urls = [f"http://many.org/{above}{name}/{i}" for name in names for i in range(25)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = {urls[r.page_id] for r in judge_urls(pages, {}).where("verdict = 'block'").collect()}
    assert blocked == {u for u in urls if "casino" in u}


def test_every_page_is_judged(spark, sf001):
    rows = page_url_verdicts(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    bad = [r for r in rows if re.search("casino|bets|pills|spam|adult", r.host) and r.rule is None]
    assert bad and {r.verdict for r in bad} == {"block"}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>x="</p>"</script></head><body class="ad-free">
<header>Top</header><nav><ul><li><a href="/a">Menu</a></ul></nav><div class="notice">Note</div><!-- <p>gone</p> -->
<div class="story-%d"><h1>Head &amp; line</h1><p><b>One<i>two</i>  three<br>four<p title="a>b">Five &lt;six&gt;<ul><li>a<li>b</ul></div>
<form>Send <input></form><section id="comments"><p>%s</p></section><footer>&copy; x</footer></body></html>"""


def test_blocks_of_a_page_with_unclosed_tags():
    texts = [b.text for b in text_blocks(PAGE % (1, "reader"))]
    assert texts == ["Head & line", "Onetwo three four", "Five <six>", "a", "b"]


@pytest.mark.parametrize("html,text", [(None, ""), ("", ""), ("plain  &amp text", "plain & text"), ("<p>a<p", "a"), ("<", "<")])
def test_odd_html(html, text):
    assert "\n".join(b.text for b in text_blocks(html)) == text


@pytest.mark.parametrize("start", ['div class="content no-sidebar"', 'main class="has-banner"', 'div id="page-with-menu"', 'div class="sidebar"'])
def test_names_that_do_not_mark_a_part_to_leave_out(start):
    page = f"<body><{start}><h1>Head</h1><p>The story.</p><div class='left-sidebar'>Aside</div></{start.split()[0]}><div class='ad'>Buy</div></body>"
    assert [b.text for b in text_blocks(page)] == ["Head", "The story."]


def test_host_votes_decide(spark):
    rows = [(i, "http://a.org/x", PAGE % (i, "long comment " * 50)) for i in range(20)]
    # The page alone would take both parts; the host's votes say which is the article, as it holds most of the text.
    outside = "<body><div class='story-7'><p>" + "Story text. " * 40 + "</p></div><div class='box'><p>" + "Other text. " * 30 + "</p></div></body>"
    rows += [(20, "http://a.org/y", f"<html>{outside}</html>"), (21, None, None), (22, "http://b.org", "<b>only</b>"), (20, "http://a.org/y", None)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect())
    story = "Head & line\nOnetwo three four\nFive <six>\na\nb"
    assert got == [*((i, story, len(story)) for i in range(20)), (20, "", 0), (20, ("Story text. " * 40).strip(), 479), (21, "", 0), (22, "only", 4)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_title_outside_the_body_is_kept(spark):
    page = "<body><div><article><h1>A title of the page</h1><div class='body'><p>" + "Long text. " * 400 + "</p></div></article></div></body>"
    pages = spark.createDataFrame([(i, "http://a.org/x", page) for i in range(3)], "page_id long, url string, html string")
    assert {r.text for r in extract_main_text(pages).collect()} == {"A title of the page\n" + ("Long text. " * 400).strip()}


def article(i, words=60):
    """A made-up article whose sentences no other page has."""
    return "".join(f"<p>{' '.join(f'word{i}x{j}x{k}' for k in range(words))}.</p>" for j in range(3))


def plain(html):
    return "\n".join(re.findall("<(?:p|h1)>(.*?)</(?:p|h1)>", html))


CLUTTER = "<div class='site-footer-wrap'>All about us.</div><div class='x'><p>Popular this week</p></div><div>Copyright 2020 Example Ltd.</div>"


def texts_of(spark, html, host="a.org"):
    pages = spark.createDataFrame([(i, f"http://{host}/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(pages).orderBy("page_id").collect()]


def test_what_the_pages_of_a_host_repeat_is_left_out(spark):
    inner = [f"<h1>Title {i}</h1>{article(i)}" for i in range(12)]
    wrapped = [f"<body>{CLUTTER}<div class='content'>{text}</div>{CLUTTER}</body>" for text in inner]
    assert texts_of(spark, wrapped) == [plain(text) for text in inner]
    bare = [f"<body>{CLUTTER}{text}{CLUTTER}</body>" for text in inner]
    assert texts_of(spark, bare) == [plain(text) for text in inner]


def test_every_layout_of_a_host_gives_its_article(spark):
    inner = [article(i) for i in range(230)]
    html = [f"<body><div class='content'>{text}</div></body>" for text in inner]
    # One page in 230 has another layout, with a short note where the others have their article.
    html[7] = f"<body><div class='story'>{inner[7]}</div><div class='content'><p>Read more soon.</p></div></body>"
    html[8] = f"<body><form action='/'><div class='page'>{inner[8]}</div><select><option>A</select></form></body>"
    texts = texts_of(spark, html)
    assert inner[7] and texts[7].startswith(plain(inner[7]))
    assert texts[:7] + texts[8:] == [plain(text) for text in inner[:7] + inner[8:]]


def test_copies_of_a_page_keep_their_text(spark):
    page = f"<body><div class='content'>{article(1)}<ul><li>One point</li></ul></div></body>"
    assert set(texts_of(spark, [page] * 9 + ["<body><p>Other</p></body>"])) == {plain(article(1)) + "\nOne point", "Other"}


@pytest.mark.parametrize("piece", ["<div></p>x", "<div class='ad'>x", "<p>x<li>", "<form>x</div>", "<a <b", "</div></form>"])
def test_long_malformed_pages_take_linear_time(piece):
    text_blocks(piece * 100_000)


def test_articles_of_the_page_table(spark, sf001):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    for r in page_main_text(spark, sf001).collect():
        article = re.search("<article>(.*?)(</article>|$)", html[r.page_id], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("</?b>", "", article.replace("<br>", " ")))
        assert r.text == "\n".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))
