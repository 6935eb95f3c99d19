"""URL filters and main-text extraction on small rows. All addresses and pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from keyedflow.llm import html_text, url_filter
from keyedflow.llm.url_filter import Rule

RULES = [Rule("allow", "org"), Rule("block", "site.org", "/es/"), Rule("block", "com", "/de/"), Rule("allow", "site.com", "/de/a")]


@pytest.fixture(scope="module")
def weights(spark):
    rows = [(f"https://{word}{k}.test/p/{k}", word == "pills") for word in ("pills", "garden") for k in range(12)]
    return url_filter.train(spark.createDataFrame(rows + [("https://x.test/", None)], "url string, blocked boolean"))


def test_rules_and_model_judge_urls(spark, weights):
    urls = ["HTTP://WWW.Site.ORG/es/1?x#y", "https://site.org?q=/es/", "http://a.com/de/x", "https://m.site.com/de/a1",
            "https://notsite.org/es/", "https://cheap-pills.test/p/1", "https://my-garden.test/p/2", None, "no address", "://", ""]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, RULES, weights).collect()}
    assert got[0] == ("www.site.org", "/es/1", "site.org/es/", "block")
    assert got[1][:3] == ("site.org", "", None)
    assert got[2] == ("a.com", "/de/x", "com/de/", "block")
    assert got[3] == ("m.site.com", "/de/a1", "site.com/de/a", "allow")
    assert got[4] == ("notsite.org", "/es/", "org/", "allow")
    assert got[5][2:] == (None, "block") and got[6][2:] == (None, "allow")
    assert {got[i][:3] for i in (7, 8, 9, 10)} == {("", "", None)}


def test_url_filter_runs_without_python(spark, weights):
    pages = spark.createDataFrame([(1, "https://a.test/")], "page_id long, url string")
    plan = url_filter.judge(pages, RULES, weights)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_training_without_rows(spark):
    assert set(url_filter.train(spark.createDataFrame([], "url string, blocked boolean"))) == {0.0}


PAGE = """<!doctype html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>no";</script></head>
<body><div id="cookie-notice">We use cookies on this site, accept them all.</div><header>Site name</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="wrap-{n}"><div class="story">
<h1>Title &amp; {n}</h1><p>First <b>bo</b>ld   paragraph, long enough to count as prose.
<p>Second&nbsp;one<br>with a break, also long enough.</p><form><label>Mail</label></form>
<div class="ad">Buy now</div><!-- no --><p>Third &lt;tag&gt;.</p></div>
<aside>More stories that you may like</aside><div class="comments"><p>A very long comment by a reader, {long}</p></div></div>
<footer>Imprint</footer>"""


def test_main_text(spark):
    page = lambda n: PAGE.format(n=n, long="who goes on and on " * 30)
    rows = [(i, f"https://news.test/{i}", page(i)) for i in range(5)]
    rows += [(5, "https://news.test/5", "<p>Just this"), (6, None, page(6)), (7, "x", None), (8, "https://e.test", ""),
             (9, "https://e.test/2", "plain   text &eacute;"), (10, "https://e.test/3", "<div></p></b><<a<p>< 3")]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, path string, host string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    for i in (0, 1, 2, 3, 4, 6):
        assert got[i] == (f"Title & {i} First bold paragraph, long enough to count as prose. "
                          "Second one with a break, also long enough. Third <tag>.")
    assert got[5] == "Just this" and got[7] == got[8] == "" and got[9] == "plain text é" and len(got) == 11
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_pages_of_a_host_follow_its_common_path(spark):
    """One page's long sidebar would win on that page alone."""
    usual = '<div class="side"><p>short</p></div><div class="text"><p>' + "a usual sentence of prose. " * 9 + "</p></div>"
    odd = '<div class="side"><p>' + "a long list of other things. " * 20 + '</p></div><div class="text"><p>Brief.</p></div>'
    pages = spark.createDataFrame([(i, "https://h.test/", odd if i == 3 else usual) for i in range(7)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert got[3] == "Brief."


def test_end_of_article_header_is_kept():
    page = html_text.Page("<header>Site</header><article><header><h1>Title</h1></header><p>Text.</p></article>")
    assert page.text(None) == "Title Text."


PROSE = "A sentence of the article that is long enough. "
COMMENTS = f'<div id="comments"><h2>Replies</h2><article class="comment"><p>{"I disagree with this. " * 40}</p></article></div>'


@pytest.mark.parametrize("source, text", [
    (f'<div class="has-sidebar"><article><h1>T</h1><p>{PROSE}</p></article><div class="sidebar">More</div></div>', f"T {PROSE}"),
    (f'<div class="sidebar-layout"><article><p>{PROSE}</p></article></div>', PROSE),
    (f'<form id="aspnetForm"><nav>Home</nav><div class="navbar-page"><div><h1>T</h1><p>{PROSE}</p></div></div></form>', f"T {PROSE}"),
    (f'<form><div class="text"><p>{PROSE}</p></div></form><footer>Imprint</footer>', PROSE),
    (f'<article><section id="discussion"><h2>Discussion</h2><p>{PROSE}</p></section></article>', f"Discussion {PROSE}"),
    (f'<article><p>{PROSE}</p><h2 id="search-and-rescue">Search and rescue</h2></article>', f"{PROSE}Search and rescue"),
    (f"<main><article><h1>T</h1><p>Short.</p></article>{COMMENTS}</main>", "T Short."),
    (f'<form><main><article class="comments-open"><h1>T</h1><p>Short.</p></article>{COMMENTS}</main></form>', "T Short."),
])
def test_names_around_and_within_an_article_do_not_hide_it(source, text):
    assert html_text.Page(source).text(None) == text.strip()


@pytest.mark.parametrize("icon", ['<svg-icon name="a"></svg-icon>', "<svg/>", '<svg viewBox="0 0 1 1" />', "<title-bar></title-bar>",
                                  '<svg aria-label="a > b"/>', "<math />", "<svg><path d='M0'/><text>no</text></svg>"])
def test_text_after_an_icon_is_kept(icon):
    assert html_text.Page(f"<article><p>Before {icon}after.</p><p>End.</p></article>").text(None).split() == ["Before", "after.", "End."]


def test_title_and_lead_beside_the_longest_block_are_kept(spark):
    def page(lead, teaser="<a>Other news</a>"):
        return (f'<div class="left">{teaser}</div><div class="post"><h1>Title</h1>{lead}<div class="entry"><p>{PROSE * 9}</p></div>'
                f'<div class="end"><p>Ends.</p></div></div>')

    lead = '<div class="lead"><p>What this is about, in one sentence.</p></div>'
    sources = [page(lead), page(""), page(lead, "<p>Prose of another article, told in short.</p>"),
               f'<div class="entry"><p>{PROSE * 9}</p></div>', f'<div><div class="a"><h1>Title</h1>{PROSE * 9}</div><div class="b"><p>{PROSE}</p></div></div>']
    pages = spark.createDataFrame([(i, f"https://h{max(i - 2, 0)}.test/", source) for i, source in enumerate(sources)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert got[0] == got[2] == f"Title What this is about, in one sentence. {PROSE * 9}Ends."
    assert got[1] == f"Title {PROSE * 9}Ends." and got[3] == (PROSE * 9).strip() and got[4] == f"Title {PROSE * 10}".strip()


def test_captions_and_formulas_are_kept():
    formula = ('<math><semantics><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></mrow>'
               '<annotation encoding="application/x-tex">x^2=4</annotation></semantics></math>')
    page = f'<article><p>If {formula}, then</p><figure><img src="a.png"><figcaption>Figure 1: A curve.</figcaption></figure></article>'
    assert html_text.Page(page).text(None) == "If x2=4, then Figure 1: A curve."


@pytest.mark.parametrize("header", ['div class="entry-header"', 'div class="page-header"', 'header class="post-header"'])
def test_title_in_a_header_block_is_kept_without_an_article_element(header):
    end = header.split()[0]
    page = (f'<div class="site-header"><h2>Daily News</h2></div><div class="post"><{header}><h1>Title</h1></{end}>'
            f'<div class="entry"><p>{PROSE * 3}</p></div></div>')
    assert html_text.Page(page).text(None) == f"Title {PROSE * 3}".strip()


@pytest.mark.parametrize("name, kept", [
    ("discussion", True), ("related-work", True), ("social-history", True), ("search-result", True),
    ("related-posts", False), ("comments", False), ("ad ad-300x250", False), ("newsletterSignup", False), ("share-buttons", False),
])
def test_only_whole_names_remove_parts_of_an_article(name, kept):
    page = f'<article><h1>T</h1><p>{PROSE}</p><div class="{name}"><p>Part.</p></div></article>'
    assert html_text.Page(page).text(None) == f"T {PROSE}{'Part.' if kept else ''}".strip()


@pytest.mark.parametrize("markup", [
    "<a title=Bob's>", '<img alt="a 5" disc" src=x>', "<!-->", "<!--->", "<!-- a > b --!>", '<i data-role="navigation">', "</ >", "<b =>",
    '<a href="x"title="y">', "<a href=/x/>", "<script a='>'>var a = '<p>no</p>'</script >", '<img alt="a > b"/>',
])
def test_tags_are_read_as_browsers_do(markup):
    page = f"<article><p>It {markup} isn't here.</p><p>Isn't it?</p></article>"
    assert html_text.Page(page).text(None) == "It isn't here. Isn't it?"


@pytest.mark.parametrize("part, end", [
    ("<font>a ", ""), ("<div>a ", ""), ('<div class="ad">a ', ""), ("<b>a<div>", "</b>" * 30_000), ("<p>a<i>", "</div>" * 30_000),
    ("<a b='", ""), ("<a ", ""), ("<!-", ""), ("<svg ", ""), ("<script", ""), ("<a =", ""),
])
def test_time_grows_with_the_length_of_a_page(part, end):
    def seconds(count):
        start = time.process_time()
        page = html_text.Page(part * count + end)
        page.text(page.path_of(page.best()[1]))
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 5
