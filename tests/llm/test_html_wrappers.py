from cohortflow.llm.html_wrappers import align, article_slots, as_expression, extract_main_text, learn_wrappers, main_texts, read_page

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a><li><a href="/b">B</a></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice">We use cookies</div><aside>Side</aside>
<article><header><h1>Head &amp;amp; line</h1></header><p><b>One</b>two<br>three   four<p>R&eacute;sum&#233;&nbsp;x</p>
<div class="ad">Buy</div><form><p>Name</p></form><blockquote>Quote</blockquote>{more}
<section id="comments"><p>First!</p></section></article><footer>&copy; us</footer>"""
TEXT = "Head &amp; line\n\nOnetwo three four\n\nRésumé x\n\nQuote"


def show(html):
    return as_expression(read_page(html)[0])


def test_repeats_and_options_are_inferred():
    assert show("<ul><li>a<li>b<li>c</ul>") == "<ul>(<li>#</li>)+</ul>"
    assert show("<h2>a</h2><p>b</p><h2>c</h2><p>d</p><p>e</p>") == "(<h2>#</h2>(<p>#</p>)+)+"
    pages = [read_page(h)[0] for h in ("<h1>a</h1><p>b</p>", "<p>c</p>", "<h1>d</h1><pre>x</pre><p>e</p><p>f</p>")]
    wrapper = pages[0]
    for page in pages[1:]:
        wrapper = align(wrapper, page)
    assert as_expression(wrapper) == "(<h1>#</h1>)?(<pre>#</pre>)?(<p>#</p>)+"


def test_hosts_without_article_elements_keep_what_is_not_beside_the_text():
    page = "<div id=header>Top</div><ul><li><a>m</a><li><a>n</a></ul><div id=content><p>Text <a>link</a></p></div><div class='sidebar'>s</div>"
    assert article_slots(read_page(page)[0]) == ["/div/p/#"]


def test_main_text(spark):
    rows = [(n, "https://user@A.example:80/x", PAGE.replace("{more}", f"<p>More {n}</p>" * (n % 3)), "old") for n in range(6)]
    rows += [(10, "http://a.example", None, None), (11, None, "<p>No host</p>", None), (12, None, "", None), (13, "?", "plain < text", None)]
    rows += [(14, "http://deep.example", "<div>" * 3000 + "deep" + "</div>" * 3000, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    for n in range(6):
        assert found[n] == TEXT + f"\n\nMore {n}" * (n % 3)
    assert [found[n] for n in range(10, 15)] == ["", "No host", "", "plain < text", "deep"]
    assert {r.host for r in learn_wrappers(pages).collect()} == {"a.example", "deep.example", ""}


def extracted(spark, *pages, url="http://a.example"):
    rows = spark.createDataFrame([(n, url, html) for n, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(rows).orderBy("page_id").collect()]


def test_pages_without_article_keep_their_text_beside_pages_with_one(spark):
    pages = ["<p>Top 1</p><article><p>New</p></article>", "<div class=content><p>Old</p></div>", "<article></article><p>Bare</p>"]
    for url in ("http://a.example", None):
        assert extracted(spark, *pages, url=url) == ["New", "Old", "Bare"]


def main(html):
    nodes, texts = read_page(html)
    return main_texts(texts, article_slots(nodes))


def test_elements_that_lay_out_the_page_are_entered():
    body = "<nav><p>Menu</p></nav>{}<div class=sidebar><p>Side</p></div><section id=comments><article>First!</article></section>"
    article, plain = "<article><p>Long enough text</p><div class=ad>Buy</div></article>", "<div><p>Long enough text, longer than the rest</p></div>"
    wraps = ["<div class='content-sidebar-wrap'>", "<div class='site has-sidebar'>", "<div class='site has-header'>"]
    for wrap, end in [("<form>", "</form>"), *((w, "</div>") for w in wraps)]:
        assert main(wrap + body.format(article) + end + "<footer>us</footer>")[0] == "Long enough text"
        assert "Buy" not in main(wrap + body.format(article) + end)
        assert main(wrap + body.format(plain) + end + "<footer>us</footer>") == ["Long enough text, longer than the rest"]


def test_elements_beside_the_text_stay_out_however_long():
    long = "Words and words. " * 20
    assert main(f"<article>Short</article><section id=comments><article>{long}</article></section>") == ["Short"]
    assert main(f"<div>Short</div><div class='comments-area'><article>{long}</article></div>") == ["Short"]
    assert main(f"<article></article><div class=ad>{long}</div>") == []
    assert main(f"<div>{long}</div><aside class=related><article>Card</article></aside>") == [long.strip()]


def test_texts_that_all_pages_of_a_host_share_are_left_out(spark):
    page = "<div><p>Read our new terms</p><p>Own text of page {0}</p><p>And more {0}</p></div><div>Made in town</div>"
    pages = [page.format(n) for n in range(12)] + ["<p>Not found</p>"]
    assert extracted(spark, *pages) == [f"Own text of page {n}\n\nAnd more {n}" for n in range(12)] + ["Not found"]


def test_articles_keep_headings_that_all_pages_share(spark):
    recipe = "<article><h2>Ingredients</h2><p>Flour {0}</p><h2>Method</h2><p>Bake {0} minutes</p></article>"
    for pages in (2, 5):
        want = [f"Ingredients\n\nFlour {n}\n\nMethod\n\nBake {n} minutes" for n in range(pages)]
        assert extracted(spark, *[recipe.format(n) for n in range(pages)]) == want


def test_menus_stay_out_however_deep():
    for depth in (50, 98, 99, 120, 3000):
        inner = "<nav><div><p>Menu</p></div></nav><p>text</p><ul class=share><li>Share</ul><p>more</p>"
        assert main(f"<article>{'<div>' * depth}{inner}{'</div>' * depth}<p>end</p></article>") == ["text", "more", "end"]
        assert main(f"{'<div>' * depth}<p>out</p><article><p>in</p></article>{'</div>' * depth}") == ["in"]


def test_links_end_where_they_must():
    assert main("<a name=top><p>First</p><div><a href=/x>open<p>in</div><p>Second</p>")[0] == "First"
    assert main("<div><p><a href=/x>open</div><p>Second</p>")[-1] == "Second"
    assert main("<div><p><a href=/x>One link is a paragraph</a></p><p><a href=/a>Home</a> <a href=/b>News</a></p></div>") == ["One link is a paragraph"]


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0
