"""Main text of hand-written pages; all of them are made up for the test."""

from churnscope.llm.html_text import extract_text, main_text

LONG = "It is one of the things that you have to see for yourself, and this is how it was in the end."


def test_article_without_surroundings():
    page = f"""<!doctype html><html><head><title>T</title><style>p{{a:b}}</style><script>var a="</p>";</script></head>
    <body class=page><header>Site <a href=/>home</a></header><nav><ul><li><a href="/a>b">Menu</a></ul></nav>
    <div class="cookie-notice">We use cookies.</div><!-- <p>gone</p> --><article><header><h1>A &amp; B</h1></header>
    <p><b>First&nbsp;line<br>goes  on.<p>Short.</p><div id=ad-1><p>Buy!</p></div><p>x &lt; y<p class="notice">Read this</p>
    <p>Last.</p><form>Name <input></form><span class="share">Share <span>it</span> now</span> end
    <section class="comments"><p>{LONG}</p></section></article><aside>More</aside><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == "A & B\n\nFirst line goes on.\n\nShort.\n\nx < y\n\nLast.\n\nend"


def test_pages_without_an_article_go_by_their_words():
    page = (f"<div><a href=1>One</a> <a href=2>Two</a></div><div>Title</div><div>{LONG}</div><div>Yes.</div>"
            f"<div>{LONG}</div><div><a>links</a></div><div>Imprint</div><div><a>more links</a></div>")
    assert main_text(page) == f"Title\n\n{LONG}\n\nYes.\n\n{LONG}"


def test_articles_count_inside_marked_wrappers_and_forms():
    article = f"<article><h1>Title</h1><p>{LONG}</p><div class=share>Share</div></article>"
    text = f"Title\n\n{LONG}"
    for start, end in (('<div class="content-sidebar-wrap">', "</div>"), ("<form id=page action=/>", "</form>"),
                       ('<section id="comments-open">', "</section>"), ("<main><div class=has-sidebar>", "</div></main>"),
                       ('<div class="related-layout"><form>', "</form></div>")):
        assert main_text(f"<nav>Menu</nav>{start}<p>Log in</p>{article}<div class=ad>Buy!</div>{end}<p class=ad>Buy!</p>") == text
        assert main_text(f"{start}{article.replace('article', 'main')}<div class=ad>Buy!</div>{end}") == text


def test_articles_of_others_do_not_count():
    others = f"<article><p>{LONG} It is not.</p></article>"
    article = f"<article><p>{LONG}</p><div class=related>{others}</div></article>"
    assert main_text(f"<aside>{others}</aside>{article}<div id=comments>{others}</div><footer>{others}</footer>") == LONG


def test_a_form_around_a_page_without_an_article():
    assert main_text(f"<form><nav>Menu</nav><h1>Title</h1><p>{LONG}</p><p>Yes.</p></form><footer>Imprint</footer>") == (
        f"Title\n\n{LONG}\n\nYes.")
    assert main_text("<form>Name <input> Word <input></form>") == ""
    assert main_text(f"<article>Short.</article><form><p>{LONG}</p></form>") == "Short."


def test_links_inside_an_article():
    page = f"""<article><h2><a href=/1>Title</a></h2><p>{LONG}</p><p>Zebra <a href=/2>xylophone</a> quartz vortex.</p>
    <ul><li><a href=/3>One</a><li><a href=/4>Two</a> |</ul><h3><a href=/5>Three</a></h3><div><a href=/6>Buy shoes!</a></div>
    <p><a name=here>Short.</p><p>See <a href=/7>
                 this</a> too, please.</p><p><a href=/8>{LONG}</a></p><p><a href=/9>More<p>Last.</p></article>"""
    assert main_text(page) == (
        f"Title\n\n{LONG}\n\nZebra xylophone quartz vortex.\n\nShort.\n\nSee this too, please.\n\n{LONG}\n\nLast.")
    table = "<tr><td><a href=/1>Lima</a><td>10 m<tr><td><a href=/2>Rome</a><td>3 m"
    assert main_text(f"<main><table>{table}</table></main>") == "Lima\n\n10 m\n\nRome\n\n3 m"
    assert main_text("<nav>Menu</nav><main><h1>Links</h1><ul><li><a href=/1>One</a></ul></main>") == "Links\n\nOne"
    assert main_text("<main><ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul></main>") == "One\n\nTwo"


def test_silent_elements_end_where_they_should():
    for silent in ('<svg class="x" />', "<math/>", "<svg><path d='M0'/><title>Icon</title></svg >", "<svg/><svg>Icon</svg>",
                   "<!-->", '<i title="5" tall">', "<svg><svg class=menu>", "<title-bar></title-bar>", "<select-one>", "<svg>", "<object data=x>", "<noscript>",
                   "<script data-a='>'>'<p>'</script>", "<style-guide></style-guide><style>p{}</style>"):
        assert main_text(f"<article><p>First.</p>{silent}<p>Last.</p></article>") == "First.\n\nLast.", silent
    assert main_text("<article><p>First.</p><script>'<p>Last.</p>'") == "First."


def test_a_marked_element_around_a_page_without_an_article():
    for name in ("layout sidebar-right", "page has-menu", "subscribe-wall"):
        page = f"<div class='{name}'><nav>Menu</nav><div class=ad>{LONG}</div><h1>Title</h1><p>{LONG}</p><p>Yes.</p></div><footer>Imprint</footer>"
        assert main_text(page) == f"Title\n\n{LONG}\n\nYes."
    assert main_text(f"<div><p>{LONG}</p></div><div class=cookie-notice>{LONG}</div>") == LONG


def test_names_that_only_sound_like_a_mark():
    assert main_text("<article><p class=share-price>It rose by 5 %.<p class=share>Share<p class='big share'>Share</article>") == "It rose by 5 %."


def test_other_languages():
    # Made-up news in Russian and Chinese.
    russian = ("В начале года на реке было мало воды, и в деревне не знали, что с ней делать и как быть.",
               "Но к лету вода вернулась, и на поле снова было много людей, а в доме было тихо и тепло.")
    chinese = ("今年年初河里的水很少，村里的人都不知道该怎么办，也不知道水是不是会回来。他们在家里等着，看着天上的云，说着去年的事，说着地里的米和水。",
               "到了夏天，水回来了，地里的人又多了起来，家里很安静，也很暖和。村里的人说，这是他们等了很久的事，也是今年最好的一天，大家都在地里唱着歌。")
    for first, second in (russian, chinese):
        page = f"<ul><li><a href=1>{first[:4]}</a><li><a href=2>{second[:4]}</a></ul><div>{first}</div><div>{second}</div><div><a href=3>{first}</a></div>"
        assert main_text(page) == f"{first}\n\n{second}"


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "plain text"), (None, "u", "<p>a<"), (3, "u", "<article>" + "<p>x" * 3000)]
    rows = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 text")).collect()
    assert [(r.page_id, r.text) for r in rows] == [(1, ""), (2, ""), (3, "plain text"), (None, "a<"), (3, "\n\n".join("x" * 3000))]
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
