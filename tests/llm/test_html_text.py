"""Main text of made-up pages whose article is known."""

from __future__ import annotations

from cohortstack.llm.html_text import main_text

HEAD = "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body class='single-post sidebar'>"
NAV = '<nav><a href="/x">Menu</a></nav><!-- <p>no</p> --><div class="ad">Buy a very long and loud advert now, and then another one</div>'
TAIL = '<div id="comments-12"><p>A reader writes far more than the author ever did, on and on and on and on</p></div><footer>&copy; x</footer></body></html>'


def test_articles(spark):
    pages = {
        ("http://a.example/1", HEAD + NAV + "<article><h1>Title</h1><p><b>One.<br><p>Two&amp;amp; <i>th</i>ree\n\n four &eacute;&#33;</p></article>" + TAIL): "Title One. Two&amp; three four é!",
        ("https://www.a.example:80/2", HEAD + NAV + "<article><p>Hi</p></article>" + TAIL): "Hi",
        ("http://b.example/1", HEAD + NAV + '<div class="post p12"><div>First part of it</div><p>Second</p></div>' + TAIL): "First part of it Second",
        ("http://b.example/2", HEAD + NAV + '<div class="post p7"><form>Name</form><p>Short</p></div><div class="x">Longer text than the post here</div>' + TAIL): "Short",
        ("http://b.example/3", HEAD + NAV + '<div class="post p9"><p>More text in this one</p></div>' + TAIL): "More text in this one",
        ("c", "plain < text &lt;b> "): "plain < text <b>",
        (None, "<p>a<p>b</div>c"): "a b c",
        (None, "text outside of all elements <div><p>x</p></div>"): "text outside of all elements x",
        ("http://a.example/3", None): "",
        ("http://a.example/4", "<script>x"): "",
        ("http://a.example/5", "<div>" * 3000 + "deep"): "deep",
        ("http://a.example/6", "<a " * 3000): None,
    }
    rows = [(i, url, html, "x") for i, (url, html) in enumerate(pages)]
    found = {r.page_id: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, path string")).collect()}
    for i, ((url, _), text) in enumerate(pages.items()):
        assert found[i].url == url
        assert text is None or found[i].text == text
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_names_around_an_article_do_not_exclude_it(spark):
    text = "The article has several sentences. They go on for a while, longer than all that stands beside them on this page."
    half = len(text) // 2
    beside = '<div class="sidebar"><p>Beside it</p></div>'
    pages = [
        f'<div class="content has-sidebar"><article><p>{text}</p></article>{beside}</div>',
        f'<div class="content has-sidebar"><article><p>Short</p></article>{beside}</div>',
        f'<div class="page no-header"><div class="post"><p>{text}</p></div>{beside}</div>',
        f'<div class="elementor-widget-container"><p>{text}</p></div>{beside}',
        f'<div class="post"><div class="text-widget"><p>{text[:half]}</p></div><div class="text-widget"><p>{text[half:]}</p></div></div>{beside}',
        f'<div class="comments-open"><p>{text}</p></div>',
        f'<div class="post"><p>Short</p></div><div id="comments"><article class="comment"><p>{text}</p></article></div>',
    ]
    rows = [(i, f"http://{i}.example/", HEAD + NAV + page + "</body></html>") for i, page in enumerate(pages)]
    found = dict(main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    split = f"{text[:half].strip()} {text[half:].strip()}"
    assert found == {0: text, 1: "Short", 2: text, 3: text, 4: split, 5: text, 6: "Short"}


def test_introduction_and_ending_around_the_longest_part_stay(spark):
    text = "This part is by far the longest one of the article, and it stands in an element of its own."
    pages = {
        f'<div class="post"><p>Intro</p><div class="entry">{text}</div><p>Closing</p></div>': f"Intro {text} Closing",
        f'<div class="post"><section><p>{text}</p></section><section><p>More</p></section></div>': f"{text} More",
        f'<article><p>Intro</p><div class="social-history"><p>{text[:40]}</p></div><p>{text}</p></article>': f"Intro {text[:40].strip()} {text}",
        f'<div class="post"><p>{text}</p><div class="social-history"><p>Then</p></div></div>': f"{text} Then",
        f'<article><p>{text}</p><div class="share-buttons"><a href="/s">Send it on</a></div><div class="sidebar"><p>Beside it</p></div></article>': text,
    }
    rows = [(i, f"http://{i}.example/", HEAD + NAV + page + TAIL) for i, page in enumerate(pages)]
    found = dict(main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert [found[i] for i in range(len(pages))] == list(pages.values())
