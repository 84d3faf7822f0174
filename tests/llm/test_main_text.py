"""Main text of made-up pages."""

from claimcast.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a>b">Menu</a><li>More</ul></nav>
<article><h1>A  title</h1><p><b>First &amp; <a href="x">linked</a> text,\n with parts.<br><p>Second&nbsp;one, &lt;here&gt;.</p>
<aside>Related</aside><form><p>Sign up, now. It is free, really.</p></form></article>
<div class="comments"><p>I like this text, a lot. Thank you.</p></div><!-- <p>no</p> --><footer>&copy; Us</footer>"""


def test_article_without_surroundings():
    assert main_text(PAGE) == "A title\n\nFirst & linked text, with parts.\n\nSecond one, <here>."


def test_running_text_wins_without_article_tags():
    text = "A long sentence, with clauses, about something. " * 4
    page = f"<div><ul><li><a>One</a><li><a>Two</a></ul></div><div><p>{text}</p><p>{text}</p></div><div>All rights</div>"
    assert main_text(page) == "\n\n".join([text.strip()] * 2)


def test_names_do_not_drop_the_article():
    text = "A long sentence, with clauses, about something. " * 4
    parts = f'<div class="post-header"><h1>The title</h1></div><div class="text"><p>{text}</p><p>{text}</p></div>'
    whole = "\n\n".join(["The title", *[text.strip()] * 2])
    side = '<div class="sidebar"><p>Other pages, and more.</p></div>'
    for page in (f'<body class="no-sidebar">{parts}{side}</body>', f'<body class="sidebar">{parts}{side}</body>',
                 f'<body><div class="page widget">{parts}{side}</div></body>', f'<body><form id="all">{parts}{side}</form></body>',
                 f'<article class="social">{parts}{side}</article>'):
        assert main_text(page) == whole


def test_names_made_of_content_words_stay():
    """Headings, sections and custom elements whose names only look like page parts."""
    text = "A long sentence, with clauses, about something. " * 4
    page = (f'<article><h2 id="social-impact">Impact</h2><p>{text}</p><h2 id="search">Search</h2><p class="ad-hoc">Ad hoc.</p>'
            f'<section class="related-work"><p>Earlier work.</p></section><svg-icon name="x"></svg-icon><title-bar>Bar</title-bar>'
            f'<select-menu></select-menu><svg viewBox="0 0 1 1"/><p>Last.</p><div class="related-posts"><p>Other.</p></div></article>')
    assert main_text(page).split("\n\n") == ["Impact", text.strip(), "Search", "Ad hoc.", "Earlier work.", "Bar", "Last."]


def test_short_blocks_of_an_article_stay():
    text = "A long sentence, with clauses, about something. " * 9
    short = "<ul><li>Salt</li><li>Oil</li></ul><table><tr><td>1</td><td>2</td></tr></table>"
    for tag in ("article", "main"):
        assert main_text(f"<{tag}><p>{text}</p>{short}</{tag}><p>Ad</p>").split("\n\n")[:5] == [text.strip(), "Salt", "Oil", "1", "2"]


def test_unclosed_quotes_and_tags():
    assert main_text("<p>Some text.</p><a " + '"x" ' * 60 + "'") == "Some text."
    assert main_text('<p class="x>Some text.</p>') == "Some text."


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "", "x"), (3, "u", "<p", "x"), (4, "u", "plain & text", "x"), (4, "u", "plain & text", "x")],
                                  "page_id long, url string, html string, text string")
    rows = sorted(tuple(r) for r in extract_main_text(pages).collect() if r.page_id != 3)
    assert rows == [(1, None, "", 0), (2, "u", "", 0), (4, "u", "plain & text", 12), (4, "u", "plain & text", 12)]
    assert extract_main_text(pages.filter("page_id < 0")).count() == 0
