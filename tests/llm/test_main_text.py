"""Main text of invented pages."""

import pytest

from meterline.llm.main_text import main_text, read, votes

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header class="top">Head</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad-7">Buy</div>
<div class="content c{0}"><h1>Title {0}</h1><p>One  &amp;
 two<b>!</b><br><p title="a > b">{1}<div class="comments"><div>Nice post</div> more</div><form>Mail <input></form><figure><figcaption>Caption</figcaption></figure><p>End &lt;b&gt;</div>
<div class="side"><p>{2}</p></div><aside>Else</aside><footer>&copy; F</footer></body></html>"""


def test_host_paths(spark):
    long = "word " * 60
    rows = [(i, f"https://A.example:80/{i}", PAGE.format(i, long, "x"), 1) for i in range(5)]
    rows += [(5, "https://a.example/odd", PAGE.format(5, "short", long * 3), 1)]  # its own best container is the sidebar
    rows += [(6, None, None, 1), (7, "b", "", 1), (8, "b", "no markup &am", 1), (9, "http://c.example", "<article>cut &amp; off</ar", 1), (None, "http://c.example", "<nav>only</nav>", 1)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    for i in range(6):
        assert got[i] == f"Title {i}\nOne & two!\n{'short' if i == 5 else long.strip()}\nCaption\nEnd <b>"
    assert (got[6], got[7], got[8], got[9], got[None]) == ("", "", "no markup &am", "cut & off", "")


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


LONG = "word " * 40


@pytest.mark.parametrize("html, want", [
    (f'<article><h1>Title</h1><div class="body"><p>{LONG}</div></article><footer>F</footer>', ["Title", LONG]),
    (f'<article><h1>Title</h1><div class="a"><div class="b"><p>{LONG}</div></div></article>', ["Title", LONG]),
    (f'<article><section class="intro">Lead text</section><section class="more">{LONG}</section></article>', ["Lead text", LONG]),
    (f'<body><div class="post"><div class="intro">Lead text</div><div class="more">{LONG}</div></div><div class="column">Other</div>', ["Lead text", LONG]),
    (f'<body><h1>Title</h1><div class="story">{LONG}</div></body>', ["Title", LONG]),
])
def test_headline_and_sections_around_the_longest_part(html, want):
    (path,) = votes(html)
    assert read(html, path) == read(html, None) == "\n".join(x.strip() for x in want)


@pytest.mark.parametrize("html", [
    f'<body class="no-sidebar"><p>{LONG}</body>',
    f'<body class="search"><article class="related">{LONG}</article></body>',
    f'<div class="content with-sidebar"><p>{LONG}</p><div class="sidebar">Side</div><div id="post-comments">Nice</div></div>',
    f"<html><head><title>T</title><meta charset=utf-8><body><p>{LONG}",
    f"<head><title>T</title><p>{LONG}",
    f"<div><nav>Menu</div><p>{LONG}",
])
def test_labels_and_missing_end_tags_do_not_empty_a_page(html):
    assert read(html, None) == LONG.strip()


def test_custom_elements_forms_around_pages_and_headlines_in_headers():
    words = " ".join(["text"] * 40)
    page = f"""<body><form id=f1><header>Site</header><svg-icon name=x></svg-icon><title-bar></title-bar>
    <article><header><h1>Headline</h1></header><p>{words}</p><form><input>Send</form><select-box></select-box><p>End {words}</p></article></form></body>"""
    assert read(page, None) == f"Headline\n{words}\nEnd {words}"
