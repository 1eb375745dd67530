from marquee.llm.extract import extract_texts, find_template, main_text, parse

# Made-up pages of one site.
PAGE = """<html><head><title>T{n}</title><style>p{{}}</style></head><body><header>Site</header>
<nav><ul><li>Menu {n}<li>More</ul></nav><div class="ad">Buy {n}!</div><article><h1>Story &amp; {n}</h1>
<p><b>Opening {n}<br>line<p>Second&nbsp;paragraph <i>of {n}</i>.</p><p>Read our other stories</p>{more}</article>
<div id="comments"><p>Reader {n} says</p></div><form><p>Mail</p></form><footer>&copy; {n}</footer></body>"""


def expected(n, fixed):
    return "\n".join([f"Story & {n}", f"Opening {n} line", f"Second paragraph of {n}."]
                     + ["Read our other stories"] * fixed)


def test_pages_of_one_host_share_a_template(spark):
    rows = [(n, "http://a.example/" + str(n), PAGE.format(n=n, more=""), 1) for n in range(8)]
    rows += [(20, "http://b.example/", PAGE.format(n=20, more=""), 1), (21, "http://b.example/2", None, 1),
             (22, None, "", 1), (23, "c", "just text", 1), (24, "http://d.example/", "<p>a<p>b <script>x()</script>c", 1)]
    rows += [(30 + k, "http://e.example/" + str(k), PAGE.format(n="copy", more=""), 1) for k in range(5)]
    rows += [(None, "http://b.example/", PAGE.format(n=20, more=""), 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = sorted(((r["page_id"], r["text"]) for r in extract_texts(df).collect()), key=str)
    want = [(n, expected(n, 0)) for n in range(8)] + [(20, expected(20, 1)), (21, ""), (22, ""), (23, "just text"),
                                                      (24, "a\nb c"), (None, expected(20, 1))]
    want += [(30 + k, expected("copy", 1)) for k in range(5)]
    assert got == sorted(want, key=str)
    assert extract_texts(df.limit(0)).collect() == []


def test_long_page_and_deep_nesting():
    assert main_text(parse("<div>" * 3000 + "deep")) == "deep"
    many = "".join(f"<p>line {k}</p>" for k in range(20000))
    assert main_text(parse(f"<article>{many}</article>")).count("\n") == 19999


def test_all_parts_of_an_article_are_kept():
    long, short = "Long part. " * 20, "Short part."
    assert main_text(parse(f"<article><h1>Title</h1><div><p>{long}</div></article>")) == f"Title\n{long.strip()}"
    parts = f"<section><p>{long}</section><section><p>{short}</section>"
    for page in (f"<article>{parts}</article>", f"<div><div>{parts}</div></div>", f"<main>{parts}</main><div>Next</div>",
                 f"<article><p>{long}</article><article><p>{short}</article>"):
        assert main_text(parse(page)) == f"{long.strip()}\n{short}"
    assert main_text(parse(f"<h1>Title</h1><div><article>{long}</article></div>")) == f"Title\n{long.strip()}"


def test_names_do_not_hide_the_article():
    for name in ("content-sidebar-wrap", "elementor-widget-container", "widget", "related", "sidebar"):
        assert main_text(parse(f'<div class="{name}"><article><p>Text</article></div>')) == "Text"
    for name in ("content-sidebar-wrap", "elementor-widget-container"):
        assert main_text(parse(f'<div class="{name}"><p>Text</div>')) == "Text"
    page = '<article><p>Text<section id="side-effects"><h2 id="related-work">A</h2>b</section><section id="search">c</section></article>'
    assert main_text(parse(page)) == "Text\nA\nb\nc"
    assert main_text(parse(f'<form id="page">{page}</form>')) == "Text\nA\nb\nc"


def test_parts_named_as_boilerplate_are_left_out():
    for name in ("ad", "site-footer", "big cookie-banner", "related-posts", "comments-area", "widget_12", "Main-Menu"):
        assert main_text(parse(f'<p>Text</p><div class="{name}">More<article>other</article></div>'
                               if "comments" in name else f'<p>Text</p><div class="{name}">More</div>')) == "Text"


def texts_of(pages):
    trees = [parse(page) for page in pages]
    find_template(trees)
    return [main_text(tree) for tree in trees]


def story(n, lines=3):
    """A made-up page with neutral names whose template says two things."""
    body = "".join(f"<p>Line {k} of {n}" for k in range(lines))
    return f"<div><p>Our magazine</p></div><div>{body}<p>Read our other stories</p></div>"


def test_pages_of_another_layout_do_not_hide_the_template():
    home = "<h1>Welcome</h1><ul><li>One<li>Two</ul><p>All our news</p>"
    want = ["\n".join(f"Line {k} of {n}" for k in range(3 + n % 3)) for n in range(8)]
    stories = [story(n, 3 + n % 3) for n in range(8)]
    for at in (0, 4, 8):
        got = texts_of(stories[:at] + [home] + stories[at:])
        assert got.pop(at) == "Welcome\nOne\nTwo\nAll our news"
        assert got == want


def test_template_is_marked_in_copies_and_short_pages():
    pages = [story(n) for n in range(6)] + [story(0), story(5), story("x", 1), story("x", 1)]
    got = texts_of(pages)
    assert got[6] == got[0] == "Line 0 of 0\nLine 1 of 0\nLine 2 of 0"
    assert got[7] == got[5] and got[8] == got[9] == "Line 0 of x"


def test_repeated_words_within_sentences_and_few_headings_stay():
    pages = [f"<p>Page {n} is <b>new</b> today</p><p>More {n}</p>" + "<h2>Sources</h2>" * (n < 4)
             + f"<h2>Part {n}</h2><p>End {n}</p>" for n in range(12)]
    got = texts_of(pages)
    assert got[0] == "Page 0 is new today\nMore 0\nSources\nPart 0\nEnd 0"


def test_a_passage_that_some_articles_share_stays():
    pages = ["<article>" + "".join(f"<p>Line {k} of {n}</p>" for k in range(n)) + "<p>Shared passage</p>" * (n % 3 == 0)
             + f"<p>End of {n}</p></article>" for n in range(4, 20)]
    assert [n for n, text in enumerate(texts_of(pages), 4) if "Shared passage" in text] == [6, 9, 12, 15, 18]


def test_headings_that_articles_share_stay_before_their_text():
    pages = [f"<article><h1>Dish {n}</h1><h2>Ingredients</h2><ul><li>Item {n}<li>Spice {n}</ul><div><h2>Method</h2></div>"
             f"<p>Cook {n}<p>Serve {n}</p><h3>Our newest recipes</h3><p>See the front page</p></article>" for n in range(8)]
    want = [f"Dish {n}\nIngredients\nItem {n}\nSpice {n}\nMethod\nCook {n}\nServe {n}" for n in range(8)]
    assert texts_of(pages) == want


def test_places_are_matched_by_what_is_below_them():
    """Some pages have a box before the article; their containers have the same tags."""
    def page(n):
        box = f"<div><ul><li>Offer {n}</ul></div>" * (n % 2)
        return f"{box}<div><h2>Part {n}</h2><p>Line {n}</p><div><p>Printed in our magazine</p></div></div>"

    got = texts_of([page(n) for n in range(12)])
    assert got == [f"Offer {n}\n" * (n % 2) + f"Part {n}\nLine {n}" for n in range(12)]


def test_thousands_of_mixed_siblings():
    pages = ["<p>Our magazine</p>" + "".join(f"<{tag}>{n} {k}</{tag}>" for k, tag in enumerate(
        "p" if (k * (n + 3)) % 7 else "h3" for k in range(2000))) for n in range(5)]
    assert [text.count("\n") for text in texts_of(pages)] == [1999] * 5
