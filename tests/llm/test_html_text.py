"""Main text of made-up pages."""

from __future__ import annotations

from querylens.llm.html_text import extract_text, main_text

LONG = "A sentence with enough words to look like the body of an article, and then some more of them. "


def test_article_without_its_surroundings():
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav>"
            f"<script>var a = '</p>';</script><header>Site</header><article><h1>Head &amp; line</h1>"
            f"<p>One\n  <b>two</b>&nbsp;three<p>{LONG}<div class='share-buttons'>Share</div></p>"
            f"<!-- x --><p>End.</p><section id=comments><p>{LONG}</p></section></article>"
            f"<aside>{LONG}</aside><footer>&copy; us</footer></body></html>")
    assert main_text(page) == f"Head & line\nOne two three\n{LONG.strip()}\nEnd."


def test_densest_subtree_without_an_article_element():
    menu = "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(20))
    page = (f"<body><div><ul>{menu}</ul></div><div id=x><h2>Head</h2>" + f"<p>{LONG * 3}</p>" * 4 +
            "<p>Short.</p></div><div>Call us</div></body>")
    assert main_text(page).split("\n") == ["Head", *[(LONG * 3).strip()] * 4, "Short."]


def test_wrappers_named_like_boilerplate_keep_the_article():
    body = "<h1>Head</h1>" + f"<p>{LONG * 3}</p>" * 4
    wanted = "\n".join(["Head", *[(LONG * 3).strip()] * 4])
    for start, end in (("<div class='content has-sidebar'>", "</div>"), ("<div class=no-sidebar><div id=search>", "</div></div>"),
                       ("<form action=/>", "</form>"), ("<form><article>", "</article></form>"), ("<span class=nav-page>", "</span>")):
        assert main_text(f"<body><nav><a href=/>Home</a></nav>{start}{body}{end}<footer>Us</footer></body>") == wanted


def test_a_short_article_beside_long_comments_or_a_long_footer():
    for article in ("<h1>Head</h1><p>Short text.</p>", "<div><h1>Head</h1><p>Short text.</p></div>"):
        for other in ("<div class=comments>{}</div>", "<div id='reader-comments'>{}</div>", "<footer>{}</footer>", "<section class='comment-list'>{}</section>"):
            assert main_text(f"<body>{article}{other.format(f'<p>{LONG}</p>' * 8)}</body>") == "Head\nShort text."


def test_names_that_only_contain_a_word_for_boilerplate():
    page = (f"<body><article><h2 id='related-work'>Related work</h2><section id='navigation-at-sea'><p>{LONG}</p></section>"
            f"<p class='social-history'>History.</p><p>See <a class='nav-link' href=/>this <b>page</b></a> too.</p></article></body>")
    assert main_text(page) == f"Related work\n{LONG.strip()}\nHistory.\nSee this page too."


def test_a_short_section_beside_a_long_one():
    page = f"<body><div><section><h2>One</h2><p>{LONG * 5}</p><p>{LONG * 5}</p></section><section><h2>Two</h2><p>Ok.</p></section></div></body>"
    assert main_text(page).split("\n") == ["One", *[(LONG * 5).strip()] * 2, "Two", "Ok."]


def test_references_are_decoded_before_pieces_are_joined():
    assert main_text("<p>&<b>copy;</b> &copy; &am<!-- -->p; &#x41;</p>") == "&copy; © &amp; A"


def test_dense_text_outside_the_article_element_counts():
    page = f"<body><article><p>{LONG * 3}</p><p>{LONG * 3}</p></article><div><p>{LONG * 4}</p></div></body>"
    assert main_text(page).split("\n") == [(LONG * 3).strip()] * 2 + [(LONG * 4).strip()]


def test_broken_and_odd_markup():
    assert main_text("") == main_text("<p></p>") == main_text("<script>a") == main_text("<!-- never ends") == ""
    assert main_text("just text &lt;3") == "just text <3"
    assert main_text("<article><p>cut off <b>in the mid") == "cut off in the mid"
    assert main_text("<article></div></p>a < b <p title='>'>c</article>") == "a < b\nc"
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<article>" + "<p>x</p>" * 30_000 + "</article>").count("x") == 30_000


def test_pages_table(spark):
    pages = spark.createDataFrame(
        [(1, "u", "<article><p>é🙂</p></article>", "n"), (2, None, None, "n"), (2, None, None, "n")],
        "page_id long, url string, html string, text string")
    got = extract_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(tuple(r)[2:] for r in got.collect()) == [("", 0), ("", 0), ("é🙂", 2)]
    assert extract_text(pages.limit(0)).count() == 0
