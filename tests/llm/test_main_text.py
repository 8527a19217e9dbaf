import random

from tickwise.llm.main_text import best_stretch, extract, learn_scores, main_text

SCORES = {"": 2.0}


def test_article_without_the_parts_around_it(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>";</script></head>
    <body class="nav"><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>hidden</p> --><div class='cookie notice'><div>We use</div> cookies</div>
    <article><header><h1>Fish &amp; chips&#33;</h1></header><p>One <b>bold</b>ly<br>two
       three<p>Nes<button>x</button>ted<aside>See also</aside> on<ul><li>first</li><li>second</ul><div id="comments"><p>Nice!</p></div>
    <p>a &lt; b</article><footer>&copy; me</footer></body></html>"""
    expected = "Fish & chips!\nOne boldly two three\nNested\non\nfirst\nsecond\na < b"
    rows = [(1, page, "clash"), (2, None, None), (3, "", None), (4, "just text", None), (5, "<p>cut off <a href=", None), (6, "<nav>only</nav>", None)]
    out = extract(spark.createDataFrame([*rows, rows[0]], "page_id INT, html STRING, main_text STRING"))
    assert out.columns == ["page_id", "html", "main_text"]
    assert sorted((r.page_id, r.main_text) for r in out.collect()) == [
        (1, expected), (1, expected), (2, ""), (3, ""), (4, "just text"), (5, "cut off"), (6, "")
    ]


def test_unlabelled_menu_is_cut_by_learnt_scores(spark):
    menu = "<ul>" + "".join(f"<li><a href='/{i}'>Menu entry {i}</a></li>" for i in range(6)) + "</ul>"
    story = "<p>It rained all day and the boats stayed in.</p><p>See <a href='x'>the map</a> for the harbour.</p>"
    rows = [(f"<body>{menu}<article>{story}</article>{menu}</body>",)] * 5 + [(f"<body>{menu}<div>{story}</div>{menu}</body>",)]
    found = {r.main_text for r in extract(spark.createDataFrame(rows, "html STRING")).collect()}
    assert found == {"It rained all day and the boats stayed in.\nSee the map for the harbour."}


def test_labels_never_take_the_article_away():
    assert main_text('<div class="has-sidebar"><div class="content"><article><p>whole text</article></div></div>', SCORES) == "whole text"
    assert main_text('<div class="has-sidebar"><p>whole text</p></div>', SCORES) == "whole text"
    assert main_text('<p class="notice">x<p>text that stays<p>to the end', SCORES) == "text that stays\nto the end"
    assert main_text('<ul><li class="ad">x<li>first item<li>second item</ul>', SCORES) == "first item\nsecond item"


def test_lists_links_and_labelled_sections_of_an_article_stay():
    scores = {"": 5.0, "#item": -2.0, "#link": -3.0, "li": -4.0, "ul": -4.0}
    menu = "<ul>" + "<li><a href='/'>Menu entry</a></li>" * 6 + "</ul>"
    listed = "<ul><li>first point made</li><li>second point</li></ul>"
    page = f"""{menu}<article><h1><a href='x'>Linked headline</a></h1>{listed}<p>one two three four</p>
    <section id="related-work"><p>Others wrote</p></section><p class="share-price">It fell</p><div class="share">Send</div>
    <ul>{'<li>item</li>' * 12}</ul><p><a href='y'>Read the paper</a></p></article>{menu}"""
    assert main_text(page, scores).split("\n") == [
        "Linked headline", "first point made", "second point", "one two three four", "Others wrote", "It fell", *["item"] * 12, "Read the paper"
    ]


def test_very_long_and_broken_pages_end():
    long = "<article>" + "<p>word &amp; word" * 100_000
    assert main_text(long, SCORES).count("\n") == 99_999
    assert main_text("<a '" * 20_000, SCORES) == ""
    assert main_text("<div class=ad>never closed<article><p>text</article>", SCORES) == "text"


def test_best_stretch_equals_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.randint(-3, 3) for _ in range(rng.randint(0, 9))]
        start, end = best_stretch(scores)
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        assert sum(scores[start:end]) == max([0, *sums])


def test_scores_come_from_labelled_pages(spark):
    page = "<body><div><span>out</span></div><article><p>in it are words</p></article></body>"
    scores = learn_scores(spark.createDataFrame([(page,)] * 5, "html STRING"))
    assert scores[""] > 0 and scores["span"] < scores["p"] < 0
    assert learn_scores(spark.createDataFrame([("<p>x",), (None,)], "html STRING")) == {"": 1.0}
    assert extract(spark.createDataFrame([], "html STRING")).collect() == []
