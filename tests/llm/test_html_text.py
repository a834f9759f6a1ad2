"""Main text of small pages made up for the test."""

from cadenza.llm.html_text import extract_text, labelled_tree, main_text

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Head &amp; tail</h1><p>First   <b>bold</b>
line.<p>Second<br>part&nbsp;here.</p><script>var a="</p>";</script><aside>See also</aside>
<section id="comments"><p>Nice!</p></section></article>
<form><label>Mail</label><input></form><footer>&copy; me</footer>"""


def test_article_without_furniture():
    assert main_text(PAGE, labelled_tree()) == "Head & tail\nFirst bold line.\nSecond part here."


def test_page_without_article_element():
    text = "A paragraph of the story that has quite a few words in it, as paragraphs do in stories."
    page = f"<body><ul><li><a>One</a></li><li><a>Two</a></li></ul><div><p>{text}</p><p>{text}</p></div><div class='footer'>end</div>"
    assert main_text(page, labelled_tree()) == f"{text}\n{text}"


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "<p", 5), (4, "plain" * 50000, None)], "page_id long, html string, n_chars int")
    got = {r.page_id: r for r in extract_text(pages).collect()}
    assert [got[i].text for i in (1, 2)] == ["", ""] and got[4].n_chars == 250000


TEXT = "A paragraph of the story that has quite a few words in it, as paragraphs do in stories."


def test_wrappers_are_judged_by_what_they_hold():
    tree = labelled_tree()
    story = f"<article><h1>Title</h1><p>{TEXT}</p><p>{TEXT}</p></article>"
    expected = f"Title\n{TEXT}\n{TEXT}"
    assert main_text(f"<body><form id=page><nav><a href=/>Home</a></nav>{story}</form></body>", tree) == expected
    assert main_text(f"<div class='content with-sidebar'>{story}<div class=sidebar>Latest news</div></div>", tree) == expected
    assert main_text(f"<table><tr><td class=nav><a>Home</a><td>{story}</table>", tree) == expected
    thread = "".join(f"<p>{TEXT} I say.</p>" for _ in range(9))
    assert main_text(f"{story}<div class=comments>{thread}</div><form>Search <button>Go</button></form>", tree) == expected


def test_link_lists_inside_the_article_go():
    links = "".join(f"<li><a href=/{i}>Story number {i}</a>" for i in range(5))
    page = f"<article><h1>Title</h1><p>{TEXT}</p><ul>{links}</ul><p>{TEXT}</p></article>"
    assert main_text(page, labelled_tree()) == f"Title\n{TEXT}\n{TEXT}"


def test_unclosed_tags_take_linear_time(spark):
    import time

    start = time.perf_counter()
    main_text("<b><div><i>x</u></td>" * 50_000, labelled_tree())
    assert time.perf_counter() - start < 30
    pages = spark.createDataFrame([(1, "<p>one"), (1, "<p>one")], "page_id long, html string")
    assert extract_text(pages).count() == 2 and extract_text(pages.limit(0)).count() == 0
