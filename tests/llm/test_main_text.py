"""Main-text extraction: page trees by hand, and held-out accuracy on layouts whose main text is known."""

import random
from collections import Counter

import pytest

from railspark.llm import main_text
from railspark.llm.dom import Page, consistent
from railspark.llm.layouts import MARKER, Layout

PAGES = "page_id long, url string, html string, text string, n_chars string"
# A made-up page with unclosed elements, a script that holds markup, character references and reader comments.
ARTICLE = """<!DOCTYPE html><html><head><title>Rail news</title><style>p{margin:0}</style><script>var t = "</p>";</script></head>
<body><nav><ul><li><a href="/">Home</a><li><a href="/all">All news</a></ul></nav><div class="cookie-notice">We use cookies. <button>OK</button></div>
<article><h1>Trains &amp; snow</h1><p><b>Most trains   ran.<br>Some were&nbsp;late.<p>Few were stopped.<div class="ad">Buy a sledge.</div>
<ul><li>Line A: open<li>Line B: &lt;closed&gt;</ul></article>
<section class="comments"><div class="comment"><p>I waited for an hour in the cold and nobody said a word.</p></div></section>
<aside class="sidebar"><h3>More</h3><a href="/x">Older news</a></aside><footer>&copy; Rail news</footer>"""
ARTICLE_TEXT = "Trains & snow\nMost trains ran. Some were late.\nFew were stopped.\nLine A: open\nLine B: <closed>"


def texts(seed):
    """Made-up sentences."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioumnrst") for _ in range(rng.randint(1, 9)))
    return [" ".join(word() for _ in range(rng.randint(3, 60))) + "." for _ in range(20)]


@pytest.fixture(scope="module")
def extractor(spark):
    rows = [(i, "u", "".join(f"<p>{t}</p>" for t in texts(i)), "own", "own") for i in range(250)]
    return main_text.fit(spark.createDataFrame(rows, PAGES))


def test_broken_markup_is_read_as_browsers_do():
    page = Page("<div>a<p>b<p>c<i>d</i></div>e</section><table><tr><td>f<td>g<tr><td>h</table><script>x</p>", None)
    assert [t for t in page.texts if t] == ["a", "b", "cd", "e", "f", "g", "h"]
    assert Page("<p>one<!-- no --><textarea>no</textarea><template><p>no</p></template> two &amp;amp; <unknown>three").texts[-1] == "one two &amp; three"
    assert len(Page("<div>" * 20_000 + "deep").parent) == 20_002


def test_nothing_below_a_node_left_out_is_chosen():
    assert consistent([-1, 0, 1, 0, 3], [0.0, 0.4, 0.9, 0.8, 0.6]) == [True, False, False, True, True]


def test_main_text_of_unseen_layouts_is_found(spark, extractor):
    rng, rows, expected = random.Random(77), [], []
    for i in range(200):
        html = Layout(rng, texts(1000 + i)).html()
        page = Page(html, MARKER)
        expected.append(Counter(t for t, marked in zip(page.texts, page.marked, strict=True) if t and marked))
        rows.append((i, "u", html, "own", "own"))
    found = {r["page_id"]: Counter(r["text"].split("\n")) for r in main_text.extract(spark.createDataFrame(rows, PAGES), extractor).collect()}
    right = sum((found[i] & expected[i]).total() for i in range(200))
    assert right > 0.95 * sum(e.total() for e in expected)
    assert right > 0.95 * sum(f.total() for f in found.values())


def test_odd_pages(spark, extractor):
    long = "<main>" + "<p>word &amp; word</p>" * 30_000 + "</main>"
    rows = [(1, "a", ARTICLE), (2, None, None), (None, "c", ""), (4, "d", "<nav><a href='/'>Home</a></nav>"), (1, "a", ARTICLE), (6, "f", long)]
    pages = spark.createDataFrame([(*r, "own", "own") for r in rows], PAGES).coalesce(1)
    found = main_text.extract(pages, extractor).collect()
    assert [tuple(r) for r in found[:5]] == [
        (1, "a", ARTICLE_TEXT, len(ARTICLE_TEXT)), (2, None, "", 0), (None, "c", "", 0), (4, "d", "", 0), (1, "a", ARTICLE_TEXT, len(ARTICLE_TEXT)),
    ]
    assert found[5]["text"] == "\n".join(["word & word"] * 30_000)


def test_pages_without_text(spark):
    assert main_text.main_text(spark.createDataFrame([], PAGES)).collect() == []
    assert [tuple(r) for r in main_text.main_text(spark.createDataFrame([(1, "a", None, "own", "own")], PAGES)).collect()] == [(1, "a", "", 0)]
