"""All pages here are made up for the tests."""

from __future__ import annotations

import html
import random

from pyspark.sql import functions as F

from churnkit.llm import page_text
from churnkit.llm.page_text import aligned, main_text, pattern_of, read_page
from tests.llm.conftest import prose


def test_marked_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</article><p>no</p>";</script></head><body class="has-sidebar">
    <header><a href="/">Site</a></header><nav><ul><li><a>Menu</a></ul></nav><!-- <p>remark</p> --><div class="ad">Buy</div>
    <article class="post"><header><h1>Caf&eacute; &amp;&#32;bar &#x1F642;</h1></header>
    <p><b>First <i>para</i>graph<br>goes&nbsp;on<p>Second &lt;b&gt; one</p><script>x()</script><ul><li>one<li>two <a href=x>link</a></ul>
    <div id="share-buttons">Share</div><table><tr><td>a<td>b</table>tail text<aside>Aside</aside><form><p>Search <input></p></form>
    <footer>Tags</footer></article>
    <section id="comments"><article>Nice post!</article></section><footer>&copy; me</footer></body></html>"""
    assert main_text(page).split("\n\n")[:-1] == [
        "Café & bar 🙂", "First paragraph goes on", "Second <b> one", "one", "two link", "a", "b"]
    assert main_text(page).split("\n\n")[-1] == "tail text"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p> \n</p>") == main_text("<script>x</script>") == ""
    assert main_text("just text &amp; more") == "just text & more"
    assert main_text("</div></p><p>never opened, never closed") == "never opened, never closed"
    assert main_text("<article>" + "<div>" * 30_000 + "deep") == "deep"
    assert main_text("<form><nav>m</nav><h1>Title</h1><p>All in a form</p></form>") == "Title\n\nAll in a form"
    assert main_text("<article>" + "<p>word word</p><div>x</div>" * 3000).count("\n\n") == 5999


def plain_matching(a, b):
    """Simple tree matching by its recursive definition."""
    if a.label != b[0]:
        return 0
    ours, theirs = a.children, b[1] if b[0] else []

    def best(i, j):
        return max(best(i - 1, j), best(i, j - 1), best(i - 1, j - 1) + plain_matching(ours[i - 1], theirs[j - 1])) if i and j else 0

    return 1 + best(len(ours), len(theirs))


def test_alignment_is_the_largest():
    draw = random.Random(5)

    def element(depth):
        inside = "".join(draw.choice([f"<p>{draw.random()}</p>", element(depth - 1)]) for _ in range(draw.randint(0, 4))) if depth else "<p>x</p>"
        return f"<{(tag := draw.choice(['div', 'section']))}>{inside}</{tag}>"

    trees = [read_page(element(3))[0] for _ in range(12)]
    for a in trees:
        for b in trees:
            size, pairs = aligned(a, pattern_of(b))
            assert size == plain_matching(a, pattern_of(b))
            assert len(pairs) <= size


def site(n, seed=0):
    """Pages without any telling tag or class: a menu, a notice, the text with a standing remark in it, a changing teaser."""
    for i in range(n):
        title, *body = (prose(1000 * seed + 10 * i + k, 30) for k in range(4))
        link = f"<a href='/{i}'>{prose(i, 2)}</a>"
        yield "\n\n".join([title, *body]), (
            f"<html><body><div>{link}{link}</div><div>We keep your data for a year.</div><div><h1>{title}</h1>"
            + "".join(f"<p>{html.escape(b)}</p>" for b in body) + f"<p>Read our terms before you go.</p></div><div>{prose(i, 3)}</div></body></html>")


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def texts(df):
    return {r.page_id: r.text for r in df.collect()}


def test_template_is_learned_from_the_site(spark):
    known = list(site(12))
    rows = [(i, f"http://a.example/{i}", page) for i, (_, page) in enumerate(known)]
    # A paragraph that many but not nearly all pages share is content.
    common = f"<html><body><article><h1>{{}}</h1><p>{prose(7, 40)}</p><p>{{}}</p></article></body></html>"
    rows += [(100 + i, f"https://B.example?x={i}", common.format(prose(i, 5), prose(50 + i, 60) if i % 4 else "Short.")) for i in range(12)]
    got = texts(page_text.extracted(pages(spark, rows).repartition(3)))
    assert {i: got[i] for i in range(12)} == {i: text for i, (text, _) in enumerate(known)}


def test_copies_are_no_template(spark):
    article = f"<article><h1>{prose(1, 5)}</h1><p>{prose(2, 50)}</p><p>{{}}</p></article>"
    rows = [(i, "http://a.example/", article.format(i)) for i in range(20)]
    for i, text in texts(page_text.extracted(pages(spark, rows))).items():
        assert text == "\n\n".join([prose(1, 5), prose(2, 50), str(i)])


def test_odd_tables(spark):
    assert page_text.extracted(pages(spark, [])).count() == 0
    rows = [(1, None, "<p>a</p>"), (1, None, "<p>a</p>"), (None, "http://x.example/", "<p>é b</p>"), (2, "no address", None)]
    odd = pages(spark, rows)
    for name in ("host", "text", "row", "patterns", "template", "n", "pattern"):
        odd = odd.withColumn(name, F.lit("mine"))
    got = page_text.extracted(odd)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, None, "a", 1), (1, None, "a", 1), (None, "http://x.example/", "é b", 3), (2, "no address", "", 0)], key=str)
