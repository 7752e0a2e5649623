"""Page texts and web archives on small made-up pages."""

from __future__ import annotations

import hashlib
import re
import time
from html import unescape

from fleetscope.llm import html_text, warc

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu {i}</a></ul></nav><div class="cookie-notice">Cookies {i}</div>
<article><h1>Title &amp; {i}</h1><p>First <b>bold</b>
 line&nbsp;{i}.<p>Second<script>var x="</p>"</script> &lt;{i}&gt;<div>Read our terms of use</div></article>
<aside>Side {i}</aside><form>Search {i}</form><div id="comments"><p>Nice post {i}</p></div><footer>&copy; {i}</footer></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")


def test_article_without_the_rest(spark):
    rows = [(i, f"http://a.test/{i}", PAGE.format(i=i)) for i in range(20)]
    rows += [(50, None, None), (51, "http://b.test/", ""), (52, "http://b.test/", "<p>Just a line<br>of text &am"), (53, "x", "plain"), (54, "http://a.test/", "<ul><li><a>Home</a><li><a>News</a></ul><div>Words that stay"), (None, "http://a.test/", PAGE.format(i="n"))]
    got = {r.page_id: r for r in html_text.extract(pages(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i in [*range(20), None]:
        name = "n" if i is None else i
        assert got[i].text == f"Title & {name}\nFirst bold line {name}.\nSecond\n<{name}>"  # the terms are template
    assert [got[i].text for i in (50, 51, 52, 53, 54)] == ["", "", "Just a line of text &am", "plain", "Words that stay"]
    assert got[52].n_chars == len(got[52].text)
    assert html_text.extract(pages(spark, rows).limit(0)).count() == 0


def test_names_around_an_article_hide_nothing():
    for name in ("site has-sidebar", "layout no-sidebar", "post comments-open", "page widget", "social"):
        page = f'<div class="{name}"><article><p>Words</article><div id="comments"><article>Nice post</article></div></div>'
        assert html_text.main_text(page, None) == "Words"
        assert html_text.main_text(f'<article class="{name}">Words</article>', None) == "Words"
    assert html_text.main_text("<p>Longer than that</p><form><main>Words</main></form>", None) == "Words"
    assert html_text.main_text('<div class="related"><article>More</article></div><div>Long text of the page</div>', None) == "Long text of the page"
    assert html_text.main_text('<div class="cookie-notice">Cookies</div><div>Words</div>', None) == "Words"


def test_pages_of_any_depth():
    words = "<p>Words</p>"
    assert html_text.main_text("<div>" * 5000 + words + "tail" + "</div>" * 5000, None) == "Words\ntail"
    assert html_text.main_text("<ul><li>x" * 3000 + words, None).endswith("x\nx\nWords")
    assert html_text.main_text("<div>" * 100 + "<article>a<nav>Menu</nav>b</article>" + "</div>" * 100 + "c", None) == "a\nb"
    assert html_text.induce([f"{'<div>' * 3000}Same<p>{i}" for i in range(6)])


def test_form_around_a_page_and_title_in_an_article():
    page = '<form id="aspnetForm"><nav>Menu</nav><h1>Title</h1><p>Body of the page<input><select><option>1</select></form><form><p>Search</form>'
    assert html_text.main_text(page, None) == "Title\nBody of the page"
    assert html_text.main_text("<header>Site</header><article><header><h1>Title</h1></header><p>Body</p></article>", None) == "Title\nBody"


def test_articles_that_share_most_of_their_text_stay_whole(spark):
    rows = [(i, f"http://a.test/{i}", f"<p>Site<article><h2>By Ann</h2><p>Same words<p>Edition {i}<p>Subscribe to our newsletter</article>") for i in range(12)]
    for r in html_text.extract(pages(spark, rows)).collect():
        assert r.text == f"By Ann\nSame words\nEdition {r.page_id}"


def test_long_lists_are_aligned_in_seconds():
    many = [f"<h1>Site</h1><ul>{''.join(f'<li>{i} {k}' for k in range(20_000))}</ul><p>Same end" for i in range(4)]
    start = time.monotonic()
    template = html_text._template(html_text.induce(many))
    assert html_text.main_text(many[0], template).count("\n") == 19_999
    assert time.monotonic() - start < 60  # comparing all pairs of items would take hours


def test_repeated_notices_meet_after_long_rows():
    notice = "<p>Subscribe</p>" * 2  # twice, so it is not found by being the only one
    ours, theirs = (html_text.tree("".join(f"<p>{name} {i}</p>" for i in range(n)) + notice) for name, n in (("a", 300), ("b", 330)))
    assert sum(x.fixed is not None and x.fixed == y.fixed for x, y in html_text.aligned(ours, theirs)) == 2


def test_closing_notice_on_pages_of_different_lengths(spark):
    body = lambda i: "".join(f"<p>Line {k} of {i}" for k in range(1 + i % 5))
    rows = [(i, f"http://a.test/{i}", f"<h1>Title {i}</h1>{body(i)}<p>Subscribe now") for i in range(20)]
    for r in html_text.extract(pages(spark, rows)).collect():
        assert r.text.split("\n") == [f"Title {r.page_id}", *(f"Line {k} of {r.page_id}" for k in range(1 + r.page_id % 5))]


def test_text_on_most_pages_of_a_host_stays(spark):
    rows = []
    for host in range(30):  # every fifth page has another author
        for i in range(10):
            author = "Ann" if i % 5 else f"Guest {i}"
            rows.append((100 * host + i, f"http://h{host}.test/{i}", f"<article><h2>By {author}</h2><p>Line {i}</article>"))
    for r in html_text.extract(pages(spark, rows)).collect():
        i = r.page_id % 100
        assert r.text == f"By {'Ann' if i % 5 else f'Guest {i}'}\nLine {i}"


def test_articles_of_the_table(spark, sf):
    table = spark.read.parquet(f"{sf}/pages.parquet")
    got = {r.page_id: r.text for r in html_text.extract(table).collect()}
    for r in table.collect():
        article = re.search(r"<article>(.*?)(?:</article>|$)", r.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        want = [" ".join(unescape(re.sub(r"<[^>]*>?", " ", b)).split()) for b in blocks]
        assert got[r.page_id] == "\n".join(filter(None, want))


def test_archives_round_trip(spark, tmp_path):
    texts = [None, "", "é" * 60, "short", "short", *(PAGE.format(i=i % 40) for i in range(120)), "\r\n\r\nWARC/1.1\r\n" * 20]
    rows = [(i, f"http://a.test/ü {i}\r\nX: y" if i % 9 else None, t) for i, t in enumerate(texts)] + [(None, "u", texts[7]), (6, "again", texts[6])]
    manifest = warc.write_archives(pages(spark, rows), str(tmp_path), archive_bytes=2000, sample_bytes=10_000)
    assert manifest.count() > 1
    got = sorted((tuple(r)[:5] for r in warc.read_archives(manifest).collect()), key=str)
    first, want = {}, []
    for i, _, t in rows:
        raw = (t or "").encode()
        if len(raw) >= 100 and i is not None:
            first[raw] = min(i, first.get(raw, i))
    for i, _, t in rows:
        raw = (t or "").encode()
        again = i is not None and first.get(raw, i) != i
        want.append((i, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", first[raw] if again else None))
    assert got == sorted(want, key=str)
    assert warc.read_archives(warc.write_archives(pages(spark, rows).limit(0), str(tmp_path / "none"))).count() == 0
