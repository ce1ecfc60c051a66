"""Main text of invented web pages: elements, references, templates of a host, and odd pages."""

from __future__ import annotations

import time

from stressorlens.llm.html_text import deduce_templates, extract_text, main_text

PAGES = "page_id long, url string, html string, host string, text string, n_chars int"


def extracted(spark, rows: list[tuple]) -> dict:
    pages = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], PAGES).repartition(3)
    return {r.page_id: r.text for r in extract_text(pages).collect()}


def test_article_only():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p > a{}</style><script>if (a<b) "</p>"</script></head>
    <body class="has-sidebar"><header>Site</header><nav><a href="/">Home</a></nav><div class="ad-slot">Buy</div>
    <article><header><h1>Rivers &amp; streams</h1></header><p>One<br>two\n  three<p>4 &lt; 5 &copy; <b>b</b>old <a href='>'>link</a>
    <aside>See also</aside><form>Mail <input></form><div id="comments">Nice!</div><!-- <p>no</p> --></article>
    <div class="cookieNotice">Cookies</div><footer>End</footer>"""
    assert main_text(html, set()) == "Rivers & streams\n\nOne two three\n\n4 < 5 © bold link"


def test_page_without_article_element():
    html = """<body><ul><li><a href=a>One</a><li><a href=b>Two</a></ul><div id=main-text>Text with a <a href=c>link</a>.</div>
    <section class="comment-list"><p>First!</section><div class=sidebar>Side</div><p>More"""
    assert main_text(html, set()) == "Text with a link.\n\nMore"


def test_template_texts_go_and_common_sentences_stay(spark):
    def page(i: int) -> str:
        shared = ["<p>All rights reserved.</p>", ""]
        middle = "".join(f"<p>Part {i} {k}</p>" + ("<h2>Notes</h2>" if k == i % 3 else "") for k in range(3))
        return (f"<html><body><main><p>Share this story</p>{shared[i % 2]}<div>{shared[1 - i % 2]}{middle}</div>"
                f"<section><p>Last {i}</p></section></main></body></html>")

    rows = [(i, f"https://One.example/{i}", page(i)) for i in range(12)]
    rows += [(100 + i, f"https://two.example/{i}", page(i)) for i in range(2)]
    rows += [(200 + i, f"https://same.example/{i}", page(1)) for i in range(6)]
    found = extracted(spark, rows)
    for i in range(12):
        assert "Share this story" not in found[i]
        assert found[i].count("All rights reserved.") == 1
        assert f"Part {i} 2" in found[i] and found[i].endswith(f"Last {i}")
    # Too few pages, or pages without a slot, keep their text.
    assert found[100].startswith("Share this story")
    assert all(found[200 + i] == found[200] and "Part 1 1" in found[200] for i in range(6))


def test_a_text_that_moves_between_gaps_is_no_template(spark):
    def page(i: int) -> str:
        parts = [f"<p>a{i}</p>", f"<p>b{i}</p>"]
        parts.insert(i % 2, "")
        before, after = ("<i>Moves.</i>", "") if i % 2 else ("", "<i>Moves.</i>")
        return f"<main>{before}<h1>h{i}</h1><div>{''.join(parts)}</div><h3>x{i}</h3>{after}</main>"

    pages = spark.createDataFrame([("h", page(i)) for i in range(10)], "host string, html string")
    assert deduce_templates(pages).isEmpty()


def test_odd_pages(spark):
    long = "<p>" + "word " * 200_000
    rows = [(1, None, "<p>x"), (2, "no host", None), (3, "https://a.example/", ""), (4, "https://a.example/", long),
            (5, "https://a.example/", "<<p>a < b & c &am</p>"), (None, "https://a.example/", "<p>y</p>"), (1, None, "<p>x")]
    found = extracted(spark, rows)
    assert found == {1: "x", 2: "", 3: "", 4: ("word " * 200_000).strip(), 5: "<\n\na < b & c &am", None: "y"}
    assert extract_text(spark.createDataFrame([], PAGES)).collect() == []


def test_broken_markup_takes_linear_time():
    start = time.perf_counter()
    for part in ("<a ", "<!", '<a "', "<div>", "<div></section>", "</div>", "<p class='", "<!--"):
        main_text(part * 50_000, set())
    assert time.perf_counter() - start < 30
