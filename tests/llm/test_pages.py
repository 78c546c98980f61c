"""Web page operators: archive round trip and article text."""

from __future__ import annotations

import hashlib
import time

import pytest

from waypulse.llm.html_text import extract_text, main_text
from waypulse.llm.scratch import Scratch
from waypulse.llm.warc import describe_records, read_archive, write_archive


def test_archive_returns_exact_records(spark):
    pages = [(1, "http://a", "x" * 1000), (2, None, "x" * 1000), (3, "u\r\nv", "x" * 1000), (4, "u", "é"), (5, "u", "é"), (6, "u", None)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string")
    records = read_archive(spark, write_archive(df, Scratch(spark, "test")))
    got = {r.page_id: r for r in describe_records(records).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page_id < 3 else ("response", None))
    for r in records.collect():
        head, rest = bytes(r.record).split(b"\r\n\r\n", 1)
        length = int(head.rsplit(b"Content-Length: ", 1)[1])
        assert len(rest) == length + 4 and rest.endswith(b"\r\n\r\n")
        assert rest[:length].endswith(bytes(r.payload)) or b"revisit" in head


def test_article_without_surroundings(spark):
    story = "A long paragraph, with commas, and more than a few words in it."
    page = f"""<html><head><title>t</title></head><body><header><h2>Site</h2></header><nav><a>Home</a></nav>
        <script>var a="<p>no</p>";</script><div class="cookie-notice">We use cookies, as you know, on this site.</div>
        <div id=content><h1>Head &amp; line</h1><p><b>{story}<br>Next&nbsp;line<p>{story}<ul><li>one<li>two</ul></div>
        <div class="comments"><p>{story}</p></div><form>Search</form><footer>&copy; me</footer>"""
    assert main_text(page).split("\n\n") == ["Head & line", f"{story} Next line", story, "one", "two"]
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>"), (5, "u", "plain <text")],
                                 "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(rows).collect()}
    assert got[2] == got[3] == got[4] == ("", 0) and got[5][0] == "plain <text"


@pytest.mark.parametrize("page", [
    '<html><head><title>t</title></head><body class="single has-sidebar"><div><p>{}</p></div></body></html>',
    '<body id=search><main class="no-sidebar"><p>{}</p></main>', '<article class="post comments-open related"><p>{}</p></article>',
    "<html><head><title>t</title><meta charset=utf-8><body><p>{}</p></body></html>", "<head><title>t</title><p>{}</p>", "<head><meta name=a>{}"])
def test_containers_and_open_heads_keep_the_article(page):
    story = "A long paragraph, with commas, and more than a few words in it."
    assert main_text(page.format(story)) == story


def test_story_beside_article_teasers_is_kept():
    story = "A long paragraph, with commas, and more than a few words in it, as stories have. " * 5
    teasers = "".join(f"<article><h3>Teaser {i}</h3></article>" for i in range(6))
    text = main_text(f"<body><div class=story><h1>Title</h1><p>{story}</p><p>{story}</p></div><section>{teasers}</section>")
    assert text.split("\n\n")[:3] == ["Title", story.strip(), story.strip()]


def test_scores_find_the_article_without_telling_names():
    story = "A long paragraph, with commas, and more than a few words in it, as stories have. " * 4
    menu = "".join(f"<li><a href=/{i}>Part {i}</a>" for i in range(8))
    page = f"""<body><div class=x1><ul>{menu}</ul></div><div class=x2>Buy now</div>
        <div class=x3><h1>Title</h1><p>{story}</p><ul><li>one<li><a href=/two>two</a></ul><p>Short end.</p></div>
        <div class=x4><ul>{menu}</ul></div><div class=x5>Made with care</div>"""
    assert main_text(page).split("\n\n") == ["Title", story.strip(), "one", "two", "Short end."]


@pytest.mark.parametrize("piece", ["<a ", "<div>x", '<p a="', "<!", "<div></p>", "<ul><li>x"])
def test_broken_and_deep_pages_take_linear_time(piece):
    def seconds(n: int) -> float:
        start = time.process_time()
        main_text(piece * n)
        return time.process_time() - start
    assert seconds(40_000) < 16 * max(seconds(10_000), 0.01)
