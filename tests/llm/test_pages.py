"""Page extraction and archives. All pages are made up."""

import hashlib
import time

from riverbed.llm.extract import extract, extract_pages
from riverbed.llm.warc import read_records, transactions, write_archive

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><div class="wrap"><div class="post 17"><h1>Head &amp; shoulders</h1><p>First   <b>bold</b><br>line<p>Second
line</p><form><input>Mail</form><div class="ad">Buy</div><ul><li>one</li><li>two</li></ul></div><div class="sidebar">More</div></div>
<section id="comments"><p>Nice!</p></section><footer>&copy; me</footer></body></html>"""


def test_only_the_article_is_left():
    assert extract(PAGE) == "Head & shoulders\nFirst bold line\nSecond line\none\ntwo"


def test_only_an_attribute_named_hidden_hides():
    for attributes in ('style="overflow:hidden"', "data-hidden='false'", "title=hidden", 'data-x="a hidden b" id=x', 'aria-hidden="false"'):
        assert extract(f"<body><div {attributes}><p>Article</p></div></body>") == "Article"
    for attributes in ("hidden", 'class="a" HIDDEN=""', "hidden=hidden id=x", 'aria-hidden="true"'):
        assert extract(f"<body><div {attributes}><p>Gone</p></div><p>Article</p></body>") == "Article"


def test_nothing_beside_the_longest_part_is_lost():
    body = "<p>" + "Most of the text. " * 40 + "</p>"
    whole = ["Title", "Lead", ("Most of the text. " * 40).strip()]
    menu = '<div class="top"><a href="/">Home</a> | <a href="/b">More</a></div>'
    inside = f'{menu}<article><h1>Title</h1><p>Lead</p><div class="entry-content">{body}</div></article>'
    beside = f'{menu}<div class="wrap"><div class="hero"><h1><a href="/t">Title</a></h1></div><p>Lead</p><div class="part">{body}</div></div>'
    anchors = f'<div class="part">{body}</div><div class="more"><p><a name="x">Title</p><a href="/x"><p>Lead</p></div>'
    for page in (inside, beside):
        assert extract(page).split("\n") == whole
    assert extract(anchors).split("\n") == [whole[2], *whole[:2]]


def test_link_targets_and_classes_of_headings_hide_nothing():
    page = """<article><h1 class="page-header">Title</h1><h2 id="related-work">Related work</h2><section id="search"><p id="notice">How to <b id="share">share</b>
a <span class="search-term">term</span></p></section><div class="section" id="menu">Menus</div><p class="ad">Buy</p><div class="share-box">Share</div></article>
<h2 id="social">More</h2><dl><dt id="login">login()</dt></dl><div id="sidebar">Side</div>"""
    assert extract(page) == "Title\nRelated work\nHow to share a term\nMenus\nMore\nlogin()"


def test_a_self_closed_drawing_is_empty():
    assert extract('<p>One <svg class="icon"/>two <math/>three</p><svg><text>Gone</text></svg><p>Four</p>') == "One two three\nFour"


def texts_of(spark, pages, host="http://a.example/x"):
    rows = [(i, host, p, 1) for i, p in enumerate(pages)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, _host int")).collect()
    assert len(found) == len(pages) and {r["_host"] for r in found} <= {1}
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_the_host_vote_removes_an_unmarked_sidebar(spark):
    box = '<div class="left"><p>{} things that one could also read on these pages some day</p></div>'
    page = '<body>{}<div class="part"><h1>Title {}</h1><p>{}</p></div></body>'
    pages = [page.format(box.format(i), i, "A long story. " * 20) for i in range(6)] + [page.format(box.format(7), 7, "Hi.")]
    assert texts_of(spark, pages) == [f"Title {i}\n{('A long story. ' * 20).strip()}" for i in range(6)] + ["Title 7\nHi."]
    assert extract(pages[0]).startswith("0 things")  # one page alone cannot tell


def test_a_host_with_very_many_sidebars_loses_them_all(spark):
    names = [f"x{a}{b}" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    boxes = "".join(f'<div class="{n}"><p>See {n}</p></div>' for n in names)
    linked = boxes.replace("See xpp", '<a href="/">See xpp</a>')  # no running text in the last one
    story = ("A long story. " * 400).strip()
    pages = [f'<body>{linked if i == 4 else boxes}<div class="part"><h1>Title {i}</h1><p>{story}</p></div></body>' for i in range(5)]
    assert texts_of(spark, [*pages, pages[0], None]) == [f"Title {i}\n{story}" for i in (*range(5), 0)] + [""]


def test_pages_of_another_layout_and_short_ones_lose_nothing(spark):
    usual = ['<div class="part"><p>' + "Usual text. " * 30 + "</p></div>"] * 5
    story = '<div class="part"><p>Small box</p></div><div class="tale"><h1>Title</h1><p>{}</p></div>'
    found = texts_of(spark, [*usual, story.format("Short."), story.format("Another layout. " * 30)])
    assert found[5] == "Small box\nTitle\nShort." and found[6] == "Small box\nTitle\n" + ("Another layout. " * 30).strip()


def test_heads_of_articles_stay_and_lists_of_links_go():
    assert extract("<header>Site</header><article><header><h1>Title</h1></header><p>Text</p><footer>Tags</footer></article>") == "Title\nText"
    links = "".join(f'<li><a href="/{i}">Place {i}</a></li>' for i in range(4))
    assert extract(f"<body><ul>{links}</ul><p>Text with <a href='/'>a link</a></p><p><a href='/m'>More</a></p></body>") == "Text with a link\nMore"


def test_broken_markup_is_read_in_one_pass():
    began = time.process_time()
    for part in ('<a href="x', "<div>", "<p><b>", "</i><div><i>", "<", "<!--", "&amp", "<div class='a"):
        extract(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 60
    assert extract('<p>One <a href="x>two</a></p><p>Three') == "One two\nThree"


def test_null_and_empty_pages_and_tables(spark):
    assert texts_of(spark, [None, "", "<html></html>", "plain"], None) == ["", "", "", "plain"]
    assert texts_of(spark, []) == []


def test_archives_round_trip(spark, scratch):
    border = "x\r\n\r\nWARC/1.1\r\ny" * 3
    payloads = ["a" * 2_000, None, "", border, "a" * 2_000, "é\r\n" * 700, "short", "short", "a" * 2_000,
                "WARC/1.1\r\nWARC-Type: response\r\n\r\nx", "\r\nWARC/1.0\r\nWARC-Type: request\r\n\r\n\r\nWARC/1."]
    rows = [(i, f"row{n}", "http://h.example/p?q#f" if i else None, p.encode() if p is not None else None)
            for n, (i, p) in enumerate([*enumerate(payloads), (8, payloads[8])])]
    write_archive(spark.createDataFrame(rows, "key long, capture string, url string, payload binary"), f"{scratch}/warc")
    records = read_records(spark, f"{scratch}/warc")
    assert records.count() == 3 * len(rows) and records.where("not complete").count() == 0
    got = transactions(records).collect()
    assert len(got) == len(rows)
    kinds = {}
    for r in got:
        notes = dict(line.split(": ") for line in r["metadata"]["text"].split("\r\n") if line)
        key, response = int(notes["key"]), r["response"]
        full = (payloads[key] or "").encode()
        assert (response["payload_bytes"], response["payload_digest"]) == (len(full), hashlib.sha1(full).hexdigest())
        assert response["kind"] == "revisit" or response["body"] == full
        assert r["request"]["http"].startswith("GET /")
        kinds.setdefault(key, []).append((response["kind"], notes.get("revisit-of")))
    assert kinds[0] == kinds[4] == [("revisit", "8")] and sorted(kinds[8], key=str) == [("response", None), ("revisit", "8")]
    assert kinds[6] == kinds[7] == [("response", None)]


def test_no_record_of_a_large_archive_is_missed(spark, scratch):
    rows = spark.range(0, 40_000, 1, 2).selectExpr("id as key", "concat('row', id) as capture", "'http://h.example/' as url", "cast(id as string) as html")
    write_archive(rows.selectExpr("key", "capture", "url", "cast(html as binary) as payload"), f"{scratch}/warc")
    assert read_records(spark, f"{scratch}/warc").count() == 3 * 40_000
