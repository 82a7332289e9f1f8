"""Feed extraction on small payloads built here, with the odd cases feeds really send.

All feeds, URLs and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidings.sources import feeds as fx

FETCHED = dt.datetime(2026, 3, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
FALLBACK = "2026-03-01T10:00:00"


def _payloads(spark, rows, kind="rss", limit=30, source="Coast Daily"):
    feeds = spark.createDataFrame(
        [(1, source, "https://feed.example/", kind, limit)],
        "feed_id long, source string, url string, kind string, item_limit int",
    )
    fetches = spark.createDataFrame(
        [(i + 1, 1, FETCHED, 200, body, err) for i, (body, err) in enumerate(rows)],
        "fetch_id long, feed_id long, fetched_at timestamp, http_status int, body string, error string",
    )
    return fx.payloads(feeds, fetches)


def _rows(df):
    return [tuple(r) for r in df.orderBy("fetch_id", "item_pos").collect()]


ONE_ITEM = """<?xml version="1.0" encoding="UTF-8"?>
<rss version="2.0"><channel><item>
<title>Harbour bridge reopens</title>
<description>Traffic flows again — three weeks early</description>
<pubDate>Thu, 05 Mar 2026 07:40:10 +0100</pubDate>
</item></channel></rss>"""


def test_one_item_rss_feed(spark):
    got = _rows(fx.rss_articles(_payloads(spark, [(ONE_ITEM, None)], limit=5)))
    assert got == [
        (1, 1, "Coast Daily", "Harbour bridge reopens", "Traffic flows again — three weeks early...",
         "2026-03-05T07:40:10+01:00", "2026-03-05T07:40:10+01:00")
    ]


def _rss(items: str, head='<?xml version="1.0" encoding="UTF-8"?>') -> str:
    return f"{head}<rss><channel>{items}</channel></rss>"


def test_rss_edge_cases(spark):
    long = "é" * 250
    items = (
        "<item><link>x</link></item>"
        "<item><title>T</title><description/></item>"
        f"<item><title>T</title><description>{long}</description></item>"
        "<item><title>A</title><title>B</title><description><![CDATA[<p>x</p>]]></description>"
        "<pubDate>18 Jun 2026 08:54 GMT</pubDate></item>"
        "<item><title> a &amp; b </title><pubDate>not a date</pubDate></item>"
    )
    got = _rows(fx.rss_articles(_payloads(spark, [(_rss(items), None)])))
    assert [r[3:6] for r in got] == [
        ("", "", FALLBACK),
        ("T", "...", FALLBACK),
        ("T", "é" * 200 + "...", FALLBACK),
        ("A", "<p>x</p>...", "2026-06-18T08:54:00+00:00"),
        (" a & b ", "", FALLBACK),
    ]


def test_rss_cap_and_bad_bodies(spark):
    many = _rss("".join(f"<item><title>{i}</title></item>" for i in range(31)))
    atom = '<?xml version="1.0"?><feed xmlns="http://www.w3.org/2005/Atom"><entry><title>x</title></entry></feed>'
    bare_amp = _rss("<item><title>a & b</title></item>")
    space_first = "  " + _rss("<item><title>x</title></item>")
    p = _payloads(spark, [(many, None), (atom, None), (bare_amp, None), (space_first, None), (None, "timeout")])
    got = _rows(fx.rss_articles(p))
    assert len(got) == 30 and {r[0] for r in got} == {1}
    assert [r[3] for r in got] == [str(i) for i in range(30)]
    counts = {r.fetch_id: (r.n_found, r.n_kept, r.reason) for r in fx.fetch_outcomes(p).collect()}
    assert counts == {
        1: (31, 30, None),
        2: (0, 0, "no_items"),
        3: (0, 0, "unparseable"),
        4: (0, 0, "unparseable"),
        5: (0, 0, "fetch_error"),
    }


def test_wordpress_posts(spark):
    posts = [
        {"title": {"rendered": "<b>A</b> &amp; B"}, "excerpt": {"rendered": "<p>x &eacute;</p>\n"}, "date": "d1"},
        {"title": {"rendered": "t"}},
        {"title": None, "excerpt": {"rendered": "e"}, "date": None},
        "not a post",
        {"title": {"rendered": "<!-- c -->kept&nbsp;text"}, "date": 12345},
    ]
    error_object = json.dumps({"code": "rest_forbidden"})
    p = _payloads(spark, [(json.dumps(posts), None), (error_object, None), ("<html>503</html>", None)],
                  kind="wordpress", limit=10)
    got = _rows(fx.wordpress_articles(p))
    assert [r[1:] for r in got] == [
        (1, "Coast Daily", "A & B", "x é\n...", "d1", "d1"),
        (2, "Coast Daily", "t", "...", FALLBACK, FALLBACK),
        (3, "Coast Daily", "", "e...", None, None),
        (4, "Coast Daily", "", "...", FALLBACK, FALLBACK),
        (5, "Coast Daily", "kept\xa0text", "...", "12345", "12345"),
    ]
    reasons = {r.fetch_id: r.reason for r in fx.fetch_errors(p).collect()}
    assert reasons == {2: "unparseable", 3: "unparseable"}


LISTING = (
    "<html><head><script>var s='</p><article>';</script></head><body><main>"
    "<article><h4>\n  First </h4><h3>other</h3></article>"
    "<article><div><p>no heading</p></div></article>"
    "<article><h3>   </h3></article>"
    "<article><h3>Open<p>tail</article>"
    "<article><h3>x &amp; y</h3></article>"
    "</main><!-- <article>old</article> --></body></html>"
)


def test_html_listing(spark):
    got = _rows(fx.html_articles(_payloads(spark, [(LISTING, None)], kind="html", limit=20)))
    assert [r[3] for r in got] == ["First", "Titre indisponible", "", "Opentail", "x & y"]
    assert {r[4] for r in got} == {"Vérification de faits par l'agence..."}
    assert {r[5] for r in got} == {FALLBACK}


def test_html_cap(spark):
    body = "<body>" + "".join(f"<article><h3>{i}</h3></article>" for i in range(25)) + "</body>"
    got = _rows(fx.html_articles(_payloads(spark, [(body, None)], kind="html", limit=20)))
    assert [r[3] for r in got] == [str(i) for i in range(20)]


def test_collect_unions_all_kinds(spark):
    feeds = spark.createDataFrame(
        [(1, "R", "https://r.example/", "rss", 30), (2, "W", "https://w.example/", "wordpress", 10),
         (3, "H", "https://h.example/", "html", 20)],
        "feed_id long, source string, url string, kind string, item_limit int",
    )
    fetches = spark.createDataFrame(
        [(1, 1, FETCHED, 200, ONE_ITEM, None), (2, 2, FETCHED, 200, json.dumps([{"title": {"rendered": "w"}}]), None),
         (3, 3, FETCHED, 200, LISTING, None), (4, 1, FETCHED, 200, ONE_ITEM, None), (5, 99, FETCHED, 200, ONE_ITEM, None)],
        "fetch_id long, feed_id long, fetched_at timestamp, http_status int, body string, error string",
    )
    got = _rows(fx.collect_articles(fx.payloads(feeds, fetches)))
    assert [(r[0], r[1], r[2]) for r in got] == [(1, 1, "R"), (2, 1, "W")] + [(3, i, "H") for i in range(1, 6)] + [
        (4, 1, "R")
    ]
    health = {r.feed_id: (r.fetches, r.failed, r.articles) for r in fx.feed_health(feeds, fx.payloads(feeds, fetches)).collect()}
    assert health == {1: (2, 0, 2), 2: (1, 0, 1), 3: (1, 0, 5)}


def test_registry_check(spark):
    feeds = spark.createDataFrame(
        [(1, "A", "https://a.example/feed", "rss", 30), (2, "A", "http://a.example/", "RSS", 0),
         (3, "B", "https://", "html", None)],
        "feed_id long, source string, url string, kind string, item_limit int",
    )
    got = {r.feed_id: (list(r.problems), r.ok) for r in fx.registry_problems(feeds).collect()}
    assert got == {
        1: (["dup_source"], False),
        2: (["bad_kind", "bad_limit", "bad_url", "dup_source"], False),
        3: (["bad_limit", "bad_url"], False),
    }


def _strip_markup(s: str) -> str:
    import html as html_lib
    import re

    return html_lib.unescape(re.sub(r"<[A-Za-z/][^<>]*>", "", re.sub(r"(?s)<!--.*?-->", "", s)))


def test_extensions_do_not_replace_the_items_own_fields(spark):
    feed = (
        '<rss xmlns:media="http://search.yahoo.com/mrss/"><channel><item><media:title>picture</media:title>'
        "<media:description>of a boat</media:description><title>Boats</title><description>They sail</description>"
        "</item></channel></rss>"
    )
    assert _rows(fx.rss_articles(_payloads(spark, [(feed, None)])))[0][3:5] == ("Boats", "They sail...")


def test_posts_must_be_exactly_one_json_array(spark):
    post = '{"title": {"rendered": "A"}}'
    bodies = [f"[{post}]", f"[{post}] more", "[{'title': 1}]", post, "null"]
    got = _rows(fx.wordpress_articles(_payloads(spark, [(b, None) for b in bodies], kind="wordpress")))
    assert [r[0] for r in got] == [1]
