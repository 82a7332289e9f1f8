"""Fetching a registry with an injected transport: one payload row per feed, failures kept as rows.

The feeds, URLs and bodies are made up for the test.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from tidings.sources import feeds as fx
from tidings.sources.fetch import fetch


@dataclass(frozen=True)
class CannedTransport:
    """Answers from a fixed table of URL -> (status, body); anything else fails like a dead host."""

    pages: tuple

    def get(self, url):
        for u, status, body in self.pages:
            if u == url:
                return status, body, None
        return None, None, "URLError: name or service not known"


def test_fetch_then_collect(spark):
    rss = "<?xml version='1.0'?><rss><channel><item><title>t</title></item></channel></rss>"
    registry = spark.createDataFrame(
        [(1, "R", "https://r.example/feed", "rss", 30), (2, "H", "https://h.example/", "html", 20),
         (3, "D", "https://dead.example/", "rss", 30)],
        "feed_id long, source string, url string, kind string, item_limit int",
    )
    transport = CannedTransport((("https://r.example/feed", 200, rss),
                                 ("https://h.example/", 503, "<html><body>503</body></html>")))
    fetched = fetch(registry, transport, parallelism=2)
    rows = {r.feed_id: (r.http_status, r.body is None, r.error is None) for r in fetched.collect()}
    assert rows == {1: (200, False, True), 2: (503, False, True), 3: (None, True, False)}
    with_ids = fetched.withColumnRenamed("feed_id", "fid").selectExpr(
        "fid AS fetch_id", "fid AS feed_id", "fetched_at", "http_status", "body", "error"
    )
    outcomes = {r.fetch_id: r.reason for r in fx.fetch_outcomes(fx.payloads(registry, with_ids)).collect()}
    assert outcomes == {1: None, 2: "no_items", 3: "fetch_error"}


class ChangingTransport:
    """Answers every request with a new body."""

    def get(self, url):
        return 200, uuid.uuid4().hex, None
