"""Collecting feeds in cycles and as a stream, with runs that are stopped and started again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder, multiset
from tidings.plans import storage
from tidings.plans.scoring import STAND_IN
from tidings.schema import ARTICLE_FIELDS
from tidings.sources import feeds as fx
from tidings.sources import tables
from tidings.sources.serving import ServingTable
from tidings.streaming.collect import FETCHES, NewArticles, record_fetches
from tidings.streaming.enrich import run_available


def payloads(spark, name):
    return fx.payloads(tables.feeds(spark, folder(name)), tables.feed_fetches(spark, folder(name)))


def first_articles(spark, name):
    """Each article's first row by fetch time, without a stream."""
    rows = fx.collect_articles(payloads(spark, name), keep=("feed_id", "fetched_at")).collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.fetch_id, r.item_pos)):
        first.setdefault((r.feed_id, r.title, r.summary), tuple(r)[2:])
    return multiset(first.values())


class Transport:
    """Gives made-up listings, and no answer for one feed."""

    def __init__(self, titles):
        self.titles = titles

    def get(self, url):
        if "down" in url:
            return None, None, "no answer"
        return 200, "".join(f"<article><h3>{t}</h3></article>" for t in self.titles), None


def test_live_feeds(spark, tmp_path):
    rows = [(1, "one", "https://one.example", "html", 2), (2, "two", "https://two.example", "html", 9), (3, "three", "https://down.example", "html", 9)]
    registry = spark.createDataFrame(rows, "feed_id long, source string, url string, kind string, item_limit int")
    fetches, sink = str(tmp_path / "fetches"), NewArticles(registry, str(tmp_path / "out"))

    def collect():
        run_available(spark.readStream.schema(FETCHES).parquet(fetches), sink, str(tmp_path / "checkpoint"))
        return sorted((r.source, r.title) for r in sink.articles(spark).collect())

    record_fetches(registry, fetches, Transport(["a", "b", "c"]))
    first = [("one", "a"), ("one", "b"), ("two", "a"), ("two", "b"), ("two", "c")]
    assert collect() == first
    assert collect() == first  # nothing new
    record_fetches(registry, fetches, Transport(["d", "a", "b"]))
    assert collect() == sorted([*first, ("one", "d"), ("two", "d")])
    assert [r.feed_id for r in sink.errors(spark).collect()] == [3, 3]


def test_a_batch_run_again_publishes_the_same(spark, tmp_path):
    sink = NewArticles(tables.feeds(spark, folder("sf0.01")), str(tmp_path / "out"))
    fetches = tables.feed_fetches(spark, folder("sf0.01"))
    middle = fetches.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    for batch in (0, 0, 1, 1, 1):
        sink(fetches.where((F.col("fetched_at") > F.lit(middle)) == (batch == 1)), batch)
    assert multiset(sink.articles(spark).drop("value").collect()) == first_articles(spark, "sf0.01")


def test_backfill(spark, tmp_path):
    schema = ", ".join(f"{c} string" for c in ARTICLE_FIELDS)
    published = spark.createDataFrame([("s", t, None, "", "d") for t in "aaabcc"] + [(None,) * 5] * 3, schema)
    table = ServingTable(str(tmp_path / "serving"))
    table.append(published.where("title in ('a', 'c')").limit(2).withColumn("is_fake", F.lit(None).cast("boolean")), "first")
    before = table.read(spark).collect()
    missing = storage.backfill(spark, published, table, "again")
    assert missing.agg(F.sum(F.col("n_topic") - F.col("n_stored"))).first()[0] == 7
    rows = table.read(spark)
    assert multiset(rows.select(*ARTICLE_FIELDS).collect()) == multiset(published.collect())
    assert multiset(rows.where("is_fake is null").collect()) == multiset(before)
    assert storage.backfill(spark, published, table, "again").isEmpty()
    assert rows.count() == published.count()
