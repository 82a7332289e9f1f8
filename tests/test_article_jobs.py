"""Repairs, trends and quotes of stored articles, and items that were never collected."""

from __future__ import annotations

import re

import pytest

from tests.conftest import assert_same, duck_for, folder, multiset
from tidings.functions import dates
from tidings.operators import articles as ops
from tidings.plans import articles
from tidings.schema import ARTICLE_FIELDS
from tidings.sources import tables


def test_repaired_dates(spark):
    cases = {
        "Thu, 18 Jun 2026 00:30:00 +0200": "2026-06-18T00:30:00+02:00", "20260314T085453": "2026-03-14T08:54:53",
        "2 août 2026": "2026-08-02", "1er MAI 2026": "2026-05-01", "14 Février 2026": "2026-02-14", "2026-02-03": "2026-02-03",
        "1 mai 2026": "2026-05-01", "01 mai 2026": "2026-05-01",
        # texts that name no date, or not a single one
        **{t: t for t in ["30 février 2026", "20261314T085453", "2er mai 2026", "11er mai 2026", "2  mai 2026", " 2 mai 2026", "2 mai 26",
                          "2 mai 2026 ", "2 fevrier 2026", "", "2026-13-01", "mai 2026", "20260314T0854", "123 mai 2026", "2 mai 2026\n"]},
    }
    df = spark.createDataFrame(list(cases.items()), "old string, expected string")
    assert {r.old: r.new for r in df.select("old", dates.repaired("old").alias("new")).collect()} == cases
    assert spark.createDataFrame([(None,)], "d string").select(dates.repaired("d")).first()[0] is None


def test_repair_keeps_all_else_and_settles(spark):
    rows = tables.news_articles(spark, folder("odd"))
    once = articles.repair_article_dates(spark, folder("odd"))
    assert once.columns == [*rows.columns, "repaired"]
    others = [c for c in rows.columns if c not in ("event_date", "publish_date")]
    assert multiset(once.select(*others).collect()) == multiset(rows.select(*others).collect())
    assert once.where("repaired").count() > 0
    assert ops.repair_dates(once.drop("repaired")).where("repaired").isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rising_terms(spark, name):
    assert_same(articles.rising_terms(spark, folder(name)), duck_for(folder(name)), articles.RISING_TERMS_SQL)


def test_quotes(spark):
    news = ["Port : la grève", "la grève", "Port la grève dure", "x port LA grève", "a a b", None, "Port : la grève"]
    checks = [("c1", "Non, « port, la GRÈVE » est faux", None), ("c2", "port la", "grève port la grève"), ("c1", "a a a b", "b"), ("c3", None, None)]
    n = spark.createDataFrame([(i, t) for i, t in enumerate(news)], "row_id long, title string")
    c = spark.createDataFrame([(100 + i, *r) for i, r in enumerate(checks)], "row_id long, source string, title string, summary string")
    assert sorted(map(tuple, ops.quoted_titles(n, c).collect())) == [(0, 2, 100), (4, 1, 102), (6, 2, 100)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_quotes(spark, name):
    def words(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text or "")).lower() + " "

    checkers = {r.source for r in tables.feeds(spark, folder(name)).collect() if r.kind in ("wordpress", "html")}
    rows = tables.news_articles(spark, folder(name)).collect()
    texts = {}
    for r in rows:
        if r.source in checkers:
            for text in (r.title, r.summary):
                texts.setdefault(words(text), []).append((r.source, r.row_id))
    want = []
    for r in rows:
        if r.source and r.source not in checkers and len(words(r.title).split()) >= 3:
            found = [c for text, by in texts.items() if words(r.title) in text for c in by]
            if found:
                want.append((r.row_id, len({s for s, _ in found}), min(i for _, i in found)))
    assert sorted(map(tuple, articles.fact_check_quotes(spark, folder(name)).collect())) == sorted(want)


def test_missing_articles(spark):
    def rows(*titles):
        return spark.createDataFrame([(None, t, "", "d", None) for t in titles], ", ".join(f"{c} string" for c in ARTICLE_FIELDS))

    got = ops.missing_articles(rows("a", "a", "b", None, "c"), rows("a", "b", "b", "d"))
    assert sorted((str(r.title), r.n_topic, r.n_stored) for r in got.collect()) == [("None", 1, 0), ("a", 2, 1), ("c", 1, 0)]
