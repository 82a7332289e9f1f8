"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from tests.conftest import duck_for, folder
from tidings.plans import articles


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    exact = dict(
        duck_for(folder(scale)).execute(
            "SELECT source, count(*) FROM (SELECT DISTINCT source, title, summary FROM news_articles) GROUP BY source"
        ).fetchall()
    )
    rows = {r.source: r for r in articles.approx_distinct_articles(spark, folder(scale)).collect()}
    assert set(rows) == set(exact)
    for source, n in exact.items():
        assert abs(rows[source].approx_distinct - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_length_quantiles_within_one_percent_of_rank(spark, scale):
    con = duck_for(folder(scale))
    lengths = {}
    for source, n in con.execute(
        "SELECT source, length(title) FROM news_articles WHERE title IS NOT NULL"
    ).fetchall():
        lengths.setdefault(source, []).append(n)
    for r in articles.approx_title_length_quantiles(spark, folder(scale)).collect():
        values = sorted(lengths[r.source])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
