"""Plan shape: predicates reach the scan, only needed columns are read, audits stay in the JVM."""

from __future__ import annotations

from tests.conftest import folder
from tidings.plans import articles, audit, topic


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_dashboard_filter_reaches_the_scan(spark, capsys):
    plan = _plan(articles.bi_slice(spark, folder("sf0.001")), capsys)
    assert "EqualTo(source,Le Hibou Satirique)" in plan and "EqualTo(is_fake,true)" in plan


def test_only_needed_columns_are_read(spark, capsys):
    plan = _plan(audit.label_distribution(spark, folder("sf0.001")), capsys)
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema == ["ReadSchema: struct<is_fake:boolean>"]


def test_topic_decode_is_native(spark, capsys):
    plan = _plan(topic.decode_messages(spark, folder("sf0.001")), capsys)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan and "Window" not in plan
