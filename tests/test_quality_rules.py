"""Audit rules on small tables built here."""

from __future__ import annotations

import datetime as dt


from tidings.operators import quality
from tidings.schema import SERVING

AS_OF = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)


def _table(spark, rows):
    return spark.createDataFrame(rows, SERVING)


def _clean(i, fake=False):
    return ("Src", f"Title number {i}", "A summary...", "2024-01-14T12:00:00", "2024-01-14T12:00:00", fake)


def test_empty_table(spark):
    r = quality.report(_table(spark, []), AS_OF).first()
    assert (r.total_records, r.missing_fields_records, r.status, list(r.anomalies)) == (0, 0, "SUCCESS", [])
    assert r.is_fake_distribution == {}


def test_silent_classifier_rule(spark):
    ten = quality.report(_table(spark, [_clean(i) for i in range(10)]), AS_OF).first()
    eleven = quality.report(_table(spark, [_clean(i) for i in range(11)]), AS_OF).first()
    assert (ten.status, list(ten.anomalies)) == ("SUCCESS", [])
    assert (eleven.status, list(eleven.anomalies)) == ("WARNING", ["no_fake_labels"])


def test_title_rules(spark):
    rows = [
        ("S", "", "x", "2024-01-14", "p", True),
        ("S", None, "x", "2024-01-14", "p", True),
        ("S", "four", "x", "2024-01-14", "p", None),
        ("S", "     ", "x", "2024-01-14", "p", False),
        ("S", "", "", "2024-01-14", "p", False),
    ]
    m = quality.metrics(_table(spark, rows), AS_OF).first()
    assert (m.missing_fields_records, m.short_titles_records) == (3, 3)
    assert m.is_fake_distribution == {"True": 2, "False": 2, "None": 1}
    anomalies = quality.anomaly_rows(quality.metrics(_table(spark, rows), AS_OF)).orderBy("position").collect()
    assert [(a.position, a.rule, a.n) for a in anomalies] == [(1, "missing_fields", 3), (2, "short_titles", 3)]


def test_recency_modes(spark):
    df = _table(spark, [("S", "t", "s", e, e, False) for e in ["2024-01-14T01:00:00+02:00", "unknown", "2024-01-16"]])
    cutoff_day = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)
    instant = [r[0] for r in df.select(quality.is_recent("event_date", cutoff_day, "instant")).collect()]
    text = [r[0] for r in df.select(quality.is_recent("event_date", cutoff_day, "text")).collect()]
    assert instant == [False, False, True]
    assert text == [True, True, True]


def test_failed_read_gives_failed_report(spark, tmp_path):
    missing = str(tmp_path / "no_such_table.parquet")
    r = quality.safe_report(spark, lambda: spark.read.parquet(missing), AS_OF).first()
    assert r.status == "FAILED" and r.reason and r.total_records is None
    assert len(r.anomalies) == 1


def test_audit_is_one_scan_without_python(spark, tmp_path, capsys):
    path = str(tmp_path / "t")
    _table(spark, [_clean(i) for i in range(20)]).write.parquet(path)
    capsys.readouterr()
    quality.report(spark.read.parquet(path), AS_OF).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_per_group_metrics(spark):
    rows = [_clean(1, True), _clean(2)] + [(None, "t", "s", "bad", "p", None)]
    g = {r.source: (r.total_records, r.n_fake, r.n_unlabelled, r.invalid_dates_records)
         for r in quality.by_group(_table(spark, rows), ["source"], AS_OF).collect()}
    assert g == {"Src": (2, 1, 0, 0), None: (1, 0, 1, 1)}
