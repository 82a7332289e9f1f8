"""What counts as JSON, on texts made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidings.functions import json, verdict, wire


def test_exactly_one_value(spark):
    good = ['{"a": 1}', "[1, 2]", "null", '"text"', " 1.50 ", '{"a": 1, "a": 2}', "{}"]
    bad = ['{"a": 1} junk', "{'a': 1}", '{"a": 1', "plain", "", "[1] [2]", '{"a": 1},"x":2', "1, 2", "1],[2", '{"a": 1}, {"a": 2}', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(json.is_json(F.col("t"))).collect()] == [True] * len(good) + [False] * len(bad)
    assert [r[0] for r in df.select(verdict.parses_as_json("t")).collect()][:6] == [True] * 6


def test_messages(spark):
    values = [b'{"title": "x"}', b'{"title": "x"} junk', b"{'title': 'x'}", b"[]", b"null", b'{"title": "\xff"}', b"{}"]
    df = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "i int, value binary").orderBy("i")
    got = [(r.m.title, r.m.corrupt) for r in df.select(wire.decode("value").alias("m")).collect()]
    assert got == [("x", False), *[(None, True)] * 5, (None, False)]


def test_values_as_text(spark):
    cases = {
        "1.50": "1.50", "1e3": "1e3", "-12345678901234567890.10": "-12345678901234567890.10", " 7 ": "7", "true": "true",
        '{"a": [1.50, "2.50", {"b":\t-0.0}], "c": "x \\" 1"}': '{"a":[1.50,"2.50",{"b":-0.0}],"c":"x \\" 1"}',
        '{"a": "\U0001f4c8 \\\\uD83D \\n é \\"1"}': '{"a":"\U0001f4c8 \\\\uD83D \\n é \\"1"}',
        '"a 1.50 \\" : 2"': 'a 1.50 " : 2', "null": None, '""': "", "[]": "[]", '"\ue000 3"': "\ue000 3",
    }
    rows = [('{"title": ' + value + ', "n": 1, "summary": "at 10:20"}', want) for value, want in cases.items()]
    df = spark.createDataFrame(rows, "value string, expected string").select(wire.decode("value", True).alias("m"), "expected")
    for row in df.collect():
        assert (row.m.title, row.m.summary, row.m.corrupt) == (row.expected, "at 10:20", False)


def test_long_texts(spark):
    text = '{"title": "' + 'a\\"1 ' * 200_000 + '", "summary": ' + "[" + "1.0," * 100_000 + "2]}"
    row = spark.createDataFrame([(text,)], "value string").select(wire.decode("value", True).alias("m")).first()
    assert len(row.m.title) == 800_000 and row.m.summary == "[" + "1.0," * 100_000 + "2]"


def test_damaged_table_gives_a_failed_report(spark, tmp_path):
    from tidings.plans import audit

    folder = tmp_path / "news_articles.parquet"
    folder.mkdir()
    row = spark.createDataFrame([(1, "s", "t", "u", "2026-01-01", "2026-01-01", True)],
                                "row_id long, source string, title string, summary string, event_date string, "
                                "publish_date string, is_fake boolean")
    row.write.mode("append").parquet(str(folder))
    part = next(p for p in folder.iterdir() if p.name.startswith("part-"))
    (folder / "part-zzz.parquet").write_bytes(part.read_bytes()[:100])  # cut short on purpose
    report = audit.quality_report(spark, str(tmp_path)).first()
    assert report.status == "FAILED" and report.reason
