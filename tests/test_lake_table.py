"""Rewriting partitions of a lake, on rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import multiset
from tidings.schema import ARTICLE_FIELDS, LAKE
from tidings.sources.lake_table import LakeTable

ROWS = [(s, "t", None, "", "2026", label, *day) for s in ("a", "", None) for label in (True, None) for day in [(2026, 3, 1), (2026, 3, 2), (None,) * 3]] * 4


@pytest.fixture
def table(spark, tmp_path):
    lake = LakeTable(str(tmp_path / "lake"))
    for part in (ROWS[:10], ROWS[10:], []):
        lake.write(spark.createDataFrame(part, LAKE).repartition(3))
    return lake


def contents(spark, lake):
    return multiset(lake.read(spark).collect())


def files(spark, lake):
    return {r.day: r.n_files for r in lake.partition_files(spark).collect()}


def test_rows_come_back(spark, table):
    assert contents(spark, table) == multiset(ROWS)
    assert min(files(spark, table).values()) > 1


@pytest.mark.parametrize("rows_per_file, n_files", [(1000, 1), (24, 1), (23, 2), (5, 5), (1, 24)])
def test_compaction(spark, table, rows_per_file, n_files):
    for _ in range(2):
        table.compact(spark, rows_per_file)
        assert contents(spark, table) == multiset(ROWS)
        assert files(spark, table) == {1: n_files, 2: n_files, None: n_files}
        folders = table.folders(spark)
    table.compact(spark, rows_per_file)
    assert table.folders(spark) == folders  # nothing left to do


def test_rows_added_meanwhile_stay(spark, table, monkeypatch):
    write = LakeTable.write

    def slow(self, rows, *args):
        write(self, spark.createDataFrame(ROWS[:1], LAKE))
        write(self, rows, *args)

    monkeypatch.setattr(LakeTable, "write", slow)
    table.compact(spark)
    assert contents(spark, table) == multiset(ROWS + ROWS[:1])


def test_broken_run_changes_nothing(spark, table):
    def fail(value):
        raise ValueError("made to fail")

    before = table.folders(spark)
    failing = table.read(spark).withColumn("source", F.udf(fail)("source"))
    with pytest.raises(Exception, match="made to fail"):
        table.write(failing, before)
    assert table.folders(spark) == before
    assert contents(spark, table) == multiset(ROWS)


def test_new_labels(spark, table):
    before = table.folders(spark)
    labels = spark.createDataFrame([("a", "t", None, "", "2026", False), (None, "other", None, "", "2026", False)], "source string, title string, summary string, event_date string, publish_date string, is_fake boolean")
    table.relabel(labels)
    want = multiset((*r[:5], False if r[0] == "a" else r[5], *r[6:]) for r in ROWS)
    assert contents(spark, table) == want
    after = table.folders(spark)
    assert after != before
    table.relabel(labels)
    assert table.folders(spark) == after
    table.relabel(table.read(spark).where("day = 2 and source = ''").select(*ARTICLE_FIELDS, F.lit(True).alias("is_fake")).distinct())
    assert multiset(table.read(spark).where("source = ''").select("is_fake").distinct().collect()) == [(True,)]
