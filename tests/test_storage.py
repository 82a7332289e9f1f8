"""Lake, serving table and report storage: round trips, pruning and replay safety."""

from __future__ import annotations

import datetime as dt
import os

from tidings.plans import storage
from tidings.schema import LAKE, SERVING
from tidings.sources import lake
from tidings.sources.serving import ServingTable

# Made-up articles with odd text: Unicode, white space, markup, empty and null fields.
ROWS = [
    ("Écho", " Titre  ", "<p>x</p>...", "2026-03-14T08:54:53+01:00", "p", True, 2026, 3, 14),
    ("", "", "", "2026-03-31", "p", False, 2026, 3, 31),
    (None, None, None, None, None, None, None, None, None),
    ("S", "emoji 📈​", "nbsp\xa0", "bad date", "p", None, None, None, None),
    ("Écho", " Titre  ", "<p>x</p>...", "2026-03-14T08:54:53+01:00", "p", True, 2026, 3, 14),
    ("T", "t", "s", "2026-04-01T00:00:00Z", "p", False, 2026, 4, 1),
]


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lake_round_trip_keeps_nulls_and_appends(spark, tmp_path):
    path = str(tmp_path / "lake")
    df = spark.createDataFrame(ROWS, LAKE)
    lake.write_lake(df, path)
    assert _multiset(lake.read_lake(spark, path)) == _multiset(df)
    assert any("__HIVE_DEFAULT_PARTITION__" in d for d in os.listdir(path))
    lake.write_lake(df, path)
    assert len(lake.read_lake(spark, path).collect()) == 2 * len(ROWS)


def test_lake_slice_prunes_partitions(spark, tmp_path, capsys):
    path = str(tmp_path / "lake")
    lake.write_lake(spark.createDataFrame(ROWS, LAKE), path)
    sliced = storage.read_lake_slice(spark, path, dt.date(2026, 3, 1), dt.date(2026, 3, 31))
    assert sorted(r.day for r in sliced.collect()) == [14, 14, 31]
    capsys.readouterr()
    sliced.explain()
    assert "PartitionFilters: [" in capsys.readouterr().out


def test_serving_batch_id_makes_append_replay_safe(spark, tmp_path):
    table = ServingTable(str(tmp_path / "serving"))
    batch = spark.createDataFrame([r[:6] for r in ROWS], SERVING)
    table.append(batch, batch_id="b1")
    table.append(batch, batch_id="b1")
    assert len(table.read(spark).collect()) == len(ROWS)
    table.append(batch)
    table.append(batch)
    assert len(table.read(spark).collect()) == 3 * len(ROWS)
    assert _multiset(table.read(spark)) == sorted([tuple(r[:6]) for r in ROWS] * 3, key=repr)


def test_report_replaces_previous(spark, tmp_path):
    path = str(tmp_path / "report")
    first = spark.createDataFrame([r[:6] for r in ROWS], SERVING)
    storage.write_report(storage.quality.report(first), path)
    storage.write_report(storage.quality.report(first.limit(1)), path)
    back = storage.read_report(spark, path).collect()
    assert len(back) == 1 and back[0].total_records == 1
    newest = max(os.listdir(path))
    assert len([f for f in os.listdir(os.path.join(path, newest)) if f.endswith(".json")]) == 1


def test_reconcile_counts_differences(spark):
    serving = spark.createDataFrame([r[:6] for r in ROWS], SERVING)
    lake_rows = spark.createDataFrame(ROWS[1:], LAKE)
    diff = storage.reconcile(serving, lake_rows).collect()
    assert [(r.title, r.n_serving, r.n_lake) for r in diff] == [(" Titre  ", 2, 1)]
