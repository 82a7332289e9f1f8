"""Exact copies against a plain version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import re
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidings.llm import duplicates

TEXTS = [
    (5, "a b"), (3, "a  b"), (9, "a\n\tb"), (4, " a b"), (7, None), (2, ""), (8, " "), (1, "x" * 100_000), (6, "x" * 100_000),
    (6, "x" * 100_000), (10, "A b"), (11, "a b"), (12, "é"), (None, "é"), (None, "only"), (None, "only"),
]


def plain(rows):
    """Every row's id, the id that stays, the size of its group and its digest."""
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    out = []
    for text, keys in groups.items():
        keep = min((k for k in keys if k is not None), default=None)
        out += [(k, keep, len(keys), hashlib.sha256(text.encode()).hexdigest()) for k in keys]
    return sorted(out, key=repr)


@pytest.mark.parametrize("digest", [duplicates.sha256, lambda text: F.length(text).cast("string"), lambda text: F.lit("same")])
def test_equals_plain_version(spark, tmp_path, digest):
    path = str(tmp_path / "texts.parquet")
    # An extra column is named like one that the operator makes.
    spark.createDataFrame([(k, t, 0) for k, t in TEXTS], "doc_id long, text string, digest int").repartition(3).write.parquet(path)
    got = duplicates.duplicates(spark, path, digest=digest).collect()
    want = plain(TEXTS)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in got), key=repr) == [w[:3] for w in want]
    assert sum(r.kept for r in got) == len({w[3] for w in want})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    if digest is duplicates.sha256:
        assert sorted((r.digest for r in got)) == sorted(w[3] for w in want)


def test_state_lasts(spark, tmp_path):
    path, checkpoint = str(tmp_path / "texts.parquet"), str(tmp_path / "seen")
    spark.createDataFrame(TEXTS[:8], "doc_id long, text string").write.parquet(path)
    duplicates.duplicates(spark, path, checkpoint=checkpoint)
    spark.createDataFrame(TEXTS[8:], "doc_id long, text string").write.mode("append").parquet(path)
    got = duplicates.duplicates(spark, path, checkpoint=checkpoint).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.digest) for r in got), key=repr) == plain(TEXTS)


def test_no_rows(spark, tmp_path):
    path = str(tmp_path / "texts.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(path)
    assert duplicates.duplicates(spark, path).collect() == []


def test_state_of_few_texts_reserves_no_disk(spark, tmp_path):
    def logs():
        return {log for folder in Path(tempfile.gettempdir()).glob("spark*") for log in folder.rglob("MANIFEST-*")}

    path, before = str(tmp_path / "texts.parquet"), logs()
    spark.createDataFrame(TEXTS, "doc_id long, text string").write.parquet(path)
    duplicates.duplicates(spark, path)
    new = logs() - before
    assert new and all(log.stat().st_blocks * 512 < 1 << 20 for log in new)
