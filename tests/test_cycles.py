"""Figures for each collection cycle, kept up to date by streams."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for, folder, multiset
from tidings.operators import cycles, enrich, quality
from tidings.plans import audit, streams
from tidings.plans.scoring import STAND_IN
from tidings.sources import tables
from tidings.sources.reports import read_report
from tidings.streaming.enrich import decode_rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_late_writes(spark, name):
    assert_same(streams.late_partition_writes(spark, folder(name)), duck_for(folder(name)), streams.LATE_PARTITION_WRITES_SQL)


def test_each_audit_equals_a_full_one(spark):
    audits = streams.audit_each_cycle(spark, folder("sf0.001")).orderBy("cycle_start").collect()
    raw = tables.raw_news(spark, folder("sf0.001"))
    rows = enrich.classify(decode_rows(raw.withColumn("copy", F.lit(1))), STAND_IN).cache()
    assert sum(a.n_new for a in audits) == audits[-1].total_records == raw.count()
    for a in [*audits[:3], *audits[3 : len(audits) : len(audits) // 6], audits[-1]]:
        end = a.cycle_start.astimezone() + timedelta(hours=6)
        full = quality.report(rows.where(F.col("broker_ts") < F.lit(end)), end)
        names = ["status", *quality.METRIC_NAMES, "is_fake_distribution", "anomalies"]
        assert multiset(full.select(*names).collect()) == multiset([[a[n] for n in names]])
    newest = read_report(spark, audit.report_place(spark))
    assert newest.first().total_records == audits[-1].total_records
    assert audit.exit_status(newest) == 0


def test_batches_add_up(spark):
    rows = spark.createDataFrame(
        [(f"2026-03-{d:02d}T0{h}:00:00", f"2026-03-{e:02d}T05:59:59Z", "t" * d, None, "s", d % 3 == 0) for d in range(1, 9) for h in (0, 7) for e in (1, d, 9)],
        "at string, event_date string, title string, summary string, source string, is_fake boolean",
    ).withColumn("broker_ts", F.to_timestamp(F.concat("at", F.lit("Z"))))
    parts = [rows.where(F.hash("*") % 3 == k) for k in (-2, -1, 0, 1, 2)]
    for reduce, finish in ((cycles.partition_writes, cycles.late_writes), (cycles.partial_metrics, cycles.audits)):
        split = reduce(parts[0])
        for part in parts[1:]:
            split = split.unionByName(reduce(part))
        assert multiset(finish(split).collect()) == multiset(finish(reduce(rows)).collect())


def test_a_failed_audit_tells_the_scheduler(spark, tmp_path):
    assert audit.exit_status(audit.quality_report(spark, str(tmp_path))) == 1
