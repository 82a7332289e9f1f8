"""Streaming jobs: the stream equals the batch decode, restarts and replays add nothing, failures lose nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder, multiset
from tidings.operators import enrich, messages
from tidings.plans import scoring, streams
from tidings.session import new_location
from tidings.sources import tables
from tidings.streaming.enrich import ENRICHED_COLUMNS, EnrichSinks, SinkWriteError, run_available

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def expected(spark):
    """The batch form of the enrichment: decode, label, partition."""
    decoded = messages.decode_messages(tables.raw_news(spark, folder(SMALL)))
    labelled = enrich.classify(decoded, scoring.STAND_IN)
    from tidings.functions import dates

    rows = labelled.select(*ENRICHED_COLUMNS[:-3], *dates.partition_values("event_date"))
    return multiset(rows.collect())


def test_stream_enrich_equals_batch(spark, expected):
    assert multiset(streams.stream_enrich(spark, folder(SMALL)).collect()) == expected


def test_restart_after_crash_mid_batch(spark, expected):
    assert multiset(streams.stream_restart(spark, folder(SMALL)).collect()) == expected


def test_parked_batch_loses_nothing(spark, expected):
    assert multiset(streams.stream_sink_failure(spark, folder(SMALL)).collect()) == expected


def test_raise_policy_stops_then_restart_completes(spark, expected):
    topic = streams.staged_topic(spark, folder(SMALL))
    run = streams.new_run(spark)
    failing = EnrichSinks(run.serving, run.lake, scorer=scoring.STAND_IN, fail_serving=frozenset({1}))
    with pytest.raises(Exception, match=SinkWriteError.__name__):
        run_available(streams._enrich_stream(spark, topic), failing, run.checkpoint)
    healthy = EnrichSinks(run.serving, run.lake, scorer=scoring.STAND_IN)
    run_available(streams._enrich_stream(spark, topic), healthy, run.checkpoint)
    lake_rows = streams.read_enriched_lake(spark, run.lake).select(*ENRICHED_COLUMNS)
    assert multiset(lake_rows.collect()) == expected
    served = streams.read_serving(spark, run.serving)
    assert served.count() == len(expected)


def test_available_now_rerun_is_a_no_op(spark):
    topic = streams.staged_topic(spark, folder(SMALL))
    out, checkpoint = new_location(spark, "decoded"), new_location(spark, "checkpoint")
    sink = streams.TaggedSink(out, streams._decoded)
    run_available(streams._enrich_stream(spark, topic), sink, checkpoint)
    first = spark.read.parquet(out).count()
    run_available(streams._enrich_stream(spark, topic), sink, checkpoint)
    assert spark.read.parquet(out).count() == first == tables.raw_news(spark, folder(SMALL)).count()
    batches = spark.read.parquet(out).select("batch").distinct().count()
    assert batches > 1


def test_replay_with_new_checkpoint_doubles_by_run(spark, expected):
    out = streams.stream_replay_new_checkpoint(spark, folder(SMALL))
    per_run = {r.run: r.n for r in out.groupBy("run").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_run == {1: len(expected), 2: len(expected)}


class FileCountingScorer:
    """A remote-style scorer that answers like the stand-in and logs each call to a file (made up for the test)."""

    def __init__(self, log_path):
        self.log_path = log_path

    def call(self, text):
        import hashlib
        import json

        from tidings.operators.backends import Reply

        with open(self.log_path, "a", encoding="utf-8") as f:
            f.write(json.dumps(text) + "\n")
        label = "FAKE" if hashlib.md5(text.encode()).hexdigest()[0] in "012" else "REAL"
        return Reply(200, json.dumps({"text": text, "label": label}), None)


def test_each_message_scored_once_and_sinks_agree(spark, expected, tmp_path):
    from tidings.functions.text import model_input

    log = tmp_path / "calls.log"
    topic = streams.staged_topic(spark, folder(SMALL), batches=1)
    run = streams.new_run(spark)
    sinks = EnrichSinks(run.serving, run.lake, scorer=FileCountingScorer(str(log)))
    run_available(streams._enrich_stream(spark, topic), sinks, run.checkpoint)
    lake_rows = streams.read_enriched_lake(spark, run.lake).select(*ENRICHED_COLUMNS)
    assert multiset(lake_rows.collect()) == expected
    calls = log.read_text(encoding="utf-8").splitlines()
    distinct_inputs = lake_rows.select(model_input()).distinct().count()
    assert len(calls) == len(set(calls)) == distinct_inputs
    served = streams.read_serving(spark, run.serving).select("msg_partition", "msg_offset", "copy", "is_fake")
    both = served.join(lake_rows.select("msg_partition", "msg_offset", "copy", F.col("is_fake").alias("lake_label")),
                       ["msg_partition", "msg_offset", "copy"])
    assert both.count() == len(expected)
    assert both.where(F.col("is_fake") != F.col("lake_label")).count() == 0


def test_topic_is_replayed_in_offset_order(spark):
    topic, seen = streams.staged_topic(spark, folder(SMALL), batches=4, files=3), []

    def note(batch, _):
        parts, files = batch.rdd.getNumPartitions(), batch.inputFiles()
        low = batch.agg(F.min(F.struct("msg_partition", "msg_offset")), F.max(F.struct("msg_partition", "msg_offset")))
        seen.append((parts, len(files), *low.first()))

    run_available(topic.read_stream(spark), note, new_location(spark, "checkpoint"))
    assert len(seen) == 4
    assert all(earlier[3] <= later[2] for earlier, later in zip(seen, seen[1:]))
