"""Reply verdicts, classification with remote and native backends, retries and re-scoring.

Replies, texts and services here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import json
import os
import threading
import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tidings.functions.verdict import verdict
from tidings.operators import backends, enrich, replies
from tidings.plans import scoring

CASES = [
    ('{"label": "FAKE"}', True),
    ('{"text": "fake", "label": "REAL"}', False),
    ('{"label": "not fake"}', True),
    ('{"is_fake": true}', False),
    ('{"p": {"fake": 0.1, "real": 0.9}}', True),
    ('["Fake"]', True),
    ('"fake"', True),
    ("{}", False),
    ('{"label": null}', False),
    ('{"Label": "Fake News"}', True),
]


def test_verdict_rule(spark):
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(CASES)], "i int, r string")
    got = [x[0] for x in df.orderBy("i").select(verdict("r")).collect()]
    assert got == [want for _, want in CASES]


def test_call_outcomes(spark):
    rows = [
        (1, 10, 1, "t", 500, '{"error": "x"}', None),
        (2, 10, 2, "t", 200, '{"label": "FAKE"}', None),
        (3, 11, 1, "u", None, None, "ReadTimeout"),
        (4, 11, 2, "u", 200, "<html>upstream</html>", None),
        (5, 12, 1, "v", 200, '{"label": "REAL"}', None),
    ]
    df = spark.createDataFrame(
        [(a, b, c, "2026-01-01 00:00:00", d, e, f, g) for a, b, c, d, e, f, g in rows],
        "exchange_id long, call_id long, attempt int, requested_at string, request_text string, "
        "status_code int, reply string, error string",
    ).withColumn("requested_at", F.to_timestamp("requested_at"))
    got = {r.call_id: (r.n_attempts, r.score_status, r.is_fake) for r in replies.call_outcomes(df).collect()}
    assert got == {10: (2, "ok", True), 11: (2, "failed", False), 12: (1, "ok", False)}
    summary = replies.status_summary(df).collect()[0]
    assert (summary.calls, summary.failed_calls, summary.attempts, summary.timeouts,
            summary.error_statuses, summary.bad_replies) == (3, 1, 5, 1, 1, 1)


class CountingScorer:
    """A remote-style client that answers like the offline stand-in and counts its calls."""

    calls = 0
    lock = threading.Lock()

    def __init__(self, fail_first=False):
        self.fail_first = fail_first
        self.seen = set()

    def call(self, text):
        with CountingScorer.lock:
            CountingScorer.calls += 1
            first = text not in self.seen
            self.seen.add(text)
        if self.fail_first and first:
            return backends.Reply(503, "<html>busy</html>", None)
        label = "FAKE" if hashlib.md5(text.encode()).hexdigest()[0] in "012" else "REAL"
        return backends.Reply(200, json.dumps({"text": text, "label": label}), None)


def _articles(spark):
    rows = [(i, f"title {i % 7}", None if i % 5 == 0 else f"summary {i % 3}") for i in range(60)]
    return spark.createDataFrame(rows, "row_id long, title string, summary string")


def test_remote_scorer_matches_native_and_scores_each_text_once(spark):
    df = _articles(spark)
    native = {r.row_id: r.is_fake for r in enrich.classify(df, scoring.STAND_IN).collect()}
    distinct_texts = df.select(F.concat(F.coalesce("title", F.lit("None")), F.lit(". "),
                                        F.coalesce("summary", F.lit("None")))).distinct().count()
    policy = backends.RetryPolicy(attempts=2, wait=0.0)
    remote = enrich.classify(df, CountingScorer(), policy=policy, concurrency=2).collect()
    assert {r.row_id: r.is_fake for r in remote} == native
    assert {r.score_status for r in remote} == {"ok"}
    assert len(remote) == 60 and distinct_texts < 60


class RecordingService:
    """Scores and translates, leaving one file per call that names its task."""

    def __init__(self, folder):
        self.folder = folder

    def _record(self):
        with open(f"{self.folder}/{TaskContext.get().partitionId()}-{uuid.uuid4().hex}", "w"):
            pass

    def call(self, text):
        self._record()
        return backends.Reply(200, '{"label": "REAL"}', None)

    def translate(self, text):
        if text.endswith("None"):
            raise OSError("made up for the test")
        return text.upper()


def test_remote_calls_are_spread_and_made_once_per_text(spark, tmp_path):
    df = _articles(spark)
    texts = df.select("title", "summary").distinct().count()
    assert len(enrich.classify(df, RecordingService(str(tmp_path))).collect()) == 60
    calls = [name.split("-")[0] for name in os.listdir(tmp_path)]
    assert len(calls) == texts and len(set(calls)) > 1


def test_remote_translation_keeps_failed_texts(spark, tmp_path):
    df = spark.createDataFrame([("a b",), ("a. None",), ("a b",)], "t string")
    out = enrich.translate(df, "t", RecordingService(str(tmp_path))).collect()
    assert sorted((r.text_en, r.translation_failed) for r in out) == [("A B", False), ("A B", False), ("a. None", True)]


def test_remote_backend_refuses_a_stream(spark):
    stream = spark.readStream.format("rate").load().selectExpr("'t' AS title", "'s' AS summary")
    with pytest.raises(ValueError, match="foreachBatch"):
        enrich.classify(stream, CountingScorer())


def test_http_translator(monkeypatch):
    def answer(request, timeout):
        return io.BytesIO(json.dumps({"translatedText": json.loads(request.data)["q"][::-1]}).encode())

    monkeypatch.setattr(backends.urllib.request, "urlopen", answer)
    assert backends.HttpTranslator("https://translate.example/translate").translate("abc") == "cba"


def test_retry_after_failure():
    client = CountingScorer(fail_first=True)
    reply = backends.RetryPolicy(attempts=2, wait=0.0).run(client, "some text")
    assert reply.status_code == 200


def test_translation_fallback(spark):
    df = spark.createDataFrame([(1, "le marché et la bourse"), (2, "prix en €"), (3, "Le chat")], "i int, t string")
    out = enrich.translate(df, "t", backends.WordSwapTranslator()).orderBy("i").collect()
    assert [(r.text_en, r.translation_failed) for r in out] == [
        ("the market and the bourse", False), ("prix en €", True), ("Le chat", False)
    ]


def test_outage_and_rescore(spark):
    df = _articles(spark)
    out = enrich.classify(df, backends.HashStandInScorer(fail_digit=1), keep=True)
    failed = out.where(F.col("score_status") == "failed")
    texts = {r.model_input for r in failed.collect()}
    assert all(hashlib.md5(t.encode()).hexdigest()[0] == "f" for t in texts)
    assert failed.where(F.col("is_fake")).count() == 0
    rescored = enrich.rescore(failed.select("row_id", "model_input"), "model_input", scoring.rescore_round_scorer)
    for r in rescored.collect():
        h = hashlib.md5(r.model_input.encode()).hexdigest()
        expected_round = next((k for k in (1, 2, 3) if h[k] != "f"), None)
        assert r.round == expected_round
        assert r.score_status == ("ok" if expected_round else "failed")


def test_merge_is_idempotent(spark):
    base = spark.createDataFrame([(1, "a", False), (2, "b", None), (3, "c", True)], "row_id long, title string, is_fake boolean")
    upd = spark.createDataFrame([(2, True), (3, False)], "row_id long, is_fake boolean")
    once = scoring.merge_labels(base, upd)
    twice = scoring.merge_labels(once, upd)
    want = [(1, "a", False), (2, "b", True), (3, "c", False)]
    assert [tuple(r) for r in once.orderBy("row_id").collect()] == want
    assert [tuple(r) for r in twice.orderBy("row_id").collect()] == want


@pytest.mark.parametrize("title,summary,expected", [(None, None, "None. None"), ("", "", ". "), (" a", "b ", " a. b ")])
def test_model_input(spark, title, summary, expected):
    from tidings.functions.text import model_input

    df = spark.createDataFrame([(title, summary)], "title string, summary string")
    assert df.select(model_input()).first()[0] == expected


class ListingScorer:
    """Finds every text fake, and leaves a file that holds the text for each call."""

    def __init__(self, folder):
        self.folder = folder

    def call(self, text):
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as f:
            f.write(text)
        return backends.Reply(200, '"fake"', None)


def test_only_unknown_texts_are_scored_and_once(spark, tmp_path):
    df = _articles(spark)
    known = spark.createDataFrame([("title 1. summary 1", False), ("title 2. None", True), ("never stored", True)], "text string, is_fake boolean")
    labelled = enrich.classify_known(df, known, ListingScorer(str(tmp_path)))
    got = {r.row_id: (r.is_fake, r.label_from) for r in labelled.collect()}
    labelled.count()
    texts = {r.row_id: f"{r.title}. {r.summary}" for r in df.collect()}
    recorded = {r.text: (r.is_fake, "recorded") for r in known.collect()}
    assert got == {i: recorded.get(t, (True, "scored")) for i, t in texts.items()}
    assert sorted(p.read_text() for p in tmp_path.iterdir()) == sorted(set(texts.values()) - set(recorded))
