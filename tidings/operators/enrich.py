"""Labelling articles: model input, translation, scoring and verdict.

``classify`` adds ``is_fake`` (never null) and ``score_status`` (``ok`` or
``failed``) to any DataFrame of articles (a streaming one takes native backends only):

1. build the model input natively (``title. summary``, nulls as ``None``);
2. translate it, keeping the original text when translation fails;
3. score it, natively for offline stand-ins, or through a remote client;
4. read the reply with the native verdict rule; a call whose attempts all
   failed is labelled ``false`` with status ``failed``.

With a remote backend each **distinct** text is sent once: texts are reduced
to distinct values keyed by their SHA-256, scored in ``mapInPandas`` with one
client per task, and the labels are joined back on the key.  Identical articles
therefore always get the same label, even from a non-deterministic service,
and re-collected copies cost no extra calls.  The join is a shuffle join on a
32-byte key; adaptive execution splits a hot text (for example the ``None.
None`` input of corrupt messages) across tasks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import text as textf
from tidings.functions.verdict import parses_as_json, verdict
from tidings.operators import backends
from tidings.operators.backends import call_all
from tidings.sources.scratch import stored


def _key(c: Column) -> Column:
    return F.unhex(F.sha2(c, 256))


def _remote_map(df: DataFrame, text_col: str, fn, out_schema: str, parallelism: int | None) -> DataFrame:
    """Apply a Python backend to each distinct text of ``df[text_col]``; returns (text_key, ...).

    The texts are dealt to ``parallelism`` tasks, by default as many as the
    session has shuffle partitions: calls are slow, however small the texts.
    """
    if df.isStreaming:
        raise ValueError("a remote backend needs whole batches: label the batches of a stream inside foreachBatch")
    distinct = df.select(_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text")).distinct()
    tasks = parallelism or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return distinct.repartition(tasks, "text_key").mapInPandas(fn, out_schema)


def translate(
    df: DataFrame,
    text_col: str,
    translator,
    out: str = "text_en",
    parallelism: int | None = None,
    concurrency: int = 4,
) -> DataFrame:
    """Add ``out`` (translation, or the original on failure) and ``translation_failed``."""
    if backends.is_native(translator):
        translated, failed = translator.column(F.col(text_col))
        return df.withColumn("translation_failed", failed).withColumn(
            out, F.coalesce(translated, F.col(text_col))
        )

    def attempt(text: str) -> str | None:
        try:
            return translator.translate(text)
        except Exception:  # a failed translation keeps the original text
            return None

    def run(batches):
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                yield pd.DataFrame({"text_key": pdf["text_key"], "translated": list(pool.map(attempt, pdf["text"]))})

    done = _remote_map(df, text_col, run, "text_key binary, translated string", parallelism)
    joined = df.withColumn("text_key", _key(F.col(text_col))).join(done, "text_key", "left")
    return (
        joined.withColumn("translation_failed", F.col("translated").isNull())
        .withColumn(out, F.coalesce(F.col("translated"), F.col(text_col)))
        .drop("translated", "text_key")
    )


def _remote_scores(df: DataFrame, text_col: str, scorer, policy, concurrency, parallelism) -> DataFrame:
    def run(batches):
        for pdf in batches:
            replies = call_all(scorer, list(pdf["text"]), policy, concurrency)
            yield pd.DataFrame(
                {
                    "text_key": pdf["text_key"],
                    "status_code": pd.array([r.status_code for r in replies], dtype="Int32"),
                    "reply": [r.body for r in replies],
                }
            )

    return _remote_map(df, text_col, run, "text_key binary, status_code int, reply string", parallelism)


def score(
    df: DataFrame,
    text_col: str,
    scorer,
    policy: backends.RetryPolicy = backends.RetryPolicy(),
    concurrency: int = 4,
    parallelism: int | None = None,
) -> DataFrame:
    """Add ``status_code``, ``reply``, ``score_status`` and ``is_fake`` for ``df[text_col]``."""
    if backends.is_native(scorer):
        s = scorer.column(F.col(text_col))
        scored = df.withColumn("status_code", s["status_code"]).withColumn("reply", s["reply"])
    else:
        done = _remote_scores(df, text_col, scorer, policy, concurrency, parallelism)
        scored = df.withColumn("text_key", _key(F.col(text_col))).join(done, "text_key", "left").drop("text_key")
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False)) & parses_as_json("reply")
    return scored.withColumn("score_status", F.when(ok, F.lit("ok")).otherwise(F.lit("failed"))).withColumn(
        "is_fake", F.when(ok, verdict("reply")).otherwise(F.lit(False))
    )


def classify(
    df: DataFrame,
    scorer,
    translator=None,
    policy: backends.RetryPolicy = backends.RetryPolicy(),
    concurrency: int = 4,
    parallelism: int | None = None,
    keep: bool = False,
) -> DataFrame:
    """Label articles: adds ``is_fake`` and ``score_status`` (and the work columns when ``keep``).

    An existing ``is_fake`` column is replaced: the stored label is ignored.
    """
    work = df.drop("is_fake").withColumn("model_input", textf.model_input())
    text_col = "model_input"
    if translator is not None:
        work = translate(work, "model_input", translator, out="text_en", parallelism=parallelism, concurrency=concurrency)
        text_col = "text_en"
    out = score(work, text_col, scorer, policy, concurrency, parallelism)
    if keep:
        return out
    return out.drop("model_input", "text_en", "translation_failed", "status_code", "reply")


def classify_known(df: DataFrame, verdicts: DataFrame, scorer, **options) -> DataFrame:
    """Label articles from known ``verdicts`` (``text``, ``is_fake``) and send only other texts to ``scorer``.

    Adds ``is_fake``, never null, and ``label_from``: ``recorded`` or
    ``scored``.  Articles are first reduced to their different texts, so each
    unknown one is scored once, and stored before labels are joined back, so
    none is scored again.  ``options`` go to ``score``.
    """
    work = df.drop("is_fake", "label_from").withColumn("model_input", textf.model_input())
    texts = work.select(_key(F.col("model_input")).alias("key"), F.col("model_input").alias("text")).distinct()
    known = verdicts.select(_key(F.col("text")).alias("key"), F.col("is_fake").alias("known"))
    texts = stored(texts.join(known, "key", "left"), "texts-to-label")
    new = score(texts.where(F.col("known").isNull()), "text", scorer, **options).select("key", "is_fake", F.lit("scored").alias("label_from"))
    old = texts.where(F.col("known").isNotNull()).select("key", F.col("known").alias("is_fake"), F.lit("recorded").alias("label_from"))
    labels = stored(old.unionByName(new), "text-labels")
    return work.withColumn("key", _key(F.col("model_input"))).join(labels, "key").drop("key", "model_input")


def rescore(
    failed: DataFrame,
    text_col: str,
    scorer_for_round,
    rounds: int = 3,
    policy: backends.RetryPolicy = backends.RetryPolicy(),
    concurrency: int = 4,
) -> DataFrame:
    """Retry scoring of failed rows round after round until all succeed or ``rounds`` pass.

    ``scorer_for_round(k)`` gives the backend of round ``k`` (1-based).  Each
    round scores only the rows still failed.  A remote round's replies are
    checkpointed before they are split into successes and failures, so no
    call is repeated and both sides see the same replies.  Adds ``round``
    (the round that succeeded, or null), ``score_status`` and ``is_fake``.
    """
    pending = failed.drop("is_fake", "score_status", "status_code", "reply")
    done = []
    for k in range(1, rounds + 1):
        scorer = scorer_for_round(k)
        scored = score(pending, text_col, scorer, policy, concurrency)
        if not backends.is_native(scorer):
            scored = scored.checkpoint(eager=True)
        done.append(
            scored.where(F.col("score_status") == "ok").withColumn("round", F.lit(k)).drop("status_code", "reply")
        )
        pending = scored.where(F.col("score_status") == "failed").drop(
            "is_fake", "score_status", "status_code", "reply"
        )
    rest = (
        pending.withColumn("score_status", F.lit("failed"))
        .withColumn("is_fake", F.lit(False))
        .withColumn("round", F.lit(None).cast("int"))
    )
    out = rest
    for d in done:
        out = out.unionByName(d)
    return out
