"""Operators over recorded scoring exchanges (``model_replies``).

A scoring call makes one or two attempts.  An attempt succeeds when the
service answered 200 with a body that parses as JSON; the call's label is the
verdict of its first successful attempt, and ``false`` with status
``failed`` when no attempt succeeded.  Per-call results come from one hash
aggregate keyed by ``call_id`` (a call has at most a few attempts, so no
group is large), and the daily summary aggregates those per-call rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import dates
from tidings.functions.verdict import parses_as_json, verdict


def with_attempt_outcome(replies: DataFrame) -> DataFrame:
    """Attempts with ``succeeded`` and the ``verdict`` of successful ones."""
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False)) & parses_as_json("reply")
    return replies.withColumn("succeeded", ok).withColumn("verdict", F.when(ok, verdict("reply")))


def reply_verdicts(replies: DataFrame) -> DataFrame:
    """The verdict of every 200 reply that parses as JSON, one row per exchange."""
    a = with_attempt_outcome(replies).where(F.col("succeeded"))
    return a.select("exchange_id", F.col("verdict").alias("is_fake"))


def latest_verdicts(replies: DataFrame) -> DataFrame:
    """The last verdict of every text that was ever scored: ``text`` and ``is_fake``.

    Failed attempts and replies that are no JSON have no verdict and change nothing.
    """
    when = F.struct("requested_at", "exchange_id")
    read = with_attempt_outcome(replies).where(F.col("succeeded"))
    return read.groupBy(F.col("request_text").alias("text")).agg(F.max_by("verdict", when).alias("is_fake"))


def call_outcomes(replies: DataFrame) -> DataFrame:
    """One row per call: request text, attempts, status and label, plus counters for summaries."""
    a = with_attempt_outcome(replies)
    first_ok_attempt = F.when(F.col("succeeded"), F.col("attempt"))
    g = a.groupBy("call_id").agg(
        F.min_by("request_text", "attempt").alias("request_text"),
        F.count(F.lit(1)).cast("int").alias("n_attempts"),
        F.max(F.col("succeeded").cast("int")).alias("any_ok"),
        F.min_by("verdict", first_ok_attempt).alias("first_verdict"),
        F.min_by("requested_at", "attempt").alias("first_requested_at"),
        F.count("error").alias("timeouts"),
        F.count_if(F.col("status_code").isNotNull() & (F.col("status_code") != 200)).alias("error_statuses"),
        F.count_if((F.col("status_code") == 200) & ~parses_as_json("reply")).alias("bad_replies"),
    )
    ok = F.col("any_ok") == 1
    return g.select(
        "call_id",
        "request_text",
        "n_attempts",
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("score_status"),
        F.when(ok, F.coalesce(F.col("first_verdict"), F.lit(False))).otherwise(F.lit(False)).alias("is_fake"),
        "first_requested_at",
        "timeouts",
        "error_statuses",
        "bad_replies",
    )


def status_summary(replies: DataFrame) -> DataFrame:
    """Scoring health per UTC day of each call's first attempt."""
    calls = call_outcomes(replies).withColumn("day", dates.utc_day_of_instant("first_requested_at"))
    return calls.groupBy("day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("score_status") == "failed").alias("failed_calls"),
        F.sum("n_attempts").cast("long").alias("attempts"),
        F.sum("timeouts").alias("timeouts"),
        F.sum("error_statuses").alias("error_statuses"),
        F.sum("bad_replies").alias("bad_replies"),
    )
