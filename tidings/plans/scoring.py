"""Labelling jobs: recorded replies, classification, outages and re-scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import text as textf
from tidings.operators import backends, enrich, replies
from tidings.plans import duckdb_expr as dx
from tidings.session import work_root
from tidings.sources import tables
from tidings.sources.scratch import stored

# Offline stand-ins used by the named jobs: the scorer labels by the MD5 of
# the model input, the outage variant fails every attempt when it starts with 'f'.
STAND_IN = backends.HashStandInScorer()
OUTAGE = backends.HashStandInScorer(fail_digit=1)


def rescore_round_scorer(k: int) -> backends.HashStandInScorer:
    """The stand-in of re-scoring round ``k``: it fails texts whose MD5 digit ``k + 1`` is 'f'."""
    return backends.HashStandInScorer(fail_digit=k + 1)


def verdict_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of every recorded 200 reply that parses as JSON."""
    return replies.reply_verdicts(tables.model_replies(spark, folder))


def _duck_verdict(r: str) -> str:
    obj = (
        f"coalesce(list_bool_or(list_transform(json_keys({r}), lambda k: k <> 'text' AND "
        f"coalesce(contains(lower(json_extract_string({r}, '$.\"' || k || '\"')), 'fake'), false))), false)"
    )
    return f"(CASE WHEN json_type({r}) = 'OBJECT' THEN {obj} ELSE contains(lower({r}), 'fake') END)"


VERDICT_DECODE_SQL = f"""
SELECT exchange_id, {_duck_verdict('reply')} AS is_fake
FROM (SELECT * FROM model_replies WHERE status_code = 200 AND json_valid(reply))
"""


def score_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each recorded call resolved into one label and status."""
    calls = replies.call_outcomes(tables.model_replies(spark, folder))
    return calls.select("call_id", "request_text", "n_attempts", "score_status", "is_fake")


_CALLS_SQL = f"""
SELECT call_id, arg_min(request_text, attempt) AS request_text, CAST(count(*) AS INTEGER) AS n_attempts,
       CASE WHEN bool_or(ok) THEN 'ok' ELSE 'failed' END AS score_status,
       coalesce(arg_min(v, attempt) FILTER (WHERE ok), false) AS is_fake,
       arg_min(requested_at, attempt) AS first_at, count(error) AS timeouts,
       count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200) AS error_statuses,
       count(*) FILTER (WHERE status_code = 200 AND NOT coalesce(json_valid(reply), false)) AS bad_replies
FROM (SELECT *, CASE WHEN ok THEN {_duck_verdict('reply')} END AS v
      FROM (SELECT *, coalesce(status_code = 200 AND json_valid(reply), false) AS ok FROM model_replies))
GROUP BY call_id
"""

SCORE_OUTCOMES_SQL = f"SELECT call_id, request_text, n_attempts, score_status, is_fake FROM ({_CALLS_SQL})"


def score_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring health per UTC day: calls, failures, attempts, timeouts, error statuses, bad replies."""
    return replies.status_summary(tables.model_replies(spark, folder))


SCORE_STATUS_SUMMARY_SQL = f"""
SELECT CAST(timezone('UTC', first_at) AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE score_status = 'failed') AS failed_calls, CAST(sum(n_attempts) AS BIGINT) AS attempts,
       CAST(sum(timeouts) AS BIGINT) AS timeouts, CAST(sum(error_statuses) AS BIGINT) AS error_statuses,
       CAST(sum(bad_replies) AS BIGINT) AS bad_replies
FROM ({_CALLS_SQL}) GROUP BY 1
"""


def _stand_in_label_sql(text: str) -> str:
    return f"(substr(md5({text}), 1, 1) IN ('0', '1', '2'))"


def classify_articles(spark: SparkSession, folder: str, scorer=STAND_IN, translator=None) -> DataFrame:
    """Label every stored article through the translate-then-score backend."""
    df = tables.news_articles(spark, folder).select("row_id", "title", "summary")
    t = translator if translator is not None else backends.IdentityTranslator()
    return enrich.classify(df, scorer, t).select("row_id", "is_fake", "score_status")


CLASSIFY_ARTICLES_SQL = f"""
SELECT row_id, {_stand_in_label_sql(dx.model_input())} AS is_fake, 'ok' AS score_status FROM news_articles
"""


def classify_outage(spark: SparkSession, folder: str, scorer=OUTAGE) -> DataFrame:
    """Label stored articles while the service fails for some inputs: those get false and 'failed'."""
    df = tables.news_articles(spark, folder).select("row_id", "title", "summary")
    return enrich.classify(df, scorer).select("row_id", "is_fake", "score_status")


CLASSIFY_OUTAGE_SQL = f"""
SELECT row_id,
       CASE WHEN substr(md5(t), 1, 1) = 'f' THEN false ELSE {_stand_in_label_sql('t')} END AS is_fake,
       CASE WHEN substr(md5(t), 1, 1) = 'f' THEN 'failed' ELSE 'ok' END AS score_status
FROM (SELECT row_id, {dx.model_input()} AS t FROM news_articles)
"""


def rescore_outages(
    spark: SparkSession, folder: str, first_scorer=OUTAGE, scorer_for_round=rescore_round_scorer, rounds: int = 3
) -> DataFrame:
    """Retry the articles whose first label came from a failed call, for up to three rounds.

    The first pass's failures are checkpointed to the shared work folder, so
    the rounds start from a fixed set without rescanning the table.
    """
    work_root(spark)
    df = tables.news_articles(spark, folder).select("row_id", "title", "summary")
    first = enrich.classify(df, first_scorer, keep=True)
    failed = first.where(F.col("score_status") == "failed").select("row_id", "model_input").checkpoint(eager=True)
    out = enrich.rescore(failed, "model_input", scorer_for_round, rounds)
    return out.select("row_id", F.col("round").cast("int").alias("round"), "score_status", "is_fake")


RESCORE_OUTAGES_SQL = f"""
SELECT row_id,
       CAST(CASE WHEN substr(h, 2, 1) <> 'f' THEN 1 WHEN substr(h, 3, 1) <> 'f' THEN 2
                 WHEN substr(h, 4, 1) <> 'f' THEN 3 END AS INTEGER) AS round,
       CASE WHEN substr(h, 2, 3) = 'fff' THEN 'failed' ELSE 'ok' END AS score_status,
       CASE WHEN substr(h, 2, 3) = 'fff' THEN false ELSE {_stand_in_label_sql('t')} END AS is_fake
FROM (SELECT row_id, t, md5(t) AS h FROM (SELECT row_id, {dx.model_input()} AS t FROM news_articles))
WHERE substr(h, 1, 1) = 'f'
"""


def merge_labels(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates(row_id, is_fake)`` into ``base`` by row id; other rows and columns unchanged.

    A left join keeps every base row exactly once; merging the same updates
    again yields the same table.  The optimizer broadcasts the updates only
    when their measured size is under the broadcast threshold.
    """
    u = updates.select("row_id", F.col("is_fake").alias("new_is_fake"), F.lit(True).alias("matched"))
    merged = base.join(u, "row_id", "left")
    return merged.withColumn(
        "is_fake", F.when(F.col("matched"), F.col("new_is_fake")).otherwise(F.col("is_fake"))
    ).select(*base.columns)


def merge_rescored_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table with the labels that re-scoring recovered, stored as the table's next version."""
    ok = rescore_outages(spark, folder).where(F.col("score_status") == "ok")
    return stored(merge_labels(tables.news_articles(spark, folder), ok), "relabelled-articles")


MERGE_RESCORED_LABELS_SQL = f"""
SELECT n.row_id, n.source, n.title, n.summary, n.event_date, n.publish_date,
       CASE WHEN r.row_id IS NOT NULL THEN r.is_fake ELSE n.is_fake END AS is_fake
FROM news_articles n LEFT JOIN ({RESCORE_OUTAGES_SQL}) r ON n.row_id = r.row_id AND r.score_status = 'ok'
"""


def translate_texts(spark: SparkSession, folder: str, translator=None) -> DataFrame:
    """Every article's model input translated to English, the original kept on failure."""
    t = translator if translator is not None else backends.WordSwapTranslator()
    df = tables.news_articles(spark, folder).select("row_id", textf.model_input().alias("model_input"))
    out = enrich.translate(df, "model_input", t)
    return out.select("row_id", "text_en", F.col("translation_failed").alias("failed"))


TRANSLATE_TEXTS_SQL = f"""
SELECT row_id,
       CASE WHEN contains(t, '€') THEN t ELSE array_to_string(list_transform(string_split(t, ' '), lambda w:
            CASE WHEN w IN ('le', 'la', 'les') THEN 'the' WHEN w = 'et' THEN 'and'
                 WHEN w = 'marché' THEN 'market' ELSE w END), ' ') END AS text_en,
       contains(t, '€') AS failed
FROM (SELECT row_id, {dx.model_input()} AS t FROM news_articles)
"""


def label_from_recorded_replies(spark: SparkSession, folder: str, scorer=STAND_IN) -> DataFrame:
    """Relabel all stored articles, sending only texts without a recorded verdict to the model."""
    rows = tables.news_articles(spark, folder).select("row_id", "title", "summary")
    known = replies.latest_verdicts(tables.model_replies(spark, folder))
    return enrich.classify_known(rows, known, scorer).select("row_id", "is_fake", "label_from")


LABEL_FROM_RECORDED_REPLIES_SQL = f"""
SELECT row_id, coalesce(v.is_fake, substr(md5(text), 1, 1) IN ('0', '1', '2')) AS is_fake,
       CASE WHEN v.is_fake IS NULL THEN 'scored' ELSE 'recorded' END AS label_from
FROM (SELECT row_id, {dx.model_input()} AS text FROM news_articles) n
LEFT JOIN (
  SELECT request_text, arg_max(v.is_fake, (requested_at, exchange_id)) AS is_fake
  FROM ({VERDICT_DECODE_SQL}) v JOIN model_replies USING (exchange_id) GROUP BY request_text
) v ON v.request_text = n.text
"""
