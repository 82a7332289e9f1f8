"""Audit jobs over the serving table (``news_articles``).

Each job is ``job(spark, folder)`` and returns a DataFrame; the ``*_SQL``
constants state the same result in DuckDB SQL over the same tables and are
used by the tests as an independent check.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import dates, text
from tidings.operators import quality
from tidings.plans import duckdb_expr as dx
from tidings.session import work_root
from tidings.sources import tables
from tidings.sources.reports import write_report

AS_OF = quality.DEFAULT_AS_OF
CUTOFF_SQL = "TIMESTAMPTZ '2026-06-29 00:00:00+00'"
CUTOFF_TEXT = quality.cutoff_text(AS_OF)


def quality_metrics(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The audit's six metrics over the whole serving table, in one scan and one aggregate."""
    m = quality.metrics(tables.news_articles(spark, folder), as_of)
    return m.select(*quality.METRIC_NAMES, "is_fake_distribution")


_METRICS_BODY = f"""
    count(*) AS total_records,
    count(*) FILTER (WHERE {dx.instant('event_date')} >= {CUTOFF_SQL}) AS records_last_24h,
    count(*) FILTER (WHERE {dx.incomplete()}) AS missing_fields_records,
    count(*) FILTER (WHERE {dx.short_title()}) AS short_titles_records,
    count(*) FILTER (WHERE NOT {dx.iso_valid('event_date')}) AS invalid_dates_records,
    count(*) FILTER (WHERE is_fake) AS n_true,
    count(*) FILTER (WHERE NOT is_fake) AS n_false,
    count(*) FILTER (WHERE is_fake IS NULL) AS n_null"""

_DISTRIBUTION = (
    "map_from_entries(list_filter([('True', n_true), ('False', n_false), ('None', n_null)], lambda e: e[2] > 0))"
)

QUALITY_METRICS_SQL = f"""
SELECT total_records, records_last_24h, missing_fields_records, short_titles_records,
       invalid_dates_records, {_DISTRIBUTION} AS is_fake_distribution
FROM (SELECT {_METRICS_BODY} FROM news_articles)
"""


def quality_report(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The audit report: status, six metrics, raised rule codes; FAILED when the table cannot be read.

    It is also written to the session's work folder, where it takes the place of the last one.
    """
    report = quality.safe_report(spark, lambda: tables.news_articles(spark, folder), as_of)
    write_report(report, report_place(spark))
    return report


def report_place(spark: SparkSession) -> str:
    """Where the jobs of this session keep the newest report."""
    return f"{work_root(spark).rstrip('/')}/quality_report"


def exit_status(report: DataFrame) -> int:
    """What a scheduled audit should exit with: 1 where the last of its reports is FAILED, else 0."""
    return int(report.tail(1)[0].status == "FAILED")


_RULES_LIST = (
    "list_filter(["
    "CASE WHEN missing_fields_records > 0 THEN 'missing_fields' END, "
    "CASE WHEN short_titles_records > 0 THEN 'short_titles' END, "
    "CASE WHEN invalid_dates_records > 0 THEN 'invalid_dates' END, "
    "CASE WHEN total_records > 10 AND n_true = 0 THEN 'no_fake_labels' END], lambda x: x IS NOT NULL)"
)

QUALITY_REPORT_SQL = f"""
SELECT TIMESTAMPTZ '2026-06-30 00:00:00+00' AS report_time,
       CASE WHEN len({_RULES_LIST}) > 0 THEN 'WARNING' ELSE 'SUCCESS' END AS status,
       total_records, records_last_24h, missing_fields_records, short_titles_records,
       invalid_dates_records, {_DISTRIBUTION} AS is_fake_distribution,
       {_RULES_LIST} AS anomalies, CAST(NULL AS VARCHAR) AS reason
FROM (SELECT {_METRICS_BODY} FROM news_articles)
"""


def quality_anomalies(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The anomaly rules raised by the audit metrics, one row each, in rule order."""
    return quality.anomaly_rows(quality.metrics(tables.news_articles(spark, folder), as_of))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label, the missing label as its own row."""
    return tables.news_articles(spark, folder).groupBy("is_fake").agg(F.count(F.lit(1)).alias("n"))


LABEL_DISTRIBUTION_SQL = "SELECT is_fake, count(*) AS n FROM news_articles GROUP BY is_fake"


def recent_articles(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Articles whose event instant is at or after 24 hours before the audit time."""
    df = tables.news_articles(spark, folder).select(
        "row_id", dates.event_instant("event_date").alias("event_ts")
    )
    return df.where(F.col("event_ts") >= F.lit(quality.cutoff_of(as_of)))


RECENT_ARTICLES_SQL = f"""
SELECT row_id, event_ts FROM (SELECT row_id, {dx.instant('event_date')} AS event_ts FROM news_articles)
WHERE event_ts >= {CUTOFF_SQL}
"""


def recent_articles_text_mode(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Articles whose event_date text sorts at or after the cutoff text (offsets ignored)."""
    df = tables.news_articles(spark, folder).select("row_id", "event_date")
    return df.where(quality.is_recent("event_date", as_of, mode="text"))


RECENT_ARTICLES_TEXT_MODE_SQL = f"""
SELECT row_id, event_date FROM news_articles WHERE event_date >= '{CUTOFF_TEXT}'
"""


def incomplete_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles missing a title, summary or source, with which fields are missing."""
    df = tables.news_articles(spark, folder).select(
        "row_id",
        text.is_missing("title").alias("missing_title"),
        text.is_missing("summary").alias("missing_summary"),
        text.is_missing("source").alias("missing_source"),
    )
    return df.where(F.col("missing_title") | F.col("missing_summary") | F.col("missing_source"))


INCOMPLETE_ARTICLES_SQL = f"""
SELECT row_id, {dx.missing('title')} AS missing_title, {dx.missing('summary')} AS missing_summary,
       {dx.missing('source')} AS missing_source
FROM news_articles WHERE {dx.incomplete()}
"""


def short_title_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose title has fewer than five characters ('' included, null not)."""
    df = tables.news_articles(spark, folder).select("row_id", "title")
    return df.where(text.is_short_title("title")).withColumn("title_length", F.length("title"))


SHORT_TITLE_ARTICLES_SQL = """
SELECT row_id, title, CAST(length(title) AS INTEGER) AS title_length FROM news_articles WHERE length(title) < 5
"""


def invalid_date_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose event_date is null, empty or not valid extended ISO 8601."""
    df = tables.news_articles(spark, folder).select("row_id", "event_date")
    return df.where(quality.has_invalid_date())


INVALID_DATE_ARTICLES_SQL = f"""
SELECT row_id, event_date FROM news_articles WHERE NOT {dx.iso_valid('event_date')}
"""


def iso_date_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event_date text judged once, with the rows carrying it.

    Grouping first means the regular expression runs once per distinct text,
    not once per row.
    """
    df = tables.news_articles(spark, folder).groupBy("event_date").agg(F.count(F.lit(1)).alias("n_rows"))
    return df.select("event_date", dates.is_valid_iso("event_date").alias("valid"), "n_rows")


ISO_DATE_VALIDITY_SQL = f"""
SELECT event_date, {dx.iso_valid('event_date')} AS valid, n_rows
FROM (SELECT event_date, count(*) AS n_rows FROM news_articles GROUP BY event_date)
"""


def quality_by_source(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The audit metrics per source, with label counts."""
    return quality.by_group(tables.news_articles(spark, folder), ["source"], as_of)


QUALITY_BY_SOURCE_SQL = f"""
SELECT source, {_METRICS_BODY.replace('n_true', 'n_fake').replace('n_false', 'n_not_fake')
                .replace('n_null', 'n_unlabelled')}
FROM news_articles GROUP BY source
"""


def quality_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Audit metrics per UTC event day; rows with an invalid event date form one null day."""
    df = tables.news_articles(spark, folder).withColumn("day", dates.utc_day("event_date"))
    agg = df.groupBy("day").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(quality.is_incomplete()).alias("missing_fields_records"),
        F.count_if(text.is_short_title("title")).alias("short_titles_records"),
        F.count_if(F.col("is_fake") == F.lit(True)).alias("n_fake"),
    )
    return agg.withColumn("fake_share", F.col("n_fake") / F.col("total_records"))


QUALITY_DAILY_TREND_SQL = f"""
SELECT day, total_records, missing_fields_records, short_titles_records, n_fake,
       n_fake / total_records AS fake_share
FROM (SELECT CAST({dx.utc_wall('event_date')} AS DATE) AS day, count(*) AS total_records,
             count(*) FILTER (WHERE {dx.incomplete()}) AS missing_fields_records,
             count(*) FILTER (WHERE {dx.short_title()}) AS short_titles_records,
             count(*) FILTER (WHERE is_fake) AS n_fake
      FROM news_articles GROUP BY 1)
"""
