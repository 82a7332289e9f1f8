"""Dashboard and housekeeping jobs over the serving table (``news_articles``)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import dates, text
from tidings.operators import articles, quality, stories
from tidings.plans import duckdb_expr as dx
from tidings.sources import tables
from tidings.sources.scratch import stored

AS_OF = quality.DEFAULT_AS_OF
FIELDS = "source, title, summary, event_date, publish_date"


def bi_slice(
    spark: SparkSession,
    folder: str,
    source: str = "Le Hibou Satirique",
    is_fake: bool = True,
    day_from: date = date(2026, 4, 1),
    day_to: date = date(2026, 4, 30),
) -> DataFrame:
    """Stored articles of one source and label whose UTC publication day is in a range.

    The source and label predicates reach the Parquet scan (or the database
    for a JDBC table); the day is derived from the publication date text.
    """
    df = tables.news_articles(spark, folder)
    df = df.where((F.col("source") == F.lit(source)) & (F.col("is_fake") == F.lit(is_fake)))
    day = dates.utc_day("publish_date")
    return df.where(day.between(F.lit(day_from), F.lit(day_to)))


BI_SLICE_SQL = f"""
SELECT row_id, {FIELDS}, is_fake FROM news_articles
WHERE source = 'Le Hibou Satirique' AND is_fake
  AND CAST({dx.utc_wall('publish_date')} AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
"""


def bi_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (UTC publication day, source, label), nulls as their own groups."""
    df = tables.news_articles(spark, folder)
    return df.groupBy(dates.utc_day("publish_date").alias("pub_day"), "source", "is_fake").agg(
        F.count(F.lit(1)).alias("n")
    )


BI_COUNTS_SQL = f"""
SELECT CAST({dx.utc_wall('publish_date')} AS DATE) AS pub_day, source, is_fake, count(*) AS n
FROM news_articles GROUP BY ALL
"""


def fake_share_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's share of labelled articles that are labelled fake."""
    return articles.fake_share(tables.news_articles(spark, folder), ["source"])


FAKE_SHARE_BY_SOURCE_SQL = """
SELECT source, count(is_fake) AS n_labelled, count(*) FILTER (WHERE is_fake) AS n_fake,
       CASE WHEN count(is_fake) > 0 THEN (count(*) FILTER (WHERE is_fake)) / count(is_fake) END AS fake_share
FROM news_articles GROUP BY source
"""


def top_sources_by_fake_share(spark: SparkSession, folder: str) -> DataFrame:
    """The five named sources with at least 100 labelled articles and the highest fake share."""
    return articles.top_sources_by_fake_share(tables.news_articles(spark, folder))


TOP_SOURCES_BY_FAKE_SHARE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fake_share DESC, source) AS INTEGER) AS rank, source, n_labelled, fake_share
FROM ({FAKE_SHARE_BY_SOURCE_SQL})
WHERE n_labelled >= 100 AND source IS NOT NULL AND source <> ''
ORDER BY fake_share DESC, source LIMIT 5
"""


def duplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles stored more than once, as re-collection produces."""
    return articles.duplicates(tables.news_articles(spark, folder))


DUPLICATE_ARTICLES_SQL = f"""
SELECT {FIELDS}, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM news_articles GROUP BY {FIELDS} HAVING count(*) > 1
"""


def distinct_articles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct article: its earliest stored row."""
    return articles.first_rows(tables.news_articles(spark, folder))


DISTINCT_ARTICLES_SQL = f"""
SELECT row_id, {FIELDS}, is_fake FROM (
  SELECT *, row_number() OVER (PARTITION BY {FIELDS} ORDER BY row_id) AS rn FROM news_articles)
WHERE rn = 1
"""


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Articles stored several times with different labels."""
    return articles.label_conflicts(tables.news_articles(spark, folder))


LABEL_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT {FIELDS}, count(*) AS n_rows, count(*) FILTER (WHERE is_fake) AS n_true,
         count(*) FILTER (WHERE NOT is_fake) AS n_false, count(*) FILTER (WHERE is_fake IS NULL) AS n_null
  FROM news_articles GROUP BY {FIELDS})
WHERE (n_true > 0)::INT + (n_false > 0)::INT + (n_null > 0)::INT > 1
"""


def label_flip_history(spark: SparkSession, folder: str) -> DataFrame:
    """How the label of each article stored several times changed from row to row."""
    return articles.label_flip_history(tables.news_articles(spark, folder))


LABEL_FLIP_HISTORY_SQL = f"""
WITH placed AS (
  SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY {FIELDS}) AS n_rows,
         row_number() OVER w = 1 OR lag(is_fake) OVER w IS DISTINCT FROM is_fake AS starts
  FROM news_articles WINDOW w AS (PARTITION BY {FIELDS} ORDER BY row_id, is_fake NULLS FIRST)),
runs AS (
  SELECT *, lead(place, 1, n_rows + 1) OVER (PARTITION BY {FIELDS} ORDER BY place) - place AS run_rows
  FROM placed WHERE starts AND n_rows > 1)
SELECT {FIELDS}, any_value(n_rows) AS n_rows, count(*) - 1 AS n_flips, list(is_fake ORDER BY place) AS labels,
       list(run_rows ORDER BY place) AS run_rows, list(row_id ORDER BY place) AS from_row_ids
FROM runs GROUP BY {FIELDS}
"""


def source_freshness(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per source: rows, newest event instant and hours since it at ``as_of``."""
    return articles.source_freshness(tables.news_articles(spark, folder), as_of)


SOURCE_FRESHNESS_SQL = f"""
SELECT source, n_rows, latest_event,
       (epoch_us(TIMESTAMPTZ '2026-06-30 00:00:00+00') - epoch_us(latest_event)) / 3600000000.0 AS hours_since
FROM (SELECT source, count(*) AS n_rows, max({dx.instant('event_date')}) AS latest_event
      FROM news_articles GROUP BY source)
"""


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source and shape of the event date text."""
    return articles.date_shapes(tables.news_articles(spark, folder))


_SHAPE = f"""CASE WHEN event_date IS NULL THEN 'null' WHEN event_date = '' THEN 'empty'
    WHEN NOT {dx.iso_valid('event_date')} THEN 'invalid'
    WHEN length(event_date) = 10 THEN 'date_only'
    WHEN event_date LIKE '%Z' THEN 'zulu'
    WHEN regexp_matches(event_date, '[+-]\\d{{2}}(:?\\d{{2}})?$') THEN 'offset'
    WHEN regexp_matches(event_date, '[.,]\\d+$') THEN 'naive_fraction'
    ELSE 'naive' END"""

DATE_FORMAT_PROFILE_SQL = f"""
SELECT source, {_SHAPE} AS shape, count(*) AS n FROM news_articles GROUP BY ALL
"""


def title_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, shortest, longest and mean title length per source."""
    return articles.title_lengths(tables.news_articles(spark, folder))


TITLE_LENGTH_PROFILE_SQL = """
SELECT source, count(*) AS n, CAST(min(length(title)) AS INTEGER) AS min_len,
       CAST(max(length(title)) AS INTEGER) AS max_len, avg(length(title)) AS mean_len
FROM news_articles WHERE title IS NOT NULL GROUP BY source
"""


def top_repeated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty titles stored most often across all sources."""
    return articles.top_repeated_titles(tables.news_articles(spark, folder))


TOP_REPEATED_TITLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, title) AS INTEGER) AS rank, title, n_rows, n_sources
FROM (SELECT title, count(*) AS n_rows, count(DISTINCT source) AS n_sources
      FROM news_articles WHERE title IS NOT NULL AND title <> '' GROUP BY title)
ORDER BY n_rows DESC, title LIMIT 20
"""


def approx_distinct_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: exact rows and a sketch estimate of distinct (title, summary) pairs."""
    return articles.approx_distinct_articles(tables.news_articles(spark, folder))


def approx_title_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: median, 90th and 99th percentile title length from a quantile sketch."""
    return articles.approx_title_length_quantiles(tables.news_articles(spark, folder))


def model_input(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring text of every stored article."""
    df = tables.news_articles(spark, folder)
    return df.select("row_id", text.model_input().alias("model_input"))


MODEL_INPUT_SQL = f"SELECT row_id, {dx.model_input()} AS model_input FROM news_articles"


def partition_columns(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Lake partition values (year, month, day) of each article's event date in ``zone``."""
    df = tables.news_articles(spark, folder)
    return df.select("row_id", *dates.partition_values("event_date", zone))


PARTITION_COLUMNS_SQL = f"""
SELECT row_id, CAST(year(w) AS INTEGER) AS year, CAST(month(w) AS INTEGER) AS month, CAST(day(w) AS INTEGER) AS day
FROM (SELECT row_id, {dx.utc_wall('event_date')} AS w FROM news_articles)
"""


def recollection_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: stored rows, distinct articles, rows repeating an earlier article and their share."""
    return articles.recollection_by_source(tables.news_articles(spark, folder))


RECOLLECTION_RATE_BY_SOURCE_SQL = f"""
SELECT source, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_articles,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeats, (sum(n) - count(*)) / sum(n) AS repeat_share
FROM (SELECT {FIELDS}, count(*) AS n FROM news_articles GROUP BY ALL) GROUP BY source
"""


def story_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Stored articles grouped by story: rows, sources and labels of each."""
    return stories.story_coverage(tables.news_articles(spark, folder).select("row_id", "source", "title", "is_fake"))


def repair_article_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table with dates repaired that the audit finds invalid, stored as the table's next version."""
    return stored(articles.repair_dates(tables.news_articles(spark, folder)), "articles-with-repaired-dates")


def rising_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The words that each day's credible titles use more than in the week before."""
    return articles.rising_terms(tables.news_articles(spark, folder))


RISING_TERMS_SQL = f"""
WITH counts AS (
  SELECT day, word, count(*) AS n_articles FROM (
    SELECT CAST({dx.utc_wall('event_date')} AS DATE) AS day,
           unnest(list_distinct(list_transform(regexp_extract_all(title, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)))) AS word
    FROM (SELECT DISTINCT {FIELDS} FROM news_articles
          WHERE is_fake IS NOT TRUE AND title IS NOT NULL AND title <> 'Titre indisponible'))
  WHERE day IS NOT NULL GROUP BY ALL
)
SELECT day, CAST(rank AS INTEGER) AS rank, word, n_articles, n_before
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * n_articles - n_before DESC, n_articles DESC, word) AS rank
      FROM (SELECT *, CAST(coalesce(sum(n_articles) OVER (PARTITION BY word ORDER BY day
              RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS BIGINT) AS n_before FROM counts)
      WHERE 7 * n_articles > n_before)
WHERE rank <= 10
"""


def fact_check_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored news whose headline a fact-checking feed quotes."""
    rows = tables.news_articles(spark, folder).select("row_id", "source", "title", "summary")
    checkers = tables.feeds(spark, folder).where(F.col("kind").isin("wordpress", "html")).select("source").distinct()
    news = rows.where(F.col("source") != "").join(checkers, "source", "left_anti")
    return articles.quoted_titles(news, rows.join(checkers, "source", "left_semi"))
