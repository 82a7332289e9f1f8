"""Storage jobs: lake and serving-table writes and reads, reconciliation, report, reprocessing."""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import dates
from tidings.operators import enrich, quality
from tidings.operators.articles import missing_articles
from tidings.operators.messages import expand_counted
from tidings.plans import duckdb_expr as dx
from tidings.plans.audit import report_place
from tidings.plans.scoring import STAND_IN
from tidings.schema import ARTICLE_FIELDS, LAKE_COLUMNS, SERVING_COLUMNS
from tidings.session import new_location, work_root
from tidings.sources import lake, tables
from tidings.sources.reports import read_report, write_report
from tidings.sources.scratch import stored
from tidings.sources.serving import ServingTable


def with_partitions(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the lake partition columns derived from ``event_date`` in ``zone``, replacing stored ones."""
    kept = [c for c in df.columns if c not in ("year", "month", "day")]
    return df.select(*kept, *dates.partition_values("event_date", zone))


def append_lake(spark: SparkSession, folder: str, store: lake.ObjectStore | None = None, path: str | None = None) -> DataFrame:
    """Append the stored articles to a fresh lake location and read them back."""
    work_root(spark)
    target = path or new_location(spark, "lake")
    rows = with_partitions(tables.news_articles(spark, folder).select(*SERVING_COLUMNS))
    lake.write_lake(rows, target, store=store)
    return lake.read_lake(spark, target, store=store)


APPEND_LAKE_SQL = f"""
SELECT source, title, summary, event_date, publish_date, is_fake,
       CAST(year(w) AS INTEGER) AS year, CAST(month(w) AS INTEGER) AS month, CAST(day(w) AS INTEGER) AS day
FROM (SELECT *, {dx.utc_wall('event_date')} AS w FROM news_articles)
"""


def lake_object_store_write(spark: SparkSession, folder: str) -> DataFrame:
    """The lake written to an S3-compatible store configured by the caller's environment.

    Endpoint and credentials come from ``LAKE_STORE_ENDPOINT``,
    ``LAKE_STORE_ACCESS_KEY`` and ``LAKE_STORE_SECRET_KEY`` and the bucket path
    from ``LAKE_STORE_PATH``; without them the same write goes to a fresh
    folder under the session's work folder.
    """
    store = lake.ObjectStore.from_env()
    bucket = os.environ.get("LAKE_STORE_PATH") if store is not None else None
    if store is None or not bucket:
        return append_lake(spark, folder)
    return append_lake(spark, folder, store=store, path=f"{bucket.rstrip('/')}/lake-{uuid.uuid4().hex}")


def append_serving(spark: SparkSession, folder: str, batch_id: str | None = None) -> DataFrame:
    """Append the stored articles as one batch to a fresh serving table and read it back."""
    work_root(spark)
    table = ServingTable(new_location(spark, "serving"))
    table.append(tables.news_articles(spark, folder), batch_id=batch_id or "batch-0")
    return table.read(spark)


APPEND_SERVING_SQL = "SELECT source, title, summary, event_date, publish_date, is_fake FROM news_articles"


def lake_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, fake and unlabelled rows per stored lake partition, the null partition included."""
    return lake.partition_counts(tables.lake_articles(spark, folder))


LAKE_PARTITION_COUNTS_SQL = """
SELECT year, month, day, count(*) AS n, count(*) FILTER (WHERE is_fake) AS n_fake,
       count(*) FILTER (WHERE is_fake IS NULL) AS n_unlabelled
FROM lake_articles GROUP BY ALL
"""


def read_lake_slice(spark: SparkSession, path: str, day_from: date, day_to: date, **kw) -> DataFrame:
    """Read a written lake between two dates; the predicate prunes partition folders."""
    return lake.read_lake(spark, path, **kw).where(lake.date_range_predicate(day_from, day_to))


def reconcile(serving: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Article-and-label groups whose row counts differ between the serving table and the lake.

    Both sides are tagged and unioned, then counted in one aggregation: no
    join, and hot groups are pre-combined in each task.
    """
    keys = ARTICLE_FIELDS + ["is_fake"]
    s = serving.select(*keys, F.lit(1).alias("s"), F.lit(0).alias("l"))
    l = lake_rows.select(*keys, F.lit(0).alias("s"), F.lit(1).alias("l"))
    g = s.unionByName(l).groupBy(*keys).agg(F.sum("s").cast("long").alias("n_serving"), F.sum("l").cast("long").alias("n_lake"))
    return g.where(F.col("n_serving") != F.col("n_lake"))


def sink_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the serving table and the lake, article by article and label."""
    return reconcile(tables.news_articles(spark, folder), tables.lake_articles(spark, folder))


SINK_RECONCILIATION_SQL = """
SELECT source, title, summary, event_date, publish_date, is_fake,
       CAST(sum(s) AS BIGINT) AS n_serving, CAST(sum(l) AS BIGINT) AS n_lake
FROM (SELECT source, title, summary, event_date, publish_date, is_fake, 1 AS s, 0 AS l FROM news_articles
      UNION ALL
      SELECT source, title, summary, event_date, publish_date, is_fake, 0 AS s, 1 AS l FROM lake_articles)
GROUP BY ALL HAVING sum(s) <> sum(l)
"""


def serving_snapshot(
    spark: SparkSession, folder: str, source: str | None = None, is_fake: bool | None = None
) -> DataFrame:
    """The whole serving table, read in parallel splits, with optional pushed-down filters."""
    df = tables.news_articles(spark, folder)
    if source is not None:
        df = df.where(F.col("source") == F.lit(source))
    if is_fake is not None:
        df = df.where(F.col("is_fake") == F.lit(is_fake))
    return df


SERVING_SNAPSHOT_SQL = "SELECT * FROM news_articles"


def write_quality_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Audit the serving table, store the report as one JSON document and read it back."""
    target = path or report_place(spark)
    write_report(quality.safe_report(spark, lambda: tables.news_articles(spark, folder)), target)
    return read_report(spark, target)


def backfill(spark: SparkSession, published: DataFrame, table: ServingTable, batch_id: str | None = None, scorer=STAND_IN) -> DataFrame:
    """Label and append what is missing of the ``published`` articles in the serving table.

    Returns the missing articles with their counts and the label they got.  A
    run that broke off may be repeated under its ``batch_id``; one after a
    finished run finds nothing to add.
    """
    missing = enrich.classify(missing_articles(published, table.read(spark)), scorer).drop("score_status")
    missing = stored(missing.select(*ARTICLE_FIELDS, "n_topic", "n_stored", "is_fake"), "missing-articles")
    if not missing.isEmpty():
        lacking = missing.withColumn("lacking", F.col("n_topic") - F.col("n_stored"))
        table.append(expand_counted(lacking, "lacking"), batch_id)
    return missing


def reprocess(history: DataFrame, scorer=STAND_IN, translator=None, zone: str = "UTC") -> DataFrame:
    """Label every history row again and recompute its partitions; stored labels and partitions ignored."""
    labelled = enrich.classify(history.select(*ARTICLE_FIELDS), scorer, translator).drop("score_status")
    return with_partitions(labelled, zone).select(*LAKE_COLUMNS)


def reprocess_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Relabel the whole lake history and write it, partitioned by date, to a new location."""
    work_root(spark)
    out = target or new_location(spark, "lake_rebuilt")
    lake.write_lake(reprocess(tables.lake_articles(spark, folder)), out, mode="errorifexists")
    return lake.read_lake(spark, out)


REPROCESS_HISTORY_SQL = f"""
SELECT source, title, summary, event_date, publish_date,
       substr(md5({dx.model_input()}), 1, 1) IN ('0', '1', '2') AS is_fake,
       CAST(year(w) AS INTEGER) AS year, CAST(month(w) AS INTEGER) AS month, CAST(day(w) AS INTEGER) AS day
FROM (SELECT *, {dx.utc_wall('event_date')} AS w FROM lake_articles)
"""
