"""Reading the stored tables the jobs work on.

Every job takes the folder that holds the tables, one Parquet dataset per
table name, so the same code reads a local folder, HDFS or an object store.
Only the columns a job selects are read: Spark prunes the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def news_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table: ``row_id`` plus the labelled article."""
    return read_table(spark, folder, "news_articles")


def lake_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The lake history as read back: labelled article plus partition values."""
    return read_table(spark, folder, "lake_articles")


def raw_news(spark: SparkSession, folder: str) -> DataFrame:
    """The article topic as landed from the broker."""
    return read_table(spark, folder, "raw_news")


def feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The feed registry."""
    return read_table(spark, folder, "feeds")


def feed_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored HTTP fetches of the feeds."""
    return read_table(spark, folder, "feed_fetches")


def model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded exchanges with the external scoring service."""
    return read_table(spark, folder, "model_replies")


__all__ = [
    "table_path",
    "read_table",
    "news_articles",
    "lake_articles",
    "raw_news",
    "feeds",
    "feed_fetches",
    "model_replies",
]
