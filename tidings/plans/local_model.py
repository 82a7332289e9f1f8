"""Offline labelling with a locally trained classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import model
from tidings.plans.storage import with_partitions
from tidings.schema import ARTICLE_FIELDS, LAKE_COLUMNS
from tidings.session import new_location, work_root
from tidings.sources import lake, tables


def _is_holdout() -> F.Column:
    return F.col("row_id") % 5 == 0


def train_local_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labelled rows outside the holdout (row_id divisible by 5) and score the holdout."""
    df = tables.news_articles(spark, folder).select("row_id", "title", "summary", "is_fake")
    fitted = model.fit(df.where(~_is_holdout()))
    scored = model.score(fitted, df.where(_is_holdout()).select("row_id", "title", "summary"))
    return scored.select("row_id", "score", "predicted")


def local_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC and accuracy of the locally trained classifier on the labelled holdout rows."""
    df = tables.news_articles(spark, folder).select("row_id", "title", "summary", "is_fake")
    fitted = model.fit(df.where(~_is_holdout()))
    scored = model.score(fitted, df.where(_is_holdout()))
    return model.evaluate(scored)


def local_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored article with the classifier trained on all labelled rows."""
    df = tables.news_articles(spark, folder).select("row_id", "title", "summary", "is_fake")
    fitted = model.fit(df)
    scored = model.score(fitted, df.select("row_id", "title", "summary"))
    return scored.select("row_id", "score", F.col("predicted").alias("is_fake"))


def reprocess_with_local_model(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Relabel the whole lake history with the local classifier and rebuild the partitioned lake."""
    work_root(spark)
    fitted = model.fit(tables.news_articles(spark, folder).select("title", "summary", "is_fake"))
    history = tables.lake_articles(spark, folder).select(*ARTICLE_FIELDS)
    relabelled = model.score(fitted, history).withColumn("is_fake", F.col("predicted"))
    out = target or new_location(spark, "lake_local_model")
    lake.write_lake(with_partitions(relabelled).select(*LAKE_COLUMNS), out, mode="errorifexists")
    return lake.read_lake(spark, out)
