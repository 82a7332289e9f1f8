"""Collect feeds as a stream of fetches that publishes each article once.

Fetches land in a folder, live ones through ``record_fetches``.  The stream reads
every file of it once, whatever stops it in between.  An article is known by
its feed, title and summary; a digest of these is kept with everything
published, and only articles without one are published.  A batch that is run
again looks at earlier batches only, and replaces what it wrote itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import wire
from tidings.sources import feeds as fx
from tidings.sources import fetch
from tidings.streaming.enrich import write_tagged

FETCHES = "fetch_id bigint, feed_id bigint, fetched_at timestamp, http_status int, body string, error string"


def record_fetches(feeds: DataFrame, folder: str, transport=fetch.HttpTransport(), parallelism: int | None = None) -> None:
    """Fetch every feed once and add the payloads to ``folder``, from where the stream takes them."""
    rows = fetch.fetch(feeds, transport, parallelism)
    # Told apart by time and feed, so that no number needs to be remembered.
    number = F.unix_millis("fetched_at") * 1_000_000 + F.pmod("feed_id", F.lit(1_000_000))
    columns = [c.split()[0] for c in FETCHES.split(", ")]
    rows.withColumn("fetch_id", number).select(*columns).write.mode("append").parquet(folder)


@dataclass
class NewArticles:
    """``foreachBatch`` writer of new articles and of fetches without articles, under ``path``."""

    feeds: DataFrame
    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        payloads = fx.payloads(self.feeds, batch)
        found = fx.collect_articles(payloads, keep=("feed_id", "fetched_at"))
        article = F.struct(*fx.ARTICLE_COLUMNS)
        order = F.struct("fetched_at", "fetch_id", "item_pos")
        first = found.groupBy("feed_id", "title", "summary").agg(F.min_by(article, order).alias("article"))
        key = F.unhex(F.sha2(F.to_json(F.struct("feed_id", "title", "summary")), 256))
        first = first.select(key.alias("key"), "article.*")
        tag = f"{batch_id:012d}"
        earlier = _read(batch.sparkSession, f"{self.path}/articles")
        if earlier is not None:
            first = first.join(earlier.where(F.col("batch") < tag).select("key"), "key", "left_anti")
        new = first.withColumns({"value": wire.encode_article(), "batch": F.lit(tag)})
        write_tagged(new, f"{self.path}/articles", "parquet", ["batch"])
        write_tagged(fx.fetch_errors(payloads).withColumn("batch", F.lit(tag)), f"{self.path}/errors", "parquet", ["batch"])

    def articles(self, spark: SparkSession) -> DataFrame:
        """What was published: each article once, as it was first seen, and its message in ``value``."""
        return _read(spark, f"{self.path}/articles").select(*fx.ARTICLE_COLUMNS, "value")

    def errors(self, spark: SparkSession) -> DataFrame:
        """Fetches that yielded no article, with the reason."""
        return _read(spark, f"{self.path}/errors").drop("batch")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    # Read back as a number where it looks like one.
    return rows.withColumn("batch", F.lpad(F.col("batch").cast("string"), 12, "0"))
