"""One whole collection cycle: extract, publish, stream into both sinks, audit.

Each step hands stored rows to the next.  A cycle that was stopped goes on when
it is started again at the same place: finished steps are not repeated, and
the stream continues from its checkpoint.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import wire
from tidings.operators import quality
from tidings.plans.scoring import STAND_IN
from tidings.plans.streams import read_enriched_lake, read_serving
from tidings.schema import LAKE_COLUMNS, SERVING_COLUMNS
from tidings.session import new_location
from tidings.sources import feeds as fx
from tidings.sources import tables
from tidings.sources.reports import read_report, write_report
from tidings.sources.steps import Steps
from tidings.streaming.enrich import EnrichSinks, run_available
from tidings.streaming.topic import TopicFolder, stage_topic


class Cycle(NamedTuple):
    """What a cycle leaves: both sinks, fetches without articles and the audit report."""

    serving: DataFrame
    lake: DataFrame
    errors: DataFrame
    report: DataFrame


def _messages(articles: DataFrame) -> DataFrame:
    """Articles as rows of a topic with one partition; offsets follow the stored order, with gaps."""
    return articles.select(
        F.monotonically_increasing_id().alias("msg_offset"),
        F.lit("raw_news").alias("topic"),
        F.lit(0).alias("msg_partition"),
        F.current_timestamp().alias("broker_ts"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(wire.encode_article(), "UTF-8").alias("value"),
    )


def run_cycle(
    spark: SparkSession, payloads: DataFrame, place: str, scorer=STAND_IN, batches: int = 2, files: int = 8, stop_after: int | None = None
) -> Cycle:
    """Run a cycle over ``payloads``, or what is left of it, with everything it writes under ``place``.

    ``stop_after`` makes the stream fail in the middle of that batch.
    """
    steps = Steps(place)
    articles = steps.table("articles", fx.collect_articles(payloads))
    errors = steps.table("errors", fx.fetch_errors(payloads))
    topic = steps.once(spark, "topic", lambda folder: stage_topic(_messages(articles), folder, batches, files))
    sinks = EnrichSinks(f"{place}/serving", f"{place}/lake", run_id="1", scorer=scorer, stop_after=stop_after)
    run_available(TopicFolder(topic, files).read_stream(spark), sinks, f"{place}/checkpoint")
    serving = read_serving(spark, f"{place}/serving").select(*SERVING_COLUMNS)
    write_report(quality.safe_report(spark, lambda: serving), f"{place}/report")
    lake = read_enriched_lake(spark, f"{place}/lake").select(*LAKE_COLUMNS)
    return Cycle(serving, lake, errors, read_report(spark, f"{place}/report"))


def collection_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """A whole cycle over the stored payloads; the lake read back."""
    payloads = fx.payloads(tables.feeds(spark, folder), tables.feed_fetches(spark, folder))
    return run_cycle(spark, payloads, new_location(spark, "cycle")).lake
