"""Reading the article topic as a stream.

Two sources give the same columns (``msg_partition``, ``msg_offset``,
``topic``, ``broker_ts``, ``msg_key``, ``value``):

* ``KafkaTopic`` – the live broker topic (needs the Kafka connector); rate is
  bounded with ``maxOffsetsPerTrigger``.
* ``TopicFolder`` – a folder of Parquet files of a landed topic, read a fixed
  number of files at a time.  ``stage_topic`` writes such a folder from a landed
  topic table, one micro-batch after the other in offset order, to replay
  history through the streaming job.

Rows equal in (partition, offset) are copies of one record (a replayed
segment).  ``copy`` numbers them from 1; they are numbered when the folder is
written.  A live Kafka topic has unique offsets, so its ``copy`` is always 1.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import messages
from tidings.sources.scratch import stored


RAW_SCHEMA = (
    "msg_offset bigint, topic string, msg_partition int, broker_ts timestamp, msg_key binary, value binary"
)
RAW_COLUMNS = ["msg_partition", "msg_offset", "topic", "broker_ts", "msg_key", "value"]
TOPIC_COLUMNS = [*RAW_COLUMNS, "copy"]


@dataclass(frozen=True)
class TopicFolder:
    """A folder of Parquet topic files, ``files_per_trigger`` of which make up a micro-batch."""

    path: str
    files_per_trigger: int

    def read_stream(self, spark: SparkSession) -> DataFrame:
        s = spark.readStream.schema(f"{RAW_SCHEMA}, copy int").option("maxFilesPerTrigger", self.files_per_trigger)
        return s.parquet(self.path).select(*TOPIC_COLUMNS)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; ``startingOffsets`` applies only to a new checkpoint."""

    servers: str
    topic: str = "raw_news"
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    options: dict = field(default_factory=dict)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        s = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", self.starting_offsets)
        )
        if self.max_offsets_per_trigger:
            s = s.option("maxOffsetsPerTrigger", self.max_offsets_per_trigger)
        for k, v in self.options.items():
            s = s.option(k, v)
        df = s.load()
        return df.select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            "topic",
            F.col("timestamp").alias("broker_ts"),
            F.col("key").alias("msg_key"),
            "value",
            F.lit(1).alias("copy"),
        )


def stage_topic(raw: DataFrame, path: str, batches: int, files: int) -> None:
    """Write a landed topic table as ``batches`` micro-batches of ``files`` files each, in offset order."""
    folded = raw.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("n_copies"))
    numbered = messages.expand_copies(folded).select(*TOPIC_COLUMNS)
    stage_in_order(numbered, path, batches, files, "msg_partition", "msg_offset")


def stage_in_order(rows: DataFrame, path: str, batches: int, files: int, *order: str) -> None:
    """Write ``rows`` as ``batches`` micro-batches of ``files`` files each, in the order of the columns ``order``.

    A stream reads files in the order of their modification, so the batches
    are written one after the other, each by ``files`` tasks.
    """
    ordered = rows.repartitionByRange(batches, *order)
    parts = stored(ordered.withColumn("batch", F.spark_partition_id()), "parts-in-order")
    for batch in range(batches):
        part = parts.where(F.col("batch") == batch).drop("batch")
        part.repartition(files).write.mode("append").parquet(path)
