"""Jobs over the article topic as landed (``raw_news``), and the wire round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import wire
from tidings.operators import messages
from tidings.plans import duckdb_expr as dx
from tidings.schema import ARTICLE_FIELDS
from tidings.sources import tables


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored message decoded against the five-field schema, corrupt ones flagged."""
    return messages.decode_messages(tables.raw_news(spark, folder))


# DuckDB statement of the decode rule: text when valid UTF-8, object check, fields by exact key.
_DECODED = """
  SELECT *, CAST(row_number() OVER (PARTITION BY msg_partition, msg_offset) AS INTEGER) AS copy,
         NOT coalesce(CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END, false) AS corrupt
  FROM (SELECT *, try(decode(value)) AS raw FROM raw_news)
"""


def _field(name: str) -> str:
    return f"CASE WHEN corrupt THEN NULL ELSE json_extract_string(raw, '$.{name}') END AS {name}"


_FIELDS_SQL = ", ".join(_field(n) for n in ARTICLE_FIELDS)

DECODE_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, copy, {_FIELDS_SQL}, corrupt, raw FROM ({_DECODED})
"""


def corrupt_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages that cannot be decoded into an article."""
    return messages.corrupt_messages(tables.raw_news(spark, folder))


CORRUPT_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, copy, broker_ts, CAST(octet_length(value) AS INTEGER) AS n_bytes, raw
FROM ({_DECODED}) WHERE corrupt
"""


def ingest_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per UTC broker hour with corrupt ones and distinct values."""
    return messages.ingest_volume_hourly(tables.raw_news(spark, folder))


INGEST_VOLUME_HOURLY_SQL = f"""
SELECT date_trunc('hour', broker_ts) AS hour, count(*) AS n_messages,
       count(*) FILTER (WHERE corrupt) AS n_corrupt, count(DISTINCT value) AS n_distinct_values
FROM ({_DECODED}) GROUP BY 1
"""


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Articles published to the topic more than once."""
    return messages.repeated_messages(tables.raw_news(spark, folder))


REPEATED_MESSAGES_SQL = f"""
SELECT source, title, summary, event_date, publish_date, count(*) AS n_messages,
       min(broker_ts) AS first_ts, max(broker_ts) AS last_ts
FROM (SELECT broker_ts, {_FIELDS_SQL} FROM ({_DECODED}) WHERE NOT corrupt)
GROUP BY ALL HAVING count(*) > 1
"""


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that reached the topic more than a day after their event time."""
    return messages.late_messages(tables.raw_news(spark, folder))


LATE_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, copy, source, event_ts, broker_ts,
       (epoch_us(broker_ts) - epoch_us(event_ts)) / 3600000000.0 AS lag_hours
FROM (SELECT *, {dx.instant('event_date')} AS event_ts
      FROM (SELECT msg_partition, msg_offset, copy, broker_ts, {_FIELDS_SQL} FROM ({_DECODED}) WHERE NOT corrupt))
WHERE (epoch_us(broker_ts) - epoch_us(event_ts)) / 3600000000.0 > 24
"""


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: record count, distinct offsets, offset and broker time ranges."""
    return messages.partition_offsets(tables.raw_news(spark, folder))


TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, msg_partition, count(*) AS n_records, count(DISTINCT msg_offset) AS n_offsets,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       min(broker_ts) AS first_ts, max(broker_ts) AS last_ts
FROM raw_news GROUP BY ALL
"""


def wire_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored article encoded as a topic message and decoded again."""
    df = tables.news_articles(spark, folder)
    encoded = df.select("row_id", wire.encode_article().alias("value"))
    decoded = encoded.select("row_id", wire.decode("value", value_is_text=True).alias("m"))
    return decoded.select("row_id", *[F.col(f"m.{n}").alias(n) for n in ARTICLE_FIELDS])


WIRE_ROUNDTRIP_SQL = "SELECT row_id, source, title, summary, event_date, publish_date FROM news_articles"
