"""Operators over the article topic as landed (``raw_news``).

A replayed broker segment stores some records twice: rows equal in
(partition, offset) are exact copies.  Every operator here first folds copies
into one row with a copy count — a hash aggregate keyed by the record, with
map-side combining — decodes each distinct record once, and only then, where
a result lists rows, expands the copies again with their 1-based ``copy``
number.  This replaces a window over (partition, offset), which would sort the
whole topic, and avoids decoding the same bytes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import dates, wire
from tidings.schema import ARTICLE_FIELDS

RECORD_KEY = ["msg_partition", "msg_offset"]


def fold_copies(raw: DataFrame) -> DataFrame:
    """One row per distinct record with ``n_copies``, the rows it stands for."""
    return raw.groupBy(*RECORD_KEY, "topic", "broker_ts", "value").agg(F.count(F.lit(1)).alias("n_copies"))


# A record with more copies than this is expanded in chunks spread over tasks.
COPY_CHUNK = 100_000


def expand_counted(df: DataFrame, count: str, out: str = "copy", first: str | None = None,
                   chunk: int = COPY_CHUNK) -> DataFrame:
    """Expand each row into ``count`` rows numbered ``first + 1 .. first + count`` in ``out``.

    Rows with at most ``chunk`` copies expand in place.  A hot row (one
    record replayed so often that it holds a large share of the table) is
    first cut into chunks, the chunks are hash-distributed over the shuffle
    partitions, and each chunk expands in its own task, so no single task
    generates the whole group.
    """
    n = F.col(count).cast("long")
    base = F.lit(0).cast("long") if first is None else F.col(first).cast("long")
    small = df.where(n <= chunk).withColumn(out, F.explode(F.sequence((base + 1).cast("int"), (base + n).cast("int"))))
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))
    # An explicit partition count: adaptive execution would merge the tiny chunk rows back into one task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    big = df.where(n > chunk).withColumn("_chunk", F.explode(chunks)).repartition(tasks, "_chunk")
    lo = (base + F.col("_chunk") * chunk + 1).cast("int")
    hi = (base + F.least((F.col("_chunk") + 1) * chunk, n)).cast("int")
    big = big.withColumn(out, F.explode(F.sequence(lo, hi))).drop("_chunk")
    return small.unionByName(big)


def expand_copies(folded: DataFrame) -> DataFrame:
    """Back to one row per stored row, numbered by ``copy`` from 1."""
    return expand_counted(folded, "n_copies")


def decoded_records(raw: DataFrame) -> DataFrame:
    """Distinct records with the decoded struct ``m`` (five fields, corrupt, raw)."""
    return fold_copies(raw).withColumn("m", wire.decode("value"))


def decode_messages(raw: DataFrame) -> DataFrame:
    """One row per stored row: key, copy, the five fields, ``corrupt`` and ``raw``."""
    rows = expand_copies(decoded_records(raw))
    return rows.select(
        *RECORD_KEY,
        F.col("copy").cast("int").alias("copy"),
        *[F.col(f"m.{n}").alias(n) for n in ARTICLE_FIELDS],
        F.col("m.corrupt").alias("corrupt"),
        F.col("m.raw").alias("raw"),
    )


def corrupt_messages(raw: DataFrame) -> DataFrame:
    """Stored rows whose value is not an article, with size and text for diversion or repair."""
    rows = expand_copies(decoded_records(raw).where(F.col("m.corrupt")))
    return rows.select(
        *RECORD_KEY,
        F.col("copy").cast("int").alias("copy"),
        "broker_ts",
        F.octet_length("value").cast("int").alias("n_bytes"),
        F.col("m.raw").alias("raw"),
    )


def ingest_volume_hourly(raw: DataFrame) -> DataFrame:
    """Messages, corrupt messages and distinct values per UTC broker hour.

    The first aggregate is keyed by (hour, value), so each distinct value is
    decoded once per hour and the distinct count is a plain count afterwards.
    """
    per_value = raw.groupBy(dates.utc_hour_of_instant("broker_ts").alias("hour"), "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_value = per_value.withColumn("corrupt", wire.decode("value")["corrupt"])
    return per_value.groupBy("hour").agg(
        F.sum("n").alias("n_messages"),
        F.sum(F.when(F.col("corrupt"), F.col("n")).otherwise(0)).alias("n_corrupt"),
        F.count(F.lit(1)).alias("n_distinct_values"),
    )


def repeated_messages(raw: DataFrame) -> DataFrame:
    """Articles published more than once: message count (copies included) and broker time span."""
    good = decoded_records(raw).where(~F.col("m.corrupt"))
    g = good.groupBy(*[F.col(f"m.{n}").alias(n) for n in ARTICLE_FIELDS]).agg(
        F.sum("n_copies").alias("n_messages"),
        F.min("broker_ts").alias("first_ts"),
        F.max("broker_ts").alias("last_ts"),
    )
    return g.where(F.col("n_messages") > 1)


def late_messages(raw: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Decodable messages that reached the topic more than ``max_lag_hours`` after their event time.

    Corrupt messages have no event date, so their lag is null and they never
    qualify; no separate filter (which the optimizer would evaluate with its
    own copy of the decode) is needed.
    """
    good = decoded_records(raw).withColumn("event_ts", dates.event_instant(F.col("m.event_date")))
    lag = (F.unix_micros("broker_ts") - F.unix_micros("event_ts")) / 3_600_000_000
    late = good.withColumn("lag_hours", lag.cast("double")).where(F.col("lag_hours") > max_lag_hours)
    return expand_copies(late).select(
        *RECORD_KEY,
        F.col("copy").cast("int").alias("copy"),
        F.col("m.source").alias("source"),
        "event_ts",
        "broker_ts",
        "lag_hours",
    )


def partition_offsets(raw: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct offsets, offset range and broker time range."""
    per_offset = raw.groupBy("topic", *RECORD_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("broker_ts").alias("t0"), F.max("broker_ts").alias("t1")
    )
    return per_offset.groupBy("topic", "msg_partition").agg(
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_offsets"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"),
    )
