"""The enrichment stream: decode, label, partition, and write both sinks.

``enrich_rows`` is the whole transformation, a chain of native expressions
shared by the batch jobs and the stream: decode each message, label it with
the scoring backend, and derive the lake partition values.

``EnrichSinks`` is the ``foreachBatch`` writer.  Each micro-batch is persisted, so the scorer runs once per message and both sinks receive the
same labels; empty batches are skipped.  Both writes are replay-safe: the
batch is written under a ``batch`` tag (run id + batch id) with dynamic
partition overwrite, so a batch re-executed after a crash or restart replaces
its own output instead of adding rows.  A run id keeps a run with a new
checkpoint (which starts again from the earliest offsets) from overwriting an
earlier run.  A failed serving write either raises (the stream stops and a
restart retries the batch) or, with ``on_error="park"``, saves the labelled
batch to a parking folder, logs the error and goes on; the lake still gets
the rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import dates, wire
from tidings.operators import enrich
from tidings.schema import ARTICLE_FIELDS, LAKE_COLUMNS, PARTITION_COLUMNS, SERVING_COLUMNS

log = logging.getLogger(__name__)

KEY = ["msg_partition", "msg_offset", "copy"]
ENRICHED_COLUMNS = KEY + ARTICLE_FIELDS + ["is_fake"] + PARTITION_COLUMNS


def decode_rows(raw: DataFrame) -> DataFrame:
    """Message rows (with ``copy``) to key, five fields, ``corrupt`` and ``raw``."""
    d = raw.withColumn("m", wire.decode("value"))
    return d.select(
        *KEY,
        *[F.col(f"m.{n}").alias(n) for n in ARTICLE_FIELDS],
        F.col("m.corrupt").alias("corrupt"),
        F.col("m.raw").alias("raw"),
        "broker_ts",
        F.octet_length("value").cast("int").alias("n_bytes"),
    )


def enrich_rows(raw: DataFrame, scorer, translator=None, zone: str = "UTC") -> DataFrame:
    """Decode, label and partition message rows; corrupt messages are kept with null fields."""
    decoded = decode_rows(raw)
    labelled = enrich.classify(decoded, scorer, translator)
    return labelled.select(*KEY, *ARTICLE_FIELDS, "is_fake", *dates.partition_values("event_date", zone), "corrupt")


class StopRequested(RuntimeError):
    """Raised by a sink to stop a stream at a chosen point (rehearsing a crash)."""


class SinkWriteError(RuntimeError):
    """A sink write failed."""


def write_tagged(df: DataFrame, path: str, fmt: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .format(fmt)
        .save(path)
    )


@dataclass
class EnrichSinks:
    """``foreachBatch`` writer of enriched rows to the serving table and the lake.

    ``fail_serving`` (batch ids) and ``stop_after`` (batch id) rehearse a
    failing serving write and a crash in the middle of a batch.
    """

    serving_path: str
    lake_path: str
    run_id: str = "run"
    scorer: object = None
    translator: object = None
    on_error: str = "raise"
    park_path: str | None = None
    zone: str = "UTC"
    lake_format: str = "json"
    fail_serving: frozenset = field(default_factory=frozenset)
    stop_after: int | None = None
    parked: int = 0  # batches parked so far

    def tag(self, batch_id: int) -> str:
        return f"{self.run_id}-{batch_id:012d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = enrich_rows(batch, self.scorer, self.translator, self.zone).persist()
        try:
            if rows.isEmpty():
                return
            tagged = rows.withColumn("run", F.lit(self.run_id)).withColumn("batch", F.lit(self.tag(batch_id)))
            self._serving(tagged, batch_id)
            if self.stop_after is not None and batch_id >= self.stop_after:
                raise StopRequested(f"stop requested after serving write of batch {batch_id}")
            # One writer per date folder (split by adaptive execution when a date is hot).
            lake_rows = tagged.select(*KEY, *LAKE_COLUMNS, "run", "batch").hint("rebalance", *PARTITION_COLUMNS)
            write_tagged(lake_rows, self.lake_path, self.lake_format, [*PARTITION_COLUMNS, "batch"])
        finally:
            rows.unpersist()

    def _serving(self, tagged: DataFrame, batch_id: int) -> None:
        out = tagged.select(*SERVING_COLUMNS, *KEY, "run", "batch")
        try:
            if batch_id in self.fail_serving:
                raise SinkWriteError(f"serving write of batch {batch_id} failed")
            write_tagged(out, self.serving_path, "parquet", ["batch"])
        except Exception as exc:
            if self.on_error != "park" or self.park_path is None:
                raise
            log.error("serving write of batch %s failed, batch parked: %s", batch_id, exc)
            write_tagged(tagged.select(*ENRICHED_COLUMNS, "run", "batch"), self.park_path, "parquet", ["batch"])
            self.parked += 1


def run_available(stream: DataFrame, writer, checkpoint: str, name: str | None = None) -> None:
    """Run a ``foreachBatch`` stream over everything available now, then stop."""
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
