"""The serving table: labelled articles for the audit and the dashboards.

``ServingTable`` keeps the table as Parquet partitioned by a hidden
``batch_id``.  Appending a batch writes exactly that batch's partition with
dynamic partition overwrite, so the rows and the batch id are committed
together, and a batch replayed after a failure replaces its own partition
instead of adding rows twice.  A batch without an id is a plain append.

``JdbcServingTable`` appends to a SQL table through Spark's JDBC writer
(which creates the table when absent) and reads it back in parallel row-id
ranges.  That path needs a database and its driver on the classpath.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.schema import SERVING, SERVING_COLUMNS

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class ServingTable:
    """A file-backed serving table under ``path`` (local, HDFS or object store)."""

    path: str

    def append(self, batch: DataFrame, batch_id: str | None = None, extra: tuple = ()) -> None:
        """Append ``batch``; with ``batch_id`` a repeated append of that id replaces, never doubles."""
        bid = batch_id if batch_id is not None else f"auto-{uuid.uuid4().hex}"
        rows = batch.select(*SERVING_COLUMNS, *extra).withColumn(BATCH_COLUMN, F.lit(bid))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession, extra: tuple = ()) -> DataFrame:
        """The table as stored: the six serving columns (and any ``extra`` columns)."""
        schema = T.StructType(list(SERVING.fields))
        for name, dtype in extra:
            schema = schema.add(name, dtype)
        schema = schema.add(BATCH_COLUMN, T.StringType())
        return spark.read.schema(schema).parquet(self.path).select(*SERVING_COLUMNS, *[n for n, _ in extra])

    def batches(self, spark: SparkSession) -> DataFrame:
        """Batch ids recorded in the table."""
        return spark.read.parquet(self.path).select(BATCH_COLUMN).distinct()


@dataclass(frozen=True)
class JdbcServingTable:
    """A serving table in a SQL database reached through JDBC."""

    url: str
    table: str = "news_articles"
    properties: dict = field(default_factory=dict)

    def has_batch(self, spark: SparkSession, batch_id: str) -> bool:
        """Whether rows of ``batch_id`` are already in the table (an empty or absent table has none)."""
        quoted = batch_id.replace("'", "''")
        probe = f"(SELECT 1 AS present FROM {self.table} WHERE {BATCH_COLUMN} = '{quoted}') AS probe"
        try:
            return not spark.read.jdbc(self.url, probe, properties=self.properties).isEmpty()
        except Exception:  # the table does not exist yet
            return False

    def append(self, batch: DataFrame, batch_id: str | None = None) -> None:
        """Append six columns (plus ``batch_id`` when given); the writer creates the table if absent.

        With a batch id, a batch already recorded is skipped, and the rows are
        written by one task so that they commit in one transaction with their
        id.  Without one, each task commits its own rows in parallel.
        """
        rows = batch.select(*SERVING_COLUMNS)
        if batch_id is not None:
            if self.has_batch(batch.sparkSession, batch_id):
                return
            rows = rows.withColumn(BATCH_COLUMN, F.lit(batch_id)).coalesce(1)
        rows.write.jdbc(self.url, self.table, mode="append", properties=self.properties)

    def read(
        self, spark: SparkSession, key: str = "row_id", lower: int = 0, upper: int = 0, partitions: int = 1
    ) -> DataFrame:
        """Read the table in ``partitions`` parallel ranges of ``key`` between ``lower`` and ``upper``.

        The first and last ranges are open-ended, so rows outside the bounds
        are still read exactly once.  Filters on the result are pushed to the
        database where the dialect allows.
        """
        if partitions <= 1:
            return spark.read.jdbc(self.url, self.table, properties=self.properties)
        return spark.read.jdbc(
            self.url,
            self.table,
            column=key,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=partitions,
            properties=self.properties,
        )
