"""The date-partitioned article lake: JSON lines under ``year=/month=/day=``.

Writes append and never replace existing files; a row whose event date cannot
be read lands in the null partition (``__HIVE_DEFAULT_PARTITION__``) and
reads back with null partition values.  Reads always declare the schema, so
no job pays for (or depends on) schema inference.

Before writing, rows are rebalanced on the partition columns: each task then
writes few date folders (no small-file explosion), and adaptive execution
splits a hot date over several tasks instead of one.

An object store is just another path: ``ObjectStore`` carries the endpoint,
path-style addressing and credentials as per-write Hadoop options, so no
session-wide setting or credential lives in code.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.schema import LAKE, LAKE_COLUMNS, PARTITION_COLUMNS


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings of an S3-compatible store, passed as Hadoop options per read and write."""

    endpoint: str
    access_key: str
    secret_key: str
    path_style: bool = True

    @staticmethod
    def from_env(
        endpoint_var: str = "LAKE_STORE_ENDPOINT",
        access_var: str = "LAKE_STORE_ACCESS_KEY",
        secret_var: str = "LAKE_STORE_SECRET_KEY",
    ) -> ObjectStore | None:
        """Settings from the caller's environment, or None when any is missing."""
        values = [os.environ.get(v) for v in (endpoint_var, access_var, secret_var)]
        if not all(values):
            return None
        return ObjectStore(*values)

    def options(self) -> dict:
        return {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.path.style.access": "true" if self.path_style else "false",
        }


def write_lake(
    df: DataFrame,
    path: str,
    fmt: str = "json",
    store: ObjectStore | None = None,
    extra_partitions: tuple = (),
    mode: str = "append",
) -> None:
    """Append lake rows (labelled article + year, month, day) under ``path``."""
    parts = list(PARTITION_COLUMNS) + list(extra_partitions)
    rows = df.select(*LAKE_COLUMNS, *extra_partitions).hint("rebalance", *parts)
    w = rows.write.mode(mode).partitionBy(*parts).format(fmt)
    if store is not None:
        w = w.options(**store.options())
    w.save(path)


def read_lake(
    spark: SparkSession, path: str, fmt: str = "json", store: ObjectStore | None = None, extra_partitions: tuple = ()
) -> DataFrame:
    """Read a lake back with its declared schema (partition values typed as int)."""
    schema = T.StructType(list(LAKE.fields))
    for name in extra_partitions:
        schema = schema.add(name, T.StringType())
    r = spark.read.schema(schema).format(fmt)
    if store is not None:
        r = r.options(**store.options())
    return r.load(path).select(*LAKE_COLUMNS)


def date_range_predicate(day_from: date, day_to: date) -> Column:
    """Stored (year, month, day) within an inclusive date range, using only comparisons.

    Written as a lexicographic comparison of the three partition columns, the
    predicate prunes partition folders of a lake and pushes down to Parquet
    statistics of a table; rows with null partition values never match.
    """
    y, m, d = F.col("year"), F.col("month"), F.col("day")

    def at_or_after(t: date) -> Column:
        return (y > t.year) | ((y == t.year) & ((m > t.month) | ((m == t.month) & (d >= t.day))))

    def at_or_before(t: date) -> Column:
        return (y < t.year) | ((y == t.year) & ((m < t.month) | ((m == t.month) & (d <= t.day))))

    real_day = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).isNotNull()
    return at_or_after(day_from) & at_or_before(day_to) & real_day


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows, fake rows and unlabelled rows per stored (year, month, day), nulls included."""
    return df.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_fake") == F.lit(True)).alias("n_fake"),
        F.count_if(F.col("is_fake").isNull()).alias("n_unlabelled"),
    )
