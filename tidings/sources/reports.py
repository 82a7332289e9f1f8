"""Audit reports as JSON documents, of which readers get the newest."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.operators import quality


def write_report(report: DataFrame, path: str) -> None:
    """Store a report row as one JSON document that replaces the previous one for readers of ``path``.

    Each document has its own folder, named for the time of writing; nothing is deleted.
    """
    report.coalesce(1).write.mode("errorifexists").json(f"{path}/written={time.time_ns()}")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The newest report under ``path``."""
    reports = spark.read.schema(T.StructType([*quality.REPORT.fields, T.StructField("written", T.LongType())])).json(path)
    newest = reports.agg(F.max("written")).scalar()
    return reports.where(F.col("written") == newest).drop("written")
