"""Intermediate results kept as Parquet in the cluster's shared folder.

A job that reads one expensive result several times stores it once.  The
files outlive any executor, so a lost one costs a retry and no recomputation,
and the planner knows their size when it chooses join strategies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidings.session import new_location


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder named after ``name`` and read it back."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
