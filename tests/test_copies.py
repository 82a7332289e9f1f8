"""Copy expansion: every count expands to its exact numbers, hot rows in chunks over several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidings.operators import messages


def test_expand_counted_exact_and_chunked(spark):
    df = spark.createDataFrame([(1, 35, 0), (2, 3, 5), (3, 10, 0), (4, 11, 2)], "k int, n long, prior long")
    out = messages.expand_counted(df, "n", first="prior", chunk=10)
    got = sorted((r.k, r.copy) for r in out.collect())
    want = sorted((k, c) for k, n, p in [(1, 35, 0), (2, 3, 5), (3, 10, 0), (4, 11, 2)] for c in range(p + 1, p + n + 1))
    assert got == want
    hot_tasks = out.where(F.col("k") == 1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot_tasks > 1
