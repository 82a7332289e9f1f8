"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.sources.scratch import stored


def linked_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each ``node`` in ``links`` with its ``group``, the smallest node that it is linked with through any others.

    Every node points to the smallest one it knows of.  In each round it looks
    at what its neighbours point to, and then follows the pointer it has one
    step further, which doubles the distance covered.  Rounds are stored, so a
    lost executor costs no more than one of them.
    """
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    pairs = stored(pairs.union(pairs.select("other", "node")).distinct(), "links")
    points = stored(pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("group")), "linked-groups")
    while True:
        known = points.select(F.col("node").alias("other"), F.col("group").alias("heard"))
        heard = stored(pairs.join(known, "other").groupBy("node").agg(F.min("heard").alias("heard")), "heard-groups")
        nearer = points.join(heard, "node").select("node", F.least("group", "heard").alias("group"), F.col("group").alias("before"))
        nearer = stored(nearer, "nearer-groups")
        if nearer.where("group <> before").isEmpty():
            return points
        further = nearer.select(F.col("node").alias("group"), F.col("group").alias("next"))
        points = stored(nearer.join(further, "group").select("node", F.col("next").alias("group")), "linked-groups")
