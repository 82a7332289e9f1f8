"""Tell rows apart whose ids do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.sources.scratch import stored


def numbered(docs: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """``docs`` with a whole number in ``name`` that no two rows share, in the order of their ids.

    Rows of one id follow each other in an order set by their texts, and rows
    without an id come last.  Where every row has an id of its own, that is
    the number; otherwise the rows are sorted and stored, so that they keep it.
    """
    key = F.col(id_col).cast("long")
    if docs.groupBy(key.alias("id")).count().where("id is null or count > 1").isEmpty():
        return docs.withColumn(name, key)
    # The last column lets even equal rows be spread over tasks.
    places = {"_id": key, "_text": F.xxhash64(text_col), "_place": F.monotonically_increasing_id()}
    ordered = docs.withColumns(places).orderBy(F.col("_id").asc_nulls_last(), "_text", "_place").drop(*places)
    return stored(ordered.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")
