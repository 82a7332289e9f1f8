"""The article record and the tables built from it, declared once."""

from __future__ import annotations

from pyspark.sql import types as T

ARTICLE_FIELDS = ["source", "title", "summary", "event_date", "publish_date"]

ARTICLE = T.StructType([T.StructField(name, T.StringType(), True) for name in ARTICLE_FIELDS])

SERVING_COLUMNS = ARTICLE_FIELDS + ["is_fake"]

SERVING = T.StructType(ARTICLE.fields + [T.StructField("is_fake", T.BooleanType(), True)])

PARTITION_COLUMNS = ["year", "month", "day"]

LAKE = T.StructType(
    SERVING.fields + [T.StructField(name, T.IntegerType(), True) for name in PARTITION_COLUMNS]
)

LAKE_COLUMNS = SERVING_COLUMNS + PARTITION_COLUMNS
