"""Find exact copies in a table that keeps growing, with state that never expires.

A stream over the table's files keeps one entry for every digest: how many
rows have it, and the first of them by id, told by its id and by the place
where its text lies (file and row).  The entries are kept on disk, in RocksDB,
and survive in the checkpoint.  Run again with the same checkpoint, the stream
reads new files only and meets every text it has ever seen.

Equal digests are only a hit.  Texts that share one are compared byte by byte
with the text that stays, and texts that turn out to differ are grouped anew,
by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import new_location
from tidings.sources.scratch import stored

_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition reserves 4 MB of disk, however few entries it has.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def one_spaced(text: Column) -> Column:
    """``text`` with every stretch of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]):
    """The session with ``wanted`` settings, which a stream copies when it starts."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _row(id_col: str) -> list[Column]:
    """What identifies a row, in the order in which rows are preferred: by id, nulls last, then by place."""
    key = F.col(id_col).cast("long")
    return [
        key.isNull().alias("no_id"),
        key.alias("id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]


def remember(
    spark: SparkSession, path: str, checkpoint: str, id_col: str, normal: Callable, text_col: str, digest: Callable
) -> DataFrame:
    """Add the files that ``checkpoint`` has not seen to its state, and return the whole state.

    One row for each ``digest``: ``n`` rows have it, ``first`` tells the one to keep.
    """
    # As a pattern, so that a table of one file streams as well as a folder.
    pattern = f"{path[:-1]}[{path[-1]}]"
    rows = spark.readStream.schema(spark.read.parquet(path).schema).parquet(pattern)
    seen = (
        rows.select(digest(normal(F.col(text_col))).alias("digest"), F.struct(*_row(id_col)).alias("at"))
        .groupBy("digest")
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
    )
    with _settings(spark, _ON_DISK):
        query = (
            seen.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
        return stored(state.select("key.digest", F.col("value.min").alias("first"), F.col("value.count").alias("n")), "digests")


def duplicates(
    spark: SparkSession,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    normal: Callable[[Column], Column] = one_spaced,
    digest: Callable[[Column], Column] = sha256,
    checkpoint: str | None = None,
) -> DataFrame:
    """Which rows of the Parquet table at ``path`` repeat an earlier one's text.

    Returns ``id_col``, ``keep_id`` (the id of the row that stays),
    ``group_size``, ``kept`` and ``digest``, one row for each of the table.
    Texts are equal when ``normal`` makes them so; a null text is an empty one.
    The row with the smallest id stays; of rows with the same id, the one that
    lies first in the files; a row without an id only if all copies have none.
    """
    groups = remember(spark, path.rstrip("/"), checkpoint or new_location(spark, "seen-texts"), id_col, normal, text_col, digest)
    text = normal(F.col(text_col))
    rows = spark.read.parquet(path).select(F.struct(*_row(id_col)).alias("at"), text.alias("text"), digest(text).alias("digest"))
    # Texts met once need no check, so only the others are kept.
    met = rows.join(groups.where("n > 1"), "digest", "left").select(
        "digest", "at", "first", "n", F.when(F.col("n") > 1, F.col("text")).alias("text")
    )
    met = stored(met, "met-texts")
    stay = met.where("at = first").select("digest", F.col("text").alias("stays"))
    others = stored(met.where("at <> first").join(stay, "digest").where("text <> stays").select("digest", "text"), "other-texts")
    if not others.isEmpty():
        met = _by_bytes(met, others)
    return met.select(
        F.col("at.id").alias(id_col),
        F.coalesce("first.id", F.when(F.col("first").isNull(), F.col("at.id"))).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("at") == F.col("first"), F.lit(True)).alias("kept"),
        "digest",
    )


def _by_bytes(met: DataFrame, others: DataFrame) -> DataFrame:
    """``met`` with rows grouped by their texts wherever one digest stands for several."""
    mixed = others.select("digest").distinct()
    groups = met.join(mixed, "digest", "left_semi").groupBy("digest", "text").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    again = met.drop("first", "n").join(stored(groups, "texts-of-mixed-digests"), ["digest", "text"])
    return met.join(mixed, "digest", "left_anti").unionByName(again)
