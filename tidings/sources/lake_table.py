"""A lake whose partitions can be rewritten while it is read.

Rows lie as JSON lines in folders ``part=/year=/month=/day=``, and a log says
which of these folders hold the lake's rows now.  A write first leaves its
files in folders of its own and then adds one entry to the log, which names the
new folders and those they replace.  Only that entry makes them count, so a
write that breaks off changes nothing, and readers see each row once.  Folders
that were replaced stay until whoever owns the storage removes them.

Many jobs may append at a time, but only one may replace.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.schema import ARTICLE_FIELDS, LAKE, LAKE_COLUMNS, PARTITION_COLUMNS, SERVING_COLUMNS
from tidings.sources.scratch import stored

_LOG = "added array<string>, replaced array<string>"
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _partition(values) -> str:
    return "/".join(f"{c}={_NO_DATE if v is None else v}" for c, v in zip(PARTITION_COLUMNS, values))


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


@dataclass(frozen=True)
class LakeTable:
    """The lake under ``path``, a folder that all executors reach."""

    path: str

    @property
    def _rows(self) -> str:
        return f"{self.path.rstrip('/')}/rows"

    def folders(self, spark: SparkSession) -> list[str]:
        """The folders that hold the lake's rows now."""
        try:
            log = spark.read.schema(_LOG).json(f"{self.path.rstrip('/')}/log").collect()
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        replaced = {folder for entry in log for folder in entry.replaced}
        return sorted({folder for entry in log for folder in entry.added} - replaced)

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        schema = T.StructType([*LAKE.fields, T.StructField("part", T.StringType())])
        if not folders:
            return spark.createDataFrame([], schema)
        paths = [f"{self._rows}/{folder}" for folder in folders]
        return spark.read.schema(schema).option("basePath", self._rows).json(paths)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows of the lake; a filter on year, month and day skips the files of other days."""
        return self._read(spark, self.folders(spark)).select(*LAKE_COLUMNS)

    def file_counts(self, spark: SparkSession, folders: list[str]) -> Counter:
        """How many files each of ``folders`` holds."""
        return Counter("/".join(file.split("/")[-5:-1]) for file in self._read(spark, folders).inputFiles())

    def write(self, rows: DataFrame, replaces: list[str] = (), part: Column | None = None) -> None:
        """Add ``rows`` in place of the folders ``replaces``, all at once.

        ``part`` may deal the rows of a partition to several folders.
        """
        spark, run = rows.sparkSession, uuid.uuid4().hex
        place = F.lit(run) if part is None else F.concat(F.lit(f"{run}-"), part.cast("string"))
        columns = ["part", *PARTITION_COLUMNS]
        rows.withColumn("part", place).select(*SERVING_COLUMNS, *columns).write.mode("append").partitionBy(*columns).json(self._rows)
        try:
            written = spark.read.schema(LAKE).option("basePath", self._rows).json(f"{self._rows}/part={run}*").inputFiles()
        except AnalysisException as exc:  # no rows, no folder
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            written = []
        added = sorted({"/".join(os.path.dirname(file).split("/")[-4:]) for file in written})
        if added or replaces:
            entry = spark.createDataFrame([(added, list(replaces))], _LOG)
            entry.coalesce(1).write.mode("append").json(f"{self.path.rstrip('/')}/log")

    def compact(self, spark: SparkSession, rows_per_file: int = 250_000) -> None:
        """Rewrite partitions whose rows lie in more or fewer files than they fill.

        A partition then has as many files as its rows fill, all of them full
        but one.  The others are left as they are.
        """
        folders = self.folders(spark)
        block = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
        rows = self._read(spark, folders).select(*LAKE_COLUMNS, *block)
        blocks = stored(rows.groupBy(*PARTITION_COLUMNS, "file", "block").agg(F.count("*").alias("n")), "lake-blocks")
        needed = {}  # one entry for each day
        for *values, n in blocks.groupBy(*PARTITION_COLUMNS).agg(F.sum("n")).collect():
            needed[_partition(values)] = -(-n // rows_per_file)
        held = Counter()
        for folder, n in self.file_counts(spark, folders).items():
            held[_partition_of(folder)] += n
        old = [f for f in folders if held[_partition_of(f)] != needed.get(_partition_of(f), 0)]
        if not old:
            return
        # Rows are counted through: first the blocks of a partition, then the rows in each block.
        earlier = Window.partitionBy(*PARTITION_COLUMNS).orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
        before = blocks.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        rows = self._read(spark, old).select(*LAKE_COLUMNS, *block).join(stored(before, "rows-before"), ["file", "block"])
        place = F.col("before") + F.row_number().over(Window.partitionBy("file", "block").orderBy("before")) - 1
        rows = rows.withColumn("number", F.floor(place / rows_per_file))
        self.write(rows.repartition(*PARTITION_COLUMNS, "number"), old, F.col("number"))

    def partition_files(self, spark: SparkSession) -> DataFrame:
        """``n_files`` of every partition (``year``, ``month``, ``day``)."""
        held = Counter()
        for folder, n in self.file_counts(spark, self.folders(spark)).items():
            held[_partition_of(folder)] += n
        rows = [(*(int(v) if (v := p.partition("=")[2]) != _NO_DATE else None for p in f.split("/")), n) for f, n in held.items()]
        return spark.createDataFrame(rows, "year int, month int, day int, n_files long")

    def relabel(self, labels: DataFrame) -> None:
        """Give rows of the articles in ``labels`` (five fields and ``is_fake``) those labels.

        Only partitions in which a label changes are rewritten.
        """
        spark = labels.sparkSession
        folders = self.folders(spark)
        labels = stored(labels.select(*ARTICLE_FIELDS, F.col("is_fake").alias("label")), "article-labels")

        def labelled(folders: list[str]) -> DataFrame:
            rows = self._read(spark, folders)
            same = reduce(and_, [rows[c].eqNullSafe(labels[c]) for c in ARTICLE_FIELDS])
            return rows.join(labels, same, "left").select(*[rows[c] for c in rows.columns], "label")

        differs = F.col("label").isNotNull() & ~F.col("label").eqNullSafe(F.col("is_fake"))
        days = labelled(folders).where(differs).select(*PARTITION_COLUMNS).distinct().collect()
        changed = {_partition(values) for values in days}
        old = [f for f in folders if _partition_of(f) in changed]
        if old:
            new = labelled(old).withColumn("is_fake", F.coalesce("label", "is_fake"))
            self.write(new.hint("rebalance", *PARTITION_COLUMNS), old)
