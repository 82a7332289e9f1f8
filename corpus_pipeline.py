"""Turn a table of documents into packed training sequences.

``STAGES`` names the steps in order.  Each takes the session, the documents
its predecessor kept and the folder of tables, and returns a DataFrame; all but
the last return documents in the columns they came in.  ``run`` applies them,
storing the result of each, so that a failed step can be repeated by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import decontamination, packing, quality, repeats, similarity
from tidings.llm.rows import numbered
from tidings.sources.scratch import stored
from tidings.sources.tables import table_path


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents with new texts in the columns of ``docs``, their length in characters brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and all of hosts that mostly fail them."""
    # Whole documents are stored with their verdict, so that no text is shuffled to meet it again.
    measured = quality.measure(docs.select(F.struct("*").alias("_document"), "source", "text"))
    measured = stored(measured.select("_document", "source", "base_failed"), "measured-documents", compression="zstd")
    return quality.judge_hosts(measured).where("kept").select("_document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, the first by id, of each group of near copies, whether or not the rows have ids of their own."""
    rows = numbered(docs, "doc_id", "text", "_row")
    groups = similarity.similar_documents(rows, "_row")
    copies = groups.where("component_id <> _row").select("_row")
    return rows.join(stored(copies, "near-copies"), "_row", "left_anti").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in an earlier document; drop documents of which nothing is left."""
    left = repeats.remove_repeats(docs)
    return _as_before(left.where("n_removed < n_words or n_words = 0"), docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark; drop documents of which no word is left."""
    clean = decontamination.decontaminate(docs, spark.read.parquet(table_path(folder, "benchmark")))
    cut = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return _as_before(clean.where((cut < F.col("n_words")) | (F.col("n_words") == 0)), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return packing.pack(docs, packing.tokenizer_definition(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
