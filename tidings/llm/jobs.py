"""Named jobs over whole tables: ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import (
    archive,
    chat,
    decontamination,
    duplicates,
    extraction,
    licences,
    packing,
    quality,
    repeats,
    similarity,
    urls,
)
from tidings.session import new_location
from tidings.sources.scratch import stored
from tidings.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2,048, with a checksum of each piece's ids."""
    definition = packing.tokenizer_definition(os.environ["TOKENIZER_DIR"])
    pieces = packing.pack(_table(spark, folder, "documents"), definition)
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and tell what each record is."""
    place = new_location(spark, "web-archive")
    archive.write_archive(_table(spark, folder, "pages"), place)
    return archive.read_archive(spark, place).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extraction.extract(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


#: Sites and sections to block or allow, whatever their addresses look like.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's address, by rule or else by the letter models."""
    return urls.judge(_table(spark, folder, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are, as a whole, a licence, and which licence notices stand in lines of the others.

    One row per document: the digest of its canonical text, the licence it is,
    and the licences its lines name.
    """
    docs = _table(spark, folder, "documents")
    known = licences.known_licences(spark)
    whole = F.struct(F.lit(True).alias("whole"), F.col("text"))
    lines = F.transform(
        F.filter(F.split("text", "\n"), lambda line: F.length(line) > 0),
        lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text")),
    )
    units = docs.select("doc_id", F.inline(F.concat(F.array(whole), F.coalesce(lines, F.array(whole)))))
    found = licences.identify(units, known)
    return found.groupBy("doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("digest"))).alias("digest"),
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
    )


def rotated_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, once from the point of view of each participant."""
    return chat.rotate(_table(spark, folder, "conversations"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = stored(quality.measure(docs).drop("text"), "document-quality")
    return quality.judge_hosts(measured).drop("source")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.decontaminate(docs, _table(spark, folder, "benchmark"), with_text=False)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 20 and more words that occur earlier."""
    left = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    docs = _table(spark, folder, "documents")
    return similarity.similar_documents(docs, length=4, percent=85)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text but for white space, and which of each group stays."""
    found = duplicates.duplicates(spark, table_path(folder, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")
