"""Remove passages that stand in an earlier document, or earlier in the same one.

The method is that of a suffix tree too large for one machine: suffixes are
split by a prefix into groups that fit in memory, and in each group the deep
branches, suffixes that share at least ``length`` words, are the repeats.

* The prefix of a suffix runs up to the rarest-looking phrase (the one with
  the smallest hash) within its first ``length`` words, so its length varies.
  Neighbouring suffixes mostly end their prefix at the same phrase and travel
  together, as one record.
* Phrases are counted first.  Suffixes around one too common for a group are
  split further, by their own hash, and there are as many groups as it takes.
* Only the first ``length`` words of a suffix matter, so each is represented
  by their hash, and a group's tree by its sorted hashes: equal neighbours hang
  from one deep node.
* Each task first settles the repeats among its own documents and passes on
  only the earliest suffix of every branch.  However often a passage is
  copied, a group gets it once from each task.

Overlapping repeats merge into maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.llm.arrow import batch_with, buckets, dealt, schema_with, slices
from tidings.llm.rows import numbered
from tidings.llm.words import NOT_BLANK, Hasher, Words, mix

#: Words of the phrase that ends a prefix.
PHRASE = 6
#: Different suffixes that a group should hold at most, on average.
GROUP = 1 << 21
#: A phrase that ends the prefix of more suffixes than this is split over groups.
COMMON = 1 << 20
#: A phrase is counted where a task's share of text has so many such suffixes; rarer ones hardly fill a group.
COUNTED = 64
#: Text whose repeats a task settles by itself before it passes suffixes on.
SHARD_BYTES = 1 << 21


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _later(code: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which suffixes have an earlier one with the same code."""
    order = np.argsort(code)
    same = code[order[1:]] == code[order[:-1]]
    shared = np.zeros(len(code), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    some = np.flatnonzero(shared)
    some = some[np.lexsort((start[some], doc[some], code[some]))]
    later = np.zeros(len(code), bool)
    later[some[1:]] = code[some[1:]] == code[some[:-1]]
    return later


def _runs(doc: np.ndarray, start: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring suffixes begin, and how long they are."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(first, append=len(doc))


def _suffixes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every suffix its hash, the word it starts at and the phrase that ends its prefix."""
    code, at = words.windows(length)
    if not len(code):
        return code, at, code
    phrase = min(PHRASE, length)
    phrases = np.full(len(words.hash), np.iinfo(np.uint64).max)
    value, place = words.windows(phrase)
    phrases[place] = value
    return code, at, _smallest(phrases, length - phrase + 1)[at]


def _counts(length: int, counted: int, text_col: str):
    """How many different suffixes there are in all (no phrase) and around each frequent phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            column = batch.column(text_col)
            for low, high in slices(column, SHARD_BYTES):
                code, _, key = _suffixes(Words(column.slice(low, high - low), NOT_BLANK, hasher), length)
                _, first = np.unique(code, return_index=True)
                phrase, count = np.unique(key[first], return_counts=True)
                often = count >= counted
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None, *phrase[often].view(np.int64).tolist()], pa.int64()),
                        pa.array([len(first), *count[often].tolist()], pa.int64()),
                    ],
                    names=["phrase", "suffixes"],
                )

    return run


def _plan(texts: DataFrame, length: int, text_col: str) -> tuple[int, np.ndarray]:
    """The number of groups, and the phrases too common for one of them, in order."""
    counts = texts.select(text_col).mapInArrow(_counts(length, COUNTED, text_col), "phrase long, suffixes long")
    sums = counts.groupBy("phrase").agg(F.sum("suffixes").alias("suffixes"))
    rows = sums.where((F.col("suffixes") > COMMON) | F.col("phrase").isNull()).collect()
    total = sum(row.suffixes for row in rows if row.phrase is None)
    common = np.array([row.phrase for row in rows if row.phrase is not None], np.int64).view(np.uint64)
    return max(buckets(texts.sparkSession), -(-total // GROUP)), np.sort(common)


def _split(length: int, groups: int, common: np.ndarray, id_col: str, text_col: str):
    """Each document's suffixes as records for the groups, and the repeats that the task itself could settle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for low, high in slices(batch.column(text_col), SHARD_BYTES):
                yield from shard(batch.slice(low, high - low), hasher)

    def shard(batch: pa.RecordBatch, hasher: Hasher) -> Iterator[pa.RecordBatch]:
        words = Words(batch.column(text_col), NOT_BLANK, hasher)
        code, at, key = _suffixes(words, length)
        if not len(code):
            return
        ids = batch.column(id_col).to_numpy(zero_copy_only=False)
        text_of = np.searchsorted(words.first, at, side="right") - 1
        doc, start = ids[text_of], at - words.first[text_of]
        later = _later(code, doc, start)
        settled = np.flatnonzero(later)
        if len(settled):
            first, count = _runs(doc[settled], start[settled])
            first = settled[first]
            yield dealt(
                doc[first] % groups, doc=doc[first], start=start[first].astype(np.int32),
                count=count.astype(np.int32), key=np.zeros(len(first), "V0"), code=np.zeros(len(first), "V0"),
            )  # settled records carry no hashes
        left = np.flatnonzero(~later)
        doc, start, key, code = doc[left], start[left], key[left], code[left]
        group = (np.where(np.isin(key, common), code, key) % np.uint64(groups)).astype(np.int32)
        first, count = _runs(doc, start, key, group)
        codes = dealt(group, code=code)
        group = group[first]
        records = dealt(
            group, doc=doc[first], start=start[first].astype(np.int32), count=count.astype(np.int32), key=key[first]
        )
        yield records.append_column("code", codes.column("code"))

    return run


def _meet(length: int):
    """The repeats in each group, as ranges of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows = None, []
        for batch in batches:  # rows come in order of their bucket
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != bucket and rows:
                    yield from group(rows)
                    rows = []
                bucket = row[0]
                rows.append(row[1:])
        if rows:
            yield from group(rows)

    def spans(doc, start, count) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(start.astype(np.int32)), pa.array((start + count + length - 1).astype(np.int32))],
            names=["doc", "start", "end"],
        )

    def group(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        for hashed in (False, True):
            own = [row for row in rows if bool(row[3]) == hashed]
            if not own:
                continue
            doc, start, count, key, code = (b"".join(parts) for parts in zip(*own))
            doc, start, count = np.frombuffer(doc, np.int64), np.frombuffer(start, "i4"), np.frombuffer(count, "i4")
            if not hashed:
                yield spans(doc, start, count)
                continue
            run_of = np.repeat(np.arange(len(count)), count)
            within = np.arange(len(run_of)) - np.repeat(np.cumsum(count) - count, count)
            full = mix(np.frombuffer(code, np.uint64) ^ mix(np.frombuffer(key, np.uint64))[run_of])
            doc, start = doc[run_of], start[run_of] + within
            later = np.flatnonzero(_later(full, doc, start))
            if len(later):
                first, size = _runs(doc[later], start[later])
                yield spans(doc[later][first], start[later][first], size)

    return run


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """Ranges of words (``doc``, ``start``, ``end``) that repeat ``length`` or more words found earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Ranges of a document may touch or overlap.  Rows without an id are
    left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias(id_col), text_col).where(F.col(id_col).isNotNull())
    groups, common = _plan(texts, length, text_col)
    records = texts.mapInArrow(
        _split(length, groups, common, id_col, text_col),
        "bucket int, doc binary, start binary, count binary, key binary, code binary",
    )
    grouped = records.repartition(groups // 4, "bucket").sortWithinPartitions("bucket")
    return grouped.mapInArrow(_meet(length), "doc long, start int, end int")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """``docs`` without the words of repeated passages, all judged on the texts as they come in.

    White space around removed words stays.  New columns, which replace those
    of the same name: ``n_words`` and ``n_removed``.  Ids are whole numbers.
    Every row is a document of its own: rows that share an id are judged one
    after the other, and those without an id after all others.  A null text
    stays null and has no words.
    """
    rows = numbered(docs, id_col, text_col, "_row")
    spans = (
        repeated_spans(rows, "_row", text_col, length)
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    )
    schema = schema_with(
        docs.schema,
        T.StructField(text_col, T.StringType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
    )
    joined = rows.join(spans, F.col("_row") == F.col("_doc"), "left").drop("_row", "_doc")
    cut = joined.mapInArrow(_cut(text_col), schema)
    added = [c for c in ("n_words", "n_removed")]
    return cut.select(*(c for c in docs.columns if c.lower() not in added), *added)


def _cut(text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for low, high in slices(batch.column(text_col), SHARD_BYTES):
                yield cut(batch.slice(low, high - low), hasher)

    def cut(batch: pa.RecordBatch, hasher: Hasher) -> pa.RecordBatch:
        column, spans = batch.column(text_col), batch.column("_spans")
        words = Words(column, NOT_BLANK, hasher)
        span_of = np.repeat(np.arange(len(spans)), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
        flat = spans.flatten()
        shift = words.first[span_of]
        change = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(change, flat.field("start").to_numpy() + shift, 1)
        np.add.at(change, flat.field("end").to_numpy() + shift, -1)
        gone = np.cumsum(change[:-1]) > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        texts = column
        if gone.any():
            # Bytes of removed words, marked from where each starts to where it ends.
            edge = np.zeros(len(words.data) + 1, np.int8)
            edge[words.start[gone]] += 1
            edge[words.end[gone]] -= 1
            kept = np.cumsum(edge[:-1], dtype=np.int8) == 0
            offsets = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
            texts = pa.LargeStringArray.from_buffers(
                len(column), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[kept])
            ).cast(pa.string())
            if column.null_count:
                texts = pa.compute.if_else(column.is_valid(), texts, pa.scalar(None, pa.string()))
        return batch_with(
            batch.drop_columns(["_spans"]),
            **{
                text_col: texts,
                "n_words": pa.array(np.diff(words.first), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
            },
        )

    return run
