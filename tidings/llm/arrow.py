"""Small helpers for functions that run on Arrow record batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

#: Bytes of text handled at once, unless one text alone is longer.
SLICE_BYTES = 1 << 21


def schema_with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    """``schema`` plus ``fields``; a column of the same name in any case is replaced, at the end."""
    names = {f.name.lower() for f in fields}
    return T.StructType([f for f in schema.fields if f.name.lower() not in names] + list(fields))


def batch_with(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` plus ``columns``, placed as by ``schema_with``."""
    names = {c.lower() for c in columns}
    kept = [(n, batch.column(i)) for i, n in enumerate(batch.schema.names) if n.lower() not in names]
    kept += columns.items()
    return pa.RecordBatch.from_arrays([c for _, c in kept], names=[n for n, _ in kept])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, null as empty, and the offsets where each text begins and the last ends."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` that hold about ``limit`` bytes of text, or one longer text."""
    _, offsets = utf8(column)
    row, rows = 0, len(column)
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        stop = min(stop, rows)
        yield row, stop
        row = stop


def dealt(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Many small records as one row per bucket, each column the bytes of an array.

    Shuffling these rows moves the same data as shuffling the records, at a
    fraction of the cost per record.
    """
    order = np.argsort(bucket, kind="stable")
    ordered = bucket[order]
    cuts = np.append(np.flatnonzero(np.diff(ordered, prepend=-1)), len(ordered))
    arrays = [pa.array(ordered[cuts[:-1]], pa.int32())]
    for values in columns.values():
        # One buffer for all rows: thousands of small ones would scatter over memory and keep it from being freed.
        offsets = (cuts * values.dtype.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order].tobytes())]
        arrays.append(pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def buckets(session) -> int:
    """Into how many groups to deal records: a few for each shuffle partition, so that each fits a task's memory."""
    return 4 * int(session.conf.get("spark.sql.shuffle.partitions"))
