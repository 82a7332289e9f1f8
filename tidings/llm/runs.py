"""Find passages that repeat one phrase over and over, and cut them down to the phrase.

A run is a stretch of words that repeats with a period: words that many places
apart are identical, and no neighbouring word goes on so.  Runs are searched
for all periods at once:

* A run of at least three periods has two equal stretches, one period apart,
  that cover a point of a grid as wide as the period.  So for each period only
  the points of its grid are compared, which is n/1 + n/2 + n/3 ... points in
  all.  A few words from there on must agree.
* From each such pair of points the grammar in ``recompression`` tells how far
  the words agree to both sides, which is exactly the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidings.llm.arrow import batch_with, schema_with, slices
from tidings.llm.recompression import Grammar
from tidings.llm.words import NOT_BLANK, Hasher, Words

#: Words that must agree from a point of the grid on.
AGREE = 8
#: Pairs of points that are extended together.
TOGETHER = 1 << 16

RUNS = T.ArrayType(
    T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")]), False
)


class _Search:
    """The runs of some texts; ``first`` tells where each text's words begin in ``hashes``."""

    def __init__(self, words: Words, least: int) -> None:
        self.hashes, self.first, self.least = words.hash, words.first, least
        size = len(self.hashes)
        self.text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        windows, at = words.windows(AGREE)
        # Elsewhere a value of its own, so that nothing agrees with it.
        self.windows = np.arange(size, dtype=np.uint64)
        self.windows[at] = windows
        # The run around each word that was found last, to pass over points that it explains.
        self.period = np.zeros(size, np.int64)
        self.end = np.zeros(size, np.int64)
        self.grammars: tuple[Grammar, Grammar] | None = None
        self.found: list[np.ndarray] = []

    def runs(self) -> np.ndarray:
        """Rows of start, end (in ``hashes``) and period, in order."""
        size = len(self.hashes)
        points, periods, waiting = [], [], 0
        for period in range(1, int(np.diff(self.first).max(initial=0)) // 3 + 1):
            step = max(period, AGREE)
            hits = np.flatnonzero(self.windows[: size - period : step] == self.windows[period::step])
            if len(hits):
                points.append(hits * step)
                periods.append(np.full(len(hits), period))
                waiting += len(hits)
                if waiting >= TOGETHER:
                    self._extend(np.concatenate(points), np.concatenate(periods))
                    points, periods, waiting = [], [], 0
        if waiting:
            self._extend(np.concatenate(points), np.concatenate(periods))
        if not self.found:
            return np.zeros((0, 3), np.int64)
        found = np.concatenate(self.found)
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        # The same stretch also has every multiple of its period.
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[new]
        return found[np.lexsort((found[:, 2], found[:, 0]))]

    def _extend(self, point: np.ndarray, period: np.ndarray) -> None:
        known = self.period[point]
        explained = (known > 0) & (period % np.maximum(known, 1) == 0) & (point + period + AGREE <= self.end[point])
        inside = self.text[point] == self.text[point + period]
        chosen = inside & ~explained
        point, period = point[chosen], period[chosen]
        for low in range(0, len(point), TOGETHER):
            self._extend_some(point[low : low + TOGETHER], period[low : low + TOGETHER])

    def _extend_some(self, point: np.ndarray, period: np.ndarray) -> None:
        ahead, back = self.grammars or self._build()
        # Word i of text t stands at i + t + 1 between the zeros.
        x = point + self.text[point] + 1
        last = len(ahead.symbols[0]) - 1
        after = ahead.common(x, x + period)
        before = back.common(last - (x + period - 1), last - (x - 1))
        runs = np.stack([point - before, point + period + after, period], axis=1)
        length = runs[:, 1] - runs[:, 0]
        runs = np.unique(runs[length >= np.maximum(self.least, 3 * period)], axis=0)
        self.found.append(runs)
        for start, end, width in runs[np.argsort(-runs[:, 2], kind="stable")]:
            self.period[start:end] = width
            self.end[start:end] = end

    def _build(self) -> tuple[Grammar, Grammar]:
        _, names = np.unique(self.hashes, return_inverse=True)
        symbols = np.zeros(len(names) + len(self.first), np.int64)
        symbols[np.arange(len(names)) + self.text + 1] = names + 1
        self.grammars = Grammar(symbols), Grammar(symbols[::-1])
        return self.grammars


def _kept(words: Words, gone: np.ndarray) -> pa.Array:
    """The words that are not ``gone``, of each text joined by one space."""
    kept = np.flatnonzero(~gone)
    start, size = words.start[kept], words.end[kept] - words.start[kept] + 1
    ends = np.cumsum(size)
    place = np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
    data = np.append(words.data, np.uint8(0))[place]
    data[ends - 1] = 0x20
    per_text = np.concatenate([[0], np.cumsum(~gone)])[words.first]
    offsets = np.concatenate([[0], ends])[per_text]
    # The space after a text's last word is left out.
    some = np.diff(per_text) > 0
    left = np.ones(len(data), bool)
    left[offsets[1:][some] - 1] = False
    offsets = offsets - np.concatenate([[0], np.cumsum(some)])
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[left])
    ).cast(pa.string())


def _collapse(text_col: str, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for low, high in slices(batch.column(text_col)):
                yield collapse(batch.slice(low, high - low), hasher)

    def collapse(batch: pa.RecordBatch, hasher: Hasher) -> pa.RecordBatch:
        words = Words(batch.column(text_col), NOT_BLANK, hasher)
        search = _Search(words, least)
        start, end, period = search.runs().T
        change = np.zeros(len(words.hash) + 1, np.int32)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        text = search.text[start]
        offsets = np.searchsorted(text, np.arange(len(batch) + 1))
        fields = [pa.array(v, pa.int64()) for v in (start - words.first[text], end - start, period)]
        kind = pa.struct([pa.field(f.name, pa.int64(), False) for f in RUNS.elementType.fields])
        runs = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()),
            pa.StructArray.from_arrays(fields, fields=list(kind)),
            type=pa.list_(pa.field("element", kind, False)),
        )
        return batch_with(batch, runs=runs, collapsed=_kept(words, np.cumsum(change[:-1]) > 0))

    return run


def collapse_runs(docs: DataFrame, text_col: str = "text", least: int = 24) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, which replace columns of those names.

    ``runs`` lists the stretches of at least ``least`` words, and three periods,
    that repeat with a period, by start: first word (from 0), length and
    smallest period in words.  ``collapsed`` is the text with only the first
    period of every run, its words joined by one space.  A null or blank text
    has no runs and collapses to an empty one.
    """
    schema = schema_with(docs.schema, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType()))
    return docs.mapInArrow(_collapse(text_col, least), schema)
