"""Find and cut passages of evaluation items out of training documents.

Each task indexes its documents in shards with an FM-index: the Burrows-Wheeler
transform of the shard's words in a wavelet matrix, and every eighth suffix
position.  All phrases of the items are then searched backwards at once, and
the sampled positions tell where they occur.  Overlapping occurrences merge
into the spans to remove.

The index keeps only words that phrases use; any other word is a gap that no
phrase can cross, and stretches shorter than the shortest phrase are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.llm.arrow import batch_with, schema_with, slices
from tidings.llm.words import LETTERS, Hasher, Words

SAMPLED = 8


class FmIndex:
    """Searches a sequence of small numbers for many patterns at once."""

    def __init__(self, text: np.ndarray) -> None:
        """``text`` holds numbers from 1 on; 0 marks its end."""
        text = np.append(text, 0).astype(np.int64)
        size = len(text)
        order = self._suffixes(text)
        last = text[order - 1]  # the transform: what stands before each suffix
        self.size = size
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])  # smaller symbols in all
        self.levels = max(1, int(text.max()).bit_length())
        self.ones, self.zeros = [], []
        row = last
        for level in range(self.levels - 1, -1, -1):
            bit = (row >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]))
            self.zeros.append(size - int(self.ones[-1][-1]))
            row = np.concatenate([row[bit == 0], row[bit == 1]])
        self.last = last
        self.is_sampled = order % SAMPLED == 0
        self.sample_rank = np.cumsum(self.is_sampled) - 1
        self.samples = order[self.is_sampled]

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """The suffix array, by sorting on prefixes of doubling length."""
        size, step = len(text), 1
        rank = text
        while True:
            second = np.zeros(size, np.int64)
            second[: max(size - step, 0)] = rank[step:] + 1
            key = rank * (max(size, int(rank.max())) + 2) + second
            order = np.argsort(key, kind="stable")
            key = key[order]
            new = np.empty(size, np.int64)
            new[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
            rank = new
            if rank[order[-1]] == size - 1:
                return order
            step *= 2

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes before rows ``at`` that start with ``symbol`` begin."""
        low = np.zeros_like(at)
        for level in range(self.levels):
            one = (symbol >> (self.levels - 1 - level)) & 1 == 1
            ones, zeros = self.ones[level], self.zeros[level]
            at = np.where(one, zeros + ones[at], at - ones[at])
            low = np.where(one, zeros + ones[low], low - ones[low])
        return self.before[symbol] + at - low

    def find(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of ``patterns`` (rows, filled up on the left): which pattern, and where."""
        which = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        found = []
        for done in range(1, patterns.shape[1] + 1):
            symbol = patterns[which, -done]
            known = symbol < len(self.before) - 1
            which, low, high, symbol = which[known], low[known], high[known], symbol[known]
            low, high = self._step(symbol, low), self._step(symbol, high)
            left = high > low
            which, low, high = which[left], low[left], high[left]
            ends = lengths[which] == done
            found.append((which[ends], low[ends], high[ends]))
            which, low, high = which[~ends], low[~ends], high[~ends]
            if not len(which):
                break
        which, low, high = (np.concatenate(x) for x in zip(*found))
        count = high - low
        row = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        return np.repeat(which, count), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        place, steps = np.zeros(len(row), np.int64), 0
        open_ = np.arange(len(row))
        while len(open_):
            here = self.is_sampled[row]
            place[open_[here]] = self.samples[self.sample_rank[row[here]]] + steps
            open_, row = open_[~here], row[~here]
            row = self._step(self.last[row], row)
            steps += 1
        return place


class Phrases:
    """The distinct phrases of some items: every ``length`` words in a row, or a shorter item as a whole."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int) -> None:
        self.names = sorted({name for name, _ in items if name is not None})
        number = {name: i for i, name in enumerate(self.names)}
        words = Words(pa.array([text for _, text in items], pa.string()), LETTERS, Hasher(), lower=True)
        self.vocabulary = np.unique(words.hash)
        symbols = np.searchsorted(self.vocabulary, words.hash) + 2  # 1 is the gap
        owners: dict[tuple, set[int]] = {}
        for (name, _), first, last in zip(items, words.first, words.first[1:]):
            own = symbols[first:last].tolist()
            for at in range(max(1, len(own) - length + 1) if own else 0):
                owners.setdefault(tuple(own[at : at + length]), set()).add(number.get(name, -1))
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.patterns = np.ones((len(owners), length), np.int64)
        for row, phrase in enumerate(owners):
            self.patterns[row, length - len(phrase) :] = phrase
        self.owner = np.array([o for found in owners.values() for o in sorted(found)], np.int64)
        self.owner_at = np.concatenate([[0], np.cumsum([len(found) for found in owners.values()])]).astype(np.int64)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in the texts of ``words``: which phrase, and the word it starts at."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.patterns) or not len(words.hash):
            return nothing
        at = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hash
        # Stretches of known words within a text; each is followed by a gap.
        opens = known.copy()
        opens[1:] &= ~known[:-1]
        inner = words.first[(words.first > 0) & (words.first < len(known))]
        opens[inner] = known[inner]
        starts = np.flatnonzero(opens)
        if not len(starts):
            return nothing
        stretch = np.cumsum(opens) - 1
        sizes = np.bincount(stretch[known], minlength=len(starts))
        long = sizes >= self.lengths.min()
        kept = np.flatnonzero(known & long[np.maximum(stretch, 0)])
        if not len(kept):
            return nothing
        shift = np.cumsum(opens[kept]) - 1  # one gap before each stretch but the first
        text = np.ones(len(kept) + int(shift[-1]) + 1, np.int64)
        origin = np.zeros(len(text), np.int64)
        place = np.arange(len(kept)) + shift
        text[place], origin[place] = at[kept] + 2, kept
        which, where = FmIndex(text).find(self.patterns, self.lengths)
        return which, origin[where]


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    length: int = 10,
    block_bytes: int = 1 << 25,
    with_text: bool = True,
) -> DataFrame:
    """``docs`` without the passages that ``items`` contain, and what was found.

    ``text_col`` loses every word inside an occurrence of a phrase, white
    space around a passage stays.  New columns, which replace those of the
    same name: ``n_words``; ``spans``, the removed ranges of words (``start``,
    ``end``); ``items``, the ids of the items found, as text.  Words are runs
    of letters and digits, without regard to the case of A-Z.

    Null texts have no words; items without words find nothing; an item
    without an id removes text but is not listed.  Items are searched for in
    blocks of about ``block_bytes`` of text, the most that is sent to a worker
    at once.  Without ``with_text`` only the findings are returned, not the text.
    """
    size = items.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    blocks = 1 + int(size // block_bytes)
    session = docs.sparkSession
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "end")]))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
    found = docs.withColumns({f.name: F.lit(None).cast(f.dataType) for f in fields})
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64(item_text_col), F.lit(blocks)) == block)
        rows = own.select(F.col(item_id_col).cast("string"), F.col(item_text_col).cast("string")).collect()
        shared = session.sparkContext.broadcast([tuple(r) for r in rows])
        last = block == blocks - 1  # texts stay whole until all items are found
        text = [T.StructField(text_col, T.StringType())] if last and with_text else []
        schema = schema_with(found.schema, *text, *fields)
        if last and not with_text:
            schema = T.StructType([f for f in schema if f.name.lower() != text_col.lower()])
        found = found.mapInArrow(_search(shared, length, text_col, last, with_text), schema)
    order = [c for c in docs.columns if c.lower() not in {f.name for f in fields} and c in found.columns]
    return found.select(*order, *(f.name for f in fields))


def _search(items, length: int, text_col: str, last: bool, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, hasher = Phrases(items.value, length), Hasher()
        for batch in batches:
            for low, high in slices(batch.column(text_col), 1 << 22):
                yield found(batch.slice(low, high - low), phrases, hasher)

    def found(batch: pa.RecordBatch, phrases: Phrases, hasher: Hasher) -> pa.RecordBatch:
        words = Words(batch.column(text_col), LETTERS, hasher, lower=True)
        which, where = phrases.search(words)
        change = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(change, where, 1)
        np.add.at(change, where + phrases.lengths[which], -1)
        text_of = np.searchsorted(words.first, where, side="right") - 1
        count = np.diff(phrases.owner_at)[which]
        owner = phrases.owner[np.arange(count.sum()) + np.repeat(phrases.owner_at[which] - np.cumsum(count) + count, count)]
        pairs = np.unique(np.stack([np.repeat(text_of, count), owner]), axis=1) if len(which) else np.zeros((2, 0), int)
        first = np.searchsorted(pairs[0], np.arange(len(words.first)))
        hit = np.cumsum(change[:-1]) > 0
        cut, spans, items = last and with_text, [], []
        texts = batch.column(text_col).to_pylist() if cut else []
        before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
        for row, (old_spans, old_items) in enumerate(before):
            start, end = words.first[row], words.first[row + 1]
            own = hit[start:end]
            for span in old_spans or ():  # of earlier blocks of items
                own[span["start"] : span["end"]] = True
            named = {phrases.names[i] for i in pairs[1, first[row] : first[row + 1]] if i >= 0}
            items.append(sorted(named.union(old_items or ())))
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)) if own.any() else np.zeros(0, int)
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            if cut and len(edges):
                data, at, kept = texts[row].encode(), 0, []
                for a, b in edges.reshape(-1, 2) + start:
                    kept.append(data[at : words.start[a] - words.offsets[row]])
                    at = words.end[b - 1] - words.offsets[row]
                texts[row] = b"".join([*kept, data[at:]]).decode()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        if last:
            batch = batch.drop_columns([text_col])
        return batch_with(
            batch,
            **({text_col: pa.array(texts, pa.string())} if cut else {}),
            **{
                "n_words": pa.array(np.diff(words.first), pa.int64()),
                "spans": pa.array(spans, kind),
                "items": pa.array(items, pa.list_(pa.string())),
            },
        )

    return run
