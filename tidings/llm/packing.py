"""Pack tokenised documents into training sequences of equal length.

Every task keeps a fixed number of open windows.  A document goes whole into
the open window that it fills best.  When it fits into none and no further
window may be opened, the fullest one is topped up with the document's first
tokens and emitted.  When the task's documents end, the open windows are
merged: the emptiest fill the fullest.  What then remains, less than one
sequence, is cut into lengths that are powers of two, which batch without
padding.  Nothing is shuffled, and a task holds only its open windows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidings.llm.arrow import slices, utf8
from tidings.llm.words import Hasher

#: Distinct pieces of text whose token ids a task remembers before it starts afresh.
REMEMBERED = 1_000_000

# Classes of bytes: white space, letters, digits, other signs, and bytes whose word only the tokenizer may split
# (apostrophes, "<" of special tokens, control characters, most of Unicode).
_BLANK, _LETTER, _DIGIT, _SIGN, _ODD = range(5)


def _byte_classes() -> np.ndarray:
    table = np.full(256, _SIGN, np.uint8)
    for low, high, kind in (
        (0x00, 0x1F, _ODD), (0x09, 0x0D, _BLANK), (0x20, 0x20, _BLANK), (0x27, 0x27, _ODD), (0x30, 0x39, _DIGIT),
        (0x3C, 0x3C, _ODD), (0x41, 0x5A, _LETTER), (0x61, 0x7A, _LETTER), (0x7F, 0x7F, _ODD), (0x80, 0xBF, _LETTER),
        (0xC0, 0xFF, _ODD), (0xC3, 0xC3, _LETTER),
    ):  # later ranges win; 0xC3 leads the accented Latin letters
        table[low : high + 1] = kind
    return table


class WordTokens:
    """Token ids of texts, for tokenizers that drop white space, ignore case and keep letters, digits and signs apart.

    The ids of such a text are those of its runs of letters, single digits and
    runs of signs.  Each distinct run is encoded once and remembered; runs are
    told apart by 64-bit hashes.  Words with anything unusual go to the
    tokenizer whole.  The first text of every task is also encoded directly,
    and a tokenizer that does not work this way raises an error.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.classes = _byte_classes()
        # The vocabulary writes each byte as one visible character: itself if it is one, else the next from 256 on.
        hidden = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
        self.visible = {b: 256 + n for n, b in enumerate(hidden)}
        self.hasher = Hasher()
        self.checked = False
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids, self.begin = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the runs start and end."""
        kind = self.classes[data]
        kind[:-1][(data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))] = _ODD  # multiply and divide signs
        edge = np.ones(len(data) + 1, bool)  # a new text, class or digit
        edge[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        edge[offsets] = True
        odd = np.flatnonzero(kind == _ODD)
        if len(odd):  # join the runs of each word that holds an odd byte
            blank = kind == _BLANK
            word = np.ones(len(data) + 1, bool)
            word[1:-1] = blank[1:] != blank[:-1]
            word[offsets] = True
            starts = np.flatnonzero(word)
            for at in np.unique(np.searchsorted(starts, odd, side="right") - 1):
                edge[starts[at] + 1 : starts[at + 1]] = False
        bounds = np.flatnonzero(edge)
        start, end = bounds[:-1], bounds[1:]
        kept = kind[start] != _BLANK
        return start[kept], end[kept]

    def _learn(self, data: np.ndarray, runs: list[tuple[int, int, int]]) -> None:
        """Encode new runs, each given as hash, start and end."""
        raw, tokenize = data.tobytes(), self.tokenizer.model.tokenize
        ids, ends = [], []
        for key, start, end in runs:
            text = raw[start:end].decode()
            if text.isalpha() and (text.isascii() or max(text) <= "\xff"):
                text = text.lower()
                if not text.isascii():
                    text = text.encode().decode("latin-1").translate(self.visible)
                ids += [t.id for t in tokenize(text)]
            else:
                ids += self._encode(text)
            ends.append(len(ids))
            self.slots[key] = len(self.slots)
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.array(ends, np.int64)])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; null counts as empty."""
        data, offsets = utf8(texts)
        start, end = self._runs(data, offsets) if len(data) else (np.zeros(0, np.int64),) * 2
        folded = data
        if b"<|" not in data.tobytes():  # special tokens keep their case
            folded = data + (((data >= 0x41) & (data <= 0x5A)).view(np.uint8) << 5)
        keys = self.hasher.stretch(self.hasher.sums(folded.astype(np.uint64) + np.uint64(1)), start, end)
        keys, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.slots) > REMEMBERED:
            self._forget()
        spans = zip(keys.tolist(), start[sample].tolist(), end[sample].tolist())
        self._learn(data, [run for run in spans if run[0] not in self.slots])
        slot = np.fromiter(map(self.slots.__getitem__, keys.tolist()), np.int64, len(keys))[which]
        size = self.begin[slot + 1] - self.begin[slot]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.begin[slot] - total[:-1], size)].astype("<u4").tobytes()
        bounds = (4 * total[np.searchsorted(start, offsets)]).tolist()
        for row, (low, high) in enumerate(zip(bounds, bounds[1:])):
            if not self.checked:
                text = texts[row].as_py() or ""
                if self._encode(text) != np.frombuffer(ids[low:high], "<u4").tolist():
                    raise ValueError("this tokenizer does not encode runs of letters, digits and signs one by one")
                self.checked = bool(text)
            yield ids[low:high]


class Packer:
    """Places token runs into sequences; ``done`` collects the pieces of emitted ones."""

    def __init__(self, length: int, windows: int, first_id: int) -> None:
        self.length, self.windows, self.next_id = length, windows, first_id
        self.open: list[tuple[int, int]] = []  # (free tokens, window), sorted
        self.pieces: dict[int, list[tuple]] = {}
        self.opened = 0
        self.done: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc, ids: bytes) -> None:
        """Place one document's ids."""
        total, at = len(ids) // 4, 0
        while total - at >= self.length:
            self.emit([(doc, at, ids[4 * at : 4 * (at + self.length)], total)])
            at += self.length
        while at < total:
            rest = total - at
            best = bisect_left(self.open, (rest, -1))
            if best == len(self.open):
                if len(self.open) < self.windows:
                    free, window = self.length, self.opened
                    self.opened += 1
                    self.pieces[window] = []
                else:
                    free, window = self.open.pop(0)
            else:
                free, window = self.open.pop(best)
            part = min(rest, free)
            self.pieces[window].append((doc, at, ids[4 * at : 4 * (at + part)], total))
            at += part
            if part == free:
                self.emit(self.pieces.pop(window))
            else:
                insort(self.open, (free - part, window))

    def finish(self) -> None:
        """Merge the open windows and emit them."""
        while len(self.open) > 1:
            free, window = self.open.pop(0)
            while free and self.open:
                given_free, giver = self.open.pop()
                doc, start, ids, total = self.pieces[giver].pop()
                part = min(free, len(ids) // 4)
                self.pieces[window].append((doc, start, ids[: 4 * part], total))
                if 4 * part < len(ids):
                    self.pieces[giver].append((doc, start + part, ids[4 * part :], total))
                free -= part
                if self.pieces[giver]:
                    insort(self.open, (given_free + part, giver))
                else:
                    del self.pieces[giver]
            if free:
                self.open.append((free, window))
                break
            self.emit(self.pieces.pop(window))
        for free, window in self.open:
            rest, filled = self.pieces.pop(window), self.length - free
            while filled:
                size = 1 << (filled.bit_length() - 1)
                filled -= size
                sequence = []
                while size:
                    doc, start, ids, total = rest.pop(0)
                    part = min(size, len(ids) // 4)
                    sequence.append((doc, start, ids[: 4 * part], total))
                    if 4 * part < len(ids):
                        rest.insert(0, (doc, start + part, ids[4 * part :], total))
                    size -= part
                self.emit(sequence)
        self.open = []


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    windows: int = 64,
    end_id: int = 1,
) -> DataFrame:
    """One row per piece of a document in a packed sequence.

    ``tokenizer`` is the definition (the JSON text) of a tokenizer as
    ``WordTokens`` takes it; each document ends with ``end_id``.  Columns: the document's id, ``start`` (its
    tokens before the piece), ``ids`` (unsigned 32-bit little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Null and empty texts consist of ``end_id`` alone.  Repeated rows and rows
    without an id are packed as documents of their own, an empty table gives
    no row, other columns are ignored.
    """
    session = docs.sparkSession
    # A Python worker keeps a broadcast value between tasks, and with it the encoder and the runs it has learnt.
    shared = session.sparkContext.broadcast({"definition": tokenizer})
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = WordTokens(shared.value["definition"])
        tokens = shared.value["encoder"]
        packer = Packer(length, windows, TaskContext.get().partitionId() << 33)
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for low, high in slices(batch.column(1)):
                keys = batch.column(0).slice(low, high - low).to_pylist()
                for key, ids in zip(keys, tokens.encode(batch.column(1).slice(low, high - low))):
                    packer.add(key, ids + end)
                yield table(packer, kind)
        packer.finish()
        if kind is not None:
            yield table(packer, kind)

    def table(packer: Packer, kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*packer.done)) or [()] * 6
        packer.done = []
        types = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=[id_col, "start", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def tokenizer_definition(folder: str, name: str = "word_bpe_49k.json") -> str:
    """Read a tokenizer file on the driver; it is a few megabytes and is sent to the executors."""
    with open(f"{folder.rstrip('/')}/{name}", encoding="utf-8") as file:
        return file.read()
