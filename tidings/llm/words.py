"""Words of whole texts as 64-bit hashes, computed on byte arrays instead of one Python string at a time.

A word is a maximal run of the bytes a caller names.  All classes in use are
unions of ASCII characters and "everything else", so splitting UTF-8 bytes
equals splitting characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidings.llm.arrow import utf8

_BASE = 0x9E3779B97F4A7C55  # odd, so it has an inverse modulo 2**64


#: Bytes hashed at once; each takes up some thirty bytes of memory meanwhile.
HASHED_BYTES = 1 << 20


def bytes_but(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of all byte values that is true outside ``ranges`` (both ends included)."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


#: Words between white space: ``[^\x20\x09-\x0D]+``.
NOT_BLANK = bytes_but((0x20, 0x20), (0x09, 0x0D))
#: Letters, digits and everything beyond ASCII, once lower-cased: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``.
LETTERS = bytes_but((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Hashes of any stretch of a sequence from its running sums; keeps its tables of powers for the next sequence."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 1 << 16) * 5 // 4
            for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Running sums of ``values``; ``stretch`` reads hashes from them."""
        self._grow(len(values) + 1)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=out[1:])
        return out

    def stretch(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the values from ``start`` up to ``end``, wherever they stand in the sequence."""
        return mix((sums[end] - sums[start]) * self.inverses[start] + (end - start).astype(np.uint64))


class Words:
    """The words of some texts.

    ``start`` and ``end`` are byte positions in ``data``, ``hash`` their
    hashes, and text ``i`` has the words from ``first[i]`` up to
    ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, is_word: np.ndarray, hasher: Hasher, lower: bool = False) -> None:
        self.data, self.offsets = utf8(texts)
        if lower:
            capital = (self.data >= 0x41) & (self.data <= 0x5A)
            self.data = self.data + (capital.view(np.uint8) << 5)
        inside = is_word[self.data]
        size = len(inside)
        before = np.zeros(size + 1, bool)
        before[1:] = inside
        after = np.zeros(size + 1, bool)
        after[:-1] = inside
        before[self.offsets] = False  # texts touch each other in ``data``
        after_end = after.copy()
        after_end[self.offsets] = False
        self.start = np.flatnonzero(inside & ~before[:-1])
        self.end = np.flatnonzero(inside & ~after_end[1:]) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.hasher = hasher
        self.hash = np.zeros(len(self.start), np.uint64)
        size = len(self.data)
        cuts = np.searchsorted(self.start, np.arange(0, size + HASHED_BYTES, HASHED_BYTES))
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                start, end = self.start[low:high], self.end[low:high]
                sums = hasher.sums(self.data[start[0] : end[-1]].astype(np.uint64) + np.uint64(1))
                self.hash[low:high] = hasher.stretch(sums, start - start[0], end - start[0])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``length`` words that lie in one text, and the word each starts at."""
        last = np.repeat(self.first[1:], np.diff(self.first))  # end of the text each word belongs to
        at = np.flatnonzero(np.arange(len(self.hash)) + length <= last)
        sums = self.hasher.sums(self.hash)
        return self.hasher.stretch(sums, at, at + length), at
