"""Longest common extensions in sequences, read from a grammar built by recompression.

The grammar is built level by level.  One level replaces every block of equal
neighbours by a new symbol, the next every pair of a "left" and a "right"
symbol, and so on until a few symbols are left of each sequence.  Equal
stretches are cut alike wherever they stand, but for their ends.  So two
positions are compared by climbing as long as their symbols agree, and by
descending to the word where they part: a few steps on each level.

All sequences of a task are held in one array, each between zeros, which are
never replaced.  All pairs of positions are answered together.
"""

from __future__ import annotations

import numpy as np

#: Symbols that may be left of a sequence at the top, where they are compared one by one.
TOP = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number from 1 for every different pair; 0 where ``first`` is 0."""
    key = first * (int(second.max(initial=0)) + 1) + second
    key[first == 0] = -1
    values, names = np.unique(key, return_inverse=True)
    return names + (0 if len(values) and values[0] == -1 else 1)


class Grammar:
    """A grammar of ``symbols``: whole numbers, with a 0 before, between and after the sequences."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = [np.asarray(symbols, np.int64)]
        self.starts: list[np.ndarray] = []  # of a level's symbols, those that begin a symbol of the next one
        self.first: list[np.ndarray] = []  # where each symbol of the next level begins
        self.parent: list[np.ndarray] = []  # the symbol of the next level that each one belongs to
        self.end: list[np.ndarray | None] = []  # where each symbol's block ends, on levels that replace blocks
        level = 0
        while np.diff(np.flatnonzero(self.symbols[-1] == 0)).max(initial=0) > TOP + 1:
            self._add(level)
            level += 1

    def _add(self, level: int) -> None:
        now = self.symbols[-1]
        starts = np.ones(len(now), bool)
        blocks = level % 2 == 0
        if blocks:
            starts[1:] = (now[1:] != now[:-1]) | (now[1:] == 0)
        else:
            salted = (now.astype(np.uint64) + np.uint64(level)) * _ODD
            right = ((salted ^ (salted >> np.uint64(29))) * _ODD) >> np.uint64(63) == 1
            starts[1:] = right[:-1] | ~right[1:] | (now[1:] == 0) | (now[:-1] == 0)
        first = np.flatnonzero(starts)
        size = np.diff(first, append=len(now))
        parent = np.cumsum(starts) - 1
        self.starts.append(starts)
        self.first.append(first)
        self.parent.append(parent)
        self.end.append((first + size)[parent] if blocks else None)
        second = size if blocks else np.where(size == 2, now[np.minimum(first + 1, len(now) - 1)], 0)
        self.symbols.append(_named(now[first], second))

    def _step(self, level: int, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pass what the symbols at ``x`` and ``y`` share, and tell which pairs part here."""
        now, end = self.symbols[level], self.end[level]
        same = now[x] == now[y]
        if end is None:
            return x + same, y + same, ~same
        left_x, left_y = end[x] - x, end[y] - y
        shared = np.where(same, np.minimum(left_x, left_y), 0)
        return x + shared, y + shared, ~same | (left_x != left_y)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols agree from ``x`` and from ``y`` on; both lie in one sequence, ``x`` before ``y``."""
        begin, x, y = x, x.copy(), y.copy()
        top = len(self.starts)
        parted = np.full(len(x), top)  # the level on which each pair parts
        going = np.arange(len(x))
        for level in range(top):
            a, b = x[going], y[going]
            starts = self.starts[level]
            inside = np.flatnonzero(~(starts[a] & starts[b]))
            a[inside], b[inside], parts = self._step(level, a[inside], b[inside])
            x[going], y[going] = a, b
            parted[going[inside[parts]]] = level
            on = np.ones(len(going), bool)
            on[inside[parts]] = False
            going = going[on]
            x[going], y[going] = self.parent[level][a[on]], self.parent[level][b[on]]
        last = self.symbols[top]
        while len(going):
            going = going[last[x[going]] == last[y[going]]]
            x[going] += 1
            y[going] += 1
        for level in range(top - 1, -1, -1):
            down = np.flatnonzero(parted > level)
            first = self.first[level]
            x[down], y[down], _ = self._step(level, first[x[down]], first[y[down]])
        return x - begin
