"""Runs and common extensions against plain versions, on sequences made up for the test."""

from __future__ import annotations

import random

import numpy as np

from tidings.llm.recompression import Grammar
from tidings.llm.runs import collapse_runs


def plain_runs(words, least):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 3 * q):
                found.setdefault((i, j + q), q)
            i = j
    return sorted((s, e - s, q) for (s, e), q in found.items())


def plain_collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic(rng, size):
    words = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(size)]
    while rng.random() < 0.8 and size > 3:
        a, p, n = rng.randrange(size), rng.randint(1, size // 3), rng.randint(1, size)
        for i in range(a + p, min(size, a + n)):
            words[i] = words[i - p]
    return words


def test_common_extensions():
    rng = random.Random(1)
    for _ in range(60):
        texts = [periodic(rng, rng.randint(1, 90)) for _ in range(3)]
        flat, pairs = [0], []
        for text in texts:
            first = len(flat)
            flat += [ord(w) for w in text] + [0]
            pairs += [(i, j) for i in range(first, len(flat) - 1) for j in range(i + 1, len(flat))]
        want = []
        for i, j in pairs:
            n = 0
            while flat[j + n] and flat[i + n] == flat[j + n]:
                n += 1
            want.append(n)
        x, y = np.array(pairs, np.int64).reshape(-1, 2).T
        assert Grammar(np.array(flat)).common(x, y).tolist() == want


def test_equals_plain_version(spark):
    rng = random.Random(2)
    texts = [" \n".join(periodic(rng, rng.randint(0, 150))) for _ in range(300)]
    texts += [None, "", " \t ", "ha " * 5_000, "é ü " * 12 + "é", "one two three " * 8 + "one two three", "same words " * 11]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, runs string")
    for row in collapse_runs(df).collect():
        words = (texts[row.id] or "").split()
        want = plain_runs(words, 24) if len(words) < 1_000 else [(0, len(words), 1)]
        assert sorted(tuple(r) for r in row.runs) == want
        assert [tuple(r) for r in row.runs] == sorted((tuple(r) for r in row.runs), key=lambda r: (r[0], r[2]))
        assert row.collapsed == plain_collapsed(words, want)


def test_no_rows(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).collect() == []
