"""Stories against a plain version, on titles made up for the test and on the stored ones."""

from __future__ import annotations

import random
import unicodedata

import pytest

from tests.conftest import folder
from tidings.operators import graph, stories
from tidings.plans import articles


def words_of(title):
    runs, run = set(), ""
    for c in title + " ":
        if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd":
            run += c
        elif run:
            runs.add(run.lower())
            run = ""
    return frozenset(runs)


def plain(rows, percent=80):
    sets = {}
    for row in rows:
        if row.title is not None and len(row.title) >= 5 and row.title != "Titre indisponible" and words_of(row.title):
            sets.setdefault(words_of(row.title), []).append(row)
    names = list(sets)
    group = list(range(len(names)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(names):
        for j in range(i):
            if 100 * len(a & names[j]) >= percent * len(a | names[j]):
                group[top(i)] = top(j)
    found = {}
    for i, name in enumerate(names):
        found.setdefault(top(i), []).extend(sets[name])
    return sorted(
        (min(r.row_id for r in g), len(g), len({r.source for r in g} - {None, ""}), sum(r.is_fake is True for r in g), sum(r.is_fake is False for r in g))
        for g in found.values()
    )


SCHEMA = "row_id long, source string, title string, is_fake boolean"


@pytest.mark.parametrize("percent", [70, 80, 100])
def test_equals_plain_version(spark, percent):
    rng = random.Random(percent)
    rows = []
    for i in range(600):
        words = [rng.choice("alpha Bêta gamma 12 delta eps zeta".split()) + rng.choice(["", "", "x", "y"]) for _ in range(rng.randint(0, 12))]
        rows.append((i, rng.choice(["a", "b", "", None]), rng.choice([" ", ", ", "-"]).join(words), rng.choice([True, False, None])))
    rows += [(1000, "a", None, True), (1001, "a", "Titre indisponible", True), (1002, "a", "?!?!?!", True), (1003, "a", "word", None)]
    rows += [(2000 + i, str(i % 3), "The very common title of all", False) for i in range(500)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, stories.story_coverage(df, percent).collect())) == plain(df.collect(), percent)


@pytest.mark.parametrize("percent", [70, 80, 95])
def test_long_titles(spark, percent):
    rng = random.Random(percent)
    words = [f"word{i}" for i in range(90)]
    titles = [rng.sample(words, rng.randint(8, 70)) for _ in range(60)]
    for _ in range(240):  # copies of earlier ones, with some words left out and others put in
        title = rng.choice(titles)
        titles.append(rng.sample(title, len(title) - rng.randint(0, len(title) // 8)) + rng.sample(words, rng.randint(0, len(title) // 8)))
    rows = [(i, "a", " ".join(title), True) for i, title in enumerate(titles)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, stories.story_coverage(df, percent).collect())) == plain(df.collect(), percent)


def test_like_titles_need_one_link_each(spark):
    shared = [f"word{i}" for i in range(12)]
    sets = spark.createDataFrame([(i, [*shared, f"other{i}"]) for i in range(300)], "id long, words array<string>")
    pairs = stories.like_sets(sets).collect()
    assert {b for _, b in pairs} == set(range(1, 300)) and len(pairs) == 299


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_articles(spark, name):
    rows = spark.read.parquet(f"{folder(name)}/news_articles.parquet").collect()
    assert sorted(map(tuple, articles.story_coverage(spark, folder(name)).collect())) == plain(rows)


def test_chains_form_one_group(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(200, 100), (101, 200), (300, 300)]
    got = graph.linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(61)] + [(100, 100), (101, 100), (200, 100), (300, 300)]
