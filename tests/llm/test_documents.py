"""Document operators against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidings.llm import decontamination, packing, quality, repeats, similarity
from tidings.sources.scratch import stored

SCHEMA = "doc_id long, text string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages and odd cases."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Été", "naïve,", "漢字", "it's"]
    plain = [draw.choices(words, k=draw.randint(30, 120)) for _ in range(30)]
    passage = draw.choices(words, k=45)
    rows = [" ".join(p) for p in plain]
    rows += [" ".join(p[:20] + passage + p[20:]) for p in plain[:6]]
    for p in plain[6:14]:  # near copies
        near = list(p)
        near[draw.randrange(len(p))] = "changed"
        rows.append("\n".join(near))
    rows += [rows[20]] * 5 + [None, "", " \n\t", "one", "ONE", "two words", "a b c " * 40, "x" * 50_000, " ".join(plain[3] * 30)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, f"host{k % 3}", "kept apart") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for key, text in texts.items():
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        want[key] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    got = by_id(repeats.remove_repeats(docs))
    assert {k: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for k, r in got.items()} == want
    assert got[next(k for k, t in texts.items() if t is None)].text is None


def test_repeats_in_rows_without_a_unique_id(spark):
    text, other = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "wv")
    rows = [(1, text), (2, text), (2, text), (2, other), (None, text), (None, other), (3, text)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 40), (0, 40), (1, 0), (2, 0), (2, 40), (2, 40), (3, 40)]


def test_passages_with_similar_hashes_differ(spark):
    """The hashes of these two passages agree in their low 40 bits, and so does the phrase that both are grouped by."""
    common = " ".join(f"w{i}" for i in range(19))
    one, two = (spark.createDataFrame([(i, f"{common} {last}")], "doc_id long, text string") for i, last in enumerate(["n757655", "n1770811"]))
    assert [r.n_removed for r in repeats.remove_repeats(one.union(two)).collect()] == [0, 0]


def test_suffixes_around_a_common_phrase_are_split(spark, monkeypatch):
    """One phrase stands in every text between words of its own; a few texts repeat others."""
    monkeypatch.setattr(repeats, "COMMON", 500)
    monkeypatch.setattr(repeats, "GROUP", 100)
    common = " ".join(f"c{i}" for i in range(19))
    texts = [" ".join([*(f"a{k}x{i}" for i in range(6)), common, *(f"b{k}x{i}" for i in range(6))]) for k in range(600)]
    df = spark.createDataFrame(list(enumerate(texts + texts[:5])), "doc_id long, text string").repartition(2)
    groups, hot = repeats._plan(df, 20, "text")
    assert groups > 32 and len(hot)
    held = Counter()
    records = df.mapInArrow(repeats._split(20, groups, hot, "doc_id", "text"), "bucket int, doc binary, start binary, count binary, key binary, code binary")
    for row in records.collect():
        held[row.bucket] += len(row.code) // 8
    assert max(held.values()) < 0.05 * sum(held.values())
    assert {r.doc_id for r in repeats.remove_repeats(df).collect() if r.n_removed} == set(range(600, 605))


def test_one_row_is_left_of_near_copies(spark):
    """Rows that share an id or have none are dropped as copies, and a clean text is not lost with a copy of its id."""
    text, other, third = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "wvu")
    rows = [(1, text), (1, text), (2, text), (2, other), (None, text), (None, third), (None, third)]
    left = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, third), (1, text), (2, other)]


@pytest.mark.parametrize(("length", "percent"), [(5, 80), (2, 60)])
def test_similar_documents(docs, texts, length, percent):
    sets = {}
    for key, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[key] = {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()
    root = {k: k for k in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    got = by_id(similarity.similar_documents(docs, length=length, percent=percent))
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == {k: (len(sets[k]), root[k]) for k in texts}
    assert len(set(root.values())) < len(texts) - 10


def test_segments_too_common_to_gather_still_connect_sets(docs, monkeypatch):
    want = by_id(similarity.similar_documents(docs))
    monkeypatch.setattr(similarity, "COMMON", 1)
    monkeypatch.setattr(similarity, "COUNTED", 2)
    assert by_id(similarity.similar_documents(docs)) == want


def test_shared_passages_make_no_candidates(spark, monkeypatch):
    """Documents that quote three of ten common passages each, a third of their text, are not compared."""
    quotes = [" ".join(f"q{n}_{i}" for i in range(20)) for n in range(10)]
    rows = [
        (d, " ".join([quotes[(d * k) % 10] for k in (1, 3, 7)] + [f"w{d}_{i}" for i in range(120)])) for d in range(300)
    ]
    rows += [(1000 + d, f"{text} more") for d, text in rows[:5]]
    compared = []

    def seen(df, name):
        kept = stored(df, name)
        if name == "placed-ids":
            compared.extend(row.id for row in kept.collect())
        return kept

    monkeypatch.setattr(similarity, "stored", seen)
    found = by_id(similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {d for d, row in found.items() if row.component_id != d} == set(range(1000, 1005))
    assert sorted(compared) == [*range(5), *range(1000, 1005)]


def test_near_copies_are_paired_once_however_much_they_share(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(d, " ".join([*words[:d], f"changed{d}", *words[d + 1 :]])) for d in range(100)]
    df = spark.createDataFrame(rows, "id long, text string").repartition(2)
    groups, bands = 16, similarity.Bands(80)

    def met(records):
        return records.repartition(4, "bucket").sortWithinPartitions("bucket")

    columns = "bucket int, id binary, key binary, spare binary"
    asked = df.mapInArrow(similarity._asked(bands, 5, groups, similarity.np.zeros(0, "u8")), columns)
    chosen = met(met(asked).mapInArrow(similarity._ranked(groups), columns)).mapInArrow(
        similarity._chosen(groups), "bucket int, key binary, a binary, b binary, widest binary"
    )
    pairs = [tuple(row) for row in met(chosen).mapInArrow(similarity._candidates, "a long, b long").collect()]
    assert {end for pair in pairs for end in pair} == set(range(100))
    assert len(pairs) < 500  # a few for each copy, not one for each segment it shares


def test_few_shingles_get_few_groups(docs, monkeypatch):
    """A row goes from every task to every group, so their number must not follow that of the partitions."""
    seen, asked = [], similarity._asked
    monkeypatch.setattr(similarity, "_asked", lambda bands, length, groups, common: seen.append(groups) or asked(bands, length, groups, common))
    similarity.similar_documents(docs)
    assert seen == [1]


def test_quality_rules_shuffle_no_texts(spark, capsys):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("w"), i * F.col("id"))), " ")
    df = spark.range(1, 40_001).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("host").alias("source"), F.lit("own").alias("n_words"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20000")  # less than the ids of all documents take
    try:
        left = corpus_pipeline.quality_rules(spark, df, "")
        capsys.readouterr()
        left.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert left.columns == df.columns and left.where("n_words = 'own'").count() == 40_000
    finally:
        spark.conf.set(limit, before)


def test_benchmark_passages(spark, docs, texts):
    short, longer = texts[0].split()[3:6], texts[1].split()[5:25]
    items = [("a", " ".join(short)), ("b", " ".join(longer).upper()), ("c", None), (None, "one"), ("b", "--")]
    item_table = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    windows = {}
    for name, text in items:
        words = pattern.findall((text or "").translate(lower))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(name)
    want = {}
    for key, text in texts.items():
        words, hit, found = pattern.findall((text or "").translate(lower)), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        want[key] = (len(words), hit, sorted(found - {None}), [w for i, w in enumerate(words) if i not in hit])
    for block_bytes in (1 << 25, 40):  # all items at once, or in several blocks
        got = by_id(decontamination.decontaminate(docs, item_table, block_bytes=block_bytes))
        for key, row in got.items():
            hit = {i for span in row["spans"] for i in range(span.start, span.end)}
            left = pattern.findall((row.text or "").translate(lower))
            assert (row["n_words"], hit, row["items"], left) == want[key]


def test_quality_measures_and_hosts(spark, docs, texts):
    def plain(text):
        words = WORD.findall(text)
        seen = Counter(zip(words, words[1:], words[2:]))
        inside = {i + n for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for n in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), failed

    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    measured = quality.measure(docs)
    got = by_id(quality.judge_hosts(measured))
    for key, text in texts.items():
        row = got[key]
        assert tuple(row[c] for c in measures) == plain(text or "")
        assert row.kept is (not row.base_failed)  # no host fails in most of its texts
    bad = [(i, "short", "bad" if i < 40 else None, "") for i in range(50)]
    good = [(100 + i, texts[i % 30] + " " + texts[(i + 1) % 30], "bad" if i < 2 else "good", "") for i in range(40)]
    judged = by_id(quality.judge_hosts(quality.measure(spark.createDataFrame(bad + good, SCHEMA))))
    assert not judged[100].base_failed and not judged[100].kept and judged[139].kept


def test_one_failure_does_not_condemn_a_small_host(spark):
    """Of hosts with one document each a few fail, and larger ones fail rarely or mostly."""
    rows = [(f"small{n}", n < 5) for n in range(100)] + [("large", n < 10) for n in range(400)]
    rows += [("bad", n < 90) for n in range(100)]
    rates = quality.host_rates(spark.createDataFrame(rows, "source string, base_failed boolean"))
    rate = {row.host: row.failure_rate for row in rates.collect()}
    assert 0.02 < rate["large"] < 0.05 < rate["small9"] < rate["small1"] and rate["bad"] > 0.85
    alike = spark.createDataFrame([(f"h{n % 50}", n < 50) for n in range(500)], "source string, base_failed boolean")
    assert {round(row.failure_rate, 6) for row in quality.host_rates(alike).collect()} == {0.1}


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    rows = packing.pack(docs, packing.tokenizer_definition(folder), length=64, windows=4).collect()
    pieces, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(pieces.setdefault(r.doc_id, b"")) // 4
        pieces[r.doc_id] += bytes(r.ids)
    want = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in texts.items()}
    assert {k: [int.from_bytes(b[i : i + 4], "little") for i in range(0, len(b), 4)] for k, b in pieces.items()} == want
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + len(r.ids) // 4
    assert all(size & (size - 1) == 0 and size <= 64 for size in sequences.values())


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert repeats.remove_repeats(none).count() == 0
    assert similarity.similar_documents(none).count() == 0
    assert decontamination.decontaminate(none, items).count() == 0
    assert decontamination.decontaminate(docs, items).where(F.size("spans") > 0).count() == 0
    assert quality.judge_hosts(quality.measure(none)).count() == 0
    assert packing.pack(none, packing.tokenizer_definition(os.environ["TOKENIZER_DIR"])).count() == 0
