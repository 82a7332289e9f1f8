"""The tree of beginnings against a plain version, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidings.llm import prefixes


def plain(conversations):
    """Nodes by their turns: the conversations that begin so, those that end so, and the numbers of the whole subtree."""
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for path, convs in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        inner = {p[:-1] for p in nodes if p}
        out.append((
            min(convs),
            len(path),
            min(nodes[path[:-1]]) if path else None,
            len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(p not in inner for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            tuple(sorted(c for c in convs if len(conversations[c]) == len(path))),
        ))
    return sorted(out, key=repr)


def made_up(rng, n, longest):
    out = {}
    for conv in rng.sample(range(-5, 10 * n), n):
        size = rng.choice([0, 1, 2, rng.randint(0, longest)])
        out[conv] = [(rng.choice(["user", "", "bot"]), rng.choice(["", "hé", "text"])) for _ in range(size)]
    for _ in range(n // 3):  # a conversation that many repeat
        out[rng.choice(list(out))] = [("user", "hi")] * longest
    return out


@pytest.mark.parametrize("seed, n, longest", [(1, 40, 6), (2, 120, 40), (3, 3, 50), (4, 1, 0), (5, 200, 3)])
def test_equals_plain_version(spark, seed, n, longest):
    rng = random.Random(seed)
    conversations = made_up(rng, n, longest)
    rows = [(c, i or None, r or None, t or None, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", 0))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int")
    tree = prefixes.prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    digests = dict(prefixes.ends_digests(tree.ends).collect())
    ends = {}
    for row in tree.ends.orderBy("node", "shard").collect():
        ends.setdefault(row.node, []).extend(row.conv_ids)
    assert digests == {node: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for node, ids in ends.items()}
    got = [
        (r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, tuple(ends.pop(r.node, ())))
        for r in tree.nodes.collect()
    ]
    assert sorted(got, key=repr) == plain(conversations)
    assert not ends


def test_no_rows(spark):
    tree = prefixes.prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert tree.nodes.collect() == [] and tree.ends.collect() == []
