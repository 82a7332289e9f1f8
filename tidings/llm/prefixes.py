"""The tree of beginnings that conversations share: what a cache of prompts can save.

Every sequence of turns with which some conversation begins is a node.  The
conversations are cut into shards by range, in the order of their turns, so
that a node's conversations lie next to each other.  In a shard they form a
matrix with a row for each conversation and a column for each turn, padded at
the end of the shorter ones.  Its rows are sorted; where a column changes, or
one before it did, a node starts, and sums over the rows between starts
describe the nodes of a whole depth at once.

Only the path that leads to a shard's first or last row can go on in the next
shard.  How long that path is follows from the rows at the edges.  The parts of
those few nodes add up to the whole, since each shard counts only nodes that
begin in it and leaves that end in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.sources.scratch import stored

#: Turns that a shard should hold at most, on average.
SHARD = 1 << 21
#: Columns of the matrix at a time, so that one long conversation does not widen it for all.
WIDTH = 16
_PAD = np.iinfo(np.int64).min
_SHARED = 1 << 39
_PARTS = (
    "node long, depth long, parent long, parent_conv_id long, conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_bytes long, shard int, ends array<long>"
)


class PrefixTree(NamedTuple):
    """``nodes``, one row each, and ``ends``: which conversations have no turn after a ``node``.

    ``ends`` lists them in ascending order, as one row for each ``shard`` that has some, in ascending order too.
    """

    nodes: DataFrame
    ends: DataFrame


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns as numbers that stand for role and text, and the texts' lengths in bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    code = F.greatest(F.xxhash64(role, text), F.lit(int(_PAD) + 1))
    turn = F.struct("turn", code.alias("code"), F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("turn")))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.col("turns.code").alias("codes"), F.col("turns.size").alias("sizes"))


class _Edge(NamedTuple):
    """A ``shard``, and how many turns its first row shares with the last row before it, and with its own last row."""

    shard: int
    before: int  # -1 for the first shard
    within: int


def _edges(ranged: DataFrame) -> list[_Edge]:
    """The edges of all shards, in order."""

    def common(one: str, other: str) -> Column:
        same = F.zip_with(one, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
        parts = F.array_position(same, False)
        return F.coalesce(F.when(parts > 0, parts - 1).otherwise(F.size(same)), F.lit(-1))

    ends = stored(ranged.groupBy("shard").agg(F.min("codes").alias("low"), F.max("codes").alias("high")), "shard-edges")
    ends = ends.withColumn("last", F.lag("high").over(Window.orderBy("shard")))
    return [_Edge(*row) for row in ends.orderBy("shard").select("shard", common("last", "low"), common("low", "high")).collect()]


class _Levels:
    """The nodes of one shard, depth by depth."""

    def __init__(self, conv: np.ndarray, offsets: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> None:
        length = np.diff(offsets)
        self.at = np.zeros(len(conv), np.int64)  # the node at which each conversation has arrived
        self.first = [0, 1]  # the first node of every depth
        self.parent, self.bytes = [np.array([-1])], [np.zeros(1, np.int64)]
        self.least, self.convs = [conv.min(keepdims=True)], [np.array([len(conv)])]
        rows = np.argsort(conv, kind="stable")
        low = 0
        while True:
            rows = rows[length[rows] > low]
            if not len(rows):
                return
            place = offsets[rows][:, None] + low + np.arange(WIDTH)
            there = place < offsets[rows + 1][:, None]
            matrix = np.where(there, codes[np.where(there, place, 0)], _PAD)
            order = np.lexsort((*matrix.T[::-1], self.at[rows]))
            rows, matrix, place = rows[order], matrix[order], place[order]
            starts = np.ones(matrix.shape, bool)
            starts[1:] = matrix[1:] != matrix[:-1]
            starts[1:, 0] |= self.at[rows[1:]] != self.at[rows[:-1]]
            np.logical_or.accumulate(starts, axis=1, out=starts)
            for column in range(WIDTH):
                going = np.flatnonzero(matrix[:, column] != _PAD)
                if not len(going):
                    break
                self._depth(conv, rows[going], starts[going, column], sizes, place[going, column])
            low += WIDTH

    def _depth(self, conv, rows, starts, sizes, place) -> None:
        new = np.flatnonzero(starts)
        self.parent.append(self.at[rows[new]])
        self.bytes.append(sizes[place[new]].astype(np.int64))
        self.least.append(np.minimum.reduceat(conv[rows], new))
        self.convs.append(np.diff(new, append=len(rows)))
        self.at[rows] = self.first[-1] + np.cumsum(starts) - 1
        self.first.append(self.first[-1] + len(new))


def _nodes(edges: list[_Edge]):
    shards, before, within = np.array(edges, np.int64).reshape(-1, 3).T
    after = np.append(before[1:], -1)
    through = np.minimum(before, within)  # the path that comes from the shard before and goes on to the last row

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        shard = table.column("shard")[0].as_py()
        conv = table.column("conv_id").to_numpy()
        lists = table.column("codes").chunk(0)
        offsets = lists.offsets.to_numpy().astype(np.int64)
        codes, sizes = lists.values.to_numpy(), table.column("sizes").chunk(0).values.to_numpy()
        levels = _Levels(conv, offsets, np.append(codes, 0), sizes)
        parent, size, least, convs = (np.concatenate(v) for v in (levels.parent, levels.bytes, levels.least, levels.convs))
        first = np.array(levels.first)
        depth = np.repeat(np.arange(len(first) - 1), np.diff(first))

        # The path to the first row, as far as it comes from the shard before, and to the last one, as far as it goes on.
        here = int(np.searchsorted(shards, shard))
        older, newer = np.arange(before[here] + 1), np.arange(after[here] + 1)
        begun, goes_on = np.zeros(len(parent), bool), np.zeros(len(parent), bool)
        begun[first[older]] = True
        goes_on[first[newer + 1] - 1] = True
        node = (shard << 40) + np.arange(len(parent))
        node[goes_on] = (shard << 40) + _SHARED + depth[goes_on]
        reach = np.minimum.accumulate(through[:here][::-1])
        owner = shards[here - 1 - np.searchsorted(-reach, -older, side="right")]
        node[first[older]] = (owner << 40) + _SHARED + older

        children = np.zeros(len(parent), np.int64)
        np.add.at(children, parent[1:], ~begun[1:])
        some = np.zeros(len(parent), bool)
        some[parent[1:]] = True
        leaves = (~some & ~goes_on).astype(np.int64)
        saved = (convs - ~begun) * size
        for low, high in zip(first[-2:0:-1], first[:1:-1]):
            np.add.at(leaves, parent[low:high], leaves[low:high])
            np.add.at(saved, parent[low:high], saved[low:high])

        ending = np.lexsort((conv, levels.at))
        cuts = np.searchsorted(levels.at[ending], np.arange(len(parent) + 1))
        outer = parent >= 0
        above = node[parent]  # of no use at the root
        apart = outer & (above & _SHARED > 0)
        columns = [
            pa.array(node),
            pa.array(depth),
            pa.array(above, mask=~apart),
            pa.array(least[parent], mask=~outer | apart),
            *(pa.array(v.astype(np.int64)) for v in (least, convs, children, leaves, saved)),
            pa.array(np.full(len(parent), shard, np.int32)),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(conv[ending])),
        ]
        return pa.Table.from_arrays(columns, names=[part.split()[0] for part in _PARTS.split(", ")])

    return run


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of all beginnings of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow each other by ``turn``, null first, and those of one number in
    an order set by role and text.  A null role or text is an empty one.  Rows
    without a ``conv_id`` are left out.  ``conversations`` may name more ids, of
    conversations without any turn.  Without conversations there is no node.

    ``nodes`` has the columns ``node`` (a key), ``conv_id`` (the smallest of a
    conversation that begins so), ``depth`` in turns, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children from here
    on) and ``saved_bytes`` (text from here on that repeats another conversation's).
    """
    sequences = stored(_sequences(turns, conversations), "turn-sequences")
    total = sequences.agg(F.sum(F.size("codes") + 1)).first()[0] or 0
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // SHARD)
    ranged = sequences.repartitionByRange(shards, "codes", "conv_id").withColumn("shard", F.spark_partition_id())
    ranged = stored(ranged, "sorted-conversations")
    parts = stored(ranged.groupBy("shard").applyInArrow(_nodes(_edges(ranged)), _PARTS), "nodes-by-shard")

    is_shared = F.col("node").bitwiseAND(_SHARED) > 0
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    same = [F.first(c).alias(c) for c in ("depth", "parent", "parent_conv_id")]
    shared = parts.where(is_shared).groupBy("node").agg(*same, F.min("conv_id").alias("conv_id"), *sums)
    shared = stored(shared, "nodes-over-shards")
    nodes = parts.drop("shard", "ends").where(~is_shared).unionByName(shared)
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("parent is not null").drop("parent_conv_id").join(above, "parent")
    nodes = nodes.where("parent is null").unionByName(below).drop("parent")
    return PrefixTree(nodes, parts.where(F.size("ends") > 0).select("node", "shard", F.col("ends").alias("conv_ids")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:  # rows come in order
        nodes, digests = [], []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids")):
            text = ",".join(map(str, ids.values.to_pylist())).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                nodes.append(node)
                digests.append(digest.hexdigest())
            node, digest = key, hashlib.sha256(text)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` for each ``node`` in ``ends``: the digest of all its conversations' ids, joined by commas.

    Ids are read one shard after the other, so their number does not matter.
    """
    ordered = ends.repartition("node").sortWithinPartitions("node", "shard")
    return ordered.mapInArrow(_digests, "node long, ends_sha256 string")
