"""Group documents whose sets of word shingles overlap almost entirely.

The join is exact: every pair of sets with the wanted Jaccard similarity is
found.  It compares sets in tiles.

1. Sizes are cut into bands.  Similar sets are of similar size, so a set is
   compared in its own band and, if large enough for it, in the next.
2. In a band, similar sets differ in at most ``d`` shingles.  Each set is cut
   by hash into some more than ``d`` segments, so two similar ones agree in
   all but ``d`` of them.  With segments in one order for all sets, the rarest
   first, they then agree in one of the first ``d + 1`` of each.  Segments that
   no other set has come first and settle most sets: those have no candidates.
   Sets that share one of their first segments, directly or through others,
   form a candidate group.  A passage that many documents quote is common, so
   it comes last and groups only sets that hold little else.
3. Within a group and band, sets are dealt to tiles of bounded size.  A
   hashed bitmap stands for each set: the bits in which two bitmaps differ are
   at most the shingles in which the sets differ, which bounds their overlap
   from above.  Pairs that pass are settled by intersecting the sorted sets.
   Sets that are already connected need no further comparison.

Equal sets are represented by one of them throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.arrow import buckets, dealt, slices
from tidings.llm.components import components
from tidings.llm.words import NOT_BLANK, Hasher, Words, mix
from tidings.sources.scratch import stored

#: Text from which a task hands on each segment once.
SHARD_BYTES = 1 << 22
#: Shingles in one side of a tile.
TILE = 1 << 21
#: Shingles whose segments are ranked in one group, on average: at most, and at least if that leaves more than one.
GROUP, SMALL_GROUP = 1 << 23, 1 << 18
#: A segment of more sets than this is ranked as common without gathering them.
COMMON = 1 << 20
#: A segment is counted where a task's share of text has it so often; rarer ones hardly fill a group.
COUNTED = 4


class Bands:
    """Size bands for a similarity of ``percent``: their least sizes, and the segments that sets are cut into."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        lows = [1]
        while lows[-1] < 1 << 40:  # each reaches to about twice the ratio two similar sets can have
            lows.append(max(lows[-1] + 1, lows[-1] * 100 * 100 // (percent * percent)))
        self.lows = np.array(lows, np.int64)
        self.most = self.differing(2 * (self.lows[1:] - 1))
        self.segments = self.most + 1 + (self.most + 2) // 3  # the last third may be common

    def differing(self, sizes: np.ndarray) -> np.ndarray:
        """The shingles two similar sets can differ in, given the sum of their sizes."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def most_of(self, size: np.ndarray, band: np.ndarray) -> np.ndarray:
        """The shingles in which a set of ``size`` can differ from a similar one that is compared in ``band``."""
        return self.differing(size + np.minimum(size * 100 // self.percent, self.lows[band + 1] - 1))

    def of(self, size: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lows, size, side="right") - 1

    def rises(self, size: np.ndarray) -> np.ndarray:
        """Whether a set can be similar to one of the next band."""
        return 100 * size >= self.percent * self.lows[self.of(size) + 1]


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted within each, and where each text's begin.

    A text of fewer than ``length`` words, but not none, has one shingle.
    """
    shingle, at = words.windows(length)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < length))
    if len(short):
        sums = words.hasher.sums(words.hash)
        shingle = np.append(shingle, words.hasher.stretch(sums, words.first[short], words.first[short + 1]))
        at = np.append(at, words.first[short])
    text = np.searchsorted(words.first, at, side="right") - 1
    order = np.argsort(shingle)
    order = order[np.argsort(text[order].astype(np.uint16 if len(count) < 1 << 16 else np.int64), kind="stable")]
    shingle, text = shingle[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _stars(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per key its first document; and pairs that connect all others of the key with it."""
    order = np.argsort(key)
    key, doc = key[order], doc[order]
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0) if len(key) else np.zeros(0, np.int64)
    least = np.minimum.reduceat(doc, first) if len(key) else doc
    leader = np.repeat(least, np.diff(first, append=len(key)))
    other = doc != leader
    pairs = np.unique(np.stack([leader[other], doc[other]]), axis=1)
    one = np.zeros(len(order), np.int64)
    return np.stack([order[first], least]) if len(key) else one.reshape(2, 0), pairs[0], pairs[1]


#: The first byte of a segment's rank tells how common it is; the rest, and its last bit above all, are its hash's.
_HASH = np.uint64((1 << 56) - 1)
_COMMON, _EMPTY = np.uint64(254 << 56), np.uint64(255 << 56)
_LEVEL = np.uint64(255 << 56)


def _digests(sets: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A digest of each text's set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets))])
    return mix(sums[begin[1:]] - sums[begin[:-1]])


def _segments(bands: Bands, sets: np.ndarray, begin: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For the two bands a set may be compared in: keys of its filled segments, the text of each, and who is compared.

    The last are texts, their bands, and how many of their segments may have to be shared ones.  The last bit of a
    key tells apart the two bands of a set.  Of equal sets only the first takes part, and none that only equal ones
    are similar to.
    """
    size = np.diff(begin)
    _, first = np.unique(_digests(sets, begin), return_index=True)
    different = np.zeros(len(size), bool)
    different[first] = True
    text, scrambled = np.repeat(np.arange(len(size)), size), mix(sets)
    band = bands.of(np.maximum(size, 1))
    for lifted in (0, 1):
        tile = band + lifted
        most = bands.most_of(size, tile)
        used = different & (size > 0) & (most > 0)
        if lifted:
            used &= bands.rises(np.maximum(size, 1))
        own = used[text]
        if not own.any():
            continue
        of = text[own]
        # Segments are ranges of hashes, so a sorted set holds each in one piece.
        segment = ((sets[own] >> np.uint64(32)) * bands.segments[tile].astype(np.uint64)[of]) >> np.uint64(32)
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (segment[1:] != segment[:-1])
        first = np.flatnonzero(new)
        of, sums = of[first], np.add.reduceat(scrambled[own], first)
        key = _keys(sums, tile[of], segment[first])
        compared = np.flatnonzero(used)
        filled = np.bincount(of, minlength=len(size))[compared]
        yield key, of, segment[first], compared, tile[compared], most[compared] + 1 - filled


def _keys(sums: np.ndarray, tile: np.ndarray, segment: np.ndarray) -> np.ndarray:
    tile = tile.astype(np.uint64)
    return mix(sums ^ mix((tile << np.uint64(40)) | segment)) & ~np.uint64(1) | tile & np.uint64(1)


def _asked(bands: Bands, length: int, groups: int, common: np.ndarray):
    """Segments for the groups that rank them; and, in the buckets after those, what is known of each set already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for low, high in slices(batch.column("text"), SHARD_BYTES):
                yield from shard(batch.slice(low, high - low), hasher)

    def shard(batch: pa.RecordBatch, hasher: Hasher) -> Iterator[pa.RecordBatch]:
        sets, begin = shingle_sets(Words(batch.column("text"), NOT_BLANK, hasher, lower=True), length)
        ids = batch.column("id").to_numpy(zero_copy_only=False)

        def known(id_: np.ndarray, key: np.ndarray, spare: np.ndarray) -> pa.RecordBatch:
            return dealt((id_ % groups + groups).astype(np.int32), id=id_, key=key, spare=spare)

        for key, of, segment, compared, tile, lack in _segments(bands, sets, begin):
            often = np.isin(key, common)
            if often.any():
                yield known(ids[of[often]], key[often] & _HASH | _COMMON, np.zeros(often.sum(), "V0"))
            rare, id_ = key[~often], ids[of[~often]]
            yield dealt((rare % np.uint64(groups)).astype(np.int32), id=id_, key=rare, spare=np.zeros(len(rare), "V0"))
            # A set with too few filled segments may agree with a similar one in empty segments alone.
            for at in np.flatnonzero(lack > 0):
                cuts = np.arange(bands.segments[tile[at]], dtype=np.uint64)
                empty = np.setdiff1d(cuts, segment[of == compared[at]])
                key = np.sort(_keys(np.zeros(len(empty), np.uint64), np.full(len(empty), tile[at]), empty) & _HASH)
                key = key[: lack[at]] | _EMPTY
                yield known(np.full(len(key), ids[compared[at]]), key, np.zeros(len(key), "V0"))
            yield known(ids[compared], (tile & 1).astype(np.uint64), np.minimum(lack, 0).astype(np.int64))

    return run


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """The rows of each bucket, which come in its order."""
    bucket, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[0] != bucket and rows:
                yield bucket, rows
                rows = []
            bucket = row[0]
            rows.append(row[1:])
    if rows:
        yield bucket, rows


def _joined(rows: list[tuple], column: int, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(row[column] for row in rows), dtype)


def _ranked(groups: int):
    """Segments that several sets have, with their rank, for the groups of those sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _by_bucket(batches):
            if bucket >= groups:
                columns = [pa.array(values, pa.binary()) for values in zip(*rows)]
                place = pa.array([bucket - groups] * len(rows), pa.int32())
                yield pa.RecordBatch.from_arrays([place, *columns], names=["bucket", "id", "key", "spare"])
                continue
            id_, key = _joined(rows, 0, np.int64), _joined(rows, 1, np.uint64)
            order = np.argsort(key)
            id_, key = id_[order], key[order]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            sets = np.diff(first, append=len(key))
            level = np.minimum(6 * np.log2(sets), 253).astype(np.uint64) << np.uint64(56)
            shared = np.repeat(sets > 1, sets)
            key = (key & _HASH | np.repeat(level, sets))[shared]
            id_ = id_[shared]
            yield dealt((id_ % groups).astype(np.int32), id=id_, key=key, spare=np.zeros(len(key), "V0"))

    return run


def _chosen(groups: int):
    """Of each set the first segments, if others have them; those that a task sees repeatedly are handed on once.

    With each goes the widest of its set's chosen segments: the one that most sets have or, of several, that with the
    smallest hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _by_bucket(batches):
            sized, shared = [row for row in rows if row[2]], [row for row in rows if not row[2]]
            id_, key = _joined(shared, 0, np.int64), _joined(shared, 1, np.uint64)
            band = key & np.uint64(1)
            order = np.lexsort((key, band, id_))
            id_, key, band = id_[order], key[order], band[order]
            if not len(key):
                continue
            first = np.flatnonzero(np.append(True, (id_[1:] != id_[:-1]) | (band[1:] != band[:-1])))
            count = np.diff(first, append=len(key))
            # Sets with segments of their own can do without as many of the shared ones.
            spare: dict[tuple[int, int], int] = {}
            for *at, less in zip(*(_joined(sized, n, np.int64).tolist() for n in range(3))):
                spare[tuple(at)] = 0 if tuple(at) in spare else less  # texts that share an id keep all
            less = [spare[at] for at in zip(id_[first].tolist(), band[first].tolist())]
            within = np.arange(len(key)) - np.repeat(first, count)
            chosen = within < np.repeat(count + np.array(less), count)
            widest = np.repeat(np.minimum.reduceat(np.where(chosen, key ^ _LEVEL, ~np.uint64(0)), first), count) ^ _LEVEL
            (at, least), a, b = _stars(key[chosen], id_[chosen])
            key, widest = key[chosen][at], widest[chosen][at]
            none = np.zeros(len(key), "V0")
            yield dealt((key % np.uint64(groups)).astype(np.int32), key=key, a=least, b=none, widest=widest)
            if len(a):
                none = np.zeros(len(a), "V0")
                yield dealt((a % groups).astype(np.int32), key=none, a=a, b=b, widest=none)

    return run


def _unconnected(key: np.ndarray, widest: np.ndarray) -> np.ndarray:
    """Per segment the sets to connect there; of those with one widest segment, that one connects all but the first.

    Near copies share many segments, and would otherwise be paired again in each.
    """
    order = np.lexsort((widest, key))
    key, widest = key[order], widest[order]
    needed = key == widest
    needed[:1] = True
    needed[1:] |= (key[1:] != key[:-1]) | (widest[1:] != widest[:-1])
    return order[needed]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that connect the sets which share a segment."""

    def pairs(a, b) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    for _, rows in _by_bucket(batches):
        settled, open_ = [row for row in rows if row[2]], [row for row in rows if not row[2]]
        if settled:
            yield pairs(_joined(settled, 1, np.int64), _joined(settled, 2, np.int64))
        key, id_, widest = (_joined(open_, n, dtype) for n, dtype in ((0, np.uint64), (1, np.int64), (3, np.uint64)))
        needed = _unconnected(key, widest)
        yield pairs(*_stars(key[needed], id_[needed])[1:])


def linked(sets: list[np.ndarray], side: np.ndarray, bands: Bands) -> list[tuple[int, int]]:
    """Pairs of similar ``sets`` that connect all which similar pairs connect.

    Only sets of different ``side`` are compared, or all if there is one side.
    """
    size = np.array([len(s) for s in sets])
    bits = 64 * int(np.clip(bands.differing(2 * int(size.max())) // 16, 4, 64))
    width = bits // 64
    bitmap = np.zeros((len(sets), width), np.uint64)
    for row, own in enumerate(sets):  # a bit tells whether an odd number of shingles falls on it
        at = (mix(own) % np.uint64(bits)).astype(np.int64)
        odd = np.bincount(at, minlength=bits) & 1
        bitmap[row] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    group, found, two = np.arange(len(sets)), [], side.min() != side.max()
    for i in range(len(sets) - 1):
        rest = np.flatnonzero((group[i + 1 :] != group[i]) & ((side[i + 1 :] != side[i]) | (not two))) + i + 1
        if not len(rest):
            continue
        most = bands.differing(size[rest] + size[i])
        differ = np.bitwise_count(bitmap[rest] ^ bitmap[i]).sum(1, dtype=np.int64)
        for j in rest[(differ <= most) & (np.abs(size[rest] - size[i]) <= most)].tolist():
            if group[j] == group[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= bands.percent * (len(sets[i]) + len(sets[j]) - common):
                found.append((i, j))
                group[group == group[j]] = group[i]
    return found


def _compare(bands: Bands, length: int):
    """Links within each tile; rows come in order of their tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, tile, rows = Hasher(), None, []

        def links() -> pa.RecordBatch:
            ids, sides, sets = zip(*rows)
            found = linked(list(sets), np.array(sides), bands) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[pair[n]] for pair in found], pa.int64()) for n in (0, 1)], names=["a", "b"]
            )

        for batch in batches:
            for low, high in slices(batch.column("text"), SHARD_BYTES):
                part = batch.slice(low, high - low)
                sets, begin = shingle_sets(Words(part.column("text"), NOT_BLANK, hasher, lower=True), length)
                names = (part.column(c).to_pylist() for c in ("tile", "id", "side"))
                for row, (at, id_, side) in enumerate(zip(*names)):
                    if at != tile and rows:
                        yield links()
                        rows = []
                    tile = at
                    rows.append((id_, side, sets[begin[row] : begin[row + 1]]))
        if rows:
            yield links()

    return run


def _described(bands: Bands, length: int, counted: int):
    """Size and digest of each document's set; and segments that stand in many sets, with their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        names = ["id", "size", "digest", "segment"]
        for batch in batches:
            for low, high in slices(batch.column("text"), SHARD_BYTES):
                part = batch.slice(low, high - low)
                sets, begin = shingle_sets(Words(part.column("text"), NOT_BLANK, hasher, lower=True), length)
                digest = pa.array(_digests(sets, begin).view(np.int64))
                none = pa.nulls(len(part), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(begin)), digest, none], names=names)
                for key, *_ in _segments(bands, sets, begin):
                    key, count = np.unique(key, return_counts=True)
                    key, count = key[count >= counted].view(np.int64), count[count >= counted]
                    none = pa.nulls(len(key), pa.int64())
                    yield pa.RecordBatch.from_arrays([none, pa.array(count), none, pa.array(key)], names=names)

    return run


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 80
) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest id it is connected with.

    Two documents link if their sets of ``length``-word shingles, without
    regard to the case of A-Z, have a Jaccard similarity of at least
    ``percent``.  Texts without words link with nothing.  Ids are whole
    numbers; rows with one id count as one document with several texts, and
    rows without an id have neither links nor a component.
    """
    session, bands = docs.sparkSession, Bands(percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    columns = "id long, size long, digest long, segment long"
    described = stored(texts.mapInArrow(_described(bands, length, COUNTED), columns), "shingle-sets")
    sets = described.where("segment is null").drop("segment")
    filled = sets.where("id is not null and size > 0")
    classes = stored(filled.groupBy("size", "digest").agg(F.min("id").alias("class")), "set-classes")
    members = stored(filled.join(classes, ["size", "digest"]).select("id", "size", "class"), "equal-sets")

    often = described.where("segment is not null").groupBy("segment").agg(F.sum("size").alias("sets"))
    common = np.array([row.segment for row in often.where(F.col("sets") > COMMON).collect()], np.int64).view(np.uint64)
    shingles = filled.agg(F.sum("size")).first()[0] or 0
    # Every task writes a row for each group, so few shingles get few groups, however many partitions there are.
    groups = max(min(buckets(session), -(-shingles // SMALL_GROUP)), -(-shingles // GROUP), 1)

    def met(records: DataFrame) -> DataFrame:
        return records.repartition(-(-groups // 4), "bucket").sortWithinPartitions("bucket")

    columns = "bucket int, id binary, key binary, spare binary"
    asked = texts.where("id is not null").mapInArrow(_asked(bands, length, groups, common), columns)
    ranked = met(asked).mapInArrow(_ranked(groups), columns)
    chosen = met(ranked).mapInArrow(_chosen(groups), "bucket int, key binary, a binary, b binary, widest binary")
    pairs = met(chosen).mapInArrow(_candidates, "a long, b long").distinct()
    for end in ("a", "b"):
        class_of = members.select(F.col("id").alias(end), F.col("class").alias(f"_{end}"))
        pairs = pairs.join(class_of, end).drop(end).withColumnRenamed(f"_{end}", end)
    candidates = components(pairs.where("a <> b"))

    lows = F.lit(bands.lows.tolist())
    band = F.size(F.filter(lows, lambda low: low <= F.col("size"))) - 1
    rises = 100 * F.col("size") >= percent * F.get(lows, F.col("band") + 1)
    # Stored, as are the sides: only a join of plain tables splits a hot group over tasks.
    placed = stored(
        candidates.join(members.where("id = class").select(F.col("id").alias("node"), "size"), "node")
        .withColumn("band", band)
        .withColumn("band", F.explode(F.when(rises, F.array("band", F.col("band") + 1)).otherwise(F.array("band")))),
        "placed-sets",
    )
    sides = placed.groupBy("root", "band").agg(F.ceil(F.sum("size") / TILE).alias("sides"), F.count("*").alias("sets"))
    sides = stored(sides.where("sets > 1"), "sides")
    tiles = (
        placed.join(sides, ["root", "band"])
        .withColumn("side", F.pmod(F.xxhash64("node"), F.col("sides")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)))
        .select(
            F.col("node").alias("id"),
            "side",
            F.xxhash64("root", "band", F.least("side", "other"), F.greatest("side", "other")).alias("tile"),
        )
    )
    tiles = stored(tiles, "tiles")
    # Most texts are in no tile, so they are left out before any is shuffled.
    placed_texts = texts.join(stored(tiles.select("id").distinct(), "placed-ids"), "id", "left_semi")
    compared = tiles.join(placed_texts, "id").repartition(max(buckets(session), groups) // 4, "tile").sortWithinPartitions("tile", "id")
    links = components(compared.mapInArrow(_compare(bands, length), "a long, b long"))

    grouped = members.join(links.withColumnRenamed("node", "class"), "class", "left").select(
        "id", F.coalesce("root", "class").alias("component_id")
    )
    component = grouped.groupBy("id").agg(F.min("component_id").alias("component_id"))
    return sets.join(component, "id", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
