"""Join documents whose sets of word shingles are almost equal.

Shingles are hashed into groups, and a set becomes the point of its counts in
each group.  Two sets share at most as many shingles as the sum, over all
groups, of the smaller count.  An R-tree over the points applies this bound
to whole boxes first, then to single points; the pairs that are left are
compared shingle by shingle.

Which points can meet at all follows from the counts, too.  The groups are
taken together in slices, more of them than two linked sets can differ in
shingles.  So linked sets agree completely in some slice, and it is enough to
build the tree over documents connected by equal slices (a family).

Text that many documents share would connect unrelated ones.  So slices are
first made without frequent shingles; leaving out the same shingles everywhere
adds no differences.  Where too few slices are filled to be sure of an equal
one, a document is also entered under slices of its whole set, and if those
are too few under each of its shingles.

Documents with equal sets are one point.  Large families are cut into tiles,
and every pair of tiles is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.shards import questions
from orderflow.llm.stored import stored
from orderflow.llm.words import among, bit_table, find_words, mix, ranges, run_codes, slices
from orderflow.operators.components import connected_components

GROUPS = 128
"""Coordinates of a point."""

LEAF = 16
"""Points in a leaf of the tree."""

FREQUENT_SHARE, FREQUENT_DOCUMENTS = 0.0004, 16
"""A shingle is frequent if this share of the documents has it, or this many documents.
A share alone would let text that a few dozen documents have in common connect
ever more unrelated ones as their number grows."""

MOST_FREQUENT = 8_000_000
"""Frequent shingles that are used.  The choice affects speed only, not links."""

COUNTED_SHINGLES = 2_000_000
"""Shingles that a task sends to be counted at once, and about as many as are counted together."""

TILE_SHINGLES = 1_000_000
"""Shingles of the documents in a tile, about."""

CLASS_RATIO = 1.5
"""Documents of similar size, up to this ratio, have the same slices."""


@dataclass(frozen=True)
class Likeness:
    """Two sets link if ``100 * shared >= percent * all`` of their shingles of ``size`` words."""

    size: int
    percent: int

    def most_different(self, n: np.ndarray) -> np.ndarray:
        """How many shingles a set of ``n`` can differ in from one it links with."""
        return (n + 100 * n // self.percent) * (100 - self.percent) // (100 + self.percent)

    def least_shared(self, total: np.ndarray) -> np.ndarray:
        """Shared shingles needed by linked sets of ``total`` shingles together."""
        return -(-self.percent * total // (100 + self.percent))

    def load(self) -> float:
        """Shingles per slice at which the filled slices safely outnumber the differences."""
        differ = (1 + 100 / self.percent) * (100 - self.percent) / (100 + self.percent)
        load = 1.0
        while load < 8 and (1 - math.exp(-load)) / load > 1.1 * differ:
            load += 0.1
        return load


@dataclass
class Sets:
    """Shingle sets of several texts: sorted codes, ``begin[i]:begin[i+1]`` for text i."""

    codes: np.ndarray
    begin: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.begin)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.begin) - 1), self.sizes)

    def points(self) -> np.ndarray:
        """One code for each set, the same for equal sets."""
        sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(mix(self.codes + np.uint64(7)), out=sums[1:])
        return mix(sums[self.begin[1:]] - sums[self.begin[:-1]] + self.sizes.astype(np.uint64)).astype(np.int64)


def shingle_sets(texts: pa.Array, size: int) -> Sets:
    """Distinct shingles of every text; one with fewer words is a single shingle."""
    words = find_words(texts, lower=True)
    counts = np.diff(words.begin)
    n = np.where(counts, np.maximum(counts - size + 1, 1), 0)
    first = ranges(words.begin[:-1], n)
    codes = run_codes(words.codes, first, first + np.repeat(np.minimum(counts, size), n))
    ends = np.cumsum(n)
    sets = [np.unique(codes[end - k : end]) for end, k in zip(ends.tolist(), n.tolist())]
    begin = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)]).astype(np.int64)
    return Sets(np.concatenate([*sets, codes[:0]]), begin)


def sets_in_slices(rows: pa.Table, size: int) -> Sets:
    """Shingle sets of a table's texts.  Words are found in one slice after another, as they need many times the text's memory."""
    parts = [shingle_sets(part["text"], size) for part in slices(rows.select(["text"]).to_batches())]
    return Sets(np.concatenate([part.codes for part in parts]), np.concatenate([[0], np.cumsum(np.concatenate([part.sizes for part in parts]))]))


def _part(sets: Sets, chosen: np.ndarray) -> Sets:
    """The sets with the chosen shingles only."""
    return Sets(sets.codes[chosen], np.concatenate([[0], np.cumsum(chosen)])[sets.begin])


def _some(sets: Sets, which: np.ndarray) -> Sets:
    """Some of the sets."""
    sizes = sets.sizes[which]
    return Sets(sets.codes[ranges(sets.begin[which], sizes)], np.concatenate([[0], np.cumsum(sizes)]))


def _slice_codes(sets: Sets, level: np.ndarray, salt: int, like: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """``(slice code, set)`` of each set cut for size class ``level``."""
    beyond = np.ceil(CLASS_RATIO ** (level + 1.0)).astype(np.int64)
    count = np.maximum(np.ceil(beyond / like.load()).astype(np.int64), like.most_different(beyond) + 1)
    owner = sets.owner
    part = (sets.codes >> np.uint64(32)) * count[owner].astype(np.uint64) >> np.uint64(32)
    key = (owner.astype(np.uint64) << np.uint64(32)) + part  # sorted, as the codes are
    starts = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    sums = np.add.reduceat(mix(sets.codes), starts) if len(starts) else sets.codes[:0]
    holder = owner[starts]
    salts = mix(level.astype(np.uint64) * np.uint64(4) + np.uint64(salt))
    return mix(sums + mix(part[starts] + salts[holder])), holder


def _without(sets: Sets, frequent: np.ndarray, bits: np.ndarray) -> Sets:
    """The sets without shingles whose short codes are among the sorted ``frequent``."""
    rare = np.ones(len(sets.codes), bool)
    rare[among(_short(sets.codes), frequent, bits)] = False
    return _part(sets, rare)


def _entries_at(sets: Sets, rare: Sets, level: np.ndarray, like: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Entries of every set for one size class each, as many kinds as are needed."""
    which, found, holders = np.arange(len(level)), [], []
    for salt, chosen in enumerate((rare, sets)):
        codes, holder = _slice_codes(_some(chosen, which), level[which], salt, like)
        found.append(codes)
        holders.append(which[holder])
        which = which[np.bincount(holder, minlength=len(which)) <= like.most_different(sets.sizes[which])]
    single = _some(sets, which)
    salts = mix(level[which].astype(np.uint64) * np.uint64(4) + np.uint64(2))
    return (
        np.concatenate([*found, mix(single.codes ^ salts[single.owner])]),
        np.concatenate([*holders, which[single.owner]]),
    )


def slice_entries(sets: Sets, rare: Sets, like: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """``(entry, set)``: entries under which linked sets meet.

    A set is cut for its own size class, and for the next one if a set it
    links with can be in that.  ``rare`` are the sets without frequent
    shingles, which are left out at first.
    """
    n = np.maximum(sets.sizes, 1)
    level = np.floor(np.log(n + 1e-9) / math.log(CLASS_RATIO)).astype(np.int64)
    larger = np.floor(np.log(100 * n // like.percent + 1e-9) / math.log(CLASS_RATIO)).astype(np.int64)
    codes, owner = _entries_at(sets, rare, level, like)
    also = np.flatnonzero(larger > level)
    more, holder = _entries_at(_some(sets, also), _some(rare, also), larger[also], like)
    return np.concatenate([codes, more]), np.concatenate([owner, also[holder]])


def _pairs_below(boxes: np.ndarray, sizes: np.ndarray, like: Likeness) -> Iterator[tuple[int, np.ndarray]]:
    """For each box the earlier ones, and itself, that the count bound allows it to link with."""
    for i in range(len(boxes)):
        shared = np.minimum(boxes[i], boxes[: i + 1]).sum(1, dtype=np.int64)
        yield i, np.flatnonzero(shared >= like.least_shared(sizes[i] + sizes[: i + 1]))


def _leaves(points: np.ndarray, members: np.ndarray) -> Iterator[np.ndarray]:
    """Split at the median of the widest coordinate until a leaf is full."""
    if len(members) <= LEAF:
        yield members
        return
    own = points[members]
    widest = int((own.max(0) - own.min(0)).argmax())
    order = members[np.argsort(own[:, widest], kind="stable")]
    yield from _leaves(points, order[: len(order) // 2])
    yield from _leaves(points, order[len(order) // 2 :])


def _to_smallest(group: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Distinct pairs of each group's smallest point and another one of its points."""
    smallest = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, point)
    ends = np.stack([smallest[group], point])
    return np.unique(ends[:, ends[0] != ends[1]], axis=1)


def _connected(group: np.ndarray, point: np.ndarray) -> np.ndarray:
    """A number for each row, the same for rows that groups and points in common connect."""
    number = np.unique(point, return_inverse=True)[1]
    label = np.arange(number.max(initial=-1) + 1)
    while True:
        lowest = np.full(group.max(initial=-1) + 1, len(label))
        np.minimum.at(lowest, group, label[number])
        found = label.copy()
        np.minimum.at(found, number, lowest[group])
        found = found[found]
        if np.array_equal(found, label):
            return label[number]
        label = found


def linked_groups(sets: Sets, tile: np.ndarray, like: Likeness) -> np.ndarray:
    """A number for each set, the same for sets that links connect.

    Only pairs of different tiles are looked at if there are two.  Pairs that
    found links already connect are not compared.
    """
    known, ids = np.unique(sets.codes, return_inverse=True)
    sizes, total = sets.sizes, len(sets.sizes)
    points = np.bincount(sets.owner * GROUPS + (sets.codes % np.uint64(GROUPS)).astype(np.int64), minlength=total * GROUPS)
    points = points.reshape(total, GROUPS).astype(np.int32)
    leaves = list(_leaves(points, np.flatnonzero(sizes)))
    boxes = np.array([points[leaf].max(0) for leaf in leaves]).reshape(-1, GROUPS)
    smallest = np.array([sizes[leaf].min() for leaf in leaves], np.int64)
    two = len(np.unique(tile)) > 1
    group = np.arange(total)
    marked = np.zeros(len(known), bool)
    for i, near in _pairs_below(boxes, smallest, like):
        others = np.concatenate([leaves[j] for j in near]) if len(near) else leaves[i][:0]
        for a in leaves[i].tolist():
            b = others[group[others] != group[a]]
            if two:
                b = b[tile[b] != tile[a]]
            b = b[np.minimum(points[a], points[b]).sum(1, dtype=np.int64) >= like.least_shared(sizes[a] + sizes[b])]
            if not len(b):
                continue
            own = ids[sets.begin[a] : sets.begin[a + 1]]
            marked[own] = True
            at = np.cumsum(sizes[b]) - sizes[b]
            shared = np.add.reduceat(marked[ids[ranges(sets.begin[b], sizes[b])]], at, dtype=np.int64)
            marked[own] = False
            for other in b[100 * shared >= like.percent * (sizes[a] + sizes[b] - shared)].tolist():
                if group[other] != group[a]:
                    group[group == group[other]] = group[a]
    return group


def _points(docs: DataFrame, like: Likeness) -> DataFrame:
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], like.size)
            point = pa.array(sets.points(), mask=sets.sizes == 0)
            yield pa.record_batch([batch["doc_id"], sets.sizes, point], names=["doc_id", "n_shingles", "point"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, point long")


def _short(codes: np.ndarray) -> np.ndarray:
    """The codes' lower halves, by which shingles are counted.

    Different shingles may share one; a rare shingle that is taken for a
    frequent one is so in every document.
    """
    return codes & np.uint64(0xFFFFFFFF)


def frequent_shingles(docs: DataFrame, total: int, like: Likeness) -> np.ndarray:
    """Sorted short codes of the shingles that are frequent in all ``total`` documents.

    Every shingle of every document is counted.  Codes travel in packed rows,
    dealt to buckets by their upper bits.
    """
    least = max(2, min(FREQUENT_SHARE * total, FREQUENT_DOCUMENTS))
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = held // (4 * COUNTED_SHINGLES) + 1

    def send(codes: list[np.ndarray]) -> pa.RecordBatch:
        short = np.sort(_short(np.concatenate(codes)))
        return questions("", short << np.uint64(32) | short, count, "<u4").select(["bucket", "codes"])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in slices(batches):
            block.append(shingle_sets(batch["text"], like.size).codes)
            size += len(block[-1])
            if size >= COUNTED_SHINGLES:
                yield send(block)
                block, size = [], 0
        if size:
            yield send(block)

    def often_found(rows: pa.Table) -> pa.Table:
        codes, found = np.unique(np.frombuffer(b"".join(rows["codes"].to_pylist()), "<u4"), return_counts=True)
        codes, found = codes[found >= least], found[found >= least]
        most = np.sort(np.argsort(-found, kind="stable")[: MOST_FREQUENT // count + 1])
        return pa.table({"codes": pa.array([codes[most].tobytes()], pa.binary())})

    dealt = docs.select("text").mapInArrow(deal, "bucket int, codes binary")
    parts = dealt.groupBy("bucket").applyInArrow(often_found, "codes binary").toArrow()["codes"].to_pylist()
    return np.sort(np.frombuffer(b"".join(parts), "<u4"))


def _families(docs: DataFrame, total: int, like: Likeness) -> DataFrame:
    """``id`` and ``component`` of points that agree in a slice with another one."""
    frequent = frequent_shingles(docs, total, like)

    def enter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.astype(np.uint64)
        bits = bit_table(known)
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], like.size)
            points = sets.points()
            once = np.unique(points, return_index=True)[1]
            # Sets that can only link with equal ones need no entry.
            once = np.sort(once[like.most_different(sets.sizes[once]) > 0])
            chosen = _some(sets, once)
            codes, owner = slice_entries(chosen, _without(chosen, known, bits), like)
            yield pa.record_batch([codes.astype(np.int64), points[once][owner]], names=["entry", "point"])

    def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("entry", pa.int64()), ("point", pa.int64())]))
        entry, point = rows["entry"].to_numpy(), rows["point"].to_numpy()
        order = np.argsort(entry)
        entry, point = entry[order], point[order]
        group = np.cumsum(np.diff(entry, prepend=entry[:1]) != 0)
        shared = np.bincount(group)[group] > 1
        group, point = group[shared], point[shared]
        # Near copies meet in many entries, so most of a family is connected right here.
        ends = _to_smallest(_connected(group, point), point)
        yield pa.record_batch([ends[0], ends[1]], names=["a", "b"])

    entries = docs.select("text").mapInArrow(enter, "entry long, point long")
    # A task links a point with one smaller point at most, so ``others`` holds no more than there are tasks.
    near = entries.repartition("entry").mapInArrow(connect, "a long, b long").groupBy("b")
    near = near.agg(F.min("a").alias("a"), F.collect_set("a").alias("others"))
    edges = near.select("a", F.explode(F.array_append("others", F.col("b"))).alias("b")).where("a != b").distinct()
    return connected_components(edges)


def _linked_points(docs: DataFrame, points: DataFrame, like: Likeness) -> DataFrame:
    """Pairs ``a``, ``b`` of linked points that connect all linked ones."""
    families = _families(docs, points.count(), like)
    firsts = points.groupBy("point").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    chosen = stored(firsts.join(families, firsts["point"] == families["id"]).drop("id"), "families")
    sizes = chosen.groupBy("component").agg(F.sum("n").alias("total"))
    sizes = sizes.withColumn("tiles", F.ceil(F.col("total") / TILE_SHINGLES))
    small = sizes.where("tiles = 1").agg(F.sum("total")).first()[0] or 0
    bins = small // TILE_SHINGLES + 1
    tile = F.pmod(F.xxhash64("point"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    placed = (
        chosen.join(stored(sizes, "family_sizes"), "component")
        .withColumn("tile", tile)
        .withColumn("other", other)
        .select(
            F.col("doc_id").alias("_doc_id"),
            "point",
            "component",
            "tile",
            F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component")).alias("block"),
            F.least("tile", "other").alias("low"),
            F.greatest("tile", "other").alias("high"),
        )
    )
    texts = docs.select("doc_id", "text").join(placed, F.col("doc_id") == F.col("_doc_id")).drop("doc_id", "_doc_id")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("component")
        family = rows["component"].to_numpy()
        point, tiles = rows["point"].to_numpy(), rows["tile"].to_numpy()
        pairs = [np.zeros((2, 0), np.int64)]
        cuts = [0, *(np.flatnonzero(np.diff(family)) + 1), len(family)]
        for start, end in zip(cuts, cuts[1:]):
            sets = sets_in_slices(rows.slice(start, end - start), like.size)
            pairs.append(_to_smallest(linked_groups(sets, tiles[start:end], like), point[start:end]))
        ends = np.concatenate(pairs, axis=1)
        return pa.table({"a": ends[0], "b": ends[1]})

    return texts.groupBy("block", "low", "high").applyInArrow(compare, "a long, b long")


def link_similar(docs: DataFrame, like: Likeness) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Words are split at white space, without regard to the case of A-Z.
    ``component_id`` is the smallest ``doc_id`` that links lead to.  A text
    without words, or null, links with nothing.
    """
    points = stored(_points(docs, like), "points")
    components = connected_components(_linked_points(docs, points, like))
    grouped = points.join(components, points["point"] == components["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "point").alias("component")
    )
    firsts = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    firsts = stored(firsts.where("n > 1").drop("n"), "first_documents")
    return grouped.join(firsts, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )
