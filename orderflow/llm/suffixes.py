"""Remove strings that an earlier document has as well, by bytes.

Suffixes are sorted in shards: the ranks of suffixes by their first bytes are
refined, doubling the length they hold for, until every suffix has its place
(Larsson and Sadakane).  Neighbours that share enough bytes hold the same
string; only that many bytes are compared.

Only text that can repeat at all is sorted.  Every string of the given length
holds a seed; shards merge their sorted seeds by binary search, and the text
around seeds found in several places goes to the shard of suffixes for that
seed, so equal strings always meet.  A task gets several such shards together
and sorts one after another: what documents send to a task stays large, and
what is sorted at once stays small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.seeds import seeds_of, winnow
from orderflow.llm.shards import QUESTIONS, answered, answers, bucket_count, buckets, make_shards, open_shard, questions
from orderflow.llm.stored import stored
from orderflow.llm.words import buffers, byte_codes, mix, ranges, run_codes, window_codes

SEED_BYTES = 16

PARTS = 16
"""Shards of suffixes in a bucket, sorted one after another."""

PLACE_BITS = 21
"""Up to this size, places travel in the low bits of what is sorted."""

EXCERPTS = "bucket int, shard string, text binary, sizes binary, parts binary, excerpt binary, doc_ids binary, places binary"

_PACKING = pa.Codec("zstd")

KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of the keys in ascending order, equal keys by place."""
    if len(keys) < 1 << PLACE_BITS:
        packed = np.sort(keys << np.uint64(PLACE_BITS) | np.arange(len(keys), dtype=np.uint64))
        return (packed & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return np.argsort(keys, kind="stable")


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, the first byte lowest; zeros follow the text."""
    padded = np.append(text, np.zeros(8, np.uint8))
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)].copy().view("<u8")[:, 0]


def suffix_array(text: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order of the suffixes ``text[i:end[i]]``; equal ones stand by place."""
    n = len(text)
    place = np.arange(n)
    left = np.minimum(end - place, 6).astype(np.uint64)
    keys = _eight_bytes(text).byteswap() >> np.uint64(24)
    short = np.flatnonzero(left < 5)
    beyond = np.uint64(8) * (np.uint64(5) - left[short])
    keys[short] = keys[short] >> beyond << beyond
    keys = keys << np.uint64(3) | left
    order = _order(keys)
    first = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, place, 0))
    length = 5
    slots = place
    while True:
        # Only groups of more than one suffix, not yet at its end, go on.
        alone = first & np.append(first[1:], True)
        slots, members = slots[~alone], order[slots[~alone]]
        going = members + length < end[members]
        slots, members = slots[going], members[going]
        if not len(slots):
            return order
        keys = rank[members].astype(np.uint64) * np.uint64(n) + rank[members + length].astype(np.uint64)
        sorted_ = _order(keys) if n < 1 << PLACE_BITS else np.argsort(keys, kind="stable")
        members, keys = members[sorted_], keys[sorted_]
        order[slots] = members
        first = np.diff(keys, prepend=~keys[:1]) != 0
        rank[members] = np.maximum.accumulate(np.where(first, slots, 0))
        length *= 2


def same_strings(text: np.ndarray, end: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Which suffixes in ``order`` share their first ``size`` bytes with the one before."""
    words, step = (_eight_bytes(text), 8) if size >= 8 else (text, 1)
    long = end[order] - order >= size
    at = np.flatnonzero(long[1:] & long[:-1]) + 1
    for shift in [*range(0, size - step, step), size - step]:
        at = at[words[order[at] + shift] == words[order[at - 1] + shift]]
    same = np.zeros(len(order), bool)
    same[at] = True
    return same


class _Strings:
    """Seeds of one shard's texts, and the text around them."""

    def __init__(self, docs: pa.RecordBatch, size: int):
        self.data, self.begin = buffers(docs["text"])
        self.doc_ids, self.size = docs["doc_id"].to_numpy(), size
        self.length = min(SEED_BYTES, size)
        self.bytes = byte_codes(self.data)
        self.runs = window_codes(self.bytes, self.length)
        self.seeds = winnow(self.runs, self.begin, self.length, size)
        self.seed_codes, self.seed_number, self.seed_counts = np.unique(
            mix(self.runs[self.seeds]), return_inverse=True, return_counts=True
        )

    def excerpts(self, shard: str, elsewhere: np.ndarray, count: int) -> pa.RecordBatch:
        """Text around repeated seeds, by bucket: equal excerpts of a part once, with all their places."""
        again = (elsewhere | (self.seed_counts > 1))[self.seed_number]
        starts, seed = seeds_of(self.runs, self.seeds, self.begin, self.length, self.size)
        chosen = again[seed]
        starts, seed = starts[chosen], seed[chosen]
        new = (np.diff(seed, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1)
        first = starts[new]
        last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1] if len(starts) else first
        part = buckets(self.seed_codes[self.seed_number[seed[new]]], PARTS * count)
        codes = run_codes(self.bytes, first, last + self.size)
        order = np.lexsort((codes, part))
        first, last, part, codes = first[order], last[order], part[order], codes[order]
        fresh = (np.diff(codes, prepend=~codes[:1]) != 0) | (np.diff(part, prepend=-1) != 0)
        bucket = part // PARTS
        doc_ids = self.doc_ids[np.searchsorted(self.begin, first, "right") - 1]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        rows = []
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(bucket)]):
            own = np.flatnonzero(fresh[a:b]) + a
            sizes = last[own] + self.size - first[own]
            rows.append(
                {
                    "bucket": int(bucket[a]),
                    "shard": shard,
                    "text": _PACKING.compress(self.data[ranges(first[own], sizes)].tobytes(), asbytes=True),
                    "sizes": sizes.astype("<u2").tobytes(),
                    "parts": (part[own] % PARTS).astype("u1").tobytes(),
                    "excerpt": (np.cumsum(fresh[a:b]) - 1).astype("<u4").tobytes(),
                    "doc_ids": _PACKING.compress(doc_ids[a:b].astype("<i8").tobytes(), asbytes=True),
                    "places": first[a:b].astype("<u4").tobytes(),
                }
            )
        names = EXCERPTS.split(", ")
        kinds = {"int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
        return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds[k]) for n, k in map(str.split, names)]))


def _joined(rows: pa.Table, column: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(part, kind) for part in rows[column].to_pylist()]
    return np.concatenate(parts), np.array([len(part) for part in parts])


def _unpacked(rows: pa.Table, column: str, kind: str, sizes: list[int]) -> np.ndarray:
    """A compressed column's numbers; ``sizes`` has the bytes of each row."""
    parts = zip(rows[column].to_pylist(), sizes)
    return np.frombuffer(b"".join([_PACKING.decompress(part, size, asbytes=True) for part, size in parts]), kind)


def _repeated(text: np.ndarray, sizes: np.ndarray, excerpt: np.ndarray, doc_ids: np.ndarray, size: int) -> np.ndarray:
    """Place, first byte and byte after it, of every span in an excerpt that an earlier document has.

    ``text`` holds excerpts of the given sizes; ``excerpt`` and ``doc_ids``
    tell for each place which of them stands there, in which document.
    """
    begin = np.cumsum(sizes) - sizes
    _, one, same = np.unique(run_codes(byte_codes(text), begin, begin + sizes), return_index=True, return_inverse=True)
    text, sizes, excerpt = text[ranges(begin[one], sizes[one])], sizes[one], same[excerpt]
    begin = np.cumsum(sizes) - sizes
    end = np.repeat(begin + sizes, sizes)
    order = suffix_array(text, end)
    group = np.cumsum(~same_strings(text, end, order, size)) - 1
    earliest = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(earliest, excerpt, doc_ids)
    holder = np.repeat(np.arange(len(sizes)), sizes)[order]
    first = np.minimum.reduceat(earliest[holder], np.flatnonzero(np.diff(group, prepend=-1)))
    first_doc = np.empty(len(text), np.int64)
    first_doc[order] = first[group]

    strings = sizes[excerpt] - size + 1
    owner = np.repeat(np.arange(len(excerpt)), strings)
    at = ranges(begin[excerpt], strings)
    gone = doc_ids[owner] > first_doc[at]
    owner, at = owner[gone], at[gone]
    start = (np.diff(owner, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1)
    last = np.append(np.flatnonzero(start)[1:], len(at)) - 1 if len(at) else np.zeros(0, np.int64)
    owner, shift = owner[start], begin[excerpt[owner[start]]]
    return np.stack([owner, at[start] - shift, at[last] - shift + size])


def repeated_spans(rows: pa.Table, size: int) -> pa.Table:
    """For each row of excerpts, the spans of its shard that an earlier document has."""
    sizes, in_row = _joined(rows, "sizes", "<u2")
    sizes = sizes.astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    ends = np.cumsum(sizes)[np.cumsum(in_row) - 1]
    text = _unpacked(rows, "text", np.uint8, np.diff(ends, prepend=0).tolist())
    part, _ = _joined(rows, "parts", "u1")
    excerpt, places_in_row = _joined(rows, "excerpt", "<u4")
    excerpt = excerpt + np.repeat(np.cumsum(in_row) - in_row, places_in_row)
    doc_ids = _unpacked(rows, "doc_ids", "<i8", (8 * places_in_row).tolist())
    places, _ = _joined(rows, "places", "<u4")
    row = np.repeat(np.arange(rows.num_rows), places_in_row)
    in_rows, spans = [], []
    for number in np.unique(part).tolist():
        own, at = np.flatnonzero(part == number), np.flatnonzero(part[excerpt] == number)
        own_text = text[ranges(begin[own], sizes[own])]
        owner, *span = _repeated(own_text, sizes[own], np.searchsorted(own, excerpt[at]), doc_ids[at], size)
        in_rows.append(row[at[owner]])
        spans.append((np.stack(span, 1) + places[at[owner], None]).astype("<u4"))
    order = np.argsort(np.concatenate(in_rows), kind="stable")
    cuts = np.searchsorted(np.concatenate(in_rows)[order], np.arange(1, rows.num_rows))
    found = [part.tobytes() for part in np.split(np.concatenate(spans)[order], cuts)]
    return pa.table({"shard": rows["shard"], "spans": pa.array(found, pa.binary())})


def _results(docs: pa.RecordBatch, spans: list[bytes]) -> pa.RecordBatch:
    data, begin = buffers(docs["text"])
    ends = np.frombuffer(b"".join(spans), "<u4").reshape(-1, 2).astype(np.int64)
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, ends[:, 0], 1)
    np.add.at(change, ends[:, 1], -1)
    removed = np.cumsum(change[:-1]) > 0
    starts = removed.copy()
    starts[1:] &= ~removed[:-1]
    inner = begin[:-1][np.diff(begin) > 0]
    starts[inner] = removed[inner]
    left = np.concatenate([[0], np.cumsum(~removed)])[begin]
    runs = np.concatenate([[0], np.cumsum(starts)])[begin]
    kept = pa.Array.from_buffers(pa.large_binary(), len(begin) - 1, [None, pa.py_buffer(left), pa.py_buffer(data[~removed])])
    sizes = np.diff(begin)
    return pa.record_batch(
        [docs["doc_id"], sizes, sizes - np.diff(left), np.diff(runs), kept.cast(pa.binary())],
        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
    )


def remove_repeated_bytes(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of every document.

    Every byte goes that lies in a string of ``size`` bytes which also starts
    in a document with a smaller ``doc_id``; ``n_spans`` counts the gaps.
    Strings are judged on the texts (UTF-8) as they come in.  What is kept
    may begin or end inside a character.  A null text is empty; rows with one
    ``doc_id`` do not remove each other's text.
    """
    shards = make_shards(docs, stay=True)
    count = bucket_count(shards)

    def ask_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield questions(row["shard"], _Strings(open_shard(row["docs"]), size).seed_codes, count, "<u4")

    seeds = stored(answers(shards.mapInArrow(ask_seeds, QUESTIONS), "<u4"), "seeds")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _Strings(open_shard(row["docs"]), size)
                elsewhere = answered(found.seed_codes, row["bits"], count)
                yield found.excerpts(row["shard"], elsewhere, count)

    # As answers are small beside the texts, they are hashed, and the texts neither moved nor sorted.
    excerpts = shards.join(seeds.hint("shuffle_hash"), "shard", "left").mapInArrow(cut, EXCERPTS)
    spans = excerpts.groupBy("bucket").applyInArrow(lambda rows: repeated_spans(rows, size), "shard string, spans binary")
    spans = stored(spans.groupBy("shard").agg(F.collect_list("spans").alias("spans")), "spans")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _results(open_shard(row["docs"]), row["spans"] or [])

    return shards.join(spans.hint("shuffle_hash"), "shard", "left").mapInArrow(remove, KEPT)
