"""Find passages of benchmark items in documents.

An item is looked for by its windows of consecutive words.  A window is a set
of shingles of three words, and a document that holds the whole window holds
each of them, so it is enough to look for the window's rarest shingle (the
prefix of a set join that asks for all of it).  Where a document has that
shingle, its place in the window says where the window would start; if it
fits between the document's ends, all its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.words import NOT_ALPHANUMERIC, Words, among, bit_table, find_words, ranges, run_codes, slices

SHINGLE = 3
"""Words in a shingle."""

BLOCK_BYTES = 8 << 20
"""Text of the items that are looked for at once."""

FOUND = "doc_id long, n_words long, hits array<struct<first: long, beyond: long>>, items array<long>"


def shingle_codes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and code of every run of ``size`` words."""
    first, _ = words.windows(size)
    return first, run_codes(words.codes, first, first + size)


class Index:
    """Windows of a block of items, by the code of their rarest shingle."""

    def __init__(self, item_ids: list[int | None], texts: list[str], window: int):
        words = find_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        counts = np.diff(words.begin)
        size = np.minimum(counts, window)
        n = np.where(counts, counts - size + 1, 0)
        self.codes = words.codes
        self.first = ranges(words.begin[:-1], n)
        self.size = np.repeat(size, n)
        self.item = np.repeat(np.arange(len(texts)), n)
        self.item_ids = item_ids
        self.shingle = np.minimum(self.size, SHINGLE)
        self.sizes = np.unique(self.shingle).tolist()

    def shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, place in the window and code of every shingle."""
        counts = self.size - self.shingle + 1
        window = np.repeat(np.arange(len(self.first)), counts)
        at = ranges(self.first, counts)
        return window, at - self.first[window], run_codes(self.codes, at, at + self.shingle[window])

    def order(self, seen: dict[int, int]) -> None:
        """Choose each window's rarest shingle, by the documents' counts."""
        window, place, code = self.shingles()
        rarity = np.array([seen.get(c, 0) for c in code.astype(np.int64).tolist()], np.int64)
        best = np.lexsort((code, rarity, window))
        best = best[np.unique(window[best], return_index=True)[1]]
        best = best[np.argsort(code[best], kind="stable")]
        self.window, self.place, self.key = window[best], place[best], code[best]
        self.bits = bit_table(self.key)


def _count_shingles(docs: DataFrame, index: Index) -> dict[int, int]:
    """How often the documents hold each of the items' shingles."""
    sought = np.unique(index.shingles()[2])
    sizes, bits = index.sizes, bit_table(sought)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch["text"], NOT_ALPHANUMERIC, lower=True)
            for size in sizes:
                codes = shingle_codes(words, size)[1]
                codes, counts = np.unique(codes[among(codes, sought, bits)], return_counts=True)
                yield pa.record_batch([codes.astype(np.int64), counts], names=["code", "n"])

    counted = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return {row["code"]: row["n"] for row in counted.collect()}  # one row for each shingle of the items at most


def _search(words: Words, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in the texts: number of the window and its first word there."""
    found, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in index.sizes:
        first, codes = shingle_codes(words, size)
        at = among(codes, index.key, index.bits)
        low = np.searchsorted(index.key, codes[at], "left")
        counts = np.searchsorted(index.key, codes[at], "right") - low
        entry = ranges(low, counts)
        window = index.window[entry]
        place = np.repeat(first[at], counts)
        start = place - index.place[entry]
        text = np.searchsorted(words.begin, place, "right") - 1
        fits = (start >= words.begin[text]) & (start + index.size[window] <= words.begin[text + 1])
        fits &= index.shingle[window] == size
        window, start = window[fits], start[fits]
        length = index.size[window]
        pair = np.repeat(np.arange(len(window)), length)
        same = words.codes[ranges(start, length)] == index.codes[ranges(index.first[window], length)]
        whole = np.bincount(pair[same], minlength=len(window)) == length
        found.append(window[whole])
        starts.append(start[whole])
    return np.concatenate(found), np.concatenate(starts)


def _rows(batch: pa.RecordBatch, index: Index) -> pa.RecordBatch:
    words = find_words(batch["text"], NOT_ALPHANUMERIC, lower=True)
    window, start = _search(words, index)
    text = np.searchsorted(words.begin, start, "right") - 1
    hits: list[list] = [[] for _ in range(batch.num_rows)]
    items: list[set] = [set() for _ in range(batch.num_rows)]
    order = np.argsort(start, kind="stable")
    for w, s, t in zip(window[order].tolist(), start[order].tolist(), text[order].tolist()):
        s, item = s - int(words.begin[t]), index.item_ids[index.item[w]]
        beyond = s + int(index.size[w])
        if hits[t] and hits[t][-1]["beyond"] >= s:
            hits[t][-1]["beyond"] = max(beyond, hits[t][-1]["beyond"])
        else:
            hits[t].append({"first": s, "beyond": beyond})
        if item is not None:
            items[t].add(item)
    span = pa.struct([("first", pa.int64()), ("beyond", pa.int64())])
    return pa.record_batch(
        [
            batch["doc_id"],
            np.diff(words.begin),
            pa.array(hits, pa.list_(span)),
            pa.array([sorted(found) for found in items], pa.list_(pa.int64())),
        ],
        names=["doc_id", "n_words", "hits", "items"],
    )


def item_blocks(benchmark: DataFrame, window: int) -> list[Index]:
    """Indexes over the items, each of about :data:`BLOCK_BYTES` of text."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // BLOCK_BYTES + 1
    blocks = []
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        blocks.append(Index([row["item_id"] for row in rows], [row["text"] for row in rows], window))
    return blocks


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` and ``items`` of every document.

    ``hits`` are the runs of words covered by windows of ``window`` words
    (for shorter items: all their words), ``items`` the ids of the items they
    come from.  Words are runs of letters, digits and non-ASCII characters,
    without regard to the case of A-Z.  A null text has no words; an item
    with a null id hits but is not listed; repeated documents each get a row.
    Items are looked for in blocks; with several blocks, rows of equal
    ``doc_id`` are put together.
    """
    blocks = item_blocks(benchmark, window)
    docs = docs.select("doc_id", "text")
    results = []
    for index in blocks:
        index.order(_count_shingles(docs, index))

        def search(batches: Iterable[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                yield _rows(batch, index)

        results.append(docs.mapInArrow(search, FOUND))
    if len(results) == 1:
        return results[0]
    every = results[0]
    for result in results[1:]:
        every = every.unionByName(result)
    return every.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("hits")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def count_hits(hits: str = "hits") -> Column:
    """Number of different words in the runs ``hits``."""
    words = F.transform(hits, lambda run: F.sequence(run["first"], run["beyond"] - 1))
    return F.size(F.array_distinct(F.flatten(words))).cast("long")
