"""Pack tokenized documents into training sequences of a fixed capacity.

Sequences are filled one by one: the longest pieces that still fit go in
first, and then the smallest of them gives way to two unused pieces if those
fill the widened gap more tightly (best two fit).

Only the *lengths* of pieces matter for this, and there are at most
``capacity`` different lengths.  So the plan is made from the number of
pieces of each length: a filling that is possible for one sequence is
repeated as often as the counts allow.  The plan's size depends on the
capacity, not on the corpus.  Spark then numbers the pieces of each length
and hands every piece the place with its number.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.stored import stored
from orderflow.llm.words import slices

SEPARATOR = 0
"""Token id that ends every document."""

MOST_WORDS = 1_000_000
"""Words whose token ids a Python worker keeps at most."""

ROWS_PER_GROUP = 10_000
"""Pieces of one length that one task numbers, on average."""

PIECES = "doc_id long, piece int, start long, length long, ids binary"


class WordIds(dict):
    """Token ids (little-endian 32-bit) of blank-separated words, as they come up.

    The tokenizer drops white space and treats every word on its own, so a
    text's ids are those of its words in a row.  A word is looked up without
    the punctuation after it, which the tokenizer splits off as well.
    """

    LOWER = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
    PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__({b"": b""})
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.spelling = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > MOST_WORDS:
            self.clear()
            self[b""] = b""
        stem = word.rstrip(self.PUNCTUATION)
        text = stem.decode()
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            spelled = text if text.isascii() else self.spelling.pre_tokenize_str(text)[0][0]
            found = [token.id for token in self.model.tokenize(spelled)]
            ids = np.array(found, "<u4").tobytes() + (self[word[len(stem) :]] if len(stem) < len(word) else b"")
        else:
            found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if "<|" in text:  # special tokens may hold or touch blanks
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.encode().translate(self.LOWER).split(b" ")))


_words: dict[int, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids``: tokens of every document.

    ``tokenizer`` is the path of a ``tokenizers`` file whose words are
    independent of each other and whose white space is dropped; the file is
    read here and travels with the job.  Every document ends with
    :data:`SEPARATOR`; one longer than ``capacity`` is cut into pieces of that
    length and a rest.  ``ids`` holds unsigned 32-bit little-endian numbers.
    A null or empty text is a separator alone.
    """
    model = Path(tokenizer).read_text(encoding="utf-8")
    end = np.array([SEPARATOR], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if hash(model) not in _words:
            _words[hash(model)] = WordIds(model)
        words = _words[hash(model)]
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = words.of(text or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, part))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def fillings(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Best two fit over piece lengths: ``(lengths in a sequence, sequences filled so)``."""
    left = {length: n for length, n in counts.items() if n > 0}
    sizes = sorted(left)
    plan = []
    while sizes:
        used: Counter[int] = Counter()
        filling, gap = [], capacity
        at = bisect_right(sizes, gap) - 1
        while at >= 0:
            length = sizes[at]
            times = min(gap // length, left[length])
            used[length] = times
            filling += [length] * times
            gap -= times * length
            at = min(at - 1, bisect_right(sizes, gap) - 1)
        if gap and len(filling) > 1:
            smallest = filling[-1]
            used[smallest] -= 1
            pair = _tightest_pair(sizes, left, used, gap + smallest)
            if sum(pair) > smallest:
                filling[-1:] = pair
                used.update(pair)
            else:
                used[smallest] += 1
        copies = min(left[length] // n for length, n in used.items() if n)
        for length, n in used.items():
            left[length] -= n * copies
        sizes = [length for length in sizes if left[length]]
        plan.append((filling, copies))
    return plan


def _tightest_pair(sizes: list[int], left: dict[int, int], used: Counter[int], gap: int) -> list[int]:
    """The two unused lengths with the largest sum up to ``gap``; empty if there are none."""
    free = np.array([length for length in sizes if left[length] > used[length]])
    if not len(free):
        return []
    single = np.array([left[length] - used[length] < 2 for length in free.tolist()])
    other = np.minimum(np.searchsorted(free, gap - free, "right") - 1, np.arange(len(free)))
    other -= single & (other == np.arange(len(free)))
    sums = np.where(other >= 0, free + free[other], 0)
    best = int(sums.argmax())
    return sorted((int(free[best]), int(free[other[best]])), reverse=True) if sums[best] else []


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``)
    and keeps its other columns.  Repeated rows are packed as often as they
    occur; an empty table gives an empty one.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places, sequence = [], 0
    taken: Counter[int] = Counter()
    for filling, copies in fillings(counts, capacity):
        offset = 0
        for length in filling:
            places.append((length, taken[length], taken[length] + copies, sequence - taken[length], offset))
            taken[length] += copies
            offset += length
        sequence += copies
    places = spark.createDataFrame(places, "length long, first long, beyond long, shift long, offset long")

    groups = max(1, sum(counts.values()) // ROWS_PER_GROUP)
    order = [F.col("doc_id"), F.col("piece"), F.xxhash64(*pieces.columns)]
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        grouped.groupBy("length", "_group")
        .count()
        .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_earlier"))
    )
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    numbered = grouped.withColumn("_number", within).join(earlier, ["length", "_group"])
    numbered = numbered.withColumn("_number", F.col("_number") + F.col("_earlier")).alias("p")
    place = F.broadcast(places).alias("s")  # some rows for each length at most
    fits = (
        (F.col("p.length") == F.col("s.length"))
        & (F.col("p._number") >= F.col("s.first"))
        & (F.col("p._number") < F.col("s.beyond"))
    )
    return numbered.join(place, fits).select(
        *[F.col(f"p.`{name}`") for name in pieces.columns],
        (F.col("p._number") + F.col("s.shift")).alias("sequence_id"),
        F.col("s.offset").alias("offset"),
    )
