"""Draw documents that resemble a target collection (importance resampling).

Texts are described by runs of words, counted in hashed buckets.  A bucket
that is more frequent in the target than among the documents has a positive
gain.  A document's weight is the sum of its gains, and the documents with
the highest weights after adding Gumbel noise are a draw without replacement
in proportion to the exponential weights.

The bucket of a run is its CRC-32 modulo the number of buckets.  A CRC-32 is
the exclusive or of one contribution per byte, which depends only on the byte
and its distance from the end, and a constant for the length.  So a table of
contributions gives the checksums of all runs of a batch in a few vector
operations; runs longer than the table are taken in blocks.

Null and empty texts have no words: their weight is 0 and they are never
drawn.  Ties go to the smaller ``doc_id``.  Only ``doc_id`` and ``text`` are
read, so further columns may have any name.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.stored import stored, stored_in_order
from orderflow.llm.words import NOT_ALPHANUMERIC, Words, find_words, ranges, slices

BLOCK = 64
"""Distances from the end that the table of contributions covers."""

WEIGHTS = "doc_id long, n_words long, n_features long, weight long"


def _contributions() -> np.ndarray:
    """Checksum register of every byte followed by 0, 1, ... zero bytes."""
    table = np.zeros((BLOCK, 256), np.uint32)
    register = np.arange(256, dtype=np.uint32)
    for _ in range(8):  # the reflected polynomial of CRC-32
        register = (register >> 1) ^ np.where(register & 1, np.uint32(0xEDB88320), np.uint32(0))
    table[0] = register
    for distance in range(1, BLOCK):
        before = table[distance - 1]
        table[distance] = table[0][before & 255] ^ (before >> 8)
    return table


CONTRIBUTIONS = _contributions()


@lru_cache(maxsize=100_000)
def _length_constant(length: int) -> int:
    return zlib.crc32(bytes(length))


LENGTH_CONSTANTS = np.array([_length_constant(n) for n in range(BLOCK + 1)], np.uint32)


def _moved(codes: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Registers after the zero bytes that ``move`` stands for, a table for each byte of a register."""
    return move[0][codes & 255] ^ move[1][codes >> 8 & 255] ^ move[2][codes >> 16 & 255] ^ move[3][codes >> 24]


def span_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of every ``data[start:end]``; spans may overlap but not be empty."""
    if not len(start):
        return np.zeros(0, np.uint32)
    size = end - start
    blocks = -(-size // BLOCK)
    span = np.repeat(np.arange(len(start)), blocks)
    number = ranges(np.zeros_like(start), blocks)  # counted from the end of the span
    last = end[span] - number * BLOCK
    first = np.maximum(last - BLOCK, start[span])
    lengths = last - first
    at = ranges(first, lengths)
    distance = np.repeat(last - 1, lengths) - at
    values = CONTRIBUTIONS.ravel()[distance * 256 + data[at]]
    codes = np.bitwise_xor.reduceat(values, np.cumsum(lengths) - lengths)

    move = CONTRIBUTIONS[: -5 : -1]
    while number.any():  # join neighbouring blocks, then pairs of them, and so on
        odd = number % 2 == 1
        codes[odd] = _moved(codes[odd], move)
        number = number // 2
        heads = np.flatnonzero(np.r_[True, (np.diff(span) != 0) | (np.diff(number) != 0)])
        codes, span, number = np.bitwise_xor.reduceat(codes, heads), span[heads], number[heads]
        move = np.stack([_moved(table, move) for table in move])

    constants = LENGTH_CONSTANTS[np.minimum(size, BLOCK)]
    for i in np.flatnonzero(size > BLOCK).tolist():
        constants[i] = _length_constant(int(size[i]))
    return codes ^ constants


@dataclass(frozen=True)
class Features:
    """Runs of ``shortest`` to ``longest`` words, counted in ``buckets`` buckets."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def of(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Text and bucket of every run, for one length of runs after the other."""
        sizes = words.end - words.start + 1
        after = np.cumsum(sizes)
        joined = np.full(int(sizes.sum()), 0x20, np.uint8)
        joined[ranges(after - sizes, sizes - 1)] = words.data[ranges(words.start, sizes - 1)]
        for length in range(self.shortest, self.longest + 1):
            first, text = words.windows(length)
            codes = span_checksums(joined, (after - sizes)[first], after[first + length - 1] - 1)
            yield text, codes % np.uint32(self.buckets)


def _words(batch: pa.RecordBatch) -> Words:
    return find_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)


def bucket_counts(docs: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts lie in each bucket.

    Every task sends one row per bucket at most, so neither the shuffle nor
    what reaches the driver grows with the texts.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in slices(batches):
            for _, bucket in features.of(_words(batch)):
                counts += np.bincount(bucket, minlength=features.buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(features.buckets, np.int64)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a bucket's log frequency in the target exceeds that in the documents.

    Every count is one higher than found, so that no frequency is zero.
    """
    all_own, all_target, buckets = int(own.sum()), int(target.sum()), len(own)
    ratios = (
        float(t + 1) * (all_own + buckets) / (float(s + 1) * (all_target + buckets))
        for s, t in zip(own.tolist(), target.tolist())
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, features: Features) -> DataFrame:
    """Words, features and summed gains of every document."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _words(batch)
            n_features, weight = np.zeros((2, batch.num_rows), np.int64)
            for text, bucket in features.of(words):
                n_features += np.bincount(text, minlength=batch.num_rows)
                weight += np.bincount(text, gains[bucket], batch.num_rows).astype(np.int64)
            columns = [batch.column("doc_id"), *map(pa.array, (np.diff(words.begin), n_features, weight))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, WEIGHTS)


def gumbel_noise(name: Column, seed: int) -> Column:
    """Reproducible noise of a name, in thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0**32)))


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Weight and score of every document, and the rank of the drawn ones.

    Drawn are ``percent`` of the documents with ``least_words`` words or more.
    The order comes from one distributed sort: a document's place is its place
    in its part of the sorted table after the sizes of the parts before, so
    equal texts, however many, spread over tasks.
    """
    gains = bucket_gains(bucket_counts(docs, features), bucket_counts(target, features))
    scored = stored(weigh_documents(docs, gains, features), "weights")
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = scored.withColumn("_fits", F.col("n_words") >= least_words)
    places = stored_in_order(scored, [F.desc("_fits"), F.desc("score"), F.asc("doc_id")], scored.columns, "by_score")
    parts = places.where("_fits").groupBy("_part").agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_part",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.floor(F.sum("_size").over(Window.partitionBy()) * percent / 100).alias("_drawn"),
    )
    rank = F.col("_before") + F.col("_row") + 1
    return places.join(parts, "_part", "left").select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("_fits") & (rank <= F.col("_drawn")), rank).alias("rank")
    )


def draw_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents themselves; see :func:`rank_documents` for the settings."""
    drawn = rank_documents(docs, target, **settings).where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return docs.join(drawn, docs["doc_id"] == drawn["_drawn"], "left_semi")
