"""Documents in shards of bounded size, and questions between shards.

A shard is one row that holds some megabytes of documents, compressed.
Operators that look for repeated passages work on a shard's texts as one
array.  What a shard cannot know - whether another one has a passage too - it
asks by the passage's code: codes are dealt to buckets, every bucket compares
the sorted codes of all shards, and each shard gets a bit per code back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.stored import stored, stored_in_buckets
from orderflow.llm.words import slices

SHARD_BYTES = 4 << 20
"""Text in a shard, about."""

BUCKET_BYTES = 16 << 20
"""Text of all documents over the number of buckets.  Every shard sends a row to each bucket, so few large ones are better."""

PLACE_BYTES, MOST_PLACES = 32 << 20, 100_000
"""Text of the shards that are kept together, and the most such places a table can have."""

QUESTIONS = "bucket int, shard string, codes binary"


def make_shards(docs: DataFrame, stay: bool = False) -> DataFrame:
    """``shard``, ``n_bytes`` and ``docs`` (``doc_id`` and ``text``) of groups of documents.

    With ``stay``, joins on ``shard`` leave the documents where they are.
    That takes one more pass over the texts, to measure them.
    """

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SHARD_BYTES):
            batch = pa.record_batch([batch["doc_id"], batch["text"].cast(pa.large_string())], names=["doc_id", "text"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as file:
                file.write_batch(batch)
            row = {"shard": uuid.uuid4().hex, "n_bytes": batch.nbytes, "docs": sink.getvalue().to_pybytes()}
            yield pa.RecordBatch.from_pylist([row])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shards = rows.mapInArrow(gather, "shard string, n_bytes long, docs binary")
    if not stay:
        return stored(shards, "shards")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return stored_in_buckets(shards, "shard", min(size // PLACE_BYTES + 1, MOST_PLACES), "shards")


def open_shard(docs: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(docs).read_next_batch()


def bucket_count(shards: DataFrame) -> int:
    return (shards.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES + 1


def buckets(codes: np.ndarray, count: int) -> np.ndarray:
    """The bucket of each code, in the order of the codes."""
    return ((codes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int32)


def questions(shard: str, codes: np.ndarray, count: int, kind: str) -> pa.RecordBatch:
    """Rows that ask for sorted, distinct ``codes``, kept as numbers of type ``kind``."""
    bucket = buckets(codes, count)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = np.split(codes.astype(kind), starts[1:]) if len(starts) else []
    return pa.record_batch(
        [pa.array(bucket[starts]), pa.array([shard] * len(parts), pa.string()), pa.array([p.tobytes() for p in parts], pa.binary())],
        names=["bucket", "shard", "codes"],
    )


def answers(asked: DataFrame, kind: str) -> DataFrame:
    """``shard`` and ``bits``, its buckets' bits packed: which codes another shard has as well."""

    def compare(rows: pa.Table) -> pa.Table:
        codes = [np.frombuffer(part, kind) for part in rows["codes"].to_pylist()]
        every = np.sort(np.concatenate(codes))
        again = np.unique(every[1:][every[1:] == every[:-1]])
        bits = []
        for own in codes:
            at = np.minimum(np.searchsorted(again, own), max(len(again) - 1, 0))
            bits.append(np.packbits(again[at] == own if len(again) else np.zeros(len(own), bool)).tobytes())
        return pa.table({"bucket": rows["bucket"], "shard": rows["shard"], "bits": pa.array(bits, pa.binary())})

    found = asked.groupBy("bucket").applyInArrow(compare, "bucket int, shard string, bits binary")
    bits = F.map_from_entries(F.collect_list(F.struct("bucket", "bits")))
    return found.groupBy("shard").agg(bits.alias("bits"))


def answered(codes: np.ndarray, bits: list[tuple[int, bytes]] | None, count: int) -> np.ndarray:
    """The bits of a shard's sorted codes, in their order."""
    of, sizes = dict(bits or ()), np.bincount(buckets(codes, count), minlength=count)
    parts = [np.unpackbits(np.frombuffer(of[b], np.uint8), count=sizes[b]) for b in np.flatnonzero(sizes).tolist()]
    return np.concatenate([*parts, np.zeros(0, np.uint8)]).astype(bool)
