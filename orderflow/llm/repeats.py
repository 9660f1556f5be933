"""Remove passages that occur more than once, by words.

Documents are joined on seeds, runs of a few words that every passage of the
given length contains.  A seed found elsewhere is extended both ways to all
passages around it, and the passages found elsewhere as well are removed;
overlapping ones are one maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.seeds import seeds_of, winnow
from orderflow.llm.shards import QUESTIONS, answered, answers, bucket_count, make_shards, open_shard, questions
from orderflow.llm.stored import stored
from orderflow.llm.words import Words, find_words, mix, run_codes, window_codes

SEED_WORDS = 8

KEPT = "doc_id long, n_words long, n_removed long, text string"


class _Passages:
    """Seeds and passages of one shard's texts."""

    def __init__(self, texts: pa.Array, size: int):
        self.words: Words = find_words(texts)
        self.size = size
        self.length = min(SEED_WORDS, size)
        self.runs = window_codes(self.words.codes, self.length)
        self.seeds = winnow(self.runs, self.words.begin, self.length, size)
        self.seed_codes, self.seed_number, self.seed_counts = np.unique(
            mix(self.runs[self.seeds]), return_inverse=True, return_counts=True
        )

    def extend(self, elsewhere: np.ndarray) -> None:
        """Passages around the seeds that occur here again or ``elsewhere``."""
        again = (elsewhere | (self.seed_counts > 1))[self.seed_number]
        starts, seed = seeds_of(self.runs, self.seeds, self.words.begin, self.length, self.size)
        self.starts = starts[again[seed]]
        codes = run_codes(self.words.codes, self.starts, self.starts + self.size)
        self.codes, self.number, self.counts = np.unique(codes, return_inverse=True, return_counts=True)

    def removed(self, elsewhere: np.ndarray) -> np.ndarray:
        """Which words lie in passages that occur again."""
        repeated = self.starts[(elsewhere | (self.counts > 1))[self.number]]
        change = np.zeros(len(self.words.codes) + 1, np.int32)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + self.size, -1)
        return np.cumsum(change[:-1]) > 0


def _results(docs: pa.RecordBatch, words: Words, removed: np.ndarray) -> pa.RecordBatch:
    data = words.data.tobytes()
    rows = []
    for doc_id, a, b in zip(docs["doc_id"].to_pylist(), words.begin.tolist(), words.begin[1:].tolist()):
        left = np.flatnonzero(~removed[a:b]) + a
        kept = b" ".join([data[s:e] for s, e in zip(words.start[left].tolist(), words.end[left].tolist())])
        rows.append((doc_id, b - a, b - a - len(left), kept.decode()))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` left of every document.

    Every word goes that lies in a run of ``size`` words found anywhere else,
    in another document or the same one; no occurrence stays.  Runs are
    judged on the texts as they come in.  Words are split at white space and
    joined by single blanks.  A null text has no words; repeated documents
    repeat each other.
    """
    shards = make_shards(docs, stay=True)
    count = bucket_count(shards)

    def ask_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _Passages(open_shard(row["docs"])["text"], size)
                yield questions(row["shard"], found.seed_codes, count, "<u4")

    seeds = stored(answers(shards.mapInArrow(ask_seeds, QUESTIONS), "<u4"), "seeds")
    # Answers are small beside the texts, so they are hashed and the texts neither moved nor sorted.
    with_seeds = shards.join(seeds.hint("shuffle_hash"), "shard", "left")

    def extend(row: dict) -> tuple[pa.RecordBatch, _Passages]:
        docs = open_shard(row["docs"])
        found = _Passages(docs["text"], size)
        found.extend(answered(found.seed_codes, row["bits"], count))
        return docs, found

    def ask_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield questions(row["shard"], extend(row)[1].codes, count, "<u8")

    passages = answers(with_seeds.mapInArrow(ask_passages, QUESTIONS), "<u8")
    passages = stored(passages.withColumnRenamed("bits", "passages"), "passages")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, found = extend(row)
                yield _results(docs, found.words, found.removed(answered(found.codes, row["passages"], count)))

    return with_seeds.join(passages.hint("shuffle_hash"), "shard", "left").mapInArrow(remove, KEPT)
