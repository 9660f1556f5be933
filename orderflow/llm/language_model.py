"""Score texts with a hierarchical Pitman-Yor language model of word pairs.

Every word is a restaurant that seats the words found after it.  A word's
customers share tables, and every table is a customer of the restaurant above,
which all contexts share and which knows how many contexts a word follows.  A
Gibbs sweep draws the number of tables of every pair anew, given the totals of
the sweep before; the probabilities after several sweeps are averaged.

Counts cover all training texts, so the model grows with the corpus and is
never held in one place.  Texts lie in shards, as numbers into the shard's own
list of words.  A shard sends the codes of its distinct words and pairs with
their counts to buckets of codes; a bucket adds them up and returns one number
for each code, in the same order.  Shards themselves do not move: they are
stored by name, and only answers are shuffled.  The tables of a pair are drawn
by its code, so that all shards draw the same.

Null and empty texts consist of the end mark only.  Words and pairs are told
apart by 64-bit codes.  Only ``doc_id`` and ``text`` are read, so further
columns may have any name.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.shards import buckets
from orderflow.llm.stored import stored
from orderflow.llm.words import find_words, mix, slices
from orderflow.session import new_run_folder

END = np.uint64(0x5EED0FA11E4D)
"""Code of the mark after the last word, which also stands before the first."""

SHARD_BYTES = 5 << 20
BUCKET_CODES = 1 << 21
"""Codes of a bucket, on average."""

EXACT = 48
"""Customers up to which the number of tables is drawn from its exact distribution."""

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

SHARDS = "shard string, n_tokens long, docs binary, held_out binary, ends binary, words binary, tokens binary"
PAIRS = "shard string, words binary, once binary, context binary, word binary, customers binary"
QUESTIONS = "kind string, bucket int, shard string, codes binary, numbers binary"
ANSWERS = "kind string, bucket int, shard string, numbers binary, total double, further double"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class PitmanYor:
    """Discounts and strengths of the context restaurants and of the one above them."""

    discount: float = 0.7
    strength: float = 0.5
    top_discount: float = 0.8
    top_strength: float = 10.0
    sweeps: int = 2
    averaged: int = 2


def _partition_numbers(discount: float) -> np.ndarray:
    """Weights of seating n customers at t tables (generalized Stirling numbers), each n scaled to a sum of 1."""
    table = np.zeros((EXACT + 1, EXACT + 1))
    table[1, 1] = 1
    t = np.arange(EXACT + 1)
    for n in range(1, EXACT):
        table[n + 1] = np.maximum(n - t * discount, 0) * table[n]
        table[n + 1, 1:] += table[n, :-1]
        table[n + 1] /= table[n + 1].sum()
    return table


def uniform(codes: np.ndarray, draw: int) -> np.ndarray:
    """Reproducible random numbers below 1, one per code."""
    return (mix(codes + np.uint64(draw * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)) / 2.0**53


def draw_tables(customers: np.ndarray, openness: np.ndarray, discount: float, codes: np.ndarray, sweep: int) -> np.ndarray:
    """Number of tables for the customers of each code.

    ``openness`` weighs a new table.  Groups of over ``EXACT`` customers start
    with a draw for that many; the others come in growing parties, whose new
    tables are their mean, rounded at random.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    chance = uniform(codes, 1000 * sweep)
    weights = _partition_numbers(discount)
    few = np.minimum(customers, EXACT)
    order = np.argsort(few, kind="stable")
    bounds = np.searchsorted(few[order], np.arange(2, EXACT + 2))
    for n, begin, end in zip(range(2, EXACT + 1), bounds, bounds[1:]):
        for at in np.array_split(order[begin:end], (end - begin) // 10_000 + 1):
            ways = np.log(weights[n, 1 : n + 1]) + np.log(openness[at])[:, None] * np.arange(n)
            sums = np.cumsum(np.exp(ways - ways.max(axis=1, keepdims=True)), axis=1)
            tables[at] = 1 + (sums < (chance[at] * sums[:, -1])[:, None]).sum(axis=1)
    seated, party = EXACT, 0
    more = np.flatnonzero(customers > seated)
    while len(more):
        party += 1
        size = np.minimum(customers[more] - seated, seated // 8)
        new = size * openness[more] / (openness[more] + seated - discount * tables[more])
        tables[more] += np.floor(new + uniform(codes[more], 1000 * sweep + party))
        seated += seated // 8
        more = more[customers[more] > seated]
    return tables


def packed(values: np.ndarray) -> bytes:
    """All lowest bytes of the numbers, then all second ones and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(parts: list[bytes], kind: type) -> np.ndarray:
    """The numbers of all parts."""
    size = np.dtype(kind).itemsize
    planes = [np.frombuffer(part, np.uint8).reshape(size, -1) for part in parts]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(kind).ravel()


def packed_codes(codes: np.ndarray) -> bytes:
    """Sorted codes as the gaps between them."""
    return packed(np.diff(codes, prepend=np.uint64(0)))


def unpacked_codes(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked([data], np.uint64), dtype=np.uint64)


@contextmanager
def single_rows(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python one by one: a shard's row holds megabytes, and a batch thousands of rows."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, 1)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def pair_codes(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A code for every context and the word after it, from their codes."""
    return mix(mix(contexts * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)) + words)


def _stored_by_shard(rows: DataFrame, name: str) -> DataFrame:
    """Store rows so that a join on ``shard`` leaves them where they are.

    Spark only knows this of named tables, so the folder gets a name of its own
    in the session's catalog until it is opened; the files stay.
    """
    spark = rows.sparkSession
    writer = rows.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard").option("compression", "zstd")
    table = f"{name}_{uuid.uuid4().hex}"
    writer.option("path", new_run_folder(spark, name)).saveAsTable(table)
    opened = spark.table(table)
    opened.schema  # opens the table
    spark.sql(f"DROP TABLE {table}")
    return opened


def _row(schema: str, *values) -> pa.RecordBatch:
    """One row; arrays become binary values."""
    values = [packed(value) if isinstance(value, np.ndarray) else value for value in values]
    return pa.RecordBatch.from_arrays([pa.array([value]) for value in values], [field.split()[0] for field in schema.split(", ")])


def store_shards(docs: DataFrame) -> DataFrame:
    """Texts as numbers into their shard's sorted list of words."""

    def shard(ids: list, codes: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(codes), return_inverse=True)
        held_out = np.array([zlib.crc32(("" if name is None else str(name)).encode()) % 10 == 0 for name in ids])
        sink = pa.BufferOutputStream()
        batch = pa.record_batch([pa.array(ids, pa.int64())], names=["doc_id"])
        with pa.ipc.new_stream(sink, batch.schema) as file:
            file.write_batch(batch)
        ends = np.cumsum(np.concatenate(sizes))
        return _row(SHARDS, uuid.uuid4().hex, len(tokens), sink.getvalue().to_pybytes(), held_out, ends, packed_codes(words), tokens.astype(np.uint32))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes, sizes, n_bytes = [], [], [], 0
        for batch in slices(batches):
            found = find_words(batch.column("text"), lower=True)
            ids += batch.column("doc_id").to_pylist()
            codes.append(np.insert(found.codes, found.begin[1:], END))
            sizes.append(np.diff(found.begin) + 1)
            n_bytes += len(found.data)
            if n_bytes >= SHARD_BYTES:
                yield shard(ids, codes, sizes)
                ids, codes, sizes, n_bytes = [], [], [], 0
        if ids:
            yield shard(ids, codes, sizes)

    return _stored_by_shard(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, SHARDS), "texts")


class Shard:
    """Words and pairs of a shard."""

    def __init__(self, row: dict):
        self.name = row["shard"]
        self.doc_ids = pa.ipc.open_stream(row["docs"]).read_next_batch().column(0)
        self.held_out = unpacked([row["held_out"]], bool)
        self.ends = unpacked([row["ends"]], np.int64)
        self.words = unpacked_codes(row["words"])
        self.tokens = unpacked([row["tokens"]], np.uint32)
        end = np.searchsorted(self.words, END)
        contexts = np.concatenate([[end], self.tokens[:-1]]).astype(np.uint32)
        codes = pair_codes(self.words[contexts], self.words[self.tokens])
        self.pairs, first, self.pair = np.unique(codes, return_index=True, return_inverse=True)
        self.context, self.word = contexts[first], self.tokens[first]

    def learned(self) -> np.ndarray:
        """Which tokens are in training texts."""
        return np.repeat(~self.held_out, np.diff(self.ends, prepend=0))


def _ask(shard: str, kind: str, codes: np.ndarray, numbers: np.ndarray, count: int) -> pa.RecordBatch:
    """Rows with the sorted ``codes`` of each bucket and a number (or row of numbers) for each."""
    bucket = buckets(codes, count)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(starts[1:], len(codes))
    parts = [[kind, int(bucket[a]), shard, packed_codes(codes[a:b]), packed(numbers[a:b])] for a, b in zip(starts, ends)]
    kinds = [pa.string(), pa.int32(), pa.string(), pa.binary(), pa.binary()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*parts), kinds)]
    return pa.RecordBatch.from_arrays(columns, ["kind", "bucket", "shard", "codes", "numbers"])


def _over_shards(shards: DataFrame, answers: list[DataFrame], work: Callable[[dict, dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``work`` to every shard's row and its answers by kind."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, found = batch.slice(i, 1).to_pylist()[0], {}
                for part in sorted(row.pop("answers", ()), key=lambda part: part["bucket"]):
                    found.setdefault(part["kind"], []).append(part["numbers"])
                yield from work(row, found)

    if answers:
        parts = [found.select("shard", F.struct("kind", "bucket", "numbers").alias("part")) for found in answers]
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        grouped = every.groupBy("shard").agg(F.collect_list("part").alias("answers"))
        shards = shards.join(grouped.hint("shuffle_hash"), "shard")
    return shards.mapInArrow(run, schema)


def _answered(asked: DataFrame, add: Callable[[np.ndarray, np.ndarray, bytes], tuple[np.ndarray, list[float]]], name: str) -> DataFrame:
    """Let ``add`` answer the questions of every bucket.

    It gets the different codes with the sums of their numbers and returns a
    number (or row of numbers) for each code, and two totals.
    """

    def answer(rows: pa.Table) -> pa.Table:
        parts = [unpacked_codes(part) for part in rows["codes"].to_pylist()]
        codes = np.concatenate(parts)
        order = np.argsort(codes, kind="stable")
        heads = np.flatnonzero(np.r_[True, np.diff(codes[order]) != 0])
        numbers = unpacked(rows["numbers"].to_pylist(), np.uint32).reshape(len(codes), -1)
        sums = np.add.reduceat(numbers[order].astype(np.int64), heads)
        found, totals = add(codes[order[heads]], sums)
        replies = np.empty((len(codes), *found.shape[1:]), found.dtype)
        replies[order] = np.repeat(found, np.diff(heads, append=len(codes)), axis=0)
        if found.dtype == np.int64:  # the lowest bit tells one of the shards that a count is its to pass on
            replies *= 2
            replies[order[heads]] += 1
        cuts = np.cumsum([len(part) for part in parts])[:-1]
        once = [[total] + [None] * (len(parts) - 1) for total in totals]
        columns = [rows["kind"], rows["bucket"], rows["shard"], pa.array([packed(part) for part in np.split(replies, cuts)])]
        return pa.table([*columns, *(pa.array(total, pa.float64()) for total in once)], [field.split()[0] for field in ANSWERS.split(", ")])

    return stored(asked.groupBy("kind", "bucket").applyInArrow(answer, ANSWERS), name)


def _totals(answers: DataFrame, kind: str) -> tuple[float, float]:
    found = answers.where(F.col("kind") == kind).agg(F.sum("total"), F.sum("further")).first()
    return found[0] or 0.0, found[1] or 0.0


def _count(codes: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, list[float]]:
    """Occurrences of every code; totals: codes that occur, and occurrences."""
    return sums[:, 0], [np.count_nonzero(sums), sums.sum()]


@dataclass(frozen=True)
class Seating:
    """Totals of the top restaurant after a sweep."""

    sweep: int
    customers: float
    tables: float
    vocabulary: float
    by: PitmanYor

    @property
    def kind(self) -> str:
        return f"seats{self.sweep}"

    def above(self, answers: dict) -> tuple[np.ndarray, np.ndarray]:
        """Weight of new tables in each word's restaurant, and each word's probability in the top one."""
        tables, rest = unpacked(answers[self.kind], np.float32).reshape(-1, 2).T.astype(np.float64)
        unseen = (self.by.top_strength + self.by.top_discount * self.tables) / (self.vocabulary + 1)
        return self.by.strength + self.by.discount * tables, (rest + unseen) / (self.by.top_strength + self.customers)

    def next_tables(self, answers: dict, customers: np.ndarray, context: np.ndarray, word: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Tables of the given pairs in the next sweep."""
        new, top = self.above(answers)
        return draw_tables(customers, new[context] * top[word], self.by.discount, codes, self.sweep + 1)


def _sums(context: np.ndarray, word: np.ndarray, tables: np.ndarray, n_words: int) -> np.ndarray:
    """Tables in each word's restaurant, and those that serve the word elsewhere."""
    return np.stack([np.bincount(places, tables, n_words) for places in (context, word)], axis=1).astype(np.uint32)


def _seated(shards: DataFrame, counts: DataFrame, by: PitmanYor, vocabulary: float, count: int) -> tuple[list[DataFrame], list[Seating]]:
    """Answers and totals of every sweep, the first of which gives each pair one table.

    A pair that occurs once always has one table, so only the others are drawn
    again, each by one of its shards.
    """

    def pairs(row: dict, answers: dict) -> Iterator[pa.RecordBatch]:
        shard, found = Shard(row), unpacked(answers["pair"], np.int64)
        customers, own = found >> 1, found & 1
        again = np.flatnonzero(own & (customers > 1))
        once = _sums(shard.context, shard.word, own & (customers == 1), len(shard.words))
        yield _row(PAIRS, shard.name, row["words"], once, shard.context[again], shard.word[again], customers[again])

    repeated = _stored_by_shard(_over_shards(shards, [counts], pairs, PAIRS), "pairs")
    every, seatings = [], []
    for sweep in range(by.sweeps + 1):

        def ask(row: dict, answers: dict, before: list[Seating] = seatings[-1:], sweep: int = sweep) -> Iterator[pa.RecordBatch]:
            words, customers = unpacked_codes(row["words"]), unpacked([row["customers"]], np.int64)
            context, word = (unpacked([row[name]], np.uint32) for name in ("context", "word"))
            tables = np.ones(len(customers))
            for seating in before:
                tables = seating.next_tables(answers, customers, context, word, pair_codes(words[context], words[word]))
            sums = unpacked([row["once"]], np.uint32).reshape(-1, 2) + _sums(context, word, tables, len(words))
            yield _ask(row["shard"], f"seats{sweep}", words, sums, count)

        def seat_above(codes: np.ndarray, sums: np.ndarray, sweep: int = sweep) -> tuple[np.ndarray, list[float]]:
            openness = np.full(len(codes), (by.top_strength + by.top_discount * vocabulary) / (vocabulary + 1))
            tables = draw_tables(sums[:, 1], openness, by.top_discount, codes, sweep)
            rest = sums[:, 1] - by.top_discount * tables
            return np.stack([sums[:, 0], rest], axis=1).astype(np.float32), [sums[:, 1].sum(), tables.sum()]

        every.append(_answered(_over_shards(repeated, every[-1:], ask, QUESTIONS), seat_above, "seats"))
        seatings.append(Seating(sweep, *_totals(every[-1], f"seats{sweep}"), vocabulary, by))
    return every, seatings


def score_documents(docs: DataFrame, settings: PitmanYor = PitmanYor()) -> DataFrame:
    """Log probability (base 10) of every text, by the model and by single words.

    Learned from are the texts whose id, as text, has a CRC-32 that 10 does not
    divide; the others are ``held_out``.  ``base_score`` adds a tenth to the
    count of every word.  ``train_tokens`` counts the learned words and ends.
    """
    shards = store_shards(docs)
    with single_rows(docs.sparkSession):
        return _score_shards(shards, settings)


def _score_shards(shards: DataFrame, settings: PitmanYor) -> DataFrame:
    count = (shards.agg(F.sum("n_tokens")).first()[0] or 0) // BUCKET_CODES + 1

    def ask_counts(row: dict, _: dict) -> Iterator[pa.RecordBatch]:
        shard = Shard(row)
        learned = shard.learned()
        for kind, codes, places in (("word", shard.words, shard.tokens), ("pair", shard.pairs, shard.pair)):
            yield _ask(shard.name, kind, codes, np.bincount(places, learned, len(codes)).astype(np.uint32), count)

    counts = _answered(_over_shards(shards, [], ask_counts, QUESTIONS), _count, "counts")
    vocabulary, n_tokens = _totals(counts, "word")
    every, seatings = _seated(shards, counts.where("kind = 'pair'"), settings, vocabulary, count)
    seatings = seatings[-settings.averaged - 1 :]

    def score(row: dict, answers: dict) -> Iterator[pa.RecordBatch]:
        shard = Shard(row)
        seen, customers = (unpacked(answers[kind], np.int64) >> 1 for kind in ("word", "pair"))
        total = np.zeros(len(shard.pairs))
        for before, seating in zip(seatings, seatings[1:]):
            new, top = seating.above(answers)
            tables = before.next_tables(answers, customers, shard.context, shard.word, shard.pairs)
            kept = customers - settings.discount * tables
            total += (kept + new[shard.context] * top[shard.word]) / (settings.strength + seen[shard.context])
        single = np.log10((seen + 0.1) / (n_tokens + 0.1 * (vocabulary + 1)))
        starts = np.r_[0, shard.ends[:-1]]
        by_word = [np.add.reduceat(values[shard.tokens], starts) for values in ((seen > 0).astype(np.int64), single)]
        by_pair = np.add.reduceat(np.log10(total / (len(seatings) - 1))[shard.pair], starts)
        columns = [shard.doc_ids, *map(pa.array, (shard.held_out, shard.ends - starts, *by_word, by_pair))]
        yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SCORES.split(", ")])

    scores = _over_shards(shards, [counts, *every[-len(seatings) :]], score, SCORES)
    return stored(scores.withColumn("train_tokens", F.lit(int(n_tokens)).cast("long")), "scores")
