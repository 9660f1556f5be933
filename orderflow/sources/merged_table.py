"""Tables kept by merging rows into them.

Such a table reduces its rows by a maximum per key, which is associative,
commutative and idempotent.  A merge therefore only writes its own reduced
rows as a *delta*, costing the size of the batch, not of the table; reading
reduces the latest *base* and the deltas it does not hold.

Every delta is named by its writer and the writer's own number, so batch jobs
and streams write side by side, and a replayed batch rewrites its own delta.
A base comes with the list of deltas merged into it; it counts once that list
is complete, so nothing depends on the order of numbers.  Old folders are left
in place: readers may still use them, and removing them is the owner's call.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from orderflow.sources.versions import committed_names, stored_bytes

DELTA = "delta"
BASE = "base"
HELD = "held"
HELD_SCHEMA = StructType([StructField("delta", StringType())])


@dataclass(frozen=True)
class MergedTable:
    """A table at ``path`` whose rows of ``schema`` are reduced by ``reduce``."""

    path: str
    schema: StructType
    reduce: Callable[[DataFrame], DataFrame]

    def _folder(self, kind: str, name: str) -> str:
        return f"{self.path.rstrip('/')}/{kind}={name}"

    def _live(self, spark: SparkSession) -> tuple[list[str], list[str]]:
        """The latest base (or none) and the deltas it does not hold."""
        deltas = committed_names(spark, self.path, DELTA)
        bases = committed_names(spark, self.path, HELD)
        if not bases:
            return [], deltas
        held = spark.read.schema(HELD_SCHEMA).parquet(self._folder(HELD, bases[-1]))
        merged = {row.delta for row in held.collect()}
        return bases[-1:], [name for name in deltas if name not in merged]

    def _rows(self, spark: SparkSession, bases: list[str], deltas: list[str]) -> DataFrame:
        paths = [self._folder(BASE, name) for name in bases] + [self._folder(DELTA, name) for name in deltas]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return self.reduce(spark.read.schema(self.schema).parquet(*paths))

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged rows."""
        return self._rows(spark, *self._live(spark))

    def merge(self, rows: DataFrame, writer: str | None = None, number: int = 0, compact_every: int = 16) -> None:
        """Merge ``rows``.

        ``writer`` and ``number`` name the merge; repeating them replaces it.
        Without a writer the merge is one of its own.  A new base is written
        once ``compact_every`` deltas wait and they hold a quarter of the
        base's bytes, so the cost of rewriting stays in proportion to the input.
        """
        spark = rows.sparkSession
        name = f"{writer or uuid.uuid4().hex}-{number:012d}"
        self.reduce(rows).write.mode("overwrite").parquet(self._folder(DELTA, name))
        bases, deltas = self._live(spark)
        if len(deltas) < compact_every:
            return
        waiting = sum(stored_bytes(spark, self._folder(DELTA, delta)) for delta in deltas)
        if bases and 4 * waiting < stored_bytes(spark, self._folder(BASE, bases[-1])):
            return
        self._compact(spark, bases, deltas)

    def _compact(self, spark: SparkSession, bases: list[str], deltas: list[str]) -> None:
        held = [(delta,) for delta in deltas]
        if bases:
            before = spark.read.schema(HELD_SCHEMA).parquet(self._folder(HELD, bases[-1]))
            held += [(row.delta,) for row in before.collect()]
        count = int(bases[-1].split("-")[0]) + 1 if bases else 0
        name = f"{count:012d}-{uuid.uuid4().hex}"
        self._rows(spark, bases, deltas).write.parquet(self._folder(BASE, name))
        spark.createDataFrame(held, HELD_SCHEMA).coalesce(1).write.parquet(self._folder(HELD, name))
