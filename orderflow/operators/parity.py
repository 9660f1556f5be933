"""Comparing what a running service wrote to its channels with what the stages make of its input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.codec import export_orders

MISSING, UNEXPECTED = "MISSING", "UNEXPECTED"


def _last_untimed(trackings: Column) -> Column:
    """The history with no time in its last entry, which every writer stamps by its own clock."""
    no_time = F.lit(None).cast("timestamp")
    return F.transform(
        trackings, lambda entry, i: F.when(i == F.size(trackings) - 1, entry.withField("time", no_time)).otherwise(entry)
    )


def channel_differences(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct records (``topic``, ``key`` and the order as wire text) that only one side has.

    Both sides hold typed orders with their ``topic``.  Nulls equal each
    other, and how often a side has a record does not matter.  Records are
    counted together in one aggregate, so copies of one collapse before
    they are shuffled.
    """
    sides = []
    for orders, is_expected in ((expected, True), (found, False)):
        records = export_orders(orders.withColumn("trackings", _last_untimed(F.col("trackings"))), extra=["topic"])
        sides.append(records.withColumn("_expected", F.lit(is_expected)))
    seen = sides[0].unionByName(sides[1]).groupBy("topic", "key", "value")
    seen = seen.agg(F.every("_expected").alias("_only_expected"), F.some("_expected").alias("_expected"))
    problem = F.when(F.col("_only_expected"), MISSING).when(~F.col("_expected"), UNEXPECTED)
    return seen.select("topic", "key", "value", problem.alias("problem")).where("problem is not null")
