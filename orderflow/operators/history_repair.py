"""The cheapest repair of order histories.

A history is in order when it runs through the lifecycle from its first state,
round after round for orders sent again, and ends with the state that the
order's channel stands for.  Entries can be deleted, inserted or given another
state, each for the same cost.  What may follow depends only on the last state,
so a running list of the best repair up to each state is enough: it is folded
over the entries inside the row, and no order is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.histories import LIFECYCLE_ORDER
from orderflow.schema import CHANNELS

ROUND = len(LIFECYCLE_ORDER)

BEST = "array<struct<cost:int,edits:string>>"
"""Cheapest repair that ends before the first state (place 0) or with the state at each place."""


def _inserted(start: int, end: int) -> int | None:
    """Entries to insert to get from one place in the lifecycle to another."""
    if start == end:
        return 0
    if end == 0:
        return None
    return end - start if start < end else end + ROUND - start


def _best(ways: list[tuple[Column, int | Column, str | Column]]) -> Column:
    """The cheapest of some repairs, each with a further cost and edits; of several the first by its letters."""
    return F.array_min(
        F.array(*[F.struct((way["cost"] + cost).alias("cost"), F.concat(way["edits"], F.lit(edits)).alias("edits")) for way, cost, edits in ways])
    )


def _with_insertions(best: Column, places: list[int]) -> Column:
    ways = [[(best[places.index(start)], gap, "I" * gap) for start in places if (gap := _inserted(start, end)) is not None] for end in range(ROUND + 1)]
    return F.array(*[_best(found) for found in ways]).cast(BEST)


def _after_entry(best: Column, state: Column) -> Column:
    """Repairs after one more entry, which is kept (K), changed (C) or deleted (D)."""

    def taken(start: int) -> tuple[Column, Column, Column]:
        same = F.coalesce(state == LIFECYCLE_ORDER[start % ROUND], F.lit(False))
        return best[start], F.when(same, 0).otherwise(1), F.when(same, "K").otherwise("C")

    before = [[], [0, ROUND], *([place - 1] for place in range(2, ROUND + 1))]
    moved = F.array(*[_best([(best[end], 1, "D"), *map(taken, starts)]) for end, starts in enumerate(before)])
    # A list of one keeps Spark from computing the moves anew for each use.
    return F.transform(F.array(moved), lambda found: _with_insertions(found, [*range(ROUND + 1)]))[0]


def repair_histories(docs: DataFrame) -> DataFrame:
    """Orders whose history is not in order, with the cheapest repair.

    ``edits`` has a letter for every entry of the old history (K kept, C
    changed, D deleted) and an I for every inserted one; ``repaired`` lists the
    states afterwards.  A null history counts as empty, a null entry as one
    without state.
    """
    states = F.coalesce(F.transform("trackings", lambda entry: entry["state"]), F.array().cast("array<string>"))
    last = F.array_position(F.array(*map(F.lit, CHANNELS)), F.col("channel")).cast("int")
    lifecycle = F.array(*map(F.lit, LIFECYCLE_ORDER))
    size = F.size("states")
    in_order = F.forall(
        F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0))),
        lambda i: F.coalesce(F.get("states", i) == F.get(lifecycle, i % ROUND), F.lit(False)),
    )
    ends = F.pmod(size - 1, F.lit(ROUND)) == F.col("last") - 1
    nothing = F.array(F.struct(F.lit(0).alias("cost"), F.lit("").alias("edits")))
    best = F.aggregate("states", _with_insertions(nothing, [0]), _after_entry)
    length = F.length(F.translate("best.edits", "D", ""))
    return (
        docs.select("channel", "key", "id", states.alias("states"), last.alias("last"))
        .where((F.col("last") > 0) & ~(in_order & ends))
        .withColumn("best", F.element_at(best, F.col("last") + 1))
        .select(
            "channel",
            "key",
            "id",
            F.col("best.cost").alias("cost"),
            F.col("best.edits").alias("edits"),
            F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.get(lifecycle, i % ROUND)).alias("repaired"),
        )
    )
