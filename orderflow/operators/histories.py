"""Reports over order histories (``trackings``): flattening, state counts,
transitions, restarts, ordering problems and stage latency.

History order is array position.  Everything here is a ``posexplode`` (or a
higher-order function) followed by an aggregation with map-side partial
aggregation, so a hot order or channel is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.history import last_state

# Expected lifecycle order of a history (then REQUESTED may start again).
LIFECYCLE_ORDER = (
    "REQUESTED",
    "VALIDATED",
    "LOW_FRAUD",
    "APPROVED",
    "SHIPMENT_PREPARED",
    "SHIPMENT_DISPATCHED",
    "SHIPMENT_DELIVERED",
)


def history_entries(df: DataFrame, keep: tuple[str, ...] = ("channel", "key", "id")) -> DataFrame:
    """One row per history element with its 0-based position (null elements kept)."""
    keep = tuple(c for c in keep if c in df.columns)
    return df.select(*keep, F.posexplode("trackings").alias("position", "e")).select(
        *keep,
        F.col("position").cast("int"),
        F.col("e.orderId").alias("order_id"),
        F.col("e.time").alias("time"),
        F.col("e.state").alias("state"),
    )


def _count_distinct_per_row(values):
    """(value, occurrences) for each distinct value of an array, nulls included."""
    return F.transform(
        F.array_distinct(values),
        lambda v: F.struct(
            v.alias("v"), F.size(F.filter(values, lambda x: x.eqNullSafe(v))).alias("n")
        ),
    )


def state_counts(docs: DataFrame) -> DataFrame:
    """Entries per (channel, state) over non-null elements, and rows having one.

    Each row contributes one (state, count) pair per distinct state, so the
    shuffle carries at most one record per row and state, pre-aggregated.
    """
    states = F.transform(F.filter("trackings", lambda e: e.isNotNull()), lambda e: e["state"])
    return (
        docs.select("channel", F.explode(_count_distinct_per_row(states)).alias("c"))
        .groupBy("channel", F.col("c.v").alias("state"))
        .agg(F.sum("c.n").alias("entries"), F.count(F.lit(1)).alias("orders"))
    )


def consecutive_pairs(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """(i, i+1) element pairs of each history, as columns ``a``/``b`` with ``pos`` = i+1."""
    t = F.col("trackings")
    return df.where(F.size(t) >= 2).select(*keep, F.explode(_pairs(t)).alias("p")).select(
        *keep, F.col("p.pos").alias("pos"), F.col("p.a").alias("a"), F.col("p.b").alias("b")
    )


def _pairs(t):
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(t) - 1, F.lit(1))),
        lambda i: F.struct(i.alias("pos"), F.get(t, i - 1).alias("a"), F.get(t, i).alias("b")),
    )


def state_transitions(docs: DataFrame) -> DataFrame:
    """Counts of consecutive (from_state, to_state) pairs, both elements non-null,
    and the number of rows containing each pair."""
    t = F.col("trackings")
    pairs = F.transform(
        F.filter(_pairs(t), lambda p: (F.size(t) >= 2) & p["a"].isNotNull() & p["b"].isNotNull()),
        lambda p: F.struct(p["a"]["state"].alias("from_state"), p["b"]["state"].alias("to_state")),
    )
    return (
        docs.select(F.explode(_count_distinct_per_row(pairs)).alias("c"))
        .groupBy(F.col("c.v.from_state").alias("from_state"), F.col("c.v.to_state").alias("to_state"))
        .agg(F.sum("c.n").alias("transitions"), F.count(F.lit(1)).alias("orders"))
    )


def resubmitted_orders(docs: DataFrame) -> DataFrame:
    """Rows whose history holds REQUESTED at two or more positions."""
    t = F.col("trackings")
    requests = F.size(F.filter(t, lambda e: e.isNotNull() & (e["state"] == F.lit("REQUESTED"))))
    return (
        docs.select(
            "channel",
            "key",
            "id",
            requests.cast("int").alias("requests"),
            F.size(t).cast("int").alias("entries"),
            last_state(t).alias("last_state"),
        )
        .where(F.col("requests") >= 2)
    )


def _next_expected(state):
    order = F.array(*[F.lit(s) for s in LIFECYCLE_ORDER])
    idx = F.array_position(order, state)  # 0 when not found
    n = len(LIFECYCLE_ORDER)
    return F.when(idx == 0, F.lit(None)).otherwise(F.element_at(order, ((idx % n) + 1).cast("int")))


def out_of_order_histories(docs: DataFrame) -> DataFrame:
    """Rows whose history breaks the lifecycle order (STATE_ORDER) or whose
    entry times run backwards (TIME_ORDER), with the first offending position."""
    t = F.col("trackings")
    idx = F.sequence(F.lit(1), F.greatest(F.size(t) - 1, F.lit(1)))

    def first_pos(pred):
        hits = F.filter(idx, lambda i: (F.size(t) >= 2) & pred(F.get(t, i - 1), F.get(t, i)))
        return F.get(hits, 0)

    state_break = first_pos(
        lambda a, b: a.isNotNull()
        & b.isNotNull()
        & F.coalesce(~(b["state"] == _next_expected(a["state"])), F.lit(True))
    )
    time_break = first_pos(
        lambda a, b: a.isNotNull() & b.isNotNull() & (b["time"] < a["time"])
    )
    problems = F.array(
        F.struct(F.lit("STATE_ORDER").alias("problem"), state_break.alias("position")),
        F.struct(F.lit("TIME_ORDER").alias("problem"), time_break.alias("position")),
    )
    return (
        docs.select("channel", "key", "id", F.explode(problems).alias("p"))
        .where(F.col("p.position").isNotNull())
        .select("channel", "key", "id", F.col("p.problem").alias("problem"), F.col("p.position").cast("int").alias("position"))
    )


def stage_latency(docs: DataFrame) -> DataFrame:
    """Seconds between consecutive entries whose states are adjacent in the
    lifecycle order, per transition: count, mean, min, max (negatives kept)."""
    pairs = consecutive_pairs(docs.select("trackings"), ())
    a, b = F.col("a"), F.col("b")
    adjacent = F.array(
        *[F.struct(F.lit(x).alias("f"), F.lit(y).alias("t")) for x, y in zip(LIFECYCLE_ORDER, LIFECYCLE_ORDER[1:])]
    )
    usable = (
        a.isNotNull()
        & b.isNotNull()
        & a["time"].isNotNull()
        & b["time"].isNotNull()
        & F.array_contains(adjacent, F.struct(a["state"].alias("f"), b["state"].alias("t")))
    )
    micros = F.unix_micros(b["time"]) - F.unix_micros(a["time"])
    return (
        pairs.where(usable)
        .select(a["state"].alias("from_state"), b["state"].alias("to_state"), micros.alias("us"))
        .groupBy("from_state", "to_state")
        .agg(
            F.count(F.lit(1)).alias("transitions"),
            (F.avg("us") / 1e6).alias("mean_s"),
            (F.min("us") / 1e6).alias("min_s"),
            (F.max("us") / 1e6).alias("max_s"),
        )
    )

