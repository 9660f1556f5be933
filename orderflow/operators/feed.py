"""Reports over the raw channel feed (``order_wire``): redeliveries, channel
depth, traffic, hot keys, late records, sampling and sketches.

A channel *position* is (topic, topic_part, record_offset); copies at one
position are redeliveries of one record.  All aggregations are hash
aggregations with map-side partial aggregation, so a hot key (a load-test
order may carry a large share of the traffic) is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.schema import WIRE_POSITION

RECORD_COLUMNS = ["topic", "topic_part", "record_offset", "record_ts", "key", "value"]


def read_channel(records: DataFrame, channel: str) -> DataFrame:
    """Every record of ``channel`` as delivered (value not parsed)."""
    return records.where(F.col("topic") == channel).select(
        "topic_part", "record_offset", "record_ts", "key", "value"
    )


def redelivered_records(records: DataFrame) -> DataFrame:
    """Positions delivered more than once, with the number of copies."""
    return (
        records.groupBy(*WIRE_POSITION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedupe_redeliveries(records: DataFrame) -> DataFrame:
    """Each channel position once, with all its columns (copies are equal in all of them)."""
    return records.select(*RECORD_COLUMNS).distinct()


def channel_depth(records: DataFrame) -> DataFrame:
    """Per topic: rows, distinct positions, distinct keys, null keys, first/last time."""
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("topic_part", "record_offset").alias("unique_records"),
        F.count_distinct("key").alias("keys"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )


def hourly_arrivals(records: DataFrame) -> DataFrame:
    """Per (topic, UTC hour of record time): rows, distinct positions, distinct keys."""
    return records.groupBy("topic", F.date_trunc("hour", "record_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("topic_part", "record_offset").alias("unique_records"),
        F.count_distinct("key").alias("keys"),
    )


def hot_keys_top(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` keys with the most rows, their count and share of all rows.

    One scan and one aggregation: a rollup gives the per-key counts and the
    grand total, and the total (never smaller than any key's count) sorts
    first, so taking the first ``top`` + 1 rows (each partition keeps its
    own best before the merge) yields the total and the top keys together.
    """
    counted = records.rollup("key").agg(
        F.count(F.lit(1)).alias("records"), F.grouping("key").alias("_total")
    )
    ranked_rows = (
        counted.where((F.col("_total") == 1) | F.col("key").isNotNull())
        .orderBy(F.col("records").desc(), F.col("_total").desc(), F.col("key").asc())
        .limit(top + 1)
    )
    everything = Window.partitionBy()
    with_total = ranked_rows.withColumn(
        "_all", F.max(F.when(F.col("_total") == 1, F.col("records"))).over(everything)
    ).where(F.col("_total") == 0)
    order = Window.orderBy(F.col("records").desc(), F.col("key").asc())
    return with_total.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "key",
        "records",
        (F.col("records") / F.col("_all")).alias("share"),
    ).where(F.col("rank") <= top)


def late_arrivals(records: DataFrame, lag_seconds: int = 3600, block: int = 100_000) -> DataFrame:
    """Records whose time lies more than ``lag_seconds`` behind the latest time
    of earlier offsets in the same topic partition.

    A running maximum over a whole partition would put a topic partition in
    one task.  Instead offsets are cut into blocks of ``block`` offsets: the
    running maximum runs within a block, and the maximum of all earlier
    blocks comes from a small per-block summary, so no window holds more
    than ``block`` rows.
    """
    blk = F.floor(F.col("record_offset") / F.lit(block))
    part = ["topic", "topic_part"]
    with_block = records.select(*WIRE_POSITION, "record_ts", blk.alias("_blk"))
    summary = with_block.groupBy(*part, "_blk").agg(F.max("record_ts").alias("_blk_max"))
    before_blocks = summary.select(
        *part,
        "_blk",
        F.max("_blk_max")
        .over(Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    in_block = Window.partitionBy(*part, "_blk").orderBy("record_offset")
    within = with_block.select(
        "*",
        F.max("record_ts").over(in_block.rowsBetween(Window.unboundedPreceding, -1)).alias("_run"),
        F.lag("record_offset").over(in_block).alias("_previous"),
    ).where(F.col("_previous").isNull() | (F.col("_previous") != F.col("record_offset")))
    prior = within.join(before_blocks, [*part, "_blk"]).withColumn(
        "_prior", F.greatest("_run", "_before")
    )
    lateness = F.unix_micros(F.col("_prior")) - F.unix_micros(F.col("record_ts"))
    return prior.where(lateness > F.lit(int(lag_seconds) * 1_000_000).cast("bigint")).select(
        *WIRE_POSITION, "record_ts", lateness.alias("lateness_us")
    )


def sample_feed(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each channel position with probability ``fraction``.

    Drawn by a seeded hash of the position, so the same records give the same
    sample however they are stored; copies of a position are drawn together.
    """
    parts = 1_000_000
    drawn = F.pmod(F.xxhash64(F.lit(seed), *WIRE_POSITION), F.lit(parts))
    return records.where(drawn < round(fraction * parts)).select(*RECORD_COLUMNS)


def records_after(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Rows beyond the committed offset of their topic partition, plus all rows
    of partitions without a committed position.

    ``committed`` holds one row per (topic, topic_part) with ``offset``; it has
    one row per channel partition, so it is broadcast.
    """
    positions = F.broadcast(committed.select("topic", "topic_part", F.col("offset").alias("_committed")))
    joined = records.join(positions, ["topic", "topic_part"], "left")
    return joined.where(
        F.col("_committed").isNull() | (F.col("record_offset") > F.col("_committed"))
    ).select(*RECORD_COLUMNS)


def heavy_hitter_keys_approx(records: DataFrame, top: int = 10, support: float = 0.005) -> DataFrame:
    """Most frequent keys with bounded memory.

    Candidates come from Spark's frequent-items sketch (every key above
    ``support`` of the rows is a candidate, at most about 1/``support`` of
    them); the candidates, a set of proven small size, are broadcast and
    counted exactly in one pass, which also counts all keyed rows.  Keys below
    half a percent of the rows are not reported.
    """
    keyed = records.where(F.col("key").isNotNull()).select("key")
    candidates = keyed.stat.freqItems(["key"], support).select(F.explode("key_freqItems").alias("_cand"))
    marked = keyed.join(F.broadcast(candidates), F.col("key") == F.col("_cand"), "left")
    counted = marked.groupBy("_cand").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    with_total = counted.withColumn("_all", F.sum("n").over(everything))
    hits = with_total.where(F.col("_cand").isNotNull() & (F.col("n") >= F.col("_all") * 0.005))
    order = Window.orderBy(F.col("n").desc(), F.col("_cand").asc())
    return (
        hits.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("rank", F.col("_cand").alias("key"), F.col("n").alias("est_records"))
    )


def distinct_orders_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null keys per (topic, UTC day of record time)."""
    return records.groupBy("topic", F.to_date("record_ts").alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys")
    )
