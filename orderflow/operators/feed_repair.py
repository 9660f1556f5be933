"""What stands in the way of the feed, and moving it to other partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.codec import encode_order, with_exact_names
from orderflow.functions.partitioner import key_partition
from orderflow.operators import stages
from orderflow.operators.codec import DECODED, decode_records
from orderflow.operators.feed_lifecycle import INGEST, OUTCOME
from orderflow.schema import ORDER_FIELDS, WIRE_POSITION

PART = ["topic", "topic_part"]


def fatal_records(outcomes: DataFrame) -> DataFrame:
    """Position, key and reason of records on which a stage fails instead of dropping them."""
    reason = F.col(stages.REASON)
    fatal = (F.col(stages.STAGE) == INGEST) | reason.isin(stages.MISSING_TRACKINGS, stages.MISSING_PAYMENTS)
    return outcomes.where(fatal).select(*WIRE_POSITION, "key", reason.alias("reason")).distinct()


def blocked_partitions(records: DataFrame, fatal: DataFrame) -> DataFrame:
    """The first fatal record of every partition that has one, how many fatal
    records the partition holds, and how many records wait behind the first."""
    first = fatal.groupBy(*PART).agg(
        F.min(F.struct("record_offset", "key", "reason")).alias("_first"), F.count(F.lit(1)).alias("fatal")
    )
    first = first.select(*PART, "_first.*", "fatal")
    # One row per partition of a channel, so small enough for every task.
    stuck = F.broadcast(first.select(*PART, F.col("record_offset").alias("_stuck")))
    behind = records.select(*WIRE_POSITION).join(stuck, PART).where("record_offset > _stuck").distinct()
    waiting = behind.groupBy(*PART).agg(F.count(F.lit(1)).alias("waiting"))
    return first.join(waiting, PART, "left").select(
        *WIRE_POSITION, "key", "reason", "fatal", F.coalesce("waiting", F.lit(0)).cast("long").alias("waiting")
    )


def record_results(outcomes: DataFrame) -> DataFrame:
    """Each position once with its outcome, without the order itself."""
    return outcomes.select(
        "topic_part",
        "record_offset",
        "record_ts",
        "key",
        F.col(stages.STAGE).alias("stage"),
        F.col(stages.REASON).alias("reason"),
        OUTCOME,
    ).distinct()


def last_successes(results: DataFrame) -> DataFrame:
    """Per key and partition, the greatest offset of a record that completed."""
    done = results.where(F.col(OUTCOME) == "completed")
    return done.groupBy("topic_part", "key").agg(F.max("record_offset").alias("_success"))


def unresolved_rejections(results: DataFrame, successes: DataFrame) -> DataFrame:
    """Rejected records without a later success of the same key and partition.

    Both inputs should be stored tables: then Spark can split the rejected
    records of a key that is sent over and over.
    """
    rejected = results.where(F.col(OUTCOME) != "completed").drop(OUTCOME)
    later = rejected.join(successes, ["topic_part", "key"], "left")
    open_ = later.where(F.col("_success").isNull() | (F.col("_success") < F.col("record_offset")))
    return open_.select("topic_part", "record_offset", "record_ts", "key", "stage", "reason")


def repair_form(records: DataFrame) -> DataFrame:
    """Add ``repaired``: the order as wire text if only its form was at fault, else null.

    Keys that the format lacks are left out, and names of states and payment
    types are put into their exact form.  Nothing else is mended.
    """
    decoded = decode_records(records.withColumn("_mended", with_exact_names(F.col("value"))), "_mended")
    found = F.col(DECODED)
    # Unknown keys never reach the decoded order, so they need no repair of their own.
    sound = ~(found["null_payload"] | found["malformed"] | found["bad_enum"] | found["bad_value"])
    order = encode_order(*[found["order"][name] for name in ORDER_FIELDS])
    return decoded.select(*records.columns, F.when(sound, order).alias("repaired"))


def last_repaired(repaired: DataFrame) -> DataFrame:
    """Repaired records to send: per partition and key the last one, and all without a key."""
    apart = F.when(F.col("key").isNull(), F.col("record_offset"))
    latest = F.max(F.struct("record_offset", F.col("repaired").alias("value"))).alias("_last")
    sent = repaired.where(F.col("repaired").isNotNull()).groupBy("topic_part", "key", apart.alias("_apart")).agg(latest)
    return sent.select("topic_part", "_last.record_offset", "key", "_last.value")


def change_partitions(records: DataFrame, partitions: int, block: int = 100_000) -> DataFrame:
    """Every record once, with the partition its key has among ``partitions``
    and a new offset there.

    Numbering a whole partition would put it in one task.  Records are
    numbered inside blocks of ``block`` old offsets, and every block starts
    where a per-block count says that those before it end.  Records with a
    null key are spread by their old offset.
    """
    target = F.coalesce(key_partition(F.col("key"), partitions), (F.col("record_offset") % partitions).cast("int"))
    placed = records.withColumn("new_part", target).withColumn("_block", F.floor(F.col("record_offset") / block))
    group = ["topic", "new_part", "topic_part", "_block"]

    counts = placed.groupBy(*group).agg(F.count_distinct("record_offset").alias("_count"))
    before = Window.partitionBy("topic", "new_part").orderBy("topic_part", "_block")
    starts = counts.select(*group, (F.sum("_count").over(before) - F.col("_count")).alias("_start"))

    in_block = Window.partitionBy(*group).orderBy("record_offset")
    numbered = placed.select(
        "*",
        F.dense_rank().over(in_block).alias("_place"),
        F.lag("record_offset").over(in_block).alias("_previous"),
    )
    once = numbered.where(F.col("_previous").isNull() | (F.col("_previous") != F.col("record_offset")))
    return once.join(starts, group).select(
        "topic",
        F.col("topic_part").alias("old_part"),
        F.col("record_offset").alias("old_offset"),
        "record_ts",
        "key",
        "value",
        "new_part",
        (F.col("_start") + F.col("_place") - 1).cast("long").alias("new_offset"),
    )
