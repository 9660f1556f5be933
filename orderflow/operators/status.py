"""The per-order status table: one current row per order id.

The current record of an order is the greatest by (record time, channel in
lifecycle order, topic partition, record offset).  Taking a maximum is
associative, commutative and idempotent, so merging records in any split,
order or repetition (redeliveries, replays, late records) gives the same
table; it is computed as a hash aggregation whose partial step runs before
the shuffle, so a hot order id is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from orderflow.functions.history import last_state
from orderflow.operators import codec
from orderflow.schema import AMOUNT, CHANNELS, WIRE_POSITION

CURRENT = "_current"

# What the status table stores: the id and the whole comparable record, so
# that later merges keep the exact tie-breaking order.
STORED_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField(
            CURRENT,
            StructType(
                [
                    StructField("record_ts", TimestampType()),
                    StructField("channel_rank", IntegerType()),
                    StructField("topic_part", IntegerType()),
                    StructField("record_offset", LongType()),
                    StructField("topic", StringType()),
                    StructField("amount", AMOUNT),
                    StructField("entries", IntegerType()),
                    StructField("last_state", StringType()),
                ]
            ),
        ),
    ]
)


def status_candidates(orders: DataFrame) -> DataFrame:
    """Decoded records (position columns plus typed order) as ``id`` and a
    comparable ``_current`` struct (ordering fields first)."""
    rank = F.array_position(F.array(*[F.lit(c) for c in CHANNELS]), F.col("topic"))
    current = F.struct(
        F.col("record_ts").alias("record_ts"),
        rank.cast("int").alias("channel_rank"),
        F.col("topic_part").alias("topic_part"),
        F.col("record_offset").alias("record_offset"),
        F.col("topic").alias("topic"),
        F.col("amount").alias("amount"),
        F.when(F.col("trackings").isNotNull(), F.size("trackings")).cast("int").alias("entries"),
        last_state(F.col("trackings")).alias("last_state"),
    )
    return orders.where(F.col("id").isNotNull()).select("id", current.alias(CURRENT))


def reduce_status(candidates: DataFrame) -> DataFrame:
    """Keep the greatest candidate per id."""
    return candidates.groupBy("id").agg(F.max(CURRENT).alias(CURRENT))


def status_rows(reduced: DataFrame) -> DataFrame:
    c = F.col(CURRENT)
    return reduced.select(
        "id",
        c["topic"].alias("topic"),
        c["record_offset"].alias("record_offset"),
        c["record_ts"].alias("record_ts"),
        c["amount"].alias("amount"),
        c["entries"].alias("entries"),
        c["last_state"].alias("last_state"),
    )


def decoded_status_candidates(records: DataFrame) -> DataFrame:
    """Status candidates of the decodable records (redeliveries are harmless:
    a repeated record cannot change a maximum)."""
    decoded = codec.decode_records(records)
    orders = codec.decoded_orders(decoded, extra=[*WIRE_POSITION, "record_ts"])
    return status_candidates(orders)
