"""Streaming jobs over the channel feed: decoding with quarantine,
rejections, redelivery removal, hourly counts and the status table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from orderflow.operators import codec, feed_lifecycle, status
from orderflow.schema import KEYED_ORDER, KEYED_ORDER_COLUMNS, ORDER_FIELDS, WIRE_POSITION
from orderflow.session import use_disk_state_store
from orderflow.sources.status_table import merge_into_status_table
from orderflow.streaming.runner import query_id, with_trigger

KIND = "kind"
DECODED = "decoded"
QUARANTINED = "quarantined"

INGEST_SCHEMA = StructType(
    [
        *KEYED_ORDER.fields,
        StructField("reason", StringType()),
        StructField("value", StringType()),
        StructField(KIND, StringType()),
    ]
)


def _file_sink(df: DataFrame, out: str, checkpoint: str, partition_by: list[str] | None = None, available_now=True):
    writer = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer.outputMode("append"), available_now).start()


def start_ingest_quarantine(records: DataFrame, out: str, checkpoint: str, available_now=True) -> StreamingQuery:
    """Decode a record stream; ``kind=decoded`` rows are typed orders and
    ``kind=quarantined`` rows keep key, raw value and reason."""
    decoded = codec.decode_records(records)
    d = F.col(codec.DECODED)
    ok = d["reason"].isNull()
    rows = decoded.select(
        "key",
        *[d["order"][f].alias(f) for f in ORDER_FIELDS],
        d["reason"].alias("reason"),
        F.when(~ok, F.col("value")).alias("value"),
        F.when(ok, F.lit(DECODED)).otherwise(F.lit(QUARANTINED)).alias(KIND),
    )
    return _file_sink(rows, out, checkpoint, [KIND], available_now)


def read_ingested(spark: SparkSession, out: str, kind: str) -> DataFrame:
    rows = spark.read.schema(INGEST_SCHEMA).parquet(out).where(F.col(KIND) == kind)
    if kind == DECODED:
        return rows.select(*KEYED_ORDER_COLUMNS)
    return rows.select("key", "reason", "value")


def start_rejections(records: DataFrame, out: str, checkpoint: str, clock: Column, available_now=True) -> StreamingQuery:
    """Continuously list the records that do not complete, with stage and reason."""
    outcomes = feed_lifecycle.feed_outcomes(records, clock)
    rows = feed_lifecycle.feed_rejections(outcomes, extra=["topic_part", "record_offset"])
    return _file_sink(rows, out, checkpoint, None, available_now)


def start_dedupe(records: DataFrame, out: str, checkpoint: str, available_now=True) -> StreamingQuery:
    """Drop redelivered records, keeping each channel position once.

    The state holds the positions seen so far (no watermark: copies may
    arrive arbitrarily far apart), checkpointed across restarts; it grows
    with the feed, so it lives in RocksDB (see ``use_disk_state_store``).
    """
    use_disk_state_store(records.sparkSession)
    rows = records.dropDuplicates(WIRE_POSITION).select(
        "topic", "topic_part", "record_offset", "record_ts", "key", "value"
    )
    return _file_sink(rows, out, checkpoint, None, available_now)


HOURLY_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("hour", TimestampType()),
        StructField("records", LongType()),
        StructField("batch", LongType()),
    ]
)


def start_hourly_arrivals(
    records: DataFrame, out: str, checkpoint: str, delay: str = "7 days", available_now=True
) -> StreamingQuery:
    """Records per (topic, hour of record time) with a watermark of ``delay``.

    Runs in update mode: each micro-batch writes the windows it changed
    under ``batch=<id>`` (a replayed batch overwrites its own folder).  A
    window's count only grows, so its final value is its greatest written
    count.  Rows behind the watermark are dropped by Spark.
    """
    use_disk_state_store(records.sparkSession)
    counts = (
        records.withWatermark("record_ts", delay)
        .groupBy("topic", F.window("record_ts", "1 hour"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("topic", F.col("window.start").alias("hour"), "records")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


def read_hourly_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return (
        spark.read.schema(HOURLY_SCHEMA)
        .parquet(out)
        .groupBy("topic", "hour")
        .agg(F.max("records").alias("records"))
    )


def start_status(records: DataFrame, table: str, checkpoint: str, available_now=True) -> StreamingQuery:
    """Keep the status table current from a record stream.

    Each micro-batch decodes its records and merges them into the status
    table under the query's id and the batch id.  The merge is a per-id
    maximum, so the query needs no state store, and a replayed batch replaces
    its own merge.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = query_id(batch.sparkSession, checkpoint)
        merge_into_status_table(table, status.decoded_status_candidates(batch), writer, batch_id)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()
