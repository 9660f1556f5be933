"""Channels as Kafka topics.

A record is ``key`` and ``value`` (JSON text in the wire format).  Reading
casts Kafka's binary key and value to text and keeps the partition, offset
and timestamp under the names the feed reports use.  Writing sends ``key``
and ``value``; Kafka assigns the partition from the key, so all records of
one order stay in order within one partition.  Spark's Kafka connector
(``spark-sql-kafka``) must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(servers: str, channel: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Connector options for one channel."""
    options = {"kafka.bootstrap.servers": servers, "subscribe": channel, "startingOffsets": "earliest"}
    options.update(extra or {})
    return options


def _records(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("topic_part"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_channel(spark: SparkSession, servers: str, channel: str, streaming: bool = True, **extra: str) -> DataFrame:
    """The channel's records with the columns of ``order_wire``."""
    reader = spark.readStream if streaming else spark.read
    return _records(reader.format("kafka").options(**kafka_options(servers, channel, extra)).load())


def write_kafka_channel(
    df: DataFrame, servers: str, channel: str, checkpoint: str | None = None, available_now: bool = False
):
    """Send keyed records (``key``, ``value``) to a channel; a streaming
    DataFrame starts a query checkpointed at ``checkpoint``, which runs on or,
    with ``available_now``, sends what is there and ends."""
    options = {"kafka.bootstrap.servers": servers, "topic": channel}
    records = df.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if df.isStreaming:
        writer = records.writeStream.format("kafka").options(**options).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    records.write.format("kafka").options(**options).save()
    return None
