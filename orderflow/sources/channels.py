"""Channel folders: a channel is a folder of Parquet files.

A channel folder is laid out like a keyed topic: a record's partition is
``pmod(xxhash64(key), partitions)`` and is stored as the directory
``part=<n>``, so all records of one key land in one partition.  Batch
appends rebalance rows on the partition column first (Spark's ``rebalance``
hint): one shuffle groups each partition's rows into a few large files
instead of one small file per (task, partition), and adaptive execution
splits the shuffle partition of a hot key (one key may carry a large share
of the traffic) over several tasks and files, all in the key's directory.

Batch appends use Spark's file commit protocol (a failed job leaves no
committed files); streaming appends use the file sink, whose
``_spark_metadata`` log makes each micro-batch commit exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

PART = "part"
DEFAULT_PARTITIONS = 64


def with_channel_partition(df: DataFrame, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Add the channel partition of each record, computed from its key."""
    return df.withColumn(PART, F.pmod(F.xxhash64(F.col("key")), F.lit(partitions)).cast("int"))


def _write_channel(df: DataFrame, path: str, partitions: int, mode: str) -> None:
    keyed = with_channel_partition(df, partitions).hint("rebalance", PART)
    keyed.write.mode(mode).partitionBy(PART).parquet(path)


def append_channel(df: DataFrame, path: str, partitions: int = DEFAULT_PARTITIONS) -> None:
    """Append keyed rows to the channel folder at ``path`` (batch)."""
    _write_channel(df, path, partitions, "append")


def replace_channel(df: DataFrame, path: str, partitions: int = DEFAULT_PARTITIONS) -> None:
    """Write keyed rows as the whole channel at ``path``, so that a job run
    again replaces its output instead of doubling it."""
    _write_channel(df, path, partitions, "overwrite")


def start_channel_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partitions: int = DEFAULT_PARTITIONS,
    available_now: bool = True,
    query_name: str | None = None,
):
    """Append a streaming DataFrame to a channel folder, exactly once per batch."""
    writer = (
        with_channel_partition(df, partitions)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(PART)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_channel_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch read of a channel folder with a declared schema, partition column dropped."""
    full = StructType(list(schema.fields) + [_part_field()])
    return spark.read.schema(full).parquet(path).drop(PART)


def read_channel_folder_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Streaming read of a channel folder with a declared schema."""
    full = StructType(list(schema.fields) + [_part_field()])
    return spark.readStream.schema(full).parquet(path).drop(PART)


def _part_field() -> StructField:
    return StructField(PART, IntegerType())
