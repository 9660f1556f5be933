"""Reading the order tables with declared schemas (never inferred).

A table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.schema import ORDER_CHARGEBACKS, ORDER_DOCS, ORDER_HEADERS, ORDER_PAYMENTS, ORDER_WIRE

TABLES: dict[str, StructType] = {
    "order_wire": ORDER_WIRE,
    "order_docs": ORDER_DOCS,
    "order_headers": ORDER_HEADERS,
    "order_payments": ORDER_PAYMENTS,
    "order_chargebacks": ORDER_CHARGEBACKS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Batch read of one table with its declared schema."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Streaming read of one table, stored as a file or as a folder of files.

    The path is a pattern that only the table matches: a stream accepts a
    single file only as the match of a pattern.
    """
    schema = schema or TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def channel_docs(spark: SparkSession, folder: str, channel: str) -> DataFrame:
    """Typed orders waiting in ``channel`` (the channel column is dropped)."""
    return read_table(spark, folder, "order_docs").where(F.col("channel") == channel).drop("channel")


def channel_records(spark: SparkSession, folder: str, channel: str) -> DataFrame:
    """Raw keyed records of ``channel``, every delivery included."""
    return read_table(spark, folder, "order_wire").where(F.col("topic") == channel)
