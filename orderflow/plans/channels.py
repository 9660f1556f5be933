"""Jobs that write channel folders and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from orderflow.operators import feed, stages
from orderflow.schema import KEYED_ORDER, KEYED_ORDER_COLUMNS, ORDER_WIRE
from orderflow.session import ClockLike, clock_column, configure_session, new_run_folder
from orderflow.sources.channels import append_channel, read_channel_folder
from orderflow.sources.tables import channel_docs, read_table
from orderflow.sources.versions import complete_versions, stored_bytes, version_path, write_version


def write_channel(spark: SparkSession, folder: str, channel: str = "orders", out: str | None = None) -> DataFrame:
    """Append the typed orders of ``channel`` to a channel folder (partitioned by
    key) and return the rows read back."""
    configure_session(spark)
    path = out or f"{new_run_folder(spark, 'channel')}/{channel}"
    append_channel(channel_docs(spark, folder, channel).select(*KEYED_ORDER_COLUMNS), path)
    return read_channel_folder(spark, path, KEYED_ORDER)


def export_partitioned_by_date(
    spark: SparkSession, folder: str, clock: ClockLike = None, out: str | None = None
) -> DataFrame:
    """Write completed orders of a lifecycle run partitioned by UTC order day.

    Dynamic partition overwrite replaces only the days this run writes, so
    rerunning it for the same input replaces, not duplicates, them.
    """
    configure_session(spark)
    path = out or f"{new_run_folder(spark, 'export')}/completed_by_day"
    completed = stages.run_lifecycle(channel_docs(spark, folder, "orders"), clock_column(clock, spark))
    (
        completed.withColumn("day", F.to_date("orderDate"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    schema = StructType([*KEYED_ORDER.fields, StructField("day", DateType())])
    return spark.read.schema(schema).parquet(path).select("day", *KEYED_ORDER_COLUMNS)


def compact_folder(
    spark: SparkSession,
    source: str,
    target: str,
    schema: StructType = ORDER_WIRE,
    partition_by: str | None = None,
    target_file_bytes: int = 128 << 20,
) -> DataFrame:
    """Rewrite a folder of many small files, whose rows have ``schema``, into few
    large ones, as the next version under ``target``.

    Readers that use ``read_compacted`` switch to the new version in one step,
    once it is complete.  Channels written by key keep their layout with
    ``partition_by="part"``; other folders get as many files of about
    ``target_file_bytes`` as their size on storage needs.
    """
    versions = complete_versions(spark, target)
    folder = version_path(target, versions[-1] + 1 if versions else 0)
    if partition_by:
        rows = spark.read.schema(_with_partition(schema, partition_by)).parquet(source)
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        files = max(1, -(-stored_bytes(spark, source) // target_file_bytes))
        writer = spark.read.schema(schema).parquet(source).repartition(files).write
    writer.mode("overwrite").parquet(folder)
    return read_compacted(spark, target, schema, partition_by)


def _with_partition(schema: StructType, name: str) -> StructType:
    return StructType([*schema.fields, StructField(name, IntegerType())])


def read_compacted(
    spark: SparkSession, target: str, schema: StructType = ORDER_WIRE, partition_by: str | None = None
) -> DataFrame:
    """The latest complete version written by ``compact_folder``."""
    full = _with_partition(schema, partition_by) if partition_by else schema
    latest = version_path(target, complete_versions(spark, target)[-1])
    return spark.read.schema(full).parquet(latest).select(*schema.names)


COMMITTED = StructType(
    [
        StructField("topic", StringType()),
        StructField("topic_part", IntegerType()),
        StructField("offset", LongType()),
    ]
)


def read_committed(spark: SparkSession, commits: str) -> DataFrame:
    """The latest committed positions (one row per channel partition)."""
    versions = complete_versions(spark, commits, "commit")
    if not versions:
        return spark.createDataFrame([], COMMITTED)
    return spark.read.schema(COMMITTED).parquet(version_path(commits, versions[-1], "commit"))


def commit_positions(positions: DataFrame, commits: str, version: int) -> None:
    """Record committed positions as commit ``version`` of the log ``commits``."""
    write_version(positions.select("topic", "topic_part", "offset"), commits, version, "commit")


def resume_feed(spark: SparkSession, folder: str, commits: str, out: str) -> DataFrame:
    """Process the records beyond the committed positions, then commit.

    Reads the latest committed positions from the commit log ``commits``,
    writes every record beyond them (all records of partitions without a
    position, redeliveries included) to ``out``, and only then commits, as
    the next version of the log, the greatest offset reached per partition.
    A failure before the commit leaves the old positions, so the next run
    reads the same records again.  Returns the records written.
    """
    configure_session(spark)
    committed = read_committed(spark, commits)
    records = read_table(spark, folder, "order_wire")
    feed.records_after(records, committed).write.mode("overwrite").parquet(out)
    written = spark.read.schema(ORDER_WIRE).parquet(out)
    reached = written.groupBy("topic", "topic_part").agg(F.max("record_offset").alias("offset"))
    new_positions = (
        committed.unionByName(reached).groupBy("topic", "topic_part").agg(F.max("offset").alias("offset"))
    )
    versions = complete_versions(spark, commits, "commit")
    commit_positions(new_positions, commits, versions[-1] + 1 if versions else 0)
    return written
