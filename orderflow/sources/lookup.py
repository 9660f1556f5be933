"""A lookup of order ids beside the files of a channel table.

For every record the lookup holds its position and file under the record's key
and under the id in its document.  It is dealt to buckets of ids and sorted in
them, so a search reads a small part of it and then only the files that hold a
wanted id.  Channel files never change once written: new files extend the
lookup, and files that are gone are passed over.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import codec
from orderflow.schema import ORDER_WIRE, WIRE_POSITION
from orderflow.sources.versions import committed

BUCKETS = 64
PLACES = "id string, file string, topic string, topic_part int, record_offset long, bucket int"
FILES = "file string"


def _bucket(id_: Column) -> Column:
    return F.pmod(F.xxhash64(id_), F.lit(BUCKETS)).cast("int")


def _indexed(spark: SparkSession, lookup: str) -> set[str]:
    if not committed(spark, f"{lookup}/files"):
        return set()
    return {row["file"] for row in spark.read.schema(FILES).parquet(f"{lookup}/files").collect()}


def extend_lookup(records: DataFrame, lookup: str) -> int:
    """Add the files of ``records`` that the lookup does not know yet; returns their number.

    A file counts as known once all its places are written, so a run that
    fails is made good by the next one; places written twice do no harm.
    """
    spark = records.sparkSession
    new = sorted(set(records.inputFiles()) - _indexed(spark, lookup))
    if not new:
        return 0
    rows = spark.read.schema(ORDER_WIRE).parquet(*map(unquote, new)).withColumn("file", F.input_file_name())
    found = F.col(f"{codec.DECODED}.order.id")
    decodes = F.col(f"{codec.DECODED}.reason").isNull()
    ids = F.array_distinct(F.array("key", F.when(decodes, found)))
    places = codec.decode_records(rows).select(F.explode(ids).alias("id"), "file", *WIRE_POSITION).where(F.col("id").isNotNull())
    places = places.withColumn("bucket", _bucket(F.col("id"))).hint("rebalance", "bucket").sortWithinPartitions("bucket", "id")
    places.write.mode("append").partitionBy("bucket").parquet(f"{lookup}/places")
    spark.createDataFrame([(name,) for name in new], FILES).coalesce(1).write.mode("append").parquet(f"{lookup}/files")
    return len(new)


def find_records(records: DataFrame, lookup: str, ids: list[str]) -> DataFrame:
    """Records of the table that belong to the wanted ids, as ``wanted_id`` and the record's columns.

    A record belongs to an id that its key or its document names.  Copies of a
    record count once.  Only files that hold a wanted id are read.
    """
    spark = records.sparkSession
    places = spark.read.schema(PLACES).parquet(f"{lookup}/places")
    buckets = [row[0] for row in spark.createDataFrame([(i,) for i in ids], "id string").select(_bucket(F.col("id"))).distinct().collect()]
    places = places.where(F.col("bucket").isin(buckets) & F.col("id").isin(ids))
    present = set(records.inputFiles())
    files = [row["file"] for row in places.select("file").distinct().collect() if row["file"] in present]
    wanted = places.select(F.col("id").alias("wanted_id"), *WIRE_POSITION).distinct()
    held = spark.read.schema(ORDER_WIRE).parquet(*map(unquote, files)) if files else spark.createDataFrame([], ORDER_WIRE)
    return wanted.join(held, WIRE_POSITION).dropDuplicates(["wanted_id", *WIRE_POSITION]).select("wanted_id", *ORDER_WIRE.names)
