"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    What follows starts from the files: it survives lost executors, computes
    nothing twice, and its plan knows the real size of the table.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_in_buckets(df: DataFrame, key: str, count: int, name: str) -> DataFrame:
    """Like :func:`stored`, with the rows dealt to ``count`` buckets by ``key``.

    A join on ``key`` then reads these rows where they are and moves only the
    other side.  The table needs a name in the catalog while it is written
    and opened; the files stay when that is dropped.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    table = f"{name}_{uuid.uuid4().hex}"
    df.write.bucketBy(count, key).saveAsTable(table, format="parquet", path=folder)
    rows = spark.table(table)
    rows.schema  # opens the table
    spark.sql(f"DROP TABLE {table}")
    return rows


def stored_in_order(df: DataFrame, order: list[Column], keep: list[str], name: str) -> DataFrame:
    """Store the columns ``keep`` of all rows, sorted, with their places.

    ``_part`` numbers the parts of the sorted table and ``_row`` the rows of a
    part, both from 0, so many rows with one key spread over several parts.
    """
    place = F.monotonically_increasing_id()
    ordered = df.orderBy(*order).select(*keep, F.shiftright(place, 33).alias("_part"), place.bitwiseAND((1 << 33) - 1).alias("_row"))
    return stored(ordered, name)
