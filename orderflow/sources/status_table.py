"""The status table and the status history on storage (see ``merged_table``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import status, status_history
from orderflow.sources.merged_table import MergedTable
from orderflow.sources.versions import complete_versions, version_path, write_version


def status_table(path: str) -> MergedTable:
    """One row per order id: its latest record."""
    return MergedTable(path, status.STORED_SCHEMA, status.reduce_status)


def merge_into_status_table(
    table: str, candidates: DataFrame, writer: str | None = None, number: int = 0, compact_every: int = 16
) -> None:
    """Merge status candidates into ``table`` (see :meth:`MergedTable.merge`)."""
    status_table(table).merge(candidates.select("id", status.CURRENT), writer, number, compact_every)


def read_status_table(spark: SparkSession, table: str) -> DataFrame:
    """The current status rows: one per order id."""
    return status.status_rows(status_table(table).read(spark))


def merge_into_history(table: str, candidates: DataFrame, writer: str | None = None, number: int = 0) -> None:
    """Merge records into the history at ``table`` and write its periods anew.

    The moments of all records are kept, because a late record may split a
    period already written.  Readers see the new periods once they are
    complete, and the old ones until then.
    """
    moments = MergedTable(f"{table}/moments", status.STORED_SCHEMA, status_history.reduce_moments)
    moments.merge(candidates.select("id", status.CURRENT), writer, number)
    spark = candidates.sparkSession
    versions = complete_versions(spark, f"{table}/periods")
    periods = status_history.periods(moments.read(spark))
    write_version(periods, f"{table}/periods", versions[-1] + 1 if versions else 0)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The latest complete periods of the history at ``table``."""
    latest = complete_versions(spark, f"{table}/periods")[-1]
    return spark.read.schema(status_history.PERIODS).parquet(version_path(f"{table}/periods", latest))
