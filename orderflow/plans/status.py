"""Keeping the per-order status table and history, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import status, status_history
from orderflow.session import configure_session, new_run_folder
from orderflow.sources.status_table import merge_into_history, merge_into_status_table, read_history, read_status_table
from orderflow.sources.tables import read_table


def order_status_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge every channel's decodable records into a status table keyed by id
    and return the table as read back."""
    configure_session(spark)
    table = table or f"{new_run_folder(spark, 'status')}/order_status"
    records = read_table(spark, folder, "order_wire")
    merge_into_status_table(table, status.decoded_status_candidates(records))
    return read_status_table(spark, table)


def order_status_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge every channel's decodable records into a history of order statuses
    and return its validity periods as read back.

    Late records correct the periods already written; merging records in any
    split or order, or twice, gives the same periods.
    """
    configure_session(spark)
    table = table or f"{new_run_folder(spark, 'status-history')}/order_status_history"
    merge_into_history(table, status.decoded_status_candidates(read_table(spark, folder, "order_wire")))
    return read_history(spark, table)


def channel_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders standing in each channel at the end of every day."""
    configure_session(spark)
    return status_history.daily_backlog(status.decoded_status_candidates(read_table(spark, folder, "order_wire")))
