"""Jobs over the flat order headers and payment lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import assemble, codec, matching, payments
from orderflow.schema import KEYED_RECORD
from orderflow.session import configure_session, new_run_folder
from orderflow.sources.channels import append_channel, read_channel_folder
from orderflow.sources.tables import read_table


def _flat(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    configure_session(spark)
    return read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_payments")


def assemble_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents built from headers and payment lines."""
    return assemble.assemble_orders(*_flat(spark, folder))


def publish_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Assemble documents and append them to the ``orders`` channel as keyed
    wire JSON; returns the records as read back from the channel."""
    headers, lines = _flat(spark, folder)
    channel = out or f"{new_run_folder(spark, 'publish')}/channels/orders"
    append_channel(codec.export_orders(assemble.assemble_orders(headers, lines)), channel)
    return read_channel_folder(spark, channel, KEYED_RECORD)


def daily_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, value and paid value per order day."""
    return payments.daily_order_volume(*_flat(spark, folder))


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment lines whose order has no header."""
    return payments.orphan_payments(*_flat(spark, folder))


def match_orphan_payments(spark: SparkSession, folder: str, window: timedelta = timedelta(days=7)) -> DataFrame:
    """Payment lines whose order has no header, each with the open order it most likely belongs to."""
    return matching.match_orphan_payments(*_flat(spark, folder), window)


def payment_seq_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders reusing a payment line number with different values."""
    return payments.payment_seq_conflicts(_flat(spark, folder)[1])


def amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts."""
    return payments.amount_quantiles_approx(_flat(spark, folder)[0])
