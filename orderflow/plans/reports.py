"""Report jobs over the typed channel tables (``order_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.wire_dates import format_wire_date
from orderflow.operators import components, disputes, forecast, histories, history_repair, payments
from orderflow.session import configure_session
from orderflow.sources.tables import read_table


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, folder, "order_docs")


def history_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per history element with its position."""
    return histories.history_entries(_docs(spark, folder))


def state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """History entries per channel and state."""
    return histories.state_counts(_docs(spark, folder))


def state_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive state pairs over all histories."""
    return histories.state_transitions(_docs(spark, folder))


def resubmitted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose history restarted (REQUESTED twice or more)."""
    return histories.resubmitted_orders(_docs(spark, folder))


def out_of_order_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose history breaks the stage order or runs back in time."""
    return histories.out_of_order_histories(_docs(spark, folder))


def stage_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time between consecutive lifecycle states."""
    return histories.stage_latency(_docs(spark, folder))


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids held by several rows of one channel, copies versus versions."""
    return payments.duplicate_ids(_docs(spark, folder))


def payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per payment element."""
    return payments.payment_lines(_docs(spark, folder))


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of delivered orders by type."""
    return payments.payment_type_mix(_docs(spark, folder).where(F.col("channel") == "completed"))


def payment_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose payments do not add up to the amount."""
    return payments.payment_shortfall(_docs(spark, folder))


def foreign_payment_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Payments naming another order."""
    return payments.foreign_payment_refs(_docs(spark, folder))


def payments_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """Payments recorded before their order was placed."""
    return payments.payments_before_order(_docs(spark, folder))


def payments_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of payment list lengths per channel."""
    return payments.payments_per_order(_docs(spark, folder))


def top_orders_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred largest delivered orders."""
    return payments.top_orders_by_amount(_docs(spark, folder).where(F.col("channel") == "completed"))


def format_wire_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct timestamp of the documents with its wire text."""
    docs = _docs(spark, folder)
    times = F.concat(
        F.array(F.col("orderDate")),
        F.coalesce(F.transform("trackings", lambda t: t["time"]), F.array().cast("array<timestamp>")),
        F.coalesce(F.transform("payments", lambda p: p["time"]), F.array().cast("array<timestamp>")),
    )
    distinct = docs.select(F.explode(times).alias("ts")).where(F.col("ts").isNotNull()).distinct()
    return distinct.select("ts", format_wire_date(F.col("ts")).alias("text"))


def payment_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of orders linked by payments naming other orders."""
    return components.payment_link_components(_docs(spark, folder))


def chargeback_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every chargeback with the state its order was in when it was reported."""
    return disputes.chargeback_order_state(read_table(spark, folder, "order_chargebacks"), _docs(spark, folder))


def repair_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose history is out of order, with the fewest edits that mend it."""
    return history_repair.repair_histories(_docs(spark, folder))


def delivery_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """When every order under way will probably be delivered."""
    return forecast.delivery_forecast(_docs(spark, folder))
