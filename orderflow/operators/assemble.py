"""Assembling order documents from flat header and payment rows.

Payment lines are grouped per order (partial aggregation keeps the shuffle
to one partial list per order and map task) and sorted by line number, time,
amount and type, nulls last.  The grouped lines are already hash-partitioned
by ``order_id``, so the join with the headers shuffles only the headers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.schema import DEFAULT_STATE, PAYMENT

PAYMENTS_TYPE = f"array<{PAYMENT.simpleString()}>"


def sortable_line(line: Callable[[str], F.Column]) -> F.Column:
    """A payment line in the order of lines (number, time, amount, type, nulls last), with the payment as ``p``.

    ``line`` gives the columns of the line by name.
    """
    keys = [F.struct(line(name).isNull(), line(name)).alias(name) for name in ("pay_seq", "paid_at", "amount", "pay_type")]
    payment = F.struct(
        line("order_id").alias("orderId"), line("paid_at").alias("time"), line("amount").alias("amount"), line("pay_type").alias("type")
    )
    return F.struct(*keys, payment.alias("p"))


def order_documents(headers: DataFrame, lines: F.Column, extra: list[str] | None = None) -> DataFrame:
    """One document per header row, with the payments of the sortable ``lines``."""
    payments = F.transform(F.array_sort(lines), lambda x: x["p"])
    return headers.select(
        *(extra or []),
        F.col("order_id").alias("key"),
        F.col("order_id").alias("id"),
        "amount",
        F.col("order_date").alias("orderDate"),
        F.array(
            F.struct(
                F.col("order_id").alias("orderId"),
                F.col("order_date").alias("time"),
                F.coalesce(F.col("initial_state"), F.lit(DEFAULT_STATE)).alias("state"),
            )
        ).alias("trackings"),
        F.coalesce(payments, F.array().cast(PAYMENTS_TYPE)).alias("payments"),
    )


def assemble_orders(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """One document per header row (duplicates kept) with its payment lines.

    ``trackings`` is one entry ``{order_id, order_date, initial_state}``
    (REQUESTED when the state is null); ``payments`` is never null.
    """
    grouped = payments.groupBy("order_id").agg(F.collect_list(sortable_line(F.col)).alias("_lines"))
    return order_documents(headers.join(grouped, "order_id", "left"), F.col("_lines"))
