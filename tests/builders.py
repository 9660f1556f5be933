"""Small typed order rows built by the tests (ids and times are invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderflow.schema import KEYED_ORDER, ORDER_DOCS

T0 = dt.datetime(2024, 10, 5, 9, 0, 0, tzinfo=dt.timezone.utc)
CLOCK = dt.datetime(2024, 10, 5, 15, 4, 5, tzinfo=dt.timezone.utc)

LIFECYCLE = [
    "REQUESTED",
    "VALIDATED",
    "LOW_FRAUD",
    "APPROVED",
    "SHIPMENT_PREPARED",
    "SHIPMENT_DISPATCHED",
    "SHIPMENT_DELIVERED",
]


def tracking(order_id, state, time=T0):
    return (order_id, time, state)


def payment(order_id, amount="250", kind="CREDIT_CARD", time=T0):
    return (order_id, time, Decimal(amount), kind)


def order(
    id_="order-1",
    key="order-1",
    states=("REQUESTED",),
    payments="default",
    amount="500",
    trackings="from-states",
):
    if trackings == "from-states":
        trackings = [tracking(id_, s) for s in states]
    if payments == "default":
        payments = [payment(id_, "250", "CREDIT_CARD"), payment(id_, "250", "CRYPTO")]
    return (key, id_, Decimal(amount) if amount is not None else None, T0, trackings, payments)


def keyed_orders(spark, rows):
    return spark.createDataFrame(rows, KEYED_ORDER)


def channel_rows(spark, rows_by_channel):
    rows = [(channel, *row) for channel, row in rows_by_channel]
    return spark.createDataFrame(rows, ORDER_DOCS)
