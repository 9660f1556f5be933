"""Declared schemas and vocabularies of the order documents.

Every schema is declared; nothing is inferred from data.  All fields are
nullable because the wire format allows null for every one of them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(38, 18)

TRACKING = StructType(
    [
        StructField("orderId", StringType()),
        StructField("time", TimestampType()),
        StructField("state", StringType()),
    ]
)

PAYMENT = StructType(
    [
        StructField("orderId", StringType()),
        StructField("time", TimestampType()),
        StructField("amount", AMOUNT),
        StructField("type", StringType()),
    ]
)

ORDER_FIELDS = ["id", "amount", "orderDate", "trackings", "payments"]

ORDER = StructType(
    [
        StructField("id", StringType()),
        StructField("amount", AMOUNT),
        StructField("orderDate", TimestampType()),
        StructField("trackings", ArrayType(TRACKING)),
        StructField("payments", ArrayType(PAYMENT)),
    ]
)

KEYED_ORDER = StructType([StructField("key", StringType())] + ORDER.fields)
KEYED_ORDER_COLUMNS = ["key"] + ORDER_FIELDS

# A typed channel table: the channel an order waits in plus the keyed order.
ORDER_DOCS = StructType([StructField("channel", StringType())] + KEYED_ORDER.fields)

# Raw keyed records as delivered on the channels.
ORDER_WIRE = StructType(
    [
        StructField("topic", StringType()),
        StructField("topic_part", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("record_ts", TimestampType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)
WIRE_POSITION = ["topic", "topic_part", "record_offset"]

# A keyed wire record as written to a channel folder.
KEYED_RECORD = StructType([StructField("key", StringType()), StructField("value", StringType())])

ORDER_HEADERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("amount", AMOUNT),
        StructField("order_date", TimestampType()),
        StructField("initial_state", StringType()),
    ]
)

ORDER_PAYMENTS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("pay_seq", IntegerType()),
        StructField("paid_at", TimestampType()),
        StructField("amount", AMOUNT),
        StructField("pay_type", StringType()),
    ]
)

ORDER_CHARGEBACKS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("reported_at", TimestampType()),
        StructField("reason", StringType()),
    ]
)

# Lifecycle states in ordinal order (ordinal = position, used by the wire format).
STATES = (
    "REQUESTED",
    "VALIDATED",
    "LOW_FRAUD",
    "APPROVED",
    "CONFIRMED",
    "SHIPMENT_PREPARED",
    "SHIPMENT_DISPATCHED",
    "SHIPMENT_DELIVERED",
    "COMPLETED",
)

# Payment types in ordinal order.
PAYMENT_TYPES = ("CREDIT_CARD", "PIX", "CRYPTO")

# Channels in lifecycle order; each stage reads one and writes the next.
CHANNELS = (
    "orders",
    "frauds",
    "payments",
    "shipments",
    "transports",
    "deliveries",
    "completed",
)

# Wire-format defaults for absent keys (an explicit null stays null).
DEFAULT_STATE = "REQUESTED"
DEFAULT_PAYMENT_TYPE = "CREDIT_CARD"

# Date pattern of the wire format: 12-hour clock without an AM/PM marker.
WIRE_DATE_PATTERN = "dd-MM-yyyy hh:mm:ss"

# Field names allowed at each level of a wire document.
ORDER_KEYS = ("id", "amount", "orderDate", "trackings", "payments")
TRACKING_KEYS = ("orderId", "time", "state")
PAYMENT_KEYS = ("orderId", "time", "amount", "type")
