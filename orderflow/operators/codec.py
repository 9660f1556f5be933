"""Decoding channel records into typed orders, and encoding them back.

Most records are canonical documents (compact, every key once in order, no
nulls, enum names, plain numbers, valid wire dates).  A regular expression on
the text recognises them and a typed ``from_json`` reads them, dates included;
every other record is parsed into a VARIANT and takes the full field-by-field
decoder, which applies defaults, ordinals, lenient dates and all checks.  Both
give the same result for a canonical document, and each record is parsed once.

Each parse sits in a
generator (``explode`` of a one-element array), which Catalyst neither
collapses into later projections nor copies into pushed-down filters; the
decoded struct is frozen the same way, so splitting decoded rows from
quarantined ones is a cheap filter on its ``reason``.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.codec import (
    canonical_order,
    decode_lists,
    decode_order,
    decoded_canonical,
    encode_order,
    only_value,
    parse_listed,
)
from orderflow.schema import ORDER_FIELDS

DECODED = "decoded"

# Built decode expressions, per Spark context and value column.  The
# expressions are large; building them costs hundreds of JVM calls, and an
# unresolved expression can be shared by any number of DataFrames.
_BUILT: dict = {}


def _decode_expressions(value: str):
    context = SparkContext._active_spark_context
    key = (id(context), value)
    if key not in _BUILT:
        raw, v = F.col(value), F.col("_v")
        fast = canonical_order(raw)
        slow = F.col("_fast")["payments"].isNull()  # the last field, so the whole text was read
        parse = F.when(slow, parse_listed(raw))
        lists = F.when(slow, decode_lists(v, raw)).alias("_lists")
        order = (
            F.when(slow, decode_order(v, raw, F.col("_lists")))
            .otherwise(decoded_canonical(F.col("_fast")))
            .alias("_d")
        )
        _BUILT[key] = (fast, parse, lists, order)
    return _BUILT[key]


def decode_records(records: DataFrame, value: str = "value", partitions: int | None = None) -> DataFrame:
    """Add the ``decoded`` struct (order, problem flags, reason) to every record.

    ``partitions`` deals the records to that many tasks first, for tables
    stored as a few large row groups, which a scan reads in as few tasks.
    """
    if partitions:
        records = records.repartition(partitions)
    cols = records.columns
    fast, parse, lists, order = _decode_expressions(value)
    typed = records.select(*cols, F.explode(F.array(fast)).alias("_fast"))
    parsed = typed.select(*cols, "_fast", F.explode(F.transform(F.array(parse), only_value)).alias("_v"))
    listed = parsed.select(*cols, "_v", "_fast", lists)
    decoded = listed.select(*cols, order)
    return decoded.select(*cols, F.explode(F.array("_d")).alias(DECODED))


def decoded_orders(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed orders of the decodable records: extra columns, key as given, order fields."""
    extra = extra or []
    return decoded.where(F.col(f"{DECODED}.reason").isNull()).select(
        *extra, "key", *[F.col(f"{DECODED}.order.{f}").alias(f) for f in ORDER_FIELDS]
    )


def quarantined(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Records that do not decode, with their reason, key and raw value."""
    extra = extra or []
    return decoded.where(F.col(f"{DECODED}.reason").isNotNull()).select(
        *extra, "key", F.col(f"{DECODED}.reason").alias("reason"), "value"
    )


def ingest_orders(records: DataFrame) -> DataFrame:
    """Typed orders decoded from keyed JSON records (undecodable ones left out)."""
    return decoded_orders(decode_records(records))


def export_orders(orders: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Keyed JSON records in the wire format: ``key`` as given, ``value`` the document."""
    extra = extra or []
    value = encode_order(*[F.col(f) for f in ORDER_FIELDS])
    return orders.select(*extra, "key", value.alias("value"))
