"""Quality audits of the channel feed: every problem of every record, schema
drift, key mismatches and codec round trips.

Redeliveries (copies at one channel position) count once.  Copies at one
position are identical, so each audit decodes every record where it is read
(no shuffle) and only then keeps one result per position: the shuffle
carries the position and a small result, never the raw JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.codec import (
    BAD_ENUM,
    CANONICAL_TEXT,
    BAD_VALUE,
    MALFORMED_JSON,
    NULL_PAYLOAD,
    UNKNOWN_FIELD,
    duplicate_keys,
    encode_order,
    only_value,
    parse_listed,
)
from orderflow.functions.history import has_elements, missing_first_entry
from orderflow.operators.codec import DECODED, decode_records
from orderflow.operators.gates import requested_first
from orderflow.schema import ORDER_FIELDS, ORDER_KEYS, PAYMENT_KEYS, TRACKING_KEYS, WIRE_POSITION


def dedupe_positions(rows: DataFrame) -> DataFrame:
    """One row per channel position (results of redelivered copies dropped).

    ``dropDuplicates`` on the position keeps one row per position with a
    partial (map-side) aggregation, so copies are reduced before the shuffle.
    """
    return rows.dropDuplicates(WIRE_POSITION)


def wire_field_audit(records: DataFrame) -> DataFrame:
    """All problems of each distinct record as a sorted list of codes."""
    decoded = decode_records(records)
    d = F.col(DECODED)
    order = d["order"]
    trackings, payments = order["trackings"], order["payments"]

    def code(cond, name):
        return F.when(cond, F.lit(name))

    codes = F.array(
        code(d["unknown"], UNKNOWN_FIELD),
        code(d["bad_enum"], BAD_ENUM),
        code(d["bad_value"], BAD_VALUE),
        # a canonical text holds every key once; only other texts are re-read
        code(~d["canonical"] & duplicate_keys(F.col("value")), "DUPLICATE_FIELD"),
        code(d["defaulted"], "DEFAULTED"),
        code(order["id"].isNull(), "NULL_ID"),
        code(~F.col("key").eqNullSafe(order["id"]), "KEY_MISMATCH"),
        code(missing_first_entry(trackings), "MISSING_TRACKINGS"),
        code(~missing_first_entry(trackings) & ~requested_first(trackings), "NOT_REQUESTED"),
        code(payments.isNull(), "MISSING_PAYMENTS"),
        code(payments.isNotNull() & ~has_elements(payments), "NO_PAYMENTS"),
    )
    problems = (
        F.when(d["null_payload"], F.array(F.lit(NULL_PAYLOAD)))
        .when(d["malformed"], F.array(F.lit(MALFORMED_JSON)))
        .otherwise(F.array_sort(F.filter(codes, lambda c: c.isNotNull())))
    )
    return dedupe_positions(decoded.select(*WIRE_POSITION, problems.alias("problems")))


def unknown_field_census(records: DataFrame) -> DataFrame:
    """(level, field) of unexpected field names and how many distinct records hold each."""
    # a canonical text holds only the expected names, so only others are parsed
    raw = F.col("value")
    others = records.where(~F.coalesce(raw.rlike(CANONICAL_TEXT), F.lit(False)))
    listed = others.select(*WIRE_POSITION, F.explode(F.array(parse_listed(raw))).alias("_listed"))
    parsed = listed.select(*WIRE_POSITION, F.explode(F.array(only_value(F.col("_listed")))).alias("v"))

    def keys(x):
        return F.map_keys(F.try_variant_get(x, "$", "map<string,variant>"))

    def element_keys(path):
        items = F.try_variant_get(F.col("v"), path, "array<variant>")
        return F.flatten(F.transform(items, lambda e: F.coalesce(keys(e), F.array().cast("array<string>"))))

    def unexpected(level, names, allowed):
        extra = F.array_distinct(F.array_except(F.coalesce(names, F.array().cast("array<string>")), F.array(*[F.lit(a) for a in allowed])))
        return F.transform(extra, lambda f: F.struct(F.lit(level).alias("level"), f.alias("field")))

    found = F.concat(
        unexpected("order", keys(F.col("v")), ORDER_KEYS),
        unexpected("tracking", element_keys("$.trackings"), TRACKING_KEYS),
        unexpected("payment", element_keys("$.payments"), PAYMENT_KEYS),
    )
    per_record = parsed.select(*WIRE_POSITION, F.explode(found).alias("f")).distinct()
    return per_record.groupBy(F.col("f.level").alias("level"), F.col("f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("records")
    )


def key_mismatch_report(records: DataFrame) -> DataFrame:
    """Decodable distinct records whose key is not the decoded id (null-safe, exact)."""
    decoded = decode_records(records)
    d = F.col(DECODED)
    mismatched = decoded.where(d["reason"].isNull() & ~F.col("key").eqNullSafe(d["order"]["id"]))
    return dedupe_positions(mismatched.select(*WIRE_POSITION, "key", d["order"]["id"].alias("id")))


def wire_roundtrip_check(records: DataFrame) -> DataFrame:
    """Distinct decodable records whose export, decoded and exported again,
    differs from the first export.  The expected result is empty."""
    decoded = decode_records(records)
    d = F.col(DECODED)
    first = decoded.where(d["reason"].isNull()).select(
        *WIRE_POSITION,
        F.col("key"),
        encode_order(*[d["order"][f] for f in ORDER_FIELDS]).alias("value"),
    )
    again = decode_records(first)
    a = F.col(DECODED)
    second = encode_order(*[a["order"][f] for f in ORDER_FIELDS])
    differing = again.select(*WIRE_POSITION, F.col("value").alias("first"), second.alias("second")).where(
        ~F.col("first").eqNullSafe(F.col("second"))
    )
    return dedupe_positions(differing)
