"""The wire format: decoding with defaults and strict checks, lenient dates,
encoding, round trips and the single parse per record."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderflow.functions.codec import encode_order
from orderflow.functions.wire_dates import format_wire_date, parse_wire_date
from orderflow.operators import codec
from orderflow.schema import ORDER_FIELDS

# A made-up order document; the cases below corrupt it on purpose.
BASE = (
    '{"id":"order-1","amount":500,"orderDate":"05-10-2024 09:00:00",'
    '"trackings":[{"orderId":"order-1","time":"05-10-2024 09:00:00","state":"REQUESTED"}],'
    '"payments":[{"orderId":"order-1","time":"05-10-2024 09:00:00","amount":250,"type":"CREDIT_CARD"},'
    '{"orderId":"order-1","time":"05-10-2024 09:00:00","amount":250,"type":"CRYPTO"}]}'
)


def decode(spark, values):
    df = spark.createDataFrame([("k", v) for v in values], "key string, value string")
    rows = codec.decode_records(df).select("value", "decoded.*").collect()
    return {r["value"]: r for r in rows}


def one(spark, value):
    return decode(spark, [value])[value]


def test_base_order_decodes(spark):
    r = one(spark, BASE)
    assert r["reason"] is None
    o = r["order"]
    assert o["id"] == "order-1" and o["amount"] == Decimal(500)
    assert o["orderDate"].replace(tzinfo=None) == dt.datetime(2024, 10, 5, 9, 0, 0)
    assert [p["type"] for p in o["payments"]] == ["CREDIT_CARD", "CRYPTO"]


@pytest.mark.parametrize(
    "old,new,check",
    [
        ('"amount":500,', "", lambda o: o["amount"] == 0),
        (',"state":"REQUESTED"', "", lambda o: o["trackings"][0]["state"] == "REQUESTED"),
        ('"amount":500', '"amount":null', lambda o: o["amount"] is None),
        ('"amount":500', '"amount":"5.5"', lambda o: o["amount"] == Decimal("5.5")),
        ('"state":"REQUESTED"', '"state":null', lambda o: o["trackings"][0]["state"] is None),
        ('"state":"REQUESTED"', '"state":0', lambda o: o["trackings"][0]["state"] == "REQUESTED"),
        ('"type":"CRYPTO"', '"type":1', lambda o: o["payments"][1]["type"] == "PIX"),
        ('"orderDate":"05-10-2024 09:00:00"', '"orderDate":1728097445000',
         lambda o: o["orderDate"].replace(tzinfo=None) == dt.datetime(2024, 10, 5, 3, 4, 5)),
        ('"amount":500', '"amount":12345678901234567890.1234567890123456789012',
         lambda o: o["amount"] == Decimal("12345678901234567890.123456789012345679")),
        ('"amount":500', '"amount":1.2345678901234567895', lambda o: o["amount"] == Decimal("1.234567890123456790")),
        ('"amount":500', '"amount":1,"amount":7', lambda o: o["amount"] == Decimal(7)),
    ],
)
def test_wire_values(spark, old, new, check):
    value = BASE.replace(old, new, 1)
    r = one(spark, value)
    assert r["reason"] is None, r["reason"]
    assert check(r["order"])


def test_absent_type_defaults_to_credit_card(spark):
    r = one(spark, BASE.replace(',"type":"CRYPTO"', "", 1))
    assert r["order"]["payments"][1]["type"] == "CREDIT_CARD" and r["defaulted"]


@pytest.mark.parametrize(
    "value,reason",
    [
        (None, "NULL_PAYLOAD"),
        ("null", "NULL_PAYLOAD"),
        ("{bad", "MALFORMED_JSON"),
        ("{'id':'a'}", "MALFORMED_JSON"),
        ("[1]", "MALFORMED_JSON"),
        ("", "MALFORMED_JSON"),
        (BASE.replace('"state":"REQUESTED"', '"state":"requested"'), "BAD_ENUM"),
        (BASE.replace('"type":"CRYPTO"', '"type":"CASH"'), "BAD_ENUM"),
        (BASE.replace('"amount":500', '"amount":500,"couponCode":"x"'), "UNKNOWN_FIELD"),
        (BASE.replace('"type":"CRYPTO"', '"type":"CRYPTO","installments":3'), "UNKNOWN_FIELD"),
        (BASE.replace('"amount":500', '"amount":true'), "BAD_VALUE"),
        (BASE.replace('"orderDate":"05-10-2024 09:00:00"', '"orderDate":"junk"'), "BAD_VALUE"),
        (BASE.replace('"amount":500', '"amount":123456789012345678901'), "BAD_VALUE"),
        (BASE.replace('"trackings":[', '"trackings":[1,'), "BAD_VALUE"),
        (BASE.replace('"amount":500', '"amount":"x"'), "BAD_VALUE"),
    ],
)
def test_quarantine_reasons(spark, value, reason):
    df = spark.createDataFrame([("k", value)], "key string, value string")
    rows = codec.decode_records(df).select("decoded.reason").collect()
    assert rows[0]["reason"] == reason


def test_unknown_field_wins_over_bad_enum(spark):
    value = BASE.replace('"type":"CRYPTO"', '"type":"CASH","extra":1')
    assert one(spark, value)["reason"] == "UNKNOWN_FIELD"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("05-10-2024 03:04:05", dt.datetime(2024, 10, 5, 3, 4, 5)),
        ("05-10-2024 12:30:00", dt.datetime(2024, 10, 5, 0, 30, 0)),
        ("05-10-2024 00:30:00", dt.datetime(2024, 10, 5, 0, 30, 0)),
        ("05-10-2024 15:04:05", dt.datetime(2024, 10, 5, 15, 4, 5)),
        ("31-02-2024 01:00:00", dt.datetime(2024, 3, 2, 1, 0, 0)),
        ("5-1-2024 1:2:3", dt.datetime(2024, 1, 5, 1, 2, 3)),
        ("05-10-2024 03:04:05 PM", dt.datetime(2024, 10, 5, 3, 4, 5)),
        ("junk", None),
        ("05/10/2024 03:04:05", None),
    ],
)
def test_parse_wire_dates(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_wire_date(F.col("t")).alias("p")).collect()[0]
    got = row["p"].replace(tzinfo=None) if row["p"] else None
    assert got == expected


@pytest.mark.parametrize(
    "ts,text",
    [
        (dt.datetime(2024, 10, 5, 15, 4, 5, 123000), "05-10-2024 03:04:05"),
        (dt.datetime(2024, 10, 5, 0, 4, 5), "05-10-2024 12:04:05"),
        (dt.datetime(2024, 10, 5, 12, 4, 5), "05-10-2024 12:04:05"),
        (dt.datetime(2024, 10, 5, 13, 0, 0), "05-10-2024 01:00:00"),
    ],
)
def test_format_wire_dates(spark, ts, text):
    ts = ts.replace(tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([(ts,)], "t timestamp").select(format_wire_date(F.col("t")).alias("x")).collect()[0]
    assert row["x"] == text


def test_export_writes_nulls_plain_amounts_and_wire_dates(spark):
    values = [BASE, BASE.replace('"amount":500', '"amount":null').replace('"amount":250,', '"amount":-12.340,', 1)]
    df = spark.createDataFrame([("k", v) for v in values], "key string, value string")
    exported = codec.export_orders(codec.ingest_orders(df)).collect()
    texts = sorted(r["value"] for r in exported)
    assert BASE in texts
    other = [t for t in texts if t != BASE][0]
    assert '"amount":null' in other and '"amount":-12.34,' in other
    assert '"time":"05-10-2024 09:00:00"' in other


def test_export_keeps_null_lists_and_elements(spark):
    value = BASE.replace('"payments":[', '"payments":[null,', 1).replace(
        '"trackings":[{"orderId":"order-1","time":"05-10-2024 09:00:00","state":"REQUESTED"}]', '"trackings":null'
    )
    df = spark.createDataFrame([("k", value)], "key string, value string")
    out = codec.export_orders(codec.ingest_orders(df)).collect()[0]["value"]
    assert '"trackings":null' in out and '"payments":[null,{' in out


def test_round_trip_is_stable_apart_from_the_twelve_hour_loss(spark):
    afternoon = BASE.replace('"orderDate":"05-10-2024 09:00:00"', '"orderDate":1728140645000')
    df = spark.createDataFrame([("k", afternoon)], "key string, value string")
    first = codec.export_orders(codec.ingest_orders(df))
    second = codec.export_orders(codec.ingest_orders(first))
    a, b = first.collect()[0]["value"], second.collect()[0]["value"]
    assert a == b and '"orderDate":"05-10-2024 03:04:05"' in a


def test_decoding_parses_each_record_once(spark):
    # canonical text is read by the typed reader; only other records are
    # parsed into a variant, by a single conditional parse
    df = spark.createDataFrame([("k", BASE)], "key string, value string")
    typed = codec.ingest_orders(df)
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1


def test_a_canonical_text_is_read_once_with_its_dates(spark):
    df = spark.createDataFrame([("k", BASE)], "key string, value string")
    plan = codec.decode_records(df)._jdf.queryExecution().optimizedPlan().toString()
    reader = [line for line in plan.splitlines() if "Generate" in line and "RLIKE" in line]
    assert len(reader) == 1 and reader[0].count("from_json") == 1


def test_both_decoders_agree(spark):
    dates = ["29-02-2024", "29-02-2023", "29-02-1900", "29-02-2000", "30-02-2024", "31-04-2024", "31-12-9999", "01-01-0001", "01-01-0000"]
    times = ["12:00:00", "00:10:00", "01:59:59", "13:00:00", "11:60:00"]
    amounts = ["0", "-0", "1.50", "-12.34", "0.123456789012345678", "99999999999999999999.99", "12345678901234567890"]
    texts = [BASE.replace("05-10-2024 09:00:00", f"{date} {time}") for date in dates for time in times]
    texts += [re.sub(r'"amount":[0-9.]+', f'"amount":{amount}', BASE) for amount in amounts]
    # a space after the first colon makes a text take the full decoder
    rows = [(str(i), text, text.replace(":", ": ", 1)) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "key string, compact string, spaced string")

    def results(column):
        decoded = codec.decode_records(df.select("key", F.col(column).alias("value")))
        encoded = encode_order(*[F.col(f"decoded.order.{name}") for name in ORDER_FIELDS])
        order = F.col("decoded.order").cast("string")
        found = decoded.select("key", order, "decoded.reason", encoded.alias("text"), "decoded.canonical").collect()
        return {r["key"]: tuple(r)[:4] for r in found}, sum(r["canonical"] for r in found)

    (compact, fast), (spaced, none) = results("compact"), results("spaced")
    assert compact == spaced and fast > len(amounts) and none == 0
    numbers = [re.search(r'"amount":([^,]+)', compact[str(len(texts) - len(amounts) + i)][3])[1] for i in range(len(amounts))]
    assert numbers == ["0", "0", "1.5", *amounts[3:]]
