"""Decoding jobs over whole order_wire tables against the plain-Python
plain-Python decoder."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from orderflow.plans import feed
from orderflow.schema import ORDER_WIRE
from tests import plain_decoder as ref
from tests.duckdb_compare import normalise


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wire(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip("table set not present")
    table = pq.read_table(os.path.join(folder, "order_wire.parquet")).to_pylist()
    return folder, table


def multiset(rows):
    return collections.Counter(normalise(tuple(r)) for r in rows)


def test_ingest_orders_matches_plain_decoder(spark, wire):
    folder, table = wire
    expected = []
    for r in table:
        if r["topic"] != "orders":
            continue
        order, reason, _ = ref.decode(r["value"])
        if reason is None:
            expected.append((r["key"], *order))
    got = feed.ingest_orders(spark, folder).collect()
    assert multiset(got) == multiset(expected)


def test_quarantine_reasons_match_plain_decoder(spark, wire):
    folder, table = wire
    expected = collections.Counter()
    for r in table:
        if r["topic"] == "orders":
            _, reason, _ = ref.decode(r["value"])
            if reason is not None:
                expected[(r["key"], reason)] += 1
    got = collections.Counter((r["key"], r["reason"]) for r in feed.quarantined_records(spark, folder).collect())
    assert got == expected


def test_conservation_matches_plain_decoder(spark, wire):
    folder, table = wire
    expected = collections.Counter()
    for r in table:
        if r["topic"] != "orders":
            continue
        order, reason, _ = ref.decode(r["value"])
        if reason is not None:
            expected[f"ingest:{reason}"] += 1
            continue
        outcome = ref.lifecycle_reason(order)
        expected["completed" if outcome is None else f"{outcome[0]}:{outcome[1]}"] += 1
    got = {r["outcome"]: r["records"] for r in feed.conservation_check(spark, folder).collect()}
    assert got == dict(expected)
    assert sum(got.values()) == sum(1 for r in table if r["topic"] == "orders")


def distinct_positions(table):
    seen = {}
    for r in table:
        seen.setdefault((r["topic"], r["topic_part"], r["record_offset"]), r)
    return seen


def test_wire_field_audit_matches_plain_decoder(spark, wire):
    folder, table = wire
    expected = {pos: ref.audit(r["key"], r["value"]) for pos, r in distinct_positions(table).items()}
    got = {(r["topic"], r["topic_part"], r["record_offset"]): list(r["problems"]) for r in feed.wire_field_audit(spark, folder).collect()}
    assert got == expected


def test_key_mismatch_matches_plain_decoder(spark, wire):
    folder, table = wire
    expected = set()
    for pos, r in distinct_positions(table).items():
        order, reason, _ = ref.decode(r["value"])
        if reason is None and r["key"] != order[0]:
            expected.add((*pos, r["key"], order[0]))
    got = {tuple(r) for r in feed.key_mismatch_report(spark, folder).collect()}
    assert got == expected


def test_parse_wire_dates_matches_plain_decoder(spark, wire):
    folder, table = wire
    texts = set()
    for r in table:
        p = ref.Problems()
        try:
            doc = ref.load(r["value"], p) if r["value"] is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        candidates = [doc.get("orderDate")]
        for name in ("trackings", "payments"):
            items = doc.get(name)
            if isinstance(items, list):
                candidates += [e.get("time") for e in items if isinstance(e, dict)]
        texts.update(c for c in candidates if isinstance(c, str))
    expected = {t: normalise(ref.parse_date_text(t)) for t in texts}
    got = {r["text"]: normalise(r["parsed"]) for r in feed.parse_wire_dates(spark, folder).collect()}
    assert got == expected


def test_unknown_field_census_matches_plain_decoder(spark, wire):
    folder, table = wire
    expected = collections.Counter()
    for r in distinct_positions(table).values():
        p = ref.Problems()
        try:
            doc = ref.load(r["value"], p) if r["value"] is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        found = {("order", k) for k in doc if k not in ref.ORDER_KEYS}
        for name, level, keys in (("trackings", "tracking", ref.TRACKING_KEYS), ("payments", "payment", ref.PAYMENT_KEYS)):
            items = doc.get(name)
            if isinstance(items, list):
                found |= {(level, k) for e in items if isinstance(e, dict) for k in e if k not in keys}
        expected.update(found)
    got = {(r["level"], r["field"]): r["records"] for r in feed.unknown_field_census(spark, folder).collect()}
    assert got == dict(expected)


def test_export_round_trip_is_empty(spark, wire):
    folder, _ = wire
    assert feed.wire_roundtrip_check(spark, folder).count() == 0


def test_stage_trace_from_feed_matches_plain_decoder(spark, wire):
    folder, table = wire
    expected = collections.Counter()
    for r in table:
        if r["topic"] != "orders":
            continue
        order, reason, _ = ref.decode(r["value"])
        if reason is not None:
            continue
        outcome = ref.lifecycle_reason(order)
        passed = 6 if outcome is None else (0 if outcome[0] == "validate" else 2)
        labels = ["orderValidate", "orderFraud", "orderPayment", "orderPrepare", "orderTransport", "orderDelivery"]
        for k in range(passed):
            expected[(r["topic_part"], r["record_offset"], labels[k], len(order[3]) + k + 1)] += 1
    got = collections.Counter(
        (x["topic_part"], x["record_offset"], x["label"], x["entries"]) for x in feed.stage_trace_from_feed(spark, folder).collect()
    )
    assert got == expected


STAGE_OF_TOPIC = {
    "orders": ("frauds", "VALIDATED"),
    "frauds": ("payments", "LOW_FRAUD"),
    "payments": ("shipments", "APPROVED"),
    "shipments": ("transports", "SHIPMENT_PREPARED"),
    "transports": ("deliveries", "SHIPMENT_DISPATCHED"),
    "deliveries": ("completed", "SHIPMENT_DELIVERED"),
}


def one_stage_passes(topic, order):
    _, _, _, trackings, payments = order
    if topic == "orders":
        return ref.lifecycle_reason((None, None, None, trackings, [None])) is None
    if topic == "payments" and (payments is None or len(payments) == 0):
        return False
    return trackings is not None


def test_channels_from_feed_matches_plain_decoder(spark, wire):
    folder, table = wire
    expected = collections.Counter()
    for r in table:
        if r["topic"] not in STAGE_OF_TOPIC:
            continue
        order, reason, _ = ref.decode(r["value"])
        if reason is not None or not one_stage_passes(r["topic"], order):
            continue
        out_topic, state = STAGE_OF_TOPIC[r["topic"]]
        expected[(out_topic, r["topic_part"], r["record_offset"], order[0], len(order[3]) + 1, state)] += 1
    got = collections.Counter(
        (x["out_topic"], x["topic_part"], x["record_offset"], x["key"], len(x["trackings"]), x["trackings"][-1]["state"])
        for x in feed.lifecycle_channels_from_feed(spark, folder).collect()
    )
    assert got == expected


def test_daily_outcomes_match_plain_decoder(spark, wire):
    import datetime as dt

    folder, table = wire
    expected = collections.Counter()
    for r in table:
        if r["topic"] != "orders":
            continue
        order, reason, _ = ref.decode(r["value"])
        if reason is not None:
            outcome = f"ingest:{reason}"
        else:
            stage = ref.lifecycle_reason(order)
            outcome = "completed" if stage is None else f"{stage[0]}:{stage[1]}"
        expected[(r["record_ts"].astimezone(dt.timezone.utc).date(), outcome)] += 1
    got = {(x["day"], x["outcome"]): x["records"] for x in feed.daily_outcomes(spark, folder).collect()}
    assert got == dict(expected)


def test_dates_of_records_with_text_after_the_object_are_left_out(spark, scratch):
    # Made-up records; the second one does not decode.
    values = ['{"orderDate":"01-09-2024 10:00:00"} ', '{"orderDate":"02-09-2024 10:00:00"} x', '[{"orderDate":"03-09-2024 10:00:00"}]']
    rows = [("orders", 0, i, None, None, value) for i, value in enumerate(values)]
    spark.createDataFrame(rows, ORDER_WIRE).write.parquet(f"{scratch}/order_wire.parquet")
    assert [row["text"] for row in feed.parse_wire_dates(spark, scratch).collect()] == ["01-09-2024 10:00:00"]
