"""Differences between the channels and the stages' output, against plain Python."""

import os

import pytest

from orderflow.operators.parity import channel_differences
from orderflow.plans import feed
from orderflow.schema import CHANNELS
from orderflow.sources.tables import read_table
from tests import plain_decoder as ref

STATES = ["VALIDATED", "LOW_FRAUD", "APPROVED", "SHIPMENT_PREPARED", "SHIPMENT_DISPATCHED", "SHIPMENT_DELIVERED"]


def _date(value):
    return value and value.strftime("%d-%m-%Y %I:%M:%S")


def _content(order):
    """An order as the wire format can tell it apart, without its last entry's time."""
    id_, amount, placed, trackings, payments = order
    if trackings is not None:
        trackings = [e and (e[0], _date(e[1]), e[2]) for e in trackings]
        if trackings and trackings[-1]:
            trackings[-1] = (trackings[-1][0], None, trackings[-1][2])
        trackings = tuple(trackings)
    payments = payments if payments is None else tuple(e and (e[0], _date(e[1]), *e[2:]) for e in payments)
    return id_, amount, _date(placed), trackings, payments


def _passes(topic, order):
    trackings, payments = order[3], order[4]
    if topic == "orders":
        return bool(trackings) and trackings[0] is not None and trackings[0][2] == "REQUESTED"
    return trackings is not None and (topic != "payments" or bool(payments))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_differences_of_the_feed(spark, data_dir, scratch, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    expected, found = set(), set()
    for topic, key, value in read_table(spark, folder, "order_wire").select("topic", "key", "value").distinct().collect():
        order, reason, _ = ref.decode(value)
        if reason is not None:
            continue
        if topic != "orders":
            found.add((topic, key, _content(order)))
        if topic != "completed" and _passes(topic, order):
            stage = CHANNELS.index(topic)
            after = (*order[:3], [*order[3], (order[0], None, STATES[stage])], order[4])
            expected.add((CHANNELS[stage + 1], order[0], _content(after)))
    wanted = {(*record, "MISSING") for record in expected - found} | {(*record, "UNEXPECTED") for record in found - expected}

    got = feed.service_parity_check(spark, folder, out=scratch).collect()
    assert {(r.topic, r.key, _content(ref.decode(r.value)[0]), r.problem) for r in got} == wanted
    assert len(got) == len(wanted)


def test_channels_that_agree_have_no_differences(spark, data_dir, scratch):
    emitted = feed.lifecycle_channels_from_feed(spark, os.path.join(data_dir, "sf0.001"), out=scratch)
    emitted = emitted.withColumnRenamed("out_topic", "topic")
    assert channel_differences(emitted, emitted.unionByName(emitted)).isEmpty()
