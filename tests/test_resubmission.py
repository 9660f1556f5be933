"""Rejected records whose form is repaired and that are sent again, against plain Python."""

import json
import os

import pytest
from pyspark.sql import functions as F

from orderflow.operators import feed_repair
from orderflow.plans import feed
from orderflow.sources.tables import channel_records
from tests import plain_decoder as ref


@pytest.fixture
def mend(monkeypatch):
    """The plain decoder with unknown keys ignored and names read without regard to case and spaces."""
    strict = ref.enum_field

    def lenient(x, names, default, p):
        name = x.strip(" ").upper() if isinstance(x, str) else x
        return strict(name if isinstance(name, str) and name in names else x, names, default, p)

    def decode(text):
        with monkeypatch.context() as patch:
            patch.setattr(ref, "enum_field", lenient)
            order, _, problems = ref.decode(text)
        return None if order is None or problems.bad_enum or problems.bad_value else order

    return decode


def _without_times(order):
    """An order's content; encoding keeps times only to the half day."""
    id_, amount, _, trackings, payments = order
    lists = [items and [e and (e[0], *e[2:]) for e in items] for items in (trackings, payments)]
    return id_, amount, *lists


# Made-up records, each with the fault that the test is about.
FAULTY = [
    '{"id":"a","trackings":[{"state":" requested "}]}',
    '{"id":"b","extra":1,"payments":[{"type" : "pix","note":"x"}]}',
    '{"id":"c \\"state\\":\\"requested\\"","state":"requested"}',
    '{"id":"d","payments":[{"type":"CASH"}]}',
    '{"id":"e","trackings":[{"state":"Low_Fraud","other":{"state":"requested"}}]}',
    '{"id":"f","trackings":[{"state":"re quested"}]}',
    '{"id":"g","amount":true,"extra":1}',
    '{"id":"h","trackings":[{"state":"requested"}',
    "[1]",
    "null",
    "",
    None,
]


def test_only_the_form_is_repaired(spark, mend):
    rows = spark.createDataFrame(list(enumerate(FAULTY)), "record_offset long, value string")
    repaired = {r.record_offset: r.repaired for r in feed_repair.repair_form(rows).collect()}
    for number, text in enumerate(FAULTY):
        order = mend(text)
        assert (repaired[number] is None) == (order is None), text
        if order is not None:
            found, reason, _ = ref.decode(repaired[number])
            assert reason is None and _without_times(found) == _without_times(order)
    assert json.loads(repaired[2])["id"] == 'c "state":"requested"'
    assert [n for n, text in repaired.items() if text is not None] == [0, 1, 2, 4]


def test_one_record_a_key_is_sent(spark):
    rows = [(0, 1, "k", "a"), (0, 5, "k", "b"), (0, 9, "k", None), (1, 3, "k", "c"), (0, 2, None, "d"), (0, 3, None, "e")]
    sent = feed_repair.last_repaired(spark.createDataFrame(rows, "topic_part int, record_offset long, key string, repaired string"))
    assert sorted(r.value for r in sent.collect()) == ["b", "c", "d", "e"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_records_sent_from_the_feed(spark, data_dir, scratch, mend, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    open_ = feed.unresolved_rejections(spark, folder).where("stage = 'ingest'").drop("key")
    position = ["topic_part", "record_offset"]
    records = channel_records(spark, folder, "orders").join(open_, position, "left_semi").select(*position, "key", "value")
    expected, failed = {}, set()
    for part, offset, key, text in records.distinct().collect():
        order = mend(text)
        if order is None:
            failed.add((part, offset))
            continue
        place = (part, key, offset if key is None else None)
        expected[place] = max(expected.get(place, (-1, None)), (offset, _without_times(order)), key=lambda found: found[0])

    for _ in range(2):  # a second run finds everything sent
        sent = feed.resubmit_repaired_records(spark, folder, out=scratch).collect()
        assert len(sent) == len(expected) > 0
        for part, offset, key, text in sent:
            order, reason, _ = ref.decode(text)
            assert reason is None
            assert (offset, _without_times(order)) == expected[part, key, offset if key is None else None]
    listed = spark.read.parquet(f"{scratch}/unrepaired").where(F.col("reason").isNotNull())
    assert {(r.topic_part, r.record_offset) for r in listed.collect()} == failed
