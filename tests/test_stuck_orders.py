"""Alerts for stuck orders against plain Python, for any order of arrival."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderflow.operators import codec
from orderflow.plans import streams
from orderflow.schema import CHANNELS, ORDER_WIRE
from orderflow.sources.tables import read_table, read_table_stream
from orderflow.streaming import groups, stuck
from orderflow.streaming.runner import finish


def plain_alerts(records, limit):
    """Stays longer than the limit, from the decoded records of a batch."""
    now = records.agg(F.max("record_ts")).first()[0]
    orders = codec.decoded_orders(codec.decode_records(records), ["topic", "topic_part", "record_offset", "record_ts"])
    seen = defaultdict(dict)
    for row in orders.where("id is not null").collect():
        place = (CHANNELS.index(row["topic"]), row["topic_part"], row["record_offset"])
        seen[row["id"]][row["record_ts"]] = max(place, seen[row["id"]].get(row["record_ts"], place))
    found = set()
    for name, places in seen.items():
        stays = []
        for at in sorted(places):
            channel = CHANNELS[places[at][0]]
            if not stays or stays[-1][0] != channel:
                stays.append((channel, at))
        for (channel, since), (_, left) in zip(stays, [*stays[1:], (None, None)]):
            if channel != "completed" and (left or now) - since > limit:
                found.add((name, channel, since, left))
    return found


def rows(frame):
    found = [tuple(row) for row in frame.select("id", "topic", "since", "left_at").collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_alerts_equal_plain_python(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    expected = plain_alerts(read_table(spark, folder, "order_wire"), timedelta(hours=24))
    assert expected and rows(streams.stuck_order_alerts(spark, folder)) == expected


def test_any_split_and_restarts_give_the_same_alerts(spark, data_dir, scratch):
    records = read_table(spark, os.path.join(data_dir, "sf0.001"), "order_wire")
    limit, landing = timedelta(days=3), f"{scratch}/order_wire.parquet"
    part = F.pmod(F.xxhash64("topic", "topic_part", "record_offset", "key"), F.lit(4))
    # Latest records first, and one part sent twice.
    for number in (3, 0, 2, 0, 1):
        records.where(part == number).coalesce(1).write.mode("append").parquet(landing)
        found = streams.stuck_order_alerts(spark, scratch, limit, run=f"{scratch}/run")
    assert rows(found) == plain_alerts(records, limit)
    events = spark.read.parquet(f"{scratch}/run/events")
    first = events.where(F.col("kind") == stuck.RAISED).groupBy("id", "since").count()
    withdrawn = events.where(F.col("kind") == stuck.WITHDRAWN).select("id", "since").distinct()
    assert withdrawn.count() and first.join(withdrawn, ["id", "since"], "left_anti").where("count > 1").count() == 0


def test_alert_is_raised_while_the_order_stands_still(spark, scratch):
    # Made-up records: order a stands still while others go on.
    def arrive(name, offset, hours):
        document = f'{{"id":"{name}","amount":1,"orderDate":null,"trackings":[],"payments":[]}}'
        row = ("orders", 0, offset, datetime(2024, 9, 1) + timedelta(hours=hours), name, document)
        spark.createDataFrame([row], ORDER_WIRE).write.mode("append").parquet(f"{scratch}/order_wire.parquet")
        return {(name, left) for name, _, _, left in rows(streams.stuck_order_alerts(spark, scratch, run=f"{scratch}/run"))}

    assert arrive("a", 1, 0) == set()
    assert arrive("b", 2, 24) == set()
    assert arrive("b", 3, 25) == {("a", None)}
    assert [row["kind"] for row in spark.read.parquet(f"{scratch}/run/events").collect()] == [stuck.RAISED]


def test_orders_share_state_in_groups(spark, scratch, monkeypatch):
    # Made-up records: twenty orders, the last one a month after the others.
    monkeypatch.setattr(groups, "GROUPS", 3)
    documents = [(day, f'{{"id":"o{i}","amount":1,"orderDate":null,"trackings":[],"payments":[]}}') for i, day in enumerate([1] * 19 + [30])]
    rows = [("orders", 0, i, datetime(2024, 9, day), f"o{i}", document) for i, (day, document) in enumerate(documents)]
    spark.createDataFrame(rows, ORDER_WIRE).write.parquet(f"{scratch}/order_wire.parquet")
    records = read_table_stream(spark, scratch, "order_wire")
    query = finish(stuck.start_stuck_alerts(records, f"{scratch}/events", f"{scratch}/checkpoint"))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
    assert {row["id"] for row in stuck.read_stuck_alerts(spark, f"{scratch}/events").collect()} == {f"o{i}" for i in range(19)}
