"""Redelivery fan-out per channel partition, checked against a plain
Python count over every delivered record's outcome."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from orderflow.operators import feed_lifecycle
from orderflow.plans import feed
from orderflow.sources.tables import channel_records


def _expected(outcomes):
    deliveries = collections.Counter()
    completed = {}
    for r in outcomes.select("topic_part", "record_offset", feed_lifecycle.OUTCOME).collect():
        position = (r["topic_part"], r["record_offset"])
        deliveries[position] += 1
        completed[position] = completed.get(position, False) or r[feed_lifecycle.OUTCOME] == "completed"
    out = {}
    for (part, _), n in deliveries.items():
        done = completed[(part, _)]
        acc = out.setdefault(part, [0, 0, 0, 0])
        acc[0] += 1
        acc[1] += n
        acc[2] += done
        acc[3] += n if done else 0
    return {p: (a[0], a[1], a[2], a[3], a[3] - a[2]) for p, a in out.items()}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_fanout_matches_a_plain_count(spark, data_dir, table_set):
    folder = os.path.join(data_dir, table_set)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    result = feed.redelivery_fanout(spark, folder)
    assert result.columns == [
        "topic_part",
        "positions",
        "records",
        "completed_positions",
        "completed_outputs",
        "duplicate_outputs",
    ]
    got = {r["topic_part"]: tuple(r)[1:] for r in result.collect()}
    outcomes = feed_lifecycle.feed_outcomes(channel_records(spark, folder, "orders"), F.current_timestamp())
    assert got == _expected(outcomes)


def test_fanout_aggregates_on_positions_then_partitions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = feed.redelivery_fanout(spark, folder)._jdf.queryExecution().executedPlan().toString()
    keyed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(keyed) == 2
    assert "record_offset" in keyed[1] and "record_offset" not in keyed[0]
