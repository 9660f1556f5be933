"""Repairs of histories against the edit distance to every history in order."""

import os
import random

import pytest

from orderflow.operators.histories import LIFECYCLE_ORDER
from orderflow.operators.history_repair import repair_histories
from orderflow.plans import reports
from orderflow.schema import CHANNELS
from orderflow.sources.tables import read_table
from tests.builders import channel_rows, order, tracking


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def in_order(channel, size):
    return [(list(LIFECYCLE_ORDER) * rounds)[: (rounds - 1) * 7 + CHANNELS.index(channel) + 1] for rounds in range(1, size // 7 + 3)]


def check(found, docs):
    broken = []
    for channel, key, id_, states in docs:
        cost = min(distance(states, target) for target in in_order(channel, len(states)))
        if cost:
            broken.append((channel, key, id_, tuple(states), cost))
    rows = [(row["channel"], row["key"], row["id"], row["cost"]) for row in found]
    assert sorted(map(repr, rows)) == sorted(repr((*row[:3], row[4])) for row in broken)
    for row in found:
        assert row["repaired"] in in_order(row["channel"], len(row["edits"]))
        assert len(row["edits"].replace("K", "")) == row["cost"]
    return broken


def test_random_histories(spark):
    rng = random.Random(3)
    docs = []
    for i in range(300):
        states = (list(LIFECYCLE_ORDER) * 2)[: rng.randint(0, 14)]
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(states))
            states[at : at + rng.randint(0, 1)] = rng.choices(["CONFIRMED", None, *LIFECYCLE_ORDER], k=rng.randint(0, 1))
        docs.append((rng.choice(CHANNELS), f"k{i}", f"o{i}", states))
    rows = [(channel, order(id_, key, trackings=[tracking(id_, state) for state in states])) for channel, key, id_, states in docs]
    found = repair_histories(channel_rows(spark, rows)).collect()
    assert len(check(found, docs)) > 100
    edits = {row["id"]: row for row in found}
    for _, _, id_, states in docs:  # the letters turn the old states into the repaired ones
        if id_ in edits:
            old, new = iter(states), iter(edits[id_]["repaired"])
            for letter in edits[id_]["edits"]:
                before = next(old) if letter != "I" else None
                after = next(new) if letter != "D" else None
                assert letter != "K" or before == after
            assert next(old, "end") == next(new, "end") == "end"


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_given_tables(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    rows = read_table(spark, folder, "order_docs").select("channel", "key", "id", "trackings.state").collect()
    check(reports.repair_histories(spark, folder).collect(), [(*row[:3], row["state"] or []) for row in rows])
