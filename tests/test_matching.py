"""Orphan payments against taking the shortest fitting pair again and again."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from orderflow.operators.matching import match_orphan_payments
from orderflow.schema import ORDER_HEADERS, ORDER_PAYMENTS
from orderflow.sources.tables import read_table

DAY = dt.timedelta(days=1)


def last(value):
    return (value is None, value if value is not None else 0)


def plain_matches(headers, payments, window):
    headers, payments = set(map(tuple, headers)), set(map(tuple, payments))
    known, paid = {row[0] for row in headers}, defaultdict(Decimal)
    for name, _, _, amount, _ in payments:
        paid[name] += amount or 0
    orphans = {row for row in payments if row[0] not in known}
    gaps = [(name, date, amount - paid[name]) for name, amount, date, _ in headers if amount is not None and date is not None]
    by_gap = defaultdict(list)
    for name, date, gap in gaps:
        if gap > 0:
            by_gap[gap].append((name, date))
    pairs = [
        (row[2] - date, name, row[0], last(row[1]), last(row[4]), row)
        for row in orphans
        if row[2] is not None and row[3] is not None
        for name, date in by_gap[row[3]]
        if dt.timedelta() <= row[2] - date <= window
    ]
    found, taken = {}, set()
    for _, name, *_, row in sorted(pairs, key=lambda pair: pair[:5]):
        if row not in found and name not in taken:
            found[row] = name
            taken.add(name)
    return {(*row, found.get(row)) for row in orphans}


@pytest.mark.parametrize("seed", range(3))
def test_shortest_pairs_come_first(spark, seed):
    rng, start = random.Random(seed), dt.datetime(2024, 9, 1)
    times = [start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 3, 20)) for _ in range(90)]
    headers = [(f"o{i}", rng.choice([Decimal(5), Decimal(7), None]), rng.choice([*times, None]), None) for i in range(150)]
    payments = [(f"p{rng.randrange(60)}", rng.choice([None, 1, 2]), rng.choice([*times, None]), Decimal(rng.choice([5, 5, 7, 3])), rng.choice("ab")) for _ in range(140)]
    payments += [(f"o{i}", 1, start, Decimal(rng.choice([2, 5])), None) for i in range(0, 150, 5)]
    found = match_orphan_payments(
        spark.createDataFrame(headers + headers[:9], ORDER_HEADERS), spark.createDataFrame(payments + payments[:9], ORDER_PAYMENTS), DAY
    ).collect()
    expected = plain_matches(headers, payments, DAY)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert sum(row[-1] is not None for row in expected) > 20


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_given_tables(spark, data_dir, tables):
    headers, payments = (read_table(spark, os.path.join(data_dir, tables), name) for name in ("order_headers", "order_payments"))
    found = match_orphan_payments(headers, payments).collect()
    expected = plain_matches(headers.collect(), payments.collect(), 7 * DAY)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
