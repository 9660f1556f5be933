"""Approximate reports within their error bounds, sampling, connected
components and the status table, against exact brute-force answers."""

import collections
import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest

from orderflow.plans import assembly, feed, reports, status
from tests import plain_decoder as ref
from tests.duckdb_compare import normalise


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("table set not present")
    return path


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_heavy_hitters_within_bounds(spark, folder):
    keys = collections.Counter(r["key"] for r in table(folder, "order_wire") if r["key"] is not None)
    n = sum(keys.values())
    got = feed.heavy_hitter_keys_approx(spark, folder).collect()
    assert len(got) <= 10
    listed = {r["key"]: r["est_records"] for r in got}
    for key, count in keys.items():
        if count > 0.01 * n:
            assert key in listed
    for key, est in listed.items():
        assert abs(est - keys[key]) <= 0.001 * n
        assert keys[key] >= 0.005 * n
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_distinct_orders_within_five_percent(spark, folder):
    exact = collections.defaultdict(set)
    groups = set()
    for r in table(folder, "order_wire"):
        day = r["record_ts"].astimezone(dt.timezone.utc).date()
        groups.add((r["topic"], day))
        if r["key"] is not None:
            exact[(r["topic"], day)].add(r["key"])
    got = {(r["topic"], r["day"]): r["approx_keys"] for r in feed.distinct_orders_approx(spark, folder).collect()}
    assert set(got) == groups
    for group, approx in got.items():
        true = len(exact[group])
        assert abs(approx - true) <= 0.05 * true


def test_amount_quantiles_rank_within_one_percent(spark, folder):
    rows = {tuple(r.values()) for r in table(folder, "order_headers")}
    amounts = sorted(r[1] for r in rows if r[1] is not None)
    n = len(amounts)
    for r in assembly.amount_quantiles_approx(spark, folder).collect():
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, a in enumerate(amounts) if a == r["amount"]]
        assert ranks, "quantile must be an input value"
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_sample_is_reproducible_and_near_the_fraction(spark, folder):
    a = feed.sample_feed(spark, folder, 0.01, 7)
    b = feed.sample_feed(spark, folder, 0.01, 7)
    assert collections.Counter(map(tuple, a.collect())) == collections.Counter(map(tuple, b.collect()))
    per_topic = collections.Counter(r["topic"] for r in table(folder, "order_wire"))
    kept = collections.Counter(r["topic"] for r in a.collect())
    for topic, rows in per_topic.items():
        mean = 0.01 * rows
        assert abs(kept[topic] - mean) <= 4 * math.sqrt(rows * 0.01 * 0.99) + 1e-9


def brute_force_components(docs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d in docs:
        for p in d["payments"] or []:
            if p is None or p["orderId"] is None or d["id"] is None or p["orderId"] == d["id"]:
                continue
            for v in (d["id"], p["orderId"]):
                parent.setdefault(v, v)
            a, b = find(d["id"]), find(p["orderId"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    return {v: (min(members), len(members)) for members in groups.values() for v in members}


def test_payment_link_components_match_union_find(spark, folder):
    expected = brute_force_components(table(folder, "order_docs"))
    got = {r["id"]: (r["component"], r["size"]) for r in reports.payment_link_components(spark, folder).collect()}
    assert got == expected


def test_order_status_matches_plain_decoder(spark, folder):
    best = {}
    rank = {c: i for i, c in enumerate(["orders", "frauds", "payments", "shipments", "transports", "deliveries", "completed"], 1)}
    for r in table(folder, "order_wire"):
        order, reason, _ = ref.decode(r["value"])
        if reason is not None or order[0] is None:
            continue
        trackings = order[3]
        last = None
        if trackings:
            last = trackings[-1][2] if trackings[-1] is not None else None
        sort_key = (r["record_ts"], rank.get(r["topic"], 0), r["topic_part"], r["record_offset"])
        row = (order[0], r["topic"], r["record_offset"], r["record_ts"], order[1],
               len(trackings) if trackings is not None else None, last)
        if order[0] not in best or sort_key > best[order[0]][0]:
            best[order[0]] = (sort_key, row)
    expected = {normalise(v[1]) for v in best.values()}
    got = {normalise(tuple(r)) for r in status.order_status_upsert(spark, folder).collect()}
    assert got == expected
