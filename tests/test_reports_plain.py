"""Assembly and reports against plain Python over every row of the small tables."""

import collections
import os
from itertools import pairwise

import pytest

from orderflow.plans import assembly, reports
from orderflow.sources.tables import read_table

Count = collections.Counter


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return read_table(spark, folder, "order_docs").collect()


@pytest.fixture(scope="module")
def headers(spark, folder):
    return read_table(spark, folder, "order_headers").collect()


@pytest.fixture(scope="module")
def lines(spark, folder):
    return read_table(spark, folder, "order_payments").collect()


def frozen(value):
    """A row with its nested rows and lists as tuples."""
    return tuple(frozen(v) for v in value) if isinstance(value, (list, tuple)) else value


def bag(df):
    return Count(frozen(row) for row in df.collect())


def test_assembled_orders(spark, folder, headers, lines):
    paid = collections.defaultdict(list)
    for line in lines:
        order = [(value is None, value) for value in (line.pay_seq, line.paid_at, line.amount, line.pay_type)]
        paid[line.order_id].append((order, (line.order_id, line.paid_at, line.amount, line.pay_type)))

    def payments(order_id):
        # Nulls last; a placeholder stands in for them, as Python can't compare None.
        found = sorted(paid[order_id], key=lambda p: [(null, "" if null else v) for null, v in p[0]])
        return tuple(document for _, document in found)

    expected = Count(
        (
            h.order_id,
            h.order_id,
            h.amount,
            h.order_date,
            ((h.order_id, h.order_date, h.initial_state if h.initial_state is not None else "REQUESTED"),),
            payments(h.order_id),
        )
        for h in headers
    )
    assert bag(assembly.assemble_orders(spark, folder)) == expected


def test_payments_without_header(spark, folder, headers, lines):
    known = {h.order_id for h in headers}
    assert bag(assembly.orphan_payments(spark, folder)) == Count(tuple(p) for p in lines if p.order_id not in known)


def test_line_numbers_used_twice(spark, folder, lines):
    groups = collections.defaultdict(list)
    for line in lines:
        if line.pay_seq is not None:
            groups[line.order_id, line.pay_seq].append(tuple(line))
    expected = {key: (len(set(rows)), len(rows)) for key, rows in groups.items() if len(set(rows)) > 1}
    found = assembly.payment_seq_conflicts(spark, folder).collect()
    assert {(r.order_id, r.pay_seq): (r["versions"], r["rows"]) for r in found} == expected


def test_repeated_ids(spark, folder, docs):
    groups = collections.defaultdict(list)
    for doc in docs:
        if doc.id is not None:
            groups[doc.channel, doc.id].append(frozen(doc))
    expected = {key: (len(rows), len(set(rows))) for key, rows in groups.items() if len(rows) > 1}
    found = reports.duplicate_ids(spark, folder).collect()
    assert {(r["channel"], r["id"]): (r["rows"], r["versions"]) for r in found} == expected


def test_numbers_of_payments(spark, folder, docs):
    expected = Count((d.channel, None if d.payments is None else len(d.payments)) for d in docs)
    found = reports.payments_per_order(spark, folder).collect()
    assert {(r.channel, r.n_payments): r.orders for r in found} == expected


def test_payments_that_do_not_add_up(spark, folder, docs):
    expected = Count()
    for d in docs:
        if d.amount is not None and d.payments:
            paid = sum(p.amount for p in d.payments if p is not None and p.amount is not None)
            if paid != d.amount:
                expected[d.channel, d.key, d.id, d.amount, paid, d.amount - paid] += 1
    assert bag(reports.payment_shortfall(spark, folder)) == expected


def test_payments_naming_another_order(spark, folder, docs):
    expected = Count(
        (d.channel, d.id, place, p.orderId, p.amount)
        for d in docs
        for place, p in enumerate(d.payments or [])
        if p is not None and p.orderId != d.id
    )
    assert bag(reports.foreign_payment_refs(spark, folder)) == expected


def test_states_and_transitions(spark, folder, docs):
    states, with_state, moves, with_move = Count(), Count(), Count(), Count()
    for d in docs:
        history = d.trackings or []
        own = Count((d.channel, e.state) for e in history if e is not None)
        states.update(own)
        with_state.update(own.keys())
        steps = Count((a.state, b.state) for a, b in pairwise(history) if a is not None and b is not None)
        moves.update(steps)
        with_move.update(steps.keys())
    found = reports.state_counts(spark, folder).collect()
    assert {(r.channel, r.state): (r.entries, r.orders) for r in found} == {k: (states[k], with_state[k]) for k in states}
    found = reports.state_transitions(spark, folder).collect()
    assert {(r.from_state, r.to_state): (r.transitions, r.orders) for r in found} == {
        k: (moves[k], with_move[k]) for k in moves
    }


def test_orders_requested_again(spark, folder, docs):
    expected = Count()
    for d in docs:
        requests = sum(e is not None and e.state == "REQUESTED" for e in d.trackings or [])
        if requests > 1:
            last = d.trackings[-1]
            expected[d.channel, d.key, d.id, requests, len(d.trackings), last.state if last else None] += 1
    assert bag(reports.resubmitted_orders(spark, folder)) == expected
