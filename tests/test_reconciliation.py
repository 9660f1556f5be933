"""Payment reconciliation by lifecycle outcome, checked against a plain
Python count over small made-up documents with odd rows."""

from decimal import Decimal

from orderflow.plans import lifecycle
from tests.builders import channel_rows, order, payment

ZERO = Decimal(0)


def _rows():
    # Made-up documents: every id, amount and payment is invented for the test.
    return [
        ("orders", order("paid-exactly")),
        ("orders", order("underpaid", payments=[payment("underpaid", "100"), None])),
        ("orders", order("overpaid", payments=[payment("overpaid", "400"), payment("overpaid", "300")])),
        ("orders", order("no-amount", amount=None)),
        ("orders", order("null-pay-amount", payments=[(None, None, None, "CRYPTO")])),
        ("orders", order("copy", payments=[payment("copy", "1")])),
        ("orders", order("copy", payments=[payment("copy", "1")])),
        ("orders", order("empty", payments=[])),
        ("orders", order("missing", payments=None)),
        ("orders", order("not-requested", states=("VALIDATED",))),
        ("orders", order("no-history", trackings=None)),
        ("completed", order("other-channel", payments=[payment("other-channel", "1")])),
    ]


def _expected(rows):
    out = {}
    for channel, (_key, _id, amount, _date, trackings, payments) in rows:
        if channel != "orders":
            continue
        if not trackings or trackings[0] is None or trackings[0][2] != "REQUESTED":
            outcome = "validate"
        elif not payments:
            outcome = "payment"
        else:
            outcome = "completed"
        paid = sum((p[2] for p in payments or [] if p is not None and p[2] is not None), ZERO)
        acc = out.setdefault(outcome, [0, 0, 0, 0, 0, ZERO, ZERO])
        acc[0] += 1
        if amount is None:
            continue
        acc[1] += 1
        acc[2] += paid != amount
        acc[3] += paid < amount
        acc[4] += paid > amount
        acc[5] += max(amount - paid, ZERO)
        acc[6] += max(paid - amount, ZERO)
    return {k: tuple(v) for k, v in out.items()}


def test_reconciliation_matches_a_plain_count(spark, tmp_path):
    rows = _rows()
    folder = str(tmp_path)
    channel_rows(spark, rows).write.parquet(f"{folder}/order_docs.parquet")
    result = lifecycle.payment_reconciliation(spark, folder)
    assert result.columns == [
        "outcome",
        "orders",
        "comparable",
        "mismatched",
        "underpaid",
        "overpaid",
        "shortfall_total",
        "excess_total",
    ]
    got = {r["outcome"]: tuple(r)[1:] for r in result.collect()}
    assert got == _expected(rows)
    assert got["completed"][:5] == (7, 6, 5, 4, 1)


def test_reconciliation_plan_has_one_small_exchange_and_no_python(spark, tmp_path):
    folder = str(tmp_path)
    channel_rows(spark, _rows()).write.parquet(f"{folder}/order_docs.parquet")
    plan = lifecycle.payment_reconciliation(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
