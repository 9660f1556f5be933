"""The six stages one by one (the base order and its history per stage), the
whole lifecycle, its edge cases and its plan."""

import pytest
from pyspark.sql import functions as F

from orderflow.operators import gates, stages
from orderflow.session import clock_column
from tests.builders import CLOCK, LIFECYCLE, channel_rows, keyed_orders, order

CASES = [(s, LIFECYCLE[: s.seq + 1]) for s in stages.STAGES]


@pytest.mark.parametrize("stage,history", CASES, ids=[s.name for s, _ in CASES])
def test_stage_emits_the_order_once_with_its_id(spark, stage, history):
    df = keyed_orders(spark, [order(states=history)])
    out = stages.run_stage(df, stage, clock_column(CLOCK)).collect()
    assert len(out) == 1
    assert out[0]["id"] == "order-1" and out[0]["key"] == "order-1"


@pytest.mark.parametrize("stage,history", CASES, ids=[s.name for s, _ in CASES])
def test_stage_appends_its_state_after_the_history(spark, stage, history):
    df = keyed_orders(spark, [order(states=history)])
    row = stages.run_stage(df, stage, clock_column(CLOCK)).collect()[0]
    states = [t["state"] for t in row["trackings"]]
    assert states == history + [stage.state]
    assert len(states) == stage.seq + 2
    last = row["trackings"][-1]
    assert last["orderId"] == "order-1"
    assert last["time"].replace(tzinfo=None) == CLOCK.replace(tzinfo=None)
    assert row["amount"] == order()[2] and row["payments"] is not None and len(row["payments"]) == 2


def run(spark, rows):
    df = keyed_orders(spark, rows)
    annotated = stages.annotate(df, clock_column(CLOCK))
    done = stages.passed(annotated).collect()
    rejected = stages.rejected(annotated).collect()
    return done, rejected


def test_key_differing_from_id_is_replaced(spark):
    done, _ = run(spark, [order(key=None), order(key="other")])
    assert [r["key"] for r in done] == ["order-1", "order-1"]


def test_null_id_completes_with_null_key_and_order_ids(spark):
    done, _ = run(spark, [order(id_=None, key="k")])
    assert len(done) == 1 and done[0]["key"] is None
    assert all(t["orderId"] is None for t in done[0]["trackings"][1:])


def test_duplicates_are_not_merged(spark):
    done, _ = run(spark, [order(), order()])
    assert len(done) == 2


def test_delivered_order_sent_again_grows_to_thirteen_entries(spark):
    done, _ = run(spark, [order(states=LIFECYCLE)])
    assert len(done[0]["trackings"]) == 13


@pytest.mark.parametrize(
    "trackings,reason",
    [
        (None, "MISSING_TRACKINGS"),
        ([], "MISSING_TRACKINGS"),
        ([None], "MISSING_TRACKINGS"),
        ("VALIDATED,REQUESTED", "NOT_REQUESTED"),
        ("requested", "NOT_REQUESTED"),
        (" REQUESTED", "NOT_REQUESTED"),
    ],
)
def test_validate_rejections(spark, trackings, reason):
    if isinstance(trackings, str):
        row = order(states=trackings.split(","))
    else:
        row = order(trackings=trackings)
    done, rejected = run(spark, [row])
    assert not done
    assert [(r["stage"], r["reason"]) for r in rejected] == [("validate", reason)]


def test_null_first_state_is_not_requested(spark):
    done, rejected = run(spark, [order(trackings=[("order-1", None, None)])])
    assert [(r["stage"], r["reason"]) for r in rejected] == [("validate", "NOT_REQUESTED")]


def test_payment_gate(spark):
    rows = [order(payments=[]), order(payments=None), order(payments=[None]), order(payments=[("x", None, None, None)])]
    done, rejected = run(spark, rows)
    assert len(done) == 2
    assert sorted((r["stage"], r["reason"]) for r in rejected) == [
        ("payment", "MISSING_PAYMENTS"),
        ("payment", "NO_PAYMENTS"),
    ]


def test_underpaid_or_foreign_payments_complete(spark):
    rows = [order(payments=[("other", None, None, "PIX")]), order(amount="999")]
    done, _ = run(spark, rows)
    assert len(done) == 2


def test_first_state_confirmed_with_null_payments_is_not_requested(spark):
    done, rejected = run(spark, [order(states=["CONFIRMED"], payments=None)])
    assert [(r["stage"], r["reason"]) for r in rejected] == [("validate", "NOT_REQUESTED")]


def test_empty_history_entering_at_shipments_completes_with_three_entries(spark):
    docs = channel_rows(spark, [("shipments", order(trackings=[]))])
    out = stages.run_stages(docs, clock_column(CLOCK), stages.entry_seq_of(F.col("channel"))).collect()
    assert [t["state"] for t in out[0]["trackings"]] == ["SHIPMENT_PREPARED", "SHIPMENT_DISPATCHED", "SHIPMENT_DELIVERED"]


def test_unpaid_order_reaches_the_payments_channel_then_is_rejected(spark):
    df = keyed_orders(spark, [order(payments=[])])
    clock = clock_column(CLOCK)
    frauds = stages.run_stage(df, "validate", clock)
    payments = stages.run_stage(frauds, "fraud", clock)
    assert len(payments.collect()[0]["trackings"]) == 3
    assert stages.run_stage(payments, "payment", clock).count() == 0


def test_conservation_and_trace_counts(spark):
    rows = [order(), order(payments=[]), order(trackings=None), order(states=["CONFIRMED"])]
    df = keyed_orders(spark, rows)
    annotated = stages.annotate(df, clock_column(CLOCK))
    assert stages.passed(annotated).count() + stages.rejected(annotated).count() == len(rows)
    trace = {r["label"]: r["count"] for r in stages.trace(annotated).groupBy("label").count().collect()}
    assert trace == {"orderValidate": 2, "orderFraud": 2, "orderPayment": 1, "orderPrepare": 1, "orderTransport": 1, "orderDelivery": 1}
    funnel = [tuple(r) for r in stages.stage_funnel(annotated).orderBy("seq").collect()]
    assert funnel[0] == (1, "validate", 4, 2, 2) and funnel[2] == (3, "payment", 2, 1, 1)


def test_append_tracking_keeps_null_history_null_and_key(spark):
    df = keyed_orders(spark, [order(trackings=None, key="k"), order(trackings=[], key="k")])
    out = gates.append_tracking(df, "CONFIRMED", clock_column(CLOCK)).collect()
    assert out[0]["trackings"] is None and out[0]["key"] == "k"
    assert [t["state"] for t in out[1]["trackings"]] == ["CONFIRMED"]


def test_lifecycle_plan_is_one_projection_without_shuffle_or_python(spark):
    df = keyed_orders(spark, [order()])
    plan = stages.run_lifecycle(df, clock_column(CLOCK))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fail_fast_raises_on_fatal_rows_only(spark, tmp_path):
    from orderflow.plans import lifecycle

    clean = channel_rows(spark, [("orders", order()), ("orders", order(states=["CONFIRMED"], payments=None)), ("orders", order(payments=[]))])
    folder = tmp_path / "clean"
    clean.write.parquet(str(folder / "order_docs.parquet"))
    assert lifecycle.lifecycle_fail_fast(spark, str(folder)).count() == 1

    fatal = channel_rows(spark, [("orders", order()), ("orders", order(payments=None))])
    folder = tmp_path / "fatal"
    fatal.write.parquet(str(folder / "order_docs.parquet"))
    with pytest.raises(Exception, match="MISSING_PAYMENTS"):
        lifecycle.lifecycle_fail_fast(spark, str(folder)).collect()


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    import os

    from orderflow.__main__ import main

    out = str(tmp_path / "completed")
    main(["lifecycle.run_lifecycle", os.path.join(data_dir, "sf0.001"), out, "--clock", "2024-10-05 15:04:05"])
    assert spark.read.parquet(out).count() == lifecycle_run_count(spark, os.path.join(data_dir, "sf0.001"))


def lifecycle_run_count(spark, folder):
    from orderflow.plans import lifecycle

    return lifecycle.run_lifecycle(spark, folder).count()
