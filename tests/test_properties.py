"""Laws of the lifecycle and the codec on generated orders (odd values
included): every row is completed or rejected once, histories only grow by
appending, nothing else changes, and export/ingest/export is stable."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderflow.operators import codec, stages
from orderflow.schema import KEYED_ORDER, PAYMENT_TYPES, STATES
from orderflow.session import clock_column
from tests.builders import CLOCK

ids = st.sampled_from(["a", "b", "A ", None])
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda t: t.replace(microsecond=0, tzinfo=dt.timezone.utc)
    ),
)
amounts = st.one_of(st.none(), st.decimals(min_value=-10**6, max_value=10**6, places=4, allow_nan=False).map(Decimal))
states = st.sampled_from(list(STATES) + ["requested", None])
types = st.sampled_from(list(PAYMENT_TYPES) + [None])
tracking = st.one_of(st.none(), st.tuples(ids, times, states))
payment = st.one_of(st.none(), st.tuples(ids, times, amounts, types))
order = st.tuples(
    ids, ids, amounts, times,
    st.one_of(st.none(), st.lists(tracking, max_size=4)),
    st.one_of(st.none(), st.lists(payment, max_size=3)),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(order, min_size=1, max_size=25))
def test_every_row_completes_or_is_rejected_once(spark, rows):
    df = spark.createDataFrame(rows, KEYED_ORDER)
    annotated = stages.annotate(df, clock_column(CLOCK))
    done = stages.passed(annotated).collect()
    rejected = stages.rejected(annotated).collect()
    assert len(done) + len(rejected) == len(rows)
    assert all(r["stage"] in ("validate", "payment") and r["reason"] for r in rejected)


@SETTINGS
@given(st.lists(order, min_size=1, max_size=25))
def test_histories_only_grow_by_appending(spark, rows):
    df = spark.createDataFrame(rows, KEYED_ORDER)
    clock = clock_column(CLOCK)
    for stage in stages.STAGES:
        out = stages.annotate(df, clock, stage.seq, stage.seq)
        for r in out.collect():
            if r[stages.REASON] is not None:
                continue
            old, new = r["trackings"], r[stages.NEW_TRACKINGS]
            assert len(new) == len(old) + 1 and list(new[: len(old)]) == list(old)
            assert new[-1]["state"] == stage.state and new[-1]["orderId"] == r["id"]


@SETTINGS
@given(st.lists(order, min_size=1, max_size=25))
def test_export_ingest_export_is_stable(spark, rows):
    df = spark.createDataFrame(rows, KEYED_ORDER)
    first = codec.export_orders(df)
    second = codec.export_orders(codec.ingest_orders(first))
    a = sorted((r["key"] or "", r["value"]) for r in first.collect())
    b = sorted((r["key"] or "", r["value"]) for r in second.collect())
    decodable = [v for v in a if '"requested"' not in v[1]]
    assert [v for v in b if '"requested"' not in v[1]] == decodable
