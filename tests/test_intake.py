"""Orders assembled from two streams against the batch job."""

import collections
import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from orderflow.operators.codec import export_orders
from orderflow.plans import assembly, streams
from orderflow.schema import KEYED_RECORD, ORDER_HEADERS, ORDER_PAYMENTS
from orderflow.sources.channels import read_channel_folder
from orderflow.sources.tables import read_table_stream
from orderflow.streaming import groups, intake
from orderflow.streaming.runner import finish
from tests.duckdb_compare import normalise


def bag(frame):
    return collections.Counter(normalise(tuple(row)) for row in frame.collect())


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_documents_equal_the_batch_job(spark, data_dir, scratch, tables):
    folder, run = os.path.join(data_dir, tables), f"{scratch}/run"
    documents = assembly.assemble_orders(spark, folder)
    assert bag(streams.order_intake_stream(spark, folder, run=run)) == bag(documents)
    assert bag(read_channel_folder(spark, f"{run}/channels/orders", KEYED_RECORD)) == bag(export_orders(documents))
    assert bag(intake.read_intake(spark, f"{run}/results", intake.ORPHAN)) == bag(assembly.orphan_payments(spark, folder).select(*ORDER_PAYMENTS.names))
    assert intake.read_intake(spark, f"{run}/results", intake.LATE).count() == 0


def test_orders_wait_for_both_streams_and_late_lines_are_listed(spark, scratch):
    start, run = datetime(2024, 9, 1), f"{scratch}/run"

    def arrive(headers=(), lines=(), ended=False):
        rows = [(name, Decimal(9), day and start + timedelta(days=day), None) for name, day in headers]
        spark.createDataFrame(rows, ORDER_HEADERS).coalesce(1).write.mode("append").parquet(f"{scratch}/order_headers.parquet")
        rows = [(name, seq, start + timedelta(days=day), Decimal(3), "PIX") for name, seq, day in lines]
        spark.createDataFrame(rows, ORDER_PAYMENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/order_payments.parquet")
        found = streams.order_intake_stream(spark, scratch, run=run, ended=ended).collect()
        return sorted((row["id"], len(row["payments"])) for row in found)

    assert arrive([("a", 1), ("b", 2), ("c", None)], [("a", 1, 1)]) == []
    assert arrive([("d", 30)], [("a", 2, 5)]) == []  # lines have not passed the date of a by seven days
    assert arrive([("e", 31)], [("b", 1, 8.5)]) == [("a", 2)]
    assert arrive([], [("a", 3, 2), ("x", 1, 3), ("c", 1, 4)]) == [("a", 2)]
    everything = [("a", 2), ("b", 1), ("c", 1), ("d", 0), ("e", 0)]
    assert arrive(ended=True) == everything
    late, orphans = (intake.read_intake(spark, f"{run}/results", kind).collect() for kind in (intake.LATE, intake.ORPHAN))
    assert [(row["order_id"], row["pay_seq"]) for row in late] == [("a", 3)]
    assert [(row["order_id"], row["amount"]) for row in orphans] == [("x", Decimal(3))]
    assert read_channel_folder(spark, f"{run}/channels/orders", KEYED_RECORD).count() == len(everything)


def test_orders_share_state_in_groups(spark, scratch, monkeypatch):
    # Made-up orders; rows without an id match nothing, but none is lost.
    monkeypatch.setattr(groups, "GROUPS", 3)
    day, names = datetime(2024, 9, 1), [None, *[f"o{i}" for i in range(20)]]
    spark.createDataFrame([(name, Decimal(9), day, None) for name in names], ORDER_HEADERS).write.parquet(f"{scratch}/order_headers.parquet")
    spark.createDataFrame([(name, 1, day, Decimal(3), "PIX") for name in names], ORDER_PAYMENTS).write.parquet(f"{scratch}/order_payments.parquet")
    intake.end_input(spark, f"{scratch}/closing")
    arriving = [read_table_stream(spark, scratch, name) for name in ("order_headers", "order_payments")]
    query = finish(intake.start_intake(*arriving, f"{scratch}/closing", f"{scratch}/out", f"{scratch}/checkpoint"))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
    found = {row["id"]: len(row["payments"]) for row in intake.read_intake(spark, f"{scratch}/out").collect()}
    assert found == {name: int(name is not None) for name in names}
    assert [row["order_id"] for row in intake.read_intake(spark, f"{scratch}/out", intake.ORPHAN).collect()] == [None]
