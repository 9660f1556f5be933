"""The fraud stage holds the highest scores, at most a given share of all ids."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.operators import fraud
from orderflow.plans.fraud import CUTOFF, lifecycle_with_fraud_check
from orderflow.plans.lifecycle import run_lifecycle
from orderflow.schema import KEYED_ORDER
from orderflow.sources.channels import read_channel_folder
from orderflow.sources.tables import channel_docs, read_table


@pytest.mark.parametrize("share", [0.0, 0.1, 0.25, 0.5, 1.0])
@pytest.mark.parametrize("scores", [[0.0] * 9, [0.1, 0.1, 0.1, 0.2, 0.9, 0.9, 1.0, 0.0], [i / 40 for i in range(40)]])
def test_as_many_are_held_as_the_share_allows(spark, scores, share):
    passing = fraud.highest_passing_level(spark.createDataFrame([(s,) for s in scores], "score double"), share)
    allowed = [t for t in scores if sum(s > t for s in scores) <= share * len(scores)]
    assert [s for s in scores if s * fraud.LEVELS > passing + 1e-6] == [s for s in scores if s > min(allowed)]


def test_no_scores_hold_nothing(spark):
    assert fraud.highest_passing_level(spark.createDataFrame([], "score double"), 0.1) == fraud.LEVELS


def _reason(row, threshold) -> str:
    """What the lifecycle makes of one order, check by check."""
    first = (row.trackings or [None])[0]
    if first is None:
        return "MISSING_TRACKINGS"
    if first.state != "REQUESTED":
        return "NOT_REQUESTED"
    if row.score is not None and row.score > threshold:
        return "HELD"
    if row.payments is None:
        return "MISSING_PAYMENTS"
    return "COMPLETED" if row.payments else "NO_PAYMENTS"


def test_outcomes_and_what_is_written(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.1")
    clock = "2024-12-01 00:00:00"
    got = lifecycle_with_fraud_check(spark, folder, clock=clock, out=scratch).cache()
    scores = spark.read.parquet(f"{scratch}/scores")
    held = got.where("outcome = 'HELD'")
    threshold = held.agg(F.min("score")).first()[0]
    assert scores.where(F.col("score") >= threshold).count() <= 0.1 * scores.count()

    below = threshold - 1e-12
    docs = channel_docs(spark, folder, "orders").join(scores, "id", "left")
    expected = Counter((r.key, r.id, r.score, _reason(r, below)) for r in docs.collect())
    assert Counter(map(tuple, got.collect())) == expected

    completed = read_channel_folder(spark, f"{scratch}/channels/completed", KEYED_ORDER)
    plain = run_lifecycle(spark, folder, clock).join(held.select("id").distinct(), "id", "left_anti")
    columns = KEYED_ORDER.fieldNames()
    assert completed.select(columns).exceptAll(plain.select(columns)).isEmpty()
    assert completed.count() == plain.count() == got.where("outcome = 'COMPLETED'").count()
    assert spark.read.parquet(f"{scratch}/held").count() == held.count()

    reports = read_table(spark, folder, "order_chargebacks").where("upper(trim(reason)) = 'FRAUD'")
    placed = read_table(spark, folder, "order_docs").groupBy("id").agg(F.min("orderDate").alias("placed"))
    later = placed.where(F.col("placed") >= F.lit(CUTOFF)).join(reports, placed["id"] == reports["order_id"], "left_semi")
    reached = got.where("outcome not in ('MISSING_TRACKINGS', 'NOT_REQUESTED')").join(later, "id")
    total = reached.select("id").distinct().count()
    assert total >= 50
    assert reached.where("outcome = 'HELD'").select("id").distinct().count() >= 0.4 * total
