"""The fraud score separates later fraud, and learns only from early reports."""

import os
import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from orderflow.operators import fraud
from orderflow.plans.fraud import CUTOFF, fraud_score_model
from orderflow.sources.tables import read_table


def test_scores_of_later_orders(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.1")
    scores = fraud_score_model(spark, folder, out=scratch).cache()
    docs = read_table(spark, folder, "order_docs").where("id is not null")
    assert scores.count() == docs.select("id").distinct().count()
    assert scores.where("score is null or score < 0 or score > 1").count() == 0

    reports = read_table(spark, folder, "order_chargebacks").where("upper(trim(reason)) = 'FRAUD'")
    later = docs.groupBy("id").agg(F.min("orderDate").alias("placed")).where(F.col("placed") >= F.lit(CUTOFF))
    truth = reports.select(F.col("order_id").alias("id"), F.lit(1).alias("fraud")).distinct()
    ranked = later.join(scores, "id").join(truth, "id", "left").fillna(0, ["fraud"])
    rows = sorted((r.score, r.fraud) for r in ranked.collect())
    bad, good, below, wins = sum(f for _, f in rows), sum(1 - f for _, f in rows), 0, 0
    for _, is_fraud in rows:
        wins += below * is_fraud
        below += 1 - is_fraud
    assert bad >= 50
    assert wins / (bad * good) >= 0.85

    again = fraud.score(fraud.order_features(docs), PipelineModel.load(f"{scratch}/model"))
    assert again.join(scores.withColumnRenamed("score", "kept"), "id").where("abs(score - kept) > 1e-9").count() == 0


def test_without_known_fraud_all_scores_are_equal(spark, data_dir, scratch):
    early = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    scores = fraud_score_model(spark, os.path.join(data_dir, "sf0.001"), cutoff=early, out=scratch)
    assert scores.select("score").distinct().count() == 1


def test_later_and_undated_reports_teach_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    features = fraud.order_features(read_table(spark, folder, "order_docs"))
    reports = read_table(spark, folder, "order_chargebacks")
    early = reports.where(F.col("reported_at") < F.lit(CUTOFF))
    one, other = (fraud.labelled(features, r, CUTOFF) for r in (reports, early))
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
