"""Learning a fraud score from chargebacks, and holding suspicious orders by it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import fraud, stages
from orderflow.session import ClockLike, clock_column, configure_session, new_run_folder
from orderflow.sources.channels import replace_channel
from orderflow.sources.tables import channel_docs, read_table
from orderflow.sources.versions import stored_once

CUTOFF = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)


def fraud_score_model(
    spark: SparkSession, folder: str, cutoff: dt.datetime = CUTOFF, out: str | None = None
) -> DataFrame:
    """Score every order id by a model of the fraud reported before ``cutoff``.

    The model is kept at ``out/model``; ``PipelineModel.load`` and
    ``fraud.score`` apply it to new orders.  Without any known fraud there is
    nothing to learn: no model is written and every score is 0.
    """
    configure_session(spark)
    run = out or new_run_folder(spark, "fraud-score")
    features = stored_once(fraud.order_features(read_table(spark, folder, "order_docs")), f"{run}/features")
    chargebacks = read_table(spark, folder, "order_chargebacks")
    examples = stored_once(fraud.labelled(features, chargebacks, cutoff), f"{run}/examples")
    if examples.where("label = 1").isEmpty():
        return fraud.score(features, None)
    model = fraud.learn(examples)
    model.write().overwrite().save(f"{run}/model")
    return fraud.score(features, model)


def lifecycle_with_fraud_check(
    spark: SparkSession,
    folder: str,
    clock: ClockLike = None,
    cutoff: dt.datetime = CUTOFF,
    share: float = 0.1,
    out: str | None = None,
) -> DataFrame:
    """The outcome of every order waiting in ``orders`` when suspicious ones are held.

    The fraud stage holds orders that score above a threshold, which at most
    ``share`` of all scored ids exceed.  Completed orders are written to
    ``out/channels/completed`` and held ones, with their score, to
    ``out/held`` for review; the model stays at ``out/scoring/model``.  A run
    into the same ``out`` replaces what the earlier one wrote.
    """
    configure_session(spark)
    run = out or new_run_folder(spark, "fraud-check")
    scores = stored_once(fraud_score_model(spark, folder, cutoff, f"{run}/scoring"), f"{run}/scores")
    annotated = stages.annotate(channel_docs(spark, folder, "orders"), clock_column(clock, spark))
    checked = fraud.hold_suspicious(annotated, scores, fraud.highest_passing_level(scores, share))
    outcomes = stored_once(checked, f"{run}/outcomes")
    replace_channel(stages.passed(outcomes), f"{run}/channels/completed")
    held = outcomes.where(F.col(stages.REASON) == fraud.HELD)
    held.select("score", "key", "id", "amount", "orderDate", "trackings", "payments").write.mode("overwrite").parquet(f"{run}/held")
    return outcomes.select("key", "id", "score", F.coalesce(F.col(stages.REASON), F.lit("COMPLETED")).alias("outcome"))
