"""A fraud score per order, learned from chargebacks.

A logistic regression over the amount, the hour of the order and the payments
(how many and of which types).  All features come from one projection and are
never null, so every order gets a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators import stages
from orderflow.schema import PAYMENT_TYPES

PAYMENT_COUNTS = (1, 2, 3, 4, 8)
FEATURES = [
    "no_amount",
    "log_amount",
    *[f"hour_{hour}" for hour in range(24)],
    *[f"pays_{count}" for count in PAYMENT_COUNTS],
    *[f"type_{name}" for name in PAYMENT_TYPES],
]

HELD = "HELD"
LEVELS = 100_000
"""Levels that scores are told apart by when some of them are held."""


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("double")


def order_features(orders: DataFrame) -> DataFrame:
    """One row per non-null id: its order time and features.

    An id with differing rows keeps the greatest row by time and features, so
    repeated and re-sent orders weigh once.
    """
    amount = F.greatest(F.col("amount").cast("double"), F.lit(0.0))
    types = F.transform("payments", lambda p: p["type"])
    values = [
        _flag(F.col("amount").isNull()),
        F.coalesce(F.log1p(amount), F.lit(0.0)),
        *[_flag(F.hour("orderDate") == hour) for hour in range(24)],
        *[_flag(F.size("payments") >= count) for count in PAYMENT_COUNTS],
        *[_flag(F.array_contains(types, name)) for name in PAYMENT_TYPES],
    ]
    row = F.struct("orderDate", *[value.alias(name) for name, value in zip(FEATURES, values)])
    return orders.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(row).alias("_row")).select("id", "_row.*")


def labelled(features: DataFrame, chargebacks: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Orders placed before ``cutoff`` with label 1 where fraud was reported before it."""
    known = (F.upper(F.trim("reason")) == "FRAUD") & (F.col("reported_at") < F.lit(cutoff))
    fraud = chargebacks.where(known).select(F.col("order_id").alias("id"), F.lit(1.0).alias("label")).distinct()
    placed = features.where(F.col("orderDate") < F.lit(cutoff))
    return placed.join(fraud, "id", "left").fillna(0.0, ["label"])


def learn(examples: DataFrame) -> PipelineModel:
    """Fit the model on labelled orders of both kinds."""
    regression = LogisticRegression(regParam=0.001, maxIter=100)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(examples)


def score(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """A score from 0 to 1 per id; 0 for all when there is no model."""
    if model is None:
        return features.select("id", F.lit(0.0).alias("score"))
    return model.transform(features).select("id", vector_to_array("probability")[1].alias("score"))


def _level(value: Column) -> Column:
    return F.ceil(value * LEVELS)


def highest_passing_level(scores: DataFrame, share: float) -> int:
    """The lowest level that at most ``share`` of all scores lie above.

    Scores are counted per level first, so the running total goes over
    :data:`LEVELS` rows at most, however many orders there are.
    """
    counts = scores.groupBy(_level(F.col("score")).alias("level")).agg(F.count("*").alias("n"))
    totals = counts.select(
        "level",
        (F.sum("n").over(Window.orderBy(F.desc("level"))) - F.col("n")).alias("above"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    lowest = totals.where(F.col("above") <= share * F.col("total")).agg(F.min("level")).first()[0]
    return LEVELS if lowest is None else lowest


def hold_suspicious(annotated: DataFrame, scores: DataFrame, passing: int) -> DataFrame:
    """Add ``score``, and let the fraud stage reject rows above the level ``passing`` as held.

    ``annotated`` comes from :func:`stages.annotate`.  Rows that an earlier
    stage rejects never reach the fraud stage, and a null id has no score;
    neither is held.
    """
    fraud = stages.stage_named("fraud")
    reached = F.col(stages.REASON).isNull() | (F.col(stages.REJECT_SEQ) >= fraud.seq)
    held = reached & F.coalesce(_level(F.col("score")) > passing, F.lit(False))
    scored = annotated.join(scores.select("id", "score"), "id", "left").select(*annotated.columns, "score", held.alias("_held"))
    verdict = {stages.REJECT_SEQ: fraud.seq, stages.STAGE: fraud.name, stages.REASON: HELD}
    changed = {name: F.when(F.col("_held"), F.lit(value)).otherwise(F.col(name)) for name, value in verdict.items()}
    return scored.withColumns(changed).drop("_held")
