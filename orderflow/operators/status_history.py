"""Order statuses over time: validity periods and daily backlogs.

Both start from the candidates of :mod:`orderflow.operators.status`.  One
order may be sent over and over, so no step gathers all records of an id:
records are compared inside one hour of one id, and hours (or days) of an id
only through one summary row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from orderflow.operators.status import CURRENT

PERIODS = StructType(
    [
        StructField("id", StringType()),
        StructField("topic", StringType()),
        StructField("last_state", StringType()),
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
    ]
)


def reduce_moments(candidates: DataFrame) -> DataFrame:
    """Keep the greatest candidate per id and record time."""
    moment = F.col(f"{CURRENT}.record_ts").alias("_moment")
    return candidates.groupBy("id", moment).agg(F.max(CURRENT).alias(CURRENT)).select("id", CURRENT)


def periods(moments: DataFrame) -> DataFrame:
    """Successive moments of equal topic and last state as one period.

    ``valid_to`` is the start of the id's next period, null for the last one.
    """
    rows = moments.select(
        "id",
        F.date_trunc("hour", f"{CURRENT}.record_ts").alias("_hour"),
        F.col(f"{CURRENT}.record_ts").alias("valid_from"),
        F.struct(f"{CURRENT}.topic", f"{CURRENT}.last_state").alias("_status"),
    )
    hour = ["id", "_hour"]
    in_hour = Window.partitionBy(*hour).orderBy("valid_from")
    over_hours = Window.partitionBy("id").orderBy("_hour")

    ends = rows.groupBy(*hour).agg(F.max_by("_status", "valid_from").alias("_end"))
    ends = ends.select(*hour, F.lag("_end").over(over_hours).alias("_carried"))
    before = F.coalesce(F.lag("_status").over(in_hour), F.col("_carried"))
    changes = (
        rows.join(ends, hour)
        .withColumn("_before", before)
        .where(~F.col("_before").eqNullSafe(F.col("_status")))
        .select(*hour, "valid_from", "_status")
    )

    starts = changes.groupBy(*hour).agg(F.min("valid_from").alias("_start"))
    starts = starts.select(*hour, F.lead("_start").over(over_hours).alias("_following"))
    return changes.join(starts, hour).select(
        "id",
        "_status.topic",
        "_status.last_state",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(in_hour), F.col("_following")).alias("valid_to"),
    )


def daily_backlog(candidates: DataFrame) -> DataFrame:
    """Orders standing in each topic at the end of every day (UTC).

    An order that changes topic leaves one and enters another; the backlog is
    the running total of these moves, carried over days without records.
    """
    day = F.to_date(f"{CURRENT}.record_ts").alias("day")
    latest = candidates.groupBy("id", day).agg(F.max(CURRENT)["topic"].alias("topic"))
    before = F.lag("topic").over(Window.partitionBy("id").orderBy("day"))
    moved = latest.withColumn("_before", before)
    stays = F.col("_before").eqNullSafe(F.col("topic"))
    moves = F.array(
        F.struct("topic", F.when(stays, 0).otherwise(1).alias("change")),
        F.struct(F.col("_before").alias("topic"), F.when(stays, 0).otherwise(-1).alias("change")),
    )
    changes = (
        moved.select("day", F.inline(moves)).where(F.col("topic").isNotNull()).groupBy("day", "topic").agg(F.sum("change").alias("change"))
    )
    # From here on there is at most one row per day and topic.
    by_day = Window.partitionBy("topic").orderBy("day")
    last_day = F.max("day").over(Window.partitionBy())
    totals = changes.select(
        "topic",
        "day",
        F.sum("change").over(by_day).alias("orders"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day).alias("_until"),
    )
    days = F.explode(F.sequence("day", "_until")).alias("day")
    return totals.where("orders > 0").select(days, "topic", "orders")
