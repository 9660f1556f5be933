"""Matching payments that name no known order to orders that lack their amount.

An orphan fits an order when it closes the order's gap exactly and comes within
a window after it.  The pair with the shortest time between is taken first, and
so on.  On a time line of one amount such a pair always stands side by side once
the pairs between it are gone, so the matching is that of brackets: an order
opens one, an orphan closes the latest open one.  Brackets that belong together
follow each other on the same level of nesting, which running totals tell.

An amount may be very frequent, so totals run within an hour of one amount, and
over its hours through one row each.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.schema import AMOUNT


def open_gaps(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose payments do not reach their amount: ``order_id``, ``order_date`` and ``gap``."""
    paid = lines.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    gap = (F.col("amount") - F.coalesce("paid", F.lit(0))).cast(AMOUNT).alias("gap")
    return headers.join(paid, "order_id", "left").select("order_id", "order_date", gap).where("gap > 0")


def match_orphan_payments(headers: DataFrame, payments: DataFrame, window: timedelta = timedelta(days=7)) -> DataFrame:
    """Every payment line without a header, with the order it most likely belongs to.

    Exact copies count once.  Lines without a time or amount match no order.
    """
    headers, payments = headers.distinct(), payments.distinct()
    orphans = payments.join(headers.select("order_id"), "order_id", "left_anti")
    line = F.struct(*payments.columns)
    placed = F.col("paid_at").isNotNull() & (F.col("amount") > 0)
    opening = open_gaps(headers, payments).where(F.col("order_date").isNotNull())
    events = opening.select(
        F.col("gap").alias("amount"), F.col("order_date").alias("at"), F.lit(1).alias("step"), F.col("order_id").alias("order"), F.lit(None).cast(orphans.select(line).schema[0].dataType).alias("line")
    ).unionByName(orphans.where(placed).select("amount", F.col("paid_at").alias("at"), F.lit(-1).alias("step"), F.lit(None).cast("string").alias("order"), line.alias("line")))

    # Of orders at one time the smallest id stands last, next to the payments, of which the smallest stands first.
    order = [F.col("at"), F.desc("step"), F.desc("order"), F.col("line.order_id"), F.asc_nulls_last("line.pay_seq"), F.asc_nulls_last("line.pay_type")]
    in_hour = Window.partitionBy("amount", "hour").orderBy(*order)
    rows = events.withColumn("hour", F.date_trunc("hour", "at")).select(
        "*", F.row_number().over(in_hour).alias("number"), F.sum("step").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)).alias("depth")
    )
    hours = rows.groupBy("amount", "hour").agg(F.sum("step").alias("_steps"))
    earlier = Window.partitionBy("amount").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("amount", "hour", F.coalesce(F.sum("_steps").over(earlier), F.lit(0)).alias("_depth"))
    level = F.col("_depth") + F.col("depth") + F.when(F.col("step") < 0, 1).otherwise(0)
    levels = rows.join(hours, ["amount", "hour"]).withColumn("level", level)

    bracket = F.struct("at", "order")
    on_level = Window.partitionBy("amount", "level", "hour").orderBy("number")
    ends = levels.groupBy("amount", "level", "hour").agg(F.max_by(bracket, "number").alias("_end"))
    ends = ends.select("amount", "level", "hour", F.lag("_end").over(Window.partitionBy("amount", "level").orderBy("hour")).alias("_carried"))
    before = F.coalesce(F.lag(bracket).over(on_level), F.col("_carried"))
    closed = levels.join(ends, ["amount", "level", "hour"]).withColumn("_before", before).where("step < 0")
    near = F.unix_micros("at") - F.unix_micros("_before.at") <= window // timedelta(microseconds=1)
    matched = closed.select("line.*", F.when(near, F.col("_before.order")).alias("matched_order"))
    return matched.unionByName(orphans.where(~F.coalesce(placed, F.lit(False))).withColumn("matched_order", F.lit(None).cast("string")))
