"""How far disputed orders had got when their chargeback was reported.

Every chargeback looks up the latest history entry before it.  An order may be
sent or disputed over and over, so no step gathers all rows of an id: reports
and entries of one hour are compared, and hours only through one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DISPATCHED = "SHIPMENT_DISPATCHED"


def history_moments(docs: DataFrame) -> DataFrame:
    """The entry that counts at each time of an id: the last in its list, then the greatest state."""
    entries = docs.where(F.col("id").isNotNull()).select("id", F.posexplode("trackings").alias("position", "entry"))
    place = F.struct("position", "entry.state")
    return (
        entries.where(F.col("entry.time").isNotNull())
        .groupBy("id", F.col("entry.time").alias("at"))
        .agg(F.max(place)["state"].alias("state"), F.coalesce(F.bool_or(F.col("entry.state") == DISPATCHED), F.lit(False)).alias("dispatched"))
    )


def chargeback_order_state(chargebacks: DataFrame, docs: DataFrame) -> DataFrame:
    """Each chargeback with its order's state at that moment and whether it had been dispatched.

    Without an entry up to then, or a time of the report, the state is null.
    """
    status = F.struct("at", "state")
    none = F.lit(None).cast("struct<at: timestamp, state: string>")
    moments = history_moments(docs).select("id", "at", status.alias("status"), "dispatched", F.lit(None).cast("string").alias("reason"), F.lit(0).alias("report"))
    reports = chargebacks.select(
        F.col("order_id").alias("id"), F.col("reported_at").alias("at"), none.alias("status"), F.lit(False).alias("dispatched"), "reason", F.lit(1).alias("report")
    )
    rows = moments.unionByName(reports.where(F.col("at").isNotNull())).withColumn("hour", F.date_trunc("hour", "at"))

    hours = rows.groupBy("id", "hour").agg(F.max("status").alias("_last"), F.max("dispatched").alias("_any"))
    earlier = Window.partitionBy("id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        "id",
        "hour",
        F.last("_last", ignorenulls=True).over(earlier).alias("_before"),
        F.coalesce(F.max("_any").over(earlier), F.lit(False)).alias("_dispatched"),
    )
    so_far = Window.partitionBy("id", "hour").orderBy("at", "report").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.select(
        "*", F.last("status", ignorenulls=True).over(so_far).alias("_own"), F.max("dispatched").over(so_far).alias("_own_dispatched")
    )
    latest = F.coalesce("_own", "_before")
    known = (
        found.where("report = 1")
        .join(carried, ["id", "hour"])
        .select(
            F.col("id").alias("order_id"),
            F.col("at").alias("reported_at"),
            "reason",
            latest["state"].alias("state"),
            latest["at"].alias("since"),
            (F.col("_own_dispatched") | F.col("_dispatched")).alias("dispatched"),
        )
    )
    unknown = reports.where(F.col("at").isNull()).select(
        F.col("id").alias("order_id"), F.col("at").alias("reported_at"), "reason", F.lit(None).cast("string").alias("state"), F.lit(None).cast("timestamp").alias("since"), "dispatched"
    )
    return known.unionByName(unknown)
