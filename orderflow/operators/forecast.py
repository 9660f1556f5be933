"""When orders under way will probably be delivered.

What delivered orders took from each state on tells how long others will take
from there.  The times of a state are ranked without gathering them: an hour
that holds the wanted rank is found from counts per hour, and only the times
within it are ranked one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators import stages

DELIVERED = "SHIPMENT_DELIVERED"
HOUR = 3_600_000_000


def remaining_times(docs: DataFrame) -> DataFrame:
    """Microseconds from every entry to the order's next delivery, by state."""
    n = F.size("trackings")

    def to_delivery(entry: Column, i: Column) -> Column:
        delivery = F.get(F.filter(F.slice("trackings", i + 2, n), lambda e: e["state"] == DELIVERED), 0)
        return F.struct(entry["state"].alias("state"), (F.unix_micros(delivery["time"]) - F.unix_micros(entry["time"])).alias("micros"))

    return docs.select(F.inline(F.transform("trackings", to_delivery))).where((F.col("state") != DELIVERED) & F.col("micros").isNotNull())


def ranked_times(times: DataFrame, percents: list[int]) -> DataFrame:
    """For each state the smallest times that at least the given percents of its times do not exceed."""
    hour = F.floor(F.col("micros") / HOUR)
    hours = times.groupBy("state", hour.alias("hour")).agg(F.count("*").alias("n"))
    by_hour = Window.partitionBy("state").orderBy("hour")
    placed = hours.select(
        "state",
        "hour",
        F.sum("n").over(by_hour).alias("up_to"),
        "n",
        F.sum("n").over(Window.partitionBy("state")).alias("all"),
    ).select("*", F.explode(F.array(*map(F.lit, percents))).alias("percent"))
    rank = F.ceil(F.col("all") * F.col("percent") / 100) - F.col("up_to") + F.col("n")
    wanted = placed.withColumn("rank", rank).where("rank between 1 and n").select("state", "hour", "percent", "rank")
    counts = times.withColumn("hour", hour).join(wanted, ["state", "hour"]).groupBy("state", "percent", "rank", "micros").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("state", "percent").orderBy("micros"))
    reached = counts.withColumn("so_far", so_far).where("so_far >= rank")
    return reached.groupBy("state").pivot("percent", percents).agg(F.min("micros"))


def delivery_forecast(docs: DataFrame) -> DataFrame:
    """Probable and latest delivery of every order that the stages will carry to its end.

    Half of the delivered orders took no longer than to ``expected_at``, nine in
    ten no longer than to ``latest_at``; both are null without a last entry's
    time or without experience.
    """
    waiting = docs.where(F.col("channel").isin(*[stage.reads for stage in stages.STAGES]))
    judged = stages.annotate(waiting, F.current_timestamp(), stages.entry_seq_of(F.col("channel")))
    last = F.get("trackings", F.size("trackings") - 1)
    orders = judged.where(F.col(stages.REASON).isNull()).select("channel", "key", "id", last["state"].alias("state"), last["time"].alias("since"))

    def after(percent: int) -> Column:
        return F.timestamp_micros(F.unix_micros("since") + F.col(str(percent)))

    took = ranked_times(remaining_times(docs), [50, 90])
    return orders.join(took, "state", "left").select("channel", "key", "id", "state", "since", after(50).alias("expected_at"), after(90).alias("latest_at"))
