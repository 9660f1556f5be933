"""The lifecycle as streaming queries, fused or staged.

*Fused*: one query runs orders from the entry channel to completed.  Its
file sink is partitioned by ``kind``: ``kind=passed`` holds completed orders
and ``kind=rejected`` the rejections with stage and reason.

*Staged*: one query per stage, each with its own checkpoint.  Stage *k*
reads the rows entering at its channel plus the orders stage *k-1* passed
on, and writes one sink whose ``kind=passed`` rows are the next channel (the
trace of that stage is their projection: one trace row per passed order)
and whose ``kind=rejected`` rows are its rejections.  Every intermediate
channel is therefore written and readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from orderflow.operators import feed_lifecycle, stages
from orderflow.schema import KEYED_ORDER, KEYED_ORDER_COLUMNS
from orderflow.sources.kafka import write_kafka_channel
from orderflow.sources.versions import ensure_folder
from orderflow.streaming.runner import finish, with_trigger

KIND = "kind"
PASSED = "passed"
REJECTED = "rejected"

OUTCOME_SCHEMA = StructType(
    [
        StructField("stage", StringType()),
        StructField("reason", StringType()),
        StructField("label", StringType()),
        StructField("state", StringType()),
        *KEYED_ORDER.fields,
        StructField(KIND, StringType()),
    ]
)


def outcome_rows(annotated: DataFrame, last: int = stages.LAST) -> DataFrame:
    """One row per input row: passed rows re-keyed with their new history and
    the label/state of the last stage passed; rejected rows as given."""
    ok = F.col(stages.REASON).isNull()
    labels = F.array(*[F.lit(s.label) for s in stages.STAGES])
    states = F.array(*[F.lit(s.state) for s in stages.STAGES])
    return annotated.select(
        F.col(stages.STAGE).alias("stage"),
        F.col(stages.REASON).alias("reason"),
        F.when(ok, F.element_at(labels, last + 1)).alias("label"),
        F.when(ok, F.element_at(states, last + 1)).alias("state"),
        F.when(ok, F.col("id")).otherwise(F.col("key")).alias("key"),
        "id",
        "amount",
        "orderDate",
        F.when(ok, F.col(stages.NEW_TRACKINGS)).otherwise(F.col("trackings")).alias("trackings"),
        "payments",
        F.when(ok, F.lit(PASSED)).otherwise(F.lit(REJECTED)).alias(KIND),
    )


def start_outcome_sink(
    outcomes: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    writer = (
        outcomes.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy(KIND)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, available_now, interval).start()


def start_fused(
    source: DataFrame,
    out: str,
    checkpoint: str,
    clock: Column,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the fused lifecycle over a stream of typed orders of ``orders``."""
    return start_outcome_sink(outcome_rows(stages.annotate(source, clock)), out, checkpoint, available_now, interval)


def read_outcomes(spark: SparkSession, out: str, kind: str | None = None) -> DataFrame:
    """Committed rows of an outcome sink (optionally one kind)."""
    rows = spark.read.schema(OUTCOME_SCHEMA).parquet(out)
    return rows.where(F.col(KIND) == kind) if kind else rows


def read_outcomes_stream(spark: SparkSession, out: str) -> DataFrame:
    return spark.readStream.schema(OUTCOME_SCHEMA).parquet(out)


def completed_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col(KIND) == PASSED).select(*KEYED_ORDER_COLUMNS)


def rejected_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col(KIND) == REJECTED).select("stage", "reason", *KEYED_ORDER_COLUMNS)


def trace_rows(outcomes: DataFrame) -> DataFrame:
    """Trace of a single-stage sink: one row per passed order."""
    return outcomes.where(F.col(KIND) == PASSED).select(
        "label", "key", "id", F.size("trackings").cast("int").alias("entries"), "state"
    )


def stage_folder(run: str, stage: stages.Stage) -> str:
    return f"{run}/stages/{stage.name}"


def _stage_query(spark, entering, run, clock, stage, available_now, interval) -> StreamingQuery:
    own = entering.where(F.col("channel") == stage.reads).select(*KEYED_ORDER_COLUMNS)
    if stage.seq > 0:
        before = stages.STAGES[stage.seq - 1]
        own = own.unionByName(completed_rows(read_outcomes_stream(spark, stage_folder(run, before))))
    annotated = stages.annotate(own, clock, stage.seq, stage.seq)
    return start_outcome_sink(
        outcome_rows(annotated, stage.seq),
        stage_folder(run, stage),
        f"{run}/checkpoints/{stage.name}",
        available_now,
        interval,
        name=f"stage_{stage.name}",
    )


def run_staged(
    spark: SparkSession,
    entering: DataFrame,
    run: str,
    clock: Column,
) -> list[StreamingQuery]:
    """Drain the available input through the six stage queries, one after
    the other in lifecycle order (each ``availableNow``).

    ``entering`` is a stream of typed orders with a ``channel`` column; a row
    enters at the stage reading its channel.  Each stage's sink is under
    ``<run>/stages/<name>`` and its checkpoint under ``<run>/checkpoints``.
    """
    return [finish(_stage_query(spark, entering, run, clock, s, True, None)) for s in stages.STAGES]


def start_staged(
    spark: SparkSession,
    entering: DataFrame,
    run: str,
    clock: Column,
    interval: str = "10 seconds",
) -> list[StreamingQuery]:
    """Start the six stage queries to run continuously side by side, each
    with its own processing-time trigger and checkpoint; a stage picks up
    what the stage before it commits.  Returns the running queries."""
    for stage in stages.STAGES:
        ensure_folder(spark, stage_folder(run, stage))
    return [_stage_query(spark, entering, run, clock, s, False, interval) for s in stages.STAGES]


def read_staged_channels(spark: SparkSession, run: str) -> DataFrame:
    """Every record written by a stage, with the channel it was written to."""
    frames = [
        completed_rows(read_outcomes(spark, stage_folder(run, s))).select(
            F.lit(s.writes).alias("channel"), *KEYED_ORDER_COLUMNS
        )
        for s in stages.STAGES
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def start_trace(
    source: DataFrame, out: str, checkpoint: str, clock: Column, available_now: bool = True
) -> StreamingQuery:
    """Stream the per-stage trace of the fused lifecycle to a file sink."""
    rows = stages.trace(stages.annotate(source, clock))
    writer = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


def start_from_records(
    records: DataFrame,
    out: str,
    checkpoint: str,
    clock: Column,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Run all six stages over a stream of JSON records.

    One file sink takes every record's result: completed records as keyed
    JSON, rejected ones with stage and reason, and the stages each one passed.
    They are committed together, so read them with ``read_record_results``.
    """
    results = feed_lifecycle.result_rows(feed_lifecycle.feed_outcomes(records, clock))
    return start_outcome_sink(results, out, checkpoint, available_now, interval)


def read_record_results(spark: SparkSession, out: str) -> DataFrame:
    """Committed results (see ``feed_lifecycle.passed_records``, ``rejected_records``, ``trace_rows``)."""
    return spark.read.schema(feed_lifecycle.RESULT).parquet(out)


def forward_completed(
    spark: SparkSession, out: str, servers: str, channel: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Send the completed records of ``start_from_records`` to a message broker.

    A query of its own, so the broker may be down without holding up the
    lifecycle.  A batch repeated after a failure may be sent twice.
    """
    ensure_folder(spark, out)
    results = spark.readStream.schema(feed_lifecycle.RESULT).parquet(out)
    return write_kafka_channel(feed_lifecycle.passed_records(results), servers, channel, checkpoint, available_now)
