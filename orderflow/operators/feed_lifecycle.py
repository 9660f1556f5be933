"""The lifecycle run straight from channel records (JSON on the wire).

``feed_outcomes`` decodes each record once and runs the stages in the same
projection, giving every record exactly one outcome: completed, or rejected
at one stage (``ingest`` for records that do not decode) with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from orderflow.functions.codec import encode_order
from orderflow.operators import stages
from orderflow.operators.codec import DECODED, decode_records
from orderflow.schema import ORDER_FIELDS

INGEST = "ingest"
OUTCOME = "outcome"


def feed_outcomes(
    records: DataFrame,
    clock: Column,
    entry: int | Column = 0,
    last: int = stages.LAST,
    single: bool = False,
) -> DataFrame:
    """Decode records and run stages ``entry``..``last`` (or each row's own stage
    with ``single``); rejected rows carry stage and reason, ingest failures
    included."""
    cols = records.columns
    decoded = decode_records(records)
    d = F.col(DECODED)
    flat = decoded.select(
        *cols,
        d["reason"].alias("_ingest_reason"),
        *[d["order"][f].alias(f) for f in ORDER_FIELDS],
    )
    annotated = stages.annotate(flat, clock, entry, last, single)
    failed = F.col("_ingest_reason").isNotNull()
    stage = F.when(failed, F.lit(INGEST)).otherwise(F.col(stages.STAGE))
    reason = F.coalesce(F.col("_ingest_reason"), F.col(stages.REASON))
    outcome = F.when(reason.isNull(), F.lit("completed")).otherwise(F.concat(stage, F.lit(":"), reason))
    keep = [c for c in annotated.columns if c not in (stages.STAGE, stages.REASON, stages.REJECT_SEQ, "_ingest_reason")]
    return annotated.select(
        *keep,
        F.when(failed, F.lit(-1)).otherwise(F.col(stages.REJECT_SEQ)).alias(stages.REJECT_SEQ),
        stage.alias(stages.STAGE),
        reason.alias(stages.REASON),
        outcome.alias(OUTCOME),
    )


def conservation(outcomes: DataFrame) -> DataFrame:
    """Records per outcome ('completed' or 'stage:reason')."""
    return outcomes.groupBy(OUTCOME).agg(F.count(F.lit(1)).alias("records"))


def feed_rejections(outcomes: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rejected records with position, key as given, stage and reason."""
    extra = extra or []
    return outcomes.where(F.col(stages.REASON).isNotNull()).select(
        *extra, "key", F.col(stages.STAGE).alias("stage"), F.col(stages.REASON).alias("reason")
    )


def feed_trace(outcomes: DataFrame, last: int = stages.LAST, single: bool = False, extra=None) -> DataFrame:
    """Trace rows of the decoded records (records failing ingest emit none)."""
    return stages.trace(outcomes.where(F.col(stages.STAGE).isNull() | (F.col(stages.STAGE) != INGEST)), last, extra, single)


def redelivery_fanout(outcomes: DataFrame) -> DataFrame:
    """Completed outputs per channel partition, counting redeliveries.

    The stages do not deduplicate, so every delivery of a record that
    completes yields one more completed order downstream.  Per partition:
    distinct positions, records delivered, positions that complete, completed
    outputs and the outputs beyond one per position.  Copies of a position
    collapse in a map-side partial aggregate before any shuffle.
    """
    completed = (F.col(OUTCOME) == "completed").cast("int")
    per_position = outcomes.groupBy("topic_part", "record_offset").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max(completed).alias("completed")
    )
    return (
        per_position.groupBy("topic_part")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.sum("deliveries").cast("long").alias("records"),
            F.sum("completed").cast("long").alias("completed_positions"),
            F.sum(F.col("deliveries") * F.col("completed")).cast("long").alias("completed_outputs"),
        )
        .withColumn("duplicate_outputs", F.col("completed_outputs") - F.col("completed_positions"))
    )


PASSED = "passed"
REJECTED = "rejected"
STEP = StructType(
    [StructField("label", StringType()), StructField("entries", IntegerType()), StructField("state", StringType())]
)
# One row per record read.  Passed records stand as in the next channel;
# rejected ones as they came.  ``steps`` are the stages that passed it on.
RESULT = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("id", StringType()),
        StructField("stage", StringType()),
        StructField("reason", StringType()),
        StructField("steps", ArrayType(STEP)),
        StructField("kind", StringType()),
    ]
)


def result_rows(outcomes: DataFrame, entry: int = 0, last: int = stages.LAST) -> DataFrame:
    """Outcomes of stages ``entry``..``last`` as rows of ``RESULT``."""
    done = F.col(stages.REASON).isNull()
    document = encode_order(
        F.col("id"), F.col("amount"), F.col("orderDate"), F.col(stages.NEW_TRACKINGS), F.col("payments")
    )
    steps = [
        F.struct(
            F.lit(s.label).alias("label"),
            (F.size("trackings") + s.seq - entry + 1).cast("int").alias("entries"),
            F.lit(s.state).alias("state"),
        )
        for s in stages.STAGES[entry : last + 1]
    ]
    count = F.when(done, F.lit(len(steps))).otherwise(F.greatest(F.col(stages.REJECT_SEQ) - entry, F.lit(0)))
    return outcomes.select(
        F.when(done, F.col("id")).otherwise(F.col("key")).alias("key"),
        F.when(done, document).otherwise(F.col("value")).alias("value"),
        "id",
        F.col(stages.STAGE).alias("stage"),
        F.col(stages.REASON).alias("reason"),
        F.slice(F.array(*steps), F.lit(1), count).alias("steps"),
        F.when(done, F.lit(PASSED)).otherwise(F.lit(REJECTED)).alias("kind"),
    )


def passed_records(results: DataFrame) -> DataFrame:
    """Keyed JSON records of the next channel."""
    return results.where(F.col("kind") == PASSED).select("key", "value")


def rejected_records(results: DataFrame) -> DataFrame:
    """Rejected records as they came, with stage and reason."""
    return results.where(F.col("kind") == REJECTED).select("stage", "reason", "key", "value")


def trace_rows(results: DataFrame) -> DataFrame:
    """One row per record and stage that passed it on."""
    return results.select("id", F.inline("steps")).select("label", F.col("id").alias("key"), "id", "entries", "state")
