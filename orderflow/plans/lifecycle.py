"""Lifecycle jobs over typed orders waiting in the channel tables.

Each job reads ``order_docs`` from ``folder`` and runs one or more stages
(see :mod:`orderflow.operators.stages`).  ``clock`` stamps the appended
history entries; see :func:`orderflow.session.clock_column`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import gates, payments, stages
from orderflow.session import ClockLike, clock_column, configure_session, new_run_folder
from orderflow.sources.channels import read_channel_folder, replace_channel
from orderflow.sources.tables import channel_docs, read_table
from orderflow.schema import KEYED_ORDER, STATES


def _entry_docs(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return channel_docs(spark, folder, "orders")


def run_lifecycle(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Orders waiting in ``orders`` moved through all six stages to completed."""
    return stages.run_lifecycle(_entry_docs(spark, folder), clock_column(clock, spark))


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``orders`` that do not complete, with the stage and reason."""
    return stages.rejected_orders(_entry_docs(spark, folder))


def stage_trace(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """One trace row per (row of ``orders``, stage that passed it on)."""
    annotated = stages.annotate(_entry_docs(spark, folder), clock_column(clock, spark))
    return stages.trace(annotated)


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows entering, passing and rejected at each stage for one run of ``orders``."""
    annotated = stages.annotate(_entry_docs(spark, folder), F.current_timestamp())
    return stages.stage_funnel(annotated)


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows of ``orders`` by (stage, reason): count, amount, distinct ids."""
    annotated = stages.annotate(_entry_docs(spark, folder), F.current_timestamp())
    return (
        annotated.where(F.col(stages.REASON).isNotNull())
        .groupBy(F.col(stages.STAGE).alias("stage"), F.col(stages.REASON).alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").cast("decimal(38,18)").alias("amount_total"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Payments against amounts of ``orders`` rows, by the outcome of one run.

    ``outcome`` is ``completed`` or the stage that rejected the row; the
    counts and totals tell how much unreconciled money the lifecycle passes on.
    """
    annotated = stages.annotate(_entry_docs(spark, folder), F.current_timestamp())
    outcomes = annotated.select(
        F.coalesce(F.col(stages.STAGE), F.lit("completed")).alias("outcome"), "amount", "payments"
    )
    return payments.payment_reconciliation(outcomes)


def lifecycle_fail_fast(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Completed orders, failing the job on any row the stages cannot process.

    Fatal rows: a missing first history entry, or null payments on a row that
    passes the validate gate.  Rows dropped by a gate are never fatal.  The
    error is raised inside the filter, so it fires on the first fatal row of
    whatever action runs the job and nothing is committed.
    """
    annotated = stages.annotate(_entry_docs(spark, folder), clock_column(clock, spark))
    reason = F.col(stages.REASON)
    fatal = reason.isin(stages.MISSING_TRACKINGS, stages.MISSING_PAYMENTS)
    message = F.concat(
        F.lit("fatal order record: "), F.col(stages.STAGE), F.lit(" "), reason, F.lit(" id="), F.coalesce(F.col("id"), F.lit("null"))
    )
    keep = F.when(fatal, F.raise_error(message).cast("boolean")).otherwise(reason.isNull())
    return stages.passed(annotated.where(keep))


def _single_stage(spark: SparkSession, folder: str, name: str, clock: ClockLike) -> DataFrame:
    configure_session(spark)
    stage = stages.stage_named(name)
    docs = channel_docs(spark, folder, stage.reads)
    return stages.annotate(docs, clock_column(clock, spark), stage.seq, stage.seq)


def run_stage_job(
    spark: SparkSession, folder: str, name: str, clock: ClockLike = None, out: str | None = None
) -> DataFrame:
    """Run stage ``name`` over the orders waiting in the channel it reads.

    Writes the next channel (typed, keyed by id), the trace rows labelled with
    the stage and the rejected rows with reasons under a fresh run folder (or
    ``out``), and returns the channel as read back.  A run into the same
    ``out`` replaces what the earlier one wrote.
    """
    stage = stages.stage_named(name)
    annotated = _single_stage(spark, folder, name, clock)
    run = out or new_run_folder(spark, f"stage-{stage.name}")
    # The annotated rows are written once; channel, trace and rejections are
    # then cheap projections of that table instead of three recomputations.
    outcome_path = f"{run}/outcomes"
    annotated.write.mode("overwrite").parquet(outcome_path)
    outcomes = spark.read.parquet(outcome_path)
    replace_channel(stages.passed(outcomes), f"{run}/channels/{stage.writes}")
    stages.trace(outcomes, stage.seq).write.mode("overwrite").parquet(f"{run}/trace")
    stages.rejected(outcomes).write.mode("overwrite").parquet(f"{run}/rejected")
    return read_channel_folder(spark, f"{run}/channels/{stage.writes}", KEYED_ORDER)


def validate_orders(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Stage orderValidate: ``orders`` -> ``frauds``."""
    return run_stage_job(spark, folder, "validate", clock)


def mark_low_fraud(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Stage orderFraud: ``frauds`` -> ``payments``."""
    return run_stage_job(spark, folder, "fraud", clock)


def approve_payment(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Stage orderPayment: ``payments`` -> ``shipments``."""
    return run_stage_job(spark, folder, "payment", clock)


def prepare_shipment(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Stage orderPrepare: ``shipments`` -> ``transports``."""
    return run_stage_job(spark, folder, "prepare", clock)


def dispatch_shipment(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Stage orderTransport: ``transports`` -> ``deliveries``."""
    return run_stage_job(spark, folder, "dispatch", clock)


def deliver_shipment(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Stage orderDelivery: ``deliveries`` -> ``completed``."""
    return run_stage_job(spark, folder, "deliver", clock)


MID_CHANNELS = ("frauds", "payments", "shipments", "transports", "deliveries")


def enter_mid_lifecycle(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Orders waiting in intermediate channels carried on to completed, each
    from the stage that reads its channel (one projection, no shuffle)."""
    configure_session(spark)
    docs = read_table(spark, folder, "order_docs").where(F.col("channel").isin(*MID_CHANNELS))
    entry = stages.entry_seq_of(F.col("channel"))
    return stages.run_stages(docs, clock_column(clock, spark), entry)


def history_prefix_check(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Rows where a stage did more than append one entry to the history.

    Every row of ``orders`` .. ``deliveries`` runs through the one stage
    reading its channel.  For each row that stage passes on, the output must
    keep id, amount, orderDate and payments, be one entry longer, and hold
    the input history as an exact prefix (null entries equal null entries).
    A row that fails is listed once, with its first problem.  Rejected rows
    are not checked.  The expected result is empty.
    """
    configure_session(spark)
    docs = read_table(spark, folder, "order_docs").where(
        F.col("channel").isin(*[s.reads for s in stages.STAGES])
    )
    docs = docs.withColumn("_in", F.struct("id", "amount", "orderDate", "trackings", "payments"))
    entry = stages.entry_seq_of(F.col("channel"))
    annotated = stages.annotate(docs, clock_column(clock, spark), entry, stages.LAST, single=True)
    return _history_problems(stages.passed(annotated, extra=["channel", "_in"]))


def _history_problems(out: DataFrame) -> DataFrame:
    """Orders whose fields are not those of ``_in`` with one more history entry."""
    old, new = F.col("_in.trackings"), F.col("trackings")
    one_longer = F.size(new) == F.size(old) + 1
    prefix = F.when(F.size(old) == 0, F.lit(True)).otherwise(
        F.slice(new, 1, F.greatest(F.size(old), F.lit(1))).eqNullSafe(old)
    )
    unchanged = F.lit(True)
    for name in ("id", "amount", "orderDate", "payments"):
        unchanged &= F.col(name).eqNullSafe(F.col("_in")[name])
    problem = (
        F.when(~F.coalesce(one_longer, F.lit(False)), "NOT_ONE_ENTRY_LONGER")
        .when(~F.coalesce(prefix, F.lit(False)), "NOT_A_PREFIX")
        .when(~unchanged, "FIELDS_CHANGED")
    )
    checked = out.select("channel", F.col("_in.id").alias("id"), problem.alias("problem"))
    return checked.where(F.col("problem").isNotNull())


# Single-row operators exposed as jobs over every order_docs row.


def filter_requested(spark: SparkSession, folder: str) -> DataFrame:
    """order_docs rows whose first history entry is REQUESTED, unchanged."""
    return gates.filter_requested(read_table(spark, folder, "order_docs"))


def filter_has_payments(spark: SparkSession, folder: str) -> DataFrame:
    """order_docs rows with at least one payment element, unchanged."""
    return gates.filter_has_payments(read_table(spark, folder, "order_docs"))


def rekey_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """order_docs rows with key replaced by the order id."""
    return gates.rekey_by_id(read_table(spark, folder, "order_docs"))


def append_tracking(
    spark: SparkSession, folder: str, state: str = STATES[4], clock: ClockLike = None
) -> DataFrame:
    """order_docs rows with one ``{orderId: id, time: clock, state}`` entry appended."""
    configure_session(spark)
    return gates.append_tracking(read_table(spark, folder, "order_docs"), state, clock_column(clock, spark))
