"""The six lifecycle stages and the run of an order through them.

A stage reads one channel, may reject an order (with a reason), re-keys the
order by its id and appends one history entry:

=========  ==============  ==========  ==========  ===================  ===================
stage      trace label     reads       writes      appends              rejects
=========  ==============  ==========  ==========  ===================  ===================
validate   orderValidate   orders      frauds      VALIDATED            first entry missing
                                                                        or not REQUESTED
fraud      orderFraud      frauds      payments    LOW_FRAUD            null history
payment    orderPayment    payments    shipments   APPROVED             null / empty
                                                                        payments, null history
prepare    orderPrepare    shipments   transports  SHIPMENT_PREPARED    null history
dispatch   orderTransport  transports  deliveries  SHIPMENT_DISPATCHED  null history
deliver    orderDelivery   deliveries  completed   SHIPMENT_DELIVERED   null history
=========  ==============  ==========  ==========  ===================  ===================

No stage checks the previous state, amounts or payment contents, and nothing
is deduplicated.  Running several stages is a single projection: the
rejection is one ordered ``CASE WHEN`` over all checks, and surviving rows get
all their entries in one ``concat``.  No shuffle is involved, so a run scales
with the number of input partitions and is skew-free.

Rows may enter at different stages (``entry`` may be a column), as when
orders already wait in intermediate channels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.history import has_elements, missing_first_entry, tracking_entry
from orderflow.operators.gates import requested_first


@dataclass(frozen=True)
class Stage:
    seq: int  # 0-based position in the lifecycle
    name: str
    label: str
    reads: str
    writes: str
    state: str
    gate: str | None  # "requested", "payments" or None


STAGES: tuple[Stage, ...] = (
    Stage(0, "validate", "orderValidate", "orders", "frauds", "VALIDATED", "requested"),
    Stage(1, "fraud", "orderFraud", "frauds", "payments", "LOW_FRAUD", None),
    Stage(2, "payment", "orderPayment", "payments", "shipments", "APPROVED", "payments"),
    Stage(3, "prepare", "orderPrepare", "shipments", "transports", "SHIPMENT_PREPARED", None),
    Stage(4, "dispatch", "orderTransport", "transports", "deliveries", "SHIPMENT_DISPATCHED", None),
    Stage(5, "deliver", "orderDelivery", "deliveries", "completed", "SHIPMENT_DELIVERED", None),
)
LAST = len(STAGES) - 1

# Rejection reasons of the stages.
MISSING_TRACKINGS = "MISSING_TRACKINGS"
NOT_REQUESTED = "NOT_REQUESTED"
MISSING_PAYMENTS = "MISSING_PAYMENTS"
NO_PAYMENTS = "NO_PAYMENTS"

# Internal column names added by ``annotate``.
ENTRY = "_lc_entry"
REJECT_SEQ = "_lc_reject_seq"
STAGE = "_lc_stage"
REASON = "_lc_reason"
NEW_TRACKINGS = "_lc_trackings"


def stage_named(name: str) -> Stage:
    for stage in STAGES:
        if stage.name == name:
            return stage
    raise KeyError(name)


def stage_reading(channel: str) -> Stage:
    for stage in STAGES:
        if stage.reads == channel:
            return stage
    raise KeyError(f"no stage reads channel {channel!r}")


def entry_seq_of(channel: Column) -> Column:
    """Index of the stage reading ``channel``; -1 for channels no stage reads."""
    reads = F.array(*[F.lit(s.reads) for s in STAGES])
    return (F.array_position(reads, channel) - 1).cast("int")


def stage_checks(stage: Stage) -> list[tuple[Column, str]]:
    """Ordered (fails, reason) checks of one stage on the incoming row."""
    trackings, payments = F.col("trackings"), F.col("payments")
    if stage.gate == "requested":
        return [
            (missing_first_entry(trackings), MISSING_TRACKINGS),
            (~requested_first(trackings), NOT_REQUESTED),
        ]
    checks: list[tuple[Column, str]] = []
    if stage.gate == "payments":
        checks += [(payments.isNull(), MISSING_PAYMENTS), (~has_elements(payments), NO_PAYMENTS)]
    checks.append((trackings.isNull(), MISSING_TRACKINGS))
    return checks


def annotate(
    df: DataFrame,
    clock: Column,
    entry: int | Column = 0,
    last: int = LAST,
    single: bool = False,
) -> DataFrame:
    """Run rows from stage ``entry`` through stage ``last`` in one projection.

    Adds the internal columns: entry stage, rejecting stage (seq and name) and
    reason (null when the row passed stage ``last``), and the history after
    all passed stages.  Checks of a stage apply only to rows that reach it;
    since stages only append, checking them on the input row is equivalent.
    With ``single`` and a column ``entry``, each row runs only its own stage.
    """
    entry_col = entry if isinstance(entry, Column) else F.lit(entry)
    first = entry if isinstance(entry, int) else 0
    outcome = None
    for stage in STAGES[first : last + 1]:
        if isinstance(entry, int):
            reached = F.lit(True)
        else:
            reached = (entry_col == stage.seq) if single else (entry_col <= stage.seq)
        for fails, reason in stage_checks(stage):
            value = F.struct(F.lit(stage.seq).alias("seq"), F.lit(stage.name).alias("stage"), F.lit(reason).alias("reason"))
            cond = reached & fails
            outcome = F.when(cond, value) if outcome is None else outcome.when(cond, value)
    entries = [tracking_entry(F.col("id"), clock, s.state) for s in STAGES]
    if isinstance(entry, int):
        appended = F.array(*entries[entry : last + 1])
    else:
        all_entries = F.array(*entries[: last + 1])
        count = F.lit(1) if single else F.greatest(F.lit(last) - entry_col + 1, F.lit(0))
        appended = F.slice(all_entries, entry_col + 1, count)
    outcome = outcome if outcome is not None else F.lit(None).cast("struct<seq:int,stage:string,reason:string>")
    annotated = df.select(
        "*",
        entry_col.cast("int").alias(ENTRY),
        outcome.alias("_lc_outcome"),
        F.concat(F.col("trackings"), appended).alias(NEW_TRACKINGS),
    )
    return annotated.select(
        *df.columns,
        ENTRY,
        F.col("_lc_outcome.seq").alias(REJECT_SEQ),
        F.col("_lc_outcome.stage").alias(STAGE),
        F.col("_lc_outcome.reason").alias(REASON),
        NEW_TRACKINGS,
    )


def passed(annotated: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows that passed every stage run, re-keyed by id with the new history."""
    extra = extra or []
    return annotated.where(F.col(REASON).isNull()).select(
        *extra,
        F.col("id").alias("key"),
        "id",
        "amount",
        "orderDate",
        F.col(NEW_TRACKINGS).alias("trackings"),
        "payments",
    )


def rejected(annotated: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rejected rows with stage and reason, key and id as given (not re-keyed)."""
    extra = extra or []
    return annotated.where(F.col(REASON).isNotNull()).select(
        *extra, F.col(STAGE).alias("stage"), F.col(REASON).alias("reason"), "key", "id"
    )


def trace(
    annotated: DataFrame, last: int = LAST, extra: list[str] | None = None, single: bool = False
) -> DataFrame:
    """One row per (input row, stage that emitted it): label, key, id, entries, state.

    ``entries`` is the history length after that stage.
    """
    extra = extra or []
    entry = F.col(ENTRY)
    if single:
        count = F.when(F.col(REASON).isNull(), F.lit(1)).otherwise(F.lit(0))
    else:
        stop = F.when(F.col(REASON).isNull(), F.lit(last + 1)).otherwise(F.col(REJECT_SEQ))
        count = stop - entry
    steps = F.when(count > 0, F.sequence(F.lit(0), count - 1))
    labels = F.array(*[F.lit(s.label) for s in STAGES])
    states = F.array(*[F.lit(s.state) for s in STAGES])
    exploded = annotated.select(
        *extra, "id", "trackings", entry.alias("_e"), F.explode(steps).alias("_j")
    )
    k = F.col("_e") + F.col("_j")
    return exploded.select(
        *extra,
        F.element_at(labels, k + 1).alias("label"),
        F.col("id").alias("key"),
        "id",
        (F.size("trackings") + F.col("_j") + 1).cast("int").alias("entries"),
        F.element_at(states, k + 1).alias("state"),
    )


def run_stages(df: DataFrame, clock: Column, entry: int | Column = 0, last: int = LAST) -> DataFrame:
    """Orders that pass stages ``entry``..``last``, re-keyed, with appended history."""
    return passed(annotate(df, clock, entry, last))


def run_stage(df: DataFrame, stage: Stage | str, clock: Column) -> DataFrame:
    """Run one stage over orders waiting in the channel it reads."""
    stage = stage_named(stage) if isinstance(stage, str) else stage
    return run_stages(df, clock, stage.seq, stage.seq)


def run_lifecycle(df: DataFrame, clock: Column) -> DataFrame:
    """Orders from the entry channel that complete all six stages."""
    return run_stages(df, clock, 0, LAST)


def rejected_orders(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rows of the entry channel that do not complete, with stage and reason."""
    return rejected(annotate(df, clock if clock is not None else F.current_timestamp(), 0, LAST))


def stage_funnel(annotated: DataFrame, last: int = LAST) -> DataFrame:
    """Rows entering and leaving each stage, from one annotated run.

    A single aggregation with conditional counts (map-side partial sums, one
    row to reduce), then unpivoted to one row per stage.
    """
    entry, rej = F.col(ENTRY), F.col(REJECT_SEQ)
    done = F.col(REASON).isNull()
    aggs = []
    for s in STAGES[: last + 1]:
        reached = (entry <= s.seq) & (done | (rej >= s.seq))
        left = (entry <= s.seq) & (done | (rej > s.seq))
        aggs.append(F.count_if(reached).alias(f"e{s.seq}"))
        aggs.append(F.count_if(left).alias(f"p{s.seq}"))
    totals = annotated.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(s.seq + 1).alias("seq"),
                F.lit(s.name).alias("stage"),
                F.col(f"e{s.seq}").alias("entered"),
                F.col(f"p{s.seq}").alias("passed"),
            )
            for s in STAGES[: last + 1]
        ]
    )
    return (
        totals.select(F.inline(rows))
        .withColumn("rejected", F.col("entered") - F.col("passed"))
        .select(F.col("seq").cast("int"), "stage", "entered", "passed", "rejected")
    )

