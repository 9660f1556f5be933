"""Row-level building blocks of the stages: gates, re-keying, appending.

Each works on any DataFrame holding the order columns, batch or streaming,
and changes only what its name says.  They are plain column expressions, so
Catalyst fuses a chain of them into one filter and one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.history import (
    first_state_is,
    has_elements,
    missing_first_entry,
    tracking_entry,
)


def requested_first(trackings: Column) -> Column:
    """The validate gate: the first history entry exists and is REQUESTED."""
    return ~missing_first_entry(trackings) & first_state_is(trackings, "REQUESTED")


def filter_requested(df: DataFrame) -> DataFrame:
    """Keep orders whose first (not latest) history entry is REQUESTED, unchanged."""
    return df.where(requested_first(F.col("trackings")))


def filter_has_payments(df: DataFrame) -> DataFrame:
    """Keep orders with at least one payment element (a null element counts)."""
    return df.where(has_elements(F.col("payments")))


def rekey_by_id(df: DataFrame) -> DataFrame:
    """Replace the record key with the order's own id (null id gives null key)."""
    return df.withColumn("key", F.col("id"))


def append_tracking(df: DataFrame, state: str | Column, clock: Column) -> DataFrame:
    """Append ``{orderId: id, time: clock, state}`` to every history.

    An empty history gets one entry, a null history stays null, and existing
    entries (null ones included) keep their positions.
    """
    entry = tracking_entry(F.col("id"), clock, state)
    return df.withColumn("trackings", F.array_append(F.col("trackings"), entry))
