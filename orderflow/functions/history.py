"""Expressions over an order's history (``trackings``) and payments.

History order is array position; entry times are never used to order it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tracking_entry(order_id: Column, clock: Column, state: str | Column) -> Column:
    """One history entry ``{orderId, time, state}``."""
    state_col = state if isinstance(state, Column) else F.lit(state)
    return F.struct(
        order_id.cast("string").alias("orderId"),
        clock.cast("timestamp").alias("time"),
        state_col.cast("string").alias("state"),
    )


def first_entry(trackings: Column) -> Column:
    """Element 0 of the history, null for a null or empty list."""
    return F.get(trackings, 0)


def missing_first_entry(trackings: Column) -> Column:
    """True when the history is null, empty or starts with a null element."""
    return trackings.isNull() | (F.size(trackings) == 0) | first_entry(trackings).isNull()


def first_state_is(trackings: Column, state: str) -> Column:
    """True when the first entry's state equals ``state`` exactly (null is false)."""
    return F.coalesce(first_entry(trackings)["state"] == F.lit(state), F.lit(False))


def has_elements(arr: Column) -> Column:
    """True when the list is not null and has at least one element (nulls count)."""
    return arr.isNotNull() & (F.size(arr) > 0)


def last_state(trackings: Column) -> Column:
    """State of the last history element; null for null/empty lists or null elements."""
    return F.get(trackings, F.size(trackings) - 1)["state"]
