"""Reports over the payments carried inside order documents and over the
flat payment lines used for assembly.

Per-document work is done with higher-order functions on the arrays before
anything is shuffled, so each document sends at most one record per group
it contributes to (map-side pre-aggregation of hot documents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.schema import AMOUNT

AMOUNT_TYPE = AMOUNT.simpleString()


def _sum_amounts(items) -> F.Column:
    """Sum of non-null element amounts; null when there is none."""
    with_amount = F.filter(items, lambda p: p.isNotNull() & p["amount"].isNotNull())
    return F.when(
        F.size(with_amount) > 0,
        F.aggregate(
            with_amount,
            F.lit(0).cast(AMOUNT_TYPE),
            lambda acc, p: (acc + p["amount"]).cast(AMOUNT_TYPE),
        ),
    )


def payment_lines(docs: DataFrame) -> DataFrame:
    """One row per payment element (null elements included) with its position."""
    return docs.select("channel", "id", F.posexplode("payments").alias("position", "p")).select(
        "channel",
        "id",
        F.col("position").cast("int"),
        F.col("p.orderId").alias("pay_order_id"),
        F.col("p.time").alias("time"),
        F.col("p.amount").alias("amount"),
        F.col("p.type").alias("type"),
    )


def payment_type_mix(docs: DataFrame) -> DataFrame:
    """Per payment type: elements, amount total and documents using the type."""
    ps = F.filter("payments", lambda p: p.isNotNull())
    types = F.array_distinct(F.transform(ps, lambda p: p["type"]))
    per_doc = F.transform(
        types,
        lambda t: F.struct(
            t.alias("type"),
            F.size(F.filter(ps, lambda p: p["type"].eqNullSafe(t))).alias("n"),
            _sum_amounts(F.filter(ps, lambda p: p["type"].eqNullSafe(t))).alias("amt"),
        ),
    )
    return (
        docs.select(F.explode(per_doc).alias("x"))
        .groupBy(F.col("x.type").alias("type"))
        .agg(
            F.sum("x.n").alias("payments"),
            F.sum("x.amt").cast(AMOUNT_TYPE).alias("amount_total"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def payment_shortfall(docs: DataFrame) -> DataFrame:
    """Documents whose payments do not add up exactly to the order amount."""
    paid = F.coalesce(_sum_amounts(F.col("payments")), F.lit(0).cast(AMOUNT_TYPE))
    return (
        docs.where(F.col("amount").isNotNull() & F.col("payments").isNotNull() & (F.size("payments") > 0))
        .select("channel", "key", "id", "amount", paid.alias("paid"))
        .where(F.col("paid") != F.col("amount"))
        .withColumn("gap", (F.col("amount") - F.col("paid")).cast(AMOUNT_TYPE))
    )


def payment_reconciliation(outcomes: DataFrame) -> DataFrame:
    """Payments against amounts per lifecycle outcome.

    ``outcomes`` holds documents with an ``outcome`` column (``completed`` or
    the stage that rejected the row).  Paid is the sum of the non-null payment
    amounts, 0 for a null or empty list; rows without an amount cannot be
    compared.  The payment stage only asks for a non-empty list, so the
    ``completed`` row sizes what it lets through unreconciled.  One aggregate
    over a handful of groups, pre-aggregated map-side.
    """
    paid = F.coalesce(_sum_amounts(F.col("payments")), F.lit(0).cast(AMOUNT_TYPE))
    gap = (F.col("amount") - F.col("paid")).cast(AMOUNT_TYPE)
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return (
        outcomes.select("outcome", "amount", paid.alias("paid"))
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("amount").alias("comparable"),
            F.count(F.when(F.col("paid") != F.col("amount"), 1)).alias("mismatched"),
            F.count(F.when(F.col("paid") < F.col("amount"), 1)).alias("underpaid"),
            F.count(F.when(F.col("paid") > F.col("amount"), 1)).alias("overpaid"),
            F.coalesce(F.sum(F.when(gap > 0, gap)), zero).cast(AMOUNT_TYPE).alias("shortfall_total"),
            F.coalesce(F.sum(F.when(gap < 0, -gap)), zero).cast(AMOUNT_TYPE).alias("excess_total"),
        )
    )


def foreign_payment_refs(docs: DataFrame) -> DataFrame:
    """Payment elements naming another order than their document (null-safe)."""
    lines = docs.select("channel", "id", F.posexplode("payments").alias("position", "p"))
    return lines.where(F.col("p").isNotNull() & ~F.col("p.orderId").eqNullSafe(F.col("id"))).select(
        "channel",
        "id",
        F.col("position").cast("int"),
        F.col("p.orderId").alias("pay_order_id"),
        F.col("p.amount").alias("amount"),
    )


def payments_before_order(docs: DataFrame) -> DataFrame:
    """Payment elements timed before their order was placed."""
    lines = docs.where(F.col("orderDate").isNotNull()).select(
        "channel", "id", "orderDate", F.posexplode("payments").alias("position", "p")
    )
    early = F.unix_micros("orderDate") - F.unix_micros(F.col("p.time"))
    return lines.where(
        F.col("p").isNotNull() & F.col("p.time").isNotNull() & (F.col("p.time") < F.col("orderDate"))
    ).select(
        "channel",
        "id",
        F.col("position").cast("int"),
        "orderDate",
        F.col("p.time").alias("time"),
        early.alias("early_us"),
    )


def payments_per_order(docs: DataFrame) -> DataFrame:
    """Documents per (channel, number of payment elements); null for a null list."""
    n = F.when(F.col("payments").isNotNull(), F.size("payments")).cast("int")
    return docs.groupBy("channel", n.alias("n_payments")).agg(F.count(F.lit(1)).alias("orders"))


def top_orders_by_amount(docs: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` distinct (id, amount) pairs by amount, then id.

    Each partition keeps its own best ``top`` before the merge, so only
    ``top`` rows per partition move.
    """
    pairs = docs.where(F.col("id").isNotNull() & F.col("amount").isNotNull()).select("id", "amount").distinct()
    best = pairs.orderBy(F.col("amount").desc(), F.col("id").asc()).limit(top)
    order = Window.orderBy(F.col("amount").desc(), F.col("id").asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "id", "amount")


def duplicate_ids(docs: DataFrame) -> DataFrame:
    """(channel, id) occurring in several rows: rows and distinct versions.

    Equal rows collapse before each shuffle, so the rows of a hot id never
    meet in one task unless they all differ, and then only as counts.
    """
    versions = docs.where(F.col("id").isNotNull()).groupBy(*docs.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("channel", "id")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )


def orphan_payments(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment lines whose order_id matches no header (exact comparison)."""
    return payments.join(headers.select("order_id"), "order_id", "left_anti").select(
        "order_id", "pay_seq", "paid_at", "amount", "pay_type"
    )


def payment_seq_conflicts(payments: DataFrame) -> DataFrame:
    """(order_id, pay_seq) with two or more distinct lines (nulls equal)."""
    lines = payments.where(F.col("pay_seq").isNotNull()).groupBy(
        "order_id", "pay_seq", "paid_at", "amount", "pay_type"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        lines.groupBy("order_id", "pay_seq")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def daily_order_volume(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UTC order day: distinct headers, their amount total and the paid total
    of distinct payment lines of those orders.

    Header rows that share an order id are copies of one another, so
    de-duplicating on the id alone gives the distinct rows, and the join on
    the id reuses that shuffle.  Payment lines are de-duplicated on all
    columns (a hot order's lines spread over partitions) and summed per
    order with map-side partial sums.
    """
    distinct_headers = headers.dropDuplicates(["order_id"])
    paid = payments.distinct().groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    joined = distinct_headers.join(paid, "order_id", "left")
    return joined.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast(AMOUNT_TYPE).alias("amount_total"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(AMOUNT_TYPE).alias("paid_total"),
    )


def amount_quantiles_approx(headers: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate amount percentiles of the distinct headers (rank error
    1/accuracy).  Header rows sharing an order id are copies, so the id alone
    de-duplicates them."""
    qs = list(quantiles)
    values = headers.dropDuplicates(["order_id"]).agg(
        F.percentile_approx("amount", qs, accuracy).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("amount"))
    return values.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("amount").cast(AMOUNT_TYPE))
