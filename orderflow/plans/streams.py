"""Streaming jobs: each starts its checkpointed query over the tables in
``folder`` read as a stream, drains the available input (``availableNow``)
and returns what its sink holds.  In production the same ``start_*``
functions run with a processing-time trigger."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import feed_lifecycle
from orderflow.session import ClockLike, clock_column, configure_session, new_run_folder
from orderflow.sources.status_table import read_status_table
from orderflow.sources.tables import read_table_stream
from orderflow.streaming import feeds, intake, lifecycle, stuck
from orderflow.streaming.runner import finish


def _entry_docs_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, folder, "order_docs").where(F.col("channel") == "orders").drop("channel")


def _orders_records_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_stream(spark, folder, "order_wire").where(F.col("topic") == "orders")


def lifecycle_fused_stream(spark: SparkSession, folder: str, clock: ClockLike = None, run: str | None = None) -> DataFrame:
    """One checkpointed query from ``orders`` to completed; returns completed orders."""
    configure_session(spark)
    run = run or new_run_folder(spark, "fused")
    finish(lifecycle.start_fused(_entry_docs_stream(spark, folder), f"{run}/outcomes", f"{run}/checkpoint", clock_column(clock, spark)))
    return lifecycle.completed_rows(lifecycle.read_outcomes(spark, f"{run}/outcomes"))


def lifecycle_stream_from_feed(
    spark: SparkSession,
    folder: str,
    clock: ClockLike = None,
    run: str | None = None,
    broker: str | None = None,
) -> DataFrame:
    """JSON records of ``orders`` run to completed as a stream.

    Returns the completed channel's keyed JSON records.  With ``broker`` (its
    servers) they are sent to its ``completed`` topic too.  Running again with
    the same ``run`` goes on where the last run ended.
    """
    configure_session(spark)
    run = run or new_run_folder(spark, "feed-stream")
    results = f"{run}/results"
    finish(lifecycle.start_from_records(_orders_records_stream(spark, folder), results, f"{run}/checkpoint", clock_column(clock, spark)))
    if broker:
        finish(lifecycle.forward_completed(spark, results, broker, "completed", f"{run}/forwarded"))
    return feed_lifecycle.passed_records(lifecycle.read_record_results(spark, results))


def lifecycle_staged_stream(spark: SparkSession, folder: str, clock: ClockLike = None, run: str | None = None) -> DataFrame:
    """Six checkpointed stage queries; returns every record written to a channel."""
    configure_session(spark)
    run = run or new_run_folder(spark, "staged")
    entering = read_table_stream(spark, folder, "order_docs")
    lifecycle.run_staged(spark, entering, run, clock_column(clock, spark))
    return lifecycle.read_staged_channels(spark, run)


def stream_trace(spark: SparkSession, folder: str, clock: ClockLike = None, run: str | None = None) -> DataFrame:
    """The per-stage trace of the fused lifecycle, streamed to a sink."""
    configure_session(spark)
    run = run or new_run_folder(spark, "trace")
    finish(lifecycle.start_trace(_entry_docs_stream(spark, folder), f"{run}/trace", f"{run}/checkpoint", clock_column(clock, spark)))
    return spark.read.parquet(f"{run}/trace")


def stream_ingest_quarantine(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Continuous decoding of ``orders`` records; returns the typed sink."""
    configure_session(spark)
    run = run or new_run_folder(spark, "ingest")
    finish(feeds.start_ingest_quarantine(_orders_records_stream(spark, folder), f"{run}/ingest", f"{run}/checkpoint"))
    return feeds.read_ingested(spark, f"{run}/ingest", feeds.DECODED)


def stream_rejections(spark: SparkSession, folder: str, clock: ClockLike = None, run: str | None = None) -> DataFrame:
    """Continuous list of ``orders`` records that do not complete."""
    configure_session(spark)
    run = run or new_run_folder(spark, "rejections")
    records = _orders_records_stream(spark, folder)
    finish(feeds.start_rejections(records, f"{run}/rejected", f"{run}/checkpoint", clock_column(clock, spark)))
    return spark.read.parquet(f"{run}/rejected").select("topic_part", "record_offset", "key", "stage", "reason")


def stream_dedupe_redeliveries(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The feed with redeliveries dropped as it streams."""
    configure_session(spark)
    run = run or new_run_folder(spark, "dedupe")
    finish(feeds.start_dedupe(read_table_stream(spark, folder, "order_wire"), f"{run}/records", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/records")


def stream_hourly_arrivals(spark: SparkSession, folder: str, delay: str = "7 days", run: str | None = None) -> DataFrame:
    """Records per channel and hour, counted in a stream with a watermark."""
    configure_session(spark)
    run = run or new_run_folder(spark, "hourly")
    records = read_table_stream(spark, folder, "order_wire")
    finish(feeds.start_hourly_arrivals(records, f"{run}/counts", f"{run}/checkpoint", delay))
    return feeds.read_hourly_arrivals(spark, f"{run}/counts")


def order_status_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The status table kept current from the feed read as a stream."""
    configure_session(spark)
    run = run or new_run_folder(spark, "status-stream")
    finish(feeds.start_status(read_table_stream(spark, folder, "order_wire"), f"{run}/order_status", f"{run}/checkpoint"))
    return read_status_table(spark, f"{run}/order_status")


def stuck_order_alerts(
    spark: SparkSession, folder: str, limit: timedelta = timedelta(hours=24), run: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stays of orders in one channel that last longer than ``limit``, watched as a stream.

    Running again with the same ``run`` goes on where the last run ended.
    """
    configure_session(spark)
    run = run or new_run_folder(spark, "stuck")
    records = read_table_stream(spark, folder, "order_wire", max_files)
    finish(stuck.start_stuck_alerts(records, f"{run}/events", f"{run}/checkpoint", limit))
    return stuck.read_stuck_alerts(spark, f"{run}/events")


def order_intake_stream(
    spark: SparkSession,
    folder: str,
    wait: timedelta = timedelta(days=7),
    run: str | None = None,
    max_files: int | None = None,
    ended: bool = True,
) -> DataFrame:
    """Orders assembled from streams of headers and payment lines.

    Every order is also appended to the channel ``<run>/channels/orders``;
    ``intake.read_intake`` lists late lines and lines without a header.  Running
    again with the same ``run`` goes on where the last run ended.  With
    ``ended`` no further input will come, so nothing is held back.
    """
    configure_session(spark)
    run = run or new_run_folder(spark, "intake")
    results, closing = f"{run}/results", f"{run}/closing"

    def drain() -> None:
        streams = [read_table_stream(spark, folder, name, max_files) for name in ("order_headers", "order_payments")]
        finish(intake.start_intake(*streams, closing, results, f"{run}/checkpoint", wait))

    drain()
    if ended:
        intake.end_input(spark, closing)
        drain()
    finish(intake.publish_intake(spark, results, f"{run}/channels/orders", f"{run}/published"))
    return intake.read_intake(spark, results)
