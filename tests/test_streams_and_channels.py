"""Streaming jobs equal their batch counterparts, survive restarts without
repeating rows, and channel writes read back exactly."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from orderflow.operators import codec, stages
from orderflow.plans import assembly, channels, feed, lifecycle, status, streams
from orderflow.schema import KEYED_ORDER, KEYED_ORDER_COLUMNS
from orderflow.session import clock_column
from orderflow.sources.channels import read_channel_folder, read_channel_folder_stream, start_channel_stream
from orderflow.sources.tables import channel_docs, read_table
from orderflow.streaming import lifecycle as stream_lifecycle
from orderflow.streaming.runner import finish
from tests.duckdb_compare import normalise


def bag(df, cols=None):
    rows = df.select(*(cols or df.columns)).collect()
    return collections.Counter(normalise(tuple(r)) for r in rows)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_fused_stream_restart_between_arrivals_equals_batch(spark, small, scratch):
    docs = channel_docs(spark, small, "orders").select(*KEYED_ORDER_COLUMNS)
    half = F.pmod(F.xxhash64(F.to_json(F.struct(*KEYED_ORDER_COLUMNS))), F.lit(2))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    clock = clock_column(None, spark)

    def run_once():
        source = spark.readStream.schema(KEYED_ORDER).parquet(landing)
        return finish(stream_lifecycle.start_fused(source, out, ckpt, clock))

    docs.where(half == 0).write.mode("append").parquet(landing)
    first = run_once()
    after_first = stream_lifecycle.read_outcomes(spark, out).count()
    docs.where(half == 1).write.mode("append").parquet(landing)
    second = run_once()
    assert first.lastProgress is not None and second.lastProgress is not None
    final = stream_lifecycle.read_outcomes(spark, out)
    assert final.count() == docs.count() > after_first
    expected = stages.run_lifecycle(docs, clock)
    assert bag(stream_lifecycle.completed_rows(final)) == bag(expected)
    run_once()
    assert stream_lifecycle.read_outcomes(spark, out).count() == docs.count()


def test_staged_stream_writes_every_channel(spark, small):
    rows = streams.lifecycle_staged_stream(spark, small)
    counts = {r["channel"]: r["count"] for r in rows.groupBy("channel").count().collect()}
    assert set(counts) == {"frauds", "payments", "shipments", "transports", "deliveries", "completed"}


def test_stream_trace_equals_batch_trace(spark, small):
    assert bag(streams.stream_trace(spark, small)) == bag(lifecycle.stage_trace(spark, small))


def test_stream_ingest_equals_batch_ingest(spark, small):
    assert bag(streams.stream_ingest_quarantine(spark, small)) == bag(feed.ingest_orders(spark, small))


def test_stream_rejections_equal_batch_outcomes(spark, small):
    got = collections.Counter(f"{r['stage']}:{r['reason']}" for r in streams.stream_rejections(spark, small).collect())
    batch = {r["outcome"]: r["records"] for r in feed.conservation_check(spark, small).collect() if r["outcome"] != "completed"}
    assert dict(got) == batch


def test_stream_dedupe_equals_batch_dedupe(spark, small):
    assert bag(streams.stream_dedupe_redeliveries(spark, small)) == bag(feed.dedupe_redeliveries(spark, small))


def test_stream_hourly_with_short_delay_never_exceeds_batch(spark, small, scratch):
    exact = {(r["topic"], r["hour"]): r["records"] for r in feed.hourly_arrivals(spark, small).collect()}
    run = f"{scratch}/hourly"
    short = streams.stream_hourly_arrivals(spark, small, delay="1 minute", run=run).collect()
    assert all(r["records"] <= exact[(r["topic"], r["hour"])] for r in short)
    with open(f"{run}/checkpoint/offsets/0") as log:
        assert "RocksDBStateStoreProvider" in log.read()


def test_status_stream_equals_batch_upsert_and_replay_changes_nothing(spark, small, scratch):
    batch = status.order_status_upsert(spark, small)
    streamed = streams.order_status_stream(spark, small)
    assert bag(streamed) == bag(batch)
    table = f"{scratch}/status"
    status.order_status_upsert(spark, small, table=table)
    again = status.order_status_upsert(spark, small, table=table)
    assert bag(again) == bag(batch)


def test_status_picks_latest_record_with_channel_tie_break(spark, scratch):
    from orderflow.sources.status_table import merge_into_status_table, read_status_table
    from orderflow.operators.status import decoded_status_candidates
    import datetime as dt

    # made-up records of one order on three channels, two sharing a time
    t = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    doc = '{"id":"a","amount":1,"orderDate":null,"trackings":[],"payments":[]}'
    rows = [("orders", 0, 5, t, "a", doc), ("frauds", 0, 1, t, "a", doc), ("payments", 0, 0, t - dt.timedelta(hours=1), "a", doc)]
    records = spark.createDataFrame(rows, "topic string, topic_part int, record_offset bigint, record_ts timestamp, key string, value string")
    table = f"{scratch}/t"
    merge_into_status_table(table, decoded_status_candidates(records.where("topic = 'payments'")))
    merge_into_status_table(table, decoded_status_candidates(records))
    out = read_status_table(spark, table).collect()
    assert [(r["topic"], r["record_offset"]) for r in out] == [("frauds", 1)]


def test_write_channel_reads_back_and_keeps_keys_in_one_partition(spark, small, scratch):
    path = f"{scratch}/orders"
    out = channels.write_channel(spark, small, "orders", out=path)
    docs = channel_docs(spark, small, "orders").select(*KEYED_ORDER_COLUMNS)
    assert bag(out) == bag(docs)
    parts = spark.read.parquet(path).groupBy("key").agg(F.countDistinct("part").alias("n"))
    assert parts.where("n > 1").count() == 0


def test_restarted_streaming_writer_does_not_duplicate(spark, small, scratch):
    source_dir = f"{scratch}/src"
    channel_docs(spark, small, "orders").select(*KEYED_ORDER_COLUMNS).write.parquet(source_dir)
    path, ckpt = f"{scratch}/chan", f"{scratch}/ckpt"
    for _ in range(2):
        stream = spark.readStream.schema(KEYED_ORDER).parquet(source_dir)
        finish(start_channel_stream(stream, path, ckpt))
    assert read_channel_folder(spark, path, KEYED_ORDER).count() == spark.read.parquet(source_dir).count()
    streamed = read_channel_folder_stream(spark, path, KEYED_ORDER)
    assert streamed.isStreaming


def test_export_partitioned_by_date_rerun_replaces(spark, small, scratch):
    path = f"{scratch}/by_day"
    first = channels.export_partitioned_by_date(spark, small, out=path).count()
    second = channels.export_partitioned_by_date(spark, small, out=path).count()
    assert first == second == lifecycle.run_lifecycle(spark, small).count()


def test_publish_orders_round_trips_to_assembled_documents(spark, small):
    published = assembly.publish_orders(spark, small)
    assembled = assembly.assemble_orders(spark, small)
    assert published.count() == assembled.count()
    reasons = collections.Counter(
        r["reason"] for r in codec.decode_records(published).select("decoded.reason").collect()
    )
    # assembly keeps state and type text as given, so only unknown enum text is refused
    assert set(reasons) <= {None, "BAD_ENUM"}
    assert bag(published.select("key")) == bag(assembled.select("key"))


def test_batch_feed_run_writes_and_balances(spark, small, scratch):
    run = f"{scratch}/run"
    completed = feed.lifecycle_batch_from_feed(spark, small, out=run)
    rejected = spark.read.parquet(f"{run}/rejected")
    total = spark.read.parquet(f"{run}/outcomes").count()
    assert completed.count() + rejected.count() == total
    assert spark.read.parquet(f"{run}/channels/completed").count() == completed.count()
    trace = spark.read.parquet(f"{run}/trace")
    assert trace.where("label = 'orderDelivery'").count() == completed.count()


def test_channels_from_feed_runs_one_stage_per_record(spark, small):
    out = feed.lifecycle_channels_from_feed(spark, small)
    decoded = codec.decode_records(read_table(spark, small, "order_wire").dropDuplicates(["topic", "topic_part", "record_offset"]))
    assert out.where("out_topic = 'completed'").count() > 0
    joined = out.alias("o").join(
        decoded.select("topic", "topic_part", "record_offset", F.col("decoded.order.trackings").alias("t")).alias("d"),
        (F.col("o.topic_part") == F.col("d.topic_part"))
        & (F.col("o.record_offset") == F.col("d.record_offset"))
        & (F.col("o.out_topic") == F.get(F.array(*[F.lit(s.writes) for s in stages.STAGES]), stages.entry_seq_of(F.col("d.topic")))),
    )
    bad = joined.where(F.size("o.trackings") != F.size("d.t") + 1)
    assert bad.count() == 0


def test_status_table_compaction_keeps_the_merge(spark, small, scratch):
    from orderflow.operators.status import decoded_status_candidates
    from orderflow.sources.status_table import merge_into_status_table, read_status_table

    records = read_table(spark, small, "order_wire")
    expected = bag(status.order_status_upsert(spark, small))
    table = f"{scratch}/compacting"
    parts = [records.where(F.col("topic_part") == p) for p in range(6)]
    for version, part in enumerate(parts):
        merge_into_status_table(table, decoded_status_candidates(part), "parts", version, compact_every=2)
    merge_into_status_table(table, decoded_status_candidates(parts[3]), "parts", 3, compact_every=2)
    assert bag(read_status_table(spark, table)) == expected


def test_kafka_options_name_the_channel():
    from orderflow.sources.kafka import kafka_options

    options = kafka_options("broker:9092", "orders", {"maxOffsetsPerTrigger": "1000"})
    assert options["subscribe"] == "orders" and options["kafka.bootstrap.servers"] == "broker:9092"
    assert options["maxOffsetsPerTrigger"] == "1000" and options["startingOffsets"] == "earliest"


def test_resume_feed_reads_commits_and_commits_after_writing(spark, small, scratch):
    from orderflow.plans.channels import commit_positions, read_committed, resume_feed

    wire = read_table(spark, small, "order_wire")
    total = wire.count()
    commits = f"{scratch}/commits"
    first = resume_feed(spark, small, commits, f"{scratch}/out1")
    assert first.count() == total
    positions = read_committed(spark, commits)
    assert positions.count() == wire.select("topic", "topic_part").distinct().count()
    second = resume_feed(spark, small, commits, f"{scratch}/out2")
    assert second.count() == 0
    half = wire.groupBy("topic", "topic_part").agg((F.max("record_offset") / 2).cast("bigint").alias("offset"))
    commit_positions(half, commits, 5)
    third = resume_feed(spark, small, commits, f"{scratch}/out3")
    joined = wire.join(half, ["topic", "topic_part"]).where(F.col("record_offset") > F.col("offset"))
    assert third.count() == joined.count()


def test_batch_and_streaming_channel_reads_agree(spark, small, scratch):
    from orderflow.operators import feed as feed_ops
    from orderflow.sources.tables import read_table_stream

    batch = feed.read_channel(spark, small, "orders")
    stream = feed_ops.read_channel(read_table_stream(spark, small, "order_wire"), "orders")
    query = stream.writeStream.format("parquet").option("path", f"{scratch}/rc").option(
        "checkpointLocation", f"{scratch}/rc_ckpt"
    ).trigger(availableNow=True).start()
    finish(query)
    assert bag(spark.read.parquet(f"{scratch}/rc")) == bag(batch)


def test_staged_queries_run_side_by_side(spark, small, scratch):
    from orderflow.sources.tables import read_table_stream

    run = f"{scratch}/staged"
    entering = read_table_stream(spark, small, "order_docs")
    queries = stream_lifecycle.start_staged(spark, entering, run, clock_column(None, spark), interval="1 second")
    try:
        for _ in range(3):
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    streamed = stream_lifecycle.read_staged_channels(spark, run)
    assert bag(streamed) == bag(streams.lifecycle_staged_stream(spark, small))


def test_each_stage_sink_holds_its_trace_and_rejections(spark, small):
    from orderflow.operators import stages as stage_ops
    from orderflow.session import new_run_folder
    from orderflow.sources.tables import read_table_stream

    run = new_run_folder(spark, "staged-test")
    stream_lifecycle.run_staged(spark, read_table_stream(spark, small, "order_docs"), run, clock_column(None, spark))
    for stage in stage_ops.STAGES:
        outcomes = stream_lifecycle.read_outcomes(spark, stream_lifecycle.stage_folder(run, stage))
        trace = stream_lifecycle.trace_rows(outcomes)
        assert trace.count() == stream_lifecycle.completed_rows(outcomes).count()
        assert {r["label"] for r in trace.select("label").distinct().collect()} <= {stage.label}
        rejected = stream_lifecycle.rejected_rows(outcomes)
        assert {r["stage"] for r in rejected.select("stage").distinct().collect()} <= {stage.name}


def test_stream_dedupe_keeps_positions_once_across_restarts(spark, small, scratch):
    from orderflow.schema import ORDER_WIRE
    from orderflow.streaming import feeds

    wire = read_table(spark, small, "order_wire")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"

    def run_once():
        finish(feeds.start_dedupe(spark.readStream.schema(ORDER_WIRE).parquet(landing), out, ckpt))

    wire.write.mode("append").parquet(landing)
    run_once()
    wire.write.mode("append").parquet(landing)  # every record delivered again after the restart
    run_once()
    result = spark.read.parquet(out)
    assert result.count() == wire.dropDuplicates(["topic", "topic_part", "record_offset"]).count()
    assert result.groupBy("topic", "topic_part", "record_offset").count().where("count > 1").count() == 0
    with open(f"{ckpt}/offsets/1") as log:
        assert "RocksDBStateStoreProvider" in log.read()
