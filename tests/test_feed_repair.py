"""Stuck partitions, open rejections, new partitions, histories and backlogs
against plain Python over every record of the small tables."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderflow.functions.partitioner import key_partition, murmur2
from orderflow.operators import feed_lifecycle, stages
from orderflow.operators.feed_repair import change_partitions
from orderflow.plans import feed, status, streams
from orderflow.schema import CHANNELS
from orderflow.session import clock_column
from orderflow.sources.status_table import merge_into_history, read_history
from orderflow.operators.status import decoded_status_candidates
from orderflow.sources.tables import read_table
from orderflow.streaming import lifecycle as stream_lifecycle


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def bag(df):
    return collections.Counter(tuple(row) for row in df.collect())


def plain_murmur2(data: bytes) -> int:
    """The producer's hash over unbounded Python integers."""
    mask, multiplier = 0xFFFFFFFF, 0x5BD1E995
    state = 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for start in range(0, whole, 4):
        word = int.from_bytes(data[start : start + 4], "little") * multiplier & mask
        word = (word ^ word >> 24) * multiplier & mask
        state = (state * multiplier & mask) ^ word
    if data[whole:]:
        state = (state ^ int.from_bytes(data[whole:], "little")) * multiplier & mask
    state = (state ^ state >> 13) * multiplier & mask
    return state ^ state >> 15


def test_hash_of_keys(spark):
    keys = ["abc", "", "a", "ab", "abcd", "abcde", " order", "Zahlung ü€😀", "f" * 33, None]
    frame = spark.createDataFrame([(k,) for k in keys], "key string")
    found = frame.select("key", murmur2(F.col("key")), key_partition(F.col("key"), 7)).collect()
    for key, hashed, part in found:
        expected = None if key is None else plain_murmur2(key.encode())
        assert hashed == expected
        assert part == (None if key is None else (expected & 0x7FFFFFFF) % 7)
    assert plain_murmur2(b"abc") & 0x7FFFFFFF == 479470107


def test_new_partitions_hold_every_record_in_order(spark, folder):
    rows = feed.change_partition_count(spark, folder, partitions=3).collect()
    wire = {(r.topic, r.topic_part, r.record_offset): r for r in read_table(spark, folder, "order_wire").collect()}
    assert len(rows) == len(wire)
    numbers, moved = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        old = wire[r.topic, r.old_part, r.old_offset]
        assert (r.record_ts, r.key, r.value) == (old.record_ts, old.key, old.value)
        if r.key is not None:
            assert r.new_part == (plain_murmur2(r.key.encode()) & 0x7FFFFFFF) % 3
        numbers[r.topic, r.new_part].append(r.new_offset)
        moved[r.topic, r.new_part, r.old_part].append((r.old_offset, r.new_offset))
    assert all(sorted(found) == list(range(len(found))) for found in numbers.values())
    for pairs in moved.values():
        new = [number for _, number in sorted(pairs)]
        assert new == sorted(new)


def test_blocks_do_not_change_the_order(spark, folder):
    records = read_table(spark, folder, "order_wire")
    assert bag(change_partitions(records, 2, block=7)) == bag(change_partitions(records, 2))


def test_copies_and_records_without_a_key_find_a_partition(spark):
    rows = [("orders", 0, 0, None), ("orders", 0, 1, ""), ("orders", 0, 1, ""), ("orders", 0, 3, None), ("orders", 1, 0, "ab")]
    records = spark.createDataFrame(rows, "topic string, topic_part int, record_offset long, key string").select(
        "*", F.lit(0).cast("timestamp").alias("record_ts"), F.lit("{}").alias("value")
    )
    moved = change_partitions(records, 2).select("old_part", "old_offset", "key", "new_part", "new_offset")
    of_empty, of_ab = ((plain_murmur2(key) & 0x7FFFFFFF) % 2 for key in (b"", b"ab"))
    assert (of_empty, of_ab) == (1, 0)
    assert bag(moved) == collections.Counter([(0, 0, None, 0, 0), (1, 0, "ab", 0, 1), (0, 1, "", 1, 0), (0, 3, None, 1, 1)])


def test_keys_are_hashed_once_in_each_scan(spark, folder):
    moved = change_partitions(read_table(spark, folder, "order_wire"), 2)
    plan = moved._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("hash32") == plan.count("Relation [") == 2
    assert "lambdafunction" not in plan


def outcomes_of(spark, folder, topics):
    records = read_table(spark, folder, "order_wire").where(F.col("topic").isin(*topics))
    entry = stages.entry_seq_of(F.col("topic"))
    single = len(topics) > 1
    found = feed_lifecycle.feed_outcomes(records, clock_column(None, spark), entry if single else 0, single=single)
    cols = ["topic", "topic_part", "record_offset", "record_ts", "key", stages.STAGE, stages.REASON]
    return {tuple(r) for r in found.select(*cols).collect()}


def test_stuck_partitions(spark, folder):
    harmless = {None, "NOT_REQUESTED", "NO_PAYMENTS"}
    parts = collections.defaultdict(list)
    for topic, part, offset, _, key, _, reason in outcomes_of(spark, folder, CHANNELS[:-1]):
        parts[topic, part].append((offset, key, reason))
    expected = collections.Counter()
    for (topic, part), records in parts.items():
        fatal = sorted((r for r in records if r[2] not in harmless), key=lambda r: r[0])
        if fatal:
            offset, key, reason = fatal[0]
            waiting = sum(r[0] > offset for r in records)
            expected[topic, part, offset, key, reason, len(fatal), waiting] += 1
    assert expected and bag(feed.blocked_partitions(spark, folder)) == expected


def test_open_rejections(spark, folder):
    records = outcomes_of(spark, folder, ["orders"])
    success = collections.defaultdict(lambda: -1)
    for _, part, offset, _, key, _, reason in records:
        if reason is None and key is not None:
            success[part, key] = max(success[part, key], offset)
    expected = collections.Counter(
        (part, offset, ts, key, stage, reason)
        for _, part, offset, ts, key, stage, reason in records
        if reason is not None and (key is None or success[part, key] < offset)
    )
    assert bag(feed.unresolved_rejections(spark, folder)) == expected


def moments(spark, folder):
    """Per id, its records by time; of equal times the greatest."""
    found = collections.defaultdict(dict)
    rows = decoded_status_candidates(read_table(spark, folder, "order_wire")).collect()
    for id_, c in rows:
        rank = (c.channel_rank, c.topic_part, c.record_offset)
        kept = found[id_].get(c.record_ts)
        if kept is None or rank > kept[0]:
            found[id_][c.record_ts] = (rank, c.topic, c.last_state)
    return found


def test_history_in_any_order(spark, folder, scratch):
    expected = collections.Counter()
    for id_, by_time in moments(spark, folder).items():
        kept = []
        for ts, (_, topic, state) in sorted(by_time.items()):
            if not kept or kept[-1][:2] != (topic, state):
                kept.append((topic, state, ts))
        ends = [ts for _, _, ts in kept[1:]] + [None]
        for (topic, state, ts), end in zip(kept, ends):
            expected[id_, topic, state, ts, end] += 1
    assert bag(status.order_status_history(spark, folder)) == expected
    candidates = decoded_status_candidates(read_table(spark, folder, "order_wire"))
    late = F.hour("_current.record_ts") < 12
    for part in (candidates.where(~late), candidates.where(late), candidates.where(late)):
        merge_into_history(f"{scratch}/history", part)
    assert bag(read_history(spark, f"{scratch}/history")) == expected


def test_daily_backlog(spark, folder):
    found = moments(spark, folder)
    days = [ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date() for m in found.values() for ts in m]
    expected = collections.Counter()
    for by_time in found.values():
        standing, moves = None, {}
        for ts, (_, topic, _) in sorted(by_time.items()):
            moves[ts.date()] = topic
        day = min(days)
        while day <= max(days):
            standing = moves.get(day, standing)
            if standing:
                expected[day, standing] += 1
            day += dt.timedelta(days=1)
    rows = {(r.day, r.topic): r.orders for r in status.channel_backlog_daily(spark, folder).collect()}
    assert rows == dict(expected)


def test_stage_jobs_read_what_the_stage_before_wrote(spark, folder, scratch):
    run = f"{scratch}/jobs"
    first = bag(feed.lifecycle_stage_jobs(spark, folder, out=run))
    assert bag(feed.lifecycle_stage_jobs(spark, folder, out=run)) == first
    waiting = {r.topic: r["count"] for r in read_table(spark, folder, "order_wire").groupBy("topic").count().collect()}
    carried = 0
    for stage in stages.STAGES:
        results = feed.read_results(spark, feed.stage_results(run, stage))
        written = feed_lifecycle.passed_records(results).count()
        assert written + feed_lifecycle.rejected_records(results).count() == waiting.get(stage.reads, 0) + carried
        carried = written


def test_record_stream_equals_batch_and_restarts(spark, folder, scratch):
    from orderflow.operators.codec import export_orders

    run = f"{scratch}/stream"
    expected = bag(export_orders(feed.lifecycle_batch_from_feed(spark, folder, out=f"{scratch}/batch")))
    assert bag(streams.lifecycle_stream_from_feed(spark, folder, run=run)) == expected
    assert bag(streams.lifecycle_stream_from_feed(spark, folder, run=run)) == expected
    results = stream_lifecycle.read_record_results(spark, f"{run}/results")
    assert bag(feed_lifecycle.trace_rows(results)) == bag(spark.read.parquet(f"{scratch}/batch/trace"))
    assert feed_lifecycle.rejected_records(results).count() == spark.read.parquet(f"{scratch}/batch/rejected").count()


def test_status_merges_of_batch_jobs_and_streams_add_up(spark, folder, scratch):
    expected = bag(status.order_status_upsert(spark, folder))
    run = f"{scratch}/status"
    half = read_table(spark, folder, "order_wire").where("topic_part < 3")
    from orderflow.sources.status_table import merge_into_status_table

    merge_into_status_table(f"{run}/order_status", decoded_status_candidates(half), compact_every=1)
    assert bag(streams.order_status_stream(spark, folder, run=run)) == expected


def test_a_job_run_again_replaces_its_channel(spark, folder, scratch):
    run = f"{scratch}/again"
    for _ in range(2):
        completed = feed.lifecycle_batch_from_feed(spark, folder, out=run).count()
    assert spark.read.parquet(f"{run}/channels/completed").count() == completed
