"""Operators on inputs built to reach their less common paths: running
maxima across many offset blocks, long chains of linked orders, compaction
of many small files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from orderflow.operators import components, feed
from orderflow.plans.channels import compact_folder
from orderflow.schema import KEYED_ORDER, KEYED_ORDER_COLUMNS
from orderflow.sources.channels import append_channel
from orderflow.sources.versions import version_path
from orderflow.sources.tables import read_table
from tests.duckdb_compare import as_multiset


def test_late_arrivals_block_wise_equals_one_block(spark, data_dir):
    wire = read_table(spark, os.path.join(data_dir, "sf0.01"), "order_wire")
    whole = feed.late_arrivals(wire, 3600, block=10**9).collect()
    blocks = feed.late_arrivals(wire, 3600, block=3).collect()
    assert as_multiset(blocks) == as_multiset(whole) and len(whole) > 0


def test_late_arrivals_on_made_up_partition(spark):
    t = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    hours = [0, 5, 1, 2, 9, 3, 3]  # offsets 0..6 of one partition; made-up times
    rows = [("orders", 0, i, t + dt.timedelta(hours=h), "k", "{}") for i, h in enumerate(hours)]
    rows.append(rows[2])  # a redelivered copy counts once
    wire = spark.createDataFrame(rows, "topic string, topic_part int, record_offset bigint, record_ts timestamp, key string, value string")
    got = {(r["record_offset"], r["lateness_us"]) for r in feed.late_arrivals(wire, 3600, block=2).collect()}
    hour = 3_600_000_000
    assert got == {(2, 4 * hour), (3, 3 * hour), (5, 6 * hour), (6, 6 * hour)}


def test_components_converge_on_a_long_chain(spark):
    n = 60
    ids = [f"o{i:03d}" for i in range(n)]
    edges = spark.createDataFrame([(ids[i], ids[i + 1]) for i in range(n - 1)] + [("x", "y")], "a string, b string")
    got = {r["id"]: r["component"] for r in components.connected_components(edges).collect()}
    assert all(got[i] == "o000" for i in ids) and got["y"] == "x"


def test_compaction_keeps_every_record_in_fewer_files(spark, data_dir, tmp_path):
    wire = read_table(spark, os.path.join(data_dir, "sf0.001"), "order_wire")
    small, target = str(tmp_path / "small"), str(tmp_path / "compacted")
    wire.repartition(50, F.col("record_offset")).write.parquet(small)
    out = compact_folder(spark, small, target)
    files = [f for f in os.listdir(version_path(target, 0)) if f.endswith(".parquet")]
    assert len(files) < 50
    assert as_multiset(out.collect()) == as_multiset(wire.collect())


def test_compaction_keeps_typed_channels_and_their_layout(spark, data_dir, tmp_path):
    docs = read_table(spark, os.path.join(data_dir, "sf0.001"), "order_docs").select(*KEYED_ORDER_COLUMNS)
    channel, target = str(tmp_path / "channel"), str(tmp_path / "compacted")
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    for rest in (0, 1):
        append_channel(docs.where(F.coalesce(half, F.lit(0)) == rest), channel, partitions=4)
    for version in (0, 1):
        out = compact_folder(spark, channel, target, KEYED_ORDER, partition_by="part")
        assert sorted(d for d in os.listdir(version_path(target, version)) if "=" in d) == sorted(
            d for d in os.listdir(channel) if "=" in d
        )
    assert out.exceptAll(docs).isEmpty() and docs.exceptAll(out).isEmpty()


def test_one_key_with_a_third_of_the_feed(spark, data_dir, tmp_path):
    from orderflow.sources.channels import PART, append_channel

    wire = read_table(spark, os.path.join(data_dir, "sf0.001"), "order_wire")
    n = wire.count()
    # made-up load-test records: one key re-sent at new offsets of one partition
    hot = (
        spark.range(n // 2)
        .select(
            F.lit("orders").alias("topic"),
            F.lit(0).alias("topic_part"),
            (F.col("id") + 10**9).alias("record_offset"),
            F.timestamp_seconds(F.lit(1725148800) + F.col("id")).alias("record_ts"),
            F.lit("HOT").alias("key"),
            F.lit('{"id":"HOT","amount":1,"orderDate":"01-09-2024 10:00:00","trackings":[],"payments":[]}').alias("value"),
        )
    )
    skewed = wire.unionByName(hot)
    top = feed.hot_keys_top(skewed).collect()
    assert top[0]["key"] == "HOT" and top[0]["records"] == n // 2
    assert abs(top[0]["share"] - (n // 2) / (n + n // 2)) < 1e-9
    hitters = {r["key"]: r["est_records"] for r in feed.heavy_hitter_keys_approx(skewed).collect()}
    assert hitters["HOT"] == n // 2
    path = str(tmp_path / "channel")
    append_channel(skewed.select("key", "value"), path)
    parts = spark.read.parquet(path).where(F.col("key") == "HOT").select(PART).distinct().count()
    assert parts == 1 and spark.read.parquet(path).count() == n + n // 2


def test_payments_before_order_on_made_up_documents(spark):
    from decimal import Decimal

    from orderflow.operators import payments
    from orderflow.schema import ORDER_DOCS

    placed = dt.datetime(2024, 9, 1, 12, tzinfo=dt.timezone.utc)
    early, late = placed - dt.timedelta(seconds=90), placed + dt.timedelta(hours=1)
    # made-up documents: one early payment, one late, one null element, one without a time
    pays = [("a", early, Decimal(1), "PIX"), ("a", late, Decimal(2), "PIX"), None, ("a", None, Decimal(3), "PIX")]
    rows = [("orders", "a", "a", Decimal(6), placed, [], pays), ("orders", "b", "b", Decimal(1), None, [], pays)]
    out = payments.payments_before_order(spark.createDataFrame(rows, ORDER_DOCS)).collect()
    assert [(r["id"], r["position"], r["early_us"]) for r in out] == [("a", 0, 90_000_000)]
