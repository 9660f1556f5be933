"""Searching channel files through the lookup against a search through all records."""

import os

import pytest
from pyspark.sql import functions as F

from orderflow.operators import codec
from orderflow.plans import feed
from orderflow.schema import ORDER_WIRE
from orderflow.sources.lookup import extend_lookup
from orderflow.sources.tables import read_table


def plain_search(records, ids=None):
    rows = {tuple(row) for row in records.select(*ORDER_WIRE.names).collect()}
    if ids is None:
        last = {topic: max(row[3] for row in rows if row[0] == topic) for topic, *_ in rows}
        ids = {row[4] for row in rows if row[3] == last[row[0]]} - {None}
    named = {}
    for row in codec.decoded_orders(codec.decode_records(records), ["topic", "topic_part", "record_offset"]).collect():
        named[tuple(row)[:3]] = row["id"]
    return {(name, *row) for row in rows for name in {row[4], named.get(row[:3])} & set(ids)}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_last_orders_of_every_channel(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    found = [tuple(row) for row in feed.find_order_records(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_search(read_table(spark, folder, "order_wire"))


def test_files_without_a_wanted_order_are_skipped(spark, data_dir, scratch):
    records = read_table(spark, os.path.join(data_dir, "sf0.001"), "order_wire")
    folder, lookup = f"{scratch}/with space", f"{scratch}/lookup"
    part = F.pmod(F.xxhash64("key"), F.lit(2))

    def add(rows):
        rows.repartition(10, "key").write.mode("append").parquet(f"{folder}/order_wire.parquet")

    add(records.where(part == 0))
    name = records.where(part == 0).groupBy("key").count().orderBy("count", "key").where("key is not null").first()["key"]
    found = feed.find_order_records(spark, folder, [name, "no such order"], lookup)
    assert {tuple(row) for row in found.collect()} == plain_search(records.where(part == 0), {name})
    read = [file for file in found.inputFiles() if "order_wire" in file]
    assert len(read) == 1 < len(read_table(spark, folder, "order_wire").inputFiles())
    # Only the added files are read for the lookup.
    add(records.where(part == 1))
    other = records.where(part == 1).first()["key"]
    assert {tuple(row) for row in feed.find_order_records(spark, folder, [name, other], lookup).collect()} == plain_search(records, {name, other})
    assert extend_lookup(read_table(spark, folder, "order_wire"), lookup) == 0
    assert feed.find_order_records(spark, folder, ["no such order"], lookup).count() == 0
    assert feed.find_order_records(spark, folder, [], lookup).count() == 0
