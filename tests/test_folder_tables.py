"""Tables stored as folders of several files, and other ways records are laid out."""

import pytest
from pyspark.sql import functions as F

from orderflow.operators import codec, feed
from orderflow.plans import lifecycle, streams
from orderflow.sources.tables import read_table


@pytest.fixture(scope="module")
def as_folders(spark, data_dir, tmp_path_factory):
    """The smallest tables, each written as a folder of three files."""
    folder = str(tmp_path_factory.mktemp("folders"))
    for name in ("order_docs", "order_wire"):
        read_table(spark, f"{data_dir}/sf0.001", name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_every_file_of_a_folder_table(spark, data_dir, as_folders):
    batch = _rows(lifecycle.run_lifecycle(spark, f"{data_dir}/sf0.001"))
    assert batch and _rows(streams.lifecycle_fused_stream(spark, as_folders)) == batch
    for job in (streams.stream_ingest_quarantine, streams.stream_rejections, streams.stream_dedupe_redeliveries,
                streams.stream_trace, streams.order_status_stream):
        assert _rows(job(spark, as_folders)) == _rows(job(spark, f"{data_dir}/sf0.001")) != []


def test_sample_does_not_depend_on_files(spark, data_dir, as_folders):
    one = feed.sample_feed(read_table(spark, f"{data_dir}/sf0.001", "order_wire"), 0.2)
    several = feed.sample_feed(read_table(spark, as_folders, "order_wire"), 0.2)
    assert _rows(one) == _rows(several) != []


# Deliberately broken texts, made up for the test.
@pytest.mark.parametrize("text", ['{"id":"b"}{"id":"c"}', '{"id":"b"} junk', '{"id":"b"}]', '{"id":"b"},"end"', '{"id":"b"},null', "1,2", "[1]"])
def test_text_after_the_object_is_malformed(spark, text):
    records = spark.createDataFrame([("k", text)], "key string, value string")
    assert codec.quarantined(codec.decode_records(records)).first()["reason"] == "MALFORMED_JSON"


def test_history_check_lists_an_order_once(spark):
    entry = "struct('a' AS orderId, timestamp'2024-10-01 00:00:00' AS time, 'REQUESTED' AS state)"
    order = f"'a' AS id, 5 AS amount, current_date() AS orderDate, array({entry}) AS trackings, array(1) AS payments"
    base = spark.sql(f"SELECT 'orders' AS channel, struct({order}) AS _in").select("channel", "_in", "_in.*")
    longer = F.concat("trackings", "trackings")
    right = base.withColumn("trackings", longer)
    twice = base.withColumn("trackings", F.concat("trackings", "trackings", "trackings")).withColumn("amount", F.lit(6))
    changed = right.withColumn("amount", F.lit(6))
    problems = [[r["problem"] for r in lifecycle._history_problems(df).collect()] for df in (right, twice, changed)]
    assert problems == [[], ["NOT_ONE_ENTRY_LONGER"], ["FIELDS_CHANGED"]]
