"""Physical plans: filters reach the Parquet scan, scans read only the
columns a job uses, and the lifecycle adds no shuffle or Python."""

import os
import re

import pytest

from orderflow.plans import feed, lifecycle, reports


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


@pytest.fixture(scope="module")
def folder(spark, data_dir):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_channel_filter_is_pushed_to_the_scan(spark, folder):
    plan = physical(lifecycle.run_lifecycle(spark, folder))
    scan = scans(plan)[0]
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,orders)]" in scan
    assert "Exchange" not in plan


def test_reports_read_only_their_columns(spark, folder):
    scan = scans(physical(reports.payment_lines(spark, folder)))[0]
    read = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert read.startswith("channel:string,id:string,payments:")
    assert "trackings" not in read and "amount:decimal(38,18),orderDate" not in read


def test_feed_reports_do_not_read_values(spark, folder):
    for df in (feed.hot_keys_top(spark, folder), feed.channel_depth(spark, folder), feed.late_arrivals(spark, folder)):
        for scan in scans(physical(df)):
            assert "value:string" not in scan


def test_no_python_in_any_plan(spark, folder):
    for df in (feed.ingest_orders(spark, folder), reports.state_counts(spark, folder), lifecycle.stage_trace(spark, folder)):
        plan = physical(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
