"""Session helpers: clocks, run folders and the state store choice."""

import datetime as dt

from pyspark.sql import functions as F

from orderflow.session import (
    CLOCK_SETTING,
    HEAP_STATE_STORE,
    ROCKSDB_STATE_STORE,
    STATE_STORE_SETTING,
    clock_column,
    new_run_folder,
    shared_folder,
    use_disk_state_store,
)


def value_of(spark, column):
    return spark.range(1).select(column.alias("c")).collect()[0]["c"].replace(tzinfo=None)


def test_clock_forms_agree(spark):
    text = value_of(spark, clock_column("2024-10-05 15:04:05"))
    aware = value_of(spark, clock_column(dt.datetime(2024, 10, 5, 15, 4, 5, tzinfo=dt.timezone.utc)))
    column = value_of(spark, clock_column(F.lit("2024-10-05 15:04:05")))
    assert text == aware == column == dt.datetime(2024, 10, 5, 15, 4, 5)


def test_session_setting_pins_the_default_clock(spark):
    before = spark.conf.get(CLOCK_SETTING, None)
    spark.conf.set(CLOCK_SETTING, "2030-01-02 03:04:05")
    try:
        assert value_of(spark, clock_column(None, spark)) == dt.datetime(2030, 1, 2, 3, 4, 5)
    finally:
        if before is None:
            spark.conf.unset(CLOCK_SETTING)
        else:
            spark.conf.set(CLOCK_SETTING, before)


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(shared_folder(spark)) and "/orderflow/job/" in a


def test_state_store_is_rocksdb_unless_already_chosen(spark):
    before = spark.conf.get(STATE_STORE_SETTING)
    try:
        spark.conf.set(STATE_STORE_SETTING, "com.example.ChosenProvider")
        use_disk_state_store(spark)
        assert spark.conf.get(STATE_STORE_SETTING) == "com.example.ChosenProvider"
        spark.conf.set(STATE_STORE_SETTING, HEAP_STATE_STORE)
        use_disk_state_store(spark)
        assert spark.conf.get(STATE_STORE_SETTING) == ROCKSDB_STATE_STORE
    finally:
        spark.conf.set(STATE_STORE_SETTING, before)
