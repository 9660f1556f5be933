"""Jobs over the raw channel feed (``order_wire``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.codec import only_value, parse_listed
from orderflow.functions.wire_dates import parse_wire_date
from orderflow.operators import codec, feed, feed_audits, feed_lifecycle, feed_repair, parity, stages
from orderflow.schema import CHANNELS
from orderflow.session import ClockLike, clock_column, configure_session, new_run_folder
from orderflow.sources.channels import append_channel, read_channel_folder, replace_channel
from orderflow.sources.lookup import extend_lookup, find_records
from orderflow.sources.tables import channel_records, read_table
from orderflow.sources.versions import committed, ensure_folder, stored_once


def _wire(spark: SparkSession, folder: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, folder, "order_wire")


def read_channel(spark: SparkSession, folder: str, channel: str = "orders") -> DataFrame:
    """Every record of one channel as delivered."""
    return feed.read_channel(_wire(spark, folder), channel)


def ingest_orders(spark: SparkSession, folder: str, channel: str = "orders") -> DataFrame:
    """Typed orders decoded from one channel's records (quarantined ones left out)."""
    configure_session(spark)
    return codec.ingest_orders(channel_records(spark, folder, channel))


def quarantined_records(spark: SparkSession, folder: str, channel: str = "orders") -> DataFrame:
    """One channel's records that do not decode, with the reason."""
    configure_session(spark)
    decoded = codec.decode_records(channel_records(spark, folder, channel))
    return codec.quarantined(decoded, extra=["topic_part", "record_offset"])


def export_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed order of ``order_docs`` as a keyed wire record."""
    configure_session(spark)
    return codec.export_orders(read_table(spark, folder, "order_docs"))


def parse_wire_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct date text of the records, parsed as the wire format reads it."""
    listed = _wire(spark, folder).select(F.explode(F.array(parse_listed(F.col("value")))).alias("_listed"))
    parsed = listed.select(F.explode(F.array(only_value(F.col("_listed")))).alias("v"))
    objects = parsed.where(F.try_variant_get("v", "$", "map<string,variant>").isNotNull())

    def text(x):
        return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))

    def element_texts(path):
        items = F.try_variant_get(F.col("v"), path, "array<variant>")
        return F.transform(items, lambda e: text(F.try_variant_get(e, "$.time", "variant")))

    texts = F.concat(
        F.array(text(F.try_variant_get("v", "$.orderDate", "variant"))),
        F.coalesce(element_texts("$.trackings"), F.array().cast("array<string>")),
        F.coalesce(element_texts("$.payments"), F.array().cast("array<string>")),
    )
    distinct = objects.select(F.explode(texts).alias("text")).where(F.col("text").isNotNull()).distinct()
    return distinct.select("text", parse_wire_date(F.col("text")).alias("parsed"))


def wire_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem of every distinct record."""
    return feed_audits.wire_field_audit(_wire(spark, folder))


def wire_roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable records whose export does not survive decode and export again."""
    return feed_audits.wire_roundtrip_check(_wire(spark, folder))


def unknown_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Unexpected field names per level and the records holding them."""
    return feed_audits.unknown_field_census(_wire(spark, folder))


def key_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable records whose key is not their order id."""
    return feed_audits.key_mismatch_report(_wire(spark, folder))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Positions delivered more than once."""
    return feed.redelivered_records(_wire(spark, folder))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel position once."""
    return feed.dedupe_redeliveries(_wire(spark, folder))


def channel_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Records, positions and keys per channel."""
    return feed.channel_depth(_wire(spark, folder))


def hourly_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records per channel and hour."""
    return feed.hourly_arrivals(_wire(spark, folder))


def hot_keys_top(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest record keys."""
    return feed.hot_keys_top(_wire(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, lag_seconds: int = 3600) -> DataFrame:
    """Records arriving more than ``lag_seconds`` behind earlier offsets."""
    return feed.late_arrivals(_wire(spark, folder), lag_seconds)


def sample_feed(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of the records."""
    return feed.sample_feed(_wire(spark, folder), fraction, seed)


def heavy_hitter_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent keys, found with bounded memory."""
    return feed.heavy_hitter_keys_approx(_wire(spark, folder))


def distinct_orders_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct keys per channel and day."""
    return feed.distinct_orders_approx(_wire(spark, folder))


def conservation_check(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Outcome counts of a lifecycle run over the ``orders`` channel records."""
    configure_session(spark)
    outcomes = feed_lifecycle.feed_outcomes(channel_records(spark, folder, "orders"), clock_column(clock, spark))
    return feed_lifecycle.conservation(outcomes)


def lifecycle_batch_from_feed(
    spark: SparkSession, folder: str, clock: ClockLike = None, out: str | None = None
) -> DataFrame:
    """Batch lifecycle over the ``orders`` channel records.

    Decodes every record once, runs the six stages and writes, under a fresh
    run folder (or ``out``): the outcome table, the ``completed`` channel as
    keyed wire JSON, the rejected records with stage and reason, and the
    trace of all six stages.  A run into the same ``out`` replaces what the
    earlier one wrote.  Returns the completed orders, typed.
    """
    configure_session(spark)
    run = out or new_run_folder(spark, "lifecycle-batch")
    records = channel_records(spark, folder, "orders")
    outcomes = feed_lifecycle.feed_outcomes(records, clock_column(clock, spark))
    # the raw text is not needed once decoded: rejections keep their position
    outcomes.drop("value").write.mode("overwrite").parquet(f"{run}/outcomes")
    written = spark.read.parquet(f"{run}/outcomes")
    completed = stages.passed(written)
    replace_channel(codec.export_orders(completed), f"{run}/channels/completed")
    position = ["topic_part", "record_offset"]
    feed_lifecycle.feed_rejections(written, extra=position).write.mode("overwrite").parquet(f"{run}/rejected")
    feed_lifecycle.feed_trace(written).write.mode("overwrite").parquet(f"{run}/trace")
    return completed


def lifecycle_channels_from_feed(
    spark: SparkSession, folder: str, clock: ClockLike = None, out: str | None = None
) -> DataFrame:
    """Each stage run on the records of its own channel, as a deployment with
    one consumer per channel does; each result is written to the next
    channel as keyed JSON.

    Returns one row per emitted record: the channel written, the source
    position and the typed order.
    """
    configure_session(spark)
    run = out or new_run_folder(spark, "lifecycle-channels")
    records = _wire(spark, folder).where(F.col("topic").isin(*[s.reads for s in stages.STAGES]))
    entry = stages.entry_seq_of(F.col("topic"))
    outcomes = feed_lifecycle.feed_outcomes(records, clock_column(clock, spark), entry, stages.LAST, single=True)
    outcomes = outcomes.withColumn(
        "out_topic", F.element_at(F.array(*[F.lit(c) for c in CHANNELS[1:]]), F.col(stages.ENTRY) + 1)
    )
    outcomes.drop("value").write.mode("overwrite").parquet(f"{run}/outcomes")
    written = spark.read.parquet(f"{run}/outcomes")
    emitted = stages.passed(written, extra=["out_topic", "topic_part", "record_offset"])
    (
        codec.export_orders(emitted, extra=["out_topic"])
        .write.mode("overwrite")
        .partitionBy("out_topic")
        .parquet(f"{run}/channels")
    )
    feed_lifecycle.feed_rejections(written, extra=["topic", "topic_part", "record_offset"]).write.mode(
        "overwrite"
    ).parquet(f"{run}/rejected")
    feed_lifecycle.feed_trace(written, single=True).write.mode("overwrite").parquet(f"{run}/trace")
    return emitted


def stage_trace_from_feed(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """The per-stage trace of a lifecycle run over the ``orders`` channel
    records: one row per (decoded record, stage that passed it on), with the
    record's position for tracing it back to the feed."""
    configure_session(spark)
    outcomes = feed_lifecycle.feed_outcomes(channel_records(spark, folder, "orders"), clock_column(clock, spark))
    return feed_lifecycle.feed_trace(outcomes, extra=["topic_part", "record_offset"])


def redelivery_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders emitted more than once per partition of the ``orders``
    channel because redelivered records run through the stages again."""
    configure_session(spark)
    outcomes = feed_lifecycle.feed_outcomes(channel_records(spark, folder, "orders"), F.current_timestamp())
    return feed_lifecycle.redelivery_fanout(outcomes)


def daily_outcomes(spark: SparkSession, folder: str, clock: ClockLike = None) -> DataFrame:
    """Outcomes of the ``orders`` channel records per UTC day of record time:
    completed or ``stage:reason``, with counts, to watch rejections over time."""
    configure_session(spark)
    outcomes = feed_lifecycle.feed_outcomes(channel_records(spark, folder, "orders"), clock_column(clock, spark))
    return outcomes.groupBy(F.to_date("record_ts").alias("day"), feed_lifecycle.OUTCOME).agg(
        F.count(F.lit(1)).alias("records")
    )


def blocked_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each channel partition is stuck on a record its stage cannot
    process, and how many records wait behind it."""
    records = _wire(spark, folder).where(F.col("topic").isin(*[s.reads for s in stages.STAGES]))
    entry = stages.entry_seq_of(F.col("topic"))
    outcomes = feed_lifecycle.feed_outcomes(records, F.current_timestamp(), entry, stages.LAST, single=True)
    return feed_repair.blocked_partitions(records, feed_repair.fatal_records(outcomes))


def unresolved_rejections(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rejected ``orders`` records that no later record of the same key made good."""
    configure_session(spark)
    run = out or new_run_folder(spark, "unresolved")
    outcomes = feed_lifecycle.feed_outcomes(channel_records(spark, folder, "orders"), F.current_timestamp())
    results = stored_once(feed_repair.record_results(outcomes), f"{run}/results")
    successes = stored_once(feed_repair.last_successes(results), f"{run}/successes")
    return feed_repair.unresolved_rejections(results, successes)


def service_parity_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Where the channels differ from what the stages make of the records before them.

    ``MISSING`` records should be in their channel by the stages' rules,
    ``UNEXPECTED`` ones are there without a record that leads to them.  What
    the stages emit is kept under ``out``.
    """
    emitted = lifecycle_channels_from_feed(spark, folder, out=out).withColumnRenamed("out_topic", "topic")
    written = _wire(spark, folder).where(F.col("topic").isin(*CHANNELS[1:]))
    return parity.channel_differences(emitted, codec.decoded_orders(codec.decode_records(written), extra=["topic"]))


def resubmit_repaired_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Repair open rejected records whose only fault is their form, and send them again.

    Appends them to the channel ``out/channels/orders``, each with the
    position of the record it repairs, and returns all that were ever sent
    there.  The channel itself tells what was sent, so a run into the same
    ``out`` sends nothing twice, also after one that stopped half-way.
    Records that could not be repaired are listed in ``out/unrepaired``.
    """
    configure_session(spark)
    run = out or new_run_folder(spark, "resubmitted")
    position = ["topic_part", "record_offset"]
    rejected = unresolved_rejections(spark, folder, f"{run}/rejections").where(F.col("stage") == feed_lifecycle.INGEST)
    rejected = stored_once(rejected.select(*position, "reason"), f"{run}/rejected")
    values = channel_records(spark, folder, "orders").select(*position, "key", "value")
    records = values.join(rejected, position).dropDuplicates(position)
    repaired = stored_once(feed_repair.repair_form(records), f"{run}/repaired")
    repaired.where("repaired is null").drop("repaired").write.mode("overwrite").parquet(f"{run}/unrepaired")

    channel = f"{run}/channels/orders"
    to_send = feed_repair.last_repaired(repaired)
    ensure_folder(spark, channel)
    sent = read_channel_folder(spark, channel, to_send.schema)
    append_channel(to_send.join(sent.select(*position), position, "left_anti").select(*to_send.columns), channel)
    return read_channel_folder(spark, channel, to_send.schema)


def change_partition_count(spark: SparkSession, folder: str, partitions: int = 2, out: str | None = None) -> DataFrame:
    """Copy every channel into one of ``partitions`` partitions and return the
    records as read back.

    A key goes where the message producer puts it, so later records follow.
    The copies lie in ``topic=<name>/new_part=<n>`` under a fresh run folder
    (or ``out``).
    """
    path = out or f"{new_run_folder(spark, 'partitions')}/channels"
    moved = feed_repair.change_partitions(_wire(spark, folder), partitions)
    moved.hint("rebalance", "topic", "new_part").write.mode("overwrite").partitionBy("topic", "new_part").parquet(path)
    return spark.read.schema(moved.schema).parquet(path).select(*moved.columns)


def run_stage_on_records(spark: SparkSession, folder: str, name: str, out: str, clock: ClockLike = None) -> DataFrame:
    """Run stage ``name`` over JSON records: those waiting in its channel and
    those that the stage before wrote under ``out``, if it ran.

    Writes passed records (the next channel) and rejected ones under
    ``out/stages/<name>``, replacing an earlier run, and returns them all.
    """
    configure_session(spark)
    stage = stages.stage_named(name)
    records = channel_records(spark, folder, stage.reads).select("key", "value")
    if stage.seq and committed(spark, stage_results(out, stages.STAGES[stage.seq - 1])):
        before = read_results(spark, stage_results(out, stages.STAGES[stage.seq - 1]))
        records = records.unionByName(feed_lifecycle.passed_records(before))
    outcomes = feed_lifecycle.feed_outcomes(records, clock_column(clock, spark), stage.seq, stage.seq)
    results = feed_lifecycle.result_rows(outcomes, stage.seq, stage.seq)
    results.write.mode("overwrite").partitionBy("kind").parquet(stage_results(out, stage))
    return read_results(spark, stage_results(out, stage))


def stage_results(out: str, stage: stages.Stage) -> str:
    return f"{out}/stages/{stage.name}"


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Passed and rejected records written by a lifecycle run over JSON records."""
    return spark.read.schema(feed_lifecycle.RESULT).parquet(path)


def lifecycle_stage_jobs(
    spark: SparkSession, folder: str, clock: ClockLike = None, out: str | None = None
) -> DataFrame:
    """Six batch jobs, one per stage, each reading what the stage before wrote.

    Returns every record written, with its channel.
    """
    run = out or new_run_folder(spark, "stage-jobs")
    written = None
    for stage in stages.STAGES:
        results = run_stage_on_records(spark, folder, stage.name, run, clock)
        records = feed_lifecycle.passed_records(results).select(F.lit(stage.writes).alias("channel"), "key", "value")
        written = records if written is None else written.unionByName(records)
    return written


def find_order_records(spark: SparkSession, folder: str, ids: list[str] | None = None, lookup: str | None = None) -> DataFrame:
    """Everything the channels hold about some orders, found through a lookup beside the channel files.

    With the same ``lookup`` folder only files added since the last search are
    indexed.  Without ``ids``, the orders that each channel saw last.
    """
    records = _wire(spark, folder)
    lookup = lookup or new_run_folder(spark, "lookup")
    extend_lookup(records, lookup)
    return find_records(records, lookup, _latest_keys(records) if ids is None else ids)


def _latest_keys(records: DataFrame) -> list[str]:
    """Keys of each channel's latest record, or records."""
    keys = records.groupBy("topic", "record_ts").agg(F.collect_set("key").alias("keys"))
    latest = keys.groupBy("topic").agg(F.max_by("keys", "record_ts").alias("keys"))
    return [row["key"] for row in latest.select(F.explode("keys").alias("key")).distinct().collect()]
