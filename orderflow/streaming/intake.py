"""Orders assembled continuously from headers and payment lines.

Headers and lines arrive as two streams.  An order waits for its lines until
both streams have moved past its date by a given time, which is Spark's
watermark over two sources; a timer then publishes it.  Orders share state and
timer in groups, as a call for each would cost far more than the work on it.  (After a
restart the clock goes on once both streams have brought rows again.)  Lines that
come later are listed as late, and when the input ends for good, the orders
still waiting are published and lines without a header are listed.

Event-time operators drop rows behind the watermark.  Late lines must not be
lost, so rows carry no event time; separate *ticks* move the clock instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType

from orderflow.operators import codec
from orderflow.operators.assemble import order_documents, sortable_line
from orderflow.schema import AMOUNT, KEYED_ORDER, KEYED_ORDER_COLUMNS, ORDER_PAYMENTS
from orderflow.session import use_disk_state_store
from orderflow.sources.channels import start_channel_stream
from orderflow.sources.versions import ensure_folder
from orderflow.streaming.groups import in_groups, pack, unpack
from orderflow.streaming.runner import event_clock, with_trigger

ORDER, LATE, ORPHAN = "order", "late", "orphan"

END = datetime(2200, 1, 1, tzinfo=timezone.utc)
"""What the clock shows once the input has ended for good."""
END_MS = int(END.timestamp()) * 1000

STATE = "headers binary, lines binary, published binary"
RELEASED = "kind string, header string, lines string"
HEADER = "order_id string, amount string, order_date long, initial_state string"
LINE = "order_id string, pay_seq int, paid_at long, amount string, pay_type string"

RESULTS = StructType([*KEYED_ORDER.fields, StructField("line", ORDER_PAYMENTS), StructField("kind", StringType())])


ROWS = {"id": object, "due": "int64", "header": object, "line": object}


def _timed_rows(rows: DataFrame, time: str, amount: str, kind: str, closing: DataFrame, wait: int) -> DataFrame:
    """Every row as JSON in the column ``kind``, ``due`` once ``wait`` microseconds have passed, and a tick with its time."""
    text = F.to_json(F.struct(*[F.unix_micros(c).alias(c) if c == time else F.col(c).cast("string").alias(c) if c == amount else F.col(c) for c in rows.columns]))

    def entry(**filled: Column) -> Column:
        kinds = {"id": "string", "clock": "timestamp", "due": "long", "header": "string", "line": "string"}
        return F.struct(*[filled.get(name, F.lit(None).cast(type_)).alias(name) for name, type_ in kinds.items()])

    end = F.lit(END_MS * 1000)
    due = F.least(F.coalesce(F.unix_micros(time), end), end) + wait
    row, clock = entry(id=F.col("order_id"), due=due, **{kind: text}), event_clock(F.col(time))
    both = F.when(clock.isNull(), F.array(row)).otherwise(F.array(row, entry(clock=clock)))
    ends = closing.select(F.inline(F.array(entry(clock=F.col("clock")))))
    return rows.select(F.inline(both)).unionByName(ends).withWatermark("clock", "0 seconds")


def _release(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Publish the orders of a group that are due by the clock.

    The state has the headers that wait, all lines and the ids of published orders.
    """
    none = pd.DataFrame({name: pd.Series(dtype=kind) for name, kind in ROWS.items()})
    new = pd.concat([none, *[frame[list(ROWS)].astype(ROWS) for frame in frames if len(frame)]])
    new_headers, new_lines = new.loc[new["header"].notna(), ["id", "due", "header"]], new.loc[new["line"].notna(), ["id", "line"]]
    headers, lines, published = map(unpack, state.get) if state.exists else (new_headers[:0], new_lines[:0], none[["id"]])
    late = new_lines.loc[new_lines["id"].isin(published["id"]), "line"]
    headers, lines = pd.concat([headers, new_headers]), pd.concat([lines, new_lines])
    now = state.getCurrentWatermarkMs()
    ended = now >= END_MS
    is_ready = (headers["due"] < now * 1000) | ended
    ready, headers = headers[is_ready], headers[~is_ready]
    own = lines[lines["id"].isin(ready["id"])].groupby("id")["line"].agg(",".join)
    published = pd.concat([published, ready[["id"]].dropna()]).drop_duplicates()
    waits = ~lines["id"].isin(published["id"])
    orphans = lines.loc[waits & ended, "line"]
    if ended:
        lines = lines[~waits]
    state.update((pack(headers), pack(lines), pack(published)))
    if len(headers) or (waits.any() and not ended):
        state.setTimeoutTimestamp(min(-(-int(headers["due"].min()) // 1000) if len(headers) else END_MS, END_MS - 1))
    documents = pd.DataFrame({"kind": ORDER, "header": ready["header"], "lines": ready["id"].map(own).fillna("")})
    apart = [pd.DataFrame({"kind": kind, "header": None, "lines": found}) for kind, found in ((LATE, late), (ORPHAN, orphans))]
    for released in (documents, *apart):
        if len(released):
            yield released


def _results(released: DataFrame) -> DataFrame:
    """Documents of the released orders, and one row for every line listed apart."""
    parsed = released.select("kind", F.from_json("header", HEADER).alias("header"), F.from_json(F.concat(F.lit("["), "lines", F.lit("]")), f"array<struct<{LINE.replace(' ', ':').replace(',:', ',')}>>").alias("lines"))

    def typed(line: Column) -> Column:
        return F.struct(
            line["order_id"].alias("order_id"),
            line["pay_seq"].alias("pay_seq"),
            F.timestamp_micros(line["paid_at"]).alias("paid_at"),
            line["amount"].cast(AMOUNT).alias("amount"),
            line["pay_type"].alias("pay_type"),
        )

    lines = F.transform("lines", typed)
    apart = F.when(F.col("kind") == ORDER, F.array(F.lit(None).cast(ORDER_PAYMENTS))).otherwise(lines)
    headers = parsed.select(
        "kind",
        "header.order_id",
        F.col("header.amount").cast(AMOUNT).alias("amount"),
        F.timestamp_micros("header.order_date").alias("order_date"),
        "header.initial_state",
        lines.alias("lines"),
        F.explode(apart).alias("line"),
    )
    sortable = F.transform("lines", lambda line: sortable_line(lambda name: line[name]))
    return order_documents(headers, sortable, ["kind", "line"]).select(*RESULTS.names)


def start_intake(
    headers: DataFrame, lines: DataFrame, closing: str, out: str, checkpoint: str, wait: timedelta = timedelta(days=7), available_now: bool = True
) -> StreamingQuery:
    """Assemble orders from two streams into ``out``.

    ``closing`` is a folder to which :func:`end_input` writes when no more
    input will come.
    """
    spark = headers.sparkSession
    use_disk_state_store(spark)
    ensure_folder(spark, closing)
    ends = spark.readStream.schema("clock timestamp").parquet(closing)
    micros = wait // timedelta(microseconds=1)
    rows = _timed_rows(headers, "order_date", "amount", "header", ends, micros)
    rows = rows.unionByName(_timed_rows(lines, "paid_at", "amount", "line", ends, micros))
    released = (
        in_groups(rows)
        .applyInPandasWithState(_release, RELEASED, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
    writer = _results(released).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return with_trigger(writer.partitionBy("kind").outputMode("append"), available_now).start()


def end_input(spark: SparkSession, closing: str) -> None:
    """Tell the next run of :func:`start_intake` that the input has ended for good."""
    spark.createDataFrame([(END,)], "clock timestamp").coalesce(1).write.mode("append").parquet(closing)


def read_intake(spark: SparkSession, out: str, kind: str = ORDER) -> DataFrame:
    """Published documents, or the lines listed as late or without a header."""
    rows = spark.read.schema(RESULTS).parquet(out).where(F.col("kind") == kind)
    return rows.select(*KEYED_ORDER_COLUMNS) if kind == ORDER else rows.select("line.*")


def publish_intake(spark: SparkSession, out: str, channel: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the published documents to a channel folder as keyed JSON, each once."""
    orders = spark.readStream.schema(RESULTS).parquet(out).where(F.col("kind") == ORDER)
    return start_channel_stream(codec.export_orders(orders), channel, checkpoint, available_now=available_now)
