"""Alerts for orders that stay in one channel longer than a limit.

Records may arrive in any order, so the state holds when and where each order
was seen; its stays follow from that.  Orders are watched in groups, as a call and
a timer for each order would cost far more than the work on it.  A group's timer,
in event time, raises the alerts of orders that stand still without any new record.  What a late record proves
wrong is corrected by a further event, so the latest event of each stay holds.

Event-time operators drop rows behind the watermark.  Late records must count
here, so they carry no event time; separate *ticks* move the clock instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderflow.operators import codec
from orderflow.schema import CHANNELS
from orderflow.session import use_disk_state_store
from orderflow.streaming.groups import in_groups, pack, unpack
from orderflow.streaming.runner import event_clock, with_trigger

RAISED, LEFT, CORRECTED, WITHDRAWN = "raised", "left", "corrected", "withdrawn"

SEEN = np.dtype([("order", "<i4"), ("at", "<i8"), ("channel", "<i4"), ("part", "<i4"), ("offset", "<i8")])
"""When (microseconds) and where an order was seen.  Of equal times the greatest place counts."""

ALERT = np.dtype([("order", "<i4"), ("since", "<i8"), ("channel", "<i4"), ("left", "<i8")])
"""A raised alert; ``left`` is -1 while the order still stands there."""

STATE = "ids binary, seen binary, alerts binary, events long"
EVENTS = "id string, event long, kind string, topic string, since long, left_at long"


def merge_seen(every: np.ndarray) -> np.ndarray:
    """Sightings by order and time, one for each time."""
    every = every[np.lexsort([every[name] for name in reversed(SEEN.names)])]
    last = (every["order"][1:] != every["order"][:-1]) | (every["at"][1:] != every["at"][:-1])
    return every[np.append(last, True)[: len(every)]]


def find_alerts(seen: np.ndarray, limit: int, now: int) -> tuple[np.ndarray, int | None]:
    """Stays longer than ``limit``, and when the next one will be (None if none will)."""
    moved = (seen["order"][1:] != seen["order"][:-1]) | (seen["channel"][1:] != seen["channel"][:-1])
    first = seen[np.append(True, moved)[: len(seen)]]
    stays = np.empty(len(first), ALERT)
    stays["order"], stays["since"], stays["channel"] = first["order"], first["at"], first["channel"]
    stands = np.append(first["order"][1:] != first["order"][:-1], True)[: len(first)]
    after = np.append(first["at"][1:], 0)[: len(first)]
    stays["left"] = np.where(stands, -1, after)
    ends = np.where(stands, np.maximum(now, stays["since"]), after)
    watched = stays["channel"] < len(CHANNELS) - 1
    long = watched & (ends - stays["since"] > limit)
    waiting = stays["since"][stands & watched & ~long]
    return stays[long], int(waiting.min()) + limit if len(waiting) else None


def alert_events(before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What changed between two lists of alerts: kinds of events and their alerts."""
    every = np.concatenate([before, after])
    new = np.arange(len(every)) >= len(before)
    order = np.lexsort([new, every["since"], every["order"]])
    every, new = every[order], new[order]
    # An alert in both lists stands right behind its former self.
    again = (every["order"][1:] == every["order"][:-1]) & (every["since"][1:] == every["since"][:-1])
    known, kept = np.append(False, again)[: len(every)], np.append(again, False)[: len(every)]
    former = np.roll(every, 1)
    same_channel = former["channel"] == every["channel"]
    left = same_channel & (former["left"] < 0)
    kinds = np.select([~new, ~known, left], [WITHDRAWN, RAISED, LEFT], CORRECTED)
    changed = np.where(new, ~known | ~same_channel | (former["left"] != every["left"]), ~kept)
    return kinds[changed], every[changed]


def _watch(limit: int):
    """Follow all orders of a group; the state has their ids once and numbers them."""

    def watch(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        packed, seen, alerts, events = state.get if state.exists else (None, b"", b"", 0)
        ids, parts = [unpack(packed)["id"].to_numpy(object)] if packed else [], [np.frombuffer(seen, SEEN)]
        known = sum(map(len, ids))
        for frame in frames:
            part = np.empty(len(frame), SEEN)
            for name in SEEN.names[1:]:
                part[name] = frame[name]
            ids.append(frame["id"].to_numpy(object))
            parts.append(part)
        number, names = pd.factorize(np.concatenate(ids))
        every = np.concatenate(parts)
        every["order"][len(parts[0]) :] = number[known:]
        merged, before = merge_seen(every), np.frombuffer(alerts, ALERT)
        after, due = find_alerts(merged, limit, state.getCurrentWatermarkMs() * 1000)
        kinds, changes = alert_events(before, after)
        packed = pack(pd.DataFrame({"id": names})) if len(names) > known else packed
        state.update((packed, merged.tobytes(), after.tobytes(), events + len(changes)))
        if due is not None:
            state.setTimeoutTimestamp(-(-due // 1000))
        if len(changes):
            yield pd.DataFrame(
                {
                    "id": names[changes["order"]],
                    "event": events + np.arange(len(changes)),
                    "kind": kinds.astype(object),
                    "topic": np.array(CHANNELS, object)[changes["channel"]],
                    "since": changes["since"],
                    "left_at": pd.Series(changes["left"], dtype="Int64").mask(changes["left"] < 0),
                }
            )

    return watch


def sightings(records: DataFrame) -> DataFrame:
    """A row for every record that decodes, and a tick with a ``clock`` for every record with a usable time."""
    decoded = codec.decode_records(records)
    found, channel = F.col(codec.DECODED), F.array_position(F.array(*map(F.lit, CHANNELS)), F.col("topic"))
    counts = found["reason"].isNull() & found["order"]["id"].isNotNull() & (channel > 0)

    def row(id_, clock):
        place = [(channel - 1).cast("int").alias("channel"), F.col("topic_part").alias("part"), F.col("record_offset").alias("offset")]
        return F.struct(id_.alias("id"), clock.alias("clock"), F.unix_micros("record_ts").alias("at"), *place)

    clock = event_clock(F.col("record_ts"))
    tick = F.when(clock.isNotNull(), row(F.lit(None).cast("string"), clock))
    seen = F.when(counts, row(found["order"]["id"], F.lit(None).cast("timestamp")))
    return decoded.select(F.inline(F.filter(F.array(tick, seen), lambda entry: entry.isNotNull())))


def start_stuck_alerts(
    records: DataFrame, out: str, checkpoint: str, limit: timedelta = timedelta(hours=24), available_now: bool = True
) -> StreamingQuery:
    """Watch a stream of channel records and write alert events to ``out``.

    The state of an order grows with the number of its records, because a late
    record may fall between any two of them.
    """
    use_disk_state_store(records.sparkSession)
    events = (
        in_groups(sightings(records).withWatermark("clock", "0 seconds"))
        .applyInPandasWithState(_watch(limit // timedelta(microseconds=1)), EVENTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)
        .withColumns({"since": F.timestamp_micros("since"), "left_at": F.timestamp_micros("left_at")})
    )
    writer = events.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return with_trigger(writer.outputMode("append"), available_now).start()


def read_stuck_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold: the latest event of every stay, unless it was withdrawn."""
    events = spark.read.schema(EVENTS.replace("since long", "since timestamp").replace("left_at long", "left_at timestamp")).parquet(out)
    latest = events.groupBy("id", "since").agg(F.max_by(F.struct("kind", "topic", "left_at"), "event").alias("last"))
    return latest.where(F.col("last.kind") != WITHDRAWN).select("id", "last.topic", "since", "last.left_at")
