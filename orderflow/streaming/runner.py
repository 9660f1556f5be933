"""Starting and finishing streaming queries."""

from __future__ import annotations

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, available_now: bool = True, interval: str | None = None) -> DataStreamWriter:
    """``availableNow`` processes what is there and stops; ``interval`` runs
    continuously with that processing-time trigger."""
    if interval:
        return writer.trigger(processingTime=interval)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id a checkpointed query keeps over restarts; a new checkpoint has a new one."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def event_clock(time: Column) -> Column:
    """Times that may move the clock of a stream: those that pandas can hold, which leaves out absurd ones."""
    return F.when(time.between(F.lit("1700-01-01").cast("timestamp"), F.lit("2200-01-01").cast("timestamp")), time)
