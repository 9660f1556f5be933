"""Groups of orders that share one state and one timer in a stream.

Event-time operators drop rows behind the watermark.  Streams in which late rows
count give them no ``clock``; separate *ticks* have one and move the watermark.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

GROUPS = 1024
"""Groups that orders are dealt to.  A checkpoint depends on it."""


def in_groups(rows: DataFrame) -> GroupedData:
    """Rows behind the watermark operator by group of their ``id``, without the ticks, which have done their work there."""
    group = F.pmod(F.xxhash64("id"), F.lit(GROUPS)).cast("int")
    return rows.where("clock is null").withColumn("group", group).groupBy("group")


def pack(rows: pd.DataFrame) -> bytes:
    """Rows of texts and whole numbers as one value of a state."""
    kinds = [(name, pa.int64() if kind == "int64" else pa.string()) for name, kind in rows.dtypes.items()]
    batch = pa.RecordBatch.from_pandas(rows, pa.schema(kinds), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as file:
        file.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(packed).read_pandas()
