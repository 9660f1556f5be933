"""Session settings, clocks and working folders shared by the jobs.

* Wire dates are UTC, so jobs pin ``spark.sql.session.timeZone`` to UTC.
* A JSON object that repeats a key keeps its last value, as the wire format
  defines; Spark's variant parser needs ``spark.sql.variant.allowDuplicateKeys``
  for that.
* Amounts are ``DECIMAL(38,18)``; sums and differences must keep all 18
  decimals, so decimal arithmetic may not trade scale for precision.
* Stages stamp appended history entries with a *clock*.  It defaults to the
  processing time; a fixed clock makes a run reproducible.  A run can also be
  pinned session-wide with the ``orderflow.clock`` setting.
* Jobs that write folders (channels, checkpoints, status tables) place them
  under the shared folder named by ``spark.checkpoint.dir``.
* Stateful streams keep their state in RocksDB (on local disk, checkpointed to
  the shared folder) rather than on the executor heap, unless the cluster
  configuration names a state store provider or the session names one other
  than Spark's default.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CLOCK_SETTING = "orderflow.clock"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Spark's built-in state store providers: the default (heap) and RocksDB.
HEAP_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ClockLike = Column | _dt.datetime | str | None


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings the order data depends on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.decimalOperations.allowPrecisionLoss", "false")
    return spark


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless a provider was chosen already.

    A provider named in the cluster's configuration, or a non-default one set
    on the session, is kept; a session value equal to Spark's default cannot
    be told from no choice and is replaced.  State that grows with the feed
    (every channel position ever seen) does not fit the executor heap at
    scale.  A query records its provider in its checkpoint, so a restarted
    query keeps the provider it started with.
    """
    if spark.sparkContext.getConf().contains(STATE_STORE_SETTING):
        return
    if spark.conf.get(STATE_STORE_SETTING) != HEAP_STATE_STORE:
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)


def clock_column(clock: ClockLike = None, spark: SparkSession | None = None) -> Column:
    """Return the timestamp column used to stamp appended history entries.

    ``clock`` may be a Column, a ``datetime`` or text such as
    ``"2024-10-05 15:04:05"`` (read in UTC).  When it is None the session
    setting ``orderflow.clock`` is used if present, else the processing time.
    """
    if clock is None and spark is not None:
        clock = spark.conf.get(CLOCK_SETTING, None) or None
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock.cast("timestamp")
    if isinstance(clock, _dt.datetime):
        if clock.tzinfo is None:
            clock = clock.replace(tzinfo=_dt.timezone.utc)
        return F.lit(clock).cast("timestamp")
    return F.to_timestamp(F.lit(str(clock)))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``) for job outputs."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; orderflow writes checkpoints and "
            "channel folders under it"
        )
    return base.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/orderflow/{job}/{uuid.uuid4().hex}"
