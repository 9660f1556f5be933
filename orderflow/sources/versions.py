"""Versioned folders on storage.

A folder ``<path>/<kind>=<n>`` is one version written by one Spark job; it
counts once its ``_SUCCESS`` marker exists (Spark's file commit writes it
last), so a write in progress or a failed one is never read, and writing
version ``n`` again (a replayed micro-batch) replaces it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    hpath = _jvm_path(spark, path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def version_path(path: str, version: int, kind: str = "version") -> str:
    return f"{path.rstrip('/')}/{kind}={version:012d}"


def committed_names(spark: SparkSession, path: str, kind: str) -> list[str]:
    """Names ``n`` of the committed folders ``<path>/<kind>=<n>``, ascending."""
    fs, markers = _fs(spark, f"{path.rstrip('/')}/{kind}=*/_SUCCESS")
    found = fs.globStatus(markers) or []
    return sorted(status.getPath().getParent().getName()[len(kind) + 1 :] for status in found)


def complete_versions(spark: SparkSession, path: str, kind: str = "version") -> list[int]:
    """Committed versions of ``kind`` under ``path``, ascending."""
    return sorted(int(name) for name in committed_names(spark, path, kind))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def write_version(df: DataFrame, path: str, version: int, kind: str = "version") -> None:
    df.write.mode("overwrite").parquet(version_path(path, version, kind))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) when missing, so a stream can watch it
    before its writer has committed anything."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job wrote ``path`` to its end."""
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def stored_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, to be used several times."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
