"""Running DuckDB SQL over the same tables and comparing results
with Spark as multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def normalise(value, float_digits: int = 6):
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(normalise(v, float_digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v, float_digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, float_digits) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        return round(value, float_digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(normalise(tuple(r)) for r in rows)


def compare(df: DataFrame, folder: str, sql: str) -> tuple[bool, str]:
    """True when the Spark result equals the SQL result as a multiset (column
    names included); otherwise a short description of the difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a, b = as_multiset(s_rows), as_multiset(d_rows)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )
