"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables, and to see how its rows are spread."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from rostermill.sources.schemas import SOURCE_SCHEMAS


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every source table as a view of its Parquet file."""
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def bag_difference(spark_df, con, sql: str, max_show: int = 5) -> str | None:
    """None when both sides hold the same bag of rows under the same column names, else a report."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s_rows == d_rows:
        return None
    only_s = list((s_rows - d_rows).elements())[:max_show]
    only_d = list((d_rows - s_rows).elements())[:max_show]
    return (f"rows differ: spark {sum(s_rows.values())} vs sql {sum(d_rows.values())}\n"
            f"  only in spark: {only_s}\n  only in sql: {only_d}")


def rows_per_task(spark, make):
    """Rows that each task returns for the DataFrame of ``make()``, with the joins of large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return [r["count"] for r in make().groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
