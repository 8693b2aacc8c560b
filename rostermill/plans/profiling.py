"""A profile of every column of the source tables, to find faulty data before a load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostermill.functions import text_key, trimmed_length
from rostermill.session import literal_frame

COLUMNS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
                        T.StructField("is_text", T.BooleanType())])


def readable(field: T.StructField) -> Column:
    """The value as text, so that different values stay different."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.BinaryType):
        return F.hex(column)
    return F.to_json(column) if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)) else column.cast("string")


def _columns(name: str, df: DataFrame) -> list[tuple[str, str, bool]]:
    return [(name, f.name, isinstance(f.dataType, T.StringType)) for f in df.schema.fields]


def _cells(name: str, df: DataFrame) -> DataFrame:
    cells = [F.struct(F.lit(f.name).alias("column_name"), readable(f).alias("value"),
                      F.lit(isinstance(f.dataType, T.StringType)).alias("is_text")) for f in df.schema.fields]
    return df.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of ``tables``: rows, NULLs, blanks, different values, longest text and the most frequent value.

    ``folded_count`` compares text as the legacy system does, without case and
    trailing spaces. Each table is read once. Rows are counted per value, values
    per folded value, and these per column, so that neither a frequent value
    nor a column with many different ones burdens one task. Columns of
    an empty table have zero counts.
    """
    column = ["table_name", "column_name"]
    values = (reduce(DataFrame.unionByName, [_cells(name, df) for name, df in tables.items()])
              .groupBy(*column, "is_text", "value").agg(F.count("*").alias("n")))
    known = F.col("value").isNotNull()
    folded = values.groupBy(*column, F.when(F.col("is_text"), text_key("value")).otherwise(F.col("value")).alias("folded")).agg(
        F.sum("n").alias("n"), F.count("value").alias("different"), F.max(F.when(known, F.struct("n", "value"))).alias("top"),
        F.max(F.when(F.col("is_text"), trimmed_length("value"))).alias("longest"),
        F.sum(F.when(F.col("is_text") & (F.rtrim("value") == ""), F.col("n"))).alias("blank"))
    counted = folded.groupBy(*column).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("folded").isNull(), F.col("n"))).alias("null_count"),
        F.sum("blank").alias("blank_count"), F.sum("different").alias("distinct_count"),
        F.count("folded").alias("folded_count"), F.max("longest").alias("max_length"), F.max("top").alias("top"))
    spark = next(iter(tables.values())).sparkSession
    every = literal_frame(spark, [c for name, df in tables.items() for c in _columns(name, df)], COLUMNS)
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    return every.join(counted, column, "left").select(
        *column, *[count(F.col(c), c) for c in ("row_count", "null_count", "blank_count", "distinct_count", "folded_count")],
        F.col("max_length").cast("long").alias("max_length"), count(F.col("top.n"), "top_count"),
        F.col("top.value").alias("top_value"))
