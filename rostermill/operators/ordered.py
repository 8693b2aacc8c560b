"""Running aggregates over a global order without funnelling the data through one task.

``preceding_max`` gives each row the maximum of a value over all rows that
come before it in a total order. The rows are range-partitioned and sorted
on the order and written once; a running maximum over the partitions' own
maxima (a table of one row per partition) gives each partition its carry-in,
and a window partitioned by partition id covers the rows before it in its
own partition. The carry-ins are worked out in the driver, from one value per
partition.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostermill.session import materialize


def preceding_max(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Add ``name`` = max of ``value_col`` over rows with a smaller ``order_col`` (NULL for the first).

    ``order_col`` must be unique and not NULL.
    """
    cols = df.columns
    tagged = materialize(df.orderBy(order_col).select("*", F.spark_partition_id().alias("__part")))
    tops = sorted(tagged.groupBy("__part").agg(F.max(value_col).alias("top")).collect(), key=lambda r: r["__part"])
    larger = lambda a, b: b if a is None else a if b is None else max(a, b)
    before_each = [None, *accumulate((r["top"] for r in tops), larger)][:len(tops)]
    carried = df.sparkSession.createDataFrame(
        pa.table({"__part": pa.array([r["__part"] for r in tops], pa.int32()), "__carried": pa.array(before_each)}),
        T.StructType([T.StructField("__part", T.IntegerType()), T.StructField("__carried", df.schema[value_col].dataType)]))
    before = Window.partitionBy("__part").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = F.max(value_col).over(before)
    ranked = tagged.withColumn("__within", within).join(F.broadcast(carried), "__part")
    return ranked.select(*cols, F.greatest("__carried", "__within").alias(name))
