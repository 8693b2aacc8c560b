"""Dense surrogate keys, key continuation, dimensions and key remapping.

``with_keys`` numbers rows 1, 2, 3 .. in a stated order without funnelling the
data through one task, which a global ``row_number`` window would do:

1. ``orderBy`` range-partitions and sorts the rows. A hash of the whole row is
   appended to the order so that many rows sharing one order value can still
   be split across ranges.
2. Each row gets its partition id and its position in the partition
   (``monotonically_increasing_id`` keeps the position in its low 33 bits),
   and the result is checkpointed so recomputation cannot move a row.
3. Rows per partition are counted, and a running total gives each partition
   its first key. That is one number per partition, so it is added up in the
   driver and broadcast whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.session import materialize

_POSITION_BITS = (1 << 33) - 1


def _order_columns(order_by: Sequence[Column | str]) -> list[Column]:
    cols = []
    for c in order_by:
        cols.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return cols


def with_keys(df: DataFrame, name: str, order_by: Sequence[Column | str],
              seed: int = 1, step: int = 1) -> DataFrame:
    """Add column ``name`` = seed, seed+step, .. following ``order_by`` (NULLs first for names).

    The key is the first column of the result. Rows equal in every order
    column get consecutive keys in an unspecified order.
    """
    cols = df.columns
    tiebreak = F.xxhash64(*[F.col(c) for c in cols]).asc()
    ordered = df.orderBy(*_order_columns(order_by), tiebreak)
    tagged = materialize(ordered.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__pos"),
    ))
    sizes = sorted(tuple(r) for r in tagged.groupBy("__part").count().collect())
    first = df.sparkSession.createDataFrame(pa.table({
        "__part": pa.array([p for p, _ in sizes], pa.int32()),
        "__first": pa.array([0, *accumulate(n for _, n in sizes)][:len(sizes)], pa.int64())}))
    tagged = tagged.join(F.broadcast(first), "__part")
    index = F.col("__first") + F.col("__pos").bitwiseAND(F.lit(_POSITION_BITS))
    key = (F.lit(seed) + F.lit(step) * index).cast("bigint").alias(name)
    return tagged.select(key, *cols)


def max_key(df: DataFrame, name: str) -> int:
    """Highest value of key column ``name``; 0 for an empty table."""
    row = df.agg(F.max(name).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def next_keys(new: DataFrame, existing: DataFrame, name: str,
              order_by: Sequence[Column | str]) -> DataFrame:
    """Key ``new`` rows after the highest key of ``existing`` (first key 1 if it is empty)."""
    return with_keys(new, name, order_by, seed=max_key(existing, name) + 1)


def dimension(df: DataFrame, value_cols: Sequence[str], key: str,
              group_keys: dict[str, Column] | None = None,
              order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Turn repeated attribute values into a keyed lookup table.

    Rows are grouped on ``group_keys`` (name -> comparison expression, for
    example ``text_key(title)``); columns without a comparison expression
    group on their own value. Each group shows its smallest spelling in binary
    order. Keys follow ``order_by`` (default: the group keys, NULLs first).
    """
    group_keys = dict(group_keys or {})
    grouping = []
    for c in value_cols:
        expr = group_keys.get(c, F.col(c))
        grouping.append(expr.alias(f"__key_{c}"))
    grouped = df.groupBy(*grouping).agg(*[F.min(c).alias(c) for c in value_cols])
    order = order_by or [F.col(f"__key_{c}").asc_nulls_first() for c in value_cols]
    keyed = with_keys(grouped, key, order)
    return keyed.select(key, *value_cols)


def remap_key(df: DataFrame, key_map: DataFrame, on: str | Sequence[str], new_key: str,
              required: bool = True) -> DataFrame:
    """Replace a legacy or natural key by its new key from ``key_map``.

    ``required`` drops rows without a match (inner join); otherwise the new
    key is NULL for them (left join). Several matches multiply the row.
    """
    on_cols = [on] if isinstance(on, str) else list(on)
    slim = key_map.select(*on_cols, new_key)
    joined = df.join(slim, on_cols, "inner" if required else "left")
    rest = [c for c in df.columns if c not in on_cols]
    return joined.select(new_key, *rest)
