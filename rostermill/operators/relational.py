"""Reshaping and enrichment operators built from joins, unions and aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(frames: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Stack frames by column name, keeping duplicates, tagging each row with its origin."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def to_rows(df: DataFrame, ids: Sequence[str], columns: Mapping[str, object],
            type_col: str, value_col: str, keep_nulls: bool = False) -> DataFrame:
    """Unpivot: one row per (row, listed column) holding the column's type tag and value."""
    stacked = df.select(
        *ids,
        F.explode(F.array(*[
            F.struct(F.lit(tag).alias(type_col), F.col(c).alias(value_col))
            for c, tag in columns.items()
        ])).alias("__cell"),
    ).select(*ids, f"__cell.{type_col}", f"__cell.{value_col}")
    return stacked if keep_nulls else stacked.where(F.col(value_col).isNotNull())


def to_columns(df: DataFrame, child: DataFrame, on: str, type_col: str, value_col: str,
               names: Mapping[object, str]) -> DataFrame:
    """Pivot child (type, value) rows into one column per type.

    The result is that of one left join per type: a type with several child
    rows multiplies the parent row, and a type without any gives NULL. The
    child table is read, grouped and joined once; each type's values are then
    spread over rows.
    """
    values = [F.collect_list(F.when(F.col(type_col) == F.lit(tag), F.struct(F.col(value_col).alias("value")))).alias(name)
              for tag, name in names.items()]
    side = (child.where(F.col(on).isNotNull() & F.col(type_col).isin(*names))
            .groupBy(F.col(on).alias("__on")).agg(*values))
    out = df.join(side, df[on] == side["__on"], "left").drop("__on")
    for name in names.values():
        out = out.select(*[c for c in out.columns if c != name], F.explode_outer(name).alias(name)).withColumn(
            name, F.col(name)["value"])
    return out


def with_parent(df: DataFrame, key: str, parent_key: str, parent: DataFrame,
                cols: Mapping[str, str]) -> DataFrame:
    """Attach columns of the parent row (``parent[key] == df[parent_key]``), NULL when absent.

    ``cols`` maps parent column -> output name. A repeated parent key multiplies rows.
    """
    side = parent.select(F.col(key).alias("__parent_key"),
                         *[F.col(src).alias(dst) for src, dst in cols.items()])
    return df.join(side, df[parent_key] == side["__parent_key"], "left").drop("__parent_key")


def with_exists_flag(df: DataFrame, other: DataFrame, on: str, name: str,
                     other_on: str | None = None) -> DataFrame:
    """Add ``name`` = 1 when ``other`` has a row with the same key, else 0, never multiplying rows."""
    keys = other.select(F.col(other_on or on).alias("__flag_key")).distinct() \
        .withColumn("__flag", F.lit(1))
    joined = df.join(keys, df[on] == keys["__flag_key"], "left")
    return joined.withColumn(name, F.coalesce(F.col("__flag"), F.lit(0)).cast("int")) \
        .drop("__flag_key", "__flag")


def with_child_count(df: DataFrame, key: str, children: DataFrame, parent_key: str,
                     name: str) -> DataFrame:
    """Add ``name`` = number of ``children`` rows whose ``parent_key`` equals the row's ``key`` (0 if none).

    Counted before the join, with map-side partial aggregation, so a parent
    with very many children costs one row per input partition in the shuffle.
    """
    counts = children.where(F.col(parent_key).isNotNull()) \
        .groupBy(F.col(parent_key).alias("__count_key")).agg(F.count(F.lit(1)).alias("__count"))
    joined = df.join(counts, df[key] == counts["__count_key"], "left")
    return joined.withColumn(name, F.coalesce(F.col("__count"), F.lit(0)).cast("bigint")) \
        .drop("__count_key", "__count")


def latest_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[str],
                   value_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as ``max(struct(order.., values..))`` per key rather than a window,
    so partial aggregation runs before the shuffle and a key with a third of
    all rows costs no more than any other. Ties on ``order`` resolve by the
    values, which makes the choice deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in (value_cols or df.columns) if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("__best")
    grouped = df.groupBy(*keys).agg(best)
    return grouped.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in list(order) + values])
