"""Batch table changes: inserts with continued keys, keyed updates and update-only merges.

Parquet tables cannot be updated in place, so each operator takes the
current table and a DataFrame of changes and returns the new table; callers
write it as a new version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.operators.keys import max_key, with_keys
from rostermill.operators.skew import salted_join, task_count
from rostermill.session import materialize


def insert_rows(target: DataFrame, rows: DataFrame, key: str, order_by: Sequence[Column | str],
                keep_keys: bool = False) -> DataFrame:
    """Append ``rows``; new keys continue after the target's highest key unless ``keep_keys``."""
    cols = target.columns
    if keep_keys:
        return target.unionByName(rows.select(*cols))
    body = rows.select(*[c for c in cols if c != key])
    keyed = with_keys(body, key, order_by, seed=max_key(target, key) + 1)
    return target.unionByName(keyed.select(*cols))


def update_by_key(target: DataFrame, changes: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Overwrite ``cols`` of target rows whose ``key`` has a change row; unknown keys do nothing.

    ``changes`` must hold at most one row per key. A matched NULL overwrites.
    """
    side = changes.select(F.col(key).alias("__key"), F.lit(True).alias("__matched"),
                          *[F.col(c).alias(f"__new_{c}") for c in cols])
    joined = salted_join(target, key, side, "__key", "left", hot=[], tasks=task_count(target))
    out = [F.when(F.col("__matched"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
           if c in cols else F.col(c) for c in target.columns]
    return joined.select(*out)


def merge_update(target: DataFrame, source: DataFrame, on: str, cols: Sequence[str]
                 ) -> tuple[DataFrame, DataFrame]:
    """Update-only merge of ``source`` into ``target`` on key ``on``.

    Identical source rows count once and rows with a NULL key match nothing.
    A target row with exactly one source row takes its values, NULL included;
    with none it is unchanged; with several differing rows it is unchanged
    and reported. Nothing is inserted or deleted, so the row count stays and
    running the merge twice gives the same table.

    Returns the merged table and the conflicts (target key and candidate values).
    """
    src = materialize(source.where(F.col(on).isNotNull()).select(on, *cols).distinct())  # serves both results
    tasks = task_count(src)
    per_key = (src.repartition(tasks, on) if tasks > 1 else src).groupBy(on).agg(F.count(F.lit(1)).alias("__n"),
        F.max(F.struct(*cols)).alias("__v"))
    single = per_key.where(F.col("__n") == 1).select(on, *[F.col(f"__v.{c}").alias(c) for c in cols])
    merged = update_by_key(target, single, on, cols)
    clashing = per_key.where(F.col("__n") > 1).select(on)
    conflicts = (src.join(clashing, on, "left_semi")
                 .join(target.select(on).distinct(), on, "left_semi"))
    return merged, conflicts
