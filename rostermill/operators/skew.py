"""Many-to-one lookups that stay balanced when a few keys hold a large share of the rows.

A join of a big table to a lookup table that has one row per key sends all
rows of one key to one task. ``lookup_join`` first counts rows per key with
a partial aggregate and takes the keys holding at least ``hot_share`` of
the rows. There are at most ``1 / hot_share`` such keys, and the lookup has
one row per key, so their lookup rows form a table of bounded size: it is
broadcast, and the hot rows join it where they are, with no shuffle. The
remaining rows take the ordinary shuffled join.

``salted_join`` serves lookups with any number of rows per key. It deals the
rows of each hot key out over several tasks and repeats the key's lookup
rows in each of them.

Adaptive execution sizes the tasks of a join by compressed bytes. Ids in
sequence shrink to a few bytes a row, so one task can get very many rows to
sort. ``task_count`` gives a number of tasks that follows from the rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 1 / 64
ROWS_PER_TASK = 1_000_000


def task_count(*tables: DataFrame) -> int:
    """Tasks for a join of stored ``tables``, so that each gets about ``ROWS_PER_TASK`` rows at most."""
    return 1 + sum(t.count() for t in tables) // ROWS_PER_TASK


def hot_keys(df: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE, total: int | None = None) -> list:
    """Keys of ``df`` holding at least ``hot_share`` of its rows (at most ``1 / hot_share`` keys).

    ``total`` is the row count of ``df`` when the caller already knows it.
    """
    total = df.count() if total is None else total
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return [r[key] for r in counts.where(F.col("__n") >= total * hot_share).select(key).collect()]


def lookup_join(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str, how: str = "inner",
                hot_share: float = DEFAULT_HOT_SHARE, total: int | None = None) -> DataFrame:
    """``df`` joined to ``lookup`` (one row per ``lookup_key``) on ``df[key] == lookup[lookup_key]``.

    ``how`` is ``inner`` or ``left``. Hot keys are joined by broadcast, rows
    with a NULL key match nothing and are not shuffled, and the rest is joined
    by the planner's choice; the result has the same rows either way.
    """
    hot = hot_keys(df, key, hot_share, total)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    cold_rows = df.where(F.col(key).isNotNull() & ~is_hot)
    joined = cold_rows.join(lookup, cold_rows[key] == lookup[lookup_key], how)
    if hot:
        hot_rows, hot_lookup = df.where(is_hot), lookup.where(F.col(lookup_key).isin(hot))
        joined = joined.unionByName(hot_rows.join(
            F.broadcast(hot_lookup), hot_rows[key] == hot_lookup[lookup_key], how))
    if how == "left":
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in lookup.schema.fields]
        joined = joined.unionByName(df.where(F.col(key).isNull()).select("*", *nothing))
    return joined


def salted_join(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str, how: str = "inner",
                hot: list | None = None, salts: int = 64, tasks: int | None = None) -> DataFrame:
    """``df`` joined to ``lookup`` on ``df[key] == lookup[lookup_key]``, whatever the number of rows per key.

    ``how`` is ``inner`` or ``left``. Rows of hot keys, and rows without a key, are
    dealt over ``salts`` tasks by a hash of the whole row; only the lookup
    rows of hot keys are repeated. The columns are those of an ordinary join.
    ``hot`` are the hot keys, for callers that know them from a stored table; by
    default they are counted in ``df``. ``tasks`` is the number of tasks (see
    ``task_count``); one task, or none given, leaves it to the planner.
    """
    hot = hot_keys(df, key) if hot is None else hot
    is_hot = lambda c: F.col(c).isin(hot) if hot else F.lit(False)
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(salts)).cast("int")
    rows = df.withColumn("__salt", F.when(F.col(key).isNull() | is_hot(key), spread).otherwise(0))
    every = F.when(is_hot(lookup_key), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    repeated = lookup.where(F.col(lookup_key).isNotNull()).select("*", F.explode(every).alias("__lookup_salt"))
    if tasks and tasks > 1:
        rows = rows.repartition(tasks, key, "__salt")
        repeated = repeated.repartition(tasks, lookup_key, "__lookup_salt")
    on = (rows[key] == repeated[lookup_key]) & (rows["__salt"] == repeated["__lookup_salt"])
    return rows.join(repeated, on, how).drop("__salt", "__lookup_salt")
