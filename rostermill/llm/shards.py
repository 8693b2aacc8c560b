"""A uniform shuffle of any table into shards of exact sizes.

The number of rows that each input partition sends to each shard is drawn
first, from the multivariate hypergeometric distribution, so shard sizes are
exact and known before any row moves. Each partition then permutes its own
rows to choose which ones go where, and each shard is permuted again to give
every row its slot. The result has the same distribution as shuffling the
whole table at once, with one exchange.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostermill.session import materialize

POSITION_BITS = 33


def draw_matrix(rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows sent from each partition to each shard; columns add up to sizes at most one apart."""
    total = sum(rows)
    room = np.array([total // n_shards + (s < total % n_shards) for s in range(n_shards)], dtype=np.int64)
    generator = np.random.default_rng(seed)
    matrix = np.zeros((len(rows), n_shards), dtype=np.int64)
    for p, n in enumerate(rows):
        left = n
        open_rows = int(room.sum())
        for s in range(n_shards):
            others = open_rows - int(room[s])
            matrix[p, s] = _hypergeometric(generator, int(room[s]), others, left)
            left -= matrix[p, s]
            open_rows = others
        room -= matrix[p]
    return matrix


def _hypergeometric(generator: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """One hypergeometric draw for populations of any size, by inversion.

    Neighbouring probabilities have a simple ratio, so they follow from each
    other. Values over 12 standard deviations away are rarer than the generator can tell from never.
    """
    mean = draws * good / max(good + bad, 1)
    reach = 12 * (1 + (mean * (1 - good / max(good + bad, 1))) ** 0.5)
    low, high = max(0, draws - bad, int(mean - reach)), min(good, draws, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=np.float64)
    ratios = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(ratios)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, generator.random() * chances[-1], side="right"))


@lru_cache(maxsize=2)
def _permutation(seed: int, part: int, rows: int) -> np.ndarray:
    return np.random.default_rng([seed, part]).permutation(rows)


def _send(seed: int):
    """Shard of each row: its place in the partition's permutation, looked up in the partition's counts."""
    def run(part: pa.Array, position: pa.Array, ends: pa.Array) -> pa.Array:
        part, position = part.to_numpy(), position.to_numpy()
        out = np.empty(len(part), dtype=np.int32)
        for p in np.unique(part):
            mine = part == p
            bounds = np.array(ends[int(np.argmax(mine))].as_py())
            place = _permutation(seed, int(p), int(bounds[-1]))[position[mine]]
            out[mine] = np.searchsorted(bounds, place, side="right")
        return pa.array(out)
    return run


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0, block_rows: int = 1_000_000) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0 upwards, without gaps, in each shard).

    Every assignment of rows to slots is equally likely, and shard sizes differ
    by one row at most. A shard is permuted in blocks of about ``block_rows``
    rows, so no task holds a whole shard. Values play no part: NULLs, repeated
    rows and empty tables need no special care. Input columns named ``shard``
    or ``slot`` are replaced. The input is written once to the shared folder,
    so that a repeated task finds the same rows in the same places.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    mask = (1 << POSITION_BITS) - 1
    staged = materialize(df.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(mask)).alias("position")))
    sizes = sorted((r["part"], r["count"]) for r in staged.groupBy("part").count().collect())
    total = sum(n for _, n in sizes)
    ends = draw_matrix([n for _, n in sizes], n_shards, seed).cumsum(axis=1)
    plan = spark.createDataFrame(pa.table({
        "part": pa.array([p for p, _ in sizes], pa.int32()),
        "ends": pa.array(ends.tolist(), pa.list_(pa.int64()))}))

    send = F.arrow_udf(_send(seed), "int")
    n_blocks = max(1, -(-total // (n_shards * block_rows)))
    sent = (staged.join(plan, "part").withColumn("shard", send("part", "position", "ends"))
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "part", "position"), F.lit(n_blocks)))
            .select("row", "shard", "block", F.xxhash64("position", "part", F.lit(seed)).alias("order"),
                    "part", "position"))
    blocks = sent.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("order", "part", "position")
    return (sent.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "block"])
            .select(*[F.col("row")[c].alias(c) for c in columns], "shard",
                    (F.col("first") + F.col("place")).alias("slot")))
