import random

from pyspark.sql import functions as F

from rostermill.operators.ordered import preceding_max


def test_preceding_max_matches_a_scan(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 1000) if i % 17 else None) for i in rng.sample(range(1, 5000), 3000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    got = {r["k"]: r["before"] for r in preceding_max(df, "k", "v", "before").collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        if v is not None and (best is None or v > best):
            best = v


def test_preceding_max_of_one_row(spark):
    df = spark.range(1).select(F.col("id").alias("k"), F.lit(5).alias("v"))
    assert [r["before"] for r in preceding_max(df, "k", "v", "before").collect()] == [None]
