import pytest
from pyspark.sql import functions as F

from rostermill.operators.skew import hot_keys, lookup_join, salted_join


def test_hot_key_rows_match_plain_join(spark):
    big = spark.range(0, 20000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).alias("boss"))
    lookup = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    assert hot_keys(big, "boss", hot_share=0.1) == [7]
    for how in ("inner", "left"):
        split = lookup_join(big, "boss", lookup, "k", how, hot_share=0.1)
        plain = big.join(lookup, big["boss"] == lookup["k"], how)
        assert sorted(split.collect()) == sorted(plain.collect())


def test_null_keys_match_nothing_and_stay(spark):
    big = spark.range(100).select("id", F.when(F.col("id") < 5, F.col("id")).alias("boss"))
    lookup = spark.range(3).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    left = lookup_join(big, "boss", lookup, "k", "left")
    assert left.count() == 100 and left.where("v IS NOT NULL").count() == 3
    assert lookup_join(big, "boss", lookup, "k").count() == 3
    assert lookup_join(big.limit(0), "boss", lookup, "k", "left").count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_has_the_rows_of_a_join(spark, how):
    rows = [(i, None if i % 3 == 0 else 7 if i % 3 == 1 else i % 50) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k long").repartition(4)
    lookup = spark.createDataFrame([(7, "a"), (7, "b"), (7, "a"), (8, "c"), (None, "d"), (99, "e")], "key long, v string")
    joined = salted_join(df, "k", lookup, "key", how)
    plain = df.join(lookup, df["k"] == lookup["key"], how)
    assert joined.columns == plain.columns
    assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))


def test_salted_join_balances_a_hot_key_and_nulls(spark):
    rows = spark.range(60_000).select("id", F.expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id END").alias("k"))
    lookup = spark.range(60_000).select(F.col("id").alias("key"), F.lit(1).alias("v"))
    with_plain_plans = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in with_plain_plans}
    for k, v in with_plain_plans.items():
        spark.conf.set(k, v)
    try:
        joined = salted_join(rows, "k", lookup, "key", "left")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 60_000 and max(sizes) < 2 * 60_000 / len(sizes)
