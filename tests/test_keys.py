from pyspark.sql import Window
from pyspark.sql import functions as F

from rostermill.functions import text_key
from rostermill.operators.keys import dimension, next_keys, with_keys


def test_keys_are_dense_and_follow_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), F.lit("x").alias("tag"))
    for parts in (1, 3, 17):
        keyed = with_keys(df.repartition(parts), "k", ["v"])
        rows = keyed.orderBy("k").collect()
        assert [r["k"] for r in rows] == list(range(1, 5001))
        assert [r["v"] for r in rows] == sorted(r["v"] for r in rows)


def test_keys_match_global_row_number_with_nulls_first(spark):
    data = [(None, 3), (2, None), (1, 5), (None, None), (2, 1), (1, 5)]
    df = spark.createDataFrame(data, "a int, b int")
    keyed = with_keys(df, "k", ["a", "b"])
    expected = df.withColumn("k", F.row_number().over(
        Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())))
    got = sorted((r["k"], r["a"], r["b"]) for r in keyed.collect())
    want = sorted((r["k"], r["a"], r["b"]) for r in expected.collect())
    assert got == want


def test_keys_split_a_hot_order_value(spark):
    df = spark.range(0, 3000).select(F.lit(1).alias("hot"), "id")
    keyed = with_keys(df, "k", ["hot"])
    assert sorted(r["k"] for r in keyed.collect()) == list(range(1, 3001))


def test_seed_and_step(spark):
    keyed = with_keys(spark.range(3), "k", ["id"], seed=10, step=5)
    assert sorted(r["k"] for r in keyed.collect()) == [10, 15, 20]


def test_next_keys_after_empty_and_after_seven(spark):
    new = spark.createDataFrame([("a",), ("b",)], "v string")
    empty = spark.createDataFrame([], "k long")
    assert sorted(r["k"] for r in next_keys(new, empty, "k", ["v"]).collect()) == [1, 2]
    existing = spark.createDataFrame([(3,), (7,)], "k long")
    assert sorted(r["k"] for r in next_keys(new, existing, "k", ["v"]).collect()) == [8, 9]


def test_dimension_groups_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Clerk",), ("CLERK",), ("clerk ",), ("Driver",)], "title string")
    dim = dimension(df, ["title"], "title_id", group_keys={"title": text_key("title")})
    assert sorted((r["title_id"], r["title"]) for r in dim.collect()) == [(1, "CLERK"), (2, "Driver")]
