from pyspark.sql import functions as F

from rostermill.operators.relational import (
    latest_per_key,
    to_columns,
    to_rows,
    union_tagged,
    with_child_count,
    with_exists_flag,
    with_parent,
)


def test_to_columns_multiplies_repeated_types(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "b"), (1, 2, "c"), (1, 2, "d")], "id long, t int, v string")
    out = to_columns(parent, child, "id", "t", "v", {1: "one", 2: "two", 3: "three"})
    rows = sorted((r["id"], r["one"], r["two"], r["three"]) for r in out.collect())
    assert rows == [(1, "a", "c", None), (1, "a", "d", None), (1, "b", "c", None),
                    (1, "b", "d", None), (2, None, None, None)]


def test_to_rows_undoes_to_columns_for_present_values(spark):
    wide = spark.createDataFrame([(1, "x", None), (2, "y", "z")], "id long, a string, b string")
    long = to_rows(wide, ["id"], {"a": 1, "b": 2}, "t", "v")
    back = to_columns(wide.select("id"), long, "id", "t", "v", {1: "a", 2: "b"})
    assert sorted(back.collect()) == sorted(wide.collect())


def test_exists_flag_never_multiplies(spark):
    df = spark.createDataFrame([(1,), (2,)], "employee_id long")
    answers = spark.createDataFrame([(1,), (1,)], "employee_id long")
    out = with_exists_flag(df, answers, "employee_id", "has_qa")
    assert sorted((r[0], r[1]) for r in out.collect()) == [(1, 1), (2, 0)]


def test_child_count_zero_when_none(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, 1)], "id long, boss long")
    out = with_child_count(df, "id", df, "boss", "n")
    assert sorted((r["id"], r["n"]) for r in out.collect()) == [(1, 2), (2, 0), (3, 0)]


def test_with_parent_one_level(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, 1, "b"), (3, 9, "c")], "id long, boss long, name string")
    out = with_parent(df, "id", "boss", df, {"name": "boss_name"})
    assert sorted((r["id"], r["boss_name"]) for r in out.collect()) == [(1, None), (2, "a"), (3, None)]


def test_union_tagged_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "v int")
    out = union_tagged({"x": a, "y": a}, "src")
    assert out.count() == 4 and out.where(F.col("src") == "y").count() == 2


def test_latest_per_key_picks_greatest_order(spark):
    df = spark.createDataFrame(
        [(1, 10, 1, "old"), (1, 20, 2, "new"), (1, 20, 1, "tie-lower"), (2, 5, 1, "only")],
        "k long, ts long, seq long, v string")
    out = latest_per_key(df, "k", ["ts", "seq"])
    assert sorted((r["k"], r["v"]) for r in out.collect()) == [(1, "new"), (2, "only")]
