from rostermill.operators.constraints import TableSpec, repeated_keys, split_valid, violations
from rostermill.session import materialize

# Rows in this test are made up for the test.
SPEC = TableSpec("person", (("id", "bigint"), ("name", "string"), ("site", "string")),
                 key="id", required=("site",), widths={"name": 21})


def test_each_rule_reported_and_rows_rejected(spark):
    df = spark.createDataFrame(
        [(1, "ok", "a"), (2, "x" * 22, "b"), (3, "padded" + " " * 30, "c"), (4, "dup", "d"),
         (4, "dup", "e"), (5, "no site", None)], "id long, name string, site string")
    found = sorted(tuple(r) for r in violations(df, SPEC).collect())
    assert found == [("person", "2", "name", "width"), ("person", "4", "id", "primary_key"),
                     ("person", "5", "site", "not_null")]
    valid, rejected = split_valid(df, SPEC)
    assert sorted(r["id"] for r in valid.collect()) == [1, 3]
    assert sorted(r["id"] for r in rejected.collect()) == [2, 4, 4, 5]


def test_a_table_is_not_shuffled_to_check_it_against_stored_repeated_keys(spark):
    df = spark.range(1000).selectExpr("id AS k", "'x' AS v").union(spark.sql("SELECT 7L, 'x'"))
    spec = TableSpec("t", (("k", "bigint"), ("v", "string")), key="k")
    valid, _ = split_valid(df, spec, materialize(repeated_keys(df, spec)))
    assert valid.count() == 999
    assert "hashpartitioning" not in valid._jdf.queryExecution().executedPlan().toString()
