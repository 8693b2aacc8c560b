"""Column profiles against counts made row by row in Python."""

import json
from collections import Counter

from pyspark.sql import functions as F

from rostermill.plans.profiling import profile_columns
from rostermill.sources.legacy import Sources


def by_hand(values, text):
    """Profile of one column's values; ``text`` says whether they are compared as text."""
    known = [v for v in values if v is not None]
    fold = (lambda v: v.rstrip(" ").lower()) if text else (lambda v: v)
    counts = Counter(known)
    return (len(values), len(values) - len(known), sum(text and not v.strip(" ") for v in known), len(counts),
            len({fold(v) for v in known}), max((len(v.rstrip(" ")) for v in known), default=None) if text else None,
            max(counts.values(), default=0))


def check(tables):
    got = {(r["table_name"], r["column_name"]): r for r in profile_columns(tables).collect()}
    assert len(got) == sum(len(df.columns) for df in tables.values())
    for name, df in tables.items():
        rows = df.collect()
        for field in df.schema.fields:
            freeze = lambda v: tuple(v) if isinstance(v, list) else bytes(v) if isinstance(v, bytearray) else v
            values = [freeze(r[field.name]) for r in rows]
            row = got[name, field.name]
            assert tuple(row)[2:9] == by_hand(values, field.dataType.simpleString() == "string"), (name, field.name)
            assert (row["top_value"] is None) == (row["top_count"] == 0)
            if field.dataType.simpleString() == "string" and row["top_count"]:
                assert values.count(row["top_value"]) == row["top_count"]


def test_source_tables(spark, sf001):
    sources = Sources(spark, sf001)
    check({name: sources.table(name) for name in ("legacy_employee", "legacy_department", "directory_export")})


def test_odd_values(spark):
    rows = [(None, None, [None]), ("", 1, ["a", "b"]), ("  ", 1, ["a,b"]), ("Ab ", 2, []), ("ab", 3, None), ("ab", 3, None),
            ("\t", 4, ["a", "b"])]
    odd = spark.createDataFrame(rows, "text string, number long, `a.list` array<string>").withColumnRenamed("a.list", "list")
    check({"odd": odd, "empty": odd.where(F.lit(False))})
    top = {r["column_name"]: r["top_value"] for r in profile_columns({"odd": odd}).collect()}
    assert top["text"] == "ab" and json.loads(top["list"]) == ["a", "b"]
