"""Property tests with generated inputs: phone rule against a plain-Python statement of it,
and dense keys on random data and partition counts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rostermill.functions import is_rejected_phone, parse_phone
from rostermill.operators.keys import with_keys

BIGINT_MAX = 2 ** 63 - 1


def phone_rule(raw):
    """The phone rule written out in Python: (number or None, rejected?)."""
    if raw is None:
        return None, False
    text = raw.strip(" ")
    if text == "":
        return 0, False
    body = text[1:] if text.startswith("-") else text
    if body and all("0" <= ch <= "9" for ch in body):
        value = int(text)
        if -BIGINT_MAX - 1 <= value <= BIGINT_MAX:
            return value, False
    return None, True


PHONE_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" -0123456789()x+.", max_size=14),
    st.integers(min_value=-10 ** 20, max_value=10 ** 20).map(str),
    st.text(max_size=6),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PHONE_TEXT, min_size=1, max_size=40))
def test_phone_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r[0], r[1]) for r in df.select(parse_phone("v"), is_rejected_phone("v")).collect()]
    assert got == [phone_rule(v) for v in values]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 50)), max_size=60),
       st.integers(1, 9))
def test_keys_equal_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    keyed = with_keys(df, "k", ["a", "b"])
    expected = df.withColumn("k", F.row_number().over(
        Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())))
    assert sorted((r["k"], r["a"], r["b"]) for r in keyed.collect()) == \
        sorted((r["k"], r["a"], r["b"]) for r in expected.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(1, 30), min_size=1, max_size=30, unique=True),
       st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 40)), st.one_of(st.none(), st.integers(0, 3))),
                max_size=40))
def test_merge_update_properties(spark, keys, source_rows):
    from rostermill.operators.changes import merge_update
    target = spark.createDataFrame([(k, -1) for k in keys], "employee_id long, location_id long")
    source = spark.createDataFrame(source_rows, "employee_id long, location_id long")
    merged, _ = merge_update(target, source, "employee_id", ["location_id"])
    again, _ = merge_update(merged, source, "employee_id", ["location_id"])
    first = sorted(tuple(r) for r in merged.collect())
    assert len(first) == len(keys)
    assert first == sorted(tuple(r) for r in again.collect())
    candidates = {}
    for k, v in set(source_rows):
        if k is not None:
            candidates.setdefault(k, set()).add(v)
    expected = sorted((k, next(iter(candidates[k])) if len(candidates.get(k, ())) == 1 else -1)
                      for k in keys)
    assert first == expected
