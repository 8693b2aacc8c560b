from pyspark.sql import functions as F

from rostermill.functions import text_key
from rostermill.plans import sampling
from rostermill.sources.legacy import Sources


def test_distinct_people_within_five_percent(spark, sf01):
    legacy = Sources(spark, sf01).legacy_employee
    est = {r["loc_id"]: (r["distinct_people"], r["row_count"])
           for r in sampling.approx_distinct_people_by_site(legacy).collect()}
    exact = {r["loc_id"]: (r["n"], r["rows"]) for r in
             legacy.where(F.col("external_id").isNotNull()).groupBy("loc_id")
             .agg(F.count_distinct(text_key("external_id")).alias("n"), F.count("*").alias("rows")).collect()}
    assert set(est) == set(exact)
    for site, (n, rows) in exact.items():
        assert abs(est[site][0] - n) <= 0.05 * n
        assert est[site][1] == rows


def test_heavy_managers_bounds(spark, sf01):
    legacy = Sources(spark, sf01).legacy_employee
    total = legacy.count()
    shares = {r["manager_id"]: r["n"] / total for r in
              legacy.where(F.col("manager_id").isNotNull()).groupBy("manager_id")
              .agg(F.count("*").alias("n")).collect()}
    got = {r["manager_id"]: r["estimated_share"] for r in sampling.approx_heavy_managers(legacy).collect()}
    assert {m for m, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[m] >= 0.005 for m in got)
    assert all(abs(got[m] - shares[m]) <= 0.05 * shares[m] for m in got)


def test_length_quantiles_within_rank_tolerance(spark, sf01):
    answers = Sources(spark, sf01).employee_answer
    got = {r["question_id"]: r for r in sampling.approx_answer_length_quantiles(answers).collect()}
    lengths = {}
    for r in answers.select("question_id", F.length("answer").alias("n")).collect():
        lengths.setdefault(r["question_id"], []).append(r["n"])
    for q, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[q]["answer_count"] == n
        for p, col in ((0.5, "p50_length"), (0.9, "p90_length")):
            v = got[q][col]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_qa_sample_sizes_and_repeatability(spark):
    rows = [(i, i % 3 if i < 30 else 7) for i in range(40)]
    employee = spark.createDataFrame(rows, "employee_id long, department_id long")
    first = sampling.qa_sample_per_department(employee, seed=1)
    counts = {r["department_id"]: r["count"] for r in first.groupBy("department_id").count().collect()}
    assert counts == {0: 5, 1: 5, 2: 5, 7: 5}
    again = sampling.qa_sample_per_department(employee, seed=1)
    assert sorted(first.collect()) == sorted(again.collect())
    members = set(rows)
    assert all((r["employee_id"], r["department_id"]) in members for r in first.collect())
