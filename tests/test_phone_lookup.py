"""Reverse phone lookup against a brute-force scan of the directory rows."""

from collections import Counter

from rostermill import jobs
from rostermill.plans.reports import PHONE_COLUMNS, directory_by_phone


def test_lookup_equals_brute_force(spark, sf001):
    directory = jobs.employee_directory_job(spark, sf001)
    rows = directory.collect()
    values = sorted({r[c] for r in rows for c in PHONE_COLUMNS if r[c] is not None})
    for value in values[:3] + [""]:
        expected = Counter(tuple(r) for r in rows if any(r[c] == value for c in PHONE_COLUMNS))
        got = Counter(tuple(r) for r in directory_by_phone(directory, value).collect())
        assert got == expected


def test_default_value_is_first_primary_phone(spark, sf001):
    directory = jobs.employee_directory_job(spark, sf001)
    rows = [r for r in directory.collect() if r["primary_phone"] is not None]
    first = min(rows, key=lambda r: (r["employee_id"], r["primary_phone"]))["primary_phone"]
    got = jobs.directory_by_phone_job(spark, sf001).collect()
    assert got and all(any(r[c] == first for c in PHONE_COLUMNS) for r in got)


def test_lookup_of_few_people_leaves_the_other_tables_where_they_are(spark, sf001):
    run = jobs.run_for(spark, sf001)
    few = run.migrated["employee"].select("employee_id").where("employee_id % 50 = 0")
    listed = run.directory(few)
    assert Counter(map(tuple, listed.collect())) == Counter(
        tuple(r) for r in run.directory().collect() if r["employee_id"] % 50 == 0)
    plan = listed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") >= 6  # alias, phones, account, hire date, answers and direct reports
