from pyspark.sql import functions as F

from rostermill.plans.staging import Staging, stage_entries
from rostermill.sources.legacy import Sources


def test_entry_ids_equal_sorted_keys(spark, sf001):
    employees = Staging(Sources(spark, sf001)).employees
    fast = sorted(tuple(r) for r in stage_entries(employees).collect())
    sorted_path = sorted(tuple(r) for r in stage_entries(employees, dense_employee_ids=False).collect())
    assert fast == sorted_path


def test_staged_keys_are_dense(spark, sf001):
    st = Staging(Sources(spark, sf001))
    for df, key in [(st.employees, "employee_id"), (st.titles, "title_id"),
                    (st.departments, "department_id"), (st.contacts, "contact_id"),
                    (st.users, "user_id"), (st.aliases, "alias_id"), (st.locations, "location_id")]:
        n = df.count()
        stats = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"),
                       F.count_distinct(key).alias("d")).first()
        assert (stats["lo"], stats["hi"], stats["d"]) == (1, n, n), key
