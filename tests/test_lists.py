"""Small reports over hand-written rows (all made up for the test)."""

from rostermill.plans import reports
from rostermill.plans.maintenance import location_crosswalk, replace_rows
from rostermill.plans.staging import stage_managers


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_lookup_catalog_is_numbered_by_type_then_id(spark):
    got = reports.lookup_catalog(
        spark.createDataFrame([(2, "Mobile"), (1, "Primary")], "contact_type_id long, contact_type string"),
        spark.createDataFrame([(7, "Org")], "organization_id long, organization string"),
        spark.createDataFrame([(3, "Coffee?"), (1, "Tea?")], "question_id long, question_text string"))
    assert rows(got) == [(1, 1, "Primary", 1), (2, 2, "Mobile", 1), (3, 7, "Org", 2), (4, 1, "Tea?", 3), (5, 3, "Coffee?", 3)]


def test_answers_of_loaded_employees(spark):
    got = reports.employee_answers(
        spark.createDataFrame([(1,), (2,)], "employee_id long"),
        spark.createDataFrame([(10, 1, 1, 3, "yes"), (11, 1, 2, 9, ""), (12, 5, 1, 3, "gone")],
                              "employee_answer_id long, employee_id long, question_number int, question_id long, answer string"),
        spark.createDataFrame([(3, "Coffee?")], "question_id long, question_text string"))
    assert rows(got) == [(10, 1, "Coffee?", 3, "yes"), (11, 2, None, None, "")]


def test_department_list(spark):
    department = spark.createDataFrame([(1, 100, "Sales"), (2, None, None)],
                                       "department_id long, department_number int, department_name string")
    assert rows(reports.department_list(department)) == [(1, 100, "Sales"), (2, None, None)]


def test_managers_are_staged_rows_that_someone_reports_to(spark):
    staged = spark.createDataFrame([(1, 10, None), (2, 20, 10), (3, 20, 10), (4, 40, 99), (5, 50, 20)],
                                   "employee_id long, old_id long, old_manager_id long")
    # Legacy record 20 is staged twice, 99 is not staged.
    assert rows(stage_managers(staged)) == [(1, 10), (2, 20), (3, 20)]


def test_crosswalk_keeps_every_staged_row(spark):
    got = location_crosswalk(
        spark.createDataFrame([("g1", 100), ("g2", 999), (None, 100), ("g3", None)], "object_guid string, old_location_id long"),
        spark.createDataFrame([("g1", 1), ("g1", 2), ("g2", 3), (None, 9)], "object_guid string, employee_id long"),
        spark.createDataFrame([(100, 7), (200, 8)], "old_location_id long, location_id long"))
    assert rows(got) == sorted([(1, 7), (2, 7), (3, None), (None, 7), (None, None)], key=str)


def test_replace_rows(spark):
    table = spark.createDataFrame([(1, "old"), (2, "old")], "id long, v string")
    changed = spark.createDataFrame([("new", 2), ("added", 3)], "v string, id long")
    assert rows(replace_rows(table, changed, "id")) == [(1, "old"), (2, "new"), (3, "added")]
