"""Nested employee documents over hand-written tables (all made up for the test)."""

from rostermill.plans.reports import employee_profiles


def test_lists_hold_every_child_row_in_order(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema).repartition(2)
    got = employee_profiles(
        frame([(1, "Ann", "Lee", "a@x", 1, 5, 6, None, 7), (2, "Bo", None, None, 1, 99, 99, 1, None)],
              "employee_id long, first_name string, last_name string, mail string, organization_id long, title_id long, "
              "department_id long, manager_id long, location_id long"),
        frame([(5, "Clerk")], "title_id long, title string"),
        frame([(6, 100, "Sales")], "department_id long, department_number int, department_name string"),
        frame([(7, "HQ", "Austin")], "location_id long, location_name string, city string"),
        frame([(2, 1, "Annie"), (1, 1, None), (3, 8, "Nobody")], "alias_id long, employee_id long, alias string"),
        frame([(11, 1, "", 1), (10, 1, "5125550100", 9), (12, 1, "", 1)],
              "contact_id long, employee_id long, contact string, contact_type_id long"),
        frame([(1, "Primary Phone")], "contact_type_id long, contact_type string"),
        frame([(21, 1, 1, 3, "yes"), (20, 1, 2, 9, None)],
              "employee_answer_id long, employee_id long, question_number int, question_id long, answer string"),
        frame([(3, "Coffee?")], "question_id long, question_text string"))
    rows = {r["employee_id"]: r.asDict(recursive=True) for r in got.collect()}
    assert set(rows) == {1, 2} and got.count() == 2
    primary = {"contact_type": "Primary Phone", "contact": ""}
    assert rows[1] == {
        "employee_id": 1, "first_name": "Ann", "last_name": "Lee", "mail": "a@x", "title": "Clerk", "department_name": "Sales",
        "location_name": "HQ", "aliases": [None, "Annie"],
        "contacts": [{"contact_type": None, "contact": "5125550100"}, primary, primary],
        "answers": [{"question_number": 2, "question": None, "answer": None}, {"question_number": 1, "question": "Coffee?", "answer": "yes"}]}
    assert rows[2]["title"] is None and rows[2]["aliases"] == rows[2]["contacts"] == rows[2]["answers"] == []
