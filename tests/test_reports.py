"""Report semantics on small frames built by the test (all rows are made up for the test)."""

import datetime as dt

from rostermill.plans import reports

EMP = ("employee_id long, first_name string, last_name string, mail string, organization_id long, "
       "title_id long, department_id long, manager_id long, location_id long")
CONTACT = "contact_id long, employee_id long, contact string, contact_type_id long"
TYPES = "contact_type_id long, contact_type string"


def frames(spark):
    employee = spark.createDataFrame([
        (1, "Ann", "Lee", "a@x", 1, 1, 1, None, 10),
        (2, None, "Kim", "k@x", 1, 1, 1, 1, None),
        (3, "Bo", "Ng", "b@x", 1, 1, 1, 99, None),
    ], EMP)
    contact = spark.createDataFrame([
        (1, 1, "5125550100", 1), (2, 1, "5125550101", 1), (3, 1, "5125550102", 2),
        (4, 2, "", 9), (5, 77, "5125550103", 1),
    ], CONTACT)
    types = spark.createDataFrame([(1, "Primary Phone"), (2, "Mobile Phone")], TYPES)
    return employee, contact, types


def test_employee_without_contacts_gets_one_padded_row(spark):
    employee, contact, types = frames(spark)
    rows = reports.employee_contacts(employee, contact, types, 3).collect()
    assert [tuple(r) for r in rows] == [(None, 3, None, None, None)]
    assert reports.employee_contacts(employee, contact, types, 42).count() == 0
    labelled = {r["contact_id"]: r["contact_type"]
                for r in reports.employee_contacts(employee, contact, types, 2).collect()}
    assert labelled == {4: None}


def test_full_keeps_and_typed_drops_unknown_types(spark):
    employee, contact, types = frames(spark)
    full = reports.employee_contacts_full(employee, contact, types)
    typed = reports.employee_contacts_typed(employee, contact, types)
    assert full.where("cnt_contact_id = 4").count() == 1
    assert full.where("cnt_contact_id = 4").first()["ctp_contact_type"] is None
    assert typed.where("cnt_contact_id = 4").count() == 0
    assert typed.where("emp_employee_id = 2 AND cnt_contact_id IS NULL").count() == 1
    assert full.where("emp_employee_id IS NULL").count() == 1
    assert full.count() == 6 and typed.count() == 6


def test_directory_multiplies_phones_flags_answers_and_names_managers(spark):
    employee, contact, types = frames(spark)
    title = spark.createDataFrame([(1, "Clerk")], "title_id long, title string")
    department = spark.createDataFrame([(1, 100, "Finance")],
                                       "department_id long, department_number int, department_name string")
    alias = spark.createDataFrame([(1, 1, "Annie")], "alias_id long, employee_id long, alias string")
    users = spark.createDataFrame([(1, 1, "alee", "GUID")],
                                  "user_id long, employee_id long, username string, object_guid string")
    entry = spark.createDataFrame([(1, 1, dt.datetime(2020, 1, 1), 1)],
                                  "entry_id long, employee_id long, entry_date timestamp_ntz, entry_type int")
    org = spark.createDataFrame([(1, "Org")], "organization_id long, organization string")
    answers = spark.createDataFrame([(1, 1, 1, 2, "a", "b"), (2, 1, 1, 2, "c", "d")],
                                    "employee_answer_id long, employee_id long, question1_id long, "
                                    "question2_id long, answer1 string, answer2 string")
    location = spark.createDataFrame([(10, "HQ", "a1", "", "Austin", "TX", "78701", "5")],
                                     "location_id long, location_name string, address1 string, "
                                     "address2 string, city string, state string, postal_code string, "
                                     "main_phone string")
    out = reports.employee_directory(employee, title, department, alias, contact, users, entry, org,
                                     answers, location)
    by_emp = {}
    for r in out.collect():
        by_emp.setdefault(r["employee_id"], []).append(r)
    assert len(by_emp[1]) == 2
    assert {r["primary_phone"] for r in by_emp[1]} == {"5125550100", "5125550101"}
    assert all(r["has_qa"] == 1 and r["direct_report_count"] == 1 and r["city"] == "Austin"
               for r in by_emp[1])
    assert by_emp[2][0]["manager_name"] == "Lee, Ann" and by_emp[2][0]["has_qa"] == 0
    assert by_emp[3][0]["manager_id"] is None and by_emp[3][0]["manager_name"] is None
    assert by_emp[2][0]["manager_id"] == 1
