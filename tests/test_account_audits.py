"""Audits of accounts, managers and hires over hand-written rows (all made up for the test)."""

import datetime as dt

from rostermill.plans import audits
from rostermill.sources.schemas import DIRECTORY_EXPORT, LEGACY_EMPLOYEE

ACCOUNT = "external_id string, username string, object_guid string, mail string"
DAY = dt.datetime(2026, 1, 1)


def legacy(spark, *rows):
    """Records of (id, status, external id, title)."""
    return spark.createDataFrame([(*r, *[None] * 12) for r in rows], LEGACY_EMPLOYEE)


def exported(external, n, given=None, surname=None, day=0):
    return (external, f"u{n}", None, bytearray([n] * 16), 512, "person", ["user"], "OU=Any", given, surname, None,
            DAY + dt.timedelta(days=day))


def found(df):
    return sorted(map(str, map(tuple, df.collect())))


def rows(*expected):
    return sorted(map(str, expected))


def test_accounts_and_records(spark):
    people = legacy(spark, (1, "A", "E1", "Clerk"), (2, "T", "e2 ", "Clerk"), (3, None, "E3", None), (4, "a ", "E4", "Clerk"),
                    (5, "A", "E5", "IT CONTRACTOR"), (6, "A", None, "Clerk"), (7, "A", "E7", "Clerk"))
    accounts = spark.createDataFrame([("e1 ", "one", "G1", None), ("E2", "two", "G2", None), ("E2", "two2", "G3", None),
                                      ("E3", "three", "G4", None), (None, "robot", "G5", None), ("E9", "nine", "G6", None)], ACCOUNT)
    assert found(audits.terminated_with_enabled_account(people, accounts)) == rows(
        (2, "T", "e2 ", "two", "G2"), (2, "T", "e2 ", "two2", "G3"), (3, None, "E3", "three", "G4"))
    assert found(audits.accounts_without_employee(people, accounts)) == rows(("G5", "robot", None), ("G6", "nine", "E9"))
    export = spark.createDataFrame([exported("e4", 1), exported("e4", 2), exported(None, 3)], DIRECTORY_EXPORT)
    assert found(audits.employees_without_account(people, accounts, export)) == rows((4, "E4", 1), (7, "E7", 0))


def test_unresolved_managers(spark):
    people = legacy(spark, (1, "A", "E1", "Clerk"), (2, "T", "E2", "Clerk"), (3, "A", "E3", "Clerk"))
    staged = spark.createDataFrame([(10, 1), (11, 3), (12, 2), (13, 99), (14, None)], "employee_id long, old_manager_id long")
    employee = spark.createDataFrame([(10, 14), (11, 30), (12, None), (13, None), (14, None)], "employee_id long, manager_id long")
    assert found(audits.unresolved_managers(employee, staged, people)) == rows(
        (11, 3, "not_loaded"), (12, 2, "not_staged"), (13, 99, "unknown"))


def test_name_mismatches(spark):
    guid = lambda n: "-".join(f"{n:02X}" * k for k in (4, 2, 2, 2, 6))
    staged = spark.createDataFrame([(1, "Ann ", "Lee", guid(1)), (2, "Bo", "Ng", guid(2)), (3, None, "Kim", guid(3)), (4, "Cy", "Oh", None)],
                                   "employee_id long, first_name string, last_name string, object_guid string")
    export = spark.createDataFrame([exported("a", 1, "Anna", "LEE"), exported("a", 1, "ANN", "LEE", day=1), exported("b", 2, "Bo", None),
                                    exported("c", 3, None, "kim")], DIRECTORY_EXPORT)
    assert found(audits.name_mismatches(staged, export)) == rows((2, "Bo", "Ng", "Bo", None))


def test_hires_by_year_and_site(spark):
    employee = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, None), (5, 7)], "employee_id long, location_id long")
    hired = [(1, dt.datetime(2020, 1, 1), 1), (2, dt.datetime(2020, 12, 31), 1), (3, dt.datetime(1900, 1, 1, 9), 1), (4, None, 1),
             (1, dt.datetime(2021, 1, 1), 2)]
    entry = spark.createDataFrame(hired, "employee_id long, entry_date timestamp_ntz, entry_type int")
    location = spark.createDataFrame([(7, "Depot")], "location_id long, location_name string")
    assert found(audits.hires_by_year_and_site(employee, entry, location)) == rows(
        (7, "Depot", 2020, 2), (7, "Depot", None, 2), (None, None, None, 1))
