"""Contact history, manager backfill and masked copies of a whole migration, against Python loops and their laws."""

import re

import pytest
from pyspark.sql import functions as F

from compare import rows_per_task
from rostermill.jobs import MigrationRun
from rostermill.operators import skew
from rostermill.plans.maintenance import contact_history
from rostermill.plans.masking import mask_tables
from rostermill.plans.migration import TARGET_SPECS
from rostermill.plans.org import fill_managers
from rostermill.sources.schemas import LEGACY_EMPLOYEE


@pytest.fixture(scope="module")
def run(spark, sf001, tmp_path_factory):
    return MigrationRun(spark, sf001, root=str(tmp_path_factory.mktemp("loaded")))


def test_contact_versions(run):
    contacts, changes = run.migrated["contact"], run.sources.contact_change
    rows = contact_history(contacts, changes.repartition(5)).collect()
    saved = sorted(map(str, map(tuple, run.contacts_saved["contact"].collect())))
    fields = ("contact_id", "employee_id", "contact", "contact_type_id")
    assert sorted(str(tuple(r[c] for c in fields)) for r in rows if r["valid_to"] is None) == saved

    refused = {r["change_id"] for r in run.contacts_saved["contact_rejects"].collect()}
    versions = {(r["contact_id"], None): tuple(r)[1:] for r in contacts.collect()}
    for c in sorted(set(changes.collect()), key=lambda c: c["change_id"]):
        if c["op"].lower() == "update" and c["change_id"] not in refused:
            versions[c["contact_id"], c["submitted_at"]] = (c["employee_id"], c["contact"], c["contact_type_id"])
    old = {r["contact_id"] for r in contacts.collect()}
    assert {(r["contact_id"], r["valid_from"]): tuple(r)[3:] for r in rows if r["contact_id"] in old} == versions
    begins = {}
    for r in rows:
        begins.setdefault(r["contact_id"], set()).add(r["valid_from"])
    for r in rows:
        later = [t for t in begins[r["contact_id"]] if t and (r["valid_from"] is None or t > r["valid_from"])]
        assert r["valid_to"] == min(later, default=None)


def lines_by_hand(employee, staged, legacy):
    """Manager and levels of each employee, one line at a time."""
    ids = {r["employee_id"] for r in employee}
    place = {r["employee_id"]: (r["old_id"], r["old_manager_id"]) for r in staged}
    above, loaded = {r["id"]: r["manager_id"] for r in legacy}, {}
    for i in sorted(ids, reverse=True):
        loaded[place[i][0]] = i
    found = {}
    for r in employee:
        own, at = place[r["employee_id"]]
        passed, level = {own}, 1
        while at in above and at not in passed and at not in loaded:
            passed.add(at)
            at, level = above[at], level + 1
        reached = at in above and at not in passed
        if r["manager_id"] in ids:
            found[r["employee_id"]] = (r["manager_id"], level if reached else 1)
        else:
            found[r["employee_id"]] = (loaded[at], level) if reached else (None, None)
    return found


def pairs(filled):
    return {r["employee_id"]: (r["manager_id"], r["levels_up"]) for r in filled.collect()}


def test_managers_up_the_line(run):
    employee, staged, legacy = run.migrated["employee"], run.staging.employees, run.sources.legacy_employee
    filled = fill_managers(employee, staged, legacy)
    assert pairs(filled) == lines_by_hand(employee.collect(), staged.collect(), legacy.collect())
    again = fill_managers(filled.drop("levels_up"), staged, legacy)
    assert sorted(map(str, again.collect())) == sorted(map(str, filled.collect()))
    keep = [c for c in employee.columns if c != "manager_id"]
    assert sorted(map(str, filled.select(keep).collect())) == sorted(map(str, employee.select(keep).collect()))


def test_lines_with_gaps_and_loops(spark):
    """Made-up lines: long gaps, loops with and without the employee, unknown managers, two rows of one record."""
    above = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 10: 11, 11: 10, 12: 11, 20: 21, 21: 20, 30: 99, 31: 30, 40: 40, 50: 5, 60: 61, 61: 62, 62: 1}
    loaded = {100: 1, 101: 1, 105: 5, 112: 12, 120: 20, 131: 31, 140: 40, 150: 50, 160: 60}
    legacy = spark.createDataFrame([(i, *[None] * 6, m, *[None] * 8) for i, m in above.items()], LEGACY_EMPLOYEE)
    staged = spark.createDataFrame([(e, o, above[o]) for e, o in loaded.items()], "employee_id long, old_id long, old_manager_id long")
    managers = {140: 140, 150: 105, 160: 61061}
    employee = spark.createDataFrame([(e, managers.get(e), "kept") for e in loaded], "employee_id long, manager_id long, note string")
    got = pairs(fill_managers(employee, staged, legacy))
    assert got == lines_by_hand(employee.collect(), staged.collect(), legacy.collect())
    assert got == {100: (None, None), 101: (None, None), 105: (100, 4), 112: (None, None), 120: (None, None), 131: (None, None),
                   140: (140, 1), 150: (105, 1), 160: (100, 3)}


MASKED = {"employee": ["first_name", "last_name", "mail"], "alias": ["alias"], "user_account": ["username", "object_guid"],
          "contact": ["contact"]}
SHAPES = {"first_name": r"\w{1,21}", "last_name": r"\w{1,21}", "alias": r".+", "username": r"\w+", "mail": r"[^@]+@[^@]+",
          "contact": r"\d{10}", "object_guid": r"[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}"}


def test_masked_tables_fit_together(run):
    tables = {name: run.migrated[name] for name in TARGET_SPECS}
    copies = [mask_tables(tables, secret) for secret in ("one made up for the test", "one made up for the test", "another")]
    for name, spec in TARGET_SPECS.items():
        rows = {r[spec.key]: r for r in tables[name].collect()}
        first, same, other = [{r[spec.key]: r for r in c[name].collect()} for c in copies]
        assert first == same and first.keys() == rows.keys()
        for c in tables[name].columns:
            pairs = {(rows[k][c], first[k][c]) for k in rows}
            if c not in MASKED.get(name, []):
                assert all(a == b for a, b in pairs), c
                continue
            known = {(a, b) for a, b in pairs if a is not None}
            assert pairs - known <= {(None, None)}
            assert len(known) == len({a for a, _ in known}) == len({b for _, b in known})
            assert not {a.lower() for a, _ in known} & {b.lower() for _, b in known}
            assert all(re.fullmatch(SHAPES[c], b) for _, b in known), c
            assert sum(first[k][c] == other[k][c] is not None for k in rows) <= 1


def test_managers_are_filled_in_tasks_of_few_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5_000)
    people = spark.range(1, 20_001).select("id", (F.col("id") + 1).alias("boss"))
    employee = people.select(F.col("id").alias("employee_id"), F.lit(None).cast("long").alias("manager_id"))
    staged = people.select(F.col("id").alias("employee_id"), F.col("id").alias("old_id"), F.col("boss").alias("old_manager_id"))
    legacy = people.select("id", F.col("boss").alias("manager_id"))
    filled = []
    sizes = rows_per_task(spark, lambda: filled.append(fill_managers(employee, staged, legacy)) or filled[0])
    assert sum(sizes) == 20_000 and max(sizes) < 2 * 5_000
    assert filled[0].where("manager_id = employee_id + 1 AND levels_up = 1").count() == 20_000 - 1
