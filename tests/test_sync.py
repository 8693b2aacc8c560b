"""Later HR records against a migration from scratch: same people and values, old ids kept."""

import pytest
from pyspark.sql import functions as F

from rostermill.jobs import MigrationRun
from rostermill.plans.migration import EMPLOYEE_IDS, SUMMARY, TARGET_SPECS, current_targets, migrate
from rostermill.plans.reports import employee_overview
from rostermill.plans.staging import Staging


@pytest.fixture(scope="module")
def run(spark, sf001, tmp_path_factory):
    return MigrationRun(spark, sf001, root=str(tmp_path_factory.mktemp("sync")))


@pytest.fixture(scope="module")
def synced(run):
    return migrate(Staging(run.later_sources, issued=run.migrated[EMPLOYEE_IDS]), run.targets, with_locations=True)


def natural(tables):
    """Every target with ids replaced by what they stand for, as sorted rows."""
    ids = tables[EMPLOYEE_IDS].groupBy("employee_id").agg(F.first(F.struct("old_id", "object_guid")).alias("person"))
    people = {r["employee_id"]: tuple(r["person"]) for r in ids.collect()}
    person = lambda i: people.get(i)
    rows = {"employee": [(person(r["employee_id"]), *tuple(r)[1:7], person(r["manager_id"]), r["location_name"])
                         for r in employee_overview(tables).collect()]}
    for name in ("user_account", "alias", "contact", "entry"):
        rows[name] = [(person(r["employee_id"]), *tuple(r)[2:]) for r in tables[name].collect()]
    for name in ("title", "department", "location", "contact_type"):
        rows[name] = [tuple(r)[1:] for r in tables[name].collect()]
    return {name: sorted(map(str, found)) for name, found in rows.items()}


def test_same_tables_as_from_scratch(run, synced):
    scratch = migrate(Staging(run.later_sources), f"{run.root}/scratch", with_locations=True)
    assert natural(synced) == natural(scratch)
    count = lambda t: sorted(map(tuple, t[SUMMARY].collect()))
    assert count(synced) == count(scratch)


def test_ids_are_kept_and_continued(run, synced):
    before = {(r["old_id"], r["object_guid"]): r["employee_id"] for r in run.staging.employees.collect()}
    after = {(r["old_id"], r["object_guid"]): r["employee_id"] for r in synced[EMPLOYEE_IDS].collect()}
    assert before.items() <= after.items()
    key = lambda row: (row[0], row[1] is not None, row[1] or "")
    added = sorted(after.keys() - before.keys(), key=key)
    assert added and [after[row] for row in added] == list(range(max(before.values()) + 1, max(before.values()) + 1 + len(added)))


def test_second_sync_changes_nothing(spark, run, synced):
    again = migrate(Staging(run.later_sources, issued=synced[EMPLOYEE_IDS]), run.targets, with_locations=True)
    now = current_targets(spark, run.targets)
    for name in TARGET_SPECS:
        rows = sorted(map(str, synced[name].collect()))
        assert rows == sorted(map(str, again[name].collect())) == sorted(map(str, now[name].collect())), name
