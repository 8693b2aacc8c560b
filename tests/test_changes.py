import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_per_task
from rostermill.operators import skew
from rostermill.operators.changes import insert_rows, merge_update, update_by_key
from rostermill.plans.maintenance import save_answers, save_contacts
from rostermill.session import materialize


def test_merge_update_semantics(spark):
    target = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, 40)], "employee_id long, location_id long")
    source = spark.createDataFrame(
        [(1, None), (2, 21), (2, 21), (3, 31), (3, 32), (None, 99), (7, 70)],
        "employee_id long, location_id long")
    merged, conflicts = merge_update(target, source, "employee_id", ["location_id"])
    assert sorted(merged.collect()) == sorted(
        spark.createDataFrame([(1, None), (2, 21), (3, 30), (4, 40)], merged.schema).collect())
    assert sorted((r[0], r[1]) for r in conflicts.collect()) == [(3, 31), (3, 32)]
    again, _ = merge_update(merged, source, "employee_id", ["location_id"])
    assert sorted(again.collect()) == sorted(merged.collect())


def test_update_by_key_ignores_unknown_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    changes = spark.createDataFrame([(2, "b")], "k long, v string")
    assert update_by_key(target, changes, "k", ["v"]).collect() == target.collect()


def test_updates_run_in_tasks_of_few_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5_000)
    table = materialize(spark.range(40_000).select("id", F.lit("old").alias("v")))
    changes = table.where("id % 2 = 0").withColumn("v", F.lit("new"))
    sizes = rows_per_task(spark, lambda: update_by_key(table, changes, "id", ["v"]))
    assert sum(sizes) == 40_000 and max(sizes) < 2 * 5_000


def test_insert_rows_continue_keys(spark):
    target = spark.createDataFrame([(5, "a")], "k long, v string")
    rows = spark.createDataFrame([(None, "c"), (None, "b")], "k long, v string")
    out = insert_rows(target, rows, "k", ["v"])
    assert sorted((r["k"], r["v"]) for r in out.collect()) == [(5, "a"), (6, "b"), (7, "c")]


T0 = dt.datetime(2026, 1, 1)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


CHANGE_SCHEMA = ("change_id long, op string, contact_id long, employee_id long, contact string, "
                 "contact_type_id long, submitted_at timestamp_ntz")


# Contacts, phone numbers and edits below are made up for the test.
@pytest.fixture
def contacts(spark):
    return spark.createDataFrame([(1, 100, "5125550100", 1), (2, 100, "5125550101", 2)],
                                 "contact_id long, employee_id long, contact string, contact_type_id long")


def test_save_contacts_rules(spark, contacts):
    changes = spark.createDataFrame([
        (1, "update", 1, 100, "1111111111", 1, at(2)),
        (2, "UPDATE", 1, 101, "2222222222", 3, at(1)),      # older, loses
        (3, "update", 2, 100, "3333333333", 2, at(1)),
        (4, "update", 2, 100, "4444444444", 2, at(1)),      # same time, higher id wins
        (5, "insert", None, 200, "", 2, at(3)),
        (5, "insert", None, 200, "", 2, at(3)),             # resubmitted copy
        (6, "insert", None, 150, "5555555555", 9, at(4)),
        (7, "delete", 1, 100, None, 1, at(5)),
        (8, "update", 99, 100, "6666666666", 1, at(5)),
        (9, "update", None, 100, "7777777777", 1, at(5)),
        (10, "insert", None, 100, "12345678901", 1, at(5)),
        (11, "insert", None, 100, "1234567890   ", None, at(5)),
        (12, "insert", None, 100, "1234567890   ", 1, at(5)),
    ], CHANGE_SCHEMA)
    table, rejects = save_contacts(contacts, changes)
    assert sorted(tuple(r) for r in table.collect()) == [
        (1, 100, "1111111111", 1), (2, 100, "4444444444", 2),
        (3, 100, "1234567890   ", 1), (4, 150, "5555555555", 9), (5, 200, "", 2)]
    reasons = {r["change_id"]: r["reason"] for r in rejects.collect()}
    assert set(reasons) == {7, 8, 9, 10, 11}


def test_save_answers_keeps_owner_and_continues_keys(spark):
    answers = spark.createDataFrame([(4, 10, 1, 1, "old")],
                                    "employee_answer_id long, employee_id long, question_number int, "
                                    "question_id long, answer string")
    changes = spark.createDataFrame([
        (1, "update", 4, 99, 2, 3, "new", at(1)),
        (2, "insert", None, 11, 1, 2, "hello", at(1)),
        (3, "insert", None, 10, 3, 1, "x" * 1001, at(1)),
        (4, "insert", None, 10, 3, None, "y", at(1)),
    ], "change_id long, op string, employee_answer_id long, employee_id long, question_number int, "
       "question_id long, answer string, submitted_at timestamp_ntz")
    table, rejects = save_answers(answers, changes)
    assert sorted(tuple(r) for r in table.collect()) == [(4, 10, 2, 3, "new"), (5, 11, 1, 2, "hello")]
    assert sorted(r["change_id"] for r in rejects.collect()) == [3, 4]
