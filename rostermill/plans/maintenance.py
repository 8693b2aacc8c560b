"""Maintenance of the loaded tables: contact and answer edits, and the location backfill.

Edits arrive as batches of submitted changes (``insert``/``update`` rows with
a change id and submission time). Identical resubmissions count once. Each
change is either applied or rejected with a reason; of several accepted
updates to one row, the latest submission wins (ties: higher change id), so
the outcome does not depend on arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions import trimmed_length
from rostermill.operators.changes import merge_update, update_by_key
from rostermill.operators.keys import max_key, with_keys
from rostermill.operators.relational import latest_per_key
from rostermill.operators.skew import hot_keys, salted_join, task_count
from rostermill.session import materialize


@dataclass(frozen=True)
class EditRules:
    """How a kind of edit is checked and applied."""

    key: str                        # key of the edited table
    columns: tuple[str, ...]        # table columns, key first
    updated: tuple[str, ...]        # columns an update overwrites
    required: tuple[str, ...]       # change columns that must not be NULL
    widths: tuple[tuple[str, int], ...]  # text columns and their widths
    insert_order: tuple[str, ...]   # order in which inserts receive new keys


CONTACT_EDITS = EditRules(
    key="contact_id",
    columns=("contact_id", "employee_id", "contact", "contact_type_id"),
    updated=("employee_id", "contact", "contact_type_id"),
    required=("contact_type_id",),
    widths=(("contact", 10),),
    insert_order=("employee_id", "contact_type_id", "change_id"),
)

ANSWER_EDITS = EditRules(
    key="employee_answer_id",
    columns=("employee_answer_id", "employee_id", "question_number", "question_id", "answer"),
    updated=("question_number", "question_id", "answer"),
    required=("question_id", "answer"),
    widths=(("answer", 1000),),
    insert_order=("employee_id", "question_number", "change_id"),
)

# Operations an edit may carry, compared in lower case.
EDIT_OPS = ("insert", "update")


def rejection_reason(rules: EditRules, known: Column) -> Column:
    """First rule a change breaks, or NULL when it is accepted.

    ``known`` is true when the change's key exists in the target table.
    """
    op = F.lower(F.col("op"))
    reason = F.when(~F.coalesce(op.isin(*EDIT_OPS), F.lit(False)), F.lit("unknown_op"))
    for c in rules.required:
        reason = reason.when(F.col(c).isNull(), F.lit(f"null_{c}"))
    for c, width in rules.widths:
        reason = reason.when(F.coalesce(trimmed_length(c) > width, F.lit(False)), F.lit(f"{c}_too_long"))
    reason = reason.when((op == "update") & F.col(rules.key).isNull(), F.lit(f"null_{rules.key}"))
    reason = reason.when((op == "update") & ~known, F.lit(f"unknown_{rules.key}"))
    return reason


def classify_changes(changes: DataFrame, target: DataFrame, rules: EditRules) -> DataFrame:
    """Distinct changes with ``op`` lower-cased and ``reason`` (NULL = accepted).

    Only target keys that the changes mention are looked up (a join
    against the changes' keys), so a small batch does not shuffle the keys
    of a large table.
    """
    distinct = changes.distinct()
    wanted = distinct.where(F.col(rules.key).isNotNull()) \
        .select(F.col(rules.key).alias("__known_key")).distinct()
    ids = (salted_join(target.select(rules.key), rules.key, wanted, "__known_key", hot=[], tasks=task_count(target))
           .select("__known_key").distinct().withColumn("__known", F.lit(True)))
    joined = distinct.join(ids, distinct[rules.key] == ids["__known_key"], "left")
    known = F.coalesce(F.col("__known"), F.lit(False))
    return joined.select(*[F.lower("op").alias("op") if c == "op" else F.col(c) for c in changes.columns],
                         rejection_reason(rules, known).alias("reason"))


def keyed_inserts(target: DataFrame, accepted: DataFrame, rules: EditRules) -> DataFrame:
    """Accepted inserts with the keys they receive after those of ``target``."""
    inserts = accepted.where(F.col("op") == "insert").select(
        "change_id", "submitted_at", *[c for c in rules.columns if c != rules.key])
    return with_keys(inserts, rules.key, list(rules.insert_order), seed=max_key(target, rules.key) + 1)


def apply_edits(target: DataFrame, changes: DataFrame, rules: EditRules
                ) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of edits: keyed updates, then inserts with continued keys.

    Returns the whole table afterwards and the rejected changes
    (change_id, op, key, reason).
    """
    classified = materialize(classify_changes(changes, target, rules))
    accepted = classified.where(F.col("reason").isNull())
    updates = latest_per_key(accepted.where(F.col("op") == "update"), rules.key,
                             ["submitted_at", "change_id"], list(rules.updated))
    updated = update_by_key(target, updates, rules.key, rules.updated)
    table = updated.unionByName(keyed_inserts(target, accepted, rules).select(*rules.columns))
    rejects = classified.where(F.col("reason").isNotNull()) \
        .select("change_id", "op", rules.key, "reason")
    return table, rejects


def save_contacts(contacts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contact edits: updates set owner, number and type; inserts get new contact ids."""
    return apply_edits(contacts.select(*CONTACT_EDITS.columns), changes, CONTACT_EDITS)


def save_answers(answers: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answer edits: updates set slot, question and text; inserts get new answer ids."""
    return apply_edits(answers.select(*ANSWER_EDITS.columns), changes, ANSWER_EDITS)


def contact_history(contacts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each contact, with the time from which and until which it applied.

    Edits are judged as in ``save_contacts``, but each accepted update begins a
    version at its submission; of several at one moment the highest change id
    counts. ``valid_from`` is NULL for contacts that were there before the
    edits, and ``valid_to`` is NULL for the last version. The last versions are the
    table that ``save_contacts`` returns.
    """
    rules = CONTACT_EDITS
    target = contacts.select(*rules.columns)
    accepted = materialize(classify_changes(changes, target, rules).where("reason IS NULL"))
    updates = latest_per_key(accepted.where("op = 'update'"), [rules.key, "submitted_at"], ["change_id"], list(rules.updated))
    begun = updates.select(*rules.columns, "submitted_at").unionByName(
        keyed_inserts(target, accepted, rules).select(*rules.columns, "submitted_at")).withColumnRenamed("submitted_at", "valid_from")
    versions = target.withColumn("valid_from", F.lit(None).cast("timestamp_ntz")).unionByName(begun)

    # Each version meets the one after it by number, so a contact with very many versions is spread like any other.
    numbered = with_keys(versions, "__n", [rules.key, "valid_from"])
    after = numbered.select((F.col("__n") - 1).alias("__n"), F.col(rules.key).alias("__next"), F.col("valid_from").alias("valid_to"))
    return numbered.join(after, "__n", "left").select(
        rules.key, "valid_from", F.when(F.col("__next") == F.col(rules.key), F.col("valid_to")).alias("valid_to"), *rules.updated)


def location_crosswalk(employees: DataFrame, users: DataFrame, locations: DataFrame) -> DataFrame:
    """Each staged employee's loaded id (through the account GUID) and the new id of its site.

    One row per staged row, multiplied by its matches; either column may be
    NULL (no account match; unknown, missing or NULL site).
    """
    usr = users.select(F.col("object_guid").alias("__guid"), "employee_id")
    loc = locations.select(F.col("old_location_id").alias("__site"), "location_id")
    emp = employees.select("object_guid", "old_location_id")
    sites = hot_keys(emp, "old_location_id")
    loaded = salted_join(emp, "object_guid", usr, "__guid", "left", hot=[],  # accounts repeat little, but many rows have none
                         tasks=task_count(employees, users))
    return salted_join(loaded, "old_location_id", loc, "__site", "left", hot=sites).select("employee_id", "location_id")


def backfill_locations(employee: DataFrame, crosswalk: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set each loaded employee's location from the crosswalk (update-only merge).

    Returns the whole employee table afterwards and the conflicts: employees
    with several candidate locations, which keep their current value.
    """
    return merge_update(employee, crosswalk, "employee_id", ["location_id"])


def replace_rows(table: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``table`` with each ``changed`` row in place of the row of equal key, or added."""
    return table.join(changed.select(key), key, "left_anti").select(*table.columns).unionByName(changed.select(*table.columns))
