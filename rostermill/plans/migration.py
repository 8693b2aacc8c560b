"""Migration: staged tables -> validated target tables, written together.

The nine targets are employee, title, department, user_account, alias,
contact, contact_type, entry and location. Every target row is checked
before writing; rows that break a rule go to a rejects table instead. Each
run writes a folder of its own, one Parquet folder per table and the summary
last. The newest folder with a summary holds the current targets, so a
stopped run leaves the old ones in place and a rerun gives identical tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.operators.constraints import TableSpec, repeated_keys, split_valid, violations
from rostermill.operators.keys import remap_key
from rostermill.plans.maintenance import backfill_locations, location_crosswalk
from rostermill.plans.staging import Staging
from rostermill.session import materialize, run_concurrently
from rostermill.sources.folders import complete_folders, new_name, write_tables
from rostermill.sources.tables import empty_table

_TEXT_1000 = 1000

EMPLOYEE = TableSpec(
    "employee",
    (("employee_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
     ("mail", "string"), ("organization_id", "bigint"), ("title_id", "bigint"),
     ("department_id", "bigint"), ("manager_id", "bigint"), ("location_id", "bigint")),
    key="employee_id",
    required=("organization_id", "title_id", "department_id"),
    widths={"first_name": 21, "last_name": 21, "mail": _TEXT_1000},
)
TITLE = TableSpec("title", (("title_id", "bigint"), ("title", "string")),
                  key="title_id", widths={"title": 50})
DEPARTMENT = TableSpec(
    "department",
    (("department_id", "bigint"), ("department_number", "int"), ("department_name", "string")),
    key="department_id", widths={"department_name": _TEXT_1000})
USER_ACCOUNT = TableSpec(
    "user_account",
    (("user_id", "bigint"), ("employee_id", "bigint"), ("username", "string"),
     ("object_guid", "string")),
    key="user_id", widths={"username": _TEXT_1000, "object_guid": 36})
ALIAS = TableSpec("alias", (("alias_id", "bigint"), ("employee_id", "bigint"), ("alias", "string")),
                  key="alias_id", required=("employee_id",), widths={"alias": _TEXT_1000})
CONTACT = TableSpec(
    "contact",
    (("contact_id", "bigint"), ("employee_id", "bigint"), ("contact", "string"),
     ("contact_type_id", "bigint")),
    key="contact_id", required=("employee_id", "contact_type_id"), widths={"contact": 10})
CONTACT_TYPE = TableSpec("contact_type", (("contact_type_id", "bigint"), ("contact_type", "string")),
                         key="contact_type_id", widths={"contact_type": _TEXT_1000})
ENTRY = TableSpec(
    "entry",
    (("entry_id", "bigint"), ("employee_id", "bigint"), ("entry_date", "timestamp_ntz"),
     ("entry_type", "int")),
    key="entry_id", required=("entry_type",))
_LOCATION_TEXT = ("location_name", "address1", "address2", "city", "state", "postal_code",
                  "main_phone")
LOCATION = TableSpec(
    "location",
    (("location_id", "bigint"),) + tuple((c, "string") for c in _LOCATION_TEXT),
    key="location_id", required=_LOCATION_TEXT, widths={c: _TEXT_1000 for c in _LOCATION_TEXT})

TARGET_SPECS: dict[str, TableSpec] = {s.name: s for s in [
    EMPLOYEE, TITLE, DEPARTMENT, USER_ACCOUNT, ALIAS, CONTACT, CONTACT_TYPE, ENTRY, LOCATION]}

REJECTS = "migration_rejects"
SUMMARY = "migration_summary"
EMPLOYEE_IDS = "employee_ids"


def target_rows(stg: Staging) -> dict[str, DataFrame]:
    """The rows each target would receive, conformed to its spec, before validation."""
    aliases = remap_key(stg.aliases, stg.employees.select("old_id", "employee_id"),
                        "old_id", "employee_id")
    rows = {
        "employee": stg.core.withColumn("location_id", F.lit(None).cast("bigint")),
        "title": stg.titles,
        "department": stg.departments,
        "user_account": stg.users,
        "alias": aliases.select("alias_id", "employee_id", "alias"),
        "contact": stg.contacts,
        "contact_type": stg.contact_types,
        "entry": stg.entries,
        "location": stg.locations,
    }
    return {name: TARGET_SPECS[name].conform(df) for name, df in rows.items()}


def validate_targets(stg: Staging) -> DataFrame:
    """Constraint report over all nine targets; empty means the load may proceed."""
    reports = [violations(df, TARGET_SPECS[name]) for name, df in target_rows(stg).items()]
    return reduce(DataFrame.unionByName, reports)


def _count(df: DataFrame, name: str, column: str, other: str) -> DataFrame:
    return df.agg(F.count("*").alias(column)).select(F.lit(name).alias("table_name"), column, F.lit(0).alias(other))


def summarize(written: dict[str, DataFrame], rows: dict[str, DataFrame]) -> DataFrame:
    """Rows written and rejected per target, from the written tables and all rows that were to be loaded."""
    counts = [_count(df, name, "written", "offered") for name, df in written.items()]
    counts += [_count(df, name, "offered", "written") for name, df in rows.items()]
    return (reduce(DataFrame.unionByName, counts).groupBy("table_name")
            .agg(F.sum("written").alias("rows_written"), (F.sum("offered") - F.sum("written")).alias("rows_rejected"))
            .coalesce(1))


def current_targets(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The targets of the newest complete run under ``root``, or None before the first."""
    runs = complete_folders(spark, root, last=SUMMARY)
    return {name: spark.read.parquet(f"{runs[-1]}/{name}") for name in TARGET_SPECS} if runs else None


def migrate(stg: Staging, root: str, parallelism: int = 8, with_locations: bool = False) -> dict[str, DataFrame]:
    """Validate and write the nine targets and what belongs to them to a new folder under ``root``.

    Returns the written tables keyed by name: the targets, ``employee_ids``
    (the id of every staged row, for later runs to continue),
    ``migration_rejects`` (table_name, row_key, column_name, rule) and
    ``migration_summary`` (table_name, rows_written, rows_rejected).
    ``with_locations`` fills in the employees' sites, which is a later step otherwise.
    """
    spark, folder = stg.spark, f"{root}/{new_name()}"
    stg.build(parallelism)
    rows = target_rows(stg)
    for name in ("employee", "alias"):  # results of joins; the others are stored tables already
        rows[name] = materialize(rows[name])
    repeated = dict(zip(rows, run_concurrently(
        [lambda n=n, df=df: materialize(repeated_keys(df, TARGET_SPECS[n])) for n, df in rows.items()], parallelism)))
    tables = {name: split_valid(df, TARGET_SPECS[name], repeated[name])[0] for name, df in rows.items()}
    for name in ("employee", "alias"):  # the others are stored in the order of their keys
        tables[name] = tables[name].sortWithinPartitions(TARGET_SPECS[name].key)
    if with_locations:
        crosswalk = location_crosswalk(stg.employees, tables["user_account"], stg.locations)
        tables["employee"] = backfill_locations(tables["employee"], crosswalk)[0]
    ids = stg.employees.select("employee_id", "old_id", "object_guid")
    if stg.issued is not None:
        ids = stg.issued.select(*ids.columns).unionByName(ids).distinct()
    tables[EMPLOYEE_IDS] = ids
    tables[REJECTS] = reduce(DataFrame.unionByName, [violations(df, TARGET_SPECS[name], repeated[name]) for name, df in rows.items()])
    written = write_tables(tables, folder, parallelism)
    return written | write_tables({SUMMARY: summarize({name: written[name] for name in rows}, rows)}, folder)


def reset_targets(spark: SparkSession, root: str, before: dict[str, DataFrame] | None = None) -> DataFrame:
    """Start over: the targets under ``root`` become empty tables with their declared columns.

    Returns for each target its rows before and after. ``before`` are the
    targets to replace, by default the current ones; a missing one counts no rows.
    Tables that the migration does not load are left alone.
    """
    before = before or current_targets(spark, root) or {}
    empty = {name: empty_table(spark, spec) for name, spec in TARGET_SPECS.items()}
    folder = f"{root}/{new_name()}"
    written = write_tables(empty, folder)
    write_tables({SUMMARY: summarize(written, empty)}, folder)
    held = [_count(before.get(name, df), name, "rows_before", "rows_after") for name, df in empty.items()]
    held += [_count(df, name, "rows_after", "rows_before") for name, df in written.items()]
    return (reduce(DataFrame.unionByName, held).groupBy("table_name")
            .agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")))
