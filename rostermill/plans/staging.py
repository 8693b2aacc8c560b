"""Staging: clean the legacy records, attach directory accounts and give new keys.

Three populations matter downstream:

* active legacy employees (status ``A`` ignoring case and trailing spaces),
  whose sites are staged;
* staged employees: active, with an external id, and with a title that does
  not mention "contractor" in any case (so a NULL title is dropped);
* employees to load: staged employees that have a directory account, a known
  title and a department number.

Keys are dense and follow the orders documented on each step, so a rerun on
the same inputs gives the same keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostermill.functions import (
    capitalize_first,
    contains_ci,
    fixed_width_number,
    parse_phone,
    text_key,
)
from rostermill.operators.keys import dimension, max_key, with_keys
from rostermill.operators.relational import to_rows
from rostermill.operators.skew import salted_join
from rostermill.sources.directory import STAFF_CONTAINER, directory_accounts
from rostermill.session import literal_frame, materialize, run_concurrently
from rostermill.sources.legacy import Sources

# Legacy phone columns, in contact-type order, with the staged column each becomes.
PHONE_COLUMNS = {
    "business_phone": "phone",
    "mobile": "mobile",
    "escalation1": "esc1",
    "escalation2": "esc2",
    "escalation3": "esc3",
}
# Staged phone column -> contact type id.
CONTACT_TYPE_OF = {"phone": 1, "mobile": 2, "esc1": 3, "esc2": 4, "esc3": 5}
# The five phone roles: contact type id and label.
CONTACT_TYPES = [
    (1, "Primary Phone"),
    (2, "Mobile Phone"),
    (3, "Escalation 1"),
    (4, "Escalation 2"),
    (5, "Escalation 3"),
]
# Word in a title that marks a contractor, matched in any case.
CONTRACTOR_WORD = "contractor"

STAGED_EMPLOYEE_COLUMNS = [
    "employee_id", "old_id", "old_location_id", "old_manager_id", "phone", "mobile", "esc1",
    "esc2", "esc3", "first_name", "last_name", "alias", "username", "title",
    "department_number", "department_name", "external_id", "mail", "object_guid", "anniversary",
]


def is_active(status: Column | str = "status") -> Column:
    """Status ``A``, ignoring case and trailing spaces; NULL is not active."""
    return F.coalesce(text_key(status) == F.lit("a"), F.lit(False))


def staging_rule(df: DataFrame) -> DataFrame:
    """Legacy rows that staging keeps: active, with external id, titled and not a contractor."""
    return df.where(is_active("status") & F.col("external_id").isNotNull()
                    & F.col("title").isNotNull() & ~contains_ci("title", CONTRACTOR_WORD))


def stage_locations(legacy: DataFrame, location: DataFrame) -> DataFrame:
    """Distinct sites that at least one active employee uses, with new dense location ids.

    The postal code keeps the first five characters of the zip. Ids follow
    the legacy id, then the other columns, ascending with NULLs first.
    """
    used = (legacy.where(is_active("status") & F.col("loc_id").isNotNull())
            .select(F.col("loc_id").alias("__site")).distinct())
    sites = location.join(used, location["id"] == used["__site"], "left_semi")
    rows = sites.select(
        F.col("id").alias("old_location_id"),
        F.col("facility").alias("location_name"),
        "address1", "address2", "city", "state",
        F.substring("zip", 1, 5).alias("postal_code"),
        F.col("main_phone"),
    ).distinct()
    return with_keys(rows, "location_id", rows.columns)


def _nth_copy(order: Column) -> Column:
    """Numbers rows with the same legacy id and account, which is 1 except for repeated source rows."""
    return F.row_number().over(Window.partitionBy("old_id", "object_guid").orderBy(order))


def keep_issued_ids(rows: DataFrame, issued: DataFrame) -> DataFrame:
    """Key staged ``rows`` by ``employee_id``, continuing the ids of an earlier staging.

    ``issued`` holds ``employee_id``, ``old_id`` and ``object_guid`` of every row staged
    before. The same legacy id and account (NULL equals NULL) keep their id;
    other rows get ids after the highest one, by legacy id, then account, NULL first.
    """
    before = issued.select("employee_id", F.col("old_id").alias("__old_id"), F.col("object_guid").alias("__guid"),
                           _nth_copy(F.col("employee_id")).alias("__issued_copy"))
    numbered = rows.withColumn("__copy", _nth_copy(F.xxhash64(*rows.columns)))
    found = materialize(numbered.join(before, (F.col("old_id") == F.col("__old_id")) & (F.col("__copy") == F.col("__issued_copy"))
                                      & F.col("object_guid").eqNullSafe(F.col("__guid")), "left")
                        .select("employee_id", *rows.columns))
    added = with_keys(found.where("employee_id IS NULL").select(*rows.columns), "employee_id", ["old_id", "object_guid"],
                      seed=max_key(issued, "employee_id") + 1)
    return materialize(found.where("employee_id IS NOT NULL").unionByName(added))


def stage_employees(legacy: DataFrame, department: DataFrame, accounts: DataFrame,
                    seed: int = 1, issued: DataFrame | None = None) -> DataFrame:
    """Staged employees with cleaned names, login and phones and new dense employee ids.

    Each kept legacy row is paired with every directory account whose
    external id matches ignoring case and trailing spaces (one row with NULL
    account columns if there is none). Ids start at ``seed`` and follow the
    legacy id, then the account GUID with NULL first. Where ids were ``issued``
    before, they are kept and continued (see ``keep_issued_ids``).
    """
    kept = staging_rule(legacy).withColumn("__ext_key", text_key("external_id"))
    dept = department.select(F.col("id").alias("__dept"), F.col("number").alias("department_number"),
                             F.col("name").alias("department_name"))
    acct = (accounts.where(F.col("external_id").isNotNull())
            .select(text_key("external_id").alias("__acct_key"), "username", "mail", "object_guid"))
    joined = (kept.join(dept, kept["dept_id"] == dept["__dept"], "left")
              .join(acct, F.col("__ext_key") == acct["__acct_key"], "left"))
    rows = joined.select(
        F.col("id").alias("old_id"),
        F.col("loc_id").alias("old_location_id"),
        F.col("manager_id").alias("old_manager_id"),
        *[parse_phone(src).alias(dst) for src, dst in PHONE_COLUMNS.items()],
        capitalize_first("first_name").alias("first_name"),
        capitalize_first("last_name").alias("last_name"),
        capitalize_first("alias").alias("alias"),
        "username", "title", "department_number", "department_name", "external_id",
        "mail", "object_guid", "anniversary",
    )
    if issued is not None:
        return keep_issued_ids(rows, issued).select(*STAGED_EMPLOYEE_COLUMNS)
    keyed = with_keys(rows, "employee_id", ["old_id", "object_guid"], seed=seed)
    return keyed.select(*STAGED_EMPLOYEE_COLUMNS)


def stage_titles(employees: DataFrame) -> DataFrame:
    """One row per title of all staged employees, case and trailing spaces ignored.

    A group shows its smallest spelling in binary order; ids follow the
    lower-cased, right-trimmed title.
    """
    return dimension(employees, ["title"], "title_id", group_keys={"title": text_key("title")})


def stage_departments(employees: DataFrame) -> DataFrame:
    """Distinct (number, name) of staged employees with an account; names compare as text keys.

    An all-NULL pair appears when such employees lack a department. Ids
    follow the number, then the name key, ascending with NULLs first.
    """
    with_account = employees.where(F.col("object_guid").isNotNull())
    return dimension(with_account, ["department_number", "department_name"], "department_id",
                     group_keys={"department_name": text_key("department_name")})


def stage_contacts(employees: DataFrame) -> DataFrame:
    """One contact per valid phone of each staged row, typed 1 business, 2 mobile, 3-5 escalation.

    A number makes a contact when it is not NULL, not 0 and its decimal text
    is exactly ten characters. Ids follow employee id, then type.
    """
    cells = to_rows(employees, ["employee_id"], CONTACT_TYPE_OF, "contact_type_id", "__number")
    rows = (cells.select("employee_id", fixed_width_number("__number").alias("contact"),
                         F.col("contact_type_id").cast("bigint").alias("contact_type_id"))
            .where(F.col("contact").isNotNull()))
    return with_keys(rows, "contact_id", ["employee_id", "contact_type_id"])


def stage_contact_types(spark: SparkSession) -> DataFrame:
    """The five phone roles."""
    schema = T.StructType([T.StructField("contact_type_id", T.LongType(), False),
                           T.StructField("contact_type", T.StringType(), False)])
    return literal_frame(spark, CONTACT_TYPES, schema)


def stage_entries(employees: DataFrame, dense_employee_ids: bool = True) -> DataFrame:
    """One hire entry (type 1) per staged row from the anniversary date, NULL included.

    Entry ids follow the employee id. Every staged row has an employee id of
    its own and gives exactly one entry, so the entry id equals the employee
    id and no sort is needed; pass ``dense_employee_ids=False`` for other inputs.
    """
    rows = employees.select("employee_id", F.col("anniversary").alias("entry_date"),
                            F.lit(1).cast("int").alias("entry_type"))
    if dense_employee_ids:
        return rows.select(F.col("employee_id").alias("entry_id"), *rows.columns)
    return with_keys(rows, "entry_id", ["employee_id"])


def stage_users(employees: DataFrame) -> DataFrame:
    """Login and GUID of every staged row that has a login; ids follow employee id."""
    rows = employees.where(F.col("username").isNotNull()) \
        .select("employee_id", "username", "object_guid")
    return with_keys(rows, "user_id", ["employee_id"])


def stage_aliases(employees: DataFrame) -> DataFrame:
    """Non-NULL aliases by legacy id; ids follow legacy id, then employee id."""
    rows = employees.where(F.col("alias").isNotNull()).select("old_id", "employee_id", "alias")
    return with_keys(rows, "alias_id", ["old_id", "employee_id"]).select("alias_id", "old_id", "alias")


def stage_managers(employees: DataFrame) -> DataFrame:
    """Staged rows that at least one staged row reports to, with new and legacy id."""
    bosses = employees.where(F.col("old_manager_id").isNotNull()) \
        .select(F.col("old_manager_id").alias("__boss")).distinct()
    return employees.join(bosses, employees["old_id"] == bosses["__boss"], "left_semi") \
        .select("employee_id", "old_id")


def employee_core(employees: DataFrame, titles: DataFrame, departments: DataFrame,
                  managers: DataFrame) -> DataFrame:
    """Normalized employee rows to load, with title, department and new manager ids.

    Needs a directory account, a title and a department number. A number
    carried by two department names gives two rows, and a manager staged
    twice gives two rows: the result is a bag, as the joins make it.
    """
    emp = employees.where(F.col("object_guid").isNotNull())
    ttl = titles.select(text_key("title").alias("__title_key"), "title_id")
    dpt = departments.select(F.col("department_number").alias("__dept_number"), "department_id")
    mgr = managers.select(F.col("old_id").alias("__boss"), F.col("employee_id").alias("manager_id"))
    managed = salted_join(emp, "old_manager_id", mgr, "__boss", "left")
    joined = (managed.join(ttl, text_key(managed["title"]) == ttl["__title_key"])
              .join(dpt, managed["department_number"] == dpt["__dept_number"]))
    return joined.select("employee_id", "first_name", "last_name", "mail",
                         F.lit(1).cast("bigint").alias("organization_id"),
                         "title_id", "department_id", "manager_id")


class Staging:
    """All staged tables of one migration, each computed once and reused.

    ``issued`` holds the employee ids of an earlier migration that this one continues.
    """

    def __init__(self, sources: Sources, base_dn: str = STAFF_CONTAINER, issued: DataFrame | None = None):
        self.issued = issued
        self.sources = sources
        self.spark = sources.spark
        self.base_dn = base_dn

    def build(self, parallelism: int = 8) -> "Staging":
        """Compute every keyed staging table now, the independent ones as concurrent jobs."""
        _ = self.employees
        keyed = ["locations", "titles", "departments", "contacts", "entries", "users", "aliases"]
        run_concurrently([lambda n=n: getattr(self, n) for n in keyed], parallelism)
        return self

    @cached_property
    def accounts(self) -> DataFrame:
        return directory_accounts(self.sources.directory_export, self.base_dn)

    @cached_property
    def employees(self) -> DataFrame:
        return stage_employees(self.sources.legacy_employee, self.sources.legacy_department,
                               self.accounts, issued=self.issued)

    @cached_property
    def locations(self) -> DataFrame:
        return stage_locations(self.sources.legacy_employee, self.sources.legacy_location)

    @cached_property
    def titles(self) -> DataFrame:
        return stage_titles(self.employees)

    @cached_property
    def departments(self) -> DataFrame:
        return stage_departments(self.employees)

    @cached_property
    def contacts(self) -> DataFrame:
        return stage_contacts(self.employees)

    @cached_property
    def contact_types(self) -> DataFrame:
        return stage_contact_types(self.spark)

    @cached_property
    def entries(self) -> DataFrame:
        return stage_entries(self.employees)

    @cached_property
    def users(self) -> DataFrame:
        return stage_users(self.employees)

    @cached_property
    def aliases(self) -> DataFrame:
        return stage_aliases(self.employees)

    @cached_property
    def managers(self) -> DataFrame:
        return stage_managers(self.employees)

    @cached_property
    def core(self) -> DataFrame:
        return employee_core(self.employees, self.titles, self.departments, self.managers)
