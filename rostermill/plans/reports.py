"""Reports over staged and loaded tables: directory profiles, lookups, contacts and answers.

The directory joins one employee row to about a dozen related tables. The
manager lookup comes first, the only join keyed by ``manager_id``, so that its hot
keys are found on the stored employee table. The dimensions (title,
department, organization, site) follow - broadcast when adaptive execution
measures them small. After them every join (report count, answer
flag, alias, the five phone roles, account, hire entry) is keyed by
``employee_id``, so the employee side is shuffled once more and stays
partitioned through the rest of the chain.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions import any_equals, concat_text
from rostermill.operators.keys import with_keys
from rostermill.operators.relational import (
    to_columns,
    union_tagged,
    with_child_count,
    with_exists_flag,
)
from rostermill.operators.skew import lookup_join
from rostermill.session import materialize

# Contact type id -> directory column holding that phone.
PHONE_COLUMN_OF = {1: "primary_phone", 2: "cellphone", 3: "escalation1", 4: "escalation2",
                   5: "escalation3"}
PHONE_COLUMNS = list(PHONE_COLUMN_OF.values())
# Entry type of a hire date.
HIRE_ENTRY = 1

DIRECTORY_COLUMNS = [
    "employee_id", "direct_report_count", "alias", "first_name", "last_name", "mail",
    "organization_id", "organization", "title_id", "title", "department_id", "department_number",
    "department_name", *PHONE_COLUMNS, "username", "object_guid", "manager_id", "manager_name",
    "has_qa", "hire_date", "city", "location_name",
]

PREVIEW_COLUMNS = [
    "employee_id", "alias", "first_name", "last_name", "mail", "organization_id", "title_id",
    "title", "department_id", "department_number", "department_name", *PHONE_COLUMNS,
    "username", "object_guid", "manager_id", "manager_name", "hire_date",
]


def _manager_name(last: str, first: str, present: str):
    return F.when(F.col(present).isNotNull(), concat_text(F.col(last), F.lit(", "), F.col(first)))


def employee_directory(employee: DataFrame, title: DataFrame, department: DataFrame,
                       alias: DataFrame, contact: DataFrame, user_account: DataFrame,
                       entry: DataFrame, organization: DataFrame, answer_wide: DataFrame,
                       location: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """The staff directory: one 26-column profile per loaded employee.

    Title and department are required. The manager and the count of direct
    reports come from the loaded employee table; alias, account, hire entry
    and each phone role attach by employee id and multiply rows when repeated;
    the answer flag never multiplies. ``only`` holds the employee ids to report on, all by default.
    """
    mgr = employee.select(F.col("employee_id").alias("__mgr_id"),
                          F.col("last_name").alias("__mgr_last"),
                          F.col("first_name").alias("__mgr_first"))
    emp, reports = employee, employee
    if only is not None:
        only = materialize(only)  # a short stored list is joined by broadcast, so the other tables stay where they are
        emp = materialize(employee.join(only, "employee_id", "left_semi"))
        mgr = mgr.join(emp.select(F.col("manager_id").alias("__mgr_id")), "__mgr_id", "left_semi")
        reports = employee.join(only.select(F.col("employee_id").alias("manager_id")), "manager_id", "left_semi")
        alias, contact, user_account, entry, answer_wide = [
            t.join(only, "employee_id", "left_semi") for t in (alias, contact, user_account, entry, answer_wide)]
    emp = (lookup_join(emp.withColumnRenamed("manager_id", "__stored_manager"), "__stored_manager",
                       mgr, "__mgr_id", "left")
           .withColumn("manager_id", F.col("__mgr_id"))
           .withColumn("manager_name", _manager_name("__mgr_last", "__mgr_first", "__mgr_id")))
    emp = (emp.join(title.select("title_id", "title"), "title_id")
           .join(department.select("department_id", "department_number", "department_name"),
                 "department_id"))
    org = organization.select(F.col("organization_id").alias("__org_id"), "organization")
    emp = emp.join(org, emp["organization_id"] == org["__org_id"], "left")
    loc = location.select(F.col("location_id").alias("__loc_id"), "city", "location_name")
    emp = emp.join(loc, emp["location_id"] == loc["__loc_id"], "left")
    emp = with_child_count(emp, "employee_id", reports, "manager_id", "direct_report_count")
    emp = with_exists_flag(emp, answer_wide, "employee_id", "has_qa")
    ali = alias.select(F.col("employee_id").alias("__ali_emp"), "alias")
    emp = emp.join(ali, emp["employee_id"] == ali["__ali_emp"], "left")
    emp = to_columns(emp, contact, "employee_id", "contact_type_id", "contact", PHONE_COLUMN_OF)
    usr = user_account.select(F.col("employee_id").alias("__usr_emp"), "username", "object_guid")
    emp = emp.join(usr, emp["employee_id"] == usr["__usr_emp"], "left")
    hire = entry.where(F.col("entry_type") == HIRE_ENTRY) \
        .select(F.col("employee_id").alias("__ent_emp"), F.col("entry_date").alias("hire_date"))
    emp = emp.join(hire, emp["employee_id"] == hire["__ent_emp"], "left")
    return emp.select(*DIRECTORY_COLUMNS)


def holders(contact: DataFrame, value: str) -> DataFrame:
    """Ids of the employees who hold the phone number ``value`` in one of the five roles."""
    return contact.where((F.col("contact") == value) & F.col("contact_type_id").isin(*PHONE_COLUMN_OF)).select("employee_id").distinct()


def directory_by_phone(directory: DataFrame, value: str) -> DataFrame:
    """Directory rows where any of the five phone columns equals ``value`` (reverse lookup)."""
    return directory.where(any_equals(PHONE_COLUMNS, value))


def department_list(department: DataFrame) -> DataFrame:
    """Loaded departments with id, number and name."""
    return department.select("department_id", "department_number", "department_name")


def lookup_catalog(contact_type: DataFrame, organization: DataFrame, question: DataFrame) -> DataFrame:
    """Contact types (type 1), organizations (2) and questions (3) in one list, numbered by (type, id)."""
    parts = {
        1: contact_type.select(F.col("contact_type_id").alias("id"),
                               F.col("contact_type").alias("description")),
        2: organization.select(F.col("organization_id").alias("id"),
                               F.col("organization").alias("description")),
        3: question.select(F.col("question_id").alias("id"),
                           F.col("question_text").alias("description")),
    }
    rows = union_tagged(parts, "type").withColumn("type", F.col("type").cast("int"))
    return with_keys(rows, "meta_id", ["type", "id"]).select("meta_id", "id", "description", "type")


def employee_contacts(employee: DataFrame, contact: DataFrame, contact_type: DataFrame,
                      employee_id: int) -> DataFrame:
    """One employee's contacts with role labels; one NULL-padded row if there are none."""
    emp = employee.where(F.col("employee_id") == employee_id).select("employee_id")
    cnt = contact.where(F.col("employee_id") == employee_id) \
        .select(F.col("employee_id").alias("__cnt_emp"), "contact_id", "contact_type_id", "contact")
    typ = contact_type.select(F.col("contact_type_id").alias("__type"), "contact_type")
    joined = (emp.join(cnt, emp["employee_id"] == cnt["__cnt_emp"], "left")
              .join(typ, F.col("contact_type_id") == typ["__type"], "left"))
    return joined.select("contact_id", "employee_id", "contact_type_id", "contact_type", "contact")


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def employee_contacts_full(employee: DataFrame, contact: DataFrame, contact_type: DataFrame,
                           employee_id: int | None = None) -> DataFrame:
    """Employees and contacts fully matched on employee id, then typed; unknown types kept."""
    emp, cnt, typ = (_prefixed(employee, "emp_"), _prefixed(contact, "cnt_"),
                     _prefixed(contact_type, "ctp_"))
    out = (emp.join(cnt, emp["emp_employee_id"] == cnt["cnt_employee_id"], "full")
           .join(typ, F.col("cnt_contact_type_id") == typ["ctp_contact_type_id"], "left"))
    if employee_id is not None:
        out = out.where(F.col("emp_employee_id") == employee_id)
    return out.select(*emp.columns, *cnt.columns, *typ.columns)


def employee_contacts_typed(employee: DataFrame, contact: DataFrame, contact_type: DataFrame,
                            employee_id: int | None = None) -> DataFrame:
    """As ``employee_contacts_full``, but contacts of unknown type are dropped before matching."""
    emp, cnt, typ = (_prefixed(employee, "emp_"), _prefixed(contact, "cnt_"),
                     _prefixed(contact_type, "ctp_"))
    typed = cnt.join(typ, cnt["cnt_contact_type_id"] == typ["ctp_contact_type_id"])
    out = typed.join(emp, typed["cnt_employee_id"] == emp["emp_employee_id"], "full")
    if employee_id is not None:
        out = out.where(F.col("emp_employee_id") == employee_id)
    return out.select(*emp.columns, *cnt.columns, *typ.columns)


def employee_answers(employee: DataFrame, answer: DataFrame, question: DataFrame) -> DataFrame:
    """Answers of loaded employees, with question text and id where the question exists."""
    mine = answer.join(employee.select("employee_id"), "employee_id", "left_semi")
    qst = question.select(F.col("question_id").alias("__qid"), F.col("question_text").alias("question"))
    joined = mine.join(qst, mine["question_id"] == qst["__qid"], "left")
    return joined.select("employee_answer_id", "question_number", "question",
                         F.col("__qid").alias("question_id"), "answer")


def staging_preview(core: DataFrame, employees: DataFrame, titles: DataFrame,
                    departments: DataFrame, aliases: DataFrame, contacts: DataFrame,
                    users: DataFrame, entries: DataFrame) -> DataFrame:
    """Wide 21-column profile of each employee_core row, resolved against staging.

    Multiplied by every staged alias of the same legacy id; phones are the
    staged numbers as bigint; the manager's name comes from its staged row.
    """
    old = employees.select(F.col("employee_id").alias("__emp"), "old_id")
    base = core.join(old, core["employee_id"] == old["__emp"], "left").drop("__emp")
    base = base.join(titles.select("title_id", "title"), "title_id", "left") \
        .join(departments, "department_id", "left")
    ali = aliases.select(F.col("old_id").alias("__ali_old"), "alias")
    base = base.join(ali, base["old_id"] == ali["__ali_old"], "left")
    numbers = contacts.select("employee_id", "contact_type_id",
                              F.col("contact").cast("bigint").alias("contact"))
    base = to_columns(base, numbers, "employee_id", "contact_type_id", "contact", PHONE_COLUMN_OF)
    usr = users.select(F.col("employee_id").alias("__usr_emp"), "username", "object_guid")
    base = base.join(usr, base["employee_id"] == usr["__usr_emp"], "left")
    mgr = employees.select(F.col("employee_id").alias("__mgr_id"),
                           F.col("last_name").alias("__mgr_last"),
                           F.col("first_name").alias("__mgr_first"))
    base = base.join(mgr, base["manager_id"] == mgr["__mgr_id"], "left") \
        .withColumn("manager_name", _manager_name("__mgr_last", "__mgr_first", "manager_id"))
    hire = entries.where(F.col("entry_type") == HIRE_ENTRY) \
        .select(F.col("employee_id").alias("__ent_emp"), F.col("entry_date").alias("hire_date"))
    base = base.join(hire, base["employee_id"] == hire["__ent_emp"], "left")
    return base.select(*PREVIEW_COLUMNS)


def employee_overview(targets: Mapping[str, DataFrame]) -> DataFrame:
    """Each employee row with the title, department and site that its ids name, NULL where there is none."""
    return (targets["employee"].join(targets["title"], "title_id", "left").join(targets["department"], "department_id", "left")
            .join(targets["location"].select("location_id", "location_name"), "location_id", "left")
            .select("employee_id", "first_name", "last_name", "mail", "title", "department_number", "department_name",
                    "manager_id", "location_name"))


def _listed(rows: DataFrame, key: str, item: Column, kind: str) -> DataFrame:
    """One list of ``item`` per employee, in the order of ``key``."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(key).alias("key"), item.alias("item"))))
    return rows.groupBy("employee_id").agg(F.transform(ordered, lambda x: x["item"]).cast(f"array<{kind}>").alias("items"))


def employee_profiles(employee: DataFrame, title: DataFrame, department: DataFrame, location: DataFrame,
                      alias: DataFrame, contact: DataFrame, contact_type: DataFrame, answer: DataFrame,
                      question: DataFrame) -> DataFrame:
    """One nested document per employee row, with its aliases, contacts and answers in the order of their keys.

    Each child table is gathered per employee before it is joined, so child
    rows never multiply. Values are as stored, NULL and repeated ones
    included; an employee without child rows has empty lists.
    """
    targets = {"employee": employee, "title": title, "department": department, "location": location}
    out = employee_overview(targets).select("employee_id", "first_name", "last_name", "mail", "title", "department_name",
                                            "location_name")
    contacts = contact.join(contact_type, "contact_type_id", "left")
    answers = answer.join(question.select("question_id", F.col("question_text").alias("question")), "question_id", "left")
    lists = {
        "aliases": (alias, "alias_id", F.col("alias"), "string"),
        "contacts": (contacts, "contact_id", F.struct("contact_type", "contact"), "struct<contact_type:string,contact:string>"),
        "answers": (answers, "employee_answer_id", F.struct("question_number", "question", "answer"),
                    "struct<question_number:int,question:string,answer:string>"),
    }
    for name, (rows, key, item, kind) in lists.items():
        items = F.coalesce("items", F.array().cast(f"array<{kind}>")).alias(name)
        out = out.join(_listed(rows, key, item, kind), "employee_id", "left").select(*out.columns, items)
    return out
