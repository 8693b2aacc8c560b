"""Reconciliation, data-quality and security audits over sources, staging and targets.

Every audit is a grouped aggregate or a keyed join. Counts per key are
aggregated before any join, with map-side partial aggregation, so a hot key
(the staffing-pool manager, the headquarters site) costs one row per input
partition in the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions import contains_ci, guid_text, is_rejected_phone, text_key
from rostermill.operators.ordered import preceding_max
from rostermill.operators.relational import to_rows, with_exists_flag
from rostermill.operators.skew import hot_keys, salted_join, task_count
from rostermill.plans.staging import CONTRACTOR_WORD, PHONE_COLUMNS, is_active, staging_rule
from rostermill.sources.directory import current_objects, staff_account_rule

# Hire-date placeholder the legacy system stores for "unknown".
PLACEHOLDER_DATE = "1900-01-01"


def _count(name: str = "row_count"):
    return F.count(F.lit(1)).alias(name)


def migration_funnel(legacy: DataFrame, staged: DataFrame, core: DataFrame,
                     loaded: DataFrame) -> DataFrame:
    """Row counts from legacy records to loaded employees, step by step."""
    active = is_active("status")
    with_ext = active & F.col("external_id").isNotNull()
    kept = with_ext & F.col("title").isNotNull() & ~contains_ci("title", CONTRACTOR_WORD)
    legacy_counts = legacy.agg(
        _count("legacy"),
        F.count(F.when(active, 1)).alias("active"),
        F.count(F.when(with_ext, 1)).alias("with_external_id"),
        F.count(F.when(kept, 1)).alias("not_contractor"),
    )
    staged_counts = staged.agg(_count("staged"),
                               F.count(F.when(F.col("object_guid").isNotNull(), 1)).alias("with_account"))
    steps = [("legacy", legacy_counts), ("active", legacy_counts),
             ("with_external_id", legacy_counts), ("not_contractor", legacy_counts),
             ("staged", staged_counts), ("with_account", staged_counts),
             ("core", core.agg(_count("core"))), ("loaded", loaded.agg(_count("loaded")))]
    parts = [df.select(F.lit(step).alias("step"), F.lit(i).cast("int").alias("step_order"),
                       F.col(step).cast("bigint").alias("row_count"))
             for i, (step, df) in enumerate(steps, start=1)]
    return reduce(DataFrame.unionByName, parts)


def headcount_by_department(department: DataFrame, employee: DataFrame) -> DataFrame:
    """Employees per loaded department, 0 included."""
    counts = employee.groupBy(F.col("department_id").alias("__dept")).agg(_count("__n"))
    joined = department.join(counts, department["department_id"] == counts["__dept"], "left")
    return joined.select("department_id", "department_number", "department_name",
                         F.coalesce("__n", F.lit(0)).cast("bigint").alias("employee_count"))


def headcount_by_site(employee: DataFrame, location: DataFrame) -> DataFrame:
    """Employees per site id (NULL included), with the site's name and city where it exists."""
    counts = employee.groupBy("location_id").agg(_count("employee_count"))
    loc = location.select(F.col("location_id").alias("__loc"), "location_name", "city")
    joined = counts.join(loc, counts["location_id"] == loc["__loc"], "left")
    return joined.select("location_id", "location_name", "city", "employee_count")


def direct_report_counts(legacy: DataFrame) -> DataFrame:
    """Per named manager id: records naming it, how many are active, and whether it exists."""
    counts = (legacy.where(F.col("manager_id").isNotNull())
              .groupBy("manager_id")
              .agg(_count("report_count"),
                   F.count(F.when(is_active("status"), 1)).alias("active_count")))
    flagged = with_exists_flag(counts, legacy, "manager_id", "manager_exists", other_on="id")
    return flagged.select("manager_id", "report_count", "active_count", "manager_exists")


def title_spellings(legacy: DataFrame) -> DataFrame:
    """Every stored title spelling with its comparison key, row count and whether it wins."""
    spellings = (legacy.where(F.col("title").isNotNull())
                 .groupBy("title").agg(_count()).withColumn("title_key", text_key("title")))
    winners = spellings.groupBy(F.col("title_key").alias("__key")).agg(F.min("title").alias("__won"))
    joined = spellings.join(winners, spellings["title_key"] == winners["__key"])
    return joined.select("title", "title_key", "row_count",
                         (F.col("title") == F.col("__won")).cast("int").alias("chosen"))


def answer_question_coverage(answer: DataFrame, question: DataFrame) -> DataFrame:
    """Per answered question id: answers, answering employees, empty answers, and its text."""
    counts = answer.groupBy("question_id").agg(
        _count("answer_count"),
        F.count_distinct("employee_id").alias("employee_count"),
        F.count(F.when(F.trim("answer") == "", 1)).alias("empty_count"))
    qst = question.select(F.col("question_id").alias("__qid"), "question_text")
    joined = counts.join(qst, counts["question_id"] == qst["__qid"], "left")
    return joined.select("question_id", "question_text", "answer_count", "employee_count",
                         "empty_count")


def contact_type_breakdown(contact: DataFrame, contact_type: DataFrame) -> DataFrame:
    """Per contact type id: rows, distinct employees, blank numbers, and the role label."""
    counts = contact.groupBy("contact_type_id").agg(
        _count("contact_count"),
        F.count_distinct("employee_id").alias("employee_count"),
        F.count(F.when(F.col("contact").isNull() | (F.trim("contact") == ""), 1)).alias("blank_count"))
    typ = contact_type.select(F.col("contact_type_id").alias("__type"), "contact_type")
    joined = counts.join(typ, counts["contact_type_id"] == typ["__type"], "left")
    return joined.select("contact_type_id", "contact_type", "contact_count", "employee_count",
                         "blank_count")


def employee_lookup(employee: DataFrame, name: str) -> DataFrame:
    """Loaded employees whose last name equals ``name`` ignoring case and trailing spaces."""
    return (employee.where(text_key("last_name") == text_key(F.lit(name)))
            .select("employee_id", "first_name", "last_name", "mail", "department_id"))


def same_person_key() -> Column:
    """Trimmed, lower-cased names and the hire date; NULL where one is missing or the date is a placeholder."""
    known = (F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("anniversary").isNotNull()
             & (F.to_date("anniversary") != F.lit(PLACEHOLDER_DATE).cast("date")))
    return F.when(known, F.struct(F.lower(F.trim("first_name")), F.lower(F.trim("last_name")), F.col("anniversary")))


def duplicate_person_candidates(legacy: DataFrame) -> DataFrame:
    """Pairs of legacy records with the same trimmed, lower-cased names and the same real hire date."""
    keyed = legacy.select(same_person_key().alias("key"), "id", "external_id").where("key IS NOT NULL")
    a, b = [keyed.select(F.col("key").alias(f"key_{n}"), F.col("id").alias(f"id_{n}"),
                         F.col("external_id").alias(f"external_id_{n}")) for n in "ab"]
    pairs = a.join(b, (F.col("key_a") == F.col("key_b")) & (F.col("id_a") < F.col("id_b")))
    return pairs.select("id_a", "id_b", "external_id_a", "external_id_b")


def directory_filter_funnel(export: DataFrame, base_dn: str) -> DataFrame:
    """Directory export rows counted by the first reason they are, or are not, a staff account."""
    copies = export.groupBy(*export.columns).agg(_count("__copies"))
    latest = export.groupBy(F.col("object_guid").alias("__guid")) \
        .agg(F.max("when_changed").alias("__latest"))
    rows = copies.join(latest, copies["object_guid"] == latest["__guid"])
    reason = F.when(F.col("when_changed") < F.col("__latest"), F.lit("old_version"))
    for name, test in staff_account_rule(base_dn):
        reason = reason.when(~F.coalesce(test, F.lit(False)), F.lit(name))
    reason = reason.otherwise(F.lit("kept"))
    distinct_rows = rows.select(reason.alias("reason"), F.lit(1).cast("bigint").alias("n"))
    repeats = rows.where(F.col("__copies") > 1).select(
        F.lit("repeat").alias("reason"), (F.col("__copies") - 1).cast("bigint").alias("n"))
    return distinct_rows.unionByName(repeats).groupBy("reason").agg(
        F.sum("n").cast("bigint").alias("row_count"))


def repeated_answers(answer: DataFrame) -> DataFrame:
    """(employee, question) pairs answered in more than one row, with distinct answer texts."""
    return (answer.groupBy("employee_id", "question_id")
            .agg(_count("answer_rows"), F.count_distinct("answer").alias("distinct_answers"))
            .where(F.col("answer_rows") >= 2))


def orphan_children(employee: DataFrame, children: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Child rows whose employee id is NULL or names no loaded employee.

    ``children`` maps table name -> (table, its own key column).
    """
    ids = employee.select(F.col("employee_id").alias("__loaded"))
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "employee_id") for name, (df, key) in children.items()])
    return salted_join(rows, "employee_id", ids, "__loaded", "left", hot=[], tasks=task_count(rows, ids)) \
        .where("__loaded IS NULL").select(*rows.columns)


def unresolved_managers(employee: DataFrame, staged: DataFrame, legacy: DataFrame) -> DataFrame:
    """Loaded employees whose legacy manager did not become a loaded manager, with the reason."""
    tasks = task_count(employee, staged)
    ids = employee.select(F.col("employee_id").alias("__loaded"))
    unresolved = salted_join(employee.select("employee_id", "manager_id"), "manager_id", ids, "__loaded", "left", tasks=tasks) \
        .where("__loaded IS NULL")
    managed = staged.where(F.col("old_manager_id").isNotNull()).select(F.col("employee_id").alias("__stg"), "old_manager_id")
    rows = salted_join(unresolved, "employee_id", managed, "__stg", hot=[], tasks=tasks)
    known = legacy.select(F.col("id").alias("__legacy")).distinct()
    found = salted_join(rows, "old_manager_id", known, "__legacy", "left", hot=hot_keys(managed, "old_manager_id"),
                        tasks=task_count(employee, legacy))
    reason = (F.when(F.col("manager_id").isNotNull(), "not_loaded")
              .when(F.col("__legacy").isNotNull(), "not_staged").otherwise("unknown"))
    return found.select("employee_id", "old_manager_id", reason.alias("reason"))


def department_name_conflicts(department: DataFrame) -> DataFrame:
    """Legacy department numbers carrying two or more distinct names (text keys, NULLs skipped)."""
    return (department.where(F.col("number").isNotNull() & F.col("name").isNotNull())
            .groupBy(F.col("number").alias("department_number"))
            .agg(F.count_distinct(text_key("name")).alias("name_count"))
            .where(F.col("name_count") >= 2))


def duplicate_external_ids(legacy: DataFrame, export: DataFrame) -> DataFrame:
    """External ids linking to several legacy records or several directory objects."""
    leg = (legacy.where(F.col("external_id").isNotNull())
           .groupBy(text_key("external_id").alias("external_key")).agg(_count("legacy_rows")))
    obj = (export.where(F.col("external_id").isNotNull())
           .groupBy(text_key("external_id").alias("external_key"))
           .agg(F.count_distinct("object_guid").alias("directory_objects")))
    both = leg.join(obj, "external_key", "full")
    return (both.select("external_key",
                        F.coalesce("legacy_rows", F.lit(0)).cast("bigint").alias("legacy_rows"),
                        F.coalesce("directory_objects", F.lit(0)).cast("bigint").alias("directory_objects"))
            .where((F.col("legacy_rows") > 1) | (F.col("directory_objects") > 1)))


def shared_phone_numbers(contact: DataFrame) -> DataFrame:
    """Contact values held by two or more distinct employees."""
    return (contact.where(F.col("contact").isNotNull()).groupBy("contact")
            .agg(F.count_distinct("employee_id").alias("employee_count"), _count("contact_rows"))
            .where(F.col("employee_count") >= 2))


def contact_coverage_gaps(employee: DataFrame, contact: DataFrame) -> DataFrame:
    """Employees lacking a primary phone or any escalation number."""
    per = contact.groupBy(F.col("employee_id").alias("__emp")).agg(
        F.max((F.col("contact_type_id") == 1).cast("int")).alias("__primary"),
        F.max((F.col("contact_type_id") == 2).cast("int")).alias("__mobile"),
        F.count(F.when(F.col("contact_type_id").isin(3, 4, 5), 1)).alias("__esc"))
    joined = employee.select("employee_id").join(per, F.col("employee_id") == per["__emp"], "left")
    out = joined.select(
        "employee_id",
        F.coalesce("__primary", F.lit(0)).cast("int").alias("has_primary"),
        F.coalesce("__mobile", F.lit(0)).cast("int").alias("has_mobile"),
        F.coalesce("__esc", F.lit(0)).cast("bigint").alias("escalation_count"))
    return out.where((F.col("has_primary") == 0) | (F.col("escalation_count") == 0))


_SITE_COLUMNS = ["facility", "address1", "address2", "city", "state", "zip", "main_phone"]


def location_data_quality(legacy: DataFrame, location: DataFrame) -> DataFrame:
    """Sites used by active staff that are missing, and NULLs the site table cannot hold."""
    used = (legacy.where(is_active("status") & F.col("loc_id").isNotNull())
            .select(F.col("loc_id").alias("location_id")).distinct())
    missing = (used.join(location.select(F.col("id").alias("location_id")), "location_id", "left_anti")
               .select("location_id", F.lit("missing_site").alias("issue"),
                       F.lit(None).cast("string").alias("column_name")))
    sites = location.join(used, location["id"] == used["location_id"], "left_semi")
    cells = to_rows(sites.select("id", *[F.col(c).isNull().alias(c) for c in _SITE_COLUMNS]),
                    ["id"], {c: c for c in _SITE_COLUMNS}, "column_name", "__null")
    nulls = cells.where(F.col("__null")).select(
        F.col("id").alias("location_id"), F.lit("null_value").alias("issue"), "column_name")
    return missing.unionByName(nulls)


def terminated_with_enabled_account(legacy: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legacy people not active (NULL status included) who still hold an enabled staff account."""
    gone = legacy.where(~is_active("status") & F.col("external_id").isNotNull())
    acct = accounts.where(F.col("external_id").isNotNull()) \
        .select(text_key("external_id").alias("__key"), "username", "object_guid")
    joined = gone.join(acct, text_key(gone["external_id"]) == acct["__key"])
    return joined.select(F.col("id").alias("old_id"), "status", "external_id", "username",
                         "object_guid")


def accounts_without_employee(legacy: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enabled staff accounts that no legacy record claims (NULL external id included)."""
    claimed = legacy.where(F.col("external_id").isNotNull()) \
        .select(text_key("external_id").alias("__key")).distinct()
    keyed = accounts.withColumn("__key", text_key("external_id"))
    return keyed.join(claimed, "__key", "left_anti").select("object_guid", "username", "external_id")


def employees_without_account(legacy: DataFrame, accounts: DataFrame, export: DataFrame) -> DataFrame:
    """Legacy employees passing every staging rule but with no enabled staff account."""
    kept = staging_rule(legacy).withColumn("__key", text_key("external_id"))
    acct = accounts.where(F.col("external_id").isNotNull()) \
        .select(text_key("external_id").alias("__key")).distinct()
    lonely = kept.join(acct, "__key", "left_anti")
    objects = export.where(F.col("external_id").isNotNull()) \
        .select(text_key("external_id").alias("__obj_key"))
    flagged = with_exists_flag(lonely, objects, "__key", "any_object", other_on="__obj_key")
    return flagged.select(F.col("id").alias("old_id"), "external_id", "any_object")


def username_collisions(accounts: DataFrame) -> DataFrame:
    """Lower-case logins held by two or more current enabled staff accounts."""
    return (accounts.groupBy("username").agg(F.count_distinct("object_guid").alias("account_count"))
            .where(F.col("account_count") >= 2))


def name_mismatches(staged: DataFrame, export: DataFrame) -> DataFrame:
    """Staged employees whose cleaned names differ from the current directory object's names."""
    current = current_objects(export).select(guid_text("object_guid").alias("__guid"),
                                             "given_name", "surname")
    emp = staged.where(F.col("object_guid").isNotNull())
    joined = emp.join(current, emp["object_guid"] == current["__guid"])

    def norm(c):
        return F.lower(F.trim(F.col(c)))

    differs = ~norm("first_name").eqNullSafe(norm("given_name")) | \
        ~norm("last_name").eqNullSafe(norm("surname"))
    return joined.where(differs).select("employee_id", "first_name", "last_name", "given_name",
                                        "surname")


def rejected_phones(legacy: DataFrame) -> DataFrame:
    """Raw phone values of kept legacy rows that cannot become a number."""
    kept = staging_rule(legacy)
    cells = to_rows(kept, ["id"], {c: c for c in PHONE_COLUMNS}, "column_name", "raw_value")
    return cells.where(is_rejected_phone("raw_value")) \
        .select(F.col("id").alias("old_id"), "column_name", "raw_value")


def answers_wide_to_long(answer_wide: DataFrame) -> DataFrame:
    """One row per answer of the two-answer table, tagged with its slot."""
    slots = F.array(
        F.struct(F.lit(1).alias("question_number"), F.col("question1_id").alias("question_id"),
                 F.col("answer1").alias("answer")),
        F.struct(F.lit(2).alias("question_number"), F.col("question2_id").alias("question_id"),
                 F.col("answer2").alias("answer")),
    )
    return (answer_wide.select(F.col("employee_answer_id").alias("source_answer_id"), "employee_id",
                               F.explode(slots).alias("__s"))
            .select("source_answer_id", "__s.question_number", "employee_id", "__s.question_id",
                    "__s.answer"))


# Question ids that get their own column in the wide answer view.
KNOWN_QUESTIONS = range(1, 9)


def answers_long_to_wide(answer: DataFrame) -> DataFrame:
    """One row per employee with the latest answer (highest answer id) to each known question."""
    cols = [F.max(F.when(F.col("question_id") == q, F.struct("employee_answer_id", "answer")))
            .getField("answer").alias(f"answer_q{q}") for q in KNOWN_QUESTIONS]
    return answer.groupBy("employee_id").agg(*cols)


def hires_by_year_and_site(employee: DataFrame, entry: DataFrame, location: DataFrame) -> DataFrame:
    """Loaded employees per site and hire year, from their type-1 entries.

    The hire year is NULL when the hire date is missing or holds the
    1900-01-01 placeholder; employees without a site count under a NULL site.
    """
    hires = entry.where(F.col("entry_type") == 1).select(
        F.col("employee_id").alias("__emp"),
        F.when(F.to_date("entry_date") != F.lit(PLACEHOLDER_DATE).cast("date"),
               F.year("entry_date")).alias("hire_year"))
    counted = (employee.join(hires, employee["employee_id"] == hires["__emp"], "left")
               .groupBy("location_id", "hire_year").agg(_count("employee_count")))
    loc = location.select(F.col("location_id").alias("__loc"), "location_name")
    joined = counted.join(loc, counted["location_id"] == loc["__loc"], "left")
    return joined.select("location_id", "location_name", F.col("hire_year").cast("int"),
                         "employee_count")


def late_edits(feeds: dict[str, DataFrame]) -> DataFrame:
    """Edits delivered out of order: submitted earlier than an edit with a lower change id.

    ``feeds`` maps a feed name (``contact``, ``answer``) to its change table.
    Per late edit: the latest submission time among lower change ids and how
    many seconds earlier this edit was submitted.
    """
    parts = []
    for feed, changes in feeds.items():
        stamped = changes.select("change_id", "submitted_at").distinct()
        with_before = preceding_max(stamped, "change_id", "submitted_at", "latest_before")
        parts.append(with_before.where(F.col("submitted_at") < F.col("latest_before")).select(
            F.lit(feed).alias("feed"), "change_id", "submitted_at", "latest_before",
            ((F.unix_micros(F.col("latest_before").cast("timestamp"))
              - F.unix_micros(F.col("submitted_at").cast("timestamp"))).cast("double")
             / F.lit(1_000_000.0)).alias("seconds_early")))
    return reduce(DataFrame.unionByName, parts)
