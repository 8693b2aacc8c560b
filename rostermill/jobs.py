"""Runnable jobs: each takes a session and the folder of source tables and returns a DataFrame.

A folder holds the source tables as ``<name>.parquet``. Jobs that need the
loaded targets first run the migration (and, where stated, the location
backfill and the batches of contact and answer edits) into Parquet folders
under the session's work folder; within one session each step runs once per
source folder and later jobs read its output.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.plans import audits, history, maintenance, masking, org, people, profiling, provisioning, reports, sampling
from rostermill.plans.matching import account_suggestions
from rostermill.plans.migration import EMPLOYEE_IDS, SUMMARY, TARGET_SPECS, migrate, reset_targets, validate_targets
from rostermill.plans.staging import Staging
from rostermill.plans.maintenance import ANSWER_EDITS, CONTACT_EDITS
from rostermill.session import materialize, work_root
from rostermill.sources import schemas
from rostermill.sources.directory import STAFF_CONTAINER, directory_accounts
from rostermill.sources.legacy import Sources
from rostermill.sources.folders import files_state, new_name, write_tables
from rostermill.sources.tables import stage
from rostermill.streaming.batches import Batches, file_stream
from rostermill.streaming.directory import DirectoryStateStream
from rostermill.streaming.edits import EditStream
from rostermill.streaming.employees import INCREMENTAL_COLUMNS, IncrementalEmployeeLoad

# Parameters the jobs use when none is given.
DEFAULT_EMPLOYEE_ID = 1
DEFAULT_SAMPLE_SEED = 42
STAFFING_POOL_MANAGER = 1000001


def _slug(folder: str) -> str:
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", folder.rstrip("/").split("/")[-1])
    return f"{tail}-{hashlib.sha1(folder.encode()).hexdigest()[:10]}"


class MigrationRun:
    """The migration of one source folder and the maintenance steps that follow it.

    Targets are written under ``root``, the tables of later steps to a folder of this run beside them.
    """

    def __init__(self, spark: SparkSession, source_dir: str, base_dn: str = STAFF_CONTAINER,
                 root: str | None = None):
        self.spark = spark
        self.state = ""
        self.sources = Sources(spark, source_dir)
        self.staging = Staging(self.sources, base_dn)
        self.root = root or f"{work_root(spark)}/{_slug(source_dir)}"
        self.steps = f"{self.root}/steps/{new_name()}"

    @property
    def targets(self) -> str:
        return f"{self.root}/targets"

    @cached_property
    def migrated(self) -> dict[str, DataFrame]:
        """Targets written by the migration."""
        return migrate(self.staging, self.targets)

    @cached_property
    def backfilled(self) -> dict[str, DataFrame]:
        """Employee table after the location backfill, and the conflicts it found."""
        crosswalk = maintenance.location_crosswalk(
            self.staging.employees, self.migrated["user_account"], self.staging.locations)
        employee, conflicts = maintenance.backfill_locations(self.migrated["employee"], crosswalk)
        return write_tables({"employee": employee, "backfill_conflicts": conflicts}, f"{self.steps}/backfill")

    @cached_property
    def contacts_saved(self) -> dict[str, DataFrame]:
        """Contact table after the batch of contact edits, and the rejected edits."""
        table, rejects = maintenance.save_contacts(self.migrated["contact"],
                                                   self.sources.contact_change)
        return write_tables({"contact": table, "contact_rejects": rejects}, f"{self.steps}/save_contacts")

    @cached_property
    def answers_saved(self) -> dict[str, DataFrame]:
        """Answer table after the batch of answer edits, and the rejected edits."""
        table, rejects = maintenance.save_answers(self.sources.employee_answer,
                                                  self.sources.answer_change)
        return write_tables({"answer": table, "answer_rejects": rejects}, f"{self.steps}/save_answers")

    def directory(self, only: DataFrame | None = None) -> DataFrame:
        """The staff directory over the backfilled employees and the edited contacts; ``only`` holds employee ids."""
        m = self.migrated
        return reports.employee_directory(
            self.backfilled["employee"], m["title"], m["department"], m["alias"],
            self.contacts_saved["contact"], m["user_account"], m["entry"],
            self.sources.organization, self.sources.employee_answer_wide, m["location"], only)

    def directory_by_phone(self, value: str) -> DataFrame:
        """Directory rows with the phone number ``value``; the search starts from the contacts."""
        return reports.directory_by_phone(self.directory(reports.holders(self.contacts_saved["contact"], value)), value)

    def batches(self, stream: str) -> Batches:
        """The output of a stream over this source folder, which later runs continue."""
        return Batches(self.spark, f"{self.root}/streams/{stream}")

    @cached_property
    def later_sources(self) -> Sources:
        """The sources with the later state of the HR records."""
        frames = {n: self.sources.table(n) for n in ("legacy_location", "legacy_department", "directory_export", "organization")}
        later = maintenance.replace_rows(self.sources.legacy_employee, self.sources.table("legacy_employee_update"), "id")
        return Sources(self.spark, legacy_employee=later, **frames)

    @cached_property
    def chain(self) -> DataFrame:
        return org.reporting_chain(self.sources.legacy_employee)


_RUNS: dict[tuple[str, str], MigrationRun] = {}


def run_for(spark: SparkSession, source_dir: str, fresh: bool = False) -> MigrationRun:
    """The migration run of ``source_dir`` in this session.

    It is reused only while the source files are the same. Changed files start
    a new run with its own tables and streams; ``fresh`` runs again in any case.
    """
    app, state = spark.sparkContext.applicationId, files_state(spark, source_dir)
    run = _RUNS.get((app, source_dir))
    if fresh or run is None or run.state != state:
        run = _RUNS[app, source_dir] = MigrationRun(
            spark, source_dir, root=f"{work_root(spark)}/{_slug(source_dir)}-{state}")
        run.state = state
    return run


# Sources and staging -------------------------------------------------------

def directory_accounts_job(spark, source_dir):
    """Current enabled staff accounts from the directory export."""
    return directory_accounts(Sources(spark, source_dir).directory_export)


def stage_locations_job(spark, source_dir):
    """Sites used by active staff, with new location ids."""
    return run_for(spark, source_dir).staging.locations


def stage_employees_job(spark, source_dir):
    """Staged employees with cleaned fields, accounts and new employee ids."""
    return run_for(spark, source_dir).staging.employees


def stage_titles_job(spark, source_dir):
    """Title dimension of the staged employees."""
    return run_for(spark, source_dir).staging.titles


def stage_departments_job(spark, source_dir):
    """Department dimension of the staged employees with an account."""
    return run_for(spark, source_dir).staging.departments


def stage_contacts_job(spark, source_dir):
    """One contact per valid phone of each staged employee."""
    return run_for(spark, source_dir).staging.contacts


def stage_entries_job(spark, source_dir):
    """One hire entry per staged employee."""
    return run_for(spark, source_dir).staging.entries


def stage_users_job(spark, source_dir):
    """User accounts of the staged employees that have a login."""
    return run_for(spark, source_dir).staging.users


def stage_aliases_job(spark, source_dir):
    """Aliases of the staged employees, by legacy id."""
    return run_for(spark, source_dir).staging.aliases


def stage_managers_job(spark, source_dir):
    """Staged employees that some staged employee reports to."""
    return run_for(spark, source_dir).staging.managers


def employee_core_job(spark, source_dir):
    """Normalized employee rows the migration would load."""
    return run_for(spark, source_dir).staging.core


def staging_preview_job(spark, source_dir):
    """Wide profile of each employee to load, resolved against staging."""
    s = run_for(spark, source_dir).staging
    return reports.staging_preview(s.core, s.employees, s.titles, s.departments, s.aliases,
                                   s.contacts, s.users, s.entries)


def validate_targets_job(spark, source_dir):
    """Constraint report for the rows the migration would write."""
    return validate_targets(run_for(spark, source_dir).staging)


def migrate_job(spark, source_dir):
    """Run the migration; rows written and rejected per target table."""
    return run_for(spark, source_dir, fresh=True).migrated[SUMMARY]


# Maintenance ---------------------------------------------------------------

def location_crosswalk_job(spark, source_dir):
    """Each staged employee's loaded id paired with its new site id."""
    r = run_for(spark, source_dir)
    return maintenance.location_crosswalk(r.staging.employees, r.migrated["user_account"],
                                          r.staging.locations)


def backfill_locations_job(spark, source_dir):
    """Employee table after the update-only location merge."""
    return run_for(spark, source_dir).backfilled["employee"]


def save_contacts_job(spark, source_dir):
    """Contact table after the batch of contact edits."""
    return run_for(spark, source_dir).contacts_saved["contact"]


def save_answers_job(spark, source_dir):
    """Answer table after the batch of answer edits."""
    return run_for(spark, source_dir).answers_saved["answer"]


def directory_refresh_job(spark, source_dir):
    """Migrate, backfill, apply contact edits, then publish the directory as a table."""
    r = MigrationRun(spark, source_dir)
    return write_tables({"published_directory": r.directory()}, r.steps)["published_directory"]


def reset_targets_job(spark, source_dir):
    """Empty the migration's target tables for a fresh start; rows of each before and after."""
    r = run_for(spark, source_dir)
    return reset_targets(spark, r.targets, r.migrated)


def employee_sync_job(spark, source_dir):
    """Bring the targets up to date with later HR records, keeping every employee id already issued."""
    r = run_for(spark, source_dir)
    later = Staging(r.later_sources, r.staging.base_dn, issued=r.migrated[EMPLOYEE_IDS])
    return reports.employee_overview(migrate(later, r.targets, with_locations=True))


def directory_refresh_history_job(spark, source_dir):
    """Publish the directory before and after later HR records, and report who joined, left or changed."""
    r = run_for(spark, source_dir)
    refreshes = history.DirectoryHistory(f"{r.root}/published_directory")
    for number, sources in enumerate([r.sources, r.later_sources], 1):
        if not refreshes.has(spark, number):
            tables = migrate(Staging(sources, r.staging.base_dn), f"{r.steps}/refresh-{number}", with_locations=True)
            refreshes.keep(number, reports.employee_directory(
                *[tables[n] for n in ("employee", "title", "department", "alias", "contact", "user_account", "entry")],
                r.sources.organization, r.sources.employee_answer_wide.limit(0), tables["location"]))
    return history.directory_changes(refreshes.read(spark, 1), refreshes.read(spark, 2))


def contact_history_job(spark, source_dir):
    """Every version of each contact with the time it applied, written as a table."""
    r = run_for(spark, source_dir)
    versions = maintenance.contact_history(r.migrated["contact"], r.sources.contact_change)
    return stage(versions, f"{r.root}/contact_history")


def backfill_managers_job(spark, source_dir):
    """Next loaded manager up the line for employees whose own one was not loaded; writes the new employee table."""
    r = run_for(spark, source_dir)
    employee = r.migrated["employee"]
    filled = materialize(org.fill_managers(employee, r.staging.employees, r.sources.legacy_employee))
    stage(filled.select(*employee.columns), f"{r.root}/employee_with_managers")
    return filled.select("employee_id", "manager_id", "levels_up")


def masked_copy_job(spark, source_dir, secret: str | None = None):
    """Copy of all targets with invented personal data; without a ``secret`` each copy is made with a new one."""
    r = run_for(spark, source_dir)
    tables = {name: r.migrated[name] for name in TARGET_SPECS} | {"employee": r.backfilled["employee"]}
    copy = write_tables(masking.mask_tables(tables, secret or secrets.token_hex(32)), f"{r.root}/masked/{new_name()}")
    logins = copy["user_account"].select("employee_id", "username", "object_guid")
    return copy["employee"].join(logins, "employee_id", "left").select(
        "employee_id", "first_name", "last_name", "mail", "username", "object_guid", "organization_id", "title_id",
        "department_id", "manager_id", "location_id")


def account_provisioning_job(spark, source_dir):
    """Directory accounts to create, enable or disable after the latest HR records, written as a worklist."""
    r = run_for(spark, source_dir)
    return stage(provisioning.account_worklist(r.later_sources.legacy_employee, r.sources.directory_export),
                 f"{r.root}/account_worklist")


# Reports -------------------------------------------------------------------

def employee_directory_job(spark, source_dir):
    """The staff directory over backfilled employees and edited contacts."""
    return run_for(spark, source_dir).directory()


def directory_by_phone_job(spark, source_dir, value: str | None = None):
    """Directory rows holding ``value`` in any phone column (default: the first primary phone)."""
    r = run_for(spark, source_dir)
    if value is None:
        listed = (r.migrated["employee"].join(r.migrated["title"], "title_id", "left_semi")
                  .join(r.migrated["department"], "department_id", "left_semi"))
        first = (r.contacts_saved["contact"].where("contact_type_id = 1 AND contact IS NOT NULL")
                 .join(listed, "employee_id", "left_semi")
                 .agg(F.min(F.struct("employee_id", "contact"))["contact"].alias("phone")).first())
        value = first["phone"] or ""
    return r.directory_by_phone(value)


def blank_contact_audit_job(spark, source_dir):
    """Directory rows with an empty phone number in any role."""
    return run_for(spark, source_dir).directory_by_phone("").select("employee_id", *reports.PHONE_COLUMNS)


def department_list_job(spark, source_dir):
    """Loaded departments."""
    return reports.department_list(run_for(spark, source_dir).migrated["department"])


def lookup_catalog_job(spark, source_dir):
    """Contact types, organizations and questions in one numbered list."""
    r = run_for(spark, source_dir)
    return reports.lookup_catalog(r.staging.contact_types, r.sources.organization, r.sources.question)


def employee_contacts_job(spark, source_dir, employee_id: int = DEFAULT_EMPLOYEE_ID):
    """One employee's contacts with role labels."""
    r = run_for(spark, source_dir)
    return reports.employee_contacts(r.migrated["employee"], r.contacts_saved["contact"],
                                     r.migrated["contact_type"], employee_id)


def employee_contacts_full_job(spark, source_dir):
    """Employees and contacts fully matched, unknown contact types kept."""
    r = run_for(spark, source_dir)
    return reports.employee_contacts_full(r.backfilled["employee"], r.contacts_saved["contact"],
                                          r.migrated["contact_type"])


def employee_contacts_typed_job(spark, source_dir):
    """Employees and typed contacts fully matched, unknown types dropped."""
    r = run_for(spark, source_dir)
    return reports.employee_contacts_typed(r.backfilled["employee"], r.contacts_saved["contact"],
                                           r.migrated["contact_type"])


def employee_answers_job(spark, source_dir):
    """Answers of loaded employees, after the answer edits, with question text."""
    r = run_for(spark, source_dir)
    return reports.employee_answers(r.migrated["employee"], r.answers_saved["answer"],
                                    r.sources.question)


def employee_profiles_job(spark, source_dir):
    """One nested document per loaded employee, written for profile pages and search."""
    r = run_for(spark, source_dir)
    m = r.migrated
    profiles = reports.employee_profiles(
        r.backfilled["employee"], m["title"], m["department"], m["location"], m["alias"], r.contacts_saved["contact"],
        m["contact_type"], r.answers_saved["answer"], r.sources.question)
    return write_tables({"profiles": profiles}, f"{r.steps}/{new_name('profiles')}")["profiles"]


# Audits --------------------------------------------------------------------

def migration_funnel_job(spark, source_dir):
    """Row counts from legacy records to loaded employees, step by step."""
    r = run_for(spark, source_dir)
    return audits.migration_funnel(r.sources.legacy_employee, r.staging.employees, r.staging.core,
                                   r.migrated["employee"])


def headcount_by_department_job(spark, source_dir):
    """Loaded employees per loaded department."""
    r = run_for(spark, source_dir)
    return audits.headcount_by_department(r.migrated["department"], r.migrated["employee"])


def headcount_by_site_job(spark, source_dir):
    """Loaded employees per site after the location backfill."""
    r = run_for(spark, source_dir)
    return audits.headcount_by_site(r.backfilled["employee"], r.migrated["location"])


def direct_report_counts_job(spark, source_dir):
    """Legacy span of control per named manager id."""
    return audits.direct_report_counts(Sources(spark, source_dir).legacy_employee)


def title_spellings_job(spark, source_dir):
    """Stored title spellings, their grouping key and the winning spelling."""
    return audits.title_spellings(Sources(spark, source_dir).legacy_employee)


def answer_question_coverage_job(spark, source_dir):
    """Answers, answering employees and empty answers per question id."""
    s = Sources(spark, source_dir)
    return audits.answer_question_coverage(s.employee_answer, s.question)


def contact_type_breakdown_job(spark, source_dir):
    """Contacts per role after the contact edits."""
    r = run_for(spark, source_dir)
    return audits.contact_type_breakdown(r.contacts_saved["contact"], r.migrated["contact_type"])


def employee_lookup_job(spark, source_dir, name: str | None = None):
    """Loaded employees by last name (default: the last name of employee 1)."""
    employee = run_for(spark, source_dir).migrated["employee"]
    if name is None:
        first = employee.where(F.col("employee_id") == DEFAULT_EMPLOYEE_ID).select("last_name").first()
        name = first["last_name"] if first and first["last_name"] is not None else ""
    return audits.employee_lookup(employee, name)


def duplicate_person_candidates_job(spark, source_dir):
    """Pairs of legacy records with the same names and hire date."""
    return audits.duplicate_person_candidates(Sources(spark, source_dir).legacy_employee)


def person_groups_job(spark, source_dir):
    """Every legacy record with the id of its person, re-hires and double entries together."""
    return people.person_groups(Sources(spark, source_dir).legacy_employee)


def merge_person_records_job(spark, source_dir):
    """One legacy record per person, written as a source table that a migration can read, with the list of merged ids."""
    merged, gone = people.merge_records(Sources(spark, source_dir).legacy_employee)
    folder = f"{work_root(spark)}/{_slug(source_dir)}-merged/{new_name()}"
    return write_tables({"legacy_employee.parquet": merged, "merged_ids": gone}, folder)["legacy_employee.parquet"]


def source_profile_job(spark, source_dir):
    """Profile of every column of the migration's source tables."""
    sources = Sources(spark, source_dir)
    return profiling.profile_columns({name: sources.table(name) for name in (
        "legacy_employee", "legacy_location", "legacy_department", "directory_export")})


def qa_sample_per_department_job(spark, source_dir, seed: int = DEFAULT_SAMPLE_SEED):
    """Seeded sample of up to five loaded employees per department."""
    return sampling.qa_sample_per_department(run_for(spark, source_dir).migrated["employee"], seed)


def approx_distinct_people_by_site_job(spark, source_dir):
    """Estimated distinct people per legacy site."""
    return sampling.approx_distinct_people_by_site(Sources(spark, source_dir).legacy_employee)


def approx_heavy_managers_job(spark, source_dir):
    """Managers named by at least one percent of legacy records."""
    return sampling.approx_heavy_managers(Sources(spark, source_dir).legacy_employee)


def approx_answer_length_quantiles_job(spark, source_dir):
    """Approximate median and 90th percentile answer length per question."""
    return sampling.approx_answer_length_quantiles(Sources(spark, source_dir).employee_answer)


def directory_filter_funnel_job(spark, source_dir):
    """Directory export rows by the reason they are or are not staff accounts."""
    return audits.directory_filter_funnel(Sources(spark, source_dir).directory_export,
                                          STAFF_CONTAINER)


def repeated_answers_job(spark, source_dir):
    """Employees answering one question in several rows."""
    return audits.repeated_answers(Sources(spark, source_dir).employee_answer)


def orphan_children_job(spark, source_dir):
    """Loaded child rows whose employee id names no loaded employee."""
    m = run_for(spark, source_dir).migrated
    children = {"contact": (m["contact"], "contact_id"), "entry": (m["entry"], "entry_id"),
                "user_account": (m["user_account"], "user_id"), "alias": (m["alias"], "alias_id")}
    return audits.orphan_children(m["employee"], children)


def unresolved_managers_job(spark, source_dir):
    """Loaded employees whose legacy manager did not become a loaded manager."""
    r = run_for(spark, source_dir)
    return audits.unresolved_managers(r.migrated["employee"], r.staging.employees,
                                      r.sources.legacy_employee)


def department_name_conflicts_job(spark, source_dir):
    """Legacy department numbers with several names."""
    return audits.department_name_conflicts(Sources(spark, source_dir).legacy_department)


def duplicate_external_ids_job(spark, source_dir):
    """External ids linking several legacy records or directory objects."""
    s = Sources(spark, source_dir)
    return audits.duplicate_external_ids(s.legacy_employee, s.directory_export)


def shared_phone_numbers_job(spark, source_dir):
    """Migrated phone numbers held by several employees."""
    return audits.shared_phone_numbers(run_for(spark, source_dir).migrated["contact"])


def contact_coverage_gaps_job(spark, source_dir):
    """Loaded employees without a primary phone or escalation number."""
    m = run_for(spark, source_dir).migrated
    return audits.contact_coverage_gaps(m["employee"], m["contact"])


def location_data_quality_job(spark, source_dir):
    """Missing sites and NULLs the site table cannot hold."""
    s = Sources(spark, source_dir)
    return audits.location_data_quality(s.legacy_employee, s.legacy_location)


def terminated_with_enabled_account_job(spark, source_dir):
    """Inactive legacy people who still hold an enabled account."""
    s = Sources(spark, source_dir)
    return audits.terminated_with_enabled_account(s.legacy_employee, directory_accounts(s.directory_export))


def accounts_without_employee_job(spark, source_dir):
    """Enabled staff accounts that no legacy record claims."""
    s = Sources(spark, source_dir)
    return audits.accounts_without_employee(s.legacy_employee, directory_accounts(s.directory_export))


def employees_without_account_job(spark, source_dir):
    """Employees passing the staging rules but without an enabled account."""
    s = Sources(spark, source_dir)
    return audits.employees_without_account(s.legacy_employee, directory_accounts(s.directory_export),
                                            s.directory_export)


def username_collisions_job(spark, source_dir):
    """Logins held by several current staff accounts."""
    return audits.username_collisions(directory_accounts(Sources(spark, source_dir).directory_export))


def name_mismatches_job(spark, source_dir):
    """Staged employees whose names differ from their directory object."""
    r = run_for(spark, source_dir)
    return audits.name_mismatches(r.staging.employees, r.sources.directory_export)


def rejected_phones_job(spark, source_dir):
    """Raw phone values of kept legacy rows that cannot become numbers."""
    return audits.rejected_phones(Sources(spark, source_dir).legacy_employee)


def answers_wide_to_long_job(spark, source_dir):
    """The two-answer table as one row per answer."""
    return audits.answers_wide_to_long(Sources(spark, source_dir).employee_answer_wide)


def answers_long_to_wide_job(spark, source_dir):
    """Latest answer per employee to each of the eight known questions."""
    return audits.answers_long_to_wide(Sources(spark, source_dir).employee_answer)


# Reporting lines -------------------------------------------------------------

def reporting_chain_job(spark, source_dir):
    """Every legacy record paired with each manager up its reporting line."""
    return run_for(spark, source_dir).chain


def org_depth_job(spark, source_dir):
    """Per legacy record: levels above it, top of its line and how the line ends."""
    r = run_for(spark, source_dir)
    return org.org_depth(r.sources.legacy_employee)


def total_headcount_under_job(spark, source_dir):
    """Per manager: all direct and indirect reports."""
    r = run_for(spark, source_dir)
    return org.total_headcount_under(r.sources.legacy_employee, r.chain)


def reporting_cycles_job(spark, source_dir):
    """Legacy records on reporting loops."""
    r = run_for(spark, source_dir)
    return org.reporting_cycles(r.sources.legacy_employee)


def team_members_under_job(spark, source_dir, manager_id: int = STAFFING_POOL_MANAGER):
    """Everyone in one manager's organization (default: the staffing-pool manager)."""
    return org.team_members_under(Sources(spark, source_dir).legacy_employee, manager_id)


# Streams ---------------------------------------------------------------------

def contact_change_stream_job(spark, source_dir, files_per_trigger: int | None = None):
    """Apply the contact edits read as a stream to the migrated contact table."""
    r = run_for(spark, source_dir)
    stream = EditStream(r.migrated["contact"], CONTACT_EDITS,
                        r.batches("contact_change_stream"), schemas.CONTACT_CHANGE)
    stream.run(file_stream(spark, source_dir, "contact_change", schemas.CONTACT_CHANGE,
                           files_per_trigger))
    stream.compact()
    return stream.current()


def answer_change_stream_job(spark, source_dir, files_per_trigger: int | None = None):
    """Apply the answer edits read as a stream to the answer table."""
    r = run_for(spark, source_dir)
    stream = EditStream(r.sources.employee_answer, ANSWER_EDITS,
                        r.batches("answer_change_stream"), schemas.ANSWER_CHANGE)
    stream.run(file_stream(spark, source_dir, "answer_change", schemas.ANSWER_CHANGE,
                           files_per_trigger))
    stream.compact()
    return stream.current()


def directory_change_stream_job(spark, source_dir, files_per_trigger: int | None = None):
    """Current state of every directory object from the export read as a stream of versions."""
    r = run_for(spark, source_dir)
    state = DirectoryStateStream(r.batches("directory_change_stream"))
    state.run(file_stream(spark, source_dir, "directory_export", schemas.DIRECTORY_EXPORT,
                          files_per_trigger))
    state.compact()
    return state.current()


def incremental_employee_load_job(spark, source_dir, files_per_trigger: int | None = None):
    """Stage legacy employee records as they arrive, continuing the employee ids."""
    r = run_for(spark, source_dir)
    load = IncrementalEmployeeLoad(r.sources.legacy_department, materialize(r.staging.accounts),
                                   r.batches("incremental_employee_load"))
    load.run(file_stream(spark, source_dir, "legacy_employee", schemas.LEGACY_EMPLOYEE,
                         files_per_trigger))
    load.compact()
    return load.staged().select(*INCREMENTAL_COLUMNS)


def account_match_learned_job(spark, source_dir):
    """Directory account suggestions for active legacy employees without a usable link."""
    s = Sources(spark, source_dir)
    return account_suggestions(s.legacy_employee, s.directory_export)


# Outputs of the jobs as reports ----------------------------------------------

def migration_rejects_job(spark, source_dir):
    """Target rows the migration refused: table, primary key, column and broken rule."""
    return run_for(spark, source_dir).migrated["migration_rejects"]


def backfill_conflicts_job(spark, source_dir):
    """Employees whose staged rows point at different sites, with each candidate location."""
    return run_for(spark, source_dir).backfilled["backfill_conflicts"]


def contact_edit_rejects_job(spark, source_dir):
    """Contact edits that were not applied, with the reason."""
    return run_for(spark, source_dir).contacts_saved["contact_rejects"]


def answer_edit_rejects_job(spark, source_dir):
    """Answer edits that were not applied, with the reason."""
    return run_for(spark, source_dir).answers_saved["answer_rejects"]


def hires_by_year_and_site_job(spark, source_dir):
    """Loaded employees per site and hire year, after the location backfill."""
    r = run_for(spark, source_dir)
    return audits.hires_by_year_and_site(r.backfilled["employee"], r.migrated["entry"],
                                         r.migrated["location"])


def late_edits_job(spark, source_dir):
    """Contact and answer edits delivered out of order, and by how much."""
    s = Sources(spark, source_dir)
    return audits.late_edits({"contact": s.contact_change, "answer": s.answer_change})
