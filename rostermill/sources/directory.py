"""Directory-service export: current object versions and enabled staff accounts.

The export holds one row per object version, repeated rows included. The
current version of an object is the one with the latest ``when_changed``.
Staff accounts are person/user objects directly under the staff container
whose "account disabled" flag bit (value 2) is clear.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.functions import flag_clear, guid_text
from rostermill.operators.relational import latest_per_key

# Container that holds staff accounts; objects in nested containers are not staff accounts.
STAFF_CONTAINER = "OU=People,DC=ad,DC=example,DC=org"
# Bit of the account flags word that marks a disabled account.
DISABLED_FLAG = 2


def current_objects(export: DataFrame) -> DataFrame:
    """One row per ``object_guid``: its version with the latest ``when_changed``.

    Exact repeats collapse; the promise that rows equal in (guid, time) are
    copies makes the choice unique.
    """
    return latest_per_key(export, "object_guid", ["when_changed"]).select(*export.columns)


def staff_account_rule(base_dn: str = STAFF_CONTAINER):
    """Column predicates, in order, that a current object must pass to be a staff account."""
    return [
        ("other_container", F.lower(F.col("parent_dn")) == F.lit(base_dn.lower())),
        ("not_person", F.lower(F.col("object_category")) == F.lit("person")),
        ("not_user", F.exists(F.col("object_class"), lambda x: F.lower(x) == F.lit("user"))),
        ("disabled", flag_clear("account_flags", DISABLED_FLAG)),
    ]


def staff_objects(export: DataFrame, base_dn: str, *columns: Column) -> DataFrame:
    """``object_guid`` and ``columns`` of the current enabled person accounts directly under ``base_dn``.

    The columns and the outcome of the rule are taken from every version before the
    latest one is chosen, so the export's long texts are neither shuffled nor sorted.
    """
    is_staff = reduce(lambda a, b: a & b, [F.coalesce(test, F.lit(False)) for _, test in staff_account_rule(base_dn)])
    versions = export.select("object_guid", "when_changed", is_staff.alias("__staff"), *columns)
    return latest_per_key(versions, "object_guid", ["when_changed"]).where("__staff").drop("when_changed", "__staff")


def directory_accounts(export: DataFrame, base_dn: str = STAFF_CONTAINER) -> DataFrame:
    """Current enabled person accounts directly under ``base_dn``.

    Columns: ``external_id`` as stored, ``username`` (lower-case login),
    ``object_guid`` as GUID text and ``mail`` lower-cased.
    """
    current = staff_objects(export, base_dn, F.col("external_id"), F.lower("account_name").alias("username"),
                            F.lower("mail").alias("mail"))
    return current.select("external_id", "username", guid_text("object_guid").alias("object_guid"), "mail")
