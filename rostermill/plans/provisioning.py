"""What the directory's administrators must do so that accounts follow the HR records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.functions import flag_clear, guid_text, text_key
from rostermill.plans.staging import is_active
from rostermill.sources.directory import DISABLED_FLAG, current_objects


def person_accounts(export: DataFrame) -> DataFrame:
    """Current accounts of people in any container, with whether they are enabled; missing flags count as enabled."""
    current = current_objects(export).where(
        (F.lower("object_category") == "person") & F.exists("object_class", lambda c: F.lower(c) == "user"))
    return current.select(
        text_key("external_id").alias("external_id"), F.lower("account_name").alias("username"),
        guid_text("object_guid").alias("object_guid"), "when_changed",
        flag_clear("account_flags", DISABLED_FLAG).alias("enabled")).where("external_id <> ''")


def account_worklist(legacy: DataFrame, export: DataFrame) -> DataFrame:
    """One row per account to ``create``, ``enable`` or ``disable``.

    The records of one external id (case and trailing spaces ignored) are one
    person, who is active if any of them is. An active person without an
    account gets one; if all accounts are disabled, the one changed last is
    enabled again. People who are not active lose every enabled account.
    Accounts that no HR record claims are left alone.
    """
    people = (legacy.select(text_key("external_id").alias("external_id"), is_active().alias("active"))
              .where("external_id <> ''").groupBy("external_id").agg(F.bool_or("active").alias("active")))
    accounts = person_accounts(export)

    # The smallest age is that of the latest change; the GUID decides between equal ones.
    age = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' - when_changed").alias("age")
    held = accounts.groupBy("external_id").agg(
        F.bool_or("enabled").alias("usable"), F.min(F.struct(age, "object_guid", "username")).alias("latest"))
    lacking = people.where("active").join(held, "external_id", "left").where("usable IS NULL OR NOT usable").select(
        "external_id", F.when(F.col("usable").isNull(), "create").otherwise("enable").alias("action"),
        "latest.username", "latest.object_guid")
    leaving = accounts.where("enabled").join(people.where("NOT active"), "external_id").select(
        "external_id", F.lit("disable").alias("action"), "username", "object_guid")
    return lacking.unionByName(leaving)
