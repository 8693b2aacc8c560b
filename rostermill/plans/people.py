"""Legacy records that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostermill.functions import text_key
from rostermill.operators.components import components
from rostermill.operators.skew import lookup_join
from rostermill.plans.audits import PLACEHOLDER_DATE, same_person_key
from rostermill.plans.staging import is_active
from rostermill.session import materialize


def _links(legacy: DataFrame, key: Column) -> DataFrame:
    """Each record linked to the one with the smallest id among those of equal ``key``; NULL keys link nothing."""
    keyed = legacy.select("id", key.alias("key")).where("key IS NOT NULL")
    first = keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    return keyed.join(first, "key").select("a", F.col("id").alias("b"))


def person_groups(legacy: DataFrame) -> DataFrame:
    """Every legacy record with the id of its person, and the person's number of records and active records.

    Records are linked by their external id (case and trailing spaces
    ignored, blank ones not counted) and by equal names with an equal hire
    date. Any chain of links makes one person, whose id is the smallest of
    its records' ids.
    """
    external = text_key("external_id")
    links = _links(legacy, F.when(external != "", external)).unionByName(_links(legacy, same_person_key()))
    person = legacy.join(components(links), legacy["id"] == F.col("node"), "left").select(
        F.col("id").alias("old_id"), F.coalesce("component", "id").alias("person_id"), is_active().cast("long").alias("active"))
    counts = person.groupBy("person_id").agg(F.count("*").alias("record_count"), F.sum("active").alias("active_count"))
    return person.join(counts, "person_id").select("old_id", "person_id", "record_count", "active_count")


def merge_records(legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One record per person, and which id was merged into which.

    A person's active records come first, then those with the latest hire
    date, then the highest id. The merged record has the id and status of the
    first one. Its other columns come from the first record that fills them;
    where none does, the first record's value stays. The manager is the first
    one named who is somebody else, under the id that person keeps; a manager
    without a record keeps the id given.

    Returns the merged records, in the columns of ``legacy``, and the table of
    merged ids (``old_id``, ``kept_id``). Every column is a running
    maximum per person, so records are never gathered.
    """
    persons = materialize(person_groups(legacy).select("old_id", "person_id").distinct())
    own = legacy.join(persons, legacy["id"] == persons["old_id"]).drop("old_id")
    bosses = persons.select(F.col("old_id").alias("__boss"), F.col("person_id").alias("boss_person"))
    managed = lookup_join(own, "manager_id", bosses, "__boss", "left")

    hired = F.when(F.to_date("anniversary") != F.lit(PLACEHOLDER_DATE).cast("date"), F.col("anniversary"))
    rank = [is_active().alias("active"), hired.alias("hired"), F.col("id").alias("rank_id")]

    def first_with(column: str, test: Column) -> Column:
        return F.max(F.when(test, F.struct(*rank, F.col(column).alias("value"))))["value"]

    def filled(field: T.StructField) -> Column:
        present = F.col(field.name).isNotNull()
        return present & (F.rtrim(field.name) != "") if isinstance(field.dataType, T.StringType) else present

    first = ("id", "status")
    merged = [first_with(f.name, F.lit(True)) if f.name in first
              else F.coalesce(first_with(f.name, filled(f)), first_with(f.name, F.lit(True)))
              for f in legacy.schema.fields if f.name != "manager_id"]
    names = [c for c in legacy.columns if c != "manager_id"]
    other = F.col("manager_id").isNotNull() & ~F.col("boss_person").eqNullSafe(F.col("person_id"))
    records = materialize(managed.groupBy("person_id").agg(
        *[c.alias(n) for c, n in zip(merged, names)], first_with("manager_id", other).alias("manager_id"),
        first_with("boss_person", other).alias("boss_person")))

    kept = records.select(F.col("person_id").alias("__person"), F.col("id").alias("kept_id"))
    table = lookup_join(records, "boss_person", kept, "__person", "left").withColumn(
        "manager_id", F.coalesce("kept_id", "manager_id")).select(*legacy.columns)
    gone = persons.join(kept, persons["person_id"] == kept["__person"]).where("old_id <> kept_id")
    return table, gone.select("old_id", "kept_id")
