"""Published directories kept side by side, and what changed between two of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.session import materialize
from rostermill.sources.folders import complete_folders, write_once

# Columns whose values each refresh issues anew, or that depend on such values.
ISSUED_COLUMNS = ("employee_id", "title_id", "department_id", "manager_id", "has_qa")


class DirectoryHistory:
    """Full published directories under ``root``, one for each refresh number.

    A refresh that was stopped and is started again is kept once. Earlier refreshes are never touched.
    """

    def __init__(self, root: str):
        self.root = root

    def _folder(self, number: int) -> str:
        return f"{self.root}/refresh={number}"

    def has(self, spark: SparkSession, number: int) -> bool:
        return bool(complete_folders(spark, self._folder(number)))

    def keep(self, number: int, directory: DataFrame) -> DataFrame:
        return write_once(directory, self._folder(number), "directory")

    def read(self, spark: SparkSession, number: int) -> DataFrame:
        return spark.read.parquet(complete_folders(spark, self._folder(number))[0])


def directory_changes(before: DataFrame, after: DataFrame, key: str = "object_guid",
                      ignore: tuple[str, ...] = ISSUED_COLUMNS) -> DataFrame:
    """Who ``joined``, ``left`` or ``changed`` between two directories, with the names of the changed columns.

    One row per ``key`` whose rows differ. A key can have several rows: a column
    has changed if its values over them differ as a bag, NULLs and repeats
    counted. Whole rows are counted first, and only keys with a row that is not in
    both directories equally often are compared by column. There each value is
    one counted cell, so no key's rows are gathered. Rows without a key are left out.
    """
    compared = [c for c in before.columns if c != key and c not in ignore]

    def side(directory: DataFrame, old: int, new: int) -> DataFrame:
        return directory.where(F.col(key).isNotNull()).select(
            key, *[F.col(c).cast("string").alias(c) for c in compared], F.lit(old).alias("old"), F.lit(new).alias("new"))

    sums = [F.sum("old").alias("old"), F.sum("new").alias("new")]
    rows = materialize(side(before, 1, 0).unionByName(side(after, 0, 1)).groupBy(key, *compared).agg(*sums))
    differing = materialize(rows.where("old != new").select(key).distinct())
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in compared])
    counted = (rows.join(differing, key, "left_semi").select(key, F.explode(values).alias("cell"), "old", "new")
               .groupBy(key, "cell.name", "cell.value").agg(*sums))
    people = counted.groupBy(key).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"),
        F.sort_array(F.collect_set(F.when(F.col("old") != F.col("new"), F.col("name")))).alias("changed"))
    change = F.when(F.col("old") == 0, "joined").when(F.col("new") == 0, "left").otherwise("changed")
    return people.where(F.size("changed") > 0).select(
        key, change.alias("change"),
        F.when(change == "changed", F.col("changed")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
