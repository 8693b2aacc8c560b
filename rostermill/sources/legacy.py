"""Reading the source tables of a migration from one folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rostermill.sources.schemas import SOURCE_SCHEMAS


def table_scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All rows and columns of source table ``name`` (``<folder>/<name>.parquet``), declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Sources:
    """The source tables of one migration, each read lazily with its declared schema.

    Any table can be replaced by passing a DataFrame, for example one read
    over JDBC or built by a test.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.folder = folder
        self._frames = frames

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self.folder is None:
            raise KeyError(f"source table {name} was not given")
        df = table_scan(self.spark, self.folder, name)
        self._frames[name] = df
        return df

    @cached_property
    def legacy_employee(self) -> DataFrame:
        return self.table("legacy_employee")

    @cached_property
    def directory_export(self) -> DataFrame:
        return self.table("directory_export")

    @cached_property
    def legacy_location(self) -> DataFrame:
        return self.table("legacy_location")

    @cached_property
    def legacy_department(self) -> DataFrame:
        return self.table("legacy_department")

    @cached_property
    def organization(self) -> DataFrame:
        return self.table("organization")

    @cached_property
    def question(self) -> DataFrame:
        return self.table("question")

    @cached_property
    def employee_answer(self) -> DataFrame:
        return self.table("employee_answer")

    @cached_property
    def employee_answer_wide(self) -> DataFrame:
        return self.table("employee_answer_wide")

    @cached_property
    def contact_change(self) -> DataFrame:
        return self.table("contact_change")

    @cached_property
    def answer_change(self) -> DataFrame:
        return self.table("answer_change")
