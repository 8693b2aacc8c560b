"""Staging, full refresh and validated loads of single tables in plain Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostermill.operators.constraints import TableSpec, flag_rows
from rostermill.session import literal_frame, materialize
from rostermill.sources.folders import complete_folders, new_name


def spec_schema(spec: TableSpec) -> T.StructType:
    """The declared schema of a target; the key and required columns are not nullable."""
    required = set(spec.not_null)
    return T.StructType([T.StructField(c, T.DataType.fromDDL(t), c not in required)
                         for c, t in spec.columns])


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The target without rows: its declared columns in their order and types."""
    return literal_frame(spark, [], spec_schema(spec))


def stage(df: DataFrame, root: str) -> DataFrame:
    """Save a result with its own schema under ``root``, in place of the earlier copy for readers."""
    folder = f"{root}/{new_name()}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete copy of the table under ``root``."""
    copies = complete_folders(spark, root)
    return spark.read.parquet(copies[-1]) if copies else None


def recreate(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Full refresh: the table starts over, empty and with its declared schema."""
    return stage(empty_table(spark, spec), root)


class LoadRefused(ValueError):
    """Raised when rows break the target's constraints; nothing has been written."""


def load(df: DataFrame, root: str, spec: TableSpec, append: bool = True, max_examples: int = 20) -> DataFrame:
    """Append ``df`` to the table under ``root``, converting to its types and keeping the supplied keys.

    The rows - together with the current table when appending, so repeated
    keys across both are caught - are checked first; if any breaks a rule the
    load is refused with examples and nothing is written.
    """
    rows = spec.conform(df)
    before = current(df.sparkSession, root) if append else None
    if before is not None:
        rows = before.select(*spec.column_names).unionByName(rows)
    flagged = materialize(flag_rows(rows, spec))
    examples = flagged.where(F.size("__rules") > 0).limit(max_examples).collect()
    if examples:
        raise LoadRefused(f"{spec.name}: rows break constraints, e.g. "
                          f"{[(r[spec.key], [tuple(x) for x in r['__rules']]) for r in examples]}")
    return stage(flagged.select(*spec.column_names), root)
