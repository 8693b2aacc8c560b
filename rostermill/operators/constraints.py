"""Target table specs and constraint checks made before anything is written.

Parquet tables accept primary-key and ``NOT NULL`` declarations without
enforcing them, so each load checks its rows first: repeated primary keys
(every copy is rejected), NULLs in required columns, and text wider than the
column allows (trailing spaces not counted).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.functions import trimmed_length

VIOLATION_COLUMNS = ["table_name", "row_key", "column_name", "rule"]


@dataclass(frozen=True)
class TableSpec:
    """Name, ordered typed columns, primary key, required columns and text widths of a target."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: str
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def not_null(self) -> list[str]:
        return [self.key] + [c for c in self.required if c != self.key]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the spec's columns by name, cast to the declared types."""
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in self.columns])


def _row_checks(spec: TableSpec):
    checks = [(c, "not_null", F.col(c).isNull()) for c in spec.not_null]
    checks += [(c, "width", F.coalesce(trimmed_length(c) > w, F.lit(False)))
               for c, w in spec.widths.items()]
    return checks


def _failed_rules(spec: TableSpec) -> "F.Column":
    cells = [F.when(test, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule")))
             for c, rule, test in _row_checks(spec)]
    return F.filter(F.array(*cells), lambda x: x.isNotNull())


def repeated_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Primary keys that several rows of ``df`` carry.

    Whoever checks a large table should store them first and pass them on: a short stored list is joined
    by broadcast, so the table itself is neither shuffled nor sorted.
    """
    return (df.where(F.col(spec.key).isNotNull())
            .groupBy(spec.key).agg(F.count(F.lit(1)).alias("__copies"))
            .where(F.col("__copies") > 1).select(spec.key))


def violations(df: DataFrame, spec: TableSpec, repeated: DataFrame | None = None) -> DataFrame:
    """One row per distinct (table_name, row_key, column_name, rule) that ``df`` breaks.

    ``repeated`` are its ``repeated_keys``, found here by default.
    """
    repeated = repeated_keys(df, spec) if repeated is None else repeated
    row_rules = (df.select(F.col(spec.key).cast("string").alias("row_key"),
                           F.explode(_failed_rules(spec)).alias("__v"))
                 .select(F.lit(spec.name).alias("table_name"), "row_key",
                         "__v.column_name", "__v.rule"))
    key_rules = repeated.select(
        F.lit(spec.name).alias("table_name"), F.col(spec.key).cast("string").alias("row_key"),
        F.lit(spec.key).alias("column_name"), F.lit("primary_key").alias("rule"))
    return row_rules.unionByName(key_rules).distinct()


def flag_rows(df: DataFrame, spec: TableSpec, repeated: DataFrame | None = None) -> DataFrame:
    """``df`` plus ``__rules``: the (column_name, rule) pairs each row breaks, empty when valid.

    ``repeated`` are its ``repeated_keys``, found here by default.
    """
    repeated = (repeated_keys(df, spec) if repeated is None else repeated).withColumn("__repeated", F.lit(True))
    no_rules = F.array().cast("array<struct<column_name:string,rule:string>>")
    key_rule = F.when(F.col("__repeated"), F.array(F.struct(
        F.lit(spec.key).alias("column_name"), F.lit("primary_key").alias("rule")))).otherwise(no_rules)
    return (df.join(repeated, spec.key, "left")
            .select(*df.columns, F.concat(_failed_rules(spec), key_rule).alias("__rules")))


def split_valid(df: DataFrame, spec: TableSpec, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows that may be written, and rejected rows (with ``__rules`` listing what they break)."""
    flagged = flag_rows(df, spec, repeated)
    valid = flagged.where(F.size("__rules") == 0).select(*df.columns)
    rejected = flagged.where(F.size("__rules") > 0)
    return valid, rejected
