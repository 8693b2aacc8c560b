"""Partitioned reads of legacy tables straight from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, partition_by: str | None = None,
              bounds: tuple[int, int] | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` over JDBC, split into ``num_partitions`` range queries on ``partition_by``.

    Without ``bounds`` the numeric range of ``partition_by`` is asked of the
    database first (one ``min``/``max`` query pushed down to it). Each
    partition then reads one stride of the key, so the scan runs on the
    executors in parallel rather than through one connection. Filters and
    column selections on the result are pushed into the generated SQL.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_by is None:
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None:
        probe = spark.read.jdbc(url, table, properties=props) \
            .agg(F.min(partition_by).alias("lo"), F.max(partition_by).alias("hi")).first()
        if probe is None or probe["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        bounds = (int(probe["lo"]), int(probe["hi"]) + 1)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=partition_by, lowerBound=lo, upperBound=hi,
                           numPartitions=num_partitions, properties=props)


def read_legacy_tables(spark: SparkSession, url: str, tables: dict[str, str],
                       num_partitions: int = 8, properties: dict[str, str] | None = None
                       ) -> dict[str, DataFrame]:
    """Read several legacy tables, each partitioned on its numeric ``id`` column.

    ``tables`` maps the source name used by the library (``legacy_employee``,
    ``legacy_location``, ``legacy_department``) to the database table name.
    """
    return {name: read_jdbc(spark, url, db_table, "id", num_partitions=num_partitions,
                            properties=properties)
            for name, db_table in tables.items()}
