"""Tables as plain Parquet folders that readers see whole or not at all.

Spark puts a ``_SUCCESS`` file into a folder once all its files are in place.
Every write here goes to a new folder and readers take complete folders only,
so a stopped run changes nothing and nothing is ever overwritten or deleted.
A set of tables shares a folder and is complete with the table written last.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostermill.session import run_concurrently


def new_name(prefix: str = "") -> str:
    """A unique folder name; without ``prefix`` names sort by time."""
    return f"{prefix or f'{time.time_ns():020d}'}-{uuid.uuid4().hex[:8]}"


def complete_folders(spark: SparkSession, root: str, last: str = "") -> list[str]:
    """Folders under ``root`` that are complete, in the order of their names.

    ``last`` names the table that is written last where the folders hold sets of tables.
    """
    tail = f"/{last}/_SUCCESS" if last else "/_SUCCESS"
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*{tail}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(f.getPath()).removesuffix(tail) for f in found or [])


def write_tables(tables: Mapping[str, DataFrame], folder: str, parallelism: int = 8) -> dict[str, DataFrame]:
    """Write each table to its own folder under ``folder`` and return the written tables.

    The writes are independent Spark jobs and run at the same time.
    """
    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return dict(zip(tables, run_concurrently([lambda n=n, df=df: write(n, df) for n, df in tables.items()], parallelism)))


def write_once(df: DataFrame, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``; ``df`` is written only if no earlier run has completed it."""
    spark = df.sparkSession
    done = [f for f in complete_folders(spark, root) if f.rsplit("/", 1)[-1].rpartition("-")[0] == name]
    if not done:
        done = [f"{root}/{new_name(name)}"]
        df.write.parquet(done[0])
    return spark.read.schema(df.schema).parquet(done[0])


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder, on any file system Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def files_state(spark: SparkSession, folder: str) -> str:
    """A digest of the paths, sizes and times of all files under ``folder``, listed and added up by Spark."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    state = files.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(path, length, modificationTime))").alias("x")).first()
    return f"{state['n']}-{(state['x'] or 0) & (1 << 64) - 1:016x}"
