"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_DIR_CONF = "rostermill.work.dir"


def build_session(master: str | None = None, app_name: str = "rostermill",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library's plans rely on.

    Adaptive execution is switched on so that join strategies (broadcast or
    sort-merge) are chosen from measured shuffle sizes, skewed join partitions
    are split, and small shuffle partitions are coalesced. The web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session and makes sure the
    SparkContext checkpoints there. If none is set, a session on one machine
    takes a fresh folder; on a cluster that raises, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if sc.getCheckpointDir() is None:
        if not root and re.fullmatch(r"local(\[[^,\]]+(,[^\]]+)?\])?", sc.master):
            root = tempfile.mkdtemp(prefix="rostermill-")
        if not root:
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(root)
    return root or sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: ``rostermill.work.dir`` or a subfolder of the checkpoint root."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/rostermill-work"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read the written files, so values such
    as generated keys cannot change if a lost partition is recomputed, and a
    result reused by several steps is computed once. Parquet keeps it
    columnar and compressed, and the write is a single job (a reliable RDD
    checkpoint would compute an uncached plan twice).
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/rostermill-materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_concurrently(tasks, parallelism: int = 4) -> list:
    """Run independent driver-side actions (each submits its own Spark jobs) in threads."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def literal_frame(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """A small DataFrame of literal ``rows``, built in the JVM.

    ``createDataFrame`` on a Python list ships the rows through Python
    workers; an inline array of literal structs needs none, which matters for
    the small lookup and commit tables written alongside every job.
    """
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
