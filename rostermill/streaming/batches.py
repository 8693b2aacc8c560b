"""What a stream has written: one plain Parquet folder for each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostermill.session import literal_frame
from rostermill.sources.folders import complete_folders, is_folder, new_name


class Batches:
    """The batches of one stream under ``folder``, and states that sum up earlier batches.

    A batch that Spark repeats after a stop is skipped if its folder is
    complete, and written to a new folder if not.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def checkpoint_path(self) -> str:
        """Where the stream itself keeps its offsets and state."""
        return f"{self.folder}/_stream"

    def _numbered(self, kind: str) -> dict[int, str]:
        return {int(f.rsplit("/", 1)[-1].split("-")[0]): f for f in complete_folders(self.spark, f"{self.folder}/{kind}")}

    def is_written(self, batch_id: int) -> bool:
        return batch_id in self._numbered("batches")

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.parquet(f"{self.folder}/batches/{new_name(f'{batch_id:012d}')}")

    def state(self) -> tuple[int, DataFrame | None]:
        """The last batch that the newest state covers, and the state; -1 and None before the first."""
        states = self._numbered("states")
        if not states:
            return -1, None
        return max(states), self.spark.read.parquet(states[max(states)])

    def write_state(self, df: DataFrame) -> None:
        """Save ``df`` as the state after all batches so far, unless there are no new ones."""
        batches = self._numbered("batches")
        if batches and max(batches) > self.state()[0]:
            df.write.parquet(f"{self.folder}/states/{new_name(f'{max(batches):012d}')}")

    def read(self, schema: T.StructType, after: int = -1) -> DataFrame:
        """Rows of all batches after number ``after``."""
        paths = [path for batch, path in self._numbered("batches").items() if batch > after]
        if not paths:
            return literal_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def file_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                files_per_trigger: int | None = None, bytes_per_trigger: int = 16 << 30) -> DataFrame:
    """Stream source table ``name`` of ``folder``: ``name.parquet`` as one file or a folder of part files.

    Files of one table that lie side by side (``name*.parquet``) are read too.
    Batches hold about ``bytes_per_trigger``, or ``files_per_trigger`` files when that is given.
    """
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {"maxBytesPerTrigger": bytes_per_trigger}
    reader = spark.readStream.schema(schema).options(**limit)
    table = f"{folder.rstrip('/')}/{name}.parquet"
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def run_available(stream_writer) -> None:
    """Process everything available now, then stop; a later run resumes from the checkpoint."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_rows(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Rows of ``df`` with the greatest ``order`` per ``key`` (whole rows, as ``max(struct)``)."""
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("__best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__best.{c}").alias(c) for c in order + rest])
