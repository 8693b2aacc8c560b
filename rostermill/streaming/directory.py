"""Current state of every directory object, maintained from a stream of object versions.

A streaming aggregation keeps, per GUID, the greatest (when_changed, values)
struct in Spark's state store; in update mode each trigger emits only the
objects that changed. Those rows are written per batch, and the current state
is the latest written row per GUID, so a version that arrives after a newer
one never wins and exact repeats count once. ``compact`` saves the latest
versions so that later reads only merge the batches after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostermill.functions import guid_text
from rostermill.sources.schemas import DIRECTORY_EXPORT
from rostermill.streaming.batches import Batches, latest_rows, run_available

STATE_COLUMNS = ["object_guid", "external_id", "account_name", "mail", "account_flags",
                 "object_category", "object_class", "parent_dn", "when_changed"]
_VALUES = [c for c in DIRECTORY_EXPORT.names if c not in ("object_guid", "when_changed")]
VERSION_SCHEMA = T.StructType(
    [DIRECTORY_EXPORT["object_guid"], DIRECTORY_EXPORT["when_changed"]]
    + [DIRECTORY_EXPORT[c] for c in _VALUES])


class DirectoryStateStream:
    """Latest version per directory object, from a streaming export."""

    def __init__(self, batches: Batches):
        self.batches = batches

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.batches.is_written(batch_id):
            self.batches.write(batch_id, batch.select("object_guid", "__latest.*"))

    def _latest(self) -> DataFrame:
        covered, state = self.batches.state()
        rows = self.batches.read(VERSION_SCHEMA, covered)
        return latest_rows(rows if state is None else state.unionByName(rows), "object_guid", ["when_changed"])

    def current(self) -> DataFrame:
        return self._latest().select(guid_text("object_guid").alias("object_guid"),
                                     *STATE_COLUMNS[1:])

    def compact(self) -> None:
        """Save the latest version per object, so later reads merge only newer batches."""
        self.batches.write_state(self._latest().select(*VERSION_SCHEMA.names))

    def run(self, versions: DataFrame) -> DataFrame:
        latest = versions.groupBy("object_guid").agg(
            F.max(F.struct("when_changed", *_VALUES)).alias("__latest"))
        writer = (latest.writeStream.outputMode("update").foreachBatch(self.apply_batch)
                  .option("checkpointLocation", self.batches.checkpoint_path))
        run_available(writer)
        return self.current()
