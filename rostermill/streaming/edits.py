"""Contact and answer edits applied continuously from a stream of submitted changes.

The target table before the stream is the base. The stream drops
resubmitted changes with its deduplication state; each micro-batch checks the
rest with the same rules as the batch edit jobs (once, materialized), gives
inserts new ids after the highest id issued so far, and writes the changes of
that batch with the reason where one was rejected. The current table
is the base with, per row, the latest accepted update (by submission time,
then change id) plus the inserts, so arrival order does not matter.
``compact`` saves that table with, per row, the stamp of the update it
holds; later reads merge only the batches after it, and an older update
still never overrides a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostermill.operators.keys import max_key, with_keys
from rostermill.operators.relational import latest_per_key
from rostermill.plans.maintenance import EditRules, classify_changes
from rostermill.session import materialize
from rostermill.streaming.batches import Batches, run_available


class EditStream:
    """Apply a stream of edits of one kind to a base table."""

    def __init__(self, base: DataFrame, rules: EditRules, batches: Batches, changes_schema: T.StructType):
        self.base = base.select(*rules.columns)
        self.rules = rules
        self.batches = batches
        self.schema = T.StructType([*changes_schema.fields, T.StructField("reason", T.StringType())])
        self.base_max = max_key(self.base, rules.key)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Check, key and write one micro-batch of changes not seen in earlier batches."""
        if self.batches.is_written(batch_id):
            return
        rules = self.rules
        classified = materialize(classify_changes(batch, self.base, rules))
        new_row = F.col("reason").isNull() & (F.col("op") == "insert")
        keyed = with_keys(classified.where(new_row).drop(rules.key), rules.key, list(rules.insert_order),
                          seed=self._highest_id() + 1)
        self.batches.write(batch_id, classified.where(~new_row).unionByName(keyed).select(*self.schema.names))

    def _highest_id(self) -> int:
        table, changes = self._state()
        return max(self.base_max, max_key(table, self.rules.key), max_key(changes.where("op = 'insert'"), self.rules.key))

    def _state(self) -> tuple[DataFrame, DataFrame]:
        """The newest saved table (or the base) with update stamps, and the changes accepted after it."""
        covered, table = self.batches.state()
        if table is None:
            table = self.base.select("*", F.lit(None).cast("timestamp_ntz").alias("__stamp_at"),
                                     F.lit(None).cast("bigint").alias("__stamp_change"))
        return table, self.batches.read(self.schema, covered).where("reason IS NULL")

    def _merge(self, table: DataFrame, accepted: DataFrame) -> DataFrame:
        """Apply accepted changes to a stamped table; an update older than the row's stamp loses."""
        rules = self.rules
        updates = latest_per_key(accepted.where(F.col("op") == "update"), rules.key,
                                 ["submitted_at", "change_id"], list(rules.updated))
        side = updates.select(F.col(rules.key).alias("__key"),
                              F.col("submitted_at").alias("__new_at"),
                              F.col("change_id").alias("__new_change"),
                              *[F.col(c).alias(f"__new_{c}") for c in rules.updated])
        joined = table.join(side, table[rules.key] == side["__key"], "left")
        newer = F.col("__key").isNotNull() & (
            F.col("__stamp_at").isNull()
            | (F.struct("__new_at", "__new_change") > F.struct("__stamp_at", "__stamp_change")))
        cols = [F.when(newer, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
                if c in rules.updated else F.col(c) for c in rules.columns]
        merged = joined.select(
            *cols,
            F.when(newer, F.col("__new_at")).otherwise(F.col("__stamp_at")).alias("__stamp_at"),
            F.when(newer, F.col("__new_change")).otherwise(F.col("__stamp_change")).alias("__stamp_change"))
        inserts = accepted.where(F.col("op") == "insert").select(
            *rules.columns, F.lit(None).cast("timestamp_ntz").alias("__stamp_at"),
            F.lit(None).cast("bigint").alias("__stamp_change"))
        return merged.unionByName(inserts)

    def current(self) -> DataFrame:
        """The table after every batch."""
        return self._merge(*self._state()).select(*self.rules.columns)

    def compact(self) -> None:
        """Save the current table, so later reads merge only newer batches."""
        self.batches.write_state(self._merge(*self._state()))

    def rejects(self) -> DataFrame:
        """Changes that were not applied, with the reason."""
        return (self.batches.read(self.schema).where("reason IS NOT NULL")
                .select("change_id", "op", self.rules.key, "reason"))

    def run(self, changes: DataFrame) -> DataFrame:
        """Process all available changes of the streaming frame ``changes``; return the table.

        Resubmitted changes are dropped by the stream's own deduplication
        state on ``change_id`` (kept in the checkpoint), so each batch costs
        work in proportion to its own size.
        """
        writer = (changes.dropDuplicates(["change_id"]).writeStream.foreachBatch(self.apply_batch)
                  .option("checkpointLocation", self.batches.checkpoint_path))
        run_available(writer)
        return self.current()
