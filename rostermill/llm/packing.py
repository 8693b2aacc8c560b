"""Packing tokenized documents into training sequences of a fixed size.

Documents are dealt at random over tasks and encoded there. They are cut where a
sequence is full, so only their last pieces leave room. Those pieces are
packed first-fit decreasing: from the longest to the shortest, each into the
first sequence that still has room, found through a tournament tree over the
sequences' free space. A task packs a few thousand documents at a time,
which bounds its memory and costs at most one poorly filled sequence per group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostermill.llm.columns import or_empty
from rostermill.llm.tokenizers import text_encoder

MADE = {"start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary(), "ids_crc32": pa.int64(),
        "sequence_id": pa.int64(), "offset": pa.int64()}
TEXTS_AT_ONCE = 200


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every length, none above ``capacity``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


class _Packer:
    """Packs the pieces of one task: whole sequences at once, the rest in groups."""

    def __init__(self, capacity: int, group_rows: int, names: list[str]):
        self.capacity, self.group_rows, self.names = capacity, group_rows, names
        self.next_sequence = TaskContext.get().partitionId() << 32
        self.rows: list[pa.RecordBatch] = []
        self.waiting: list[tuple[int, int, bytes]] = []

    def add(self, rows: pa.RecordBatch, encoded: list[bytes]) -> Iterator[pa.RecordBatch]:
        size = 4 * self.capacity
        full = [(i, at, len(ids), ids[at:at + size]) for i, ids in enumerate(encoded) for at in range(0, len(ids) - size + 1, size)]
        if full:
            places = np.arange(len(full))
            yield self._placed(rows.take(pa.array([p[0] for p in full])), [p[1:] for p in full], places, 0 * places)
        rest = [(i, len(ids) - len(ids) % size, len(ids), ids[-(len(ids) % size):]) for i, ids in enumerate(encoded) if len(ids) % size]
        self.rows.append(rows.take(pa.array([p[0] for p in rest], pa.int64())))
        self.waiting += [p[1:] for p in rest]
        if len(self.waiting) >= self.group_rows:
            yield from self.pack()

    def pack(self) -> Iterator[pa.RecordBatch]:
        if self.waiting:
            lengths = np.array([len(ids) // 4 for _, _, ids in self.waiting])
            yield self._placed(pa.concat_batches(self.rows), self.waiting, *first_fit_decreasing(lengths, self.capacity))
        self.rows, self.waiting = [], []

    def _placed(self, rows: pa.RecordBatch, pieces: list[tuple[int, int, bytes]], bins: np.ndarray,
                offsets: np.ndarray) -> pa.RecordBatch:
        starts, sizes, ids = zip(*pieces)
        made = {"start": np.array(starts) // 4, "length": [len(x) // 4 for x in ids], "doc_tokens": np.array(sizes) // 4,
                "ids": ids, "ids_crc32": [zlib.crc32(x) for x in ids], "sequence_id": self.next_sequence + bins, "offset": offsets}
        self.next_sequence += int(bins.max()) + 1
        return pa.RecordBatch.from_arrays([*rows.columns, *[pa.array(made[n], MADE[n]) for n in self.names]],
                                          [*rows.schema.names, *self.names])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, text: str = "text",
                   with_ids: bool = True, group_rows: int = 4000, seed: int = 0) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    Adds ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens``, ``ids`` (little-endian 32-bit integers, left out unless
    ``with_ids``), their ``ids_crc32``, ``sequence_id`` and ``offset`` (gapless from 0
    in each sequence). A document's tokens are those of its text followed by
    ``end_id``; a NULL or empty text has that token alone. The text is dropped,
    other columns are kept; those named like a result column are replaced.
    """
    names = [n for n in MADE if with_ids or n != "ids"]
    others = [c for c in docs.columns if c != text and c.lower() not in MADE]
    kinds = {pa.int64(): T.LongType(), pa.binary(): T.BinaryType()}
    schema = T.StructType([docs.schema[c] for c in others] + [T.StructField(n, kinds[MADE[n]]) for n in names])
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = text_encoder(tokenizer), _Packer(capacity, group_rows, names)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                encoded = [ids + end for ids in encode(some.column(0).to_pylist())]
                yield from packer.add(some.select(range(1, some.num_columns)), encoded)
        yield from packer.pack()

    columns = [or_empty(F.col(f"`{text}`")).alias("text_to_pack"), *[F.col(f"`{c}`") for c in others]]
    return docs.select(*columns).repartition(F.xxhash64(F.lit(seed), *columns)).mapInArrow(run, schema)
