"""Streams against the batch jobs: shuffled arrival, resubmissions, and a stop between runs."""

import os
import random
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rostermill.functions import guid_text
from rostermill.plans.maintenance import ANSWER_EDITS, CONTACT_EDITS, save_answers, save_contacts
from rostermill.plans.staging import Staging
from rostermill.sources import schemas
from rostermill.sources.directory import current_objects
from rostermill.sources.legacy import Sources
from rostermill.streaming.batches import Batches, file_stream
from rostermill.streaming.directory import DirectoryStateStream
from rostermill.streaming.edits import EditStream


def split_files(source: str, name: str, parts: int, seed: int, resubmit: int = 0):
    """Shuffle the rows of a table and cut them into ``parts`` tables; later parts repeat some rows."""
    table = pq.read_table(f"{source}/{name}.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    chunks = [order[i::parts] for i in range(parts)]
    for i in range(1, parts):
        chunks[i] = chunks[i] + chunks[i - 1][:resubmit]
    return [table.take(pa.array(c, type=pa.int64())) for c in chunks]


def write_parts(folder: str, name: str, tables, start: int = 0):
    for i, t in enumerate(tables, start=start):
        pq.write_table(t, f"{folder}/{name}-{i:03d}.parquet")


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def bag(df, cols):
    return Counter(tuple(_hashable(v) for v in r) for r in df.select(*cols).collect())


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def run_edit_stream(spark, scratch, source, name, base, rules, schema):
    parts = split_files(source, name, 4, seed=7, resubmit=5)
    stream_dir = f"{scratch}/incoming"
    os.makedirs(stream_dir)
    write_parts(stream_dir, name, parts[:2])
    EditStream(base, rules, Batches(spark, f"{scratch}/out"), schema).run(
        file_stream(spark, stream_dir, name, schema, 1))
    write_parts(stream_dir, name, parts[2:], start=2)
    resumed = EditStream(base, rules, Batches(spark, f"{scratch}/out"), schema)
    return resumed, resumed.run(file_stream(spark, stream_dir, name, schema, 1))


def check_against_batch(streamed, batch, key, base_max, rules):
    others = [c for c in rules.columns if c != key]
    old_s = streamed.where(F.col(key) <= base_max)
    old_b = batch.where(F.col(key) <= base_max)
    assert bag(old_s, rules.columns) == bag(old_b, rules.columns)
    new_s = streamed.where(F.col(key) > base_max)
    new_b = batch.where(F.col(key) > base_max)
    assert bag(new_s, others) == bag(new_b, others)
    ids = [r[0] for r in new_s.select(key).collect()]
    assert len(ids) == len(set(ids))


def test_contact_stream_equals_batch_edits(spark, sf01, scratch):
    base = Staging(Sources(spark, sf01)).contacts
    changes = Sources(spark, sf01).contact_change
    stream, streamed = run_edit_stream(spark, scratch, sf01, "contact_change", base,
                                       CONTACT_EDITS, schemas.CONTACT_CHANGE)
    batch, batch_rejects = save_contacts(base, changes)
    check_against_batch(streamed, batch, "contact_id", stream.base_max, CONTACT_EDITS)
    assert sorted(r[0] for r in stream.rejects().select("change_id").collect()) == \
        sorted(r[0] for r in batch_rejects.select("change_id").collect())


def test_answer_stream_equals_batch_edits(spark, sf01, scratch):
    s = Sources(spark, sf01)
    stream, streamed = run_edit_stream(spark, scratch, sf01, "answer_change", s.employee_answer,
                                       ANSWER_EDITS, schemas.ANSWER_CHANGE)
    batch, _ = save_answers(s.employee_answer, s.answer_change)
    check_against_batch(streamed, batch, "employee_answer_id", stream.base_max, ANSWER_EDITS)


def test_replayed_batch_is_skipped(spark, sf001, scratch):
    base = Staging(Sources(spark, sf001)).contacts
    changes = Sources(spark, sf001).contact_change
    stream = EditStream(base, CONTACT_EDITS, Batches(spark, f"{scratch}/out"),
                        schemas.CONTACT_CHANGE)
    stream.apply_batch(changes, 0)
    first = bag(stream.current(), CONTACT_EDITS.columns)
    stream.apply_batch(changes, 0)
    assert bag(stream.current(), CONTACT_EDITS.columns) == first


def test_directory_stream_keeps_latest_versions(spark, sf01, scratch):
    parts = split_files(sf01, "directory_export", 3, seed=3, resubmit=10)
    folder = f"{scratch}/incoming"
    os.makedirs(folder)
    write_parts(folder, "directory_export", parts[:1])
    first = DirectoryStateStream(Batches(spark, f"{scratch}/out"))
    first.run(file_stream(spark, folder, "directory_export", schemas.DIRECTORY_EXPORT, 1))
    first.compact()
    write_parts(folder, "directory_export", parts[1:], start=1)
    state = DirectoryStateStream(Batches(spark, f"{scratch}/out")).run(
        file_stream(spark, folder, "directory_export", schemas.DIRECTORY_EXPORT, 1))
    expected = current_objects(Sources(spark, sf01).directory_export) \
        .withColumn("object_guid", guid_text("object_guid")).select(*state.columns)
    assert bag(state, state.columns) == bag(expected, state.columns)


def test_compaction_keeps_the_result(spark, sf01, scratch):
    base = Staging(Sources(spark, sf01)).contacts
    parts = split_files(sf01, "contact_change", 4, seed=11, resubmit=5)
    folder = f"{scratch}/incoming"
    os.makedirs(folder)
    plain_store, compact_store = Batches(spark, f"{scratch}/plain"), Batches(spark, f"{scratch}/compact")
    schema = schemas.CONTACT_CHANGE

    def stream(store):
        return EditStream(base, CONTACT_EDITS, store, schema)

    for i, part in enumerate(parts):
        write_parts(folder, "contact_change", [part], start=i)
        stream(plain_store).run(file_stream(spark, folder, "contact_change", schema, 1))
        compacting = stream(compact_store)
        compacting.run(file_stream(spark, folder, "contact_change", schema, 1))
        if i in (1, 2):
            compacting.compact()
    got = bag(stream(compact_store).current(), CONTACT_EDITS.columns)
    assert got == bag(stream(plain_store).current(), CONTACT_EDITS.columns)
    assert compact_store.state()[0] >= 1 and plain_store.state()[0] == -1
