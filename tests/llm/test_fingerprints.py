"""Fingerprint groups against brute force, over fingerprints and texts made up for the test."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from rostermill.llm import ngrams
from rostermill.llm.fingerprints import close_pairs, fingerprint, fingerprint_groups, simhash


def signed(value):
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("errors", [1, 3, 4])
def test_close_pairs(spark, errors):
    pick = random.Random(errors)
    values = {0, (1 << 64) - 1, 1 << 63, 7}
    for _ in range(40):
        centre = pick.getrandbits(64)
        for _ in range(pick.choice([1, 5, 60])):
            flips = [pick.randrange(64) for _ in range(pick.randrange(5))]
            values.add(centre ^ sum(1 << f for f in set(flips)))
    expected = {tuple(sorted((signed(a), signed(b)))) for a in values for b in values if a < b and (a ^ b).bit_count() <= errors}
    df = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long").repartition(3)
    got = {tuple(sorted(r)) for r in close_pairs(df, errors).collect()}
    assert got == expected and len(expected) > 100


def majority(text):
    """The definition, bit by bit."""
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_texts(spark):
    pick = random.Random(5)
    texts = [None, "", " \t\n", "One", "two\x0bwords", "THREE short words", "İstanbul Été word"]
    for _ in range(25):
        words = [f"w{pick.randrange(500)}" for _ in range(300)]
        texts += [" ".join(words), " ".join(words).upper(), " ".join(words[:-1]), " ".join(words[3:] + ["end"])]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(None, "One", "x"), (None, "alone here", "x"), (3, "One", "y")]
    prints = {t: majority(t) for _, t, _ in rows}
    group = {p: p for p in prints.values()}
    for _ in range(5):
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    least = {}
    for i, t, _ in rows:
        if i is not None:
            least[group[prints[t]]] = min(i, least.get(group[prints[t]], i))
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(4)
    got = fingerprint_groups(docs)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    expected = [(i, signed(prints[t]), least.get(group[prints[t]])) for i, t, _ in rows]
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected, key=key)
    assert len(least) < len(texts) - 25
    assert fingerprint_groups(docs.limit(0)).count() == 0


def test_same_hash_as_the_engine(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("three short words")).alias("h"), fingerprint(F.lit("Three short WORDS")).alias("f")).first()
    assert row["h"] == row["f"]


def test_long_texts_are_read_in_parts(monkeypatch):
    words = [b"%d" % (i % 977) for i in range(5000)]
    whole = simhash(b" ".join(words))
    lists = ngrams.word_lists
    monkeypatch.setattr("rostermill.llm.fingerprints.word_lists", lambda text: lists(text, 7))
    assert simhash(b"\n".join(words) + b"  ") == whole
    assert [w for part in lists(b" a b  c d ", 2) for w in part] == [b"a", b"b", b"c", b"d"]
