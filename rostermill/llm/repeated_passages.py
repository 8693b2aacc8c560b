"""Removal of long passages that occur more than once in a corpus.

A passage counts as repeated when a window of consecutive words starts at two
places, in one document or in two. Windows overlap almost completely, so they
are not sent one by one: each window has a minimiser (the smallest hash of the
short word n-grams in it), neighbours usually share it, and such a run travels
as one packed string to the bucket of its minimiser. Equal windows meet there,
and sorting them shows which occur twice.

Two things keep the buckets small. A minimiser that occurs once proves its
windows unique, so only runs with a repeated minimiser travel. And a minimiser
that occurs very often is split by the hash of the window itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.llm.columns import computed_once, content_key, or_empty
from rostermill.llm.ngrams import fold, gram_hashes
from rostermill.session import materialize

GRAM = 12
BUCKET_RUNS = 10_000
SEEN_RUNS = 500_000


def minimiser_runs(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``size`` n-grams that share a minimiser: first window, number of windows, minimiser."""
    least = fold(grams, size, np.minimum)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return starts, np.diff(np.append(starts, len(least))), least[starts]


def minimisers(words: list[bytes], window: int, gram: int) -> np.ndarray:
    """The minimiser of each run, named twice if its n-gram occurs more than once in the text."""
    if len(words) < window:
        return np.empty(0, np.int64)
    grams = gram_hashes(words, gram)
    found = minimiser_runs(grams, window - gram + 1)[2]
    ordered = np.sort(grams)
    return np.concatenate([found, found[np.isin(found, ordered[1:][ordered[1:] == ordered[:-1]])]])


def _minimisers(window: int, gram: int):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([minimisers(t.encode().split(), window, gram) for t in texts.to_pylist()],
                           pa.list_(pa.int64()))
    return F.arrow_udf(run, "array<long>", F.ArrowUDFType.SCALAR_ITER)


def _packed_runs(window: int, gram: int, bucket_runs: int):
    """Runs of each text whose minimiser is repeated, as (bucket, start, size, packed words).

    Copies are thinned out before they travel: once a task has sent a packed
    string twice, later ones are known to be repeated and go without words.
    """
    kind = pa.list_(pa.struct([("bucket", pa.int64()), ("start", pa.int32()), ("size", pa.int32()),
                               ("packed", pa.binary())]))

    def cut(words: list[bytes], counts: dict[int, int]) -> Iterator[tuple[int, int, int]]:
        for start, size, key in zip(*(a.tolist() for a in minimiser_runs(
                gram_hashes(words, gram), window - gram + 1))):
            parts = counts.get(key, 0) // bucket_runs + 1
            if key in counts and parts == 1:
                yield key, start, size
            elif key in counts:
                part = lambda i: xxhash.xxh3_64_intdigest(b" ".join(words[i:i + window])) % parts
                for p, places in groupby(range(start, start + size), part):
                    places = list(places)
                    yield xxhash.xxh3_64_intdigest(b"%d %d" % (key, p)) - 2**63, places[0], len(places)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sent: dict[bytes, int] = {}
        for texts, repeated in batches:
            rows = []
            for text, counts in zip(texts.to_pylist(), repeated.to_pylist()):
                words, found = text.encode().split(), []
                for bucket, start, size in cut(words, {c["minimiser"]: c["runs"] for c in counts}):
                    packed = b" ".join(words[start:start + size + window - 1])
                    digest = xxhash.xxh3_128_digest(packed)
                    times = sent[digest] = sent.get(digest, 0) + 1
                    if times > 2:
                        bucket, packed = xxhash.xxh3_64_intdigest(digest, times) - 2**63, None
                    found.append((bucket, start, size, packed))
                rows.append([dict(zip(("bucket", "start", "size", "packed"), row)) for row in found])
                if len(sent) > SEEN_RUNS:
                    sent.clear()
            yield pa.array(rows, kind)
    return F.arrow_udf(run, "array<struct<bucket:long,start:int,size:int,packed:binary>>", F.ArrowUDFType.SCALAR_ITER)


def repeated_offsets(packs: list[bytes], window: int) -> list[set[int]]:
    """For each packed string, the places of the windows that occur elsewhere in the same bucket."""
    windows = []
    for row, packed in enumerate(packs):
        ends = [*(i for i, c in enumerate(packed) if c == 32), len(packed)]
        begins = [0, *(e + 1 for e in ends[:-1])]
        windows += [(packed[b:e], row, i) for i, (b, e) in enumerate(zip(begins, ends[window - 1:]))]
    windows.sort()
    found: list[set[int]] = [set() for _ in packs]
    for (words, row, place), (next_words, next_row, next_place) in zip(windows, windows[1:]):
        if words == next_words:
            found[row].add(place)
            found[next_row].add(next_place)
    return found


def _count_buckets(window: int):
    """Repeated stretches of windows from rows sorted by bucket."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("bucket", "content", "start", "size", "packed")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for _, group in groupby(rows(batches), lambda r: r[0]):
            group = list(group)
            packed = [r for r in group if r[4] is not None]
            out += [(content, start, size) for _, content, start, size, words in group if words is None]
            for (_, content, start, _, _), places in zip(packed, repeated_offsets([r[4] for r in packed], window)):
                for _, stretch in groupby(enumerate(sorted(places)), lambda x: x[1] - x[0]):
                    stretch = [place for _, place in stretch]
                    out.append((content, start + stretch[0], len(stretch)))
            if len(out) >= 10_000:
                yield _stretches(out)
                out = []
        yield _stretches(out)
    return run


def _stretches(rows: list[tuple]) -> pa.RecordBatch:
    content, start, size = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(content, pa.binary()), pa.array(start, pa.int32()), pa.array(size, pa.int32())],
        ["content", "start", "size"])


def _without(window: int):
    """The text's words outside all repeated windows, joined by one space."""
    def run(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        kept, sizes, removed = [], [], []
        for text, stretches in zip(texts.to_pylist(), repeated.to_pylist()):
            words = text.encode().split()
            gone = bytearray(len(words))
            for s in stretches or ():
                size = s["size"] + window - 1
                gone[s["start"]:s["start"] + size] = b"\1" * size
            kept.append(b" ".join([w for w, g in zip(words, gone) if not g] if stretches else words))
            sizes.append(len(words))
            removed.append(sum(gone))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "kept_text"])
    return computed_once(F.arrow_udf(run, "n_words long, n_removed long, kept_text string"))


def remove_repeated(docs: DataFrame, window: int = 35, text: str = "text", gram: int = GRAM,
                    bucket_runs: int = BUCKET_RUNS) -> DataFrame:
    """Drop every word that lies in a repeated window of ``window`` words; add counts and what is left.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` and drops the text
    column. Words are runs of characters other than ASCII white space. All
    copies of a passage go, the first one too. NULL and empty texts, and those
    shorter than a window, lose nothing. Rows with equal texts are copies of
    each other. Input columns named like a result column are replaced.
    """
    source = or_empty(F.col(f"`{text}`"))
    short, content = F.xxhash64(source), content_key(source)
    runs = materialize(docs.select(short.alias("short"), _minimisers(window, gram)(source).alias("minimisers")))
    single = runs.select("short", F.explode("minimisers").alias("minimiser"))
    repeated = single.groupBy("minimiser").agg(F.count("*").alias("runs")).where("runs > 1")
    suspects = materialize(single.join(repeated, "minimiser").groupBy("short").agg(
        F.collect_set(F.struct("minimiser", "runs")).alias("repeated")))

    packs = (docs.select(short.alias("short"), content.alias("content"), source.alias("text")).join(suspects, "short")
             .select("content", F.inline(_packed_runs(window, gram, bucket_runs)("text", "repeated"))))
    stretches = (packs.repartition("bucket").sortWithinPartitions("bucket")
                 .mapInArrow(_count_buckets(window), "content binary, start int, size int"))
    per_text = materialize(stretches.groupBy("content").agg(F.collect_set(F.struct("start", "size")).alias("stretches")))

    made = ["n_words", "n_removed", "kept_text"]
    keep = [F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in made]
    return (docs.select(F.struct(*keep, F.lit(0).alias("_")).alias("row"), content.alias("content"), source.alias("text"))
            .join(per_text, "content", "left")
            .select("row", _without(window)("text", "stretches").alias("made"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != text and c.lower() not in made], "made.*"))
