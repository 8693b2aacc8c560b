"""Benchmark decontamination by winnowed fingerprints.

A window of consecutive benchmark words is looked for in every document. Of
the word n-grams inside each window only the one with the smallest hash is
kept as its fingerprint, so neighbouring windows share fingerprints and few
rows travel, yet any copied window has the same fingerprint on both sides and
none can be missed. Documents that share a fingerprint are then compared word
by word around it. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.llm.columns import ascii_lower, bind, content_key, or_empty
from rostermill.session import materialize


SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def raw_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(or_empty(text), SEPARATORS), "")


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased."""
    return raw_words(ascii_lower(or_empty(text)))


def _from(values: Column, skipped: int) -> Column:
    return F.slice(values, skipped + 1, F.greatest(F.size(values) - skipped, F.lit(0)))


def _runs(values: Column, length: int, merge: Callable[[Column, Column], Column], size: int = 1) -> Column:
    """``merge`` over every run of ``length`` values, doubling the run in each pass; the last ones are incomplete."""
    if size == length:
        return values
    step = min(size, length - size)
    return bind(F.zip_with(values, _from(values, step), merge), lambda longer: _runs(longer, length, merge, size + step))


def fingerprints(words: Column, length: int) -> Column:
    """For every window of ``length`` words the smallest hash of the n-grams in it.

    N-grams hold just over half a window: long enough to be rare, short enough
    that many windows in a row keep the same one.
    """
    gram = length // 2 + 1
    hashes = F.transform(words, lambda w: F.xxhash64(F.lower(w)))
    least = bind(hashes, lambda h: bind(_runs(h, gram, lambda a, b: F.xxhash64(a, b)),
                                        lambda g: _runs(g, length - gram + 1, lambda a, b: F.least(a, b))))
    return F.slice(least, 1, F.greatest(F.size(words) - F.lit(length - 1), F.lit(0)))


def _windows(words: Column, lengths: list[int]) -> Column:
    """Every window of ``words``: ``start`` (from 0), ``length``, ``fingerprint`` and ``window`` (its words)."""
    def of(n: int) -> Column:
        return F.transform(fingerprints(words, n), lambda f, i: F.struct(
            i.alias("start"), F.lit(n).alias("length"), f.alias("fingerprint"),
            F.array_join(F.slice(words, i + 1, n), " ").alias("window")))
    return F.flatten(F.array(*[of(n) for n in lengths]))


def benchmark_windows(benchmark: DataFrame, length: int, item_id: str, text: str) -> DataFrame:
    """Distinct windows of all items: ``window``, ``length``, ``fingerprint`` and ``items`` that hold it.

    An item of fewer words than ``length`` is one window; an item without words has none.
    """
    items = (benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"),
                              words_of(F.col(f"`{text}`")).alias("words")).where(F.size("words") > 0))
    whole = [F.when(F.size("words") == n, _windows(F.col("words"), [n])) for n in range(1, length)]
    return (items.select("item", F.inline(F.coalesce(*whole, _windows(F.col("words"), [length]))))
            .groupBy("length", "fingerprint", "window").agg(F.collect_set("item").alias("items")))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, length: int = 10, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to every document and drop its text.

    ``hits`` lists the copied stretches as word positions (``start`` included,
    ``end`` not; sorted, they may overlap) and ``items`` the sorted identifiers of the
    benchmark items with a copied window. Both are empty for clean documents.
    NULL texts have no words. Items without an identifier still count as hits.
    Rows with equal texts share their result; input columns named like a
    result column are replaced.
    """
    # At most ``length`` different lengths reach the driver.
    windows = materialize(benchmark_windows(benchmark, length, item_id, item_text))
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect()) or [length]
    source = F.col(f"`{text}`")
    prints = lambda w: F.struct(F.size(w).cast("long").alias("n"), F.array_distinct(F.flatten(F.array(
        *[fingerprints(w, n) for n in lengths]))).alias("prints"))
    keep = [F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in ("n_words", "hits", "items")]
    marked = materialize(docs.select(F.struct(*keep).alias("row"), content_key(source).alias("content"),
                                     bind(raw_words(source), prints).alias("words")))

    suspects = materialize(
        marked.select("content", F.explode("words.prints").alias("fingerprint"))
        .join(windows.select("fingerprint").distinct(), "fingerprint", "left_semi").select("content").distinct())
    texts = docs.select(content_key(source).alias("content"), source.alias("text")).join(suspects, "content")
    copied = (texts.select("content", words_of(F.col("text")).alias("words"))
              .select("content", F.inline(_windows(F.col("words"), lengths)))
              .join(windows, ["length", "fingerprint", "window"])
              .groupBy("content").agg(
                  F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("hits"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    nothing = {"hits": F.array().cast("array<struct<start:int,end:int>>"), "items": F.array().cast("array<string>")}
    return marked.join(copied, "content", "left").select(
        "row.*", F.col("words.n").alias("n_words"), *[F.coalesce(c, empty).alias(c) for c, empty in nothing.items()])


def words_hit(hits: Column) -> Column:
    """Number of words inside the union of sorted stretches."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(hits, start, lambda done, hit: F.struct(
        F.greatest(done["end"], hit["end"]).alias("end"),
        (done["words"] + F.greatest(hit["end"] - F.greatest(done["end"], hit["start"]), F.lit(0))).alias("words")))["words"]
