"""Near-duplicates by SimHash: 64-bit fingerprints that differ in few bits.

The distinct fingerprints form a binary trie, which is joined with itself from
the root down. Pairs of nodes are followed together, the bits in which their
paths differ are added up, and a pair ends where it exceeds its budget of
errors. Near the root almost all nodes are close to each other. So the trie
is entered twice, by either half of the bits first: of two fingerprints within
3 errors one half has 1 at most, and that small budget rules out most pairs early.

A level of the trie is a table of nodes and a step down is a join on the parent.
A node has at most 2**bits children and few partners, so no join key gathers
many rows, however many near-copies there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.llm.columns import or_empty
from rostermill.llm.ngrams import word_lists
from rostermill.operators.components import components
from rostermill.session import materialize

BITS = 64
ENTRY_DEPTHS = (16, 32)
LOWER_DEPTHS = (40, 48, 56, 64)
SEED = 42


def simhash(text: bytes, gram: int = 3) -> int:
    """The majority of each bit over the hashes of all ``gram``-word runs; words are lower-cased (A-Z) and joined by a space.

    Repeated runs count each time. A text of fewer words is one run; without words the result is 0.
    """
    ones, runs, before = np.zeros(BITS, np.int64), 0, []
    for words in word_lists(text.lower()):
        words = before + words
        before = words[max(0, len(words) - gram + 1):]
        hashes = [xxhash.xxh64_intdigest(run, SEED) for run in map(b" ".join, zip(*(words[i:] for i in range(gram))))]
        if hashes:
            runs += len(hashes)
            ones += _bit_counts(hashes)
    if not runs and before:
        runs, ones = 1, _bit_counts([xxhash.xxh64_intdigest(b" ".join(before), SEED)])
    return int(np.packbits(2 * ones > runs, bitorder="little").view(np.int64)[0])


def _bit_counts(hashes: list[int]) -> np.ndarray:
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8), bitorder="little").reshape(-1, BITS)
    return bits.sum(axis=0, dtype=np.int64)


def fingerprint(text: Column, gram: int = 3) -> Column:
    """The ``simhash`` of a text column as a long; NULL counts as the empty text."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), gram) for t in texts], pa.int64())
    return F.arrow_udf(run, "long")(or_empty(text).cast("binary"))


def _level(prints: DataFrame, depth: int, above: int) -> DataFrame:
    """The trie's nodes at ``depth``: the first bits of the fingerprints below them, with their parents ``above``."""
    node = F.shiftrightunsigned("path", BITS - depth)
    parent = F.shiftrightunsigned("path", BITS - above) if above else F.lit(0).cast("long")
    return prints.groupBy("entry", node.alias("node"), parent.alias("parent")).agg((F.count("*") > 1).alias("inner"))


def _side(level: DataFrame, side: str) -> DataFrame:
    return level.select("entry", F.col("node").alias(f"{side}_next"), F.col("parent").alias(side),
                        F.col("inner").alias(f"{side}_inner"))


def _down(pairs: DataFrame) -> DataFrame:
    """The pairs one level down. A node stays paired with itself while several fingerprints lie below it."""
    ahead = (F.col("a") < F.col("b")) | (F.col("a_next") < F.col("b_next")) | (
        (F.col("a_next") == F.col("b_next")) & F.col("a_inner"))
    return pairs.where(ahead).select("entry", F.col("a_next").alias("a"), F.col("b_next").alias("b"), "errors")


def close_pairs(prints: DataFrame, errors: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of different values of ``fingerprint`` that differ in at most ``errors`` bits.

    ``prints`` has distinct values. A pair can come twice.
    """
    half = BITS // 2
    turned = F.shiftleft("fingerprint", half).bitwiseOR(F.shiftrightunsigned("fingerprint", half))
    paths = [F.struct(F.lit(entry).alias("entry"), path.alias("path")) for entry, path in enumerate([F.col("fingerprint"), turned])]
    prints = prints.select(F.inline(F.array(*paths)))

    pairs, above, budget = None, 0, errors // 2
    for depth in ENTRY_DEPTHS:
        # Levels are full here: the partners of a node are spelled out, bit by bit, and looked up.
        level, width = _level(prints, depth, above), depth - above
        flips = F.lit([sum(1 << i for i in c) for n in range(budget + 1) for c in combinations(range(width), n)]).cast("array<long>")
        a = _side(level, "a")
        if pairs is None:
            pairs = a.select("entry", "a", F.col("a").alias("b"), F.lit(0).alias("errors"), "a_next", "a_inner")
        else:
            pairs = pairs.join(a, ["entry", "a"])
        left = F.lit(budget) - F.col("errors")
        last = F.col("a_next").bitwiseAND(F.lit((1 << width) - 1))
        pairs = (pairs.select("*", F.explode(F.filter(flips, lambda f: F.bit_count(f) <= left)).alias("flip"))
                 .withColumns({"b_next": F.shiftleft("b", width).bitwiseOR(last.bitwiseXOR(F.col("flip"))),
                               "errors": F.col("errors") + F.bit_count("flip")}))
        pairs = _down(pairs).join(level.select("entry", F.col("node").alias("b")), ["entry", "b"])
        above = depth
    for depth in LOWER_DEPTHS:
        level = _level(prints, depth, above)
        pairs = pairs.join(_side(level, "a"), ["entry", "a"]).join(_side(level, "b"), ["entry", "b"])
        apart = F.bit_count(F.col("a_next").bitwiseXOR(F.col("b_next"))) - F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
        pairs = _down(pairs.withColumn("errors", F.col("errors") + apart).where(F.col("errors") <= errors))
        above = depth

    def back(side: str) -> Column:
        return F.when(F.col("entry") == 0, F.col(side)).otherwise(
            F.shiftleft(side, half).bitwiseOR(F.shiftrightunsigned(side, half))).alias(side)
    return pairs.select(back("a"), back("b"))


def fingerprint_groups(docs: DataFrame, errors: int = 3, gram: int = 3, text: str = "text",
                       doc_id: str = "doc_id") -> DataFrame:
    """Replace the text by its ``fingerprint`` (long) and ``component_id``, the smallest id that links lead to.

    Documents are linked when their fingerprints differ in at most ``errors``
    bits. NULL and empty texts have the fingerprint 0 and are linked like any
    other. Rows without an id get the component of their fingerprint, NULL if no row
    in it has an id. Input columns named like a result column are replaced.
    """
    made = ("fingerprint", "component_id")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text and c.lower() not in made]
    marked = materialize(docs.select(F.struct(*others).alias("row"), fingerprint(F.col(f"`{text}`"), gram).alias("fingerprint")))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min(F.col("row")[doc_id]).alias("least")))
    parts = components(close_pairs(prints.select("fingerprint"), errors)).withColumnRenamed("node", "fingerprint")
    linked = prints.join(parts, "fingerprint")
    groups = linked.join(linked.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    found = marked.join(groups.select("fingerprint", "component_id"), "fingerprint", "left").join(
        prints, "fingerprint")
    return found.select("row.*", "fingerprint", F.coalesce("component_id", "least").alias("component_id"))
