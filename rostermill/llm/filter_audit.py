"""How much each filter of a chain removes, for every order of the filters.

A document's verdicts by k filters are one cell of a 2 x 2 x .. x 2 table, so a
part of the corpus is known by 2**k counts, however many documents it has.
"Passed the filters before, failed this one, any verdict later" is a
contraction of that table with one of three vectors along each axis. All
contractions are made at once and every order reads its steps from them.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.llm.columns import content_key, or_empty
from rostermill.llm.ngrams import word_lists

PASS, FAIL, ANY = range(3)
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def text_failures(text: Column, least_words: int = 100, least_distinct: int = 80, most_capitals: int = 10,
                  symbols: str = "#$%&*|") -> Column:
    """A struct of booleans, true where a text fails: ``short``, ``repetitive``, ``shouting`` and ``symbols``.

    They mean fewer than ``least_words`` words, fewer than ``least_distinct``
    percent of them distinct, more than ``most_capitals`` percent of the
    characters A-Z, and any of the ``symbols``. NULL counts as the empty text.
    """
    def judge(text: bytes) -> tuple[bool, bool, bool, bool]:
        n, distinct = 0, set()
        for words in word_lists(text):
            n += len(words)
            distinct.update(words)
        capitals = len(text) - len(text.translate(None, CAPITALS))
        characters = len(text.translate(None, CONTINUATION_BYTES))
        return (n < least_words, 100 * len(distinct) < least_distinct * n, 100 * capitals > most_capitals * characters,
                len(text.translate(None, symbols.encode())) < len(text))

    names = ["short", "repetitive", "shouting", "symbols"]

    def run(texts: pa.Array) -> pa.Array:
        found = np.array([judge(t.as_py()) for t in texts], dtype=bool).reshape(-1, len(names))
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], names)
    return F.arrow_udf(run, ", ".join(f"{n} boolean" for n in names))(or_empty(text).cast("binary"))


def with_copies_marked(docs: DataFrame, name: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Replace ``text`` by the boolean ``name``: whether a smaller id has the same text.

    NULL counts as the empty text. A row without an id is no copy and has none.
    """
    keyed = docs.withColumn("_content", content_key(F.col(f"`{text}`"))).drop(text, name)
    first = (keyed.groupBy("_content").agg(F.min(f"`{doc_id}`").alias("_first"), F.max(f"`{doc_id}`").alias("_last"))
             .where("_first < _last").select("_content", "_first"))
    copy = F.coalesce(F.col(f"`{doc_id}`") > F.col("_first"), F.lit(False))
    return keyed.join(first, "_content", "left").withColumn(name, copy).drop("_content", "_first")


def contractions(table: np.ndarray) -> np.ndarray:
    """Sums of a 2 x .. x 2 table for each choice of PASS, FAIL or ANY along each axis."""
    axes = "abcdefghijkl"[:table.ndim]
    chosen = axes.upper()
    choose = np.array([[1, 0], [0, 1], [1, 1]], dtype=table.dtype)
    terms = ",".join([axes, *map("".join, zip(chosen, axes))])
    return np.einsum(f"{terms}->{chosen}", table, *[choose] * table.ndim, optimize=True)


def audit_steps(names: str, counts: Mapping[str, np.ndarray]) -> pd.DataFrame:
    """One row for each order of the filters ``names`` (a letter each) and each of its steps.

    ``counts`` maps "documents" and any further classes of documents to their tables
    of counts, with an axis for each filter (0: passed, 1: failed).
    """
    sums = {kind: contractions(table) for kind, table in counts.items()}
    every = sums.pop("documents")
    rows, total = [], dict.fromkeys(range(len(names)), 0)
    for order in permutations(range(len(names))):
        choice = [ANY] * len(names)
        for step, axis in enumerate(order, 1):
            choice[axis] = FAIL
            removed = int(every[tuple(choice)])
            lost = {f"{kind}_lost": int(table[tuple(choice)]) for kind, table in sums.items()}
            choice[axis] = PASS
            failing = int(every[tuple(FAIL if a == axis else ANY for a in range(len(names)))])
            alone = int(every[tuple(FAIL if a == axis else PASS for a in range(len(names)))])
            total[axis] += removed
            rows.append({"filter_order": "".join(names[a] for a in order), "step": step, "kept": int(every[tuple(choice)]),
                         "removed": removed, "redundant": failing - removed, "unique_fails": alone, **lost, "axis": axis})
    found = pd.DataFrame(rows)
    found["shapley"] = found.pop("axis").map(total)
    return found


def audit_filters(docs: DataFrame, part: str, failures: Mapping[str, Column],
                  classes: Mapping[str, Column] | None = None) -> DataFrame:
    """For each part of ``docs``, each order of the filters and each step: what the step keeps and removes.

    ``failures`` maps one-letter filter names to conditions that are true where
    a row fails; ``classes`` names kinds of rows whose losses are counted as
    well (``<kind>_lost``). NULL conditions count as false and a NULL part as
    the empty string. The result has the columns ``part``, ``filter_order``, ``step``,
    ``kept``, ``removed``, ``redundant`` (failing, but removed earlier), ``unique_fails``
    (failing this filter alone), the losses, and ``shapley`` (removed by the filter,
    summed over all orders). Every part has all orders; an empty table has no parts.
    """
    names, classes = "".join(failures), classes or {}
    bits = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(reversed(failures.values()))), F.lit(0))
    cells = (docs.select(or_empty(F.col(f"`{part}`").cast("string")).alias("part"), bits.alias("cell"),
                         *[F.coalesce(c, F.lit(False)).cast("long").alias(k) for k, c in classes.items()])
             .groupBy("part", "cell").agg(F.count("*").alias("documents"), *[F.sum(k).alias(k) for k in classes]))

    kinds = ["documents", *classes]

    def audit(frame: pd.DataFrame) -> pd.DataFrame:
        counts = {}
        for kind in kinds:
            flat = np.zeros(2 ** len(names), np.int64)
            flat[frame["cell"]] = frame[kind]
            counts[kind] = flat.reshape((2,) * len(names))
        steps = audit_steps(names, counts)
        steps.insert(0, "part", frame["part"].iloc[0])
        return steps

    lost = "".join(f"{k}_lost long, " for k in classes)
    return cells.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, kept long, removed long, redundant long, "
               f"unique_fails long, {lost}shapley long")
