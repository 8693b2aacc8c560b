"""Column helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
WORD_SPACES = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that offsets and non-Latin letters stay as they are."""
    return F.translate(text, UPPER, LOWER)


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def with_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """Add the fields of ``struct`` as columns; an input column of the same name is replaced."""
    taken = {n.lower() for n in names}
    packed = "_fields"
    while packed in df.columns:
        packed = "_" + packed
    keep = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select("*", struct.alias(packed)).select(*keep, *[F.col(packed)[n].alias(n) for n in names])


def content_key(text: Column) -> Column:
    """A 16-byte digest that stands for the whole text (NULL counts as empty)."""
    return F.unhex(F.md5(or_empty(text).cast("binary")))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once per row even where ``body`` uses it in a loop over elements."""
    return F.transform(F.array(value), body)[0]


def computed_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """A Python function on columns that runs once per row even where a filter on its result follows.

    Spark would move such a filter below the function and run the function there as well.
    """
    return function.asNondeterministic()
