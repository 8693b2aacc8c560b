"""Row predicates used by the staging and report steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str, sentinel=0) -> Column:
    """Neither NULL nor the "no value" marker."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(sentinel))


def any_equals(cols, value) -> Column:
    """True when any of ``cols`` equals ``value``; NULL never matches."""
    tests = [F.coalesce(_col(c) == F.lit(value), F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, tests)


def flag_clear(c: Column | str, mask: int) -> Column:
    """True when the bits of ``mask`` are clear; a NULL flag word counts as 0."""
    return (F.coalesce(_col(c), F.lit(0)).bitwiseAND(F.lit(mask))) == 0
