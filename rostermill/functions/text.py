"""Text rules of the legacy system, as JVM-side column expressions.

The legacy database compares text ignoring case and trailing spaces, measures
length without trailing spaces and treats NULL as empty when concatenating.
Spark's defaults differ on each point, so these helpers state the rules once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest; NULL stays NULL.

    Unlike ``initcap`` only the very first character is raised:
    ``'mARY ann'`` becomes ``'Mary ann'``.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def trimmed_length(c: Column | str) -> Column:
    """Length in characters without trailing spaces."""
    return F.length(F.rtrim(_col(c)))


def text_key(c: Column | str, case_sensitive: bool = False) -> Column:
    """Comparison key for text: trailing spaces removed and, by default, lower-cased."""
    c = F.rtrim(_col(c))
    return c if case_sensitive else F.lower(c)


def position_of(needle: str, c: Column | str) -> Column:
    """1-based position of ``needle`` in ``c`` ignoring case, 0 if absent, NULL for NULL."""
    return F.instr(F.lower(_col(c)), needle.lower())


def contains_ci(c: Column | str, needle: str) -> Column:
    """True when ``c`` holds ``needle`` in any case; NULL for NULL."""
    return position_of(needle, c) > 0


def concat_text(*cols: Column | str) -> Column:
    """Concatenate, counting NULL parts as empty (``'Lee', ', ', NULL`` gives ``'Lee, '``)."""
    return F.concat_ws("", *[_col(c) for c in cols])
