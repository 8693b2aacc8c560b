"""Phone numbers: legacy text to a number, and the ten-character rule.

Legacy phone columns hold free text. A value becomes a number when, after
trimming spaces, it is empty (meaning 0) or an optional ``-`` followed by
ASCII digits that fit in a 64-bit integer. Everything else is invalid: it is
turned into NULL here and reported separately, instead of aborting the load.
A number becomes a contact only when its decimal text is exactly ten
characters long and it is not 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by one or more ASCII digits, and no line break after them.
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_phone(c: Column | str) -> Column:
    """Legacy phone text as bigint: blank is 0, digits are their value, anything else NULL."""
    t = F.trim(_col(c))
    return (F.when(t == "", F.lit(0).cast("bigint"))
            .when(t.rlike(INTEGER_TEXT), t.try_cast("bigint")))


def is_rejected_phone(c: Column | str) -> Column:
    """True for a non-blank value that is not an integer, or out of bigint range."""
    c = _col(c)
    t = F.trim(c)
    return (c.isNotNull() & (t != "")
            & (~t.rlike(INTEGER_TEXT) | t.try_cast("bigint").isNull()))


def fixed_width_number(n: Column | str, width: int = 10) -> Column:
    """The number's decimal text when it is not NULL, not 0 and exactly ``width`` characters, else NULL."""
    n = _col(n)
    text = n.cast("string")
    return F.when(n.isNotNull() & (n != 0) & (F.length(text) == width), text)


def to_bigint(c: Column | str, strict: bool = False) -> Column:
    """Phone text as bigint like ``parse_phone``; with ``strict`` an invalid value fails the query.

    Strict mode reproduces a load that aborts on the first bad number instead
    of quarantining it.
    """
    c = _col(c)
    value = parse_phone(c)
    if not strict:
        return value
    return F.when(is_rejected_phone(c), F.raise_error(F.concat(F.lit("not a phone number: "), c))) \
        .otherwise(value)
