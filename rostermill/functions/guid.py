"""Directory GUIDs: 16 raw bytes to the 36-character text form.

The directory stores a GUID as 16 bytes whose first three groups are
little-endian, so bytes ``00 11 22 .. ff`` read as
``33221100-5544-7766-8899-AABBCCDDEEFF``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _byte(h: Column, i: int) -> Column:
    """Hex text of byte ``i`` (from 0) of the upper-case hex string ``h``."""
    return F.substring(h, 2 * i + 1, 2)


def guid_text(c: Column | str) -> Column:
    """36-character upper-case GUID text of a 16-byte column; NULL stays NULL."""
    b = F.col(c) if isinstance(c, str) else c
    h = F.hex(b)
    groups = [
        [3, 2, 1, 0],
        [5, 4],
        [7, 6],
        [8, 9],
        [10, 11, 12, 13, 14, 15],
    ]
    parts = []
    for n, group in enumerate(groups):
        if n:
            parts.append(F.lit("-"))
        parts.extend(_byte(h, i) for i in group)
    return F.when(b.isNotNull(), F.concat(*parts))
