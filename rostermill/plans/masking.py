"""Copies of the migrated tables for test systems, with invented personal data.

Stand-ins are made from a keyed hash of the original value. Equal values get
equal stand-ins in every table, and nobody can test a guess without the secret.
The secret is part of the query plan, so event logs of the run must be kept as safe as the originals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.operators.keys import max_key, with_keys
from rostermill.operators.skew import lookup_join

CONTACT_SPACE = 10 ** 9


def _digest(value: Column, column: str, secret: str) -> Column:
    """64 hex digits that depend on the value, its column and the secret."""
    key = hashlib.sha256(f"{column}:{secret}".encode()).hexdigest()
    return F.sha2(F.concat(F.lit(key), F.sha2(F.concat(F.lit(key), value), 256)), 256)


def _letters(digest: Column, length: int) -> Column:
    return F.translate(F.substring(digest, 1, length), "0123456789abcdef", "abcdefghijklmnop")


def _name(digest: Column) -> Column:
    return F.initcap(_letters(digest, 21))


def _guid(digest: Column) -> Column:
    return F.upper(F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))


# Stand-ins of 84 bits and more: at a billion values a clash has a chance below one in ten million.
STAND_INS = {
    "employee": {"first_name": _name, "last_name": _name,
                 "mail": lambda d: F.concat(_letters(d, 24), F.lit("@masked.invalid"))},
    "alias": {"alias": _name},
    "user_account": {"username": lambda d: _letters(d, 24), "object_guid": _guid},
}


def mask_contacts(contacts: DataFrame, secret: str) -> DataFrame:
    """Contacts with invented ten-digit numbers that start with 0, as no migrated number does.

    Ten digits are too few for a hash without clashes. So the different
    numbers are put in the order of their hashes and numbered, and the secret
    deals these numbers out over all nine-digit ones.
    """
    numbers = contacts.where("contact IS NOT NULL").select(F.col("contact").alias("original")).distinct()
    keyed = with_keys(numbers, "n", [_digest(F.col("original"), "contact", secret).asc()])
    if max_key(keyed, "n") > CONTACT_SPACE:
        raise ValueError(f"more than {CONTACT_SPACE} different numbers cannot be masked with ten digits")
    seed = int(hashlib.sha256(f"numbers:{secret}".encode()).hexdigest(), 16)
    factor, shift = seed % (CONTACT_SPACE // 10) * 10 + 3, seed // CONTACT_SPACE % CONTACT_SPACE  # 3 at the end: no common factor
    dealt = F.pmod(F.col("n") * F.lit(factor).cast("long") + F.lit(shift).cast("long"), F.lit(CONTACT_SPACE).cast("long"))
    stand_in = keyed.select("original", F.lpad(dealt.cast("string"), 10, "0").alias("stand_in"))
    return lookup_join(contacts, "contact", stand_in, "original", "left").select(
        *[F.col("stand_in").alias(c) if c == "contact" else F.col(c) for c in contacts.columns])


def mask_tables(tables: Mapping[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """``tables`` with every name, login, mail address, GUID and phone number replaced; NULL stays NULL.

    All other columns and the number of rows are unchanged. The same secret gives the same copy.
    """
    masked = {}
    for name, df in tables.items():
        made = STAND_INS.get(name, {})
        masked[name] = mask_contacts(df, secret) if name == "contact" else df.select(
            *[made[c](_digest(F.col(c), c, secret)).alias(c) if c in made else F.col(c) for c in df.columns])
    return masked
