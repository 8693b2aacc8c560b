"""The account worklist over hand-written records (all made up for the test)."""

import datetime as dt
import random

from rostermill.plans.provisioning import account_worklist
from rostermill.sources.schemas import DIRECTORY_EXPORT, LEGACY_EMPLOYEE

DAY = dt.datetime(2026, 1, 1)


def person(i, external, status):
    return (i, status, external, *[None] * 13)


def account(n, external, flags=512, day=0, category="Person", classes=("top", "USER"), login=None):
    return (external, login or f"Login{n}", None, bytearray([n] * 16), flags, category, list(classes), "OU=Any", None, None, None,
            DAY + dt.timedelta(days=day))


def guid(n):
    h = f"{n:02X}"
    return "-".join(h * k for k in (4, 2, 2, 2, 6))


PEOPLE = [
    person(1, "New ", "A"),                                # active, no account
    person(2, "off", "a "), person(3, "OFF  ", "T"),         # one person, active through one record
    person(4, "gone", "T"), person(5, "gone", None),        # nobody active
    person(6, "ok", "A"), person(7, None, "A"), person(8, "  ", "A"), person(9, "tie", "A"), person(10, "box", "A"),
]
ACCOUNTS = [
    account(1, "Off", 514, day=1), account(2, "off ", 514, day=3), account(3, "off", 2, day=2),
    account(4, "gone", None), account(5, "GONE", 512), account(6, "gone", 514),
    account(7, "ok", 514), account(8, "ok", 512),
    account(9, "tie", 514), account(10, "tie", 514),
    account(11, "box", category="computer"), account(12, "box", classes=["top", None]), account(13, "nobody"), account(14, " "),
    account(15, "ok", 512, day=1), account(15, "gone", 512, day=2), account(15, "gone", 512, day=2),  # moved to another person
]
EXPECTED = {
    ("new", "create", None, None), ("box", "create", None, None), ("off", "enable", "login2", guid(2)),
    ("tie", "enable", "login9", guid(9)), *[("gone", "disable", f"login{n}", guid(n)) for n in (4, 5, 15)],
}


def test_worklist(spark):
    for seed in range(2):
        mix = lambda rows: random.Random(seed).sample(rows, len(rows))
        got = account_worklist(spark.createDataFrame(mix(PEOPLE), LEGACY_EMPLOYEE),
                               spark.createDataFrame(mix(ACCOUNTS), DIRECTORY_EXPORT)).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, EXPECTED))


def test_empty_tables(spark):
    nobody, nothing = spark.createDataFrame([], LEGACY_EMPLOYEE), spark.createDataFrame([], DIRECTORY_EXPORT)
    assert account_worklist(nobody, spark.createDataFrame(ACCOUNTS, DIRECTORY_EXPORT)).count() == 0
    assert {r["action"] for r in account_worklist(spark.createDataFrame(PEOPLE, LEGACY_EMPLOYEE), nothing).collect()} == {"create"}
