"""Person groups over hand-written records (all made up for the test)."""

import datetime as dt
import random

from rostermill.plans.people import person_groups
from rostermill.sources.schemas import LEGACY_EMPLOYEE

HIRED = dt.datetime(2015, 3, 1)
LATER = dt.datetime(2019, 3, 1)
PLACEHOLDER = dt.datetime(1900, 1, 1)


def record(i, status="A", external=None, first=None, last=None, hired=None):
    return (i, status, external, None, first, last, None, None, None, None, hired, None, None, None, None, None)


ROWS = [
    record(50, "a ", "P1", "Ann", "Lee", HIRED),
    record(40, "T", "p1  ", "Ann", "Ng", LATER),       # re-hired under another name
    record(30, None, None, " ann", "NG ", LATER),      # entered twice, linked to 50 only through 40
    record(20, "A", "", "Bo", "Kim", PLACEHOLDER),
    record(10, "A", "  ", "Bo", "Kim", PLACEHOLDER),    # blank ids and placeholder dates link nobody
    record(9, "A", None, None, "Kim", HIRED),
    record(8, "A", None, None, "Kim", HIRED),           # a missing name links nobody
    record(7, "L", "P2"), record(6, "A", "P2"), record(5, "A", "P2"),
]


def test_chains_of_links_make_one_person(spark):
    expected = {50: (30, 3, 1), 40: (30, 3, 1), 30: (30, 3, 1), 7: (5, 3, 2), 6: (5, 3, 2), 5: (5, 3, 2),
                20: (20, 1, 1), 10: (10, 1, 1), 9: (9, 1, 1), 8: (8, 1, 1)}
    for seed in range(2):
        rows = random.Random(seed).sample(ROWS, len(ROWS))
        got = person_groups(spark.createDataFrame(rows, LEGACY_EMPLOYEE).repartition(3)).collect()
        assert {r["old_id"]: tuple(r)[1:] for r in got} == expected and len(got) == len(ROWS)
    assert person_groups(spark.createDataFrame([], LEGACY_EMPLOYEE)).count() == 0
