"""Merged person records against a merge done record by record in Python."""

import datetime as dt

from rostermill.plans.people import merge_records, person_groups
from rostermill.sources.legacy import Sources
from rostermill.sources.schemas import LEGACY_EMPLOYEE

PLACEHOLDER = dt.date(1900, 1, 1)


def by_hand(rows, person):
    """The merged rows and the kept id of every record."""
    members = {}
    for r in rows:
        members.setdefault(person[r["id"]], []).append(r)

    def rank(r):
        hired = r["anniversary"] if r["anniversary"] and r["anniversary"].date() != PLACEHOLDER else dt.datetime.min
        return ((r["status"] or "").rstrip(" ").lower() == "a", hired, r["id"])

    for group in members.values():
        group.sort(key=rank, reverse=True)
    merged = []
    for p, group in members.items():
        row = {}
        for c in group[0].asDict():
            filled = [r[c] for r in group if r[c] is not None and not (isinstance(r[c], str) and not r[c].strip(" "))]
            row[c] = filled[0] if filled and c not in ("id", "status") else group[0][c]
        bosses = [r["manager_id"] for r in group if r["manager_id"] is not None and person.get(r["manager_id"]) != p]
        boss = bosses[0] if bosses else None
        row["manager_id"] = members[person[boss]][0]["id"] if boss in person else boss
        merged.append(tuple(row.values()))
    return merged, {r["id"]: group[0]["id"] for group in members.values() for r in group}


def check(legacy):
    person = {r["old_id"]: r["person_id"] for r in person_groups(legacy).collect()}
    table, gone = merge_records(legacy)
    expected, kept = by_hand(legacy.collect(), person)
    assert table.schema.simpleString() == legacy.schema.simpleString()
    assert sorted(map(str, map(tuple, table.collect()))) == sorted(map(str, expected))
    assert {tuple(r) for r in gone.collect()} == {(a, b) for a, b in kept.items() if a != b}
    return table


def test_source_records(spark, sf001):
    table = check(Sources(spark, sf001).legacy_employee)
    external = [r["external_id"].rstrip(" ").lower() for r in table.collect() if (r["external_id"] or "").strip(" ")]
    assert len(external) == len(set(external))


def test_hand_written_records(spark):
    """Made-up records: a person who reports to their own earlier record, blanks, placeholders, unknown managers."""
    def record(i, status, external, title=None, manager=None, hired=None, phone=None):
        return (i, status, external, title, None, None, None, manager, None, None, hired, phone, None, None, None, None)
    old, new = dt.datetime(2001, 5, 1), dt.datetime(2020, 5, 1)
    rows = [record(1, "T", "X", "Clerk", 9, new, "1"), record(2, "a ", "x ", "  ", 1, dt.datetime(1900, 1, 1, 8), ""),
            record(3, "A", "X", None, None, None), record(4, "A", "Y", "", 1, old), record(5, "A", "Y", " ", 777, old),
            record(6, "A", None, "Boss", 6, old), record(9, "T", "Z", None, 2, old), record(8, "A", "z", None, None, new)]
    got = {r["id"]: r for r in check(spark.createDataFrame(rows, LEGACY_EMPLOYEE)).collect()}
    assert set(got) == {3, 5, 6, 8}
    assert (got[3]["title"], got[3]["manager_id"], got[3]["business_phone"]) == ("Clerk", 8, "1")
    assert got[5]["manager_id"] == 777 and got[6]["manager_id"] is None and got[8]["manager_id"] == 3
    assert merge_records(spark.createDataFrame([], LEGACY_EMPLOYEE))[0].count() == 0
