import random

from rostermill.operators.hierarchy import ancestors, descendants
from rostermill.plans import org

# Reporting lines made up for the test: a tree, a two-cycle with a tail, a
# self-report, a missing manager and a loner.
EDGES = [(1, None), (2, 1), (3, 2), (4, 2), (5, 6), (6, 5), (7, 5), (8, 8), (9, 404), (10, 9),
         (11, None)]


def brute_chain(edges):
    boss = dict(edges)
    out = set()
    for start in boss:
        seen, cur, dist = {start}, start, 0
        while True:
            nxt = boss.get(cur)
            if nxt is None or nxt not in boss or nxt in seen:
                break
            dist += 1
            out.add((start, nxt, dist))
            seen.add(nxt)
            cur = nxt
    return out


def frame(spark):
    return spark.createDataFrame([(i, m, "A") for i, m in EDGES], "id long, manager_id long, status string")


def test_ancestors_match_brute_force(spark):
    got = {tuple(r) for r in ancestors(frame(spark)).collect()}
    assert got == brute_chain(EDGES)


def test_org_depth_and_cycles(spark):
    legacy = frame(spark)
    depth = {r["employee_id"]: (r["depth"], r["top_id"], r["chain_end"])
             for r in org.org_depth(legacy).collect()}
    assert depth[3] == (2, 1, "top")
    assert depth[1] == (0, None, "top")
    assert depth[7] == (2, 6, "cycle")
    assert depth[5] == (1, 6, "cycle")
    assert depth[8] == (0, None, "cycle")
    assert depth[10] == (1, 9, "missing")
    assert depth[9] == (0, None, "missing")
    cycles = sorted(tuple(r) for r in org.reporting_cycles(legacy).collect())
    assert cycles == [(5, 5, 2), (6, 5, 2), (8, 8, 1)]


def test_total_headcount_and_team(spark):
    legacy = frame(spark)
    chain = org.reporting_chain(legacy)
    totals = {r["manager_id"]: (r["total_reports"], r["direct_reports"])
              for r in org.total_headcount_under(legacy, chain).collect()}
    assert totals[1] == (3, 1)
    assert totals[5] == (2, 2)
    assert totals[6] == (2, 1)
    assert 8 not in totals
    team = {(r["employee_id"], r["distance"]) for r in descendants(legacy, 2).collect()}
    assert team == {(3, 1), (4, 1)}
    loop = {(r["employee_id"], r["distance"]) for r in descendants(legacy, 5).collect()}
    assert loop == {(6, 1), (7, 1)}


def test_depth_and_loops_of_random_lines(spark):
    pick = random.Random(4)
    edges = [(i, i - 1 if i % 40 else None) for i in range(80)]  # two lines of forty levels
    edges += [(i, pick.choice([None, 999, *range(80, 200)])) for i in range(80, 200)]
    edges += [(200 + i, 200 + (i + 1) % 23) for i in range(23)] + [(300, 205), (301, 300)]  # a long loop with a tail
    chain = brute_chain(edges)
    above = {i: sorted((d, a) for e, a, d in chain if e == i) for i, _ in edges}
    legacy = spark.createDataFrame(edges, "id long, manager_id long").repartition(5)
    got = {r["employee_id"]: (r["depth"], r["top_id"]) for r in org.org_depth(legacy).collect()}
    assert got == {i: (len(a), a[-1][1] if a else None) for i, a in above.items()}
    boss = dict(edges)
    loop = {i: {i} | {a for _, a in above[i]} for i in above if boss[above[i][-1][1] if above[i] else i] == i}
    got = org.reporting_cycles(legacy).collect()
    assert {tuple(r) for r in got} == {(i, min(ids), len(ids)) for i, ids in loop.items()} and len(got) == len(loop) >= 23
