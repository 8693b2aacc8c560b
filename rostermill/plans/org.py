"""Organization reports over the legacy reporting lines (any status, cycles included)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.operators.hierarchy import ancestors, climb, descendants, line_ends, loops, valid_edges
from rostermill.operators.skew import hot_keys, salted_join, task_count
from rostermill.plans.staging import is_active
from rostermill.session import materialize


def reporting_chain(legacy: DataFrame) -> DataFrame:
    """Every legacy record paired with each manager up its reporting line, with the distance."""
    return ancestors(legacy, "id", "manager_id").select(
        "employee_id", "ancestor_id", F.col("distance").cast("int").alias("distance"))


def org_depth(legacy: DataFrame) -> DataFrame:
    """Per record: levels above it, the top of its line (NULL at depth 0) and how the line ends."""
    return line_ends(legacy).select(F.col("record").alias("employee_id"), F.col("depth").cast("int").alias("depth"),
                                    "top_id", "chain_end")


def reporting_cycles(legacy: DataFrame) -> DataFrame:
    """Records on a reporting loop, with the loop's smallest id and its length."""
    edges = materialize(valid_edges(legacy))
    return loops(edges, climb(edges)).select(F.col("node").alias("employee_id"), F.col("loop").alias("cycle_id"),
                                             F.col("length").cast("int").alias("cycle_length"))


def total_headcount_under(legacy: DataFrame, chain: DataFrame) -> DataFrame:
    """Per manager with at least one report: all direct and indirect reports, active ones, direct ones."""
    status = legacy.select(F.col("id").alias("__emp"), is_active("status").alias("__active"))
    below = (chain.join(status, chain["employee_id"] == status["__emp"], "left")
             .groupBy(F.col("ancestor_id").alias("manager_id"))
             .agg(F.count(F.lit(1)).alias("total_reports"),
                  F.count(F.when(F.col("__active"), 1)).alias("active_reports")))
    direct = (legacy.where(F.col("manager_id").isNotNull())
              .groupBy(F.col("manager_id").alias("__mgr")).agg(F.count(F.lit(1)).alias("__direct")))
    joined = below.join(direct, below["manager_id"] == direct["__mgr"], "left")
    return joined.select("manager_id", "total_reports", "active_reports",
                         F.coalesce("__direct", F.lit(0)).cast("bigint").alias("direct_reports"))


def team_members_under(legacy: DataFrame, manager_id: int) -> DataFrame:
    """Everyone in one manager's organization, direct and indirect, with distance and names."""
    team = descendants(legacy, manager_id, "id", "manager_id")
    people = legacy.select(F.col("id").alias("employee_id"), "status", "first_name", "last_name")
    return team.join(people, "employee_id").select(
        "employee_id", F.col("distance").cast("int").alias("distance"), "status", "first_name",
        "last_name")


def fill_managers(employee: DataFrame, staged: DataFrame, legacy: DataFrame) -> DataFrame:
    """Give employees whose manager was not loaded the next loaded manager up the legacy line.

    Managers who are loaded stay. For all others the line is followed through
    records of any status; it gives no manager where it ends, names an unknown
    record or comes back to one already passed. Returns ``employee`` with the
    new ``manager_id`` and ``levels_up``, the steps from the employee to that
    manager. Doing this again changes nothing.
    """
    ids = staged.select(F.col("employee_id").alias("__id"), "old_id", "old_manager_id")
    tasks = task_count(employee, staged)
    placed = materialize(salted_join(employee, "employee_id", ids, "__id", "left", hot=[], tasks=tasks).drop("__id"))
    loaded = materialize(placed.where("old_id IS NOT NULL").groupBy(F.col("old_id").alias("record")).agg(F.min("employee_id").alias("next_id")))

    # Only records that were not loaded are climbed through, so a line ends at the first loaded one.
    gaps = salted_join(valid_edges(legacy), "child", loaded.select("record"), "record", "left", hot=[],
                       tasks=task_count(legacy, loaded)).where("record IS NULL").drop("record")
    ended = climb(gaps).where("ended")
    above = salted_join(ended, "at", loaded, "record", tasks=task_count(ended, loaded)).select(F.col("node").alias("record"), "at", "steps", "next_id")
    direct = loaded.select("record", F.col("record").alias("at"), F.lit(0).cast("long").alias("steps"), "next_id")
    lines = materialize(direct.unionByName(above))
    found = salted_join(placed, "old_manager_id", lines, "record", "left", tasks=task_count(placed, lines))

    present = employee.select(F.col("employee_id").alias("__manager")).distinct()
    stays, leads = F.col("__manager").isNotNull(), F.col("at") != F.col("old_id")
    level = F.when(leads, F.col("steps") + 1)
    return salted_join(found, "manager_id", present, "__manager", "left", hot=hot_keys(placed, "manager_id"), tasks=tasks).select(
        *[c for c in employee.columns if c != "manager_id"],
        F.when(stays, F.col("manager_id")).when(leads, F.col("next_id")).alias("manager_id"),
        F.when(stays, F.coalesce(level, F.lit(1))).otherwise(level).cast("long").alias("levels_up"),
    ).select(*employee.columns, "levels_up")
