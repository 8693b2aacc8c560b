"""Reporting lines: walks up and down a parent-key hierarchy that may hold cycles.

Each record names at most one manager, so walking up from a record is a
path. A walk stops when the manager id is NULL, names no record, or names a
record already visited on this walk (the start included).

Where only the end of each line matters (``climb``), steps double in length and
each record stays one row. Where every pair of a record and a manager is asked for
(``ancestors``), walks advance one level per iteration for every record at once: the frontier
of (start, current) pairs joins the edge table on the current record. Each
frontier row carries the ids it has visited, so cycles stop without a global
visited set; the array is as long as the walk, not as large as any group.
Frontiers are checkpointed each level, which keeps lineage short and lets a
lost executor recompute one level only. A manager with very many reports
makes one join key hot; ``lookup_join`` serves such keys by broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.operators.skew import lookup_join, salted_join, task_count
from rostermill.session import materialize


def valid_edges(nodes: DataFrame, key: str = "id", parent: str = "manager_id") -> DataFrame:
    """(child, parent) pairs whose parent exists as a record."""
    ids = nodes.select(F.col(key).alias("__parent_id")).distinct()
    edges = nodes.where(F.col(parent).isNotNull()).select(
        F.col(key).alias("child"), F.col(parent).alias("parent"))
    return salted_join(edges, "parent", ids, "__parent_id", tasks=task_count(nodes)).drop("__parent_id")


def ancestors(nodes: DataFrame, key: str = "id", parent: str = "manager_id") -> DataFrame:
    """All (employee_id, ancestor_id, distance) pairs of the reporting lines in ``nodes``."""
    edges = materialize(valid_edges(nodes, key, parent))
    frontier = materialize(edges.where(F.col("child") != F.col("parent")).select(
        F.col("child").alias("employee_id"), F.col("parent").alias("ancestor_id"),
        F.lit(1).alias("distance"), F.array("child", "parent").alias("__path")))
    levels = []
    size = frontier.count()
    while size:
        levels.append(frontier.select("employee_id", "ancestor_id", "distance"))
        step = lookup_join(frontier, "ancestor_id", edges, "child", total=size)
        nxt = step.where(~F.array_contains("__path", F.col("parent"))).select(
            "employee_id", F.col("parent").alias("ancestor_id"),
            (F.col("distance") + 1).alias("distance"),
            F.concat("__path", F.array("parent")).alias("__path"))
        frontier = materialize(nxt)
        size = frontier.count()
    if not levels:
        return frontier.select("employee_id", "ancestor_id", "distance")
    return reduce(DataFrame.unionByName, levels)


def descendants(nodes: DataFrame, root: int, key: str = "id", parent: str = "manager_id") -> DataFrame:
    """(employee_id, distance) of every record that has ``root`` as an ancestor; ``root`` excluded.

    Walks down from ``root`` level by level. With one manager per record, a
    record can only be reached again through a cycle that contains ``root``,
    so excluding ``root`` is the only visited check needed.
    """
    edges = valid_edges(nodes, key, parent).where(F.col("child") != F.lit(root))
    edges = materialize(edges)
    frontier = materialize(edges.where(F.col("parent") == F.lit(root))
                           .select(F.col("child").alias("employee_id"), F.lit(1).alias("distance")))
    levels = []
    while not frontier.isEmpty():
        levels.append(frontier)
        nxt = frontier.join(edges, frontier["employee_id"] == edges["parent"]).select(
            F.col("child").alias("employee_id"), (F.col("distance") + 1).alias("distance"))
        frontier = materialize(nxt)
    if not levels:
        return frontier
    return reduce(DataFrame.unionByName, levels)


def climb(edges: DataFrame) -> DataFrame:
    """Follow the line of every ``child`` to its end; the steps get twice as long in each round.

    Returns for each child as ``node``: where the line is ``at``, after how many
    ``steps``, the lowest id on the way and whether the line has ``ended`` there.
    Lines that have not ended lead into a loop, and ``at`` is then on that loop.
    There is one row per child in every round, and rounds grow with the
    logarithm of the longest line.
    """
    rows = edges.select(F.col("child").alias("node"), F.col("parent").alias("at"), F.lit(1).cast("long").alias("steps"),
                        F.least("child", "parent").alias("lowest"), F.lit(False).alias("ended"))
    rows = materialize(rows)
    length, circling, before = 1, rows.count(), -1
    # A line that has an end loses a record in every round. So once none is lost, only loops are left.
    while circling and not (circling == before and length >= circling):
        ahead = rows.select(*[F.col(c).alias(f"__{c}") for c in rows.columns])
        moved = lookup_join(rows.where("NOT ended"), "at", ahead, "__node", "left", total=circling).select(
            "node", F.coalesce("__at", "at").alias("at"), (F.col("steps") + F.coalesce("__steps", F.lit(0))).alias("steps"),
            F.least("lowest", "__lowest").alias("lowest"), F.coalesce("__ended", F.lit(True)).alias("ended"))
        rows = materialize(rows.where("ended").unionByName(moved))
        length, before, circling = 2 * length, circling, rows.where("NOT ended").count()
    return rows


def loops(edges: DataFrame, climbed: DataFrame) -> DataFrame:
    """Every record on a loop: its ``loop`` (the lowest id on it), the loop's ``length``, and who reports to it there."""
    circling = climbed.where("NOT ended")
    nodes = circling.join(circling.select(F.col("at").alias("node")).distinct(), "node", "left_semi") \
        .select("node", F.col("lowest").alias("loop"))
    sized = nodes.join(nodes.groupBy("loop").agg(F.count(F.lit(1)).alias("length")), "loop")
    below = edges.join(nodes.select(F.col("node").alias("child")), "child", "left_semi")
    return sized.join(below, sized["node"] == below["parent"]).select("node", "loop", "length", F.col("child").alias("below"))


def line_ends(nodes: DataFrame, key: str = "id", parent: str = "manager_id") -> DataFrame:
    """Per record: levels above it (``depth``), its top ancestor, and why its line ends there.

    ``chain_end`` is ``top`` (NULL manager id), ``missing`` (manager id names no record)
    or ``cycle`` (the next manager was already visited).
    """
    edges = materialize(valid_edges(nodes, key, parent))
    climbed = climb(edges)
    on_loop = materialize(loops(edges, climbed))
    leading = edges.join(climbed.where("NOT ended").select(F.col("node").alias("child")), "child", "left_semi") \
        .join(on_loop.select(F.col("node").alias("child")), "child", "left_anti")
    entered = climb(leading).select(F.col("node").alias("record"), "at", "steps").unionByName(
        on_loop.select(F.col("node").alias("record"), F.col("node").alias("at"), F.lit(0).cast("long").alias("steps")))
    around = (F.col("steps") + F.col("length") - 1).alias("depth")
    circling = entered.join(on_loop, entered["at"] == on_loop["node"]).select(
        "record", around, F.when(around > 0, F.col("below")).alias("top_id"), F.lit("cycle").alias("chain_end"))

    ends = nodes.join(edges.select(F.col("child").alias(key)), key, "left_anti").select(
        F.col(key).alias("__end"), F.when(F.col(parent).isNull(), "top").otherwise("missing").alias("chain_end"))
    ended = lookup_join(climbed.where("ended"), "at", ends, "__end").select(
        F.col("node").alias("record"), F.col("steps").alias("depth"), F.col("at").alias("top_id"), "chain_end")
    alone = ends.select(F.col("__end").alias("record"), F.lit(0).cast("long").alias("depth"),
                        F.lit(None).cast("long").alias("top_id"), "chain_end")
    return ended.unionByName(circling).unionByName(alone)
