"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostermill.session import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or smaller) neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    moved = joined.where("b > a") if larger else joined.where("b <> least").unionByName(
        joined.select("a", F.col("a").alias("b"), "least"))
    return moved.select(F.col("least").alias("a"), "b").where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``component``) of each linked ``node``; ``links`` has the columns ``a`` and ``b``.

    Alternating rounds hang the neighbours of each node on the smallest one
    among them until only stars are left, in few rounds even for long chains.
    Every round is written to the shared folder; no neighbour list is ever
    gathered in one place.
    """
    links = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .where("a <> b").distinct())
    while True:
        after = materialize(_star(materialize(_star(links, larger=True)), larger=False))
        if after.count() == links.count() and after.join(links, ["a", "b"], "left_anti").isEmpty():
            break
        links = after
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
