"""Connected components of graphs held in DataFrames, by randomised contraction.

Teams are linked by the games they played. Separate leagues never meet, so each component is one
league-season; sequential or global computations (Elo, least squares) then run per component
instead of per gender-season, which would grow with the number of leagues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstats.session import written


def connected_components(edges: DataFrame, group: list[str], src: str, dst: str) -> DataFrame:
    """Label every node of ``edges`` with the least node name of its component within ``group``.

    Returns ``group + ['node', 'component']``. In each round every node follows the first node among itself and
    its neighbours, and links between nodes become links between those they follow. "First" goes by name at the
    start, which settles stars around their least node at once, then by a new hash in every round, so that any
    graph, long chains too, is expected to lose a constant part of its nodes. The loop ends when no link is left.
    Each round's tables are written to the shared folder: a lost executor costs one round at most.
    """
    a, b = F.col(src), F.col(dst)
    links = written(edges.where(a.isNotNull() & b.isNotNull()).select(
        *group, F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "links")
    rounds: list[DataFrame] = []
    while not rounds or not links.isEmpty():
        rounds.append(written(_leaders(links, group, len(rounds)), "leaders"))
        for end in ("a", "b"):
            leaders = rounds[-1].select(*group, F.col("node").alias(end), "leader")
            links = links.join(leaders, group + [end]).drop(end).withColumnRenamed("leader", end)
        links = written(links.where("a != b").select(
            *group, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")

    labels = rounds.pop()
    while rounds:  # those whom a node follows may follow others in later rounds
        later = labels.select(*group, F.col("node").alias("leader"), F.col("leader").alias("_last"))
        labels = rounds.pop().join(later, group + ["leader"], "left").select(
            *group, "node", F.coalesce("_last", "leader").alias("leader"))
    labels = written(labels, "labels")
    names = labels.groupBy(*group, "leader").agg(F.min("node").alias("component"))
    return written(labels.join(names, group + ["leader"]).select(*group, "node", "component"), "components")


def _leaders(links: DataFrame, group: list[str], number: int) -> DataFrame:
    """``group + ['node', 'leader']``: the first in this round's order among each node and its neighbours."""
    def placed(node: str) -> Column:
        order = F.xxhash64(node, F.lit(number)) if number else F.lit(0).cast("long")
        return F.struct(order.alias("order"), F.col(node).alias("name"))

    ends = links.select(*group, F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(*group, F.col("b").alias("node"), F.col("a").alias("other")))
    return ends.groupBy(*group, "node").agg(F.min(placed("other")).alias("first")).select(
        *group, "node", F.least("first", placed("node"))["name"].alias("leader"))
