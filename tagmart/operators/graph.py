"""Graphs of skills with DataFrame operations only: which skills hang together, and the easiest way from one to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmart.sources.tables import new_run_folder, stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (``node``, ``root``) per linked node; ``root`` is the smallest node reachable from it.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest one, then its
    smaller neighbours to the smallest. Each step only replaces links, so their number never exceeds the first
    step's, and the number of rounds grows with the logarithm of a component's length. A node with many neighbours
    is summed before the shuffle; its neighbour list is joined, never gathered.
    Nulls link nothing; links of a node to itself and repeated links are ignored.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    before = None
    while True:
        # Larger neighbours of each node move to the node's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            edges.select(F.col("u").alias("x"), F.col("v").alias("u")).join(least, "u")
            .select(F.col("x").alias("u"), F.col("m").alias("v")).distinct()
        )
        # Smaller neighbours, and the node itself, move to the smallest.
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(smallest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct()
        )
        edges = stored(small)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def easiest_paths(starts: DataFrame, links: DataFrame, group: str) -> DataFrame:
    """For every ``group``, the easiest path from any of its starting nodes to every node that links lead to.

    ``starts`` holds ``group`` and ``node``; ``links`` holds ``a``, ``b`` and a positive ``effort``, good in both directions.
    Returns ``group``, ``node``, ``effort`` and ``path``, the nodes from the start on; a start has effort 0. Of equally
    easy paths the one with the fewest nodes wins, then the first in order, compared node by node.

    Every round takes only the nodes whose best path has just changed one link further, and keeps the best path per
    group and node, so the rounds grow with the links of the longest path and the rows with groups times nodes.
    """
    folder = new_run_folder(links.sparkSession, "easiest_paths")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        """Rows as a table whose size Spark knows; a checkpoint passes on its plan's estimate, which every round would square."""
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")

    both = kept(links.select("a", "b", "effort").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "effort")), "links")
    best = F.struct(F.lit(0).cast("long").alias("effort"), F.lit(1).alias("nodes"), F.array("node").alias("path"))
    first = starts.where("node IS NOT NULL").select(group, "node").distinct()
    known, rounds = kept(first.select(group, "node", best.alias("best"), F.lit(True).alias("fresh")), "0"), 0
    places = known.select("node").unionByName(both.select(F.col("a").alias("node"))).distinct().count() + 1
    while not known.where("fresh").isEmpty():
        settled = known.select(group, "node", "best", F.lit(False).alias("fresh"))
        reached = one_link_further(known.where("fresh"), both, group, places).withColumn("fresh", F.lit(True))
        # Of equal paths the settled one stays, so a round without better paths is the last.
        choice = F.min(F.struct("best", "fresh"))
        rounds += 1
        known = kept(settled.unionByName(reached).groupBy(group, "node").agg(choice.alias("c")).select(group, "node", "c.best", "c.fresh"), str(rounds))
    return known.select(group, "node", F.col("best.effort").alias("effort"), F.col("best.path").alias("path"))


def one_link_further(paths: DataFrame, links: DataFrame, group: str, places: int) -> DataFrame:
    """The best path (``best``) per group and node among those that continue one of ``paths`` by one link.

    A node can be reached from all others, so candidates are compared as one number each: the effort, then the place of
    the path continued among its group's, of which there are fewer than ``places``. Only the winners get their path.
    """
    order = Window.partitionBy(group).orderBy("best.nodes", "best.path")
    ranked = paths.select(group, F.col("node").alias("a"), "best", F.row_number().over(order).cast("long").alias("place"))
    cost = (F.col("so_far") + F.col("effort")) * F.lit(places).cast("long") + F.col("place")
    least = (
        ranked.select(group, "a", "place", F.col("best.effort").alias("so_far")).join(links, "a")
        .groupBy(group, F.col("b").alias("node")).agg(F.min(cost).alias("cost"))
        .select(group, "node", F.expr(f"cost div {places}").alias("effort"), (F.col("cost") % places).alias("place"))
    )
    path = F.struct("effort", (F.col("best.nodes") + 1).alias("nodes"), F.concat("best.path", F.array("node")).alias("path"))
    return least.join(ranked.select(group, "place", "best"), [group, "place"]).select(group, "node", path.alias("best"))
