"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def _pull_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    ``larger_only`` moves only neighbours larger than the node; otherwise the
    smaller neighbours and the node itself are moved.
    """
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links
    # In ``links`` the node a is the smaller one of each pair.
    node, other = ("a", "b") if larger_only else ("b", "a")
    around = around.select(F.col(node).alias("node"), F.col(other).alias("other"))
    least = around.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    moved = around.join(least, "node")
    if larger_only:
        moved = moved.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        moved = moved.select(F.col("least").alias("a"), F.col("other").alias("b")).unionByName(
            least.select(F.col("least").alias("a"), F.col("node").alias("b"))
        )
    return moved.where("a != b").distinct()


def _all_settled(links: DataFrame) -> bool:
    """Whether every node b hangs on one node a that hangs on no other."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), "b")
    hung = ends.groupBy("node").agg(F.count_if(F.col("node") == F.col("b")).alias("up"), F.count("*").alias("all"))
    return not hung.agg(F.count_if(F.expr("up > 1 or (up = 1 and `all` > 1)"))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node: node and class, the smallest node it is connected to.

    ``links`` has the columns a and b. The links are rewired in turns until
    every node hangs on the smallest one of its component; the number of turns
    grows with the logarithm of the longest chain.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
    settled = False
    while not settled:
        links = materialize(_pull_to_smallest(_pull_to_smallest(links, True), False), "components")
        settled = _all_settled(links)
    tops = links.select(F.col("a").alias("node"), F.col("a").alias("class")).distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("class")).unionByName(tops)
