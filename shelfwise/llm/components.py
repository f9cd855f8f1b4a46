"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of edges ``a``, ``b``.

    Large-star and small-star steps alternate until every node hangs on the smallest one.  Both
    are a minimum per node and a join, so a node with very many edges needs no task of its own.
    """
    work_root(edges.sparkSession)

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        """Hang the larger (or the smaller) neighbours of every node on its smallest neighbour."""
        near = pairs.union(pairs.select("b", "a")).toDF("u", "v") if large else pairs.toDF("u", "v")
        least = near.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("least"))
        hung = near.join(least, F.col("u") == F.col("w")).withColumn("least", F.least("u", "least"))
        moved = hung.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("least").alias("b"))
        if not large:
            moved = hung.select(F.col("v").alias("a"), F.col("least").alias("b")).union(hung.select("u", "least"))
        return moved.where("a != b").distinct()

    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        pairs = star(star(pairs, large=True), large=False).checkpoint()
        # Done when all edges lead to nodes that lead nowhere: the graph is a set of stars.
        if pairs.join(pairs.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty() and \
                pairs.groupBy("a").count().where("count > 1").isEmpty():
            break
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
