"""Connected components of an edge list, for any orderable node type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovelake.session import Scratch


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row (node, component) per node of `edges`; the component is named
    after its smallest node.

    Alternating large-star and small-star steps: each step points a node's
    neighbours at the smallest node it knows, so chains halve and the number
    of rounds grows with the logarithm of the graph's diameter. The loop ends
    only when the edges form stars, whatever their number of rounds. A
    hub's smallest neighbour is a partial aggregate, and the join that follows
    lets adaptive execution split the hub's partition. Edges with a null end
    and loops are ignored.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark)
    current = scratch.store(
        edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("u") != F.col("v")))
        .distinct(), "component-edges")
    while not _is_star_forest(current):
        above, current = current, scratch.store(_small_star(_large_star(current)), "component-edges")
        scratch.drop(above)
    # Every edge now leads from a node to its component's smallest node.
    return (current.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("component")),
                                             F.struct(F.col("v").alias("node"), F.col("v").alias("component"))))
                           .alias("n")).select("n.*").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour or only larger ones."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("down")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("down")))).alias("e"))
    mixed = (ends.groupBy("e.node").agg(F.sum("e.down").alias("down"), F.count(F.lit(1)).alias("all"))
             .where("down > 1 or (down = 1 and all > 1)"))
    return mixed.isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node are joined to its smallest neighbour
    (or to the node itself when it is smaller)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are joined to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
