"""Weighted PageRank of an undirected graph, to a proven precision.

In an undirected graph all nodes without edges share one rank, which has a
closed form, and the others solve a linear system whose matrix has its
eigenvalues within the damping factor on both sides of zero. Chebyshev steps
solve such a system in about a third of the rounds of plain power iteration.
A round ends the search once its residual proves every rank to be precise:
measured relative to the nodes' weighted degrees, the error is at most the
residual over one minus the damping factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from groovelake.session import Scratch


def page_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, precision: float = 1e-5) -> DataFrame:
    """Rank of every node: the long-run share of a random walk's steps there.

    `nodes` holds distinct ids in its only column; `edges` (a, b, weight) holds
    each pair of nodes at most once, with a positive weight and no loops. The walk
    follows an edge with probability `damping`, chosen in proportion to the
    weights, and otherwise, or from a node without edges, goes to any node.
    Returns (node, rank), each within `precision` of its exact value in
    relative terms. Each round is one join and one aggregate, written to the
    shared folder, so a lost executor costs no more than its round. Nothing that
    grows with the graph passes through the driver: edges stay dealt by their
    source, and the ranks, keyed by short numbers, are shuffled to them.
    """
    spark = nodes.sparkSession
    scratch = Scratch(spark)
    named = scratch.store(nodes.toDF("name").withColumn("node", F.monotonically_increasing_id()), "rank-nodes")
    ends = [named.select(F.col("name").alias(end), F.col("node").alias(number)) for end, number in (("a", "source"), ("b", "node"))]
    numbered = scratch.store(edges.join(ends[0], "a").join(ends[1], "b").select("source", "node", "weight"), "rank-pairs")
    both = numbered.union(numbered.select("node", "source", "weight"))
    both = both.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source").persist()
    state = both.groupBy("node").agg(F.sum("weight").cast("double").alias("degree"))
    state = scratch.store(state, "rank-degrees")
    total, linked = named.count(), state.agg(F.sum("degree").alias("degree"), F.count(F.lit(1)).alias("nodes")).first()
    # What any node gets from jumps, and all that a node without edges has.
    base = (1 - damping) / (total - damping * (total - linked.nodes) or 1)
    ranks = state.select("node", F.col("degree").alias("rank"))
    if linked.nodes:
        spread = (1 - base * total) / linked.degree
        state = state.select("node", "degree", F.lit(0.0).alias("before"), (base + spread * F.col("degree")).alias("rank"))
        # A round's step: the plain one first, then ever closer to the best constant one.
        factor = 1.0
        while True:
            shares = state.select(F.col("node").alias("source"), (F.col("rank") / F.col("degree")).alias("share"))
            received = (both.join(shares.hint("shuffle_hash"), "source").groupBy("node").agg(F.sum(F.col("share") * F.col("weight")).alias("received")))
            residual = base + damping * F.col("received") - F.col("rank")
            moved = received.join(state.hint("shuffle_hash"), "node").select(
                "node", "degree", F.col("rank").alias("before"),
                (factor * (residual + F.col("rank") - F.col("before")) + F.col("before")).alias("rank"),
                (F.abs(residual) / F.col("degree")).alias("off"), (F.col("degree") / F.col("rank")).alias("scale"))
            worst = Observation()
            above, state = state, scratch.store(moved.observe(worst, F.max("off").alias("off"), F.max("scale").alias("scale")), "ranks")
            scratch.drop(above)
            if worst.get["off"] * worst.get["scale"] <= precision * (1 - damping):
                ranks = state.select("node", F.col("before").alias("rank"))
                break
            factor = 1 / (1 - damping**2 / 2) if factor == 1.0 else 1 / (1 - damping**2 * factor / 4)
    both.unpersist()
    return named.join(ranks, "node", "left").select(F.col("name").alias("node"), F.coalesce("rank", F.lit(base)).alias("rank"))
