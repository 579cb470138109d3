"""The co-purchase graph: edges, connected components and PageRank.

Edges come from the distinct products of each order: every pair a < b in
one basket is one co-occurrence, and an edge's weight is the number of
distinct orders holding both.  Pairs are formed inside each order, whose
size is bounded by the basket, and weights are combined per pair with
partial aggregation.  Both graph algorithms iterate as DataFrame joins
over the edge list, cutting lineage with reliable checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root


def co_purchase_edges(lines: DataFrame) -> DataFrame:
    """(src, dst, weight) with src < dst and weight = distinct orders holding both."""
    baskets = lines.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    a = baskets.select("order_id", F.col("product_id").alias("src"))
    b = baskets.select("order_id", F.col("product_id").alias("dst"))
    return (
        a.join(b, "order_id")
        .where(F.col("src") < F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id reachable.

    Alternating star contraction: each round first links every node's larger
    neighbours to its smallest one, then every node's smaller neighbours to
    the smallest of them.  The edges become stars around the smallest nodes
    in a number of rounds that grows with the logarithm of the longest
    chain; the loop ends when a round changes nothing.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL").checkpoint(eager=True)
    links = edges.where("src != dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")
    ).distinct()
    seen = None
    while True:
        links = _contract(links).checkpoint(eager=True)
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen:
            break
        seen = state
    own = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    return own.join(links, "node", "left").select("node", F.coalesce("root", "node").alias("component"))


def _contract(links: DataFrame) -> DataFrame:
    """One round of star contraction over (node, root) with root < node."""
    both = links.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(
        links.select(F.col("root").alias("u"), F.col("node").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("least"))
    large = (
        both.join(smallest, "u").where("v > u")
        .select(F.col("v").alias("node"), F.least("u", "least").alias("root")).distinct()
    )
    lowest = large.groupBy("node").agg(F.min("root").alias("least"))
    small = large.join(lowest, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return small.unionByName(lowest.withColumnRenamed("least", "root")).distinct()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iterations: int = 300, check_every: int = 10
) -> DataFrame:
    """Weighted PageRank on the undirected graph: (node, rank), ranks summing to 1.

    Power iteration; every ``check_every`` rounds the ranks are checkpointed
    and the L1 change of the last round is compared with ``tol``.  Ranks that
    still change after ``max_iterations`` rounds raise an error.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    out_weight = both.groupBy("src").agg(F.sum("weight").alias("_w"))
    transitions = both.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    transitions = transitions.checkpoint(eager=True)
    nodes = out_weight.select(F.col("src").alias("node")).checkpoint(eager=True)
    n = max(1, nodes.count())
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint(eager=True)

    def step(r: DataFrame) -> DataFrame:
        flow = transitions.join(r.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        return nodes.join(flow, "node", "left").select(
            "node", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
        )

    done = 0
    while done < max_iterations:
        for _ in range(check_every - 1):
            ranks = step(ranks)
        last = ranks.checkpoint(eager=True)
        ranks = step(last).checkpoint(eager=True)
        done += check_every
        delta = ranks.join(last.withColumnRenamed("rank", "_prev"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_prev")))
        ).first()[0]
        if delta is None or delta < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {delta} after {done} rounds")
