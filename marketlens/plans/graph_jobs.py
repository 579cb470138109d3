"""Graph and basket-mining queries over the co-purchase structure of orders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.graph import co_purchase_edges, connected_components, pagerank
from marketlens.plans.common import cleaned


def copurchase_components(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Clusters of products linked by co-purchase in at least ``min_orders`` orders."""
    edges = co_purchase_edges(lines).where(F.col("weight") >= min_orders)
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("product_id"), "component", "size").orderBy("product_id")


def product_pagerank(lines: DataFrame) -> DataFrame:
    """PageRank of products in the order-weighted co-purchase graph."""
    return pagerank(co_purchase_edges(lines)).select(F.col("node").alias("product_id"), "rank").orderBy("product_id")


def basket_association_rules(lines: DataFrame, min_share: float = 0.0005, min_count: int = 2, min_confidence: float = 0.05) -> DataFrame:
    """Frequent product sets and one-consequent rules over order baskets (FP-Growth).

    A basket is the set of distinct products of an order; a set is
    frequent when at least max(min_count, min_share * baskets) baskets hold
    it.  Rules S minus {y} -> y carry support, confidence and lift.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    ).cache()
    n = baskets.count()
    threshold = math.ceil(max(min_count, min_share * n))
    # FP-Growth keeps sets with count >= ceil(minSupport * n); aim half a basket below the threshold.
    model = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules
    out = rules.where(F.size("consequent") == 1).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"),
    )
    return out.orderBy(F.col("support").desc(), "consequent")


def copurchase_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return copurchase_components(*cleaned(spark, folder, "order_lines"))


def product_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_pagerank(*cleaned(spark, folder, "order_lines"))


def basket_association_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    return basket_association_rules(*cleaned(spark, folder, "order_lines"))
