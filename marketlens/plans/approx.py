"""Approximate and sampled summaries for cheap dashboards over very large data.

Distinct persons use mergeable HyperLogLog sketches (exact coupon lists for
small months), quantiles use Spark's bounded-memory percentile sketch,
frequent products are exact counts combined inside each task before the
shuffle, and the audit sample keeps only the first rows of each stratum in
every task before ranking, so no stratum is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.cleaning import dedupe_table
from marketlens.plans.common import categories, cleaned, is_live, month_of
from marketlens.sources.tables import raw_table


def approx_distinct_buyers_by_month(orders: DataFrame, buyers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct persons buying live orders per month.

    ``hll_sketch_agg`` with 2^14 buckets has a relative standard error near
    0.8%; below a few thousand distinct values the sketch keeps exact hash
    coupons, so small months come out exact.
    """
    rows = (
        orders.where(is_live() & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", month_of("order_purchase_timestamp").alias("month"))
        .join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
    )
    return (
        rows.groupBy("month")
        .agg(F.hll_sketch_agg("customer_unique_id", lg_k).alias("sketch"))
        .select("month", F.hll_sketch_estimate("sketch").cast("long").alias("approx_persons"))
        .orderBy("month")
    )


def approx_price_quantiles_by_category(lines: DataFrame, cats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of item price per category.

    ``percentile_approx`` returns values of the data with a rank error of
    at most n / accuracy.
    """
    q = F.percentile_approx(F.col("price"), [0.5, 0.9, 0.99], accuracy)
    return (
        lines.select("product_id", "price")
        .join(cats, "product_id")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
        .orderBy("category")
    )


def frequent_products(lines: DataFrame, share: float = 0.005) -> DataFrame:
    """Products making up at least ``share`` of all item rows, with their counts."""
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_count"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_count") >= F.lit(share) * total).orderBy(F.col("approx_count").desc(), "product_id")


def sampled_review_audit(reviews: DataFrame, per_stratum: int = 50, seed: int = 17) -> DataFrame:
    """Up to ``per_stratum`` reviews per score (NULL is a stratum), drawn without replacement.

    Each row's draw key is a seeded hash of its identity, so a fixed seed
    gives the same sample on any partitioning.  The row-number filter lets
    Spark keep only the leading rows of each stratum per task before the
    shuffle.
    """
    key = F.xxhash64(F.lit(seed), "review_id", "order_id")
    w = Window.partitionBy("review_score").orderBy(key, "review_id", "order_id")
    return (
        reviews.select("review_id", "order_id", "review_score", "review_comment_message")
        .withColumn("_draw", F.row_number().over(w))
        .where(F.col("_draw") <= per_stratum)
        .drop("_draw")
    )


def approx_distinct_buyers_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_buyers_by_month(*cleaned(spark, folder, "order_headers", "buyers"))


def approx_price_quantiles_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, products, names = cleaned(spark, folder, "order_lines", "catalog_products", "category_names")
    return approx_price_quantiles_by_category(lines, categories(products, names))


def frequent_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_products(*cleaned(spark, folder, "order_lines"))


def sampled_review_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Draws from the raw reviews, so that every row returned exists in the input as it is."""
    return sampled_review_audit(dedupe_table("order_reviews", raw_table(spark, folder, "order_reviews")))
