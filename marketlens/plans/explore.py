"""Data behind the exploratory charts: frequency tables, monthly volume, price spread.

Each summary aggregates on the executors and returns a small DataFrame;
raw prices are never brought to the driver.  The price cap is an exact
linearly interpolated percentile from the distributed quantile operator, and
one-row results (cap, bounds) reach every row as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import percent
from marketlens.operators.quantiles import exact_quantiles, scalars
from marketlens.plans.catalogue import category_item_counts
from marketlens.plans.common import cleaned, month_of


def value_counts(df: DataFrame, col: str, by_value: bool = False) -> DataFrame:
    """Rows per non-NULL value: most frequent first (then value), or by value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(col) if by_value else counts.orderBy(F.col("n").desc(), F.col(col).asc())


def order_status_counts(orders: DataFrame) -> DataFrame:
    return value_counts(orders, "order_status")


def payment_type_share(payments: DataFrame) -> DataFrame:
    """Rows per non-NULL payment type and their share of typed rows (1 place)."""
    counts = payments.where(F.col("payment_type").isNotNull()).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select(
        "payment_type", "n", percent(F.col("n"), F.sum("n").over(Window.partitionBy()), 1).alias("pct")
    ).orderBy(F.col("n").desc(), F.col("payment_type").asc())


def review_score_counts(reviews: DataFrame) -> DataFrame:
    return value_counts(reviews, "review_score", by_value=True)


def monthly_order_volume(orders: DataFrame) -> DataFrame:
    """Order rows per purchase month, whatever the status and with or without items."""
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(month_of("order_purchase_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("month")
    )


def price_quantile(lines: DataFrame, q: float = 0.99, col: str = "price") -> DataFrame:
    """Exact ``q`` quantile of a column, linearly interpolated, as ``price_cap``."""
    return exact_quantiles(lines, [col], q, ["price_cap"])


def price_clip(lines: DataFrame, q: float = 0.99, col: str = "price") -> DataFrame:
    """Every item row with its price capped at the ``q`` quantile; NULL stays NULL."""
    cap = scalars(price_quantile(lines, q, col))["price_cap"]
    return lines.withColumn(col, F.when(F.col(col) > cap, cap).otherwise(F.col(col)))


def price_histogram(lines: DataFrame, bins: int = 60, q: float = 0.99, col: str = "price") -> DataFrame:
    """Equal-width bins of the capped price from its minimum to the cap.

    The last bin includes its upper edge; empty bins appear with n = 0; a
    constant column widens the range by 0.5 on each side.
    """
    spark = lines.sparkSession
    clipped = price_clip(lines, q, col).where(F.col(col).isNotNull()).select(F.col(col).alias("x"))
    bounds = scalars(
        clipped.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0")).select(
            F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
            F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
        )
    )
    lo, hi = bounds["lo"], bounds["hi"]
    binned = (
        clipped.select(F.least(F.width_bucket("x", lo, hi, F.lit(bins)), F.lit(bins)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (lo + (F.col("id") - 1) * (hi - lo) / bins).alias("lo"),
        (lo + F.col("id") * (hi - lo) / bins).alias("hi"),
    )
    return (
        edges.join(F.broadcast(binned), "bin", "left")
        .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
        .orderBy("bin")
    )


def chart_data(orders, payments, reviews, lines, products, names) -> DataFrame:
    """The six chart panels as one long table: (chart, label, value).

    Panels: order status counts, payment type counts, review score counts,
    monthly order volume, top categories by item rows and the price
    histogram (label = bin lower edge).
    """
    s = F.col
    panels = [
        order_status_counts(orders).select(F.lit("order_status").alias("chart"), s("order_status").alias("label"), s("n").cast("double").alias("value")),
        payment_type_share(payments).select(F.lit("payment_type").alias("chart"), s("payment_type").alias("label"), s("n").cast("double").alias("value")),
        review_score_counts(reviews).select(F.lit("review_score").alias("chart"), s("review_score").cast("string").alias("label"), s("n").cast("double").alias("value")),
        monthly_order_volume(orders).select(F.lit("monthly_orders").alias("chart"), s("month").alias("label"), s("n").cast("double").alias("value")),
        category_item_counts(lines, products, names).select(F.lit("top_categories").alias("chart"), s("category").alias("label"), s("n").cast("double").alias("value")),
        price_histogram(lines).select(F.lit("price_histogram").alias("chart"), F.format_number("lo", 2).alias("label"), s("n").cast("double").alias("value")),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


# ---- jobs over a raw folder -------------------------------------------------


def order_status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_counts(*cleaned(spark, folder, "order_headers"))


def payment_type_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_type_share(*cleaned(spark, folder, "order_payments"))


def review_score_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_score_counts(*cleaned(spark, folder, "order_reviews"))


def monthly_order_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_order_volume(*cleaned(spark, folder, "order_headers"))


def price_quantile_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_quantile(*cleaned(spark, folder, "order_lines"))


def price_clip_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_clip(*cleaned(spark, folder, "order_lines")).select("order_id", "order_item_id", "price")


def price_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_histogram(*cleaned(spark, folder, "order_lines"))


def chart_data_pack_job(spark: SparkSession, folder: str) -> DataFrame:
    return chart_data(
        *cleaned(spark, folder, "order_headers", "order_payments", "order_reviews", "order_lines", "catalog_products", "category_names")
    )
