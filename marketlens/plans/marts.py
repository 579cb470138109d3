"""Tables that dashboards and other reports read: orders with all their facts, and buyers' areas over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import MICROS_PER_DAY, duration_micros, money, round_money, rounded_ratio
from marketlens.operators.current_state import latest_snapshots
from marketlens.plans.common import cleaned, lookup_join
from marketlens.plans.delivery import ARRIVAL, ESTIMATE, PURCHASE
from marketlens.sources.catalog import write_tables


def order_mart(orders: DataFrame, lines: DataFrame, payments: DataFrame, reviews: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per order in its current state, with its buyer, sales, payments, delivery and mean review score.

    Lines, payments and reviews are each summed per order first, so none
    multiplies another, and all joins share the partitioning by order_id.
    """
    sales = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(money("price")).alias("revenue"), F.sum(money("freight_value")).alias("freight")
    )
    paid = payments.groupBy("order_id").agg(F.sum(money("payment_value")).alias("paid"))
    scores = reviews.select("review_id", "order_id", "review_score").dropDuplicates(["review_id", "order_id"]).groupBy("order_id").agg(
        F.sum("review_score").alias("score"), F.count("review_score").alias("scored")
    )
    rows = latest_snapshots(orders)
    for facts in (sales, paid, scores):
        rows = rows.join(facts, "order_id", "left")
    rows = lookup_join(rows, buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
    total = lambda c: F.coalesce(round_money(F.col(c)), F.lit(0.0)).alias(c)
    return rows.select(
        "order_id", "customer_id", "customer_unique_id", "customer_state", "order_status", F.col(PURCHASE).alias("purchased_at"),
        (duration_micros(F.col(PURCHASE), F.col(ARRIVAL)) / F.lit(float(MICROS_PER_DAY))).alias("delivery_days"),
        (F.col(ARRIVAL) > F.col(ESTIMATE)).alias("is_late"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"), total("revenue"), total("freight"), total("paid"),
        rounded_ratio(F.col("score"), F.col("scored"), 2).alias("avg_review_score"),
    )


def buyer_address_history(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """The zip prefix each person ordered to, as periods without gaps; the last one has no end.

    Purchases at one time count once, with the smallest prefix, and a person
    who moves back gets a new period.
    """
    bought = (
        orders.where(F.col(PURCHASE).isNotNull()).select("customer_id", PURCHASE)
        .join(buyers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix"), "customer_id")
        .groupBy("customer_unique_id", F.col(PURCHASE).alias("valid_from")).agg(F.min("customer_zip_code_prefix").alias("customer_zip_code_prefix"))
    )
    in_time = Window.partitionBy("customer_unique_id").orderBy("valid_from")
    area = F.col("customer_zip_code_prefix")
    return (
        bought.withColumn("first", F.row_number().over(in_time) == 1).withColumn("moved", ~area.eqNullSafe(F.lag(area).over(in_time)))
        .where(F.col("first") | F.col("moved"))
        .select("customer_unique_id", area.cast("long").alias("customer_zip_code_prefix"), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))
    )


# ---- jobs over a raw folder -------------------------------------------------


def order_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order table and return it as read back."""
    mart = order_mart(*cleaned(spark, folder, "order_headers", "order_lines", "order_payments", "order_reviews", "buyers"))
    return write_tables(spark, {"order_mart": mart}, "marts")["order_mart"]


def buyer_address_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history table and return it as read back."""
    history = buyer_address_history(*cleaned(spark, folder, "buyers", "order_headers"))
    return write_tables(spark, {"buyer_address_history": history}, "marts")["buyer_address_history"]
