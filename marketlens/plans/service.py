"""Customer service reports: overdue orders, what lateness costs, freight by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import MICROS_PER_DAY, duration_micros, mean_money, money, percent, percent_money, rounded_ratio
from marketlens.plans.common import cleaned, is_delivered, is_live, lookup_join
from marketlens.plans.delivery import APPROVED, ARRIVAL, CARRIER, ESTIMATE, PURCHASE, haversine_km
from marketlens.schemas import DELIVERED, LIVE_EXCLUDED


def overdue_open_orders(orders: DataFrame) -> DataFrame:
    """Orders still on their way after the promised date, longest overdue first.

    Today is the latest purchase time.  An order is open when a snapshot is
    live and none is delivered, canceled or unavailable or has an arrival, so
    an older snapshot never reopens it.
    """
    closed = F.coalesce(F.col("order_status").isin(DELIVERED, *LIVE_EXCLUDED), F.lit(False)) | F.col(ARRIVAL).isNotNull()
    states = orders.groupBy("order_id").agg(
        F.bool_or(is_live()).alias("live"),
        F.bool_or(closed).alias("closed"),
        F.max(ESTIMATE).alias("due"),
        F.count(CARRIER).alias("carrier"),
        F.count(APPROVED).alias("approved"),
    )
    today = orders.agg(F.max(PURCHASE)).scalar()
    stage = F.when(F.col("carrier") > 0, "carrier").when(F.col("approved") > 0, "approved").otherwise("purchased")
    return (
        states.where(F.col("live") & ~F.col("closed")).withColumn("today", today).where(F.col("due") < F.col("today"))
        .select("order_id", (duration_micros(F.col("due"), F.col("today")) / F.lit(float(MICROS_PER_DAY))).alias("days_overdue"), stage.alias("last_stage"))
        .orderBy(F.col("days_overdue").desc(), "order_id")
    )


def late_delivery_impact(orders: DataFrame, reviews: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per whole day early or late: orders, mean review score and the share of buyers who came back.

    A buyer came back when the same person has a live order of another id,
    bought after this one arrived.  Each person's latest purchases of two
    different orders are enough to tell, so no order meets all others of its buyer.
    """
    timed = is_delivered() & F.col(ARRIVAL).isNotNull() & F.col(ESTIMATE).isNotNull()
    late = F.when(timed, duration_micros(F.col(ESTIMATE), F.col(ARRIVAL)))
    delivered = orders.groupBy("order_id").agg(F.max(late).alias("late"), F.max(ARRIVAL).alias("arrived")).where(F.col("late").isNotNull()).select(
        "order_id", "arrived", F.floor(F.col("late") / F.lit(MICROS_PER_DAY)).alias("days_late")
    )
    owned = orders.select("order_id", "customer_id", PURCHASE, "order_status").join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
    bought = owned.where(is_live()).groupBy("customer_unique_id", "order_id").agg(F.max(PURCHASE).alias("bought"))
    newest = Window.partitionBy("customer_unique_id").orderBy(F.col("bought").desc_nulls_last(), "order_id")
    latest = bought.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= 2).select(
        "customer_unique_id", F.col("order_id").alias("other"), "bought"
    )
    back = (
        owned.select("order_id", "customer_unique_id").distinct().join(latest, "customer_unique_id").join(delivered, "order_id")
        .where((F.col("other") != F.col("order_id")) & (F.col("bought") > F.col("arrived")))
        .select("order_id").distinct().withColumn("returned", F.lit(1))
    )
    scores = reviews.select("review_id", "order_id", "review_score").dropDuplicates(["review_id", "order_id"]).groupBy("order_id").agg(
        F.sum("review_score").alias("score"), F.count("review_score").alias("scored")
    )
    return (
        delivered.join(back, "order_id", "left").join(scores, "order_id", "left").groupBy("days_late")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("score").alias("score"), F.sum("scored").alias("scored"), F.count("returned").alias("returned"))
        .select("days_late", "orders", rounded_ratio(F.col("score"), F.col("scored"), 2).alias("avg_review_score"), percent(F.col("returned"), F.col("orders"), 2).alias("returned_pct"))
        .orderBy("days_late")
    )


def freight_by_distance_band(
    orders: DataFrame, lines: DataFrame, buyers: DataFrame, sellers: DataFrame, zips: DataFrame, width_km: int = 100
) -> DataFrame:
    """Freight of item rows by distance from seller to buyer, in bands of ``width_km``.

    A line counts once for each customer of its order, and once when there is
    none.  Lines without a known distance form the band null.  Item rows are
    summed per order and seller before they are located.
    """
    centre = zips.select(F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))

    def located(table: DataFrame, key: str, zip_column: str, side: str) -> DataFrame:
        places = lookup_join(table.select(key, F.col(zip_column).alias("zip")), centre, "zip")
        return places.select(key, F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))

    sums = lines.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.count("freight_value").alias("charged"),
        F.sum(money("freight_value")).alias("freight"), F.sum(money("price")).alias("price"),
    )
    placed = sums.join(orders.where("customer_id IS NOT NULL").select("order_id", "customer_id").distinct(), "order_id", "left")
    placed = lookup_join(placed, located(buyers, "customer_id", "customer_zip_code_prefix", "buyer"), "customer_id", "left")
    placed = lookup_join(placed, located(sellers, "seller_id", "seller_zip_code_prefix", "seller"), "seller_id", "left")
    distance = haversine_km(F.col("buyer_lat"), F.col("buyer_lng"), F.col("seller_lat"), F.col("seller_lng"))
    known = F.col("buyer_lat").isNotNull() & F.col("buyer_lng").isNotNull() & F.col("seller_lat").isNotNull() & F.col("seller_lng").isNotNull()
    band = F.when(known, F.floor(distance / F.lit(width_km)) * F.lit(width_km))
    return (
        placed.groupBy(band.alias("band_km")).agg(*[F.sum(c).alias(c) for c in ("items", "charged", "freight", "price")])
        .select(
            "band_km", "items", mean_money(F.col("freight"), F.col("charged")).alias("avg_freight"),
            percent_money(F.col("freight"), F.col("price"), 2).alias("freight_pct"),
        )
        .orderBy(F.col("band_km").asc_nulls_last())
    )


# ---- jobs over a raw folder -------------------------------------------------


def overdue_open_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return overdue_open_orders(*cleaned(spark, folder, "order_headers"))


def late_delivery_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_delivery_impact(*cleaned(spark, folder, "order_headers", "order_reviews", "buyers"))


def freight_by_distance_band_job(spark: SparkSession, folder: str) -> DataFrame:
    return freight_by_distance_band(*cleaned(spark, folder, "order_headers", "order_lines", "buyers", "merchants", "zip_locations"))
