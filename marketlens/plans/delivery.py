"""Delivery reports: delivery times, lateness, fulfilment stages, lanes, distances.

Durations are whole microseconds between ``timestamp_ntz`` values, summed
as wide decimals and divided exactly, so a mean of 36 hours is 1.5 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    duration_micros,
    mean_duration,
    percent,
    wide,
)
from marketlens.functions.timestamps import parse_datetime_text
from marketlens.plans.common import cleaned, is_delivered, lookup_join, month_of
from marketlens.plans.facts import buyer_orders, delivered_lines

PURCHASE = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
ARRIVAL = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"


def _span(start: str, end: str):
    return duration_micros(F.col(start), F.col(end))


def _sum_count(name: str, span):
    return [F.sum(wide(span)).alias(f"{name}_sum"), F.count(span).alias(f"{name}_n")]


def delivery_time_by_state(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Mean actual and promised delivery days per customer state (delivered orders)."""
    return delivery_days(buyer_orders(orders, buyers))


def delivery_days(placed: DataFrame) -> DataFrame:
    """``delivery_time_by_state`` from ``buyer_orders``."""
    delivered = placed.where(is_delivered() & F.col(ARRIVAL).isNotNull())
    spans = {
        "actual": _span(PURCHASE, ARRIVAL),
        "estimated": _span(PURCHASE, ESTIMATE),
        "ahead": _span(ARRIVAL, ESTIMATE),
    }
    by_state = (
        delivered.groupBy("customer_state")
        .agg(F.count("order_id").alias("delivered_orders"), *[a for k, s in spans.items() for a in _sum_count(k, s)])
    )
    out = by_state.select(
        "customer_state",
        "delivered_orders",
        *[
            mean_duration(F.col(f"{k}_sum"), F.col(f"{k}_n"), MICROS_PER_DAY, 1).alias(name)
            for k, name in (
                ("actual", "avg_actual_days"),
                ("estimated", "avg_estimated_days"),
                ("ahead", "avg_days_ahead_of_estimate"),
            )
        ],
        (F.col("actual_sum").cast("double") / F.col("actual_n")).alias("_sort"),
    )
    return out.orderBy(F.col("_sort").desc_nulls_last(), "customer_state").drop("_sort")


def late_delivery_by_seller_state(orders: DataFrame, lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Late-delivery rate and mean overdue days per seller state.

    The numerator counts late item rows and the denominator distinct
    orders, so the rate can pass 100.
    """
    return late_share(delivered_lines(orders, lines), sellers)


def late_share(delivered: DataFrame, sellers: DataFrame) -> DataFrame:
    """``late_delivery_by_seller_state`` from ``delivered_lines``."""
    late = F.col(ARRIVAL) > F.col(ESTIMATE)
    per_seller_order = (
        delivered.where(F.col(ARRIVAL).isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(
            F.count_if(late).alias("late_rows"),
            F.sum(F.when(late, wide(_span(ESTIMATE, ARRIVAL)))).alias("overdue_sum"),
        )
    )
    by_state = (
        lookup_join(per_seller_order, sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("seller_state")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("late_rows").alias("late_deliveries"),
            F.sum("overdue_sum").alias("overdue_sum"),
        )
    )
    return by_state.select(
        "seller_state",
        "total_orders",
        F.col("late_deliveries").cast("long").alias("late_deliveries"),
        percent(F.col("late_deliveries"), F.col("total_orders"), 2).alias("late_pct"),
        mean_duration(F.col("overdue_sum"), F.col("late_deliveries"), MICROS_PER_DAY, 1).alias("avg_days_overdue"),
    ).orderBy(F.col("late_pct").desc_nulls_last(), "seller_state")


def delivery_funnel(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Mean hours in each fulfilment stage per customer state (delivered orders)."""
    return stage_hours(buyer_orders(orders, buyers))


def stage_hours(placed: DataFrame) -> DataFrame:
    """``delivery_funnel`` from ``buyer_orders``."""
    complete = placed.where(
        is_delivered() & F.col(APPROVED).isNotNull() & F.col(CARRIER).isNotNull() & F.col(ARRIVAL).isNotNull()
    )
    stages = {
        "hrs_to_approval": _span(PURCHASE, APPROVED),
        "hrs_approval_to_carrier": _span(APPROVED, CARRIER),
        "hrs_carrier_to_customer": _span(CARRIER, ARRIVAL),
        "hrs_total_end_to_end": _span(PURCHASE, ARRIVAL),
    }
    by_state = (
        complete.groupBy("customer_state")
        .agg(F.count("order_id").alias("orders"), *[a for k, s in stages.items() for a in _sum_count(k, s)])
    )
    return by_state.select(
        "customer_state",
        "orders",
        *[mean_duration(F.col(f"{k}_sum"), F.col(f"{k}_n"), MICROS_PER_HOUR, 1).alias(k) for k in stages],
        (F.col("hrs_total_end_to_end_sum").cast("double") / F.col("hrs_total_end_to_end_n")).alias("_sort"),
    ).orderBy(F.col("_sort").desc_nulls_last(), "customer_state").drop("_sort")


def delivery_estimate_accuracy(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, late share and mean days early."""
    d = orders.where(is_delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull())
    early = _span(ARRIVAL, ESTIMATE)
    by_month = d.groupBy(month_of(PURCHASE).alias("month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col(ARRIVAL) > F.col(ESTIMATE), F.col("order_id"))).alias("late_orders"),
        F.sum(wide(early)).alias("early_sum"),
        F.count(early).alias("early_n"),
    )
    return by_month.select(
        "month",
        "orders",
        "late_orders",
        percent(F.col("late_orders"), F.col("orders"), 2).alias("late_pct"),
        mean_duration(F.col("early_sum"), F.col("early_n"), MICROS_PER_DAY, 2).alias("avg_days_early"),
    ).orderBy("month")


def state_to_state_flows(orders: DataFrame, lines: DataFrame, sellers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Delivered volume, delivery days and lateness per seller-state to customer-state lane."""
    d = (
        orders.where(is_delivered() & F.col(ARRIVAL).isNotNull())
        .join(buyers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("order_id", "customer_state")
        .agg(
            F.max(wide(_span(PURCHASE, ARRIVAL))).alias("days_micros"),
            F.max((F.col(ARRIVAL) > F.col(ESTIMATE)).cast("int")).alias("late"),
            F.count(F.lit(1)).alias("snapshots"),
        )
    )
    pairs = lines.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("items"))
    lanes = lookup_join(d.join(pairs, "order_id"), sellers.select("seller_id", "seller_state"), "seller_id")
    by_lane = lanes.groupBy("seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("items") * F.col("snapshots")).alias("items"),
        F.sum("days_micros").alias("days_sum"),
        F.count("days_micros").alias("days_n"),
        F.count_distinct(F.when(F.col("late") == 1, F.col("order_id"))).alias("late_orders"),
    )
    return by_lane.select(
        "seller_state",
        "customer_state",
        "orders",
        F.col("items").cast("long").alias("items"),
        mean_duration(F.col("days_sum"), F.col("days_n"), MICROS_PER_DAY, 2).alias("avg_delivery_days"),
        percent(F.col("late_orders"), F.col("orders"), 2).alias("late_pct"),
    ).orderBy("seller_state", "customer_state")


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = 6371.0):
    """Great-circle distance on a sphere, as a built-in column expression."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def order_seller_distance(
    orders: DataFrame, lines: DataFrame, buyers: DataFrame, sellers: DataFrame, zips: DataFrame
) -> DataFrame:
    """Distance in km between each order's buyer area and each of its sellers' areas."""
    pairs = (
        lines.select("order_id", "seller_id")
        .distinct()
        .join(orders.select("order_id", "customer_id").distinct(), "order_id")
    )
    centre = zips.select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng")
    )
    # One zip prefix can hold a large share of buyers: the centres are broadcast
    # when their count allows, else the sort-merge join is split by adaptive skew handling.
    buyer_at = lookup_join(
        buyers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip")), centre, "zip", "left"
    ).select("customer_id", F.col("lat").alias("b_lat"), F.col("lng").alias("b_lng"))
    seller_at = lookup_join(
        sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")), centre, "zip", "left"
    ).select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    joined = pairs.join(buyer_at, "customer_id", "left")
    joined = lookup_join(joined, seller_at, "seller_id", "left")
    per_pair = joined.groupBy("order_id", "seller_id").agg(
        F.max(haversine_km(F.col("b_lat"), F.col("b_lng"), F.col("s_lat"), F.col("s_lng"))).alias("distance_km")
    )
    return per_pair


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review month: reviews, mean and longest hours from creation to answer."""
    from marketlens.functions.timestamps import parse_datetime_text

    r = reviews.select(
        parse_datetime_text("review_creation_date").alias("created"),
        parse_datetime_text("review_answer_timestamp").alias("answered"),
    ).where(F.col("created").isNotNull() & F.col("answered").isNotNull())
    span = duration_micros(F.col("created"), F.col("answered"))
    by_month = r.groupBy(month_of("created").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(wide(span)).alias("span_sum"),
        F.max(span).alias("span_max"),
    )
    return by_month.select(
        "month",
        "reviews",
        mean_duration(F.col("span_sum"), F.col("reviews"), MICROS_PER_HOUR, 1).alias("avg_hours"),
        mean_duration(F.col("span_max"), F.lit(1), MICROS_PER_HOUR, 1).alias("max_hours"),
    ).orderBy("month")


def delivery_promise_by_lane(orders: DataFrame, lines: DataFrame, sellers: DataFrame, buyers: DataFrame, kept: int = 90) -> DataFrame:
    """Per seller-state to customer-state lane: the promise made, how often it held, and the one to make.

    The new promise is the least number of whole days within which at least
    ``kept`` percent of the lane's deliveries arrived.  Deliveries are counted
    per lane and day first, so the running count sees one row per day instead
    of one per delivery.
    """
    timed = orders.where(is_delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull() & F.col(ESTIMATE).isNotNull())
    bought = timed.join(buyers.select("customer_id", "customer_state"), "customer_id").select("order_id", "customer_state", PURCHASE, ARRIVAL, ESTIMATE)
    sold = lookup_join(lines.select("order_id", "seller_id"), sellers.select("seller_id", "seller_state"), "seller_id").select("order_id", "seller_state")
    deliveries = bought.join(sold.distinct(), "order_id").distinct()
    needed = F.greatest(F.lit(0), F.ceil(_span(PURCHASE, ARRIVAL) / F.lit(MICROS_PER_DAY)))
    lane = ["seller_state", "customer_state"]
    per_day = deliveries.groupBy(*lane, needed.alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(wide(_span(PURCHASE, ESTIMATE))).alias("promised"), F.count_if(F.col(ARRIVAL) <= F.col(ESTIMATE)).alias("on_time")
    )
    whole = Window.partitionBy(*lane)
    reached = F.sum("n").over(whole.orderBy("days")) * 100 >= F.sum("n").over(whole) * kept
    return (
        per_day.withColumn("reached", reached).groupBy(*lane)
        .agg(F.sum("n").alias("deliveries"), F.sum("promised").alias("promised"), F.sum("on_time").alias("on_time"), F.min(F.when(F.col("reached"), F.col("days"))).alias("new_promise_days"))
        .select(
            *lane, "deliveries", mean_duration(F.col("promised"), F.col("deliveries"), MICROS_PER_DAY, 2).alias("promised_days"),
            percent(F.col("on_time"), F.col("deliveries"), 2).alias("kept_pct"), "new_promise_days",
        )
        .orderBy(*lane)
    )


# ---- jobs over a raw folder -------------------------------------------------


def seller_dispatch_sla(sellers: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: item rows handed to the carrier by their shipping limit, and the mean delay.

    An order's handover is the earliest carrier date over its rows; an item
    row counts when both its shipping limit and its order's handover are
    known, and is on time when the handover is not after the limit.
    ``avg_delay_hours`` is the mean delay of the late rows (NULL when none).
    Orders are reduced to one row each before the join, and the per-seller
    sums combine inside each task, so a seller with a large share of all
    rows reaches the final step as one partial row per task.
    """
    handover = orders.groupBy("order_id").agg(F.min(CARRIER).alias("handover"))
    limit = parse_datetime_text("shipping_limit_date")
    rows = (
        lines.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id", limit.alias("limit"))
        .join(handover, "order_id")
        .where(F.col("limit").isNotNull() & F.col("handover").isNotNull())
    )
    late = F.col("handover") > F.col("limit")
    per_seller = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("dispatched_rows"),
        F.count_if(~late).alias("on_time_rows"),
        F.count_if(late).alias("late_rows"),
        F.sum(F.when(late, wide(duration_micros(F.col("limit"), F.col("handover"))))).alias("delay_sum"),
    )
    return (
        lookup_join(per_seller, sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            "dispatched_rows",
            "on_time_rows",
            percent(F.col("on_time_rows"), F.col("dispatched_rows"), 2).alias("on_time_pct"),
            mean_duration(F.col("delay_sum"), F.col("late_rows"), MICROS_PER_HOUR, 2).alias("avg_delay_hours"),
        )
        .orderBy("seller_id")
    )


def delivery_time_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_time_by_state(*cleaned(spark, folder, "order_headers", "buyers"))


def late_delivery_by_seller_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_delivery_by_seller_state(*cleaned(spark, folder, "order_headers", "order_lines", "merchants"))


def delivery_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_funnel(*cleaned(spark, folder, "order_headers", "buyers"))


def delivery_estimate_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_estimate_accuracy(*cleaned(spark, folder, "order_headers"))


def state_to_state_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_to_state_flows(*cleaned(spark, folder, "order_headers", "order_lines", "merchants", "buyers"))


def order_seller_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_seller_distance(
        *cleaned(spark, folder, "order_headers", "order_lines", "buyers", "merchants", "zip_locations")
    )


def review_response_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_response_time(*cleaned(spark, folder, "order_reviews"))


def seller_dispatch_sla_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_dispatch_sla(*cleaned(spark, folder, "merchants", "order_lines", "order_headers"))


def delivery_promise_by_lane_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_promise_by_lane(*cleaned(spark, folder, "order_headers", "order_lines", "merchants", "buyers"))
