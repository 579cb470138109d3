"""Customer and seller reports: lifetime value, rankings, RFM, cohorts, scorecards.

Item rows are summed per order before they meet the buyers or merchants
tables, so a seller holding a tenth of all rows, or a reseller account seen
everywhere, reaches the join as one pre-aggregated row per order (or per
seller) instead of all its item rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import MICROS_PER_DAY, cents, duration_micros, mean_money, money, percent, rounded_ratio
from marketlens.operators.selection import add_tiles
from marketlens.plans.common import categories, cleaned, gross, is_delivered, is_live, lookup_join, month_of
from marketlens.plans.facts import buyer_orders, delivered_lines
from marketlens.session import checkpoint_root
from marketlens.sources.catalog import write_tables


def customer_ltv(buyers: DataFrame, orders: DataFrame, lines: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` (person, state) pairs by lifetime gross value; no status filter.

    ``avg_order_value`` is the mean gross per item row, not per order.
    """
    return top_customers(buyer_orders(orders, buyers, lines), n)


def top_customers(placed: DataFrame, n: int = 20) -> DataFrame:
    """``customer_ltv`` from ``buyer_orders`` with the sums of their lines."""
    people = (
        placed.where("has_lines")
        .groupBy("customer_unique_id", "customer_state")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("gross_sum").alias("ltv"),
            F.sum("n_rows").alias("n_rows"),
            F.min("order_purchase_timestamp").alias("first_order"),
            F.max("order_purchase_timestamp").alias("last_order"),
        )
    )
    return (
        people.orderBy(F.col("ltv").desc(), "customer_unique_id", "customer_state")
        .limit(n)
        .select(
            "customer_unique_id",
            "customer_state",
            "total_orders",
            F.col("ltv").cast("double").alias("lifetime_value"),
            mean_money(F.col("ltv"), F.col("n_rows")).alias("avg_order_value"),
            "first_order",
            "last_order",
            "ltv",
        )
        .orderBy(F.col("ltv").desc(), "customer_unique_id", "customer_state")
        .drop("ltv")
    )


def seller_ranking(
    sellers: DataFrame, lines: DataFrame, orders: DataFrame, reviews: DataFrame, n: int = 20
) -> DataFrame:
    """Top ``n`` sellers by item revenue on delivered orders, with review score.

    Joining reviews repeats an order's lines once per review, so revenue
    counts k times for an order with k reviews, and the score is weighted by
    item rows.  ``revenue_rank`` is a dense rank over all sellers; filtering
    on it lets Spark keep only the leading rows of each partition before the
    single-partition ranking step.
    """
    return top_sellers(delivered_lines(orders, lines), sellers, reviews, n)


def top_sellers(delivered: DataFrame, sellers: DataFrame, reviews: DataFrame, n: int = 20) -> DataFrame:
    """``seller_ranking`` from ``delivered_lines``."""
    per_seller_order = (
        delivered.join(reviews.select("order_id", "review_score"), "order_id", "left")
        .groupBy("seller_id", "order_id")
        .agg(
            F.sum(money("price")).alias("revenue"),
            F.sum("review_score").alias("score_sum"),
            F.count("review_score").alias("score_n"),
        )
    )
    per_seller = per_seller_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders_fulfilled"),
        F.sum("revenue").alias("revenue_exact"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
    )
    ranked = (
        lookup_join(per_seller, sellers.select("seller_id", "seller_state"), "seller_id")
        .withColumn("revenue_rank", F.dense_rank().over(Window.orderBy(F.col("revenue_exact").desc())))
        .where(F.col("revenue_rank") <= n)
    )
    order = ["revenue_rank", "seller_id", "seller_state"]
    return (
        ranked.orderBy(*order)
        .limit(n)
        .select(
            "seller_id",
            "seller_state",
            "orders_fulfilled",
            F.col("revenue_exact").cast("double").alias("total_revenue"),
            rounded_ratio(F.col("score_sum"), F.col("score_n"), 2).alias("avg_review_score"),
            F.col("revenue_rank").cast("long").alias("revenue_rank"),
        )
        .orderBy(*order)
    )


def rfm_people(placed: DataFrame, tiles: int = 5) -> DataFrame:
    """Per person: last purchase, frequency, monetary and their quintile scores.

    ``placed`` holds ``buyer_orders`` with the sums of their lines.
    Recency tiles sort by last purchase descending, frequency and monetary
    ascending, each then by person, so the most recent buyers score 1.  People
    are stored once and their tiles found by counting, not by sorting them.
    """
    people = (
        placed.where(is_delivered() & F.col("has_lines"))
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("gross_sum").alias("monetary_exact"),
        )
    )
    checkpoint_root(people.sparkSession)
    newest_first = F.coalesce(-duration_micros(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("last_purchase")).cast("double"), F.lit(float("inf")))
    measured = people.withColumns(
        {"_recency": newest_first, "_frequency": F.col("frequency").cast("double"), "_monetary": F.col("monetary_exact").cast("double")}
    ).checkpoint(eager=True)
    scores = {"r_score": "_recency", "f_score": "_frequency", "m_score": "_monetary"}
    return add_tiles(measured, scores, "customer_unique_id", tiles).drop(*scores.values())


def customer_rfm_table(buyers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per buyer of delivered orders with RFM values and scores."""
    return rfm_people(buyer_orders(orders, buyers, lines)).select(
        "customer_unique_id",
        "last_purchase",
        "frequency",
        F.col("monetary_exact").cast("double").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
    )


def rfm_segments(buyers: DataFrame, orders: DataFrame, lines: DataFrame, n: int = 25) -> DataFrame:
    """RFM cells with their size and mean monetary and frequency; top ``n`` by total score."""
    return rfm_cells(buyer_orders(orders, buyers, lines), n)


def rfm_cells(placed: DataFrame, n: int = 25) -> DataFrame:
    """``rfm_segments`` from ``buyer_orders`` with the sums of their lines."""
    cells = (
        rfm_people(placed)
        .groupBy("r_score", "f_score", "m_score")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("monetary_exact").alias("monetary_sum"),
            F.sum(F.col("frequency").cast("decimal(38,0)")).alias("frequency_sum"),
        )
        .withColumn("rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
    )
    order = [F.col("rfm_total").desc(), "r_score", "f_score", "m_score"]
    return (
        cells.orderBy(*order)
        .limit(n)
        .select(
            "r_score",
            "f_score",
            "m_score",
            "rfm_total",
            "customer_count",
            mean_money(F.col("monetary_sum"), F.col("customer_count")).alias("avg_monetary"),
            rounded_ratio(F.col("frequency_sum"), F.col("customer_count"), 2).alias("avg_frequency"),
        )
        .orderBy(*order)
    )


def cohort_retention(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first live purchase month and their activity in later months."""
    bought = (
        orders.where(is_live() & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("m"))
        .join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", "m")
        .distinct()
    )
    first = bought.groupBy("customer_unique_id").agg(F.min("m").alias("cohort"))
    activity = bought.join(first, "customer_unique_id").select(
        "customer_unique_id",
        "cohort",
        F.months_between("m", "cohort").cast("int").alias("months_since"),
    )
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = activity.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    return (
        active.join(sizes, "cohort")
        .select(
            F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
            "months_since",
            "cohort_size",
            "active",
            percent(F.col("active"), F.col("cohort_size"), 2).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


def seller_cohort_retention(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly seller cohorts by first live sale month and the share still selling later.

    A seller is active in a month when one of its item rows belongs to a live
    order purchased that month.  (seller, month) pairs are made distinct with
    a map-side partial aggregate, so a seller with a large share of all rows
    reaches the shuffle as one row per month and map task.
    """
    sold = (
        orders.where(is_live() & F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("m"))
        .join(lines.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id"), "order_id")
        .select("seller_id", "m")
        .distinct()
    )
    first = sold.groupBy("seller_id").agg(F.min("m").alias("cohort"))
    activity = sold.join(first, "seller_id").select(
        "cohort", F.months_between("m", "cohort").cast("int").alias("months_since")
    )
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = activity.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_sellers"))
    return (
        active.join(sizes, "cohort")
        .select(
            F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
            "months_since",
            "cohort_size",
            "active_sellers",
            percent(F.col("active_sellers"), F.col("cohort_size"), 2).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


def person_orders(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """(person, order_id, ts): each live order of a person with its earliest purchase time."""
    return (
        orders.where(is_live() & F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .join(buyers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy(F.col("customer_unique_id").alias("person"), "order_id")
        .agg(F.min("order_purchase_timestamp").alias("ts"))
    )


def previous_purchase(per_order: DataFrame) -> DataFrame:
    """Add ``prev_ts``, the purchase time of the person's previous order (NULL for the first).

    The ordering window runs per (person, purchase day), so a person with a
    very large share of all orders is spread over as many tasks as they have
    purchase days.  The first order of each day takes the latest purchase of
    the person's previous purchase day, found by a window over the per-day
    summary, which holds one row per (person, day).
    """
    day = per_order.withColumn("day", F.to_date("ts"))
    within = day.withColumn("prev_ts", F.lag("ts").over(Window.partitionBy("person", "day").orderBy("ts", "order_id")))
    last_of_day = day.groupBy("person", "day").agg(F.max("ts").alias("last_ts"))
    carried = last_of_day.select(
        "person", "day", F.lag("last_ts").over(Window.partitionBy("person").orderBy("day")).alias("prev_day_last")
    )
    return within.join(carried, ["person", "day"]).select(
        "person", "order_id", "ts", F.coalesce("prev_ts", "prev_day_last").alias("prev_ts")
    )


def repeat_purchase_interval(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distribution of whole days between a person's consecutive live orders.

    Each order after a person's first adds one interval, measured from the
    person's previous order by purchase time (orders at the same instant are
    0 days apart).  Shares are of all intervals; ``cumulative_pct`` runs up
    to and including the row's day count.  The histogram holds one row per
    distinct day count, so its final window runs on a few thousand rows.
    """
    gaps = previous_purchase(person_orders(buyers, orders)).where(F.col("prev_ts").isNotNull())
    gap_days = F.call_function("div", duration_micros(F.col("prev_ts"), F.col("ts")), F.lit(MICROS_PER_DAY))
    hist = gaps.groupBy(gap_days.cast("int").alias("gap_days")).agg(F.count(F.lit(1)).alias("n_intervals"))
    sums = hist.withColumns(
        {
            "total": F.sum("n_intervals").over(Window.partitionBy()),
            "running": F.sum("n_intervals").over(Window.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    return sums.select(
        "gap_days",
        "n_intervals",
        percent(F.col("n_intervals"), F.col("total"), 2).alias("pct_intervals"),
        percent(F.col("running"), F.col("total"), 2).alias("cumulative_pct"),
    ).orderBy("gap_days")


def lapsed_buyers(buyers: DataFrame, orders: DataFrame, lines: DataFrame, days: int = 180) -> DataFrame:
    """Persons whose last live order is more than ``days`` whole days before the newest one.

    The newest purchase is taken over all live orders of known persons and
    reaches every row as a scalar subquery.  Each lapsed person comes with
    the last purchase time, live orders and lifetime gross value (0 when the
    orders have no item rows), highest value first.  Item rows are summed per
    order before they meet the persons.
    """
    per_order = person_orders(buyers, orders)
    newest = per_order.agg(F.max("ts")).scalar()
    value = lines.groupBy("order_id").agg(F.sum(gross()).alias("g"))
    per_person = (
        per_order.join(value, "order_id", "left")
        .groupBy("person")
        .agg(F.max("ts").alias("last"), F.count(F.lit(1)).alias("n_orders"), F.sum("g").alias("value"))
    )
    since = F.call_function("div", duration_micros(F.col("last"), newest), F.lit(MICROS_PER_DAY)).cast("int")
    value_exact = F.coalesce(F.col("value"), F.lit(0).cast("decimal(18,2)"))
    return (
        per_person.withColumn("days_since_last", since)
        .where(F.col("days_since_last") > F.lit(days))
        .select(
            F.col("person").alias("customer_unique_id"),
            F.col("last").alias("last_purchase"),
            "days_since_last",
            "n_orders",
            value_exact.alias("value_exact"),
        )
        .orderBy(F.col("value_exact").desc(), "customer_unique_id")
        .select(
            "customer_unique_id",
            "last_purchase",
            "days_since_last",
            "n_orders",
            F.col("value_exact").cast("double").alias("lifetime_value"),
        )
    )


def customer_order_frequency(buyers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many persons placed 1, 2, ... distinct orders; no status filter."""
    per_person = (
        orders.select("order_id", "customer_id")
        .join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("n_orders"))
    )
    dist = per_person.groupBy("n_orders").agg(F.count(F.lit(1)).alias("persons"))
    return dist.select(
        "n_orders",
        "persons",
        percent(F.col("persons"), F.sum("persons").over(Window.partitionBy()), 2).alias("pct_persons"),
    ).orderBy("n_orders")


def seller_scorecard(sellers: DataFrame, lines: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per seller: sales, delivered and late orders, and review score.

    Work is keyed by (seller, order) so a dominant seller spreads over many
    tasks; only per-seller partial sums are combined at the end.
    """
    seller_orders = lines.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(money("price")).alias("revenue")
    )
    order_facts = (
        orders.select(
            "order_id",
            (is_delivered() & F.col("order_delivered_customer_date").isNotNull()).alias("is_del"),
            (
                is_delivered()
                & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
            ).alias("is_late"),
        )
        .groupBy("order_id")
        .agg(F.max(F.col("is_del").cast("int")).alias("is_del"), F.max(F.col("is_late").cast("int")).alias("is_late"))
    )
    order_scores = (
        reviews.select("review_id", "order_id", "review_score")
        .dropDuplicates(["review_id", "order_id"])
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n"))
    )
    per_seller = (
        seller_orders.join(order_facts, "order_id", "left")
        .join(order_scores, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("items_sold"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.coalesce(F.col("is_del"), F.lit(0))).alias("delivered_orders"),
            F.sum(F.coalesce(F.col("is_late"), F.lit(0))).alias("late_orders"),
            F.sum("score_sum").alias("score_sum"),
            F.sum("score_n").alias("score_n"),
        )
    )
    return (
        sellers.select("seller_id", "seller_state")
        .join(per_seller, "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            F.coalesce(F.col("items_sold"), F.lit(0)).cast("long").alias("items_sold"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
            F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"),
            F.coalesce(F.col("delivered_orders"), F.lit(0)).cast("long").alias("delivered_orders"),
            F.coalesce(F.col("late_orders"), F.lit(0)).cast("long").alias("late_orders"),
            percent(F.col("late_orders"), F.col("delivered_orders"), 2).alias("late_pct"),
            rounded_ratio(F.col("score_sum"), F.col("score_n"), 2).alias("avg_review_score"),
        )
        .orderBy("seller_id")
    )


def seller_peer_audit(lines: DataFrame, reviews: DataFrame, cats: DataFrame) -> DataFrame:
    """Each seller's mean review score beside that of other sellers of the same categories, highest revenue first.

    A review counts once for each seller and category of its order.  Peers'
    sums are the category's less the seller's own, so no rating meets the
    ratings of others.  Sellers whose categories nobody else sells are left out.
    """
    scores = (
        reviews.where(F.col("review_score").isNotNull()).select("review_id", "order_id", "review_score").dropDuplicates(["review_id", "order_id"])
        .groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count(F.lit(1)).alias("n"))
    )
    sold = lookup_join(lines.select("order_id", "seller_id", "product_id"), cats, "product_id").select("order_id", "seller_id", "category").distinct()
    own = sold.join(scores, "order_id").groupBy("seller_id", "category").agg(F.sum("score").alias("score"), F.sum("n").alias("n"))
    every = own.groupBy("category").agg(F.sum("score").alias("all_score"), F.sum("n").alias("all_n"))
    peers = own.join(every, "category").where(F.col("all_n") > F.col("n"))
    peer_mean = (F.col("all_score") - F.col("score")) / (F.col("all_n") - F.col("n"))
    rated = peers.groupBy("seller_id").agg(
        F.sum("n").alias("ratings"), (F.sum("score") / F.sum("n")).alias("avg_score"), (F.sum(peer_mean * F.col("n")) / F.sum("n")).alias("peer_score")
    )
    revenue = lines.groupBy("seller_id").agg(F.sum(money("price")).cast("double").alias("revenue"))
    return rated.join(revenue, "seller_id").select(
        "seller_id", "ratings", "avg_score", "peer_score", (F.lit(100) * F.col("avg_score") / F.col("peer_score")).alias("pct_of_peers"), "revenue"
    ).orderBy(F.col("revenue").desc(), "seller_id")


# ---- jobs over a raw folder -------------------------------------------------


def customer_ltv_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_ltv(*cleaned(spark, folder, "buyers", "order_headers", "order_lines"))


def seller_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_ranking(*cleaned(spark, folder, "merchants", "order_lines", "order_headers", "order_reviews"))


def rfm_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return rfm_segments(*cleaned(spark, folder, "buyers", "order_headers", "order_lines"))


def customer_rfm_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-person score table and return it as read back."""
    scores = customer_rfm_table(*cleaned(spark, folder, "buyers", "order_headers", "order_lines"))
    return write_tables(spark, {"customer_rfm": scores}, "people")["customer_rfm"]


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(*cleaned(spark, folder, "buyers", "order_headers"))


def customer_order_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_order_frequency(*cleaned(spark, folder, "buyers", "order_headers"))


def seller_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_scorecard(*cleaned(spark, folder, "merchants", "order_lines", "order_headers", "order_reviews"))


def seller_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return seller_cohort_retention(*cleaned(spark, folder, "order_lines", "order_headers"))


def repeat_purchase_interval_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_purchase_interval(*cleaned(spark, folder, "buyers", "order_headers"))


def lapsed_buyers_job(spark: SparkSession, folder: str) -> DataFrame:
    return lapsed_buyers(*cleaned(spark, folder, "buyers", "order_headers", "order_lines"))


def seller_peer_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    lines, reviews, products, names = cleaned(spark, folder, "order_lines", "order_reviews", "catalog_products", "category_names")
    return seller_peer_audit(lines, reviews, categories(products, names))
