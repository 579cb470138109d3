"""Sales reports: revenue by month, growth, running totals, state shares, payments.

Item rows are summed per order before they meet the orders
(``plans/facts.py``); only the small per-month partial sums move after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import cents, mean_money, money, percent, percent_money, rounded_ratio
from marketlens.plans.common import cleaned, gross, is_delivered, is_live, month_of
from marketlens.plans.facts import buyer_orders, order_sales


def live_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Item rows of live orders with the order's purchase time and month.

    An order kept as two snapshot rows joins its lines twice, as a plain join
    of the cleaned tables does.
    """
    live = orders.where(is_live()).select(
        "order_id", "customer_id", "order_purchase_timestamp", month_of("order_purchase_timestamp").alias("month")
    )
    return live.join(lines.select("order_id", "order_item_id", "product_id", "price", "freight_value"), "order_id")


def monthly_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and revenue per purchase month over live orders, oldest first."""
    return revenue_by_month(order_sales(orders, lines))


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """``monthly_revenue`` from ``order_sales``; an order kept twice in a month counts once."""
    return (
        sales.where(is_live())
        .groupBy(month_of("order_purchase_timestamp").alias("month"), "order_id")
        .agg(*[F.sum(c).alias(c) for c in ("price_sum", "freight_sum", "gross_sum")])
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("price_sum").cast("double").alias("product_revenue"),
            F.sum("freight_sum").cast("double").alias("freight_revenue"),
            F.sum("gross_sum").cast("double").alias("gross_revenue"),
        )
        .orderBy(F.col("month").asc_nulls_first())
    )


def monthly_gross(sales: DataFrame) -> DataFrame:
    """(month, revenue) of live orders with revenue as an exact two-place decimal."""
    return sales.where(is_live()).groupBy(month_of("order_purchase_timestamp").alias("month")).agg(F.sum("gross_sum").alias("revenue"))


def mom_growth(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Month-over-month change of live gross revenue.

    "Previous" is the previous row in month order, so a missing month is
    skipped over; a previous revenue of zero gives NULL growth.
    """
    return growth_by_month(order_sales(orders, lines))


def growth_by_month(sales: DataFrame) -> DataFrame:
    """``mom_growth`` from ``order_sales``."""
    w = Window.orderBy(F.col("month").asc_nulls_first())
    m = monthly_gross(sales).withColumn("prev", F.lag("revenue").over(w))
    delta = F.col("revenue") - F.col("prev")
    return m.select(
        "month",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("prev").cast("double").alias("prev_month_revenue"),
        delta.cast("double").alias("revenue_delta"),
        rounded_ratio(cents(delta) * F.lit(100), cents(F.col("prev")), 2).alias("mom_growth_pct"),
    ).orderBy(F.col("month").asc_nulls_first())


def cumulative_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Running live gross revenue by month and each month's share of the total."""
    return running_revenue(order_sales(orders, lines))


def running_revenue(sales: DataFrame) -> DataFrame:
    """``cumulative_revenue`` from ``order_sales``."""
    order = F.col("month").asc_nulls_first()
    running = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = monthly_gross(sales).select(
        "month",
        "revenue",
        F.sum("revenue").over(running).alias("cumulative"),
        F.sum("revenue").over(Window.partitionBy()).alias("total"),
    )
    return m.select(
        "month",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("cumulative").cast("double").alias("cumulative_revenue"),
        percent_money(F.col("revenue"), F.col("total"), 2).alias("monthly_share_pct"),
    ).orderBy(order)


def state_market_share(orders: DataFrame, buyers: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue share per customer state with a cumulative Pareto curve."""
    return share_by_state(buyer_orders(orders, buyers, lines))


def share_by_state(placed: DataFrame) -> DataFrame:
    """``state_market_share`` from ``buyer_orders`` with the sums of their lines."""
    by_state = (
        placed.where("has_lines")
        .groupBy("customer_state")
        .agg(F.count_distinct("order_id").alias("orders"), F.sum("gross_sum").alias("revenue_exact"))
    )
    order = [F.col("revenue_exact").desc(), F.col("customer_state").asc_nulls_first()]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = by_state.select(
        "*",
        F.sum("revenue_exact").over(Window.partitionBy()).alias("total"),
        F.sum("revenue_exact").over(running).alias("running"),
    )
    return shares.select(
        "customer_state",
        "orders",
        F.col("revenue_exact").cast("double").alias("revenue"),
        percent_money(F.col("revenue_exact"), F.col("total"), 2).alias("revenue_share_pct"),
        percent_money(F.col("running"), F.col("total"), 1).alias("cumulative_share_pct"),
        "revenue_exact",
    ).orderBy(*order).drop("revenue_exact")


def payment_split(payments: DataFrame) -> DataFrame:
    """Payment mix by type; a NULL type is its own group."""
    by_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(money("payment_value")).alias("value_exact"),
        F.count("payment_value").alias("n_value"),
        F.sum(F.col("payment_installments").cast("decimal(38,0)")).alias("inst_sum"),
        F.count("payment_installments").alias("n_inst"),
    )
    everything = Window.partitionBy()
    t = by_type.select(
        "*",
        F.sum("txn_count").over(everything).alias("all_txns"),
        F.sum("value_exact").over(everything).alias("all_value"),
    )
    return t.select(
        "payment_type",
        "txn_count",
        F.col("value_exact").cast("double").alias("total_value"),
        mean_money(F.col("value_exact"), F.col("n_value")).alias("avg_ticket"),
        rounded_ratio(F.col("inst_sum"), F.col("n_inst"), 1).alias("avg_installments"),
        percent(F.col("txn_count"), F.col("all_txns"), 2).alias("pct_of_txns"),
        percent_money(F.col("value_exact"), F.col("all_value"), 2).alias("pct_of_revenue"),
        "value_exact",
    ).orderBy(F.col("value_exact").desc(), F.col("payment_type").asc_nulls_last()).drop("value_exact")


def payment_installment_profile(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Order value and lateness by the number of instalments an order was paid in.

    An order's instalments are the most over its payment rows (NULL when
    none is recorded) and its value the exact sum of its payments.  An order
    is measured for lateness when one of its rows is delivered with both an
    arrival and an estimate, and late when such a row arrived after the
    estimate.  Payments and orders are each reduced to one row per order
    before they meet, so the join is one-to-one on ``order_id``; the final
    grouping has one key per instalment count.
    """
    per_order = payments.groupBy("order_id").agg(
        F.max("payment_installments").alias("installments"),
        F.sum(money("payment_value")).alias("value"),
    )
    arrival, estimate = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    measured = is_delivered() & arrival.isNotNull() & estimate.isNotNull()
    lateness = (
        orders.where(measured)
        .groupBy("order_id")
        .agg(F.max((arrival > estimate).cast("int")).alias("late"))
    )
    by_count = (
        per_order.join(lateness, "order_id", "left")
        .groupBy("installments")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("value").alias("value_sum"),
            F.count("value").alias("n_value"),
            F.count("late").alias("n_measured"),
            F.sum("late").alias("n_late"),
        )
    )
    return by_count.select(
        F.col("installments").alias("payment_installments"),
        "n_orders",
        F.col("value_sum").cast("double").alias("total_value"),
        mean_money(F.col("value_sum"), F.col("n_value")).alias("avg_order_value"),
        "n_measured",
        F.coalesce(F.col("n_late"), F.lit(0)).cast("long").alias("n_late"),
        percent(F.col("n_late"), F.col("n_measured"), 2).alias("late_pct"),
    ).orderBy(F.col("payment_installments").asc_nulls_first())


def revenue_rollup(orders: DataFrame, lines: DataFrame, buyers: DataFrame, cats: DataFrame) -> DataFrame:
    """Live gross revenue by (month, state, category) with rollup subtotals.

    ``level`` tells the grouping: 3 = month, state and category; 2 = month
    and state; 1 = month; 0 = overall.  Built on Spark's ROLLUP over item rows
    pre-summed per (month, state, category, order).
    """
    rows = (
        live_order_lines(orders, lines)
        .join(buyers.select("customer_id", "customer_state"), "customer_id")
        .join(cats, "product_id")
        .groupBy("month", "customer_state", "category", "order_id")
        .agg(F.sum(gross()).alias("gross_sum"))
    )
    rolled = rows.rollup("month", "customer_state", "category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("gross_sum").alias("revenue_exact"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    )
    return rolled.select(
        level.cast("int").alias("level"),
        "month",
        "customer_state",
        "category",
        "orders",
        F.col("revenue_exact").cast("double").alias("revenue"),
    ).orderBy("level", F.col("month").asc_nulls_first(), F.col("customer_state").asc_nulls_first(), F.col("category").asc_nulls_first())


def daily_revenue_moving_average(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Daily live gross revenue with a trailing seven-calendar-day total and mean.

    The trailing window is a RANGE frame over the day number, so days
    without orders count as zero.  It runs over one row per day.
    """
    daily = (
        live_order_lines(orders, lines)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.to_date("order_purchase_timestamp").alias("day"))
        .agg(F.sum(gross()).alias("revenue"))
        .withColumn("day_number", F.unix_date("day"))
    )
    trailing = Window.orderBy("day_number").rangeBetween(-6, 0)
    d = daily.withColumn("revenue_7d", F.sum("revenue").over(trailing))
    return d.select(
        "day",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("revenue_7d").cast("double").alias("revenue_7d"),
        rounded_ratio(cents(F.col("revenue_7d")), F.lit(700), 2).alias("avg_7d"),
    ).orderBy("day")


def month_of_year(monthly: DataFrame) -> DataFrame:
    """Orders and gross revenue by calendar month, pooled over years."""
    return (
        monthly.where(F.col("month").isNotNull())
        .groupBy(F.substring("month", 6, 2).alias("month_of_year"))
        .agg(
            F.sum("total_orders").cast("long").alias("total_orders"),
            F.sum(money("gross_revenue")).cast("double").alias("gross_revenue"),
        )
        .orderBy("month_of_year")
    )


# ---- jobs over a raw folder -------------------------------------------------


def monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue(*cleaned(spark, folder, "order_headers", "order_lines"))


def mom_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return mom_growth(*cleaned(spark, folder, "order_headers", "order_lines"))


def cumulative_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_revenue(*cleaned(spark, folder, "order_headers", "order_lines"))


def state_market_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return state_market_share(*cleaned(spark, folder, "order_headers", "buyers", "order_lines"))


def payment_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_split(*cleaned(spark, folder, "order_payments"))


def revenue_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    from marketlens.plans.common import categories

    orders, lines, buyers, products, names = cleaned(
        spark, folder, "order_headers", "order_lines", "buyers", "catalog_products", "category_names"
    )
    return revenue_rollup(orders, lines, buyers, categories(products, names))


def daily_revenue_moving_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue_moving_average(*cleaned(spark, folder, "order_headers", "order_lines"))


def kpi_month_of_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return month_of_year(monthly_revenue_job(spark, folder))


def payment_installment_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_installment_profile(*cleaned(spark, folder, "order_payments", "order_headers"))
