"""Joined tables that several reports start from.

Each function joins once what the reports would join again and again.  A
single report builds the one it needs as part of its own plan; the report
pack stores all of them first and reads them for every report.

Order snapshots stay rows of their own, so an order kept twice counts its
lines twice, as a plain join of the cleaned tables does.  Item rows are summed
per order before they meet anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exact import money
from marketlens.plans.common import gross, is_delivered


def line_sums(lines: DataFrame) -> DataFrame:
    """Exact price, freight and gross sums of each order, and its item rows with a gross value."""
    return lines.groupBy("order_id").agg(
        F.sum(money("price")).alias("price_sum"),
        F.sum(money("freight_value")).alias("freight_sum"),
        F.sum(gross()).alias("gross_sum"),
        F.count(gross()).alias("n_rows"),
        F.lit(True).alias("has_lines"),
    )


def order_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order snapshots that have lines, with the sums of their lines."""
    return orders.select("order_id", "order_status", "order_purchase_timestamp").join(line_sums(lines), "order_id")


def buyer_orders(orders: DataFrame, buyers: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Order snapshots with their buyer's person and state, and the sums of their lines where there are any."""
    placed = orders.join(buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    return placed if lines is None else placed.join(line_sums(lines), "order_id", "left")


def delivered_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Item rows of delivered orders with the order's arrival and its estimate."""
    delivered = orders.where(is_delivered()).select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    return lines.select("order_id", "seller_id", "price").join(delivered, "order_id")
