"""Dashboard cards as roll-ups of report rows.

Each card is an unweighted mean or a sum over the rows of a finished report
(several cover only a report's leading rows, as the dashboard shows them),
rounded half away from zero to 2 places.  Every roll-up is a one-row
aggregate; the first is the card row and the others join it as scalar
subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exact import cents, rounded_ratio
from marketlens.operators.quantiles import scalars
from marketlens.plans.catalogue import freight_burden, review_by_category, top_categories
from marketlens.plans.common import categories, cleaned
from marketlens.plans.delivery import delivery_time_by_state, late_delivery_by_seller_state
from marketlens.plans.people import rfm_segments
from marketlens.plans.sales import monthly_revenue, payment_split


def _exact(col: str) -> Column:
    """A reported two-place double back as an exact decimal."""
    return F.col(col).cast("decimal(20,2)")


def mean_of(df: DataFrame, col: str, name: str) -> DataFrame:
    """Unweighted mean of a two-place report column, rounded to 2 places."""
    return df.agg(rounded_ratio(cents(F.sum(_exact(col))), F.count(col) * F.lit(100), 2).alias(name))


def sum_of(df: DataFrame, col: str, name: str, money: bool = True) -> DataFrame:
    if money:
        return df.agg(F.sum(_exact(col)).cast("double").alias(name))
    return df.agg(F.sum(col).cast("long").alias(name))


def cards(first: DataFrame, *others: DataFrame) -> DataFrame:
    """One row: the columns of ``first`` followed by those of each other one-row frame."""
    extra = [v.alias(k) for df in others for k, v in scalars(df).items()]
    return first.select(*first.columns, *extra)


def kpi_sales(monthly: DataFrame, top: DataFrame, payments: DataFrame, rfm: DataFrame) -> DataFrame:
    """gross_revenue, total_orders, avg_order_ticket, avg_customer_spend, top_category_sales."""
    return cards(
        sum_of(monthly, "gross_revenue", "gross_revenue"),
        sum_of(monthly, "total_orders", "total_orders", money=False),
        mean_of(payments, "avg_ticket", "avg_order_ticket"),
        mean_of(rfm, "avg_monetary", "avg_customer_spend"),
        sum_of(top, "revenue", "top_category_sales"),
    )


def kpi_logistics(by_state: DataFrame, late: DataFrame, reviews: DataFrame, rfm: DataFrame, freight: DataFrame) -> DataFrame:
    """avg_delivery_days, late_delivery_pct, avg_review_score, customers_count, avg_freight_pct."""
    return cards(
        mean_of(by_state, "avg_actual_days", "avg_delivery_days"),
        mean_of(late, "late_pct", "late_delivery_pct"),
        mean_of(reviews, "avg_score", "avg_review_score"),
        sum_of(rfm, "customer_count", "customers_count", money=False),
        mean_of(freight, "freight_pct", "avg_freight_pct"),
    )


def kpi_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines, products, names, payments, buyers = cleaned(
        spark, folder, "order_headers", "order_lines", "catalog_products", "category_names", "order_payments", "buyers"
    )
    cats = categories(products, names)
    return kpi_sales(
        monthly_revenue(orders, lines),
        top_categories(lines, cats),
        payment_split(payments),
        rfm_segments(buyers, orders, lines),
    )


def kpi_logistics_job(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines, products, names, reviews, sellers, buyers = cleaned(
        spark, folder, "order_headers", "order_lines", "catalog_products", "category_names", "order_reviews", "merchants", "buyers"
    )
    cats = categories(products, names)
    return kpi_logistics(
        delivery_time_by_state(orders, buyers),
        late_delivery_by_seller_state(orders, lines, sellers),
        review_by_category(lines, cats, orders, reviews),
        rfm_segments(buyers, orders, lines),
        freight_burden(lines, cats),
    )
