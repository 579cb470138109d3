"""Settling orders: what was billed against what was paid, and what sellers are due.

Item rows and payments are each summed per order before they meet, so several
payments of an order never multiply its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import cents, money, round_money
from marketlens.plans.common import cleaned, gross, is_delivered, month_of
from marketlens.sources.catalog import write_tables


def payment_reconciliation(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price and freight of their lines, by as little as a cent.

    Lines and payments are stacked and summed in one grouping: partial sums
    are made before the only shuffle, and an order found on one side alone
    counts 0 on the other.
    """
    none = F.lit(0).cast("decimal(18,2)")
    entries = lines.select("order_id", gross().alias("billed"), none.alias("paid")).unionByName(
        payments.select("order_id", none.alias("billed"), money("payment_value").alias("paid"))
    )
    sums = entries.groupBy("order_id").agg(*[F.coalesce(F.sum(c), none).alias(c) for c in ("billed", "paid")])
    return sums.where(F.col("billed") != F.col("paid")).select(
        "order_id",
        round_money(F.col("billed")).alias("billed"),
        round_money(F.col("paid")).alias("paid"),
        round_money(F.col("paid") - F.col("billed")).alias("difference"),
    ).orderBy("order_id")


def seller_payout_statement(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per seller and arrival month: delivered orders, their billed value and the payout due.

    What was paid for an order is split by the billed value of each of its
    sellers (evenly when nothing was billed).  Shares are rounded down to
    cents; the cents left over go to the sellers that lost most by that, the
    smaller seller_id first among equals, so payouts add up to what was paid.
    """
    arrival = "order_delivered_customer_date"
    delivered = (
        orders.where(is_delivered() & F.col(arrival).isNotNull())
        .groupBy("order_id").agg(F.max(arrival).alias("arrived"))
        .select("order_id", month_of("arrived").alias("month"))
    )
    paid = payments.groupBy("order_id").agg(cents(F.sum(money("payment_value"))).alias("paid"))
    billed = lines.groupBy("order_id", "seller_id").agg(F.coalesce(cents(F.sum(gross())), F.lit(0)).cast("decimal(38,0)").alias("billed"))
    order = Window.partitionBy("order_id")
    weighed = (
        billed.join(delivered, "order_id").join(paid, "order_id", "left")
        .withColumn("paid", F.coalesce("paid", F.lit(0)).cast("decimal(38,0)"))
        .withColumn("weight", F.when(F.sum("billed").over(order) == 0, F.lit(1)).otherwise(F.col("billed")).cast("decimal(20,0)"))
        .withColumn("total", F.sum("weight").over(order).cast("decimal(20,0)"))
        .withColumn("part", F.col("paid").cast("decimal(18,0)") * F.col("weight"))
    )
    lost = F.row_number().over(order.orderBy((F.col("part") % F.col("total")).desc(), "seller_id"))
    shares = (
        weighed.withColumn("share", F.call_function("div", F.col("part"), F.col("total")))
        .withColumn("left_over", F.col("paid") - F.sum("share").over(order))
        .withColumn("payout", F.col("share") + (lost <= F.col("left_over")).cast("long"))
    )
    in_money = lambda c: (F.sum(c).cast("decimal(36,0)") / F.lit(100)).cast("double").alias(c)
    return shares.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), in_money("billed"), in_money("payout")
    ).orderBy("seller_id", "month")


# ---- jobs over a raw folder -------------------------------------------------


def payment_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_reconciliation(*cleaned(spark, folder, "order_lines", "order_payments"))


def seller_payout_statement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the payout table and return it as read back."""
    payouts = seller_payout_statement(*cleaned(spark, folder, "order_headers", "order_lines", "order_payments"))
    return write_tables(spark, {"seller_payouts": payouts}, "settlement")["seller_payouts"]
