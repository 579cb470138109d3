"""Shared building blocks of the report plans.

Conventions: ``month`` is the ``yyyy-MM`` text of the purchase time;
``gross`` is price plus freight of one item row; a *live* order has a status
that is neither ``canceled`` nor ``unavailable`` (a NULL status is not
live); a *delivered* order has status exactly ``delivered``.  The category of
a product is its English name when one exists, else its own (filled) name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exact import money
from marketlens.operators.cleaning import clean_table, named_products
from marketlens.schemas import DELIVERED, LIVE_EXCLUDED
from marketlens.sources.tables import raw_table

def cleaned(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """The cleaned tables of a raw folder, in the order asked (lazy plans).

    Product measures keep their gaps: finding medians takes a pass of its own,
    so only the plans that read measures fill them (``impute_median``).
    """
    return [
        named_products(raw_table(spark, folder, n)) if n == "catalog_products" else clean_table(n, raw_table(spark, folder, n))
        for n in names
    ]


def month_of(ts: Column | str) -> Column:
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def is_live(status: Column | str = "order_status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & ~s.isin(*LIVE_EXCLUDED)


def is_delivered(status: Column | str = "order_status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == F.lit(DELIVERED), F.lit(False))


def gross() -> Column:
    """Exact price plus freight of one item row."""
    return money("price") + money("freight_value")


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a lookup table without a broadcast hint.

    Spark broadcasts it when its size in bytes, estimated from the files or
    measured while the query runs, is within
    ``spark.sql.autoBroadcastJoinThreshold``.  A lookup that outgrows that is
    joined by shuffle, and planning starts no job of its own.
    """
    return big.join(small, on, how)


def categories(products: DataFrame, names: DataFrame) -> DataFrame:
    """product_id with its reporting category (English name, else own name)."""
    return lookup_join(
        products.select("product_id", "product_category_name"), names, "product_category_name", "left"
    ).select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name").alias("category"),
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
