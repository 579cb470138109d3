"""Referential integrity of the raw tables: child keys without a parent.

Each relation is checked with a left anti join of the child's distinct
non-NULL keys against the parent's distinct keys, then weighted back by how
many child rows hold each key.  Keys are pre-counted on the child side, so
a key held by a large share of rows (a dominant seller, say) reaches the
join as one row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.common import union_all

# (child table, child column, parent table, parent column)
RELATIONS = [
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "catalog_products", "product_id"),
    ("order_lines", "seller_id", "merchants", "seller_id"),
    ("order_headers", "customer_id", "buyers", "customer_id"),
    ("catalog_products", "product_category_name", "category_names", "product_category_name"),
    ("buyers", "customer_zip_code_prefix", "zip_locations", "geolocation_zip_code_prefix"),
    ("merchants", "seller_zip_code_prefix", "zip_locations", "geolocation_zip_code_prefix"),
]


def relation_check(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """One row: relation, n_rows, n_null_keys, n_orphans (rows whose key has no parent)."""
    keys = child.groupBy(F.col(child_col).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_col).alias("k")).where(F.col("k").isNotNull()).distinct()
    orphans = keys.where(F.col("k").isNotNull()).join(parents, "k", "left_anti").agg(F.sum("n").alias("n_orphans"))
    totals = keys.agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("n_null_keys")
    )
    return totals.select(
        F.lit(name).alias("relation"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_null_keys", F.lit(0)).cast("long").alias("n_null_keys"),
        F.coalesce(orphans.scalar(), F.lit(0)).cast("long").alias("n_orphans"),
    )


def referential_integrity_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        relation_check(raw[c], cc, raw[p], pc, f"{c}.{cc}") for c, cc, p, pc in RELATIONS
    ).orderBy("relation")
