"""Declared schemas of the nine raw marketplace tables.

Timestamps arrive as text (``yyyy-MM-dd HH:mm:ss``) and stay text in the raw
schema; cleaning parses them.  ``DUPLICATE_KEYS`` records, per table, columns
such that rows equal on them are full copies of each other; deduplicating on
those keys gives the same rows as a whole-row comparison while comparing
fewer columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

PRODUCT_MEASURES = [
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), *[(c, S) for c in ORDER_TIMESTAMPS]
    ),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "buyers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S),
    ),
    "merchants": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S)
    ),
    "catalog_products": _schema(
        ("product_id", S), ("product_category_name", S), *[(c, D) for c in PRODUCT_MEASURES]
    ),
    "category_names": _schema(("product_category_name", S), ("product_category_name_english", S)),
    "zip_locations": _schema(
        ("geolocation_zip_code_prefix", L), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
}

TABLE_NAMES = list(RAW_SCHEMAS)

# Columns such that two rows equal on them are copies of each other.
DUPLICATE_KEYS: dict[str, list[str]] = {
    "order_lines": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["order_id", "review_id"],
    "catalog_products": ["product_id"],
    "buyers": ["customer_id"],
    "merchants": ["seller_id"],
    "category_names": ["product_category_name"],
}

LIVE_EXCLUDED = ["canceled", "unavailable"]
DELIVERED = "delivered"
