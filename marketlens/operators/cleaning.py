"""The cleaning recipe for the raw marketplace tables.

Order of steps: every table first loses its exact repeat rows; then order
timestamps are parsed, review text and product categories are filled,
product measures are imputed with exact medians and location rows are
collapsed to one row per zip prefix.  Means, medians and fills therefore
all see deduplicated rows, and fills may create new repeats that are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_datetime_text
from marketlens.operators.quantiles import exact_quantiles, scalars
from marketlens.schemas import DUPLICATE_KEYS, ORDER_TIMESTAMPS, PRODUCT_MEASURES

REVIEW_TEXT_FILLS = {"review_comment_title": "No Title", "review_comment_message": "No Comment"}
CATEGORY_FILL = {"product_category_name": "unknown"}

# Tables that the shop system exports without repeat rows.
REPEAT_FREE = {"order_lines", "buyers", "merchants", "category_names"}


def drop_duplicate_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of each distinct row (NULL equals NULL, text byte-wise).

    ``keys`` may name columns on which equal rows are known to be full copies;
    comparing on them gives the same rows more cheaply.  Copies are dropped
    inside each task before the shuffle, and the shuffle is on the whole key,
    so an order holding a large share of all rows still spreads over many
    tasks; the joins that follow shuffle on their own key, where adaptive
    execution can split a skewed partition.
    """
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def dedupe_table(name: str, df: DataFrame) -> DataFrame:
    """Exact-repeat removal for a known table, using its declared keys."""
    if name in REPEAT_FREE:
        return df
    return drop_duplicate_rows(df, DUPLICATE_KEYS.get(name))


def coerce_timestamps(df: DataFrame, cols: Sequence[str] = ORDER_TIMESTAMPS) -> DataFrame:
    """Parse text timestamps to ``timestamp_ntz``; bad text becomes NULL."""
    return df.withColumns({c: parse_datetime_text(c) for c in cols})


def fill_missing(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the given columns with constants."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()})


def fill_review_text(reviews: DataFrame) -> DataFrame:
    return fill_missing(reviews, REVIEW_TEXT_FILLS)


def fill_product_category(products: DataFrame) -> DataFrame:
    return fill_missing(products, CATEGORY_FILL)


def impute_median(df: DataFrame, cols: Sequence[str] = PRODUCT_MEASURES) -> DataFrame:
    """Fill NULLs of each column with that column's exact median.

    All medians come from one distributed exact quantile pass
    (``operators/quantiles.py``); its single row reaches every task as a
    scalar subquery.  An even count takes the mean of the two middle values;
    an all-NULL column stays NULL.
    """
    medians = scalars(exact_quantiles(df, list(cols), 0.5))
    return df.select(
        *[F.coalesce(F.col(c).cast("double"), medians[c]).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def collapse_geolocation(
    df: DataFrame,
    key: str = "geolocation_zip_code_prefix",
    mean_cols: Sequence[str] = ("geolocation_lat", "geolocation_lng"),
    first_cols: Sequence[str] = ("geolocation_city", "geolocation_state"),
    order_col: str | None = None,
) -> DataFrame:
    """One row per non-NULL key: mean coordinates, first non-NULL city and state.

    "First" follows ``order_col``, or the scan order captured here.  Repeat
    rows are removed first, keeping the earliest position of each.  Both
    aggregations combine partially before the shuffle, so a prefix holding a
    large share of the rows does not load one task.
    """
    data_cols = [c for c in df.columns if c != order_col]
    if order_col is None:
        order_col = "_scan_order"
        df = df.withColumn(order_col, F.monotonically_increasing_id())
    distinct_rows = df.groupBy(*data_cols).agg(F.min(order_col).alias(order_col))
    return (
        distinct_rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            *[F.avg(c).alias(c) for c in mean_cols],
            *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in first_cols],
        )
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    return coerce_timestamps(dedupe_table("order_headers", raw))


def named_products(raw: DataFrame) -> DataFrame:
    """Products with their category filled and their measures as they came."""
    return fill_product_category(dedupe_table("catalog_products", raw))


def clean_products(raw: DataFrame) -> DataFrame:
    return impute_median(named_products(raw))


def clean_reviews(raw: DataFrame) -> DataFrame:
    return fill_review_text(dedupe_table("order_reviews", raw))


def clean_table(name: str, raw: DataFrame) -> DataFrame:
    """The recipe for one raw table."""
    if name == "order_headers":
        return clean_orders(raw)
    if name == "order_reviews":
        return clean_reviews(raw)
    if name == "catalog_products":
        return clean_products(raw)
    if name == "zip_locations":
        return collapse_geolocation(raw)
    return dedupe_table(name, raw)


def clean_tables(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply the recipe to every table; lazily, one plan per table."""
    return {name: clean_table(name, df) for name, df in raw.items()}


def quarantine_bad_timestamps(orders_raw: DataFrame, cols: Sequence[str] = ORDER_TIMESTAMPS) -> DataFrame:
    """Distinct (order_id, column_name, raw_value) of non-blank text that does not parse.

    NULL, empty and blank values are missing rather than bad.  The cleaned
    orders keep these rows with the value set to NULL.
    """
    stacked = orders_raw.select(
        "order_id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])
        ).alias("v"),
    ).select("order_id", "v.column_name", "v.raw_value")
    bad = (
        stacked.where(F.col("raw_value").isNotNull() & ~F.col("raw_value").rlike(r"^\s*$"))
        .where(parse_datetime_text("raw_value").isNull())
    )
    return bad.dropDuplicates()
