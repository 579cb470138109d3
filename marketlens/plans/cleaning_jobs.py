"""Jobs of the loading, profiling and cleaning stage over a raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleaning, integrity, profiling
from marketlens.schemas import ORDER_TIMESTAMPS, PRODUCT_MEASURES, TABLE_NAMES
from marketlens.sources.catalog import write_tables
from marketlens.sources.tables import load_raw_tables_job, raw_table, raw_tables
from marketlens.plans.common import union_all


def profile_shape_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_shape(raw_tables(spark, folder))


def profile_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_missing(raw_tables(spark, folder))


def profile_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_duplicates(raw_tables(spark, folder))


def profile_raw_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_tables(raw_tables(spark, folder))


def verify_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.verify_cleaning(cleaning.clean_tables(raw_tables(spark, folder)))


def drop_duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(raw_table(spark, folder, "order_headers"))


def collapse_geolocation_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.collapse_geolocation(raw_table(spark, folder, "zip_locations"))


def coerce_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = raw_table(spark, folder, "order_headers")
    return cleaning.coerce_timestamps(orders).select("order_id", "order_status", *ORDER_TIMESTAMPS)


def fill_review_text_job(spark: SparkSession, folder: str) -> DataFrame:
    reviews = cleaning.dedupe_table("order_reviews", raw_table(spark, folder, "order_reviews"))
    return cleaning.fill_review_text(reviews).select(
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message"
    )


def fill_product_category_job(spark: SparkSession, folder: str) -> DataFrame:
    products = cleaning.dedupe_table("catalog_products", raw_table(spark, folder, "catalog_products"))
    return cleaning.fill_product_category(products).select("product_id", "product_category_name")


def impute_median_job(spark: SparkSession, folder: str) -> DataFrame:
    products = cleaning.dedupe_table("catalog_products", raw_table(spark, folder, "catalog_products"))
    return cleaning.impute_median(products).select("product_id", *PRODUCT_MEASURES)


def quarantine_bad_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table and return it, read back."""
    bad = cleaning.quarantine_bad_timestamps(raw_table(spark, folder, "order_headers"))
    written = write_tables(spark, {"order_timestamp_quarantine": bad}, "quarantine")
    return written["order_timestamp_quarantine"]


def referential_integrity_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.referential_integrity_report(raw_tables(spark, folder))


def clean_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the nine raw tables, write them, and report rows in and out per table.

    ``rows_out`` is counted from the written tables.
    """
    raw = raw_tables(spark, folder)
    written = write_tables(spark, cleaning.clean_tables(raw), "cleaned")
    return union_all(
        raw[n].agg(F.count(F.lit(1)).alias("rows_in"))
        .select(F.lit(n).alias("table_name"), "rows_in", written[n].agg(F.count(F.lit(1))).scalar().alias("rows_out"))
        for n in TABLE_NAMES
    ).orderBy("table_name")


__all__ = ["load_raw_tables_job"]
