"""The report pack and the scheduled end-to-end refresh.

``export_report_pack`` computes the fifteen business reports over a set of
cleaned tables and exports each as a CSV folder under its fixed name.
``refresh_and_export`` runs load, clean, publish and export over one raw
folder.  Tables and exports are written aside and take their names only when
finished, so a run that stops part way leaves nothing half visible and the
next run ends in the same tables and exports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.cleaning import clean_tables
from marketlens.plans import catalogue, delivery, facts, people, sales
from marketlens.plans.common import categories, union_all
from marketlens.schemas import TABLE_NAMES
from marketlens.session import side_by_side, work_root
from marketlens.sources.catalog import publish_tables, write_tables
from marketlens.sources.csv import export_csv, read_export
from marketlens.sources.tables import load_raw_tables, raw_tables

Tables = Mapping[str, DataFrame]


def _cats(t: Tables) -> DataFrame:
    return categories(t["catalog_products"], t["category_names"])


# Export name -> report over cleaned tables and shared facts, in the pack's fixed order.
REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "monthly_revenue": lambda t: sales.revenue_by_month(t["order_sales"]),
    "top_categories": lambda t: catalogue.top_categories(t["order_lines"], _cats(t)),
    "customer_ltv": lambda t: people.top_customers(t["buyer_orders"]),
    "seller_ranking": lambda t: people.top_sellers(t["delivered_lines"], t["merchants"], t["order_reviews"]),
    "delivery_time_by_state": lambda t: delivery.delivery_days(t["buyer_orders"]),
    "payment_split": lambda t: sales.payment_split(t["order_payments"]),
    "review_by_category": lambda t: catalogue.review_by_category(t["order_lines"], _cats(t), t["order_headers"], t["order_reviews"]),
    "late_delivery_by_seller_state": lambda t: delivery.late_share(t["delivered_lines"], t["merchants"]),
    "mom_growth": lambda t: sales.growth_by_month(t["order_sales"]),
    "rfm_segments": lambda t: people.rfm_cells(t["buyer_orders"]),
    "cumulative_revenue": lambda t: sales.running_revenue(t["order_sales"]),
    "state_market_share": lambda t: sales.share_by_state(t["buyer_orders"]),
    "co_purchase_pairs": lambda t: catalogue.co_purchase_pairs(t["order_lines"]),
    "delivery_funnel": lambda t: delivery.stage_hours(t["buyer_orders"]),
    "freight_burden": lambda t: catalogue.freight_burden(t["order_lines"], _cats(t)),
}


def with_facts(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    """The cleaned tables and, stored once for all reports, the joins that several of them need."""
    orders, lines = tables["order_headers"], tables["order_lines"]
    joined = {
        "order_sales": facts.order_sales(orders, lines),
        "buyer_orders": facts.buyer_orders(orders, tables["buyers"], lines),
        "delivered_lines": facts.delivered_lines(orders, lines),
    }
    return dict(tables) | write_tables(spark, joined, "facts")


def export_report_pack(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Export every report (one sorted CSV part each) and return (report, n_rows).

    Reports are exported a few at a time.  Row counts are read back from the
    exports themselves.
    """
    tables = with_facts(spark, tables)

    def export(name: str) -> DataFrame:
        export_csv(REPORTS[name](tables), out_dir, name, single_file=True)
        return read_export(spark, out_dir, name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), "n_rows")

    return union_all(side_by_side(export, REPORTS))


def refresh_and_export(spark: SparkSession, raw_folder: str, root: str | None = None) -> DataFrame:
    """Load, clean, publish and export; return (step, n_done) per step."""
    root = (root or f"{work_root(spark)}/refresh").rstrip("/")
    loaded = load_raw_tables(spark, raw_folder)
    raw = {n: loaded[n] for n in TABLE_NAMES}
    cleaned = clean_tables(raw)
    published = publish_tables(spark, cleaned, f"{root}/tables")
    n_published = published.count()
    stored = {n: spark.table(n) for n in TABLE_NAMES}
    exported = export_report_pack(spark, stored, f"{root}/exports").count()
    return spark.createDataFrame(
        [("load_raw_tables", len(raw)), ("clean_tables", len(cleaned)), ("publish_tables", n_published), ("export_report_pack", exported)],
        "step string, n_done bigint",
    )


# ---- jobs over a raw folder -------------------------------------------------


def publish_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_tables(spark, clean_tables(raw_tables(spark, folder)))


def export_report_pack_job(spark: SparkSession, folder: str) -> DataFrame:
    publish_tables(spark, clean_tables(raw_tables(spark, folder))).collect()
    stored = {n: spark.table(n) for n in TABLE_NAMES}
    return export_report_pack(spark, stored, f"{work_root(spark)}/exports")


def refresh_and_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_and_export(spark, folder)


# Reads the published tables: live order rows per status and purchase year.
EXAMPLE_SQL = """
SELECT order_status, year(order_purchase_timestamp) AS purchase_year, count(*) AS order_rows
FROM order_headers
GROUP BY order_status, year(order_purchase_timestamp)
ORDER BY order_status NULLS FIRST, purchase_year NULLS FIRST
"""


def run_sql_job(spark: SparkSession, folder: str, text: str = EXAMPLE_SQL) -> DataFrame:
    """Publish the cleaned tables of a folder and run SQL text over them."""
    from marketlens.sources.catalog import run_sql

    publish_tables(spark, clean_tables(raw_tables(spark, folder))).collect()
    return run_sql(spark, text)


def export_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export cleaned reviews as a CSV folder and return the rows exported."""
    from marketlens.operators.cleaning import clean_reviews
    from marketlens.sources.tables import raw_table

    reviews = clean_reviews(raw_table(spark, folder, "order_reviews"))
    return export_csv(reviews, f"{work_root(spark)}/exports", "order_reviews")
