"""Streaming views of the order, line and review feeds.

Every job reads a folder of arriving files with Spark's file source (one
file per micro-batch, in arrival order) and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off.  Jobs whose
result is a table updated in place add each micro-batch to it through
``foreachBatch``, as a committed layer (``sources/layers.py``) or, for small
tables, as a new version, named after the micro-batch id; a batch that is
replayed after a failure finds itself already committed and is skipped,
which makes every update exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.exact import MICROS_PER_DAY, duration_micros, money, rounded_ratio
from marketlens.functions.timestamps import parse_datetime_text
from marketlens.operators.current_state import ORDER_COLUMNS, latest_snapshots, order_current_state
from marketlens.plans.common import gross, is_delivered, is_live, month_of
from marketlens.schemas import RAW_SCHEMAS
from marketlens.session import new_version
from marketlens.sources.catalog import committed_versions, write_tables
from marketlens.sources.layers import LayeredTable


def read_feed(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of a known table's rows from a folder of Parquet files."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
HEAP_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names another provider.

    Exact deduplication must remember every distinct row it has seen, so its
    state grows with the feed; RocksDB keeps it on executor disk instead of
    the JVM heap, and changelog checkpoints upload only each batch's changes.
    A query that restarts from a checkpoint keeps the provider it began with.
    """
    if spark.conf.get(STATE_PROVIDER) == HEAP_STATE:
        spark.conf.set(STATE_PROVIDER, DISK_STATE)
        if spark.conf.get(CHANGELOG, None) is None:
            spark.conf.set(CHANGELOG, "true")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class VersionedTable:
    """A table kept as committed versions ``b<batch>-<version>`` under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _versions(self) -> list[str]:
        return committed_versions(self.spark, self.path)

    def has_batch(self, batch_id: int) -> bool:
        prefix = f"b{batch_id:09d}-"
        return any(v.rsplit("/", 1)[-1].startswith(prefix) for v in self._versions())

    def latest(self) -> DataFrame | None:
        versions = self._versions()
        return self.spark.read.parquet(versions[-1]) if versions else None

    def commit(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self.path}/b{batch_id:09d}-{new_version()}")


def _exactly_once(table: VersionedTable, update: Callable[[DataFrame | None, DataFrame], DataFrame]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        table.commit(batch_id, update(table.latest(), batch))

    return handle


def _add_layer(table: LayeredTable, rows_of: Callable[[DataFrame], DataFrame]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.add(batch_id, rows_of(batch))

    return handle


# ---- order feed -------------------------------------------------------------


def order_dedup_stream(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Write each distinct order row once to an append-only Parquet sink.

    Deduplication state lives in RocksDB, checkpointed with the query; the
    file sink's commit log makes the output exactly-once across restarts.
    The state holds every distinct row (a watermark would forget old rows
    and let a late repeat through), and it is spread over the shuffle
    partitions of the state store.
    """
    sink = f"{out_dir}/rows"
    keep_state_on_disk(spark)
    stream = read_feed(spark, source_dir, "order_headers").dropDuplicates()
    _run(stream.writeStream.format("parquet").option("path", sink).outputMode("append"), f"{out_dir}/checkpoint")
    return spark.read.schema(RAW_SCHEMAS["order_headers"]).parquet(sink)


def order_upsert_stream(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Merge each micro-batch of order rows into the current-state table by order_id."""
    table = LayeredTable(spark, f"{out_dir}/state", latest_snapshots)
    stream = read_feed(spark, source_dir, "order_headers")
    _run(stream.writeStream.foreachBatch(_add_layer(table, order_current_state)), f"{out_dir}/checkpoint")
    return table.read()


def _late_orders(batch: DataFrame) -> DataFrame:
    arrival = parse_datetime_text("order_delivered_customer_date")
    estimate = parse_datetime_text("order_estimated_delivery_date")
    return batch.where(is_delivered() & arrival.isNotNull() & estimate.isNotNull() & (arrival > estimate)).select(
        "order_id", (duration_micros(estimate, arrival) / F.lit(float(MICROS_PER_DAY))).alias("days_late")
    )


def late_delivery_alert_stream(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """One alert per order delivered after its estimate, with the largest days late."""
    table = LayeredTable(spark, f"{out_dir}/alerts", lambda rows: rows.groupBy("order_id").agg(F.max("days_late").alias("days_late")))
    stream = read_feed(spark, source_dir, "order_headers")
    _run(stream.writeStream.foreachBatch(_add_layer(table, _late_orders)), f"{out_dir}/checkpoint")
    out = table.read()
    return out if out is not None else spark.createDataFrame([], "order_id string, days_late double")


def hourly_order_count_stream(spark: SparkSession, source_dir: str, out_dir: str, allowed_days: int = 1) -> DataFrame:
    """Distinct orders per purchase hour: hour_start, hour_end, orders, late_orders, closed.

    An hour closes ``allowed_days`` after its end, by the newest purchase time
    seen.  ``orders`` stays as it is from then on; orders that arrive later
    still count, in ``late_orders``.
    """
    table = VersionedTable(spark, f"{out_dir}/hours")
    allowed = F.make_dt_interval(days=F.lit(allowed_days))

    def update(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        counts = batch.groupBy(F.window("purchase", "1 hour").alias("hour")).agg(F.count(F.lit(1)).alias("n"), F.max("purchase").alias("newest"))
        late = F.lit(False) if current is None else F.coalesce(F.col("hour.end") + allowed <= current.agg(F.max("newest")).scalar(), F.lit(False))
        counts = counts.select(
            F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"),
            F.when(late, 0).otherwise(F.col("n")).alias("orders"), F.when(late, F.col("n")).otherwise(0).alias("late_orders"), "newest",
        )
        rows = counts if current is None else current.unionByName(counts)
        return rows.groupBy("hour_start", "hour_end").agg(
            F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders"), F.max("newest").alias("newest")
        )

    keep_state_on_disk(spark)
    stream = (
        read_feed(spark, source_dir, "order_headers")
        .select("order_id", parse_datetime_text("order_purchase_timestamp").alias("purchase"))
        .where(F.col("purchase").isNotNull())
        .dropDuplicates(["order_id"])
    )
    _run(stream.writeStream.foreachBatch(_exactly_once(table, update)), f"{out_dir}/checkpoint")
    hours = table.latest()
    if hours is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, hour_end timestamp_ntz, orders bigint, late_orders bigint, closed boolean")
    closed = F.col("hour_end") + allowed <= hours.agg(F.max("newest")).scalar()
    return hours.select("hour_start", "hour_end", "orders", "late_orders", closed.alias("closed")).orderBy("hour_start")


# ---- line feed --------------------------------------------------------------


def monthly_revenue_stream(spark: SparkSession, lines_dir: str, orders: DataFrame, out_dir: str) -> DataFrame:
    """Monthly live-order revenue maintained as order lines arrive.

    ``orders`` is the cleaned order table used as a lookup.  Lines are
    deduplicated on (order_id, order_item_id) in checkpointed state; each
    micro-batch adds its per-(month, order) sums as a layer of a stored table,
    and the monthly result is rolled up from it.  The lookup is stored once,
    and a replayed batch adds nothing twice.
    """
    live = orders.where(is_live()).select("order_id", month_of("order_purchase_timestamp").alias("month"))
    live = write_tables(spark, {"live_orders": live}, "lookup", f"{out_dir}/lookup")["live_orders"]
    amounts = {"price_sum": money("price"), "freight_sum": money("freight_value"), "gross_sum": gross()}

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("month", "order_id").agg(*[F.sum(c).cast("decimal(38,2)").alias(c) for c in amounts])

    per_order = LayeredTable(spark, f"{out_dir}/per_order", summed)

    keep_state_on_disk(spark)
    stream = read_feed(spark, lines_dir, "order_lines").dropDuplicates(["order_id", "order_item_id"])
    priced = lambda batch: summed(batch.join(live, "order_id").select("month", "order_id", *[amount.alias(c) for c, amount in amounts.items()]))
    _run(stream.writeStream.foreachBatch(_add_layer(per_order, priced)), f"{out_dir}/checkpoint")
    latest = per_order.read()
    if latest is None:
        return spark.createDataFrame([], "month string, total_orders bigint, product_revenue double, freight_revenue double, gross_revenue double")
    return (
        latest.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("price_sum").cast("double").alias("product_revenue"),
            F.sum("freight_sum").cast("double").alias("freight_revenue"),
            F.sum("gross_sum").cast("double").alias("gross_revenue"),
        )
        .orderBy(F.col("month").asc_nulls_first())
    )


# ---- review feed ------------------------------------------------------------


def review_score_by_category_stream(spark: SparkSession, reviews_dir: str, order_categories: DataFrame, out_dir: str) -> DataFrame:
    """Running review count and mean score per category as reviews arrive.

    ``order_categories`` holds the distinct (order_id, category) pairs of
    the order lines.  Repeat review rows are dropped in checkpointed state;
    per-category sums are added batch by batch, exactly once.  The lookup is
    stored once.
    """
    order_categories = write_tables(spark, {"order_categories": order_categories}, "lookup", f"{out_dir}/lookup")["order_categories"]
    per_cat = VersionedTable(spark, f"{out_dir}/per_category")

    def update(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        sums = (
            batch.join(order_categories, "order_id")
            .groupBy("category")
            .agg(
                F.count(F.lit(1)).alias("reviews"),
                F.sum("review_score").cast("long").alias("score_sum"),
                F.count("review_score").alias("score_n"),
            )
        )
        rows = sums if current is None else current.unionByName(sums)
        return rows.groupBy("category").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("reviews", "score_sum", "score_n")]
        )

    keep_state_on_disk(spark)
    stream = read_feed(spark, reviews_dir, "order_reviews").dropDuplicates(["order_id", "review_id"])
    _run(stream.writeStream.foreachBatch(_exactly_once(per_cat, update)), f"{out_dir}/checkpoint")
    latest = per_cat.latest()
    if latest is None:
        return spark.createDataFrame([], "category string, reviews bigint, avg_score double")
    return latest.select(
        "category", "reviews", rounded_ratio(F.col("score_sum"), F.col("score_n"), 2).alias("avg_score")
    ).orderBy("category")


__all__ = [
    "ORDER_COLUMNS",
    "hourly_order_count_stream",
    "late_delivery_alert_stream",
    "monthly_revenue_stream",
    "order_dedup_stream",
    "order_upsert_stream",
    "review_score_by_category_stream",
]
