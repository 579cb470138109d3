"""Current state of each order from its snapshots.

The most advanced snapshot wins: the one with the most non-NULL parsed
stage timestamps (approved, carrier, arrival).  The choice is a plain
``max`` over a struct that starts with that count, so it is a partial
aggregate (a hot key is combined inside each task), it is deterministic
(ties go to the larger remaining values), and merging the same rows twice
changes nothing, which makes batch and streaming upserts idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.cleaning import coerce_timestamps
from marketlens.schemas import ORDER_TIMESTAMPS, RAW_SCHEMAS

ORDER_COLUMNS = [f.name for f in RAW_SCHEMAS["order_headers"].fields]
STAGES = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]


def progress(stages=STAGES) -> Column:
    """How many fulfilment stages a parsed snapshot has reached."""
    return sum((F.col(c).isNotNull().cast("int") for c in stages), F.lit(0))


def latest_snapshots(parsed: DataFrame) -> DataFrame:
    """One row per non-NULL order_id: the most advanced of its parsed snapshots."""
    rest = [c for c in ORDER_COLUMNS if c != "order_id"]
    best = (
        parsed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct(progress().alias("_progress"), *[F.col(c) for c in rest])).alias("_best"))
    )
    return best.select("order_id", *[F.col(f"_best.{c}").alias(c) for c in rest])


def order_current_state(orders_raw: DataFrame) -> DataFrame:
    """Parse raw order rows and keep one current row per order."""
    return latest_snapshots(coerce_timestamps(orders_raw.select(*ORDER_COLUMNS), ORDER_TIMESTAMPS))


def merge_into_state(current: DataFrame | None, batch_raw: DataFrame) -> DataFrame:
    """Upsert a batch of raw order rows into a current-state table by order_id."""
    parsed = coerce_timestamps(batch_raw.select(*ORDER_COLUMNS), ORDER_TIMESTAMPS)
    rows = parsed if current is None else current.select(*ORDER_COLUMNS).unionByName(parsed)
    return latest_snapshots(rows)
