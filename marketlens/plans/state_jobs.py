"""Current-state order tables: one-shot build and batch-by-batch merge.

The table is kept in layers (``sources/layers.py``), so a batch costs about
as much as it is large.  A stopped merge resumes at the next batch, and
replaying a batch that was already merged leaves the table as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.current_state import latest_snapshots, merge_into_state, order_current_state
from marketlens.session import new_version, work_root
from marketlens.sources.layers import LayeredTable
from marketlens.sources.tables import raw_table, read_table_file


def order_current_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current-state table from all order rows, write it, return it read back."""
    from marketlens.sources.catalog import write_tables

    state = order_current_state(raw_table(spark, folder, "order_headers"))
    return write_tables(spark, {"order_current_state": state}, "current_state")["order_current_state"]


def order_state(spark: SparkSession, state_dir: str) -> LayeredTable:
    """The current-state table under ``state_dir``: the most advanced snapshot of every order wins."""
    return LayeredTable(spark, state_dir, latest_snapshots)


def merge_order_batches(spark: SparkSession, batch_paths: Sequence[str], state_dir: str) -> DataFrame:
    """Merge order batches, in order, into the current-state table under ``state_dir``.

    A batch is merged with small layers of earlier ones only, not with the
    whole table, and batches that are already in are passed over.
    """
    state = order_state(spark, state_dir)
    for i, path in enumerate(batch_paths):
        if not state.has_batch(i):
            state.add(i, order_current_state(read_table_file(spark, path, "order_headers")))
    current = state.read()
    if current is None:
        raise ValueError("no batches to merge")
    return current


def replay_batch(spark: SparkSession, batch_path: str, state_dir: str) -> DataFrame:
    """Merge one batch again into the newest state (a no-op for a batch already in)."""
    return merge_into_state(order_state(spark, state_dir).read(), read_table_file(spark, batch_path, "order_headers"))


def default_state_dir(spark: SparkSession) -> str:
    return f"{work_root(spark)}/order_state/{new_version()}"
