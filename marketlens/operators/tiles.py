"""The position of every row in an order, without a single-partition window.

SQL ``ROW_NUMBER() OVER (ORDER BY ...)`` with no partition moves every row to
one task.  Here the rows are range-partitioned and sorted by a total order
(the sort keys end with a unique id), each row gets its index inside its
sorted partition, and a small table of per-partition counts turns that into
a global 1-based position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

_ID_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_position(df: DataFrame, order: Sequence[Column], position_col: str = "_position") -> DataFrame:
    """Add the 1-based position of each row in ``order``, which must be a total order.

    The sorted rows are checkpointed to the session's shared checkpoint
    folder, so the partition layout the position depends on is fixed before
    it is read twice (for the counts and for the rows).
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.withColumns(
        {
            "_part": F.shiftright(F.col("_row_id"), _ID_SHIFT),
            "_index": F.col("_row_id").bitwiseAND(F.lit((1 << _ID_SHIFT) - 1)),
        }
    ).checkpoint(eager=True)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sort: bounded by the partition count.
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(position_col, F.col("_offset") + F.col("_index") + F.lit(1))
        .drop("_row_id", "_part", "_index", "_offset")
    )
