"""Exact, linearly interpolated quantiles without a single-task merge.

Spark's exact ``percentile`` and ``median`` aggregates merge a map of every
distinct value in one final task.  Here the one or two values around each
quantile are found by counting (``operators/selection.py``), so nothing is
sorted and no task holds all distinct values.

The interpolation is the one ``percentile`` uses: with ``n`` values the
position is ``(n - 1) * q`` (0-based), and a fractional position blends the
two neighbouring values by its distance to each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.selection import rows_at
from marketlens.session import checkpoint_root


def exact_quantiles(df: DataFrame, cols: Sequence[str], q: float, names: Sequence[str] | None = None) -> DataFrame:
    """One row holding the exact ``q`` quantile of each column (as double).

    A column with no non-NULL value gives NULL.  ``names`` renames the output
    columns (default: the column names).  The columns are stored once in the
    session's shared checkpoint folder, since they are counted several times.
    """
    checkpoint_root(df.sparkSession)
    names = list(names or cols)
    values = df.select(*[F.col(c).cast("double").alias(name) for c, name in zip(cols, names)]).checkpoint(eager=True)
    sizes: list[float] = []

    def around(n: int) -> list[int]:
        sizes.append((n - 1) * float(q))
        return [math.floor(sizes[-1]) + 1, math.ceil(sizes[-1]) + 1]

    found = rows_at(values, names, around)
    out = {name: None for name in names}
    for (name, ends), place in zip(((name, ends) for name, ends in found.items() if ends), sizes):
        (low, _), (high, _) = ends
        out[name] = low if low == high else (math.ceil(place) - place) * low + (place - math.floor(place)) * high
    return df.sparkSession.range(1).select(*[F.lit(value).cast("double").alias(name) for name, value in out.items()])


def scalars(one_row: DataFrame) -> dict:
    """The columns of a one-row DataFrame as scalar-subquery Columns, usable in any row."""
    packed = one_row.select(F.struct(*one_row.columns).alias("_s")).scalar()
    return {c: packed[c] for c in one_row.columns}
