"""Exact arithmetic for reported figures.

Floating-point sums depend on the order in which partitions are combined,
so money is summed as ``decimal(18,2)`` and durations as whole microseconds
widened to decimal.  A rounded mean or percentage is computed from exact
integers ``n`` and ``d`` as ``sign(n) * ((2|n| + d) div 2d)``, which rounds
half away from zero without any floating-point step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def money(c: Column | str) -> Column:
    """A money value as an exact two-place decimal."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("decimal(18,2)")


def cents(total: Column) -> Column:
    """An exact two-place amount as a whole number of cents."""
    return (total * F.lit(100)).cast("decimal(38,0)")


def wide(c: Column) -> Column:
    """An integer value widened so that sums over billions of rows cannot overflow."""
    return c.cast("decimal(38,0)")


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """Round ``num / den`` half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` must be integer-valued (long or ``decimal(_,0)``).
    NULL when ``den`` is 0 or NULL.  The result is a double.
    """
    n = (num.cast("decimal(38,0)") * F.lit(10**places)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    twice = (F.abs(n) * F.lit(2) + d).cast("decimal(38,0)")
    whole = F.call_function("div", twice, (d * F.lit(2)).cast("decimal(38,0)"))
    signed = F.when(n < 0, -whole).otherwise(whole)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**places)))


def round_money(total: Column) -> Column:
    """An exact money total rounded half away from zero to cents, as double."""
    return F.round(total.cast("decimal(38,6)"), 2).cast("double")


def mean_money(total: Column, count: Column) -> Column:
    """Exact mean of a money column rounded to cents: ``total / count``."""
    return rounded_ratio(cents(total), count * F.lit(100), 2)


def percent(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` rounded half away from zero; ``part`` and ``whole`` exact."""
    return rounded_ratio(part * F.lit(100), whole, places)


def percent_money(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` for exact two-place money totals."""
    return rounded_ratio(cents(part) * F.lit(100), cents(whole), places)


def duration_micros(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def mean_duration(total_micros: Column, count: Column, unit_micros: int, places: int) -> Column:
    """Mean of a summed duration in days or hours, rounded half away from zero."""
    return rounded_ratio(total_micros, count * F.lit(unit_micros), places)
