"""Finding the rows at given positions of an order, without sorting all rows.

``NTILE`` and exact quantiles need a few rows only: those where one tile ends
and the next begins, or those around a quantile.  Each of them is narrowed
down by counting.  The range in which a wanted row lies is cut into equal
buckets, one job counts the rows of every bucket for all wanted rows at once,
and the bucket that holds the position is the next range.  Once a range has
few rows left, only these are compared one by one.  No job moves more than
``BUCKETS`` counts for each wanted row, so skewed values and long runs of ties
cost nothing but further counting.

Rows are ordered by a measure, and equal measures by a text.  For counting, a
text is a row of numbers, six bytes in each.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
#: A range with at most so many rows is compared row by row.
FEW_ROWS = 1000
#: Bytes of a text that make one number which a double holds exactly.
TEXT_STEP = 6


@dataclass
class _Wanted:
    """A row looked for: its position inside a range of one of the numbers that order the rows."""

    measure: str
    position: int
    rows: int
    low: float
    high: float
    before: list[float] = field(default_factory=list)

    @property
    def range(self) -> tuple:
        """Equal for wanted rows that lie in one range, which is then counted once."""
        return self.measure, tuple(self.before), self.low, self.high

    def holds(self, numbers: list[Column]) -> Column:
        """Whether a row lies in the range."""
        own = [number == value for number, value in zip(numbers, self.before)]
        if len(self.before) < len(numbers):
            own.append(numbers[len(self.before)].between(self.low, self.high))
        return reduce(Column.__and__, own)

    def bucket(self, number: Column) -> Column:
        scale = 0.5 if math.isinf(self.high - self.low) else 1.0
        width = self.high * scale - self.low * scale
        return F.floor((number * scale - self.low * scale) / width * BUCKETS).cast("int") if width else F.lit(0)


def _numbers(measure: str, finite: bool, tie: str | None, tie_bytes: int) -> list[Column]:
    """Numbers that order rows as the measure and then the text do."""
    value = F.col(measure)
    kind = F.when(F.isnan(value), 2.0).when(value == math.inf, 1.0).when(value == -math.inf, -1.0).otherwise(0.0)
    out = [value] if finite else [kind, F.when(kind == 0, value).otherwise(0.0)]
    if tie is not None:
        raw = F.col(tie).cast("binary")
        steps = [F.hex(F.substring(raw, at + 1, TEXT_STEP)) for at in range(0, tie_bytes, TEXT_STEP)]
        out += [F.conv(F.rpad(step, 2 * TEXT_STEP, "0"), 16, 10).cast("double") for step in steps] + [F.octet_length(tie).cast("double")]
    return out


def rows_at(df: DataFrame, measures: Sequence[str], positions: Callable[[int], Sequence[int]], tie: str | None = None) -> dict[str, list[tuple[float, str]]]:
    """For each measure, (measure, text) of the rows at the wanted positions in ascending order.

    ``measures`` are columns of type double, whose NULLs are left out and NaN
    come last; ``tie`` is a text column without NULLs.  ``positions`` gives
    the wanted positions, from 1, for a number of rows.  ``df`` is read
    several times, so it should be stored.
    """
    facts = df.agg(
        *[f(m).alias(f"{name}_{i}") for i, m in enumerate(measures) for name, f in (("n", F.count), ("low", F.min), ("high", F.max))],
        (F.max(F.octet_length(tie)) if tie else F.lit(0)).alias("tie_bytes"),
    ).first()
    numbers, wanted = {}, []
    for i, measure in enumerate(measures):
        n, low, high = (facts[f"{name}_{i}"] for name in ("n", "low", "high"))
        if n:
            finite = math.isfinite(low) and math.isfinite(high)
            numbers[measure] = _numbers(measure, finite, tie, facts["tie_bytes"] or 0)
            wanted += [_Wanted(measure, position, n, *((low, high) if finite else (-1.0, 2.0))) for position in positions(n)]
    while open_ranges := [w for w in wanted if w.rows > FEW_ROWS and len(w.before) < len(numbers[w.measure])]:
        _narrow(df, open_ranges, numbers)
    found = _values(df, wanted, numbers, tie)
    return {measure: [value for w, value in zip(wanted, found) if w.measure == measure] for measure in measures}


def _narrow(df: DataFrame, wanted: list[_Wanted], numbers: dict[str, list[Column]]) -> None:
    """Count the buckets of all ranges in one job, and go on with those that hold the wanted positions."""
    ranges = {w.range: w for w in wanted}
    entries = []
    for i, w in enumerate(ranges.values()):
        now, *later = numbers[w.measure][len(w.before) :]
        entry = F.struct(F.lit(i).alias("range"), w.bucket(now).alias("bucket"), now.alias("now"), (later[0] if later else F.lit(0.0)).alias("later"))
        entries.append(F.when(F.col(w.measure).isNotNull() & w.holds(numbers[w.measure]), entry))
    counts = (
        df.select(F.explode(F.array(*entries)).alias("e")).where("e IS NOT NULL").groupBy("e.range", "e.bucket")
        .agg(F.count(F.lit(1)).alias("n"), *[f(f"e.{c}").alias(f"{name}_{c}") for c in ("now", "later") for name, f in (("low", F.min), ("high", F.max))])
    )
    buckets: dict[tuple, list] = {key: [] for key in ranges}
    keys = list(ranges)
    for row in sorted(counts.collect(), key=lambda row: row.bucket):
        buckets[keys[row.range]].append(row)
    for w in wanted:
        for row in buckets[w.range]:
            if w.position <= row.n:
                break
            w.position -= row.n
        w.rows, w.low, w.high = row.n, row.low_now, row.high_now
        if w.low == w.high:
            w.before.append(w.low)
            w.low, w.high = row.low_later, row.high_later


def _values(df: DataFrame, wanted: list[_Wanted], numbers: dict[str, list[Column]], tie: str | None) -> list[tuple[float, str]]:
    """The wanted rows from ranges that hold few rows, or equal ones only."""
    text = F.col(tie) if tie else F.lit("")
    ranges = {w.range: w for w in wanted}
    entries = [
        F.when(F.col(w.measure).isNotNull() & w.holds(numbers[w.measure]), F.struct(F.lit(i).alias("range"), F.col(w.measure).alias("value"), text.alias("text")))
        for i, w in enumerate(ranges.values())
    ]
    if not entries:
        return []
    counts = df.select(F.explode(F.array(*entries)).alias("e")).where("e IS NOT NULL").groupBy("e.range", "e.value", "e.text").agg(F.count(F.lit(1)).alias("n"))
    rows: dict[tuple, list] = {key: [] for key in ranges}
    keys = list(ranges)
    for row in sorted(counts.collect(), key=lambda row: (math.isnan(row.value), row.value, row.text)):
        rows[keys[row.range]].append(row)

    def value_at(w: _Wanted) -> tuple[float, str]:
        place = bisect_left(list(accumulate(row.n for row in rows[w.range])), w.position)
        return rows[w.range][place].value, rows[w.range][place].text

    return [value_at(w) for w in wanted]


def tile_ends(n: int, k: int) -> list[int]:
    """The last positions of all tiles but the last one: sizes differ by one at most, larger tiles first."""
    return [j * (n // k) + min(j, n % k) for j in range(1, k)]


def add_tiles(df: DataFrame, measures: dict[str, str], tie: str, k: int) -> DataFrame:
    """Add one column ``NTILE(k) OVER (ORDER BY measure, tie)`` for each (column, measure) of ``measures``.

    Measures are columns of type double without NULLs, and ``tie`` tells all
    rows apart.  ``df`` is read several times, so it should be stored.
    """
    ends = rows_at(df, list(measures.values()), lambda n: tile_ends(n, k), tie)

    def tile(measure: str) -> Column:
        value, text = F.col(measure), F.col(tie)
        behind = [((value > end) | ((value == end) & (text > last))).cast("int") for end, last in ends[measure]]
        return sum(behind, F.lit(1))

    return df.withColumns({name: tile(measure) for name, measure in measures.items()})
