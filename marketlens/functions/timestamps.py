"""Lenient parsing of the text timestamps of the raw tables.

A value is a timestamp when it has the exact shape ``yyyy-MM-dd HH:mm:ss``
(a ``T`` may separate date and time) and names a real calendar instant with
a year from 1.  Anything else (empty, ``N/A``, ``not a date``, February 30,
year 0) becomes NULL; nothing raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime_text(c: Column | str) -> Column:
    """Text to ``timestamp_ntz``, or NULL when it is not a valid date-time.

    The cast itself takes a ``T`` or a space before the time.
    """
    text = _col(c)
    shaped = text.rlike(DATETIME_SHAPE) & (F.substring(text, 1, 4) != F.lit("0000"))
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def is_valid_datetime_text(c: Column | str) -> Column:
    """True when the text parses; NULL input gives NULL."""
    return parse_datetime_text(c).isNotNull() | F.when(_col(c).isNull(), None).otherwise(False)
