"""Column-level helpers: exact rounding, durations and lenient date parsing."""

from marketlens.functions.exact import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    cents,
    duration_micros,
    mean_duration,
    mean_money,
    money,
    percent,
    percent_money,
    round_money,
    rounded_ratio,
    wide,
)
from marketlens.functions.timestamps import is_valid_datetime_text, parse_datetime_text

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "cents",
    "duration_micros",
    "is_valid_datetime_text",
    "mean_duration",
    "mean_money",
    "money",
    "parse_datetime_text",
    "percent",
    "percent_money",
    "round_money",
    "rounded_ratio",
    "wide",
]
