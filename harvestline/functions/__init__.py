"""Column expressions shared by the operators (all JVM-side built-ins)."""

from harvestline.functions.missing import nan_to_null, is_blank, non_blank
from harvestline.functions.timeofday import (
    day_of,
    day_start,
    format_hms,
    parse_hms_us,
    time_of_day_us,
    within_days,
    within_times,
)

__all__ = [
    "nan_to_null",
    "is_blank",
    "non_blank",
    "day_of",
    "day_start",
    "format_hms",
    "parse_hms_us",
    "time_of_day_us",
    "within_days",
    "within_times",
]
