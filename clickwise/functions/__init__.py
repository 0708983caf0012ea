"""Column expressions: calendar parts and confidence-weighted rates."""

from clickwise.functions.calendar import (
    CALENDAR_COLUMNS, calendar_parts, day_of_month, hour_of_day, hour_start, utc_instant,
)
from clickwise.functions.rates import confidence_weight, weighted_rate

__all__ = [
    "CALENDAR_COLUMNS", "calendar_parts", "day_of_month", "hour_of_day", "hour_start", "utc_instant",
    "confidence_weight", "weighted_rate",
]
