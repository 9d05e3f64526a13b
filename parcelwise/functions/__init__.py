"""Column expressions: built-in Spark functions only, so every one stays in codegen."""

from parcelwise.functions.columns import (
    floored_days,
    fractional_hours,
    great_circle_km,
    hour_of_day,
    monday_first_weekday,
    safe_ratio,
    volume_cm3,
    zip_category,
)

__all__ = [
    "floored_days",
    "fractional_hours",
    "great_circle_km",
    "hour_of_day",
    "monday_first_weekday",
    "safe_ratio",
    "volume_cm3",
    "zip_category",
]
