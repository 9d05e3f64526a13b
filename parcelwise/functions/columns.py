"""Scalar column expressions used by the feature and metric operators.

All inputs are zone-less timestamps (``TIMESTAMP_NTZ``), so no expression
depends on the session time zone or daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds (a long), null when either side is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def floored_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down.

    One second early is -1 day and 23:59:59 late is 0 days, unlike
    ``datediff`` (calendar days) or ``timestampdiff(DAY)`` (truncation).
    Integer arithmetic only: ``(d - pmod(d, D)) div D``.
    """
    d = micros_between(start, end)
    day = F.lit(MICROS_PER_DAY)
    return ((d - F.pmod(d, day)) / day).cast("bigint")


def fractional_hours(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in hours as a double; negative when ``end`` precedes ``start``."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def hour_of_day(ts: str | Column) -> Column:
    """Wall-clock hour 0-23 of a zone-less timestamp."""
    return F.hour(_col(ts)).cast("int")


def monday_first_weekday(ts: str | Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6 (``dayofweek`` would give Sunday = 1)."""
    return F.weekday(_col(ts)).cast("int")


def volume_cm3(length: str | Column, height: str | Column, width: str | Column) -> Column:
    """Box volume as a double; null when any side is null."""
    return _col(length).cast("double") * _col(height).cast("double") * _col(width).cast("double")


def great_circle_km(lat1: str | Column, lng1: str | Column, lat2: str | Column, lng2: str | Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km.

    The haversine term is clamped at 1 so rounding can never push ``asin``
    out of its domain.  The clamp is a ``CASE`` rather than ``least`` because
    ``least`` skips nulls and would turn an unknown location into half the
    Earth's circumference; here any null coordinate gives a null distance.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))


def zip_category(zip_prefix: str | Column) -> Column:
    """Zip prefix as a categorical string: plain decimal digits, null stays null."""
    return _col(zip_prefix).cast("int").cast("string")


def safe_ratio(numerator: Column, denominator: Column, zero_value: float | None = 0.0) -> Column:
    """``numerator / denominator`` as a double, ``zero_value`` when the denominator is 0."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if zero_value is None:
        return ratio
    return F.coalesce(ratio, F.lit(float(zero_value)))
