"""Exact fixed-point arithmetic on hours.

Hours are summed as integer *ticks* of 0.0001 hours. In floating point, whether 4.1 + 3.8 + 0.1
equals 8 depends on summation order, so a status would depend on partitioning. High-precision
decimals are exact but slow to aggregate. A 64-bit sum holds 9e14 hours, and ANSI mode raises an
error on overflow.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewload.schema import ALLOCATED, HOURS_TYPE, IDLE, NOT_FULL

TICKS_PER_HOUR = 10**HOURS_TYPE.scale


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def hours_param_to_ticks(hours: float | Decimal) -> int:
    """Convert an hours parameter to ticks, raising unless the result is a positive integer."""
    ticks = Decimal(str(hours)) * TICKS_PER_HOUR
    if not ticks.is_finite() or ticks <= 0 or ticks % 1:
        raise ValueError(
            f"hours must be positive with at most {HOURS_TYPE.scale} decimals, not {hours}"
        )
    return int(ticks)


def to_ticks(hours: Column | str = "hours_per_day") -> Column:
    """Convert hours to ticks, treating null as zero."""
    return F.coalesce(
        (_to_column(hours).cast(HOURS_TYPE) * TICKS_PER_HOUR).cast("long"), F.lit(0)
    )


def to_hours(ticks: Column | str = "ticks") -> Column:
    """Convert ticks to hours as a double, for output."""
    return _to_column(ticks) / TICKS_PER_HOUR


def effort(ticks: Column | str, days: Column | str, full_day: int) -> Column:
    """Return booked time as a fraction of capacity (``days * full_day`` ticks)."""
    return to_hours(ticks) / to_hours(_to_column(days) * full_day)


def allocation_status(ticks: Column | str, days: Column | str, full_day: int) -> Column:
    """Classify effort as idle (0%), allocated (exactly 100%) or not full (under- or overbooked)."""
    booked_ticks = _to_column(ticks)
    return (
        F.when(booked_ticks == 0, IDLE)
        .when(booked_ticks == _to_column(days) * full_day, ALLOCATED)
        .otherwise(NOT_FULL)
    )


def free_ticks(ticks: Column | str, full_day: int) -> Column:
    """Return the daily capacity remaining after ``ticks``, clamped to ``[0, full_day]``."""
    return F.least(F.greatest(full_day - _to_column(ticks), F.lit(0)), F.lit(full_day))
