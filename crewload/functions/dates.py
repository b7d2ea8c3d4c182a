"""Date arithmetic for a Monday-to-Friday week without public holidays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS_PER_WEEK = 5


def is_weekday(day: Column | str) -> Column:
    """Return whether ``day`` falls on Monday to Friday."""
    return F.weekday(day) < WEEKDAYS_PER_WEEK


def next_weekday(day: Column | str) -> Column:
    """Roll a weekend date forward to Monday, leaving weekdays unchanged."""
    weekday = F.weekday(day)
    return F.date_add(
        day, F.when(weekday >= WEEKDAYS_PER_WEEK, 7 - weekday).otherwise(0)
    )


def previous_weekday(day: Column | str) -> Column:
    """Roll a weekend date back to Friday, leaving weekdays unchanged."""
    weekday = F.weekday(day)
    return F.date_sub(
        day,
        F.when(
            weekday >= WEEKDAYS_PER_WEEK, weekday - (WEEKDAYS_PER_WEEK - 1)
        ).otherwise(0),
    )


def day_count(
    start: Column | str = "first_date", end: Column | str = "last_date"
) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return (F.datediff(end, start) + 1).cast("long")


def weekday_count(
    start: Column | str = "first_date", end: Column | str = "last_date"
) -> Column:
    """Count the weekdays from ``start`` to ``end``, inclusive; 0 or less for an inverted range."""
    start_offset = F.weekday(start)
    days_since_monday = start_offset + day_count(start, end)
    weekdays_per_week = F.lit(WEEKDAYS_PER_WEEK)
    return (
        F.floor(days_since_monday / 7) * weekdays_per_week
        + F.least(F.pmod(days_since_monday, 7), weekdays_per_week)
        - F.least(start_offset, weekdays_per_week)
    )


def week_of_month(day: Column | str) -> Column:
    """Return a weekday's week of the month, where week 1 contains the month's first weekday.

    The Friday of week 1 falls on the 1st to the 7th, so the week number is found by counting
    Fridays. Unlike subtracting ISO week numbers, this is also correct across year boundaries.
    """
    friday = F.dayofmonth(day) - F.weekday(day) + (WEEKDAYS_PER_WEEK - 1)
    return F.ceil(friday / 7).cast("int")


def calendar_columns(day: Column | str = "date") -> list[Column]:
    """Return the ``year``, ``month``, ``iso_week`` and ``week_number`` columns for a weekday."""
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("iso_week"),
        week_of_month(day).alias("week_number"),
    ]
