"""Demand-side operators for bookings and booked hours per person."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewload.functions.dates import day_count
from crewload.functions.hours import to_hours, to_ticks
from crewload.functions.text import quoted
from crewload.operators.calendar import Calendar
from crewload.operators.ranges import RANGE_COLUMNS, explode_dates, merge_ranges, sweep
from crewload.operators.supply import DIRECTORY_COLUMNS
from crewload.schema import PERIOD_COLUMNS

# Columns that reports add alongside the booking columns.
_REPORT_COLUMNS = (
    "date",
    "iso_week",
    *PERIOD_COLUMNS,
    "emp_row_id",
    *DIRECTORY_COLUMNS,
    "headcount",
)


def filter_assigned(allocations: DataFrame) -> DataFrame:
    """Keep rows with a username; the others are open requests."""
    return allocations.filter("username IS NOT NULL")


def filter_valid_bookings(allocations: DataFrame) -> DataFrame:
    """Keep assigned rows that cover at least one date, and add their unclipped range columns."""
    valid_bookings = filter_assigned(allocations).filter("from_date <= to_date")
    return valid_bookings.withColumns(
        {"first_date": F.col("from_date"), "last_date": F.col("to_date")}
    )


def get_booked_ranges(
    allocations: DataFrame, calendar: Calendar, *columns: str
) -> DataFrame:
    """Return each booking's ``acc``, calendar-clipped range, daily ``ticks`` and ``columns``."""
    clipped = calendar.clip(filter_assigned(allocations), "from_date", "to_date")
    return clipped.select(
        F.expr("username AS acc"), *RANGE_COLUMNS, to_ticks().alias("ticks"), *columns
    )


def get_open_requests(allocations: DataFrame, calendar: Calendar) -> DataFrame:
    """Return unassigned rows with positive hours, split into one range per period."""
    open_requests = allocations.filter("username IS NULL AND hours_per_day > 0")
    return calendar.periods.split(calendar.clip(open_requests, "from_date", "to_date"))


def prefix_conflicting_columns(
    allocations: DataFrame, reserved: Iterable[str] = ()
) -> DataFrame:
    """Prefix ``alloc_`` to booking columns that collide with report columns (case-insensitive)."""
    reserved = {name.lower() for name in (*_REPORT_COLUMNS, *reserved)}
    used_names = reserved | {name.lower() for name in allocations.columns}
    names = []
    for name in allocations.columns:
        if name.lower() in reserved:
            while name.lower() in used_names:
                name = f"alloc_{name}"
            used_names.add(name.lower())
        names.append(name)
    return allocations.toDF(*names)


def pack_bookings(allocations: DataFrame, calendar: Calendar, *scope: str) -> DataFrame:
    """Return each booking's ``acc`` and calendar-clipped range, with its columns in ``booking``.

    Nesting the columns in a struct lets them pass through the operators without name collisions.
    """
    struct_fields = ", ".join(
        quoted(name) for name in allocations.columns if name not in scope
    )
    packed = filter_assigned(allocations).selectExpr(
        *scope,
        "username AS acc",
        "from_date",
        "to_date",
        f"struct({struct_fields}) AS booking",
    )
    return calendar.clip(packed, "from_date", "to_date").drop("from_date", "to_date")


def explode_booking_days(allocations: DataFrame) -> DataFrame:
    """Explode bookings into one row per ``date``, across all years, keeping all columns."""
    return explode_dates(
        filter_assigned(prefix_conflicting_columns(allocations)), "from_date", "to_date"
    )


def explode_booking_business_days(
    allocations: DataFrame, calendar: Calendar
) -> DataFrame:
    """Explode bookings into one row per weekday within the calendar, labelled with its week."""
    packed = pack_bookings(prefix_conflicting_columns(allocations), calendar)
    return calendar.each_weekday(packed, "booking.*")


def split_bookings_by_period(allocations: DataFrame, calendar: Calendar) -> DataFrame:
    """Split bookings by period, with the business days and planned hours in each."""
    ranges = get_booked_ranges(
        allocations, calendar, "alloc_row_id", "username", "project"
    )
    return calendar.periods.split(ranges).select(
        "alloc_row_id",
        "username",
        "project",
        *calendar.periods.labels(),
        *RANGE_COLUMNS,
        day_count().alias("business_days"),
        to_hours(F.col("ticks") * day_count()).alias("planned_hours"),
    )


def _get_booked_segments(allocations: DataFrame) -> DataFrame:
    ranges = filter_valid_bookings(allocations).select(
        "username",
        *RANGE_COLUMNS,
        to_ticks().alias("ticks"),
        F.lit(1).alias("bookings"),
    )
    return sweep(ranges, ["username"], ["ticks", "bookings"], will_grow=True).filter(
        "bookings > 0"
    )


def compute_load_segments(allocations: DataFrame) -> DataFrame:
    """Return each username's maximal ranges of booked dates with constant total daily hours."""
    return merge_ranges(
        _get_booked_segments(allocations), ["username", "ticks"]
    ).select(
        "username",
        F.col("first_date").alias("start_date"),
        F.col("last_date").alias("end_date"),
        to_hours().alias("hours"),
    )


def compute_daily_hours(allocations: DataFrame) -> DataFrame:
    """Return the total hours per username and booked date."""
    days = explode_dates(_get_booked_segments(allocations))
    return days.select("username", "date", to_hours().alias("hours"))
