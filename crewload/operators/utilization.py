"""Daily and weekly utilization: the hours booked on each person's work days.

Tenures, leaves and bookings share one sweep-line pass instead of being exploded to days and joined.
Partial aggregation reduces even a pooled account with a third of all bookings to one row per date
per input task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.functions.dates import day_count
from crewload.functions.hours import effort, allocation_status, to_hours
from crewload.operators import demand, supply
from crewload.operators.calendar import Calendar
from crewload.operators.ranges import (
    RANGE_COLUMNS,
    intersect,
    accumulate_deltas,
    steps,
    trim_weekends,
)
from crewload.operators.staffing import Staffing

WORKLOAD_COLUMNS = (*supply.ATTENDANCE_COLUMNS, "ticks")


def compute_workload_deltas(staffing: Staffing) -> DataFrame:
    """Compute the change in ``WORKLOAD_COLUMNS`` per account and weekday (``first_date``)."""
    calendar = staffing.calendar
    nonzero_bookings = staffing.allocations.filter("hours_per_day != 0")
    booked_ranges = demand.get_booked_ranges(
        nonzero_bookings, calendar, *staffing.scope
    )
    attendance_ranges = supply.get_attendance_ranges(
        staffing.employees, calendar, staffing.account
    )
    ranges = attendance_ranges.unionByName(booked_ranges, allowMissingColumns=True)
    return steps(ranges, staffing.account, WORKLOAD_COLUMNS, weekdays_only=True)


def _get_working_segments(
    deltas: DataFrame,
    calendar: Calendar,
    account_keys: Sequence[str],
    people: DataFrame | None,
) -> DataFrame:
    is_multi_month = len(calendar.months) > 1
    expected_rows = (
        people.count() * len(calendar.periods)
        if is_multi_month and people is not None
        else 0
    )
    segments = accumulate_deltas(
        deltas,
        account_keys,
        WORKLOAD_COLUMNS,
        weekdays_only=True,
        will_grow=is_multi_month,
        expected_rows=expected_rows,
    )
    return segments.filter(supply.AT_WORK)


def _split_by_period(segments: DataFrame, calendar: Calendar) -> DataFrame:
    return calendar.periods.split(segments).withColumn("days", day_count())


def compute_workload(staffing: Staffing) -> DataFrame:
    """Return each account's work dates as segments with a constant weekday workload.

    ``ticks`` is the time booked per day, and ``tenures`` is the number of employee rows that
    cover the segment.
    """
    deltas = compute_workload_deltas(staffing)
    return _get_working_segments(
        deltas, staffing.calendar, staffing.account, staffing.employees
    )


def compute_period_workload(staffing: Staffing) -> DataFrame:
    """Split the workload at period boundaries; ``days`` is the length of each segment."""
    return _split_by_period(compute_workload(staffing), staffing.calendar)


def weekly_totals_from_deltas(
    deltas: DataFrame,
    calendar: Calendar,
    account_keys: Sequence[str] = ("acc",),
    *extra_aggs: Column,
    people: DataFrame | None = None,
) -> DataFrame:
    """Aggregate :func:`compute_workload_deltas` output as in :func:`compute_weekly_totals`.

    ``people`` has one or a few rows per account. Its count is used to bound the number of weeks
    each task aggregates, even when the session has few shuffle partitions.
    """
    totals = (
        _split_by_period(
            _get_working_segments(deltas, calendar, account_keys, people), calendar
        )
        .groupBy(*account_keys, "period")
        .agg(
            F.expr("sum(days * tenures * ticks) AS ticks"),
            F.expr("sum(days * tenures) AS working_days"),
            *extra_aggs,
        )
    )
    return totals.withColumn(
        "status", allocation_status("ticks", "working_days", calendar.full_day)
    )


def compute_weekly_totals(staffing: Staffing, *extra_aggs: Column) -> DataFrame:
    """Compute ``ticks``, ``working_days`` and ``status`` per account and ``period``.

    Periods without a work day are omitted. A day counts once for every employee row that covers
    it. ``extra_aggs`` adds aggregates over the columns of :func:`compute_period_workload`.
    """
    deltas = compute_workload_deltas(staffing)
    people = staffing.employees
    return weekly_totals_from_deltas(
        deltas, staffing.calendar, staffing.account, *extra_aggs, people=people
    )


def utilization_columns(calendar: Calendar) -> list[Column]:
    """Build ``hours``, ``working_days`` and ``effort`` from ``ticks`` and ``working_days``."""
    return [
        to_hours().alias("hours"),
        F.col("working_days"),
        effort("ticks", "working_days", calendar.full_day).alias("effort"),
    ]


def format_weekly_totals(
    totals: DataFrame, calendar: Calendar, *scope: str
) -> DataFrame:
    """Format weekly totals for reporting, with period labels, hours and effort."""
    return totals.select(
        *scope,
        "acc",
        *calendar.periods.labels(),
        *utilization_columns(calendar),
        "status",
    )


def compute_weekly_utilization(staffing: Staffing) -> DataFrame:
    """Compute hours, working days, effort and status per account and period with a work day."""
    return format_weekly_totals(
        compute_weekly_totals(staffing), staffing.calendar, *staffing.scope
    )


def compute_daily_load(staffing: Staffing) -> DataFrame:
    """Compute the booked hours for each employee row and work day, 0 if there are none."""
    tenures = supply.get_tenure_ranges(staffing.employees, staffing.calendar).select(
        *staffing.account, *RANGE_COLUMNS
    )
    segments = intersect(tenures, compute_workload(staffing), staffing.account)
    days = staffing.calendar.each_weekday(segments, *staffing.account, "ticks")
    return days.withColumn("hours", to_hours()).drop("ticks")


def get_worked_bookings(staffing: Staffing, *columns: str) -> DataFrame:
    """Intersect each booking with its account's work dates, keeping the given ``columns``.

    A date counts once here, regardless of how many employee rows cover it.
    """
    booked_ranges = demand.get_booked_ranges(
        staffing.allocations, staffing.calendar, *columns
    )
    available_ranges = supply.compute_availability(
        staffing.employees, staffing.calendar
    )
    return trim_weekends(intersect(booked_ranges, available_ranges, ["acc"]))


def get_project_work(staffing: Staffing) -> DataFrame:
    """Return the worked ranges of bookings with positive hours and a non-null ``project``."""
    project_staffing = staffing.with_bookings(
        "project IS NOT NULL AND hours_per_day > 0"
    )
    return get_worked_bookings(project_staffing, "project")
