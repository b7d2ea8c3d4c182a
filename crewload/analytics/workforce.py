"""Workforce metrics: daily headcount, joiners and leavers, and capacity lost to leave."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewload.functions.dates import is_weekday
from crewload.operators import demand, supply
from crewload.operators.calendar import Calendar
from crewload.operators.ranges import (
    RANGE_COLUMNS,
    explode_dates,
    intersect,
    merge_ranges,
    sweep,
)
from crewload.operators.staffing import Staffing


def compute_daily_headcount(staffing: Staffing) -> DataFrame:
    """Count the people present on each date, and how many of them are on leave or booked.

    The first sweep derives each person's state, and the second aggregates across people.
    """
    calendar = staffing.calendar
    booked = demand.get_booked_ranges(
        staffing.allocations.filter("hours_per_day > 0"), calendar
    )
    ranges = supply.get_attendance_ranges(staffing.employees, calendar).unionByName(
        booked.withColumn("bookings", F.lit(1)), allowMissingColumns=True
    )
    states = (
        sweep(ranges, ["acc"], [*supply.ATTENDANCE_COLUMNS, "bookings"])
        .filter("tenures > 0")
        .selectExpr(
            *RANGE_COLUMNS,
            "1 AS present",
            "IF(leaves > 0, 1, 0) AS on_leave",
            "IF(leaves = 0 AND bookings > 0, 1, 0) AS booked",
        )
    )
    full_range = staffing.employees.sparkSession.sql(
        "SELECT ? AS first_date, ? AS last_date, 1 AS listed",
        args=[calendar.first_date, calendar.last_date],
    )
    monthly_ranges = calendar.months.split(
        states.unionByName(full_range, allowMissingColumns=True)
    )
    count_columns = ["present", "on_leave", "booked"]
    daily_counts = explode_dates(
        sweep(monthly_ranges, ["month_index"], [*count_columns, "listed"])
    )
    return daily_counts.select(
        "date", F.weekday("date").alias("weekday"), *count_columns
    )


def compute_leave_capacity_loss(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Count the weekdays within tenure lost to each leave type, per month and branch.

    Where leave records overlap, the one with the lowest ``emp_row_id`` takes precedence.
    """
    leave_ranges = supply.get_leave_ranges(employees, calendar).select(
        "acc", "emp_row_id", "off_type", *RANGE_COLUMNS
    )
    lost_days = (
        explode_dates(
            intersect(leave_ranges, supply.attendance(employees, calendar), ["acc"])
        )
        .filter(is_weekday("date"))
        .groupBy("acc", "date")
        .agg(F.min_by("off_type", "emp_row_id").alias("off_type"))
        .groupBy(
            "acc",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            "off_type",
        )
        .agg(F.count("*").alias("lost_days"))
    )
    return (
        supply.with_profile(lost_days, employees, "branch")
        .groupBy("year", "month", "branch", "off_type")
        .agg(F.count("*").alias("people"), F.sum("lost_days").alias("lost_days"))
    )


def compute_headcount_bridge(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the monthly headcount bridge per branch: opening + joins - exits = closing."""
    padded_calendar = calendar.between(
        calendar.first_date - timedelta(days=1), calendar.last_date
    )
    tenures = merge_ranges(
        supply.get_tenure_ranges(employees, padded_calendar), ["acc"]
    )
    months = calendar.months
    return (
        supply.get_profiles(employees, "branch")
        .join(tenures, "acc", "left")
        .select("branch", *RANGE_COLUMNS, months.each())
        .withColumns({"opens": months.first_date(), "closes": months.last_date()})
        .groupBy("branch", *months.labels())
        .agg(
            F.expr("count_if(opens - 1 BETWEEN first_date AND last_date) AS opening"),
            F.expr("count_if(first_date BETWEEN opens AND closes) AS joins"),
            F.expr("count_if(last_date + 1 BETWEEN opens AND closes) AS exits"),
            F.expr("count_if(closes BETWEEN first_date AND last_date) AS closing"),
        )
    )
