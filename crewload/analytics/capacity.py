"""Capacity analytics: free hours per employee and how well they cover open requests."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewload.functions.dates import WEEKDAYS_PER_WEEK, day_count, weekday_count
from crewload.functions.hours import (
    free_ticks,
    hours_param_to_ticks,
    to_hours,
    to_ticks,
)
from crewload.operators.demand import get_open_requests
from crewload.operators.staffing import Staffing
from crewload.operators.supply import with_profile
from crewload.operators.utilization import compute_period_workload, compute_workload


def get_top_unbooked_by_branch(staffing: Staffing, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` employees by free hours in each branch and quarter.

    Spark applies the limit within each task before the shuffle, so large branches cause no skew.
    """
    calendar = staffing.calendar
    calendar.require_one_year()
    underbooked = compute_workload(staffing).filter(F.col("ticks") < calendar.full_day)
    quarterly_totals = (
        calendar.months.split(underbooked)
        .groupBy("acc", F.quarter("first_date").alias("quarter"))
        .agg(
            F.sum(weekday_count() * free_ticks("ticks", calendar.full_day)).alias(
                "free"
            )
        )
        .filter("free > 0")
    )
    rank_window = Window.partitionBy("branch", "quarter").orderBy(F.desc("free"), "acc")
    return (
        with_profile(quarterly_totals, staffing.employees, "name", "branch")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .withColumn("free_hours", to_hours("free"))
        .select("branch", "quarter", "position", "acc", "name", "free_hours")
    )


def find_continuously_available(
    staffing: Staffing, hours_per_day: float | Decimal
) -> DataFrame:
    """Find employees who work every calendar weekday with at least ``hours_per_day`` free."""
    calendar = staffing.calendar
    num_weekdays = sum(day.weekday() < WEEKDAYS_PER_WEEK for day in calendar.dates)
    available = (
        compute_workload(staffing)
        .withColumns(
            {"free": free_ticks("ticks", calendar.full_day), "days": weekday_count()}
        )
        .filter(F.col("free") >= hours_param_to_ticks(hours_per_day))
        .groupBy("acc")
        .agg(
            F.sum("days").alias("days"),
            to_hours(F.min("free")).alias("min_free_hours"),
            to_hours(F.expr("sum(days * free)")).alias("free_hours"),
        )
        .filter(F.col("days") == num_weekdays)
    )
    profile_columns = ("name", "branch", "job_title")
    return with_profile(available, staffing.employees, *profile_columns).select(
        "acc", *profile_columns, "min_free_hours", "free_hours"
    )


def compute_open_demand_gap(staffing: Staffing) -> DataFrame:
    """Compare open request hours with free hours per period and role."""
    calendar = staffing.calendar
    open_demand = get_open_requests(staffing.allocations, calendar).select(
        "period",
        "role",
        (to_ticks() * day_count()).alias("demand"),
        F.lit(0).alias("free"),
    )
    underbooked = compute_period_workload(staffing).filter(
        F.col("ticks") < calendar.full_day
    )
    free_capacity = with_profile(underbooked, staffing.employees, "job_title").select(
        "period",
        F.col("job_title").alias("role"),
        F.lit(0).alias("demand"),
        (F.col("days") * free_ticks("ticks", calendar.full_day)).alias("free"),
    )
    return (
        open_demand.unionByName(free_capacity)
        .groupBy(*calendar.periods.labels(), "role")
        .agg(
            to_hours(F.sum("demand")).alias("demand_hours"),
            to_hours(F.sum("free")).alias("free_hours"),
            to_hours(F.expr("greatest(sum(demand) - sum(free), 0)")).alias(
                "shortfall_hours"
            ),
        )
    )
