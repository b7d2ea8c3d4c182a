"""Project-level booking analytics: headcount, hours and assignment duration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewload.functions.dates import day_count, weekday_count
from crewload.functions.hours import effort, to_hours
from crewload.operators import demand
from crewload.operators.calendar import Calendar
from crewload.operators.ranges import merge_ranges, sweep, trim_weekends
from crewload.operators.skew import first_per_key, salted_join
from crewload.operators.staffing import Staffing
from crewload.operators.supply import get_profiles
from crewload.operators.utilization import (
    get_project_work,
    compute_weekly_totals,
    get_worked_bookings,
)

# 2**14 registers give a standard error of 0.8% with a sketch size of at most 16 KB.
_SKETCH_PRECISION = 14


def _aggregate_weekly_work(work: DataFrame, calendar: Calendar) -> DataFrame:
    return (
        calendar.periods.split(work)
        .groupBy("acc", "period", "project")
        .agg(F.sum(F.col("ticks") * day_count()).alias("ticks"))
    )


def _aggregate_monthly_work(staffing: Staffing) -> DataFrame:
    return (
        staffing.calendar.months.split(get_project_work(staffing))
        .groupBy("acc", "month_index", "project")
        .agg(F.sum(F.col("ticks") * weekday_count()).alias("ticks"))
    )


def compute_weekly_project_mix(staffing: Staffing) -> DataFrame:
    """Return each account's weekly status and projects, sorted by hours descending."""
    calendar = staffing.calendar
    project_mix = (
        _aggregate_weekly_work(get_project_work(staffing), calendar)
        .groupBy("acc", "period")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-ticks, project))).project AS projects"
            ),
            to_hours(F.max("ticks")).alias("main_hours"),
        )
    )
    return (
        compute_weekly_totals(staffing)
        .join(project_mix, ["acc", "period"], "left")
        .select(
            "acc",
            *calendar.periods.labels(),
            "status",
            F.expr("coalesce(projects, array()) AS projects"),
            F.expr("projects[0] AS main_project"),
            "main_hours",
        )
    )


def compute_weekly_fte(staffing: Staffing) -> DataFrame:
    """Compute headcount, hours and full-time equivalents per project and period, net of leave."""
    calendar = staffing.calendar
    return (
        _aggregate_weekly_work(get_worked_bookings(staffing, "project"), calendar)
        .groupBy("project", "period")
        .agg(F.count("*").alias("people"), F.sum("ticks").alias("ticks"))
        .select(
            "project",
            *calendar.periods.labels(),
            "people",
            to_hours().alias("hours"),
            effort("ticks", calendar.periods.length(), calendar.full_day).alias("fte"),
        )
    )


def compute_branch_shares(staffing: Staffing) -> DataFrame:
    """Compute each branch's share of a project's monthly hours."""
    project_total = F.sum("ticks").over(Window.partitionBy("project", "month_index"))
    return (
        salted_join(
            _aggregate_monthly_work(staffing),
            get_profiles(staffing.employees, "branch"),
            ["acc"],
        )
        .groupBy("project", "month_index", "branch")
        .agg(F.count("*").alias("people"), F.sum("ticks").alias("ticks"))
        .select(
            "project",
            *staffing.calendar.months.labels(),
            "branch",
            "people",
            to_hours().alias("hours"),
            (F.col("ticks") / project_total).alias("share"),
        )
    )


def count_project_transitions(staffing: Staffing) -> DataFrame:
    """Count changes in an account's main project between consecutive months, per project pair."""
    main_projects = first_per_key(
        _aggregate_monthly_work(staffing),
        ["acc", "month_index"],
        [-F.col("ticks"), "project"],
    )
    window = Window.partitionBy("acc").orderBy("month_index")
    return (
        main_projects.withColumn(
            "before", F.lag(F.struct("month_index", "project")).over(window)
        )
        .filter("before.month_index = month_index - 1 AND before.project != project")
        .groupBy(
            F.expr("before.project AS from_project"), F.expr("project AS to_project")
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("acc").alias("people"))
    )


def merge_assignment_spans(allocations: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent bookings per person and project, ignoring weekend gaps."""
    spans = merge_ranges(
        demand.filter_valid_bookings(allocations),
        ["username", "project"],
        over_weekends=True,
    )
    return spans.withColumnsRenamed(
        {"first_date": "start_date", "last_date": "end_date", "parts": "bookings"}
    )


def compute_peak_staffing(allocations: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute each project's peak weekday headcount, earliest peak date and total headcount."""
    active_allocations = allocations.filter("project IS NOT NULL AND hours_per_day > 0")
    booked_ranges = trim_weekends(
        demand.get_booked_ranges(active_allocations, calendar, "project")
    )
    spans = merge_ranges(booked_ranges, ["project", "acc"], over_weekends=True)
    weighted_spans = spans.withColumn("people", F.lit(1))
    headcounts = sweep(weighted_spans, ["project"], ["people"], weekdays_only=True)
    peaks = (
        headcounts.filter("people > 0")
        .groupBy("project")
        .agg(
            F.max("people").alias("peak_people"),
            F.expr("min_by(first_date, struct(-people, first_date)) AS peak_date"),
            F.sum(weekday_count()).alias("staffed_days"),
        )
    )
    totals = booked_ranges.groupBy("project").agg(
        F.count_distinct("acc").alias("total_people")
    )
    return peaks.join(totals, "project")


def build_headcount_sketches(allocations: DataFrame, calendar: Calendar) -> DataFrame:
    """Build a HyperLogLog sketch of the booked usernames per project and month."""
    booked = demand.get_booked_ranges(
        allocations.filter("project IS NOT NULL"), calendar, "project"
    )
    # Hash first: sketches ignore empty strings, but an empty string is a valid username.
    sketch = F.hll_sketch_agg(F.xxhash64("acc"), _SKETCH_PRECISION)
    months = calendar.months
    return (
        months.split(booked)
        .groupBy("project", *months.labels())
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_headcount(sketches: DataFrame) -> DataFrame:
    """Estimate distinct headcount per month, quarter and year from one year's monthly sketches."""
    spans_expr = """stack(3, 'month', month, 'quarter', CAST(ceil(month / 3) AS INT), 'year', 1)
        AS (span, span_no)"""
    return (
        sketches.selectExpr("project", "sketch", spans_expr)
        .groupBy("project", "span", "span_no")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"))
    )
