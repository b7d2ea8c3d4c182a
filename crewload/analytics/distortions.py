"""Anomalies the statuses miss: overbooking, uneven weeks, duplicate days and uncounted hours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewload.functions.dates import day_count, weekday_count
from crewload.functions.hours import allocation_status, to_hours
from crewload.operators import demand, supply
from crewload.operators.ranges import (
    RANGE_COLUMNS,
    CUMULATIVE_FRAME,
    intersect,
    merge_ranges,
    sweep,
    trim_weekends,
)
from crewload.operators.skew import find_hot_keys, salted_join
from crewload.operators.staffing import Staffing
from crewload.operators.utilization import utilization_columns, compute_weekly_totals
from crewload.schema import ALLOCATED


def _sum_days_if(condition: str) -> Column:
    return F.expr(f"sum(IF({condition}, days, 0))")


def find_overbooked_weeks(staffing: Staffing) -> DataFrame:
    """Find employee weeks booked above capacity, with their excess and peak daily hours."""
    calendar = staffing.calendar
    weeks = compute_weekly_totals(
        staffing,
        _sum_days_if(f"ticks > {calendar.full_day}").alias("days_over"),
        F.max("ticks").alias("peak"),
    )
    excess = F.col("ticks") - F.col("working_days") * calendar.full_day
    return weeks.filter(excess > 0).select(
        "acc",
        *calendar.periods.labels(),
        *utilization_columns(calendar),
        to_hours(excess).alias("excess_hours"),
        "days_over",
        to_hours("peak").alias("peak_day_hours"),
    )


def find_unevenly_allocated_weeks(staffing: Staffing) -> DataFrame:
    """Find weeks that are fully allocated only because over- and underbooked days cancel out."""
    calendar = staffing.calendar
    weeks = compute_weekly_totals(
        staffing,
        _sum_days_if(f"ticks > {calendar.full_day}").alias("days_over"),
        _sum_days_if(f"ticks < {calendar.full_day}").alias("days_under"),
        to_hours(F.min("ticks")).alias("min_day_hours"),
        to_hours(F.max("ticks")).alias("max_day_hours"),
    )
    return weeks.filter(f"status = '{ALLOCATED}' AND days_over > 0").select(
        "acc",
        *calendar.periods.labels(),
        "days_over",
        "days_under",
        "min_day_hours",
        "max_day_hours",
    )


def compute_tenure_overlap_effect(staffing: Staffing) -> DataFrame:
    """Compare raw and deduplicated totals for weeks where overlapping tenures duplicate a day."""
    calendar = staffing.calendar
    weeks = compute_weekly_totals(
        staffing,
        F.expr("sum(days * ticks) AS distinct_ticks"),
        F.expr("sum(days) AS distinct_days"),
    )
    return weeks.filter("distinct_days < working_days").select(
        "acc",
        *calendar.periods.labels(),
        to_hours().alias("hours"),
        "working_days",
        "status",
        to_hours("distinct_ticks").alias("distinct_hours"),
        "distinct_days",
        allocation_status("distinct_ticks", "distinct_days", calendar.full_day).alias(
            "distinct_status"
        ),
    )


def reconcile_hours(staffing: Staffing) -> DataFrame:
    """Classify all booked hours per month as counted or by their first exclusion reason."""
    calendar = staffing.calendar
    known_accounts = staffing.employees.filter("acc IS NOT NULL").selectExpr(
        "acc",
        f"DATE '{calendar.first_date}' AS first_date",
        f"DATE '{calendar.last_date}' AS last_date",
        "1 AS known",
    )
    attendance_ranges = supply.get_attendance_ranges(staffing.employees, calendar)
    ranges = (
        demand.get_booked_ranges(staffing.allocations, calendar)
        .withColumn("bookings", F.lit(1))
        .unionByName(attendance_ranges, allowMissingColumns=True)
        .unionByName(known_accounts, allowMissingColumns=True)
    )
    segments = sweep(
        ranges, ["acc"], ["bookings", "ticks", "known", *supply.ATTENDANCE_COLUMNS]
    )
    bucket_sql = """CASE
        WHEN known = 0 THEN 'unknown_account'
        WHEN weekend THEN 'weekend'
        WHEN tenures = 0 THEN 'outside_tenure'
        WHEN leaves > 0 THEN 'on_leave'
        ELSE 'counted' END AS bucket"""
    return (
        calendar.months.split(segments.filter("bookings > 0"))
        .withColumns({"dates": day_count(), "weekdays": weekday_count()})
        .selectExpr(
            "*", "stack(2, false, weekdays, true, dates - weekdays) AS (weekend, days)"
        )
        .filter("days > 0")
        .groupBy("acc", "month_index", F.expr(bucket_sql))
        .agg(
            F.expr("sum(days * bookings) AS booking_days"),
            F.expr("sum(days * ticks) AS ticks"),
        )
        .groupBy(*calendar.months.labels(), "bucket")
        .agg(
            F.sum("booking_days").alias("booking_days"),
            F.count("*").alias("usernames"),
            to_hours(F.sum("ticks")).alias("hours"),
        )
    )


def find_bookings_during_leave(staffing: Staffing) -> DataFrame:
    """Find bookings that need cover because they overlap the assignee's leave on weekdays."""
    calendar = staffing.calendar
    leave_ranges = merge_ranges(
        supply.get_leave_ranges(staffing.employees, calendar), ["acc"]
    ).drop("parts")
    booked_ranges = demand.get_booked_ranges(
        staffing.allocations.filter("hours_per_day > 0"),
        calendar,
        "alloc_row_id",
        "project",
    )
    return (
        trim_weekends(intersect(booked_ranges, leave_ranges, ["acc"]))
        .withColumn("days", weekday_count())
        .groupBy("alloc_row_id", F.col("acc").alias("username"), "project")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("days").alias("leave_days"),
            to_hours(F.expr("sum(days * ticks)")).alias("uncovered_hours"),
        )
    )


def _count_range_overlaps(
    ranges: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Return each distinct range that overlaps other rows with the same key, with their count.

    The count is the rows starting on or before the range's end, minus those ending before its
    start, minus the row itself. Two running counts avoid a self-join. Identical ranges are
    pre-aggregated, so the window size depends on a key's distinct ranges rather than its row count.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("date", "is_end")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    num_started, num_ended = (
        F.expr(f"sum(IF({condition}, copies, 0))").over(running_window)
        for condition in ("NOT is_end", "is_end")
    )
    return (
        ranges.groupBy(*keys, *RANGE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "*", "stack(2, first_date, false, last_date, true) AS (date, is_end)"
        )
        .withColumn("term", F.when(F.col("is_end"), num_started).otherwise(-num_ended))
        .groupBy(*keys, *RANGE_COLUMNS)
        .agg((F.sum("term") - 1).alias(output_column))
        .filter(F.col(output_column) > 0)
    )


def count_booking_overlaps(allocations: DataFrame) -> DataFrame:
    """Count each booking's overlaps for the same user, and for the same user and project."""
    bookings = demand.filter_valid_bookings(allocations).select(
        "alloc_row_id", "username", "project", *RANGE_COLUMNS
    )
    result = bookings
    keys_by_metric = {
        "overlap_count": ["username"],
        "same_project_count": ["username", "project"],
    }
    for metric, keys in keys_by_metric.items():
        join_keys = [*keys, *RANGE_COLUMNS]
        result = salted_join(
            result,
            _count_range_overlaps(bookings, keys, metric),
            join_keys,
            "left",
            find_hot_keys(bookings, join_keys),
        )
    return result.select("alloc_row_id", "username", *keys_by_metric).fillna(
        0, list(keys_by_metric)
    )
