"""Headcounts by period and allocation status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.operators.calendar import Calendar
from crewload.operators.staffing import Staffing
from crewload.operators.utilization import compute_weekly_totals
from crewload.schema import PERIOD_COLUMNS, SUMMARY_TYPES, TOTAL


def count_by_status(weekly_statuses: DataFrame, *scope: str) -> DataFrame:
    """Compute the ``headcount`` per period and status from one row per account and period."""
    return weekly_statuses.groupBy(*scope, "period", "status").agg(
        F.count("*").alias("headcount")
    )


def summarize(counts: DataFrame, calendar: Calendar, *scope: str) -> DataFrame:
    """Aggregate status counts into a total row and one row per status present in each period."""
    return (
        counts.withColumn("type", F.explode(F.array(F.lit(TOTAL), "status")))
        .groupBy(*scope, "period", "type")
        .agg(F.sum("headcount").alias("headcount"))
        .select(*scope, *calendar.periods.labels(), "type", "headcount")
    )


def summary(staffing: Staffing) -> DataFrame:
    """Return the summary rows for every period with at least one working employee."""
    counts = count_by_status(compute_weekly_totals(staffing), *staffing.scope)
    return summarize(counts, staffing.calendar, *staffing.scope)


def summary_sort_key() -> Column:
    """Return the sort key for summary rows within a period: total first, idle last."""
    return F.array_position(F.lit(list(SUMMARY_TYPES)), F.col("type"))


def sort_summary(summary_rows: DataFrame) -> DataFrame:
    """Sort a summary into one partition; it has at most four rows per period."""
    return summary_rows.repartition(1).sortWithinPartitions(
        *PERIOD_COLUMNS, summary_sort_key()
    )


def headcount(staffing: Staffing, label: str = TOTAL) -> DataFrame:
    """Return the headcount for ``label`` (the total or a status) in each period where it occurs."""
    if label not in SUMMARY_TYPES:
        raise ValueError(f"label must be one of {SUMMARY_TYPES}, not {label!r}")
    if label == TOTAL:
        # The total depends only on the employee table, so skip scanning the bookings.
        staffing = staffing.with_bookings("false")
    return summary(staffing).filter(F.col("type") == label).drop("type")
