"""Jobs for the weekly report and its components: utilization, headcounts, details and rosters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewload import jobs
from crewload.operators import headcounts, rosters, utilization
from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.operators.requests import answer_requests
from crewload.plans.defaults import MONTH, SEVERAL_YEARS, WEEK, WEEK_NUMBER
from crewload.schema import ALLOCATED, IDLE, NOT_FULL, TOTAL
from crewload.session import run_concurrently, new_working_folder
from crewload.sources.reports import quarantine
from crewload.sources.tables import (
    read_by_period,
    read_staffing,
    read_table,
    table_path,
    write_by_period,
)


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: int = MONTH,
    week_number: int = WEEK_NUMBER,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Write one week's summary and three rosters, and return the union of the four sheets."""
    sheets = jobs.report_from_tables(
        spark,
        table_path(data_dir, "employees"),
        table_path(data_dir, "allocations"),
        output or new_working_folder(spark, "weekly-report"),
        month,
        week_number,
        calendar,
    )
    return rosters.stack_sheets(
        sheets, "headcount", "alloc_row_id", "date", "emp_row_id"
    )


def weekly_utilization(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Write hours, working days, effort and status per account and week, partitioned by period."""
    output = output or new_working_folder(spark, "weekly-utilization")
    staffing = read_staffing(spark, data_dir, calendar)
    weekly_df = utilization.compute_weekly_utilization(staffing)
    run_concurrently(
        spark,
        partial(write_by_period, weekly_df, f"{output}/weekly"),
        partial(quarantine, staffing, output),
    )
    return read_by_period(spark, f"{output}/weekly", weekly_df.schema)


def weekly_totals(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute booked hours and working days per account and week."""
    weekly_df = utilization.compute_weekly_utilization(
        read_staffing(spark, data_dir, calendar)
    )
    return weekly_df.drop("effort", "status")


def status_accounts(
    spark: SparkSession, data_dir: str, week: Calendar = WEEK
) -> DataFrame:
    """Return each account's status in ``week``."""
    return utilization.compute_weekly_totals(
        read_staffing(spark, data_dir, week)
    ).select("status", "acc")


def headcount_summary(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute weekly headcount, in total and for each of the three statuses."""
    return headcounts.summary(read_staffing(spark, data_dir, calendar))


def ordered_summary(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return the headcount summary sorted by week, with the total first and idle last."""
    return headcounts.sort_summary(headcount_summary(spark, data_dir, calendar))


def multi_year_summary(
    spark: SparkSession, data_dir: str, calendar: Calendar = SEVERAL_YEARS
) -> DataFrame:
    """Compute the headcount summary for a date range spanning multiple years."""
    return headcount_summary(spark, data_dir, calendar)


def total_headcount(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Count employees with at least one working day, per week."""
    return headcounts.headcount(read_staffing(spark, data_dir, calendar), TOTAL)


def allocated_headcount(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Count fully allocated employees per week."""
    return headcounts.headcount(read_staffing(spark, data_dir, calendar), ALLOCATED)


def not_full_headcount(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Count under- or overbooked employees per week."""
    return headcounts.headcount(read_staffing(spark, data_dir, calendar), NOT_FULL)


def idle_headcount(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Count idle employees per week."""
    return headcounts.headcount(read_staffing(spark, data_dir, calendar), IDLE)


def period_total_headcount(
    spark: SparkSession, data_dir: str, week: Calendar = WEEK
) -> DataFrame:
    """Count employees with at least one working day in ``week``."""
    return total_headcount(spark, data_dir, week)


def period_allocated_headcount(
    spark: SparkSession, data_dir: str, week: Calendar = WEEK
) -> DataFrame:
    """Count fully allocated employees in ``week``."""
    return allocated_headcount(spark, data_dir, week)


def period_not_full_headcount(
    spark: SparkSession, data_dir: str, week: Calendar = WEEK
) -> DataFrame:
    """Count under- or overbooked employees in ``week``."""
    return not_full_headcount(spark, data_dir, week)


def period_idle_headcount(
    spark: SparkSession, data_dir: str, week: Calendar = WEEK
) -> DataFrame:
    """Count idle employees in ``week``."""
    return idle_headcount(spark, data_dir, week)


def requested_reports(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Validate each request's user-entered month and week, and return that week's headcounts."""
    requests = read_table(spark, data_dir, "report_requests")
    return answer_requests(requests, read_staffing(spark, data_dir, calendar))


def allocated_detail(
    spark: SparkSession, data_dir: str, week: Calendar = WEEK
) -> DataFrame:
    """Return daily bookings in ``week`` for fully allocated accounts, with employee records."""
    return rosters.build_status_detail(read_staffing(spark, data_dir, week), ALLOCATED)


def not_full_detail(
    spark: SparkSession, data_dir: str, week: Calendar = WEEK
) -> DataFrame:
    """Return daily bookings in ``week`` for under- or overbooked accounts."""
    return rosters.build_status_detail(read_staffing(spark, data_dir, week), NOT_FULL)


def idle_detail(spark: SparkSession, data_dir: str, week: Calendar = WEEK) -> DataFrame:
    """Return all employee records for accounts that are idle in ``week``."""
    return rosters.build_status_detail(read_staffing(spark, data_dir, week), IDLE)


def allocated_roster(
    spark: SparkSession, data_dir: str, week: Calendar = WEEK
) -> DataFrame:
    """Return one row per fully allocated account, with its first booking and employee record."""
    return rosters.build_roster(
        rosters.build_placements(read_staffing(spark, data_dir, week)), ALLOCATED
    )


def not_full_roster(
    spark: SparkSession, data_dir: str, week: Calendar = WEEK
) -> DataFrame:
    """Return one row per under- or overbooked account, with its first booking."""
    return rosters.build_roster(
        rosters.build_placements(read_staffing(spark, data_dir, week)), NOT_FULL
    )


def idle_roster(spark: SparkSession, data_dir: str, week: Calendar = WEEK) -> DataFrame:
    """Return one row per idle account, with its first employee record."""
    return rosters.build_roster(
        rosters.get_account_statuses(read_staffing(spark, data_dir, week)), IDLE
    )
