"""Jobs that publish reports to tables partitioned by period."""

from pyspark.sql import DataFrame, SparkSession

from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.operators.changes import apply_staffing_changes
from crewload.operators.rosters import stack_sheets
from crewload.plans.defaults import WEEK
from crewload.schema import PERIOD_COLUMNS, STATUSES, SUMMARY
from crewload.session import new_working_folder
from crewload.sources.reports import PublishedReports
from crewload.sources.tables import read_feeds, read_staffing


def _open_reports(spark: SparkSession, output: str | None) -> PublishedReports:
    return PublishedReports(
        spark, output or new_working_folder(spark, "published-reports")
    )


def _stack_rosters(reports: PublishedReports) -> DataFrame:
    first_record_columns = ("alloc_row_id", "date", "emp_row_id")
    sheets = {status: reports.read(status) for status in STATUSES}
    combined_df = stack_sheets(sheets, *PERIOD_COLUMNS, *first_record_columns)
    return combined_df.selectExpr(
        *PERIOD_COLUMNS, "label AS acc", "sheet AS status", *first_record_columns
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Backfill weeks that are not fully published and return the union of the stored rosters."""
    reports = _open_reports(spark, output)
    reports.backfill(read_staffing(spark, data_dir, calendar))
    return _stack_rosters(reports)


def report_period_republish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    week: Calendar = WEEK,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Backfill all weeks, republish one with pending changes, and return the stored summary."""
    reports = _open_reports(spark, output)
    staffing = read_staffing(spark, data_dir, calendar)
    reports.backfill(staffing)
    reports.publish(
        apply_staffing_changes(staffing, *read_feeds(spark, data_dir)).during(week)
    )
    return reports.read(SUMMARY)


def published_summary(
    spark: SparkSession, data_dir: str, output: str | None = None, week: Calendar = WEEK
) -> DataFrame:
    """Publish one week, preserving other partitions, and return the stored summary."""
    reports = _open_reports(spark, output)
    reports.publish(read_staffing(spark, data_dir, week))
    return reports.read(SUMMARY)


def published_rosters(
    spark: SparkSession, data_dir: str, output: str | None = None, week: Calendar = WEEK
) -> DataFrame:
    """Publish one week, preserving other partitions, and return the union of the stored rosters."""
    reports = _open_reports(spark, output)
    reports.publish(read_staffing(spark, data_dir, week))
    return _stack_rosters(reports)
