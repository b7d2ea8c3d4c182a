"""Streaming jobs that replay stored tables and stop once all available data is processed.

Rerunning a job with the same ``output`` resumes it and ingests new files in its landing directory.
"""

from pyspark.sql import DataFrame, SparkSession

from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.operators.skew import find_hot_keys
from crewload.plans.defaults import BATCHES
from crewload.session import new_working_folder
from crewload.sources.tables import read_staffing, read_table
from crewload.streaming.bookings import LiveUtilization, OverbookingAlerts
from crewload.streaming.changes import (
    BookingStates,
    ChangeActivity,
    LeaveConflicts,
    LiveSummary,
)
from crewload.streaming.feeds import replay_table
from crewload.streaming.uploads import WorkbookIngestion

_FEEDS = ("employee_changes", "allocation_changes")


def stream_weekly_utilization(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Incrementally update each employee's weekly hours and status as bookings arrive."""
    output = output or new_working_folder(spark, "live-utilization")
    job = LiveUtilization(spark, output, calendar)
    bookings = replay_table(spark, data_dir, "allocations", output, batches)
    job.start(read_table(spark, data_dir, "employees"), bookings).awaitTermination()
    return job.utilization()


def stream_overbooking_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Alert when new bookings put an employee over daily capacity; return the overbooked days."""
    output = output or new_working_folder(spark, "overbooking-alerts")
    booking_count = read_table(spark, data_dir, "allocations").count()
    job = OverbookingAlerts(spark, output, calendar, expected_alerts=booking_count)
    job.start(
        replay_table(spark, data_dir, "allocations", output, batches)
    ).awaitTermination()
    return job.totals.read()


def stream_live_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Incrementally update the headcount summary from the employee and allocation change feeds."""
    output = output or new_working_folder(spark, "live-summary")
    job = LiveSummary(spark, output, calendar)
    staffing = read_staffing(spark, data_dir)
    job.ledger.seed(staffing.employees, staffing.allocations)
    feeds = (replay_table(spark, data_dir, feed, output, batches) for feed in _FEEDS)
    job.start(*feeds).awaitTermination()
    return job.ledger.summary.read()


def stream_booking_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Track the latest state of each booking in the change feed."""
    output = output or new_working_folder(spark, "booking-states")
    job = BookingStates(spark, output)
    changes = replay_table(spark, data_dir, "allocation_changes", output, batches)
    job.start(changes).awaitTermination()
    return job.table.read()


def stream_change_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count total, late-arriving and retroactive booking changes per day."""
    output = output or new_working_folder(spark, "change-activity")
    job = ChangeActivity(spark, output)
    changes = replay_table(spark, data_dir, "allocation_changes", output, batches)
    job.start(changes).awaitTermination()
    return job.table.read()


def stream_leave_conflicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
    salts: int | None = None,
) -> DataFrame:
    """Flag incoming leave and booking changes with overlapping dates for the same employee."""
    output = output or new_working_folder(spark, "leave-conflicts")
    hot_keys = find_hot_keys(
        read_table(spark, data_dir, "allocation_changes"), ["username"]
    )
    job = LeaveConflicts(spark, output, hot=hot_keys, salts=salts)
    feeds = (replay_table(spark, data_dir, feed, output, batches) for feed in _FEEDS)
    job.start(*feeds).awaitTermination()
    return job.read()


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest workbooks as they are uploaded and return each unit's readiness for reporting."""
    output = output or new_working_folder(spark, "workbook-intake")
    job = WorkbookIngestion(spark, output)
    job.start(
        replay_table(spark, data_dir, "workbooks", output, batches)
    ).awaitTermination()
    return job.units()
