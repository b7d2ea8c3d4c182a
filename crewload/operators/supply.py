"""Supply-side operators: employee tenure, leave and availability.

An account may have several employee rows. Each row's tenure is counted separately, so overlapping
rows produce duplicate days, while a leave on any row applies to all of the account's rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewload.operators.calendar import Calendar
from crewload.operators.ranges import (
    RANGE_COLUMNS,
    explode_dates,
    intersect,
    merge_ranges,
    sweep,
)
from crewload.operators.skew import first_per_key, repartition_for_explode

DIRECTORY_COLUMNS = ("name", "acc", "branch", "job_title")

# Measure columns of an attendance range, and the predicate for being available to work.
ATTENDANCE_COLUMNS = ("tenures", "leaves")
AT_WORK = "tenures > 0 AND leaves = 0"


def select_directory(
    employees: DataFrame, order_columns: Sequence[str] = ("emp_row_id",)
) -> DataFrame:
    """Select the directory columns of every row, including duplicate and null accounts."""
    return employees.select(*order_columns, *DIRECTORY_COLUMNS)


def get_profiles(employees: DataFrame, *columns: str) -> DataFrame:
    """Return one row per account, with ``columns`` from its first employee row."""
    account_rows = employees.filter("acc IS NOT NULL").select(
        "acc", "emp_row_id", *columns
    )
    return first_per_key(account_rows, ["acc"], ["emp_row_id"]).drop("emp_row_id")


def with_profile(df: DataFrame, employees: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` from the first employee row to ``df``, which has few rows per account."""
    return df.join(get_profiles(employees, *columns), "acc")


def fill_default_tenure(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Fill null tenure bounds with the calendar's first and last dates."""
    return employees.withColumns(
        {
            "unit_from": F.expr(f"coalesce(unit_from, DATE '{calendar.first_date}')"),
            "unit_to": F.expr(f"coalesce(unit_to, DATE '{calendar.last_date}')"),
        }
    )


def get_tenure_ranges(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the rows that have an account, with their tenure clipped to the calendar."""
    filled = fill_default_tenure(employees.filter("acc IS NOT NULL"), calendar)
    return calendar.clip(filled, "unit_from", "unit_to")


def _filter_leave_rows(employees: DataFrame) -> DataFrame:
    return employees.filter("acc IS NOT NULL AND off_type IS NOT NULL")


def get_leave_ranges(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the leave rows, with their date range clipped to the calendar."""
    return calendar.clip(_filter_leave_rows(employees), "off_from", "off_to")


def get_attendance_ranges(
    employees: DataFrame, calendar: Calendar, account_keys: Sequence[str] = ("acc",)
) -> DataFrame:
    """Union the tenure and leave ranges, each with a count of 1, as input for :func:`sweep`."""
    tenures = get_tenure_ranges(employees, calendar).selectExpr(
        *account_keys, *RANGE_COLUMNS, "1 AS tenures"
    )
    leaves = get_leave_ranges(employees, calendar).selectExpr(
        *account_keys, *RANGE_COLUMNS, "1 AS leaves"
    )
    return tenures.unionByName(leaves, allowMissingColumns=True)


def attendance(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each account's maximal contiguous tenure ranges, ``available`` or on leave."""
    segments = sweep(
        get_attendance_ranges(employees, calendar), ["acc"], ATTENDANCE_COLUMNS
    )
    in_unit = segments.filter("tenures > 0").withColumn(
        "available", F.expr("leaves = 0")
    )
    return merge_ranges(in_unit, ["acc", "available"]).drop("parts")


def compute_availability(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each account's disjoint tenure ranges, excluding leave but including weekends."""
    return attendance(employees, calendar).filter("available").drop("available")


def _split_tenures_by_availability(
    employees: DataFrame, calendar: Calendar
) -> DataFrame:
    """Split each row's tenure where ``available`` changes, and repartition for the date explode."""
    tenures = get_tenure_ranges(employees, calendar).select(
        "emp_row_id", "acc", *RANGE_COLUMNS
    )
    segments = intersect(tenures, attendance(employees, calendar), ["acc"])
    return repartition_for_explode(segments, "emp_row_id")


def explode_tenure_days(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each employee row into one row per tenure date, with an ``available`` flag."""
    days = explode_dates(_split_tenures_by_availability(employees, calendar))
    return days.select("emp_row_id", "acc", "date", "available")


def get_available_days(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Return tenure days excluding leave. Keeps weekends and duplicates from overlapping rows."""
    return (
        explode_tenure_days(employees, calendar)
        .filter("available")
        .select("acc", "date")
    )


def get_work_days(employees: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the available weekdays with their report week."""
    return calendar.each_weekday(
        _split_tenures_by_availability(employees, calendar).filter("available"), "acc"
    )


def explode_leave_days(employees: DataFrame) -> DataFrame:
    """Explode each leave into one row per date, regardless of year or tenure."""
    days = explode_dates(_filter_leave_rows(employees), "off_from", "off_to")
    return days.select("emp_row_id", "acc", "off_type", "date")
