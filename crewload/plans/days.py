"""Jobs that expose the report's intermediate tables: inputs, calendar, supply and demand."""

from pyspark.sql import DataFrame, SparkSession

from crewload.operators import calendar as calendars
from crewload.operators import demand, supply, utilization
from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.sources.tables import read_staffing, read_table


def scan_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employee table and validate its schema."""
    return read_table(spark, data_dir, "employees")


def scan_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the booking table and validate its schema, keeping any extra columns."""
    return read_table(spark, data_dir, "allocations")


def date_spine(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return every date of the report year and of each year in which a tenure or booking starts."""
    staffing = read_staffing(spark, data_dir)
    return calendars.build_date_spine(
        staffing.employees, staffing.allocations, calendar
    )


def date_parts(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return the date spine with each date's weekday (0 is Monday), month and ISO week."""
    return date_spine(spark, data_dir, calendar).selectExpr(
        "date",
        "weekday(date) AS weekday",
        "month(date) AS month",
        "weekofyear(date) AS iso_week",
    )


def business_calendar(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return the weekdays of the date spine with their month, ISO week and week of the month."""
    return calendars.build_business_calendar(date_spine(spark, data_dir, calendar))


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, account, branch and job title of every employee row."""
    return supply.select_directory(scan_employees(spark, data_dir))


def default_tenure(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return each employee row's tenure, filling null bounds with the calendar's bounds."""
    filled = supply.fill_default_tenure(scan_employees(spark, data_dir), calendar)
    return filled.select("emp_row_id", "acc", "unit_from", "unit_to")


def tenure_days(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Explode each employee row into one row per tenure date, flagged as available or on leave."""
    return supply.explode_tenure_days(scan_employees(spark, data_dir), calendar)


def leave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each leave into one row per date."""
    return supply.explode_leave_days(scan_employees(spark, data_dir))


def available_days(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return tenure days, excluding leave but including weekends."""
    return supply.get_available_days(scan_employees(spark, data_dir), calendar)


def employee_work_days(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return each employee row's tenure weekdays, excluding leave, with their report week."""
    return supply.get_work_days(scan_employees(spark, data_dir), calendar)


def allocation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each assigned booking into one row per date, keeping all columns."""
    return demand.explode_booking_days(scan_allocations(spark, data_dir))


def allocation_business_days(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Explode each assigned booking into its weekdays in the calendar, with their report week."""
    return demand.explode_booking_business_days(
        scan_allocations(spark, data_dir), calendar
    )


def booking_periods(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Split each booking by report week, with its planned hours for each week."""
    return demand.split_bookings_by_period(scan_allocations(spark, data_dir), calendar)


def daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total booked hours per username and date."""
    return demand.compute_daily_hours(scan_allocations(spark, data_dir))


def load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges over which each username's total booked hours are constant."""
    return demand.compute_load_segments(scan_allocations(spark, data_dir))


def daily_load(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return the booked hours for every work day, including days with no bookings."""
    return utilization.compute_daily_load(read_staffing(spark, data_dir, calendar))
