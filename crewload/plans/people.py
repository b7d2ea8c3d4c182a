"""Employee analytics jobs: utilization trends, bench time, available capacity and headcount."""

from pyspark.sql import DataFrame, SparkSession

from crewload.analytics import bench, capacity, distortions, trends, workforce
from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.plans.defaults import SEARCH_DATES, WEEK
from crewload.sources.tables import read_staffing, read_table


def account_status_grid(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return one row per employee with a one-letter status code for each week of the year."""
    return trends.build_status_grid(read_staffing(spark, data_dir, calendar))


def monthly_utilization(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute hours, effort and status per employee and month."""
    return trends.compute_monthly_utilization(read_staffing(spark, data_dir, calendar))


def utilization_by_branch_and_title(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute monthly utilization by branch and job title, with subtotals and a company total."""
    return trends.compute_utilization_cube(read_staffing(spark, data_dir, calendar))


def rolling_utilization(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute each employee's rolling four-week, current-week and previous-week effort."""
    return trends.compute_rolling_utilization(read_staffing(spark, data_dir, calendar))


def status_transitions(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Count week-over-week employee status transitions, including to and from absence."""
    return trends.count_status_transitions(read_staffing(spark, data_dir, calendar))


def approx_effort_quantiles(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute approximate weekly effort percentiles across all employees."""
    return trends.compute_effort_quantiles(read_staffing(spark, data_dir, calendar))


def overbooked_weeks(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Find overbooked weeks, which share a report status with underbooked weeks."""
    return distortions.find_overbooked_weeks(read_staffing(spark, data_dir, calendar))


def uneven_allocated_weeks(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Find weeks that are fully allocated only because over- and underbooked days cancel out."""
    return distortions.find_unevenly_allocated_weeks(
        read_staffing(spark, data_dir, calendar)
    )


def tenure_overlap_effect(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Find weeks where overlapping employee rows double-count days, with deduplicated totals."""
    return distortions.compute_tenure_overlap_effect(
        read_staffing(spark, data_dir, calendar)
    )


def booked_hours_reconciliation(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Reconcile booked hours as counted or excluded (weekend, leave, tenure, unknown account)."""
    return distortions.reconcile_hours(read_staffing(spark, data_dir, calendar))


def bookings_during_leave(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Find bookings that need cover because they overlap the employee's leave on a weekday."""
    return distortions.find_bookings_during_leave(
        read_staffing(spark, data_dir, calendar)
    )


def booking_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each booking, count the same employee's other bookings that overlap it."""
    return distortions.count_booking_overlaps(
        read_table(spark, data_dir, "allocations")
    )


def idle_spells(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return each employee's spells of consecutive idle weeks and how each spell ended."""
    return bench.get_idle_spells(read_staffing(spark, data_dir, calendar))


def bench_survival(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Estimate the probability that an idle spell lasts more than N weeks, per job title."""
    return bench.estimate_idle_spell_survival(read_staffing(spark, data_dir, calendar))


def bench_aging(spark: SparkSession, data_dir: str, week: Calendar = WEEK) -> DataFrame:
    """Return when and where each employee idle in ``week`` last worked, and their next booking."""
    return bench.compute_bench_aging(read_staffing(spark, data_dir), week)


def upcoming_rolloffs(
    spark: SparkSession,
    data_dir: str,
    week: Calendar = WEEK,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Find employees who are booked in ``week`` but have unbooked days in the next four weeks."""
    return bench.find_upcoming_rolloffs(read_staffing(spark, data_dir, calendar), week)


def time_to_first_booking(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute working days from joining to first project booking, by monthly joiner cohort."""
    return bench.compute_time_to_first_booking(read_staffing(spark, data_dir, calendar))


def top_unbooked_by_branch(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return the top ten employees by unbooked hours per branch and quarter."""
    return capacity.get_top_unbooked_by_branch(read_staffing(spark, data_dir, calendar))


def free_capacity_search(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = SEARCH_DATES,
    hours_per_day: float = 4,
) -> DataFrame:
    """Find employees available for a part-time assignment throughout a date range."""
    return capacity.find_continuously_available(
        read_staffing(spark, data_dir, calendar), hours_per_day
    )


def open_demand_gap(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compare unassigned requests with available hours for the matching job title, per week."""
    return capacity.compute_open_demand_gap(read_staffing(spark, data_dir, calendar))


def daily_headcount(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute daily counts of employees in the unit, on leave and booked."""
    return workforce.compute_daily_headcount(read_staffing(spark, data_dir, calendar))


def leave_capacity_loss(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute working days lost to leave, by leave type, branch and month."""
    return workforce.compute_leave_capacity_loss(
        read_table(spark, data_dir, "employees"), calendar
    )


def monthly_joiners_leavers(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute the monthly headcount bridge per branch: opening, joiners, leavers and closing."""
    return workforce.compute_headcount_bridge(
        read_table(spark, data_dir, "employees"), calendar
    )
