"""Jobs for project staffing analysis and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from crewload.analytics import handovers, networks, open_requests, projects
from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.session import new_working_folder
from crewload.sources.tables import read_staffing, read_table, write_parquet


def weekly_project_mix(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return all booked projects and the primary project per employee and week."""
    return projects.compute_weekly_project_mix(read_staffing(spark, data_dir, calendar))


def project_weekly_fte(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute effective headcount, hours and full-time equivalents per project and week."""
    return projects.compute_weekly_fte(read_staffing(spark, data_dir, calendar))


def project_branch_shares(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Compute each branch's share of hours per project and month."""
    return projects.compute_branch_shares(read_staffing(spark, data_dir, calendar))


def project_moves(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Count month-over-month transitions between employees' primary projects."""
    return projects.count_project_transitions(read_staffing(spark, data_dir, calendar))


def assignment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent and overlapping bookings into assignment spans per employee and project."""
    return projects.merge_assignment_spans(read_table(spark, data_dir, "allocations"))


def project_peak_staffing(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return each project's peak weekday headcount and the date it was first reached."""
    return projects.compute_peak_staffing(
        read_table(spark, data_dir, "allocations"), calendar
    )


def approx_project_reach(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Write a sketch per project and month, then estimate distinct headcount from the sketches."""
    calendar.require_one_year()
    output = output or new_working_folder(spark, "project-reach")
    sketches = projects.build_headcount_sketches(
        read_table(spark, data_dir, "allocations"), calendar
    )
    return projects.estimate_distinct_headcount(
        write_parquet(sketches, f"{output}/sketches")
    )


def similar_project_teams(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Find pairs of projects whose teams largely overlap."""
    return networks.find_similar_teams(read_staffing(spark, data_dir, calendar))


def staffing_pools(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Group employees into pools that share no projects and can be planned independently."""
    return networks.find_staffing_pools(read_staffing(spark, data_dir, calendar))


def project_pull_rank(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Rank projects by PageRank over the graph of employee transitions between projects."""
    return networks.compute_project_pagerank(read_staffing(spark, data_dir, calendar))


def fill_open_requests(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Match unassigned requests to idle employees with experience on the project.

    Each employee is matched at most once per week.
    """
    return open_requests.fill_open_requests(read_staffing(spark, data_dir, calendar))


def rebalance_overbooking(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Propose handovers from overbooked to underbooked employees.

    Aims to bring many employees to full weekly allocation with few handovers.
    """
    return handovers.propose_handovers(read_staffing(spark, data_dir, calendar))
