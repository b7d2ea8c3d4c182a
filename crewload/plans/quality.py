"""Data quality jobs that validate and clean the employees and allocations tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from crewload.operators import repairs, validation, work_orders
from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.operators.skew import broadcast_if_small
from crewload.operators.spelling import suggest_accounts
from crewload.operators.utilization import compute_weekly_utilization
from crewload.session import materialize, new_working_folder
from crewload.sources.tables import (
    read_staffing,
    read_table,
    write_by_period,
    write_parquet,
    write_tables,
)


def input_validation(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return all row-level issues and split the input into quarantine and checked tables.

    With ``strict``, a fatal issue raises an error instead.
    """
    staffing = read_staffing(spark, data_dir)
    if strict:
        validation.require_dates(staffing)
    tables = {
        "issues": validation.find_input_issues(
            staffing.employees, staffing.allocations
        ),
        **{
            f"quarantine/{name}": df
            for name, df in validation.filter_undated_rows(staffing).items()
        },
        **{
            f"checked/{name}": df
            for name, df in validation.filter_dated_rows(staffing).items()
        },
    }
    return write_tables(tables, output or new_working_folder(spark, "validation"))[
        "issues"
    ]


def duplicate_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated allocations table and return the duplicate bookings."""
    output = output or new_working_folder(spark, "duplicate-bookings")
    allocations = read_table(spark, data_dir, "allocations")
    duplicates = write_parquet(
        validation.find_duplicate_bookings(allocations), f"{output}/duplicates"
    )
    duplicate_ids = broadcast_if_small(duplicates.select("alloc_row_id"))
    write_parquet(
        allocations.join(duplicate_ids, "alloc_row_id", "left_anti"),
        f"{output}/allocations",
    )
    return duplicates


def unknown_account_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended employee for each booked username that matches no account."""
    staffing = read_staffing(spark, data_dir)
    return suggest_accounts(staffing.employees, staffing.allocations)


def repair_bookings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Write repaired bookings and weekly utilization; return each repair's impact on hours."""
    output = output or new_working_folder(spark, "repaired-bookings")
    staffing = read_staffing(spark, data_dir, calendar)
    repairs_df = materialize(repairs.find_repairs(staffing), "repairs")
    audit_log = write_parquet(
        repairs.with_original_rows(repairs_df, staffing.allocations),
        f"{output}/repairs",
    )
    bookings = write_parquet(
        repairs.apply_repairs(staffing.allocations, audit_log), f"{output}/allocations"
    )
    write_by_period(
        compute_weekly_utilization(replace(staffing, allocations=bookings)),
        f"{output}/weekly",
    )
    return repairs.compute_hours_changes(staffing, audit_log)


def work_order_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Reconcile bookings with work orders and return each correction with its hours.

    Also writes the corrected bookings and their weekly utilization.
    """
    output = output or new_working_folder(spark, "ordered-bookings")
    staffing = read_staffing(spark, data_dir, calendar)
    allocations = staffing.allocations
    orders = read_table(spark, data_dir, "work_orders")
    mismatches = materialize(
        work_orders.compare_with_orders(allocations, orders).filter("mistyped"), "slips"
    )
    audit_log = write_parquet(
        repairs.with_original_rows(mismatches, allocations), f"{output}/corrections"
    )
    corrected_df = repairs.replace_logged_rows(
        allocations, audit_log, work_orders.apply_intended_terms(audit_log)
    )
    bookings = write_parquet(corrected_df, f"{output}/allocations")
    write_by_period(
        compute_weekly_utilization(replace(staffing, allocations=bookings)),
        f"{output}/weekly",
    )
    return work_orders.list_corrections(staffing, audit_log)
