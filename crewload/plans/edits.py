"""Jobs that ingest the change feeds. Each resumes when rerun with the same ``output``."""

from pyspark.sql import DataFrame, SparkSession

from crewload.operators import changes, headcounts
from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.plans.defaults import BATCHES
from crewload.session import new_working_folder
from crewload.sources.ledger import EditedSheet, UtilizationLedger
from crewload.sources.tables import read_feeds, read_staffing, read_table, write_parquet


def merge_allocation_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Merge the allocation change feed into the stored booking table."""
    sheet = EditedSheet.of_allocations(
        spark, output or new_working_folder(spark, "merged")
    )
    sheet.seed(read_table(spark, data_dir, "allocations"))
    sheet.catch_up(read_table(spark, data_dir, "allocation_changes"), batches)
    return sheet.read()


def merge_employee_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Merge the employee change feed into the stored employee table."""
    sheet = EditedSheet.of_employees(
        spark, output or new_working_folder(spark, "merged")
    )
    sheet.seed(read_table(spark, data_dir, "employees"))
    sheet.catch_up(read_table(spark, data_dir, "employee_changes"), batches)
    return sheet.read()


def employee_row_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each employee row with its validity interval (SCD Type 2)."""
    history = changes.build_row_history(
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "employee_changes"),
        "emp_row_id",
    )
    return write_parquet(
        history, f"{output or new_working_folder(spark, 'history')}/employee_history"
    )


def incremental_utilization_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = BATCHES,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Incrementally refresh the stored weekly utilization, recomputing only changed accounts."""
    ledger = UtilizationLedger(
        spark, output or new_working_folder(spark, "ledger"), calendar
    )
    staffing = read_staffing(spark, data_dir)
    ledger.seed(staffing.employees, staffing.allocations)
    ledger.catch_up(*read_feeds(spark, data_dir), batches)
    return ledger.utilization()


def status_restatements(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return the weekly rows that the pending changes would insert, update or delete."""
    staffing = read_staffing(spark, data_dir, calendar)
    return changes.compute_restatements(staffing, *read_feeds(spark, data_dir))


def summary_as_known(
    spark: SparkSession, data_dir: str, calendar: Calendar = YEAR_2023
) -> DataFrame:
    """Return each week's point-in-time summary, using only changes received before it began."""
    staffing = read_staffing(spark, data_dir, calendar)
    return headcounts.summary(
        changes.build_point_in_time_staffing(staffing, *read_feeds(spark, data_dir))
    )
