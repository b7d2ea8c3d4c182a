"""Ingestion and reporting jobs for uploaded XLSX workbooks and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewload import jobs
from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.operators.rosters import stack_sheets
from crewload.operators.skew import ensure_min_parallelism
from crewload.plans.defaults import MONTH, WEEK_NUMBER, WORKBOOK_PATTERNS
from crewload.session import new_working_folder
from crewload.sources import exports, workbooks
from crewload.sources.intake import load_exports, load_workbooks
from crewload.sources.layouts import ALLOCATIONS, MEMBERS, Layout
from crewload.sources.tables import read_table, write_parquet
from crewload.sources.unit_workbooks import read_report_cells, read_report_summaries


def _read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "workbooks"), "file_path")


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, data_dir, "export_lines"), "file_path", "line_no"
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract non-empty cells as text, with headers, from each readable workbook's first sheet."""
    return workbooks.extract_raw_cells(
        workbooks.parse_sheet_blocks(_read_workbooks(spark, data_dir))
    )


def workbook_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's validation status, missing required columns and row count."""
    audit_df = workbooks.audit(
        workbooks.parse_sheet_blocks(_read_workbooks(spark, data_dir))
    )
    return audit_df.select("file_path", "kind", "verdict", "missing", "data_rows")


def _ingest(
    spark: SparkSession, data_dir: str, output: str | None, layout: Layout
) -> DataFrame:
    files = _read_workbooks(spark, data_dir).filter(F.col("kind") == layout.kind)
    tables = load_workbooks(
        files, output or new_working_folder(spark, "workbook-intake"), [layout]
    )
    return tables[layout.table].drop("org_unit", "extra")


def ingest_member_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the member workbooks into one typed table with each row's source file and position."""
    return _ingest(spark, data_dir, output, MEMBERS)


def ingest_allocation_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load allocation workbooks with varying schemas into one typed table."""
    return _ingest(spark, data_dir, output, ALLOCATIONS)


def workbook_weekly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: int = MONTH,
    week_number: int = WEEK_NUMBER,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Write the company-wide weekly report from all workbooks; return the union of its sheets."""
    files = _read_workbooks(spark, data_dir)
    output = output or new_working_folder(spark, "workbook-report")
    sheets = jobs.report_from_workbooks(
        spark, files, output, month, week_number, calendar
    )
    return stack_sheets(sheets, "headcount", "project", "name")


def unit_report_workbooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: int = MONTH,
    week_number: int = WEEK_NUMBER,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Write one XLSX report per unit and return the summaries read back from those files."""
    files = _read_workbooks(spark, data_dir)
    output = output or new_working_folder(spark, "unit-reports")
    units = jobs.report_per_unit(spark, files, output, month, week_number, calendar)
    return read_report_summaries(units, output)


def report_in_uploaded_headings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: int = MONTH,
    week_number: int = WEEK_NUMBER,
    calendar: Calendar = YEAR_2023,
    strict: bool = False,
    patterns: jobs.Patterns = WORKBOOK_PATTERNS,
) -> DataFrame:
    """Write each unit's report using its uploaded column headers and return the written cells."""
    files = _read_workbooks(spark, data_dir)
    output = output or new_working_folder(spark, "unit-reports")
    units = jobs.report_per_unit(
        spark,
        files,
        output,
        month,
        week_number,
        calendar,
        strict,
        patterns,
        uploaded_headings=True,
    )
    return read_report_cells(units, output)


def export_line_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the CSV lines that cannot be loaded, each with a reason and its raw text."""
    parsed_lines = exports.parse_lines(_read_export_lines(spark, data_dir))
    output = output or new_working_folder(spark, "export-intake")
    return write_parquet(
        exports.get_rejected_lines(parsed_lines), f"{output}/rejected_lines"
    )


def _load(
    spark: SparkSession, data_dir: str, output: str | None, layout: Layout
) -> DataFrame:
    lines = _read_export_lines(spark, data_dir)
    tables = load_exports(
        lines, output or new_working_folder(spark, "export-intake"), [layout]
    )
    return tables[layout.table].drop("extra")


def load_member_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports of the members sheet into one typed table."""
    return _load(spark, data_dir, output, MEMBERS)


def load_allocation_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports of the allocation sheet into one typed table."""
    return _load(spark, data_dir, output, ALLOCATIONS)


def csv_weekly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: int = MONTH,
    week_number: int = WEEK_NUMBER,
    calendar: Calendar = YEAR_2023,
) -> DataFrame:
    """Write the weekly CSV report from CSV exports and return the union of its sheets."""
    lines = _read_export_lines(spark, data_dir)
    output = output or new_working_folder(spark, "csv-report")
    sheets = jobs.report_from_exports(
        spark, lines, output, month, week_number, calendar
    )
    return stack_sheets(sheets, "headcount", "project", "name")
