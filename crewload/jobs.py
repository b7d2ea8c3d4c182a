"""End-to-end weekly report jobs that read input locations and write to an output folder.

Every job validates the month and week before reading any data. Jobs that read uploads accept
``patterns``, which maps each sheet kind to a path with ``*`` wildcards, like
``{"members": "*/staff.xlsx", "allocations": "*/plan*.xlsx"}``. Without patterns, the kind is
inferred from the file name, falling back to the header.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewload.operators import rosters, validation
from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.operators.staffing import Staffing
from crewload.session import cached, run_concurrently
from crewload.sources import headings
from crewload.sources.files import Folder
from crewload.sources.intake import (
    load_export_folder,
    load_exports,
    load_workbooks,
    require_both_kinds,
)
from crewload.sources.layouts import (
    kind_by_path,
    staffing_from_sheets,
    expand_extra_columns,
)
from crewload.sources.reports import quarantine, write_report
from crewload.sources.tables import read_parquet, write_csv, write_parquet
from crewload.sources.unit_workbooks import write_unit_csv, write_unit_workbooks
from crewload.sources.workbooks import (
    read_workbook_folder,
    get_unit_readiness,
    find_unready_units,
)

Sheets = dict[str, DataFrame]
Patterns = Mapping[str, str] | None


def report_from_tables(
    spark: SparkSession,
    employees: str,
    allocations: str,
    output: str,
    month: int,
    week: int,
    calendar: Calendar = YEAR_2023,
    strict: bool = False,
) -> Sheets:
    """Write a weekly report from two Parquet tables, and return the four sheets as written."""
    period = calendar.week(month, week)
    staffing = Staffing(
        read_parquet(spark, employees, "employees"),
        read_parquet(spark, allocations, "allocations"),
        period,
    )
    return write_report(staffing, output, strict=strict)


def report_from_workbooks(
    spark: SparkSession,
    workbooks: str | DataFrame,
    output: str,
    month: int,
    week: int,
    calendar: Calendar = YEAR_2023,
    strict: bool = False,
    patterns: Patterns = None,
) -> Sheets:
    """Write a combined weekly report for all units, from a folder or a DataFrame of XLSX files.

    A folder is rejected unless it contains a valid file of each kind.
    """
    period = calendar.week(month, week)
    tables = load_workbooks(
        _load_workbook_table(spark, workbooks, patterns), f"{output}/intake"
    )
    if not isinstance(workbooks, DataFrame):
        require_both_kinds(tables["files"].filter("verdict = 'ok'"))
    return write_report(
        _build_combined_staffing(tables, "row_no", period), output, strict=strict
    )


def report_from_exports(
    spark: SparkSession,
    exports: str | DataFrame,
    output: str,
    month: int,
    week: int,
    calendar: Calendar = YEAR_2023,
    strict: bool = False,
    patterns: Patterns = None,
) -> Sheets:
    """Write a weekly report as CSV, from a folder of CSV files or a DataFrame of their lines.

    A folder is rejected unless it contains a valid file of each kind.
    """
    period = calendar.week(month, week)
    if isinstance(exports, DataFrame):
        lines = (
            exports.withColumn("kind", kind_by_path(patterns)) if patterns else exports
        )
        tables = load_exports(lines, f"{output}/intake")
    else:
        tables = load_export_folder(spark, exports, f"{output}/intake", patterns)
        require_both_kinds(tables["files"].filter("reason IS NULL"))
    return write_report(
        _build_combined_staffing(tables, "line_no", period), output, write_csv, strict
    )


def report_per_unit(
    spark: SparkSession,
    workbooks: str | DataFrame,
    output: str,
    month: int,
    week: int,
    calendar: Calendar = YEAR_2023,
    strict: bool = False,
    patterns: Patterns = None,
    uploaded_headings: bool = False,
    as_csv: bool = False,
) -> DataFrame:
    """Write a four-sheet report per unit from its own workbooks, and return the reported units.

    Files are written to the folder that ``output/reports/CURRENT`` points to: one XLSX file per
    unit, or one CSV file per sheet with ``as_csv``. With ``uploaded_headings``, column headers
    match the unit's own sheets. A rerun produces the same output as a fresh run.
    ``output/unreported_units`` records why a unit was skipped.
    """
    period = calendar.week(month, week)
    Folder(spark, output).reserve_for(f"the reports of {period}")
    tables = load_workbooks(
        _load_workbook_table(spark, workbooks, patterns), f"{output}/intake"
    )
    staffing = staffing_from_sheets(
        tables["employees"], tables["allocations"], "row_no", period, ("org_unit",)
    )
    if strict:
        validation.require_dates(staffing)
    units = get_unit_readiness(tables["files"]).filter("ready").select("org_unit")
    header_rows = (
        headings.uploaded_headings(units, tables["files"])
        if uploaded_headings
        else None
    )
    writer = write_unit_csv if as_csv else write_unit_workbooks
    with cached(rosters.build_placements(staffing)) as placements:
        run_concurrently(
            spark,
            partial(
                writer,
                units,
                rosters.build_report_sheets(placements, staffing),
                output,
                header_rows,
            ),
            partial(
                write_parquet,
                find_unready_units(tables["files"]),
                f"{output}/unreported_units",
            ),
            partial(quarantine, staffing, output),
        )
    return units


def _build_combined_staffing(
    tables: dict[str, DataFrame], position_column: str, period: Calendar
) -> Staffing:
    members, allocations = (
        tables[name].drop("org_unit") for name in ("employees", "allocations")
    )
    staffing = staffing_from_sheets(members, allocations, position_column, period)
    return replace(staffing, allocations=expand_extra_columns(staffing.allocations))


def _load_workbook_table(
    spark: SparkSession, workbooks: str | DataFrame, patterns: Patterns
) -> DataFrame:
    if not isinstance(workbooks, DataFrame):
        return read_workbook_folder(spark, workbooks, patterns)
    return (
        workbooks.withColumn("kind", kind_by_path(patterns)) if patterns else workbooks
    )
