"""Weekly staffing reports and related jobs on Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from crewload import jobs
from crewload.operators.calendar import YEAR_2023, Calendar, validate_week
from crewload.plans.catalog import JOBS
from crewload.schema import SUMMARY
from crewload.session import build_session
from crewload.sources.intake import load_export_folder, load_workbooks
from crewload.sources.layouts import LAYOUTS
from crewload.sources.unit_workbooks import get_published_reports_path
from crewload.sources.workbooks import read_workbook_folder

_KINDS = [layout.kind for layout in LAYOUTS]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewload", description=__doc__)
    commands = parser.add_subparsers(required=True)

    week = argparse.ArgumentParser(add_help=False)
    week.add_argument("--output", required=True, help="folder for the report")
    week.add_argument("--month", type=int, required=True, help="1 to 12")
    week.add_argument(
        "--week", type=int, required=True, help="week of the month, 1 to 6"
    )
    week.add_argument("--year", type=int, default=YEAR_2023.first_date.year)
    week.add_argument("--full-day-hours", type=float, default=YEAR_2023.full_day_hours)
    week.add_argument(
        "--strict", action="store_true", help="stop at a row that lacks a date"
    )

    patterns = argparse.ArgumentParser(add_help=False)
    for kind in _KINDS:
        patterns.add_argument(
            f"--{kind}", metavar="PATH", help="within the folder; * is any text"
        )

    report = commands.add_parser(
        "report", parents=[week, patterns], help="one week's four sheets"
    )
    inputs = report.add_mutually_exclusive_group(required=True)
    inputs.add_argument(
        "--tables", nargs=2, metavar=("EMPLOYEES", "ALLOCATIONS"), help="Parquet"
    )
    inputs.add_argument("--workbooks", metavar="FOLDER", help="XLSX files")
    inputs.add_argument(
        "--exports", metavar="FOLDER", help="CSV files; the report is CSV too"
    )
    report.set_defaults(command=_run_report)

    units = commands.add_parser(
        "unit-reports", parents=[week, patterns], help="a report per unit"
    )
    units.add_argument(
        "--workbooks", metavar="FOLDER", required=True, help="a subfolder per unit"
    )
    units.add_argument(
        "--uploaded-headings", action="store_true", help="instead of column names"
    )
    units.add_argument(
        "--csv", action="store_true", help="a CSV file per sheet instead of XLSX"
    )
    units.set_defaults(command=_run_unit_reports)

    load = commands.add_parser(
        "load", parents=[patterns], help="uploads into typed Parquet tables"
    )
    load_inputs = load.add_mutually_exclusive_group(required=True)
    load_inputs.add_argument("--workbooks", metavar="FOLDER", help="XLSX files")
    load_inputs.add_argument("--exports", metavar="FOLDER", help="CSV files")
    load.add_argument("--output", required=True, help="folder for the tables")
    load.set_defaults(command=_load)

    run = commands.add_parser("run", help="any job over a data folder")
    run.add_argument("job", choices=JOBS, metavar="JOB", help="see the list command")
    run.add_argument(
        "--data", required=True, help="folder with a <table>.parquet per table"
    )
    run.add_argument(
        "--output", help="folder for what the job stores; give it again to resume"
    )
    run.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    run.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    run.add_argument("--week", nargs=2, type=int, metavar=("MONTH", "WEEK"))
    run.set_defaults(command=_run_job)

    commands.add_parser("list", help="name and describe all jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_week_options(args: argparse.Namespace) -> tuple:
    validate_week(args.month, args.week)
    calendar = Calendar.of_year(args.year, args.full_day_hours)
    return args.output, args.month, args.week, calendar, args.strict


def _get_file_patterns(args: argparse.Namespace) -> jobs.Patterns:
    return {kind: getattr(args, kind) for kind in _KINDS if getattr(args, kind)} or None


def _run_report(args: argparse.Namespace) -> None:
    options = _get_week_options(args)
    if args.tables:
        sheets = jobs.report_from_tables(
            _get_or_create_session(), *args.tables, *options
        )
    elif args.workbooks:
        sheets = jobs.report_from_workbooks(
            _get_or_create_session(), args.workbooks, *options, _get_file_patterns(args)
        )
    else:
        sheets = jobs.report_from_exports(
            _get_or_create_session(), args.exports, *options, _get_file_patterns(args)
        )
    sheets[SUMMARY].show(truncate=False)


def _run_unit_reports(args: argparse.Namespace) -> None:
    options = (
        *_get_week_options(args),
        _get_file_patterns(args),
        args.uploaded_headings,
        args.csv,
    )
    units = jobs.report_per_unit(_get_or_create_session(), args.workbooks, *options)
    folder = get_published_reports_path(units.sparkSession, args.output)
    print(f"Units with a report in {folder}: {units.count()}")


def _load(args: argparse.Namespace) -> None:
    if args.workbooks:
        files = read_workbook_folder(
            _get_or_create_session(), args.workbooks, _get_file_patterns(args)
        )
        tables = load_workbooks(files, args.output)
    else:
        tables = load_export_folder(
            _get_or_create_session(),
            args.exports,
            args.output,
            _get_file_patterns(args),
        )
    for name, df in tables.items():
        print(f"{args.output}/{name}: {df.count()} rows")


def _get_job_options(args: argparse.Namespace) -> dict:
    """Map CLI arguments to the keyword arguments that the selected job accepts."""
    job_params = inspect.signature(JOBS[args.job]).parameters
    calendar = Calendar(*args.dates) if args.dates else YEAR_2023
    options = {"output": args.output} if args.output else {}
    if args.week and "month" in job_params:
        options["month"], options["week_number"] = args.week
    elif args.week:
        options["week"] = calendar.week(*args.week)
    if args.dates and ("calendar" in job_params or not args.week):
        options["calendar"] = calendar
    if unsupported := sorted(options.keys() - job_params):
        raise ValueError(f"{args.job} takes no {' or '.join(unsupported)}")
    return options


def _run_job(args: argparse.Namespace) -> None:
    options = _get_job_options(args)
    result = JOBS[args.job](_get_or_create_session(), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid arguments or inputs, print an error and exit with status 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crewload").setLevel(logging.INFO)
    try:
        args.command(args)
    except (ValueError, FileExistsError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
