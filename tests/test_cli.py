"""Test the command-line interface."""

from pathlib import Path

import pytest

from crewload.cli import main
from crewload.plans.catalog import JOBS
from tests.helpers import booking, tuples, write_data


@pytest.fixture
def data(tmp_path):
    bookings = [booking("ann", "2024-12-01", "2024-12-31", "7.5")]
    return write_data(
        tmp_path / "data", employees=[{"acc": "ann"}], allocations=bookings
    )


def test_report_accepts_custom_year_and_full_day_hours(spark, data, tmp_path, capsys):
    table_args = f"--tables {data}/employees.parquet {data}/allocations.parquet"
    calendar_args = "--year 2024 --month 12 --week 5 --full-day-hours 7.5"
    main(f"report {table_args} --output {tmp_path}/out {calendar_args}".split())
    assert "Total Employees" in capsys.readouterr().out
    assert tuples(spark.read.parquet(f"{tmp_path}/out/allocated"), "acc") == [("ann",)]


def test_run_saves_job_output(spark, data, tmp_path):
    calendar_args = "--dates 2024-01-01 2024-12-31 --week 12 5"
    main(
        f"run status_accounts --data {data} {calendar_args} --save {tmp_path}/result".split()
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/result")) == [
        ("Not full Allocated", "ann")
    ]


def test_load_prints_table_row_counts(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/allocations.csv").write_text(
        "Username,From Date,To Date,Hours / Day\nann,,,8"
    )
    main(f"load --exports {tmp_path}/in --output {tmp_path}/out".split())
    assert f"{tmp_path}/out/allocations: 1 rows" in capsys.readouterr().out


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(JOBS)
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text()
    for name, description in listed_jobs.items():
        assert f"`{name}`" in jobs_doc and description in jobs_doc


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            "report --exports in --output out --month 13 --week 1",
            "month must be from 1 to 12",
        ),
        ("run leave_days --data in --week 3 2", "leave_days takes no week"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
    assert message in capsys.readouterr().err
