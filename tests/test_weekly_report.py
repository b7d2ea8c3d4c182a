"""Tests for the weekly report job against hand-computed results for 6 to 10 March 2023."""

from dataclasses import replace
from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from crewload import Calendar, jobs
from crewload.operators import headcounts, rosters
from crewload.operators.demand import explode_booking_days
from crewload.operators.utilization import compute_weekly_utilization
from crewload.operators.validation import find_duplicate_bookings
from crewload.plans import quality, report
from crewload.schema import (
    ALLOCATED,
    ALLOCATIONS,
    IDLE,
    NOT_FULL,
    SUMMARY,
    TOTAL,
    InputError,
)
from crewload.sources.tables import conform_to_schema
from tests.helpers import booking, make_staffing, tuples, write_data


def march(day: int) -> date:
    return date(2023, 3, day)


def leave(start_day: int, end_day: int, kind: str | None = "Leave") -> dict:
    return {"off_type": kind, "off_from": march(start_day), "off_to": march(end_day)}


PEOPLE = [
    *({"acc": acc} for acc in ("ann", "bob", "cat", "dan", "eve")),
    {"acc": "fay", **leave(6, 7)},
    {"acc": "gus", **leave(6, 10)},
    {"acc": "hal", "unit_from": march(9)},
    {"acc": "ivy", "unit_to": "2023-02-28"},
    {"acc": "jon", **leave(6, 6)},
    {"acc": "jon", **leave(10, 10)},
    {"acc": "kim", **leave(6, 10, kind=None)},
    {"acc": None},
    {"acc": "lee", "unit_from": march(10), "unit_to": march(6)},
]
BOOKINGS = [
    booking("ann", march(1), march(31)),
    booking("bob", march(8), march(10), 4),
    booking("bob", march(6), march(10), 4),
    booking("bob", march(6), march(7), 4),
    booking("cat", march(6), march(10), 4),
    booking("eve", march(6), march(10)),
    booking("eve", march(6), march(10), 4),
    booking("fay", march(6), march(7), 4),
    booking("fay", march(8), march(10)),
    booking("gus", march(6), march(10)),
    booking("hal", march(9), march(9), 16),
    booking("ivy", march(1), march(31)),
    booking("jon", march(6), march(10)),
    booking("kim", march(11), march(12)),
    booking("kim", march(6), march(10), None),
    booking("dan", march(10), march(6)),
    booking(None, None, None),
    booking("zed", march(6), march(10)),
]


@pytest.fixture
def staffing(spark):
    return make_staffing(spark, PEOPLE, BOOKINGS)


def run_report(
    spark, base_dir, month=3, week=2, people=PEOPLE, bookings=BOOKINGS, **options
):
    data_dir = write_data(base_dir / "data", employees=people, allocations=bookings)
    table_paths = f"{data_dir}/employees.parquet", f"{data_dir}/allocations.parquet"
    return jobs.report_from_tables(
        spark, *table_paths, str(base_dir / "out"), month, week, **options
    )


def test_computes_weekly_utilization(staffing):
    weekly_df = compute_weekly_utilization(staffing.in_week(3, 2))
    assert tuples(weekly_df, "acc", "hours", "working_days", "effort", "status") == [
        ("ann", 40, 5, 1.0, ALLOCATED),
        ("bob", 40, 5, 1.0, ALLOCATED),
        ("cat", 20, 5, 0.5, NOT_FULL),
        ("dan", 0, 5, 0.0, IDLE),
        ("eve", 60, 5, 1.5, NOT_FULL),
        ("fay", 24, 3, 1.0, ALLOCATED),
        ("hal", 16, 2, 1.0, ALLOCATED),
        ("jon", 48, 6, 1.0, ALLOCATED),
        ("kim", 0, 5, 0.0, IDLE),
    ]
    filtered_year_df = compute_weekly_utilization(staffing).filter(
        "month = 3 AND week_number = 2"
    )
    assert tuples(weekly_df) == tuples(filtered_year_df)


def test_summary_omits_statuses_with_zero_headcount(staffing):
    summary_df = headcounts.summary(staffing.in_week(1, 1))
    assert tuples(summary_df, "type", "headcount") == [(IDLE, 10), (TOTAL, 10)]


@pytest.mark.parametrize(
    ("status", "rows"), [(ALLOCATED, 31), (NOT_FULL, 15), (IDLE, 2)]
)
def test_status_detail_includes_every_booking_day_and_employee_row(
    staffing, status, rows
):
    assert rosters.build_status_detail(staffing.in_week(3, 2), status).count() == rows


def test_fractional_hours_sum_to_full_day_in_any_order(spark):
    hours_by_acc = {
        "+".join(ordering): ordering for ordering in permutations(["4.1", "3.8", "0.1"])
    }
    bookings = [
        booking(acc, march(6), march(10), hours)
        for acc in hours_by_acc
        for hours in hours_by_acc[acc]
    ]
    weekly_df = compute_weekly_utilization(
        make_staffing(spark, list(hours_by_acc), bookings).in_week(3, 2)
    )
    assert tuples(weekly_df, "status") == [(ALLOCATED,)] * 6


def test_full_day_hours_are_configurable(staffing):
    weekly_df = compute_weekly_utilization(
        staffing.during(Calendar.of_year(2023, 4)).in_week(3, 2)
    )
    assert tuples(weekly_df.filter(F.col("status") == ALLOCATED), "acc") == [("cat",)]


def test_unbounded_date_ranges_are_clipped_to_calendar(spark):
    person = {"acc": "ann", "unit_from": date.min, "unit_to": date.max}
    weekly_df = compute_weekly_utilization(
        make_staffing(spark, [person], [booking("ann", date.min, date.max)])
    )
    assert tuples(weekly_df, "status") == [(ALLOCATED,)] * 59


def test_extra_booking_columns_are_passed_through(staffing):
    extra_columns = {
        name: F.lit(name)
        for name in ("Month", "acc", "status", "first_date", "cost.code")
    }
    week = replace(
        staffing, allocations=staffing.allocations.withColumns(extra_columns)
    ).in_week(3, 2)
    output_columns = ("alloc_Month", "alloc_acc", "status", "first_date", "cost.code")
    for df in (
        rosters.build_status_detail(week, ALLOCATED),
        rosters.build_roster(rosters.build_placements(week), NOT_FULL),
        explode_booking_days(week.allocations),
    ):
        row = df.first()
        assert [row[name] for name in output_columns] == list(extra_columns)


def test_inputs_are_cast_to_schema_types(spark):
    raw_df = spark.createDataFrame(
        [(1, "ann", datetime(2023, 3, 6, 9), march(7), float("nan"), "x")],
        "alloc_row_id int, username string, from_date timestamp_ntz, to_date date, "
        "hours_per_day double, client string",
    )
    conformed_df = conform_to_schema(
        raw_df, ALLOCATIONS, "allocations", ("project", "role", "name", "note")
    )
    assert tuples(conformed_df) == [
        (1, "ann", None, march(6), march(7), None, None, None, None, "x")
    ]


def test_rejects_missing_columns_and_incompatible_types(staffing):
    with pytest.raises(InputError, match="lacks the required columns to_date"):
        conform_to_schema(
            staffing.allocations.drop("to_date"), ALLOCATIONS, "allocations"
        )
    string_date_df = staffing.allocations.withColumn("to_date", F.lit("soon"))
    with pytest.raises(InputError, match="to_date is string, not date"):
        conform_to_schema(string_date_df, ALLOCATIONS, "allocations")


def test_report_has_ordered_summary_and_first_row_per_person(spark, tmp_path):
    sheets = run_report(spark, tmp_path)
    summary = [(row.type, row.headcount) for row in sheets[SUMMARY].collect()]
    assert summary == [(TOTAL, 9), (ALLOCATED, 5), (NOT_FULL, 2), (IDLE, 2)]
    assert tuples(
        sheets[ALLOCATED], "username", "alloc_row_id", "date", "emp_row_id"
    ) == [
        ("ann", 1, march(6), 1),
        ("bob", 2, march(8), 2),
        ("fay", 8, march(6), 6),
        ("hal", 11, march(9), 8),
        ("jon", 13, march(6), 10),
    ]
    assert tuples(sheets[NOT_FULL], "username", "alloc_row_id") == [
        ("cat", 5),
        ("eve", 6),
    ]
    assert tuples(sheets[IDLE], "acc", "emp_row_id") == [("dan", 4), ("kim", 12)]
    assert (
        sheets[ALLOCATED].dtypes
        == report.allocated_roster(spark, f"{tmp_path}/data").dtypes
    )


def test_rerun_for_missing_week_writes_four_empty_tables(spark, tmp_path):
    schemas = [sheet.dtypes for sheet in run_report(spark, tmp_path).values()]
    run_report(spark, tmp_path, month=4, week=5)
    table_names = ("summary", "allocated", "not_full_allocated", "idle")
    stored_dfs = [spark.read.parquet(f"{tmp_path}/out/{name}") for name in table_names]
    assert [(df.count(), df.dtypes) for df in stored_dfs] == [
        (0, schema) for schema in schemas
    ]


def test_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "out/summary").mkdir(parents=True)
    (tmp_path / "out/summary/notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="summary is in the way"):
        run_report(spark, tmp_path)
    assert (tmp_path / "out/summary/notes.txt").read_text() == "mine"


def test_rows_missing_dates_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    people = [{"acc": "ann"}, {"acc": "bob", "off_type": "Sick", "off_from": march(6)}]
    bookings = [booking(None, None, None), booking("ann", None, "2019-01-01")]
    with pytest.raises(InputError, match="the leave with emp_row_id 2 lacks a date"):
        run_report(spark, tmp_path, people=people, bookings=bookings, strict=True)
    with pytest.raises(
        InputError, match="the booking with alloc_row_id 2 lacks a date"
    ):
        run_report(spark, tmp_path, bookings=bookings, strict=True)
    assert not (tmp_path / "out").exists()

    sheets = run_report(spark, tmp_path, people=people, bookings=bookings)
    assert tuples(sheets[IDLE], "acc") == [("ann",), ("bob",)]
    for name, id_column in (
        ("employees", "emp_row_id"),
        ("allocations", "alloc_row_id"),
    ):
        assert tuples(
            spark.read.parquet(f"{tmp_path}/out/quarantine/{name}"), id_column
        ) == [(2,)]


def test_weekly_output_is_idempotent_and_partitioned_by_period(spark, tmp_path):
    data_dir = write_data(tmp_path / "data", employees=PEOPLE, allocations=BOOKINGS)
    first, second = (
        tuples(report.weekly_utilization(spark, data_dir, str(tmp_path))) for _ in "12"
    )
    assert first == second
    assert (
        spark.read.parquet(f"{tmp_path}/weekly/year=2023/month=3/week_number=2").count()
        == 9
    )


def test_validation_splits_rows_into_checked_and_quarantine_tables(
    spark, odd_dir, tmp_path
):
    issues_df = quality.input_validation(spark, odd_dir, str(tmp_path))
    for name, id_column in (
        ("employees", "emp_row_id"),
        ("allocations", "alloc_row_id"),
    ):
        invalid_df = spark.read.parquet(f"{tmp_path}/quarantine/{name}")
        valid_df = spark.read.parquet(f"{tmp_path}/checked/{name}")
        assert tuples(invalid_df, id_column) == tuples(
            issues_df.filter(f"fatal AND source = '{name}'"), "row_id"
        )
        assert tuples(invalid_df.union(valid_df)) == tuples(
            spark.read.parquet(f"{odd_dir}/{name}.parquet")
        )
    with pytest.raises(InputError, match="emp_row_id"):
        quality.input_validation(spark, odd_dir, strict=True)


def test_removes_all_duplicate_bookings(spark, odd_dir, tmp_path):
    duplicate_count = quality.duplicate_bookings(spark, odd_dir, str(tmp_path)).count()
    deduped_df = spark.read.parquet(f"{tmp_path}/allocations")
    assert duplicate_count > 0
    assert (
        deduped_df.count() + duplicate_count
        == spark.read.parquet(f"{odd_dir}/allocations.parquet").count()
    )
    assert find_duplicate_bookings(deduped_df).isEmpty()
