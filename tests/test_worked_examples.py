"""Test the analytics jobs against small hand-computed examples with ties, nulls and boundaries."""

from datetime import date, datetime

import pytest

from crewload.plans import edits, people, quality, report, staffing
from crewload.schema import ALLOCATED, IDLE, NOT_FULL, TOTAL
from tests.helpers import booking, change, tuples, write_data


def march(day: int) -> date:
    """Return a date in March 2023, where weeks 2, 3 and 4 start on the 6th, 13th and 20th."""
    return date(2023, 3, day)


def member(
    acc, start_day: int, end_day: int, branch=None, title=None, leave=(None, 1, 1)
) -> dict:
    tenure = {"unit_from": march(start_day), "unit_to": march(end_day)}
    leave_fields = {
        "off_type": leave[0],
        "off_from": march(leave[1]),
        "off_to": march(leave[2]),
    }
    return {"acc": acc, "branch": branch, "job_title": title} | tenure | leave_fields


# Week:  2                       3       4
# ann    58 hours on 7 work days leave   idle on 4 days
# bob    idle                    idle    16, 0, 8, 8 and 8 hours
# cy     4 + 4 hours a day       idle    exited
EMPLOYEES = [
    member("ann", 6, 24, "North", "Dev", leave=("Sick", 13, 17)),
    member("ann", 6, 7, "South", "QA", leave=("", 17, 20)),
    member("bob", 6, 24, None, "Dev", leave=(None, 6, 10)),
    member("cy", 6, 10, "North", None),
    member("cy", 11, 17, "South", "QA"),
    member(None, 1, 31),
]
BOOKINGS = [
    booking("ann", march(6), march(7), 4),
    booking("ann", march(8), march(14), 14, "P2"),
    booking("bob", march(20), march(20), 16),
    booking("bob", march(22), march(27), 8),
    booking("cy", march(6), march(10), 4, "P2"),
    booking("cy", march(6), march(10), 4),
    booking("cy", march(13), march(13), None),
    booking("Ann ", march(6), march(6), 1),
    booking(None, march(13), march(17), 10, "P3", role="Dev"),
    booking("bob", "2023-02-25", "2023-02-26", 8, "P9"),
    booking("bob", "2023-02-26", "2023-02-26", 8, "P8"),
    booking("bob", march(10), march(6), 8),
]


@pytest.fixture(scope="module")
def team(spark, tmp_path_factory):
    data = write_data(
        tmp_path_factory.mktemp("team"), employees=EMPLOYEES, allocations=BOOKINGS
    )
    return lambda job: job(spark, data)


def assert_rows(df, columns: str, *expected: tuple) -> None:
    actual = tuples(df, *columns.split())
    assert len(actual) == len(expected) and all(
        row in actual for row in expected
    ), actual


def test_status_grid_distinguishes_absent_from_idle(team):
    grid_df = team(people.account_status_grid).selectExpr(
        "*", "substr(statuses, 11, 5) AS march"
    )
    assert_rows(
        grid_df,
        "acc branch march allocated_periods not_full_periods idle_periods",
        ("ann", "North", "-N-I-", 0, 1, 1),
        ("bob", None, "-IIA-", 1, 0, 2),
        ("cy", "North", "-AI--", 1, 0, 1),
    )


def test_monthly_status_is_based_on_monthly_totals(team):
    assert_rows(
        team(people.monthly_utilization),
        "acc hours working_days status idle_periods",
        ("ann", 58, 11, NOT_FULL, 1),
        ("bob", 40, 15, NOT_FULL, 2),
        ("cy", 40, 10, NOT_FULL, 1),
    )


def test_null_branch_or_title_is_not_treated_as_subtotal(team):
    assert_rows(
        team(people.utilization_by_branch_and_title),
        "level branch job_title headcount hours capacity_hours idle_share",
        ("all", None, None, 3, 138, 288, 4 / 7),
        ("branch", "North", None, 2, 98, 168, 2 / 4),
        ("branch", None, None, 1, 40, 120, 2 / 3),
        ("title", None, "Dev", 2, 98, 208, 3 / 5),
        ("title", None, None, 1, 40, 80, 1 / 2),
        ("branch_title", "North", "Dev", 1, 58, 88, 1 / 2),
        ("branch_title", "North", None, 1, 40, 80, 1 / 2),
        ("branch_title", None, "Dev", 1, 40, 120, 2 / 3),
    )


def test_absent_week_counts_toward_rolling_window_size(team):
    assert_rows(
        team(people.rolling_utilization).filter("week_number = 4"),
        "acc previous_effort periods_present rolling_effort",
        ("ann", None, 2, 58 / 88),
        ("bob", 0, 3, 40 / 120),
    )


def test_status_transitions_include_to_and_from_absent(team):
    assert_rows(
        team(people.status_transitions).filter("accounts = 1"),
        "week_number from_status to_status",
        *((2, "Absent", status) for status in (NOT_FULL, IDLE, ALLOCATED)),
        *((3, NOT_FULL, "Absent"), (3, IDLE, IDLE), (3, ALLOCATED, IDLE)),
        *((4, "Absent", IDLE), (4, IDLE, ALLOCATED), (4, IDLE, "Absent")),
        *((5, IDLE, "Absent"), (5, ALLOCATED, "Absent")),
    )


def test_week_at_capacity_with_overtime_day_is_uneven_but_not_overbooked(team):
    overbooked_df = team(people.overbooked_weeks)
    uneven_df = team(people.uneven_allocated_weeks)
    assert_rows(
        overbooked_df, "acc excess_hours days_over peak_day_hours", ("ann", 2, 3, 14)
    )
    columns = "acc days_over days_under min_day_hours max_day_hours"
    assert_rows(uneven_df, columns, ("bob", 1, 1, 0, 16))


def test_overlapping_tenures_double_count_days_but_adjacent_tenures_do_not(team):
    columns = "acc hours working_days distinct_hours distinct_days"
    assert_rows(team(people.tenure_overlap_effect), columns, ("ann", 58, 7, 50, 5))


def test_reconciliation_assigns_booking_day_to_first_matching_bucket(team):
    assert_rows(
        team(people.booked_hours_reconciliation),
        "month bucket booking_days usernames hours",
        (2, "weekend", 3, 1, 24),
        (3, "unknown_account", 1, 1, 1),
        (3, "weekend", 4, 2, 44),
        (3, "outside_tenure", 1, 1, 8),
        (3, "on_leave", 2, 1, 28),
        (3, "counted", 20, 3, 130),
    )


def test_leave_requires_non_null_type_and_overlaps_use_first_row(team):
    columns = "alloc_row_id first_date last_date leave_days uncovered_hours"
    assert_rows(
        team(people.bookings_during_leave), columns, (2, march(13), march(14), 2, 28)
    )
    assert_rows(
        team(people.leave_capacity_loss),
        "branch off_type people lost_days",
        ("North", "Sick", 1, 5),
        ("North", "", 1, 1),
    )


def test_overlap_counts_include_weekends_and_exclude_adjacent_bookings(team):
    assert_rows(
        team(people.booking_overlap_counts),
        "alloc_row_id overlap_count same_project_count",
        *((row_id, 1, 0) for row_id in (5, 6, 10, 11)),
        *((row_id, 0, 0) for row_id in (1, 2, 3, 4, 7, 8)),
    )


def test_idle_spell_ends_in_allocation_or_is_censored(team):
    assert_rows(
        team(people.idle_spells),
        "acc start_date end_date periods working_days next_status",
        ("ann", march(20), march(24), 1, 4, None),
        ("bob", march(6), march(17), 2, 10, ALLOCATED),
        ("cy", march(13), march(17), 1, 5, None),
    )
    assert_rows(
        team(people.bench_survival),
        "job_title periods at_risk ended survival",
        *(("Dev", 1, 2, 0, 1), ("Dev", 2, 1, 1, 0), (None, 1, 1, 0, 1)),
    )


def test_bench_aging_breaks_last_project_ties_by_first_row(team):
    assert tuples(team(people.bench_aging)) == [
        ("bob", date(2023, 2, 26), "P9", 8, march(20))
    ]


def test_rolloffs_exclude_leave_and_count_days_without_hours_as_free(team):
    expected = [("ann", march(21), 4, None), ("cy", march(13), 5, None)]
    assert tuples(team(people.upcoming_rolloffs)) == expected


def test_time_to_first_booking_ignores_bookings_before_join_date(team):
    assert tuples(team(people.time_to_first_booking)) == [(3, 3, 3, 10 / 3, 10)]


def test_overtime_does_not_offset_free_hours_and_ties_break_by_account(team):
    assert_rows(
        team(people.top_unbooked_by_branch),
        "branch position acc free_hours",
        *(("North", 1, "ann", 40), ("North", 2, "cy", 40), (None, 1, "bob", 88)),
    )
    assert_rows(
        team(people.open_demand_gap),
        "week_number role demand_hours free_hours shortfall_hours",
        *(
            (2, "Dev", 0, 48, 0),
            (3, "Dev", 50, 40, 10),
            (3, None, 0, 40, 0),
            (4, "Dev", 0, 40, 0),
        ),
    )


def test_headcount_counts_distinct_employees_over_inclusive_tenure(team):
    by_date = {row[0]: row[2:] for row in tuples(team(people.daily_headcount))}
    expected = {5: (0, 0, 0), 6: (3, 0, 2), 11: (3, 0, 1), 13: (3, 1, 0)}
    expected |= {24: (2, 0, 1), 25: (0, 0, 0)}
    assert (
        len(by_date) == 365
        and {day: by_date[march(day)] for day in expected} == expected
    )
    assert_rows(
        team(people.monthly_joiners_leavers).filter("month IN (3, 4)"),
        "branch month opening joins exits closing",
        *(("North", 3, 0, 2, 2, 0), (None, 3, 0, 1, 1, 0)),
        *(("North", 4, 0, 0, 0, 0), (None, 4, 0, 0, 0, 0)),
    )


def test_project_metrics_deduplicate_work_dates_and_break_ties_by_name(team):
    assert_rows(
        team(staffing.weekly_project_mix).filter("week_number = 2"),
        "acc projects main_project main_hours",
        *(
            ("ann", ["P2", "P1"], "P2", 42),
            ("bob", [], None, None),
            ("cy", ["P1", "P2"], "P1", 20),
        ),
    )
    assert_rows(
        team(staffing.project_weekly_fte),
        "project week_number people hours fte",
        *(
            ("P1", 2, 2, 28, 0.7),
            ("P2", 2, 2, 62, 1.55),
            ("P1", 3, 1, 0, 0),
            ("P1", 4, 1, 40, 1),
        ),
    )
    assert_rows(
        team(staffing.project_branch_shares),
        "project branch people hours share",
        *(
            ("P1", "North", 2, 28, 28 / 68),
            ("P1", None, 1, 40, 40 / 68),
            ("P2", "North", 2, 62, 1),
        ),
    )


def test_assignment_spans_merge_across_weekends_but_not_weekday_gaps(team):
    assert_rows(
        team(staffing.assignment_spans).filter(
            "project = 'P1' AND username IN ('bob', 'cy')"
        ),
        "username start_date end_date bookings",
        ("bob", march(20), march(20), 1),
        ("bob", march(22), march(27), 1),
        ("cy", march(6), march(13), 2),
    )


def test_peak_staffing_uses_earliest_peak_date_and_includes_unknown_accounts(team):
    expected = [("P1", 3, march(6), 10, 4), ("P2", 2, march(8), 7, 2)]
    assert tuples(team(staffing.project_peak_staffing)) == expected


def test_capacity_search_applies_inclusive_minimum_to_every_day(spark, tmp_path):
    employees = [{"acc": "just"}, {"acc": "short"}, {"acc": "minus"}]
    employees += [{"acc": "leaving", "unit_to": "2023-04-13"}]
    hours = {"just": 4, "short": "4.0001", "minus": -2}
    bookings = [booking(acc, "2023-04-14", "2023-04-20", hours[acc]) for acc in hours]
    data = write_data(tmp_path, employees=employees, allocations=bookings)
    result_df = people.free_capacity_search(spark, data)
    assert_rows(
        result_df, "acc min_free_hours free_hours", ("just", 4, 76), ("minus", 8, 80)
    )


def test_project_move_requires_two_consecutive_months(spark, tmp_path):
    worked = [
        ("01-31", "B"),
        ("01-31", "A"),
        ("02-01", "B"),
        ("03-01", None),
        ("04-03", "C"),
    ]
    bookings = [
        booking("ann", f"2023-{day}", f"2023-{day}", 8, project)
        for day, project in worked
    ]
    data = write_data(tmp_path, employees=[{"acc": "ann"}], allocations=bookings)
    assert tuples(staffing.project_moves(spark, data)) == [("A", "B", 1, 1)]


def test_change_received_at_midnight_cutoff_is_excluded_from_that_week(spark, tmp_path):
    row = booking("ann", march(1), march(31), alloc_row_id=1)
    feed = [
        change(1, "insert", "2023-02-01", "2023-03-06", **row),
        change(2, "delete", "2023-01-01", "2023-03-14", alloc_row_id=1),
        change(3, "delete", "2023-02-01", "2023-03-26 23:59:59", alloc_row_id=1),
    ]
    data = write_data(
        tmp_path, employees=[member("ann", 6, 31)], allocation_changes=feed
    )
    result_df = edits.summary_as_known(spark, data).filter(f"type != '{TOTAL}'")
    assert_rows(
        result_df,
        "week_number type",
        (2, IDLE),
        (3, ALLOCATED),
        (4, ALLOCATED),
        (5, IDLE),
    )


def test_row_history_skips_no_op_changes(spark, tmp_path):
    ops = [
        ("update", 1, "ann"),
        ("update", 2, "tied"),
        ("update", 2, "bob"),
        ("delete", 3, None),
    ]
    ops += [("delete", 4, None), ("insert", 5, "bob")]
    feed = [
        change(change_id, op, f"2023-0{month}-01", emp_row_id=1, acc=acc)
        for change_id, (op, month, acc) in enumerate(ops, 1)
    ]
    data = write_data(
        tmp_path, employees=[{"acc": "ann"}], employee_changes=feed + feed[2:3]
    )
    assert_rows(
        edits.employee_row_history(spark, data),
        "version change_id valid_from valid_to acc",
        (1, None, None, datetime(2023, 2, 1), "ann"),
        (2, 3, datetime(2023, 2, 1), datetime(2023, 3, 1), "bob"),
        (3, 6, datetime(2023, 5, 1), None, "bob"),
    )


def test_edit_distance_ignores_padding_and_case_and_counts_transposition_as_two(
    spark, tmp_path
):
    usernames = ["\tANN ", "anm", "anm", "nan", "ann", None]
    data = write_data(
        tmp_path,
        employees=[{"acc": acc} for acc in ("ana", "ann", "ann", "anne", None)],
        allocations=[booking(username, None, None) for username in usernames],
    )
    assert_rows(
        quality.unknown_account_matches(spark, data),
        "username bookings candidates suggested_acc distance",
        *(
            (usernames[0], 1, 3, "ann", 0),
            ("anm", 2, 2, "ana", 1),
            ("nan", 1, 0, None, None),
        ),
    )


def test_report_request_returns_first_validation_error(spark, tmp_path):
    inputs = [
        (" +03\n", "2"),
        ("3", "6"),
        (None, "x"),
        ("9" * 30, "x"),
        ("3", "2.0"),
        ("12", "-0"),
    ]
    requests = [{"month_text": month, "week_text": week} for month, week in inputs]
    data = write_data(
        tmp_path, employees=EMPLOYEES, allocations=BOOKINGS, report_requests=requests
    )
    assert tuples(
        report.requested_reports(spark, data), "request_id", "outcome", "total"
    ) == [
        (1, "ok", 3),
        (2, "ok", 0),
        (3, "month_not_integer", None),
        (4, "month_out_of_range", None),
        (5, "week_not_integer", None),
        (6, "week_out_of_range", None),
    ]


def test_repair_bookings_reconciles_hours_and_is_idempotent(spark, tmp_path):
    week = march(6), march(10)
    bookings = [
        booking(username, *week, 2) for username in ("Ann ", "ann", "cy", "zed", "zed")
    ]
    bookings += [booking("bbo", *week), booking("boy", march(6), None)]
    data = write_data(tmp_path / "in", employees=EMPLOYEES, allocations=bookings)
    assert tuples(quality.repair_bookings(spark, data, f"{tmp_path}/out")) == [
        (1, "corrected", "Ann ", "ann", None, 14),
        (2, "duplicate", "ann", None, 1, -14),
        (5, "duplicate", "zed", None, 4, 0),
        (7, "quarantined", "boy", None, None, 0),
    ]
    weekly_df = spark.read.parquet(f"{tmp_path}/out/weekly")
    assert tuples(weekly_df.filter("hours > 0"), "acc", "hours") == [
        ("ann", 14),
        ("cy", 10),
    ]
    repaired = [
        row.asDict()
        for row in spark.read.parquet(f"{tmp_path}/out/allocations").collect()
    ]
    rerun = write_data(tmp_path / "again", employees=EMPLOYEES, allocations=repaired)
    assert (
        len(repaired) == 4
        and quality.repair_bookings(spark, rerun, f"{tmp_path}/out").isEmpty()
    )
