"""Tests for publishing weekly reports: resumable backfills and partition overwrites."""

from dataclasses import replace
from datetime import date

import pytest

from crewload import Calendar
from crewload.operators import rosters, skew
from crewload.schema import ALLOCATED, IDLE, SHEETS
from crewload.sources import reports
from crewload.sources.reports import PublishedReports
from tests.helpers import (
    SimulatedCrash,
    booking,
    get_file_mtimes,
    inject_failure,
    count_shuffled_rows,
    make_staffing,
    tuples,
)

MARCH = Calendar(date(2023, 3, 1), date(2023, 3, 31))
BOOKINGS = [
    booking("ann", "2023-03-01", "2023-03-22"),
    booking("bob", "2023-03-13", "2023-03-31"),
]


def read_published_sheets(published: PublishedReports) -> dict:
    return {sheet: tuples(published.read(sheet)) for sheet in SHEETS}


def get_data_file_mtimes(folder, predicate) -> dict:
    mtimes = get_file_mtimes(folder)
    return {
        name: mtimes[name]
        for name in mtimes
        if name.endswith(".parquet") and predicate(name)
    }


def test_resumed_backfill_matches_uninterrupted_backfill(spark, tmp_path, monkeypatch):
    staffing = make_staffing(spark, ["ann", "bob"], BOOKINGS, MARCH)
    uninterrupted, resumed = (
        PublishedReports(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    uninterrupted.backfill(staffing)

    def is_second_idle_write(_, folder, **__):
        return folder.endswith("idle") and resumed.complete_periods()

    inject_failure(monkeypatch, reports, "write_by_period", is_second_idle_write)
    with pytest.raises(SimulatedCrash):
        resumed.backfill(staffing, periods_per_step=3)
    completed_periods = resumed.complete_periods()
    assert completed_periods == {
        f"year=2023/month=3/week_number={week}" for week in (1, 2, 3)
    }

    def is_in_completed_period(path):
        return any(period in path for period in completed_periods)

    mtimes_before = get_data_file_mtimes(tmp_path / "b", is_in_completed_period)
    resumed.backfill(staffing, periods_per_step=3)
    assert read_published_sheets(resumed) == read_published_sheets(uninterrupted)
    assert (
        mtimes_before
        and get_data_file_mtimes(tmp_path / "b", is_in_completed_period)
        == mtimes_before
    )


def test_republishing_overwrites_only_target_period_even_with_empty_result(
    spark, tmp_path
):
    published = PublishedReports(spark, str(tmp_path))
    published.backfill(make_staffing(spark, ["ann", "bob"], BOOKINGS, MARCH))
    assert tuples(published.read(IDLE).filter("week_number = 2"), "acc") == [("bob",)]
    other_mtimes = get_data_file_mtimes(
        tmp_path, lambda name: "week_number=2" not in name
    )

    bookings = [booking(acc, "2023-03-01", "2023-03-31") for acc in ("ann", "bob")]
    corrected = make_staffing(spark, ["ann", "bob"], bookings).in_week(3, 2)
    published.publish(corrected)
    assert published.read(IDLE).filter("week_number = 2").isEmpty()
    assert published.read(ALLOCATED).filter("week_number = 2").count() == 2

    first_result = read_published_sheets(published)
    published.publish(corrected)
    assert read_published_sheets(published) == first_result
    assert (
        get_data_file_mtimes(tmp_path, lambda name: "week_number=2" not in name)
        == other_mtimes
    )
    assert len(published.complete_periods()) == 5


@pytest.mark.parametrize(
    "earlier",
    [replace(MARCH, last_date=date(2023, 3, 22)), replace(MARCH, full_day_hours=4)],
)
def test_backfill_republishes_after_partial_week_or_full_day_hours_change(
    spark, tmp_path, earlier
):
    staffing = make_staffing(spark, ["ann", "bob"], BOOKINGS, MARCH)
    fresh, resumed = (PublishedReports(spark, f"{tmp_path}/{name}") for name in "ab")
    fresh.backfill(staffing)
    resumed.backfill(staffing.during(earlier))
    resumed.backfill(staffing)
    assert read_published_sheets(resumed) == read_published_sheets(fresh)


def test_rosters_do_not_shuffle_weekly_rows_or_hot_key_bookings(spark, monkeypatch):
    monkeypatch.setattr(skew, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "_HOT_ROWS", 50)
    date_ranges = [("2023-07-01", "2023-12-31"), ("2023-01-01", "2023-12-31")]
    bookings = [
        booking(acc, *dates)
        for acc in ["ann", *["pool"] * 500]
        for dates in date_ranges
    ]
    placements_df = rosters.build_placements(
        make_staffing(spark, ["ann", "pool"], bookings)
    )
    week_counts_df = placements_df.groupBy("acc", "booking.alloc_row_id").count()
    assert tuples(week_counts_df) == [
        ("ann", 1, 30),
        ("ann", 2, 29),
        ("pool", 3, 30),
        ("pool", 4, 29),
    ]
    assert count_shuffled_rows(placements_df) < 600


def test_large_rosters_are_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    accounts = [f"u{n}" for n in range(40)]
    bookings = [booking(acc, "2023-02-01", "2023-03-31") for acc in accounts[:30]]
    staffing = make_staffing(
        spark, accounts, bookings, Calendar(date(2023, 2, 27), date(2023, 3, 3))
    )
    single_file, multi_file = (
        PublishedReports(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    single_file.backfill(staffing)
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 15)
    multi_file.backfill(staffing)
    assert read_published_sheets(multi_file) == read_published_sheets(single_file)
    week_glob = "allocated/year=2023/month=3/week_number=1/*.parquet"
    assert (
        len(list(tmp_path.glob(f"a/{week_glob}")))
        == 1
        < len(list(tmp_path.glob(f"b/{week_glob}")))
    )
