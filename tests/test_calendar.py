"""Test calendar periods, week numbers and weekday arithmetic."""

from datetime import date, timedelta

import pytest

from crewload import YEAR_2023, Calendar
from crewload.functions import dates
from tests.helpers import dates_between


def get_period_labels(calendar: Calendar, day: date) -> tuple:
    return next(
        labels for labels, start, end in calendar.periods if start <= day <= end
    )


def test_2023_has_260_weekdays_in_59_periods():
    assert len(YEAR_2023.periods) == 59
    assert sum(period.days for period in YEAR_2023.periods) == 260


def test_week_spanning_month_boundary_splits_into_two_periods():
    assert get_period_labels(YEAR_2023, date(2023, 1, 31)) == (2023, 1, 5)
    assert get_period_labels(YEAR_2023, date(2023, 2, 1)) == (2023, 2, 1)


def test_first_week_of_month_skips_leading_weekend():
    assert YEAR_2023.week(4, 1) == Calendar(date(2023, 4, 3), date(2023, 4, 7))


def test_week_numbers_are_correct_when_iso_year_differs():
    assert get_period_labels(Calendar.of_year(2024), date(2024, 12, 31)) == (
        2024,
        12,
        5,
    )
    assert get_period_labels(Calendar.of_year(2021), date(2021, 1, 1)) == (2021, 1, 1)


def test_weeks_are_numbered_from_start_of_month():
    assert Calendar(date(2023, 3, 15), date(2023, 6, 1)).periods[0].labels == (
        2023,
        3,
        3,
    )


@pytest.mark.parametrize(("month", "week"), [(4, 5), (3, 6)])
def test_nonexistent_week_has_no_periods(month, week):
    assert not YEAR_2023.week(month, week).periods


@pytest.mark.parametrize(("month", "week"), [(0, 1), (13, 1), (1, 0), (1, 7), ("3", 2)])
def test_rejects_invalid_month_or_week(month, week):
    with pytest.raises(ValueError, match="must be from 1 to"):
        YEAR_2023.week(month, week)


def test_week_lookup_in_multi_year_calendar_requires_year():
    calendar = Calendar(date(2022, 10, 12), date(2024, 12, 31))
    assert calendar.week(12, 5, 2024) == Calendar(
        date(2024, 12, 30), date(2024, 12, 31)
    )
    with pytest.raises(ValueError, match="within one year"):
        calendar.week(12, 5)


def test_rejects_start_date_after_end_date():
    with pytest.raises(ValueError, match="after it ends"):
        Calendar(date(2023, 2, 1), date(2023, 1, 31))


@pytest.mark.parametrize("hours", [0, -8, 7.00001, float("nan"), float("inf")])
def test_rejects_invalid_full_day_hours(hours):
    with pytest.raises(ValueError, match="must be positive"):
        Calendar.of_year(2023, hours)


def test_weekday_arithmetic_matches_brute_force(spark):
    start_dates = dates_between(date(1969, 12, 20), date(1970, 1, 10))
    date_ranges = [
        (start, start + timedelta(length))
        for start in start_dates
        for length in range(-9, 17)
    ]
    results = spark.createDataFrame(
        date_ranges, "first_date date, last_date date"
    ).select(
        "*",
        dates.weekday_count(),
        dates.next_weekday("last_date"),
        dates.previous_weekday("last_date"),
    )
    for start, end, count, next_weekday, previous_weekday in results.collect():
        assert max(count, 0) == sum(
            day.weekday() < 5 for day in dates_between(start, end)
        )
        nearby_dates = dates_between(end - timedelta(3), end + timedelta(3))
        assert next_weekday == min(
            day for day in nearby_dates if day >= end and day.weekday() < 5
        )
        assert previous_weekday == max(
            day for day in nearby_dates if day <= end and day.weekday() < 5
        )


def test_week_numbers_match_count_of_distinct_week_starts(spark):
    calendar = Calendar(date(2000, 1, 1), date(2028, 12, 31))
    expected, week_starts_by_month = {}, {}
    for day in calendar.dates:
        if day.weekday() < 5:
            week_starts = week_starts_by_month.setdefault((day.year, day.month), set())
            week_starts.add(day - timedelta(day.weekday()))
            expected[day] = len(week_starts)
    days = spark.createDataFrame([(day,) for day in expected], "date date")
    assert dict(days.select("date", dates.week_of_month("date")).collect()) == expected
    assert all(
        expected[period.last_date] == period.labels[2] for period in calendar.periods
    )
