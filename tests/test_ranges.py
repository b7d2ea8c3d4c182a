"""Property-based tests: range operators against a per-day reference, and weekly invariants."""

from collections import Counter
from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from crewload.operators.ranges import explode_dates, intersect, merge_ranges, sweep
from crewload.operators.utilization import compute_weekly_utilization
from tests.helpers import booking, dates_between, make_staffing, tuples

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
days = st.dates(date(2023, 2, 20), date(2023, 3, 20))
ranges = st.lists(
    st.tuples(st.sampled_from("abcd"), days, days, st.integers(-8, 8)), min_size=12
)


def make_ranges_df(spark, rows):
    schema = "key string, first_date date, last_date date, amount int"
    return spark.createDataFrame(rows, schema).filter("first_date <= last_date")


@few_examples
@given(rows=ranges, weekdays_only=st.booleans())
def test_sweep_matches_daily_sums_without_overlaps(spark, rows, weekdays_only):
    def is_included(day):
        return day.weekday() < 5 or not weekdays_only

    daily_sums = Counter()
    for key, start, end, amount in rows:
        daily_sums.update(
            {
                (key, day): amount
                for day in dates_between(start, end)
                if is_included(day)
            }
        )
    intervals = sweep(
        make_ranges_df(spark, rows), ["key"], ["amount"], weekdays_only
    ).collect()
    assert all(
        is_included(row.first_date) and is_included(row.last_date) for row in intervals
    )
    actual = [
        ((key, day), amount)
        for key, start, end, amount in intervals
        for day in dates_between(start, end)
        if amount and is_included(day)
    ]
    assert sorted(actual) == sorted(item for item in daily_sums.items() if item[1])


@few_examples
@given(rows=ranges, others=ranges)
def test_intersect_with_merged_ranges_keeps_covered_dates(spark, rows, others):
    covered_days = {
        (key, day) for key, start, end, _ in others for day in dates_between(start, end)
    }
    input_days = [
        (key, day) for key, start, end, _ in rows for day in dates_between(start, end)
    ]
    merged_df = merge_ranges(make_ranges_df(spark, others), ["key"])
    overlap_df = explode_dates(
        intersect(make_ranges_df(spark, rows), merged_df, ["key"])
    )
    assert Counter(tuples(overlap_df, "key", "date")) == Counter(
        day for day in input_days if day in covered_days
    )


@few_examples
@given(rows=ranges, cut=days)
def test_splitting_bookings_preserves_weekly_utilization(spark, rows, cut):
    split_bookings = [
        part
        for key, start, end, hours in rows
        for part in (
            booking(key, start, min(end, cut), hours),
            booking(key, max(start, cut + timedelta(1)), end, hours),
        )
    ]
    unsplit_df = compute_weekly_utilization(
        make_staffing(spark, list("abc"), [booking(*row) for row in rows])
    )
    assert tuples(unsplit_df) == tuples(
        compute_weekly_utilization(make_staffing(spark, list("abc"), split_bookings))
    )
