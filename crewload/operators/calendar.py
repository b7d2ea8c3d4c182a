"""The working calendar: its date range, reporting weeks and hours per full day.

A *period* is a Monday-to-Friday week split at month boundaries. Operators represent it as an integer
index into the calendar, and convert it to year, month and week number only for output. Lookups
use array literals whose size depends only on the calendar's length, so no join is needed.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from decimal import Decimal
from functools import cached_property
from itertools import groupby
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.functions.dates import WEEKDAYS_PER_WEEK, calendar_columns, is_weekday
from crewload.functions.hours import TICKS_PER_HOUR, hours_param_to_ticks
from crewload.operators.ranges import explode_dates
from crewload.schema import PERIOD_COLUMNS

# Valid month and week numbers for a report. No month has a sixth working week, but requesting
# one returns an empty report rather than an error.
MONTHS = range(1, 13)
WEEKS = range(1, 7)


def _array_lookup(values: Iterable[int], index: Column | str) -> Column:
    """Return ``values[index]``, or null if out of range. JSON keeps the array a single literal."""
    return F.get(
        F.expr(f"from_json('{json.dumps(list(values))}', 'array<int>')"), index
    )


class Span(NamedTuple):
    """A period or month, with its labels and its first and last dates within the calendar."""

    labels: tuple[int, ...]
    first_date: date
    last_date: date

    @property
    def days(self) -> int:
        """The number of days in the span."""
        return (self.last_date - self.first_date).days + 1


class Spans(Sequence[Span]):
    """Sorted, non-overlapping date ranges. DataFrames store the span index in ``column``."""

    def __init__(
        self,
        column: str,
        label_names: Sequence[str],
        dates: Sequence[date],
        label_fn: Callable[[date], tuple[int, ...] | None],
    ):
        self.column = column
        self._label_names = label_names
        self._dates = dates
        groups = (
            (labels, list(days)) for labels, days in groupby(dates, label_fn) if labels
        )
        self._spans = [Span(labels, days[0], days[-1]) for labels, days in groups]

    def __len__(self) -> int:
        return len(self._spans)

    def __getitem__(self, index):
        return self._spans[index]

    def value(
        self, value_fn: Callable[[Span], int], index: Column | str | None = None
    ) -> Column:
        """Look up the result of ``value_fn`` for the span at ``index``."""
        return _array_lookup(
            map(value_fn, self), self.column if index is None else index
        )

    def labels(self) -> list[Column]:
        """Return the output columns that identify a span, such as year, month and week number."""
        return [
            _array_lookup((span.labels[i] for span in self), self.column).alias(name)
            for i, name in enumerate(self._label_names)
        ]

    def first_date(self, index: Column | str | None = None) -> Column:
        """Return the first date of the span at ``index``."""
        return self._date(lambda span: span.first_date, index)

    def last_date(self, index: Column | str | None = None) -> Column:
        """Return the last date of the span at ``index``."""
        return self._date(lambda span: span.last_date, index)

    def length(self) -> Column:
        """Return the number of days in each row's span."""
        return self.value(lambda span: span.days)

    def starting_by(self, day: Column | str) -> Column:
        """Return the index of the last span starting on or before a date in the calendar, or -1."""
        starts = [span.first_date for span in self]
        return self._by_date(
            lambda calendar_date: bisect_right(starts, calendar_date) - 1, day
        )

    def ending_from(self, day: Column | str) -> Column:
        """Return the index of the first span ending on or after a date in the calendar."""
        return self._by_date(self.count_before, day)

    def count_before(self, day: date) -> int:
        """Count the spans that end before ``day``."""
        return bisect_left(self._spans, day, key=lambda span: span.last_date)

    def each(self, start: int = 0) -> Column:
        """Return a generator column that explodes a row into one per span from index ``start``."""
        indices = ", ".join(map(str, range(start, len(self))))
        return F.explode(F.expr(f"CAST(array({indices}) AS array<int>)")).alias(
            self.column
        )

    def split(self, ranges: DataFrame) -> DataFrame:
        """Split ranges into one row per overlapping span. Ranges must lie within the calendar."""
        first = self.ending_from("first_date")
        last = self.starting_by("last_date")
        span_index = F.explode(F.when(first <= last, F.sequence(first, last)))
        return ranges.withColumn(self.column, span_index).withColumns(
            {
                "first_date": F.greatest("first_date", self.first_date()),
                "last_date": F.least("last_date", self.last_date()),
            }
        )

    def _date(
        self, date_fn: Callable[[Span], date], index: Column | str | None
    ) -> Column:
        origin = self._dates[0]
        offset = self.value(lambda span: (date_fn(span) - origin).days, index)
        return F.expr(f"DATE '{origin}'") + offset

    def _by_date(self, value_fn: Callable[[date], int], day: Column | str) -> Column:
        offset = F.datediff(day, F.expr(f"DATE '{self._dates[0]}'"))
        return _array_lookup(map(value_fn, self._dates), offset)


def _period_labels(day: date) -> tuple[int, int, int] | None:
    if day.weekday() >= WEEKDAYS_PER_WEEK:
        return None
    friday = day.day - day.weekday() + WEEKDAYS_PER_WEEK - 1
    return day.year, day.month, ceil(friday / 7)


def validate_week(month: int, week: int) -> None:
    """Raise ``ValueError`` if the month or week number is out of range."""
    for name, number, allowed in (("month", month, MONTHS), ("week", week, WEEKS)):
        if number not in allowed:
            raise ValueError(
                f"{name} must be from {allowed[0]} to {allowed[-1]}, not {number!r}"
            )


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range that a job processes, and the hours in a full working day."""

    first_date: date
    last_date: date
    full_day_hours: float | Decimal = 8

    def __post_init__(self):
        if self.first_date > self.last_date:
            raise ValueError(f"the calendar starts ({self.first_date}) after it ends")
        hours_param_to_ticks(self.full_day_hours)

    def __str__(self) -> str:
        hours = self.full_day / TICKS_PER_HOUR
        return f"{self.first_date} to {self.last_date} at {hours} hours a day"

    @classmethod
    def of_year(cls, year: int, full_day_hours: float | Decimal = 8) -> "Calendar":
        """Create a calendar from 1 January to 31 December of ``year``."""
        return cls(date(year, 1, 1), date(year, 12, 31), full_day_hours)

    @property
    def full_day(self) -> int:
        """The length of a full working day in ticks."""
        return hours_param_to_ticks(self.full_day_hours)

    def require_one_year(self) -> int:
        """Return the only year, or raise: outputs with no year column would mix up months."""
        if self.first_date.year != self.last_date.year:
            raise ValueError(
                f"the calendar must lie within one year, not run from {self}"
            )
        return self.first_date.year

    @cached_property
    def dates(self) -> list[date]:
        """All dates in the calendar, including weekends."""
        num_days = (self.last_date - self.first_date).days + 1
        return [self.first_date + timedelta(offset) for offset in range(num_days)]

    @cached_property
    def periods(self) -> Spans:
        """The reporting weeks, numbered from month start even if the calendar starts mid-month."""
        return Spans("period", PERIOD_COLUMNS, self.dates, _period_labels)

    @cached_property
    def months(self) -> Spans:
        """The month spans, including weekends."""
        return Spans(
            "month_index",
            PERIOD_COLUMNS[:2],
            self.dates,
            lambda day: (day.year, day.month),
        )

    def between(self, first_date: date, last_date: date) -> "Calendar":
        """Return a copy with a different date range and the same full-day hours."""
        return replace(self, first_date=first_date, last_date=last_date)

    def week(self, month: int, week: int, year: int | None = None) -> "Calendar":
        """Return a calendar for one period. ``year`` is required only for multi-year calendars.

        If the week is not in the calendar, the result covers a single Sunday. That has no periods,
        so every operator returns an empty DataFrame with its usual schema.
        """
        validate_week(month, week)
        labels = year or self.require_one_year(), month, week
        for period in self.periods:
            if period.labels == labels:
                return self.between(period.first_date, period.last_date)
        sunday = self.first_date + timedelta(6 - self.first_date.weekday())
        return self.between(sunday, sunday)

    def overlaps(self, start_col: str, end_col: str) -> str:
        """Return a SQL predicate testing whether the columns' date range overlaps the calendar."""
        start = f"DATE '{self.first_date}'"
        end = f"DATE '{self.last_date}'"
        return f"{start_col} <= {end_col} AND {start_col} <= {end} AND {end_col} >= {start}"

    def clip(
        self, df: DataFrame, start_col: str = "first_date", end_col: str = "last_date"
    ) -> DataFrame:
        """Keep rows overlapping the calendar; set ``first_date`` and ``last_date`` to the overlap.

        Ranges that are inverted or have a null bound are dropped. The filter uses the input
        columns, so it is pushed down to the scan, and an end date in 9999 adds no extra cost.
        """
        return df.filter(self.overlaps(start_col, end_col)).withColumns(
            {
                "first_date": F.expr(
                    f"greatest({start_col}, DATE '{self.first_date}')"
                ),
                "last_date": F.expr(f"least({end_col}, DATE '{self.last_date}')"),
            }
        )

    def each_weekday(self, ranges: DataFrame, *columns: Column | str) -> DataFrame:
        """Explode clipped ranges into weekday rows with ``columns``, ``date`` and calendar columns.

        Calendar columns are constant within a period, so they are computed per period, not per day.
        """
        week = F.struct(*calendar_columns("first_date"))
        days = explode_dates(self.periods.split(ranges).withColumn("week", week))
        return days.select(*columns, "date", "week.*")


YEAR_2023 = Calendar.of_year(2023)


def build_date_spine(
    employees: DataFrame, allocations: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return every ``date`` in the calendar's years and in any year a tenure or booking starts."""
    calendar_years = employees.sparkSession.range(
        calendar.first_date.year, calendar.last_date.year + 1, 1, 1
    )
    years = (
        calendar_years.selectExpr("CAST(id AS INT) AS year")
        .union(employees.selectExpr("year(unit_from)"))
        .union(allocations.selectExpr("year(from_date)"))
        .distinct()
    )
    ranges = years.selectExpr(
        "make_date(year, 1, 1) AS first_date", "make_date(year, 12, 31) AS last_date"
    )
    return explode_dates(ranges).select("date")


def build_business_calendar(dates: DataFrame) -> DataFrame:
    """Filter ``dates`` to weekdays and add the calendar columns and ``weekday`` (0 for Monday)."""
    weekday = F.weekday("date").alias("weekday")
    return dates.filter(is_weekday("date")).select("date", *calendar_columns(), weekday)
