"""Container for the inputs shared by most operators."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.operators.ranges import RANGE_COLUMNS
from crewload.operators.skew import find_hot_keys, salted_join


@dataclass(frozen=True)
class Staffing:
    """The employee and allocation tables, with their reporting calendar.

    ``scope`` lists additional join key columns present in both tables, such as the unit that
    submitted a sheet; the weekly report is then computed per scope. ``employee_order`` and
    ``allocation_order`` are the sort columns that determine an account's first row.
    """

    employees: DataFrame
    allocations: DataFrame
    calendar: Calendar = YEAR_2023
    scope: tuple[str, ...] = ()
    employee_order: tuple[str, ...] = ("emp_row_id",)
    allocation_order: tuple[str, ...] = ("alloc_row_id",)

    @property
    def account(self) -> tuple[str, ...]:
        """The key columns that identify a person."""
        return (*self.scope, "acc")

    def during(self, calendar: Calendar) -> "Staffing":
        """Return a copy that uses the given calendar."""
        return replace(self, calendar=calendar)

    def in_week(self, month: int, week: int, year: int | None = None) -> "Staffing":
        """Restrict the calendar to one period, so that other weeks are never computed."""
        return self.during(self.calendar.week(month, week, year))

    def with_bookings(self, condition: str) -> "Staffing":
        """Return a copy with the allocations filtered by a SQL condition."""
        return replace(self, allocations=self.allocations.filter(condition))

    def hot_accounts(self) -> list[int]:
        """Return the hashes of the hot accounts across both tables; see :func:`find_hot_keys`."""
        accounts = self.employees.select("acc").union(
            self.allocations.select("username")
        )
        return find_hot_keys(accounts, ["acc"])

    def within(
        self, date_ranges: DataFrame, hot: Sequence[int] = (), count: int = 0
    ) -> "Staffing":
        """Clip tenures and filter bookings to ``date_ranges``, which has one range per ``acc``.

        If that table is large, pass the ``count`` of bookings so the join gets enough partitions.
        """
        bound_columns = ("window_from", "window_to")
        clipped_tenure = {
            "unit_from": F.greatest("unit_from", "window_from"),
            "unit_to": F.least("unit_to", "window_to"),
        }
        bounds = date_ranges.select("acc", *RANGE_COLUMNS)
        employees = salted_join(
            self.employees, bounds.toDF("acc", *bound_columns), ["acc"], hot=hot
        )
        # A salted join blocks predicate pushdown, so apply the date filter before joining.
        in_calendar = self.allocations.filter(
            self.calendar.overlaps("from_date", "to_date")
        )
        username_bounds = bounds.toDF("username", *bound_columns)
        bookings = salted_join(
            in_calendar, username_bounds, ["username"], hot=hot, count=count
        )
        overlapping = bookings.filter(
            "from_date <= window_to AND to_date >= window_from"
        )
        return replace(
            self,
            employees=employees.withColumns(clipped_tenure).drop(*bound_columns),
            allocations=overlapping.drop(*bound_columns),
        )
