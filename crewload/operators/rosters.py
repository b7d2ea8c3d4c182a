"""Reports by allocation status: detail lists per booking day and rosters with one row per person.

The three schemas differ intentionally. Allocated rows have booking and directory columns,
partially allocated rows have only booking columns, and idle rows have only directory columns.
A booking is listed if it covers any date in the period, even one on which the person is on leave.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewload.functions.dates import calendar_columns
from crewload.operators import demand, headcounts
from crewload.operators.ranges import explode_dates
from crewload.operators.skew import first_per_key, find_hot_keys, salted_join
from crewload.operators.staffing import Staffing
from crewload.operators.supply import DIRECTORY_COLUMNS
from crewload.operators.utilization import compute_weekly_totals
from crewload.schema import IDLE, NOT_FULL, STATUSES, SUMMARY


def _pack_bookings(staffing: Staffing) -> DataFrame:
    allocations = demand.prefix_conflicting_columns(
        staffing.allocations, staffing.employee_order
    )
    return demand.pack_bookings(allocations, staffing.calendar, *staffing.scope)


def _get_directory_entries(staffing: Staffing) -> DataFrame:
    entry = F.struct(*staffing.employee_order, *DIRECTORY_COLUMNS).alias("entry")
    return staffing.employees.filter("acc IS NOT NULL").select(*staffing.account, entry)


def _get_roster_columns(status: str) -> list:
    if status not in STATUSES:
        raise ValueError(f"status must be one of {STATUSES}, not {status!r}")
    booking_columns = (
        [] if status == IDLE else ["booking.*", "date", *calendar_columns()]
    )
    entry_columns = [] if status == NOT_FULL else ["entry.*"]
    return booking_columns + entry_columns


def build_status_detail(staffing: Staffing, status: str) -> DataFrame:
    """Return every booking day and directory entry for accounts with ``status`` in a period."""
    account_keys = staffing.account
    entries = _get_directory_entries(staffing)
    detail = (
        compute_weekly_totals(staffing)
        .filter(F.col("status") == status)
        .select(*account_keys, "period")
    )
    if status != NOT_FULL:
        detail = salted_join(
            entries, detail, account_keys, hot=find_hot_keys(entries, account_keys)
        )
    if status != IDLE:
        bookings = staffing.calendar.periods.split(_pack_bookings(staffing))
        join_keys = [*account_keys, "period"]
        detail = explode_dates(
            salted_join(
                bookings, detail, join_keys, hot=find_hot_keys(bookings, join_keys)
            )
        )
    return detail.select(*staffing.scope, *_get_roster_columns(status))


def get_account_statuses(staffing: Staffing) -> DataFrame:
    """Return ``status`` and first ``entry`` per account and period; sufficient for idle rosters."""
    first_entries = first_per_key(
        _get_directory_entries(staffing),
        staffing.account,
        [f"entry.{name}" for name in staffing.employee_order],
    )
    weekly_statuses = compute_weekly_totals(staffing).select(
        *staffing.account, "period", "status"
    )
    return weekly_statuses.join(first_entries, list(staffing.account), "left")


def _get_candidate_bookings(staffing: Staffing, sort_key: Column) -> DataFrame:
    """Return bookings, pruning hot accounts to the bookings that rank first in some period."""
    account_keys = staffing.account
    bookings = _pack_bookings(staffing).filter(sort_key.isNotNull())
    hot_keys = find_hot_keys(bookings, account_keys)
    if not hot_keys:
        return bookings
    is_hot = F.xxhash64(*account_keys).isin(hot_keys)
    hot_bookings = bookings.filter(is_hot).withColumn("position", sort_key)
    by_period = staffing.calendar.periods.split(hot_bookings).groupBy(
        *account_keys, "period"
    )
    min_positions = F.broadcast(by_period.agg(F.min("position").alias("position")))
    first_bookings = hot_bookings.join(
        min_positions, [*account_keys, "position"], "left_semi"
    ).drop("position")
    return bookings.filter(~is_hot).unionByName(first_bookings)


def build_placements(staffing: Staffing) -> DataFrame:
    """Add each period's first ``booking`` and its first ``date`` to :func:`get_account_statuses`.

    The join reuses the account partitioning of the weekly rows, so they are not reshuffled and each
    booking is shuffled once rather than once per period.
    """
    periods = staffing.calendar.periods
    period_keys = [*staffing.account, "period"]
    order_columns = [F.col(f"booking.{name}") for name in staffing.allocation_order]
    # Avoid a struct where possible: min() needs a sort for a struct but not for a number.
    sort_key = order_columns[0] if len(order_columns) == 1 else F.struct(*order_columns)
    key_aliases = {name: f"booked_{name}" for name in staffing.account}
    bookings = _get_candidate_bookings(staffing, sort_key).withColumnsRenamed(
        key_aliases
    )
    same_account = [F.col(name) == F.col(alias) for name, alias in key_aliases.items()]
    overlaps_period = F.expr("first_date <= closes AND opens <= last_date")
    return (
        get_account_statuses(staffing)
        .withColumns({"opens": periods.first_date(), "closes": periods.last_date()})
        .join(bookings, [*same_account, overlaps_period], "left")
        .withColumn(
            "place", F.rank().over(Window.partitionBy(*period_keys).orderBy(sort_key))
        )
        .filter("place = 1")
        .withColumn("date", F.greatest("first_date", "opens"))
        .select(*period_keys, "status", "entry", "booking", "date")
    )


def build_roster(placements: DataFrame, status: str, *extra_columns: str) -> DataFrame:
    """Select the ``status`` roster from :func:`build_placements`, with ``extra_columns`` first."""
    return placements.filter(F.col("status") == status).select(
        *extra_columns, *_get_roster_columns(status)
    )


def build_period_roster(
    placements: DataFrame, status: str, staffing: Staffing
) -> DataFrame:
    """Like :func:`build_roster`, but add period labels to idle rows, which have no date."""
    labels = staffing.calendar.periods.labels() if status == IDLE else []
    return placements.filter(F.col("status") == status).select(
        *_get_roster_columns(status), *labels
    )


def summarize_placements(placements: DataFrame, staffing: Staffing) -> DataFrame:
    """Summarize the output of :func:`build_placements`; headcounts match the roster row counts."""
    counts = headcounts.count_by_status(placements, *staffing.scope)
    return headcounts.summarize(counts, staffing.calendar, *staffing.scope)


def build_report_sheets(
    placements: DataFrame, staffing: Staffing
) -> dict[str, DataFrame]:
    """Return the four report sheets, keyed by name and in report order."""
    return {
        SUMMARY: summarize_placements(placements, staffing),
        **{
            status: build_roster(placements, status, *staffing.scope)
            for status in STATUSES
        },
    }


def account_column(status: str) -> str:
    """Return the name of the account column in the roster for ``status``."""
    return "username" if status == NOT_FULL else "acc"


def sheet_sort_key(sheet: str) -> Column:
    """Return a string sort key that orders the summary by type and rosters by account."""
    if sheet == SUMMARY:
        return headcounts.summary_sort_key().cast("string")
    return F.col(account_column(sheet))


def stack_sheets(sheets: dict[str, DataFrame], *columns: str) -> DataFrame:
    """Union all ``sheets`` into one DataFrame with ``sheet``, ``label`` and the given ``columns``.

    The label is a summary row's type or a roster row's account. Missing columns are null.
    """
    combined = None
    for name, df in sheets.items():
        label_col = "type" if name == SUMMARY else account_column(name)
        projected = df.select(
            F.lit(name).alias("sheet"),
            F.col(label_col).alias("label"),
            *(column for column in columns if column in df.columns),
        )
        combined = (
            projected
            if combined is None
            else combined.unionByName(projected, allowMissingColumns=True)
        )
    return combined.select("sheet", "label", *columns)
