"""Data quality checks for rows the report would reject, silently drop, distort or double-count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewload.operators.demand import filter_assigned
from crewload.operators.skew import find_hot_keys, salted_join
from crewload.operators.staffing import Staffing
from crewload.schema import InputError

# A leave or booking that is missing either date has no usable range. Both issues are fatal.
UNDATED_LEAVE = "off_type IS NOT NULL AND (off_from IS NULL OR off_to IS NULL)"
UNDATED_BOOKING = "username IS NOT NULL AND (from_date IS NULL OR to_date IS NULL)"
FATAL_ISSUES = ("leave_date_missing", "booking_date_missing")

EMPLOYEE_ISSUES = {
    "no_account": "acc IS NULL",
    "inverted_tenure": "unit_from > unit_to",
    "leave_date_missing": UNDATED_LEAVE,
    "inverted_leave": "off_type IS NOT NULL AND off_from > off_to",
    "leave_type_missing": "off_type IS NULL AND coalesce(off_from, off_to) IS NOT NULL",
}
ALLOCATION_ISSUES = {
    "unassigned": "username IS NULL",
    "booking_date_missing": UNDATED_BOOKING,
    "inverted_booking": "username IS NOT NULL AND from_date > to_date",
    "hours_missing": "username IS NOT NULL AND hours_per_day IS NULL",
    "hours_out_of_range": "username IS NOT NULL AND hours_per_day NOT BETWEEN 0 AND 24",
    "unknown_account": "_unknown",
}

# Bookings that match on these columns are duplicates.
BOOKING_DEDUP_KEY = ("username", "project", "from_date", "to_date", "hours_per_day")


def find_unknown_usernames(employees: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the booked usernames with no matching account, and their ``bookings`` count."""
    booking_counts = (
        filter_assigned(allocations)
        .groupBy("username")
        .agg(F.count("*").alias("bookings"))
    )
    return booking_counts.join(
        employees.selectExpr("acc AS username").distinct(), "username", "left_anti"
    )


def _evaluate_rules(
    df: DataFrame, source: str, id_column: str, rules: dict[str, str]
) -> DataFrame:
    issue_exprs = ", ".join(
        f"IF({condition}, '{issue}', NULL)" for issue, condition in rules.items()
    )
    return df.selectExpr(
        f"'{source}' AS source",
        f"{id_column} AS row_id",
        f"explode(array({issue_exprs})) AS issue",
    ).filter("issue IS NOT NULL")


def find_input_issues(employees: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return one row per input row and failed validation rule."""
    unknown_usernames = find_unknown_usernames(employees, allocations).selectExpr(
        "username", "true AS _unknown"
    )
    flagged = salted_join(
        allocations,
        unknown_usernames,
        ["username"],
        "left",
        find_hot_keys(allocations, ["username"]),
    )
    return (
        _evaluate_rules(employees, "employees", "emp_row_id", EMPLOYEE_ISSUES)
        .unionByName(
            _evaluate_rules(flagged, "allocations", "alloc_row_id", ALLOCATION_ISSUES)
        )
        .withColumn("fatal", F.col("issue").isin(*FATAL_ISSUES))
    )


def filter_undated_rows(staffing: Staffing) -> dict[str, DataFrame]:
    """Return the rows with a fatal issue, keyed by table name."""
    return {
        "employees": staffing.employees.filter(UNDATED_LEAVE),
        "allocations": staffing.allocations.filter(UNDATED_BOOKING),
    }


def filter_dated_rows(staffing: Staffing) -> dict[str, DataFrame]:
    """Return the rows without a fatal issue, keyed by table name."""
    return {
        "employees": staffing.employees.filter(f"NOT ({UNDATED_LEAVE})"),
        "allocations": staffing.allocations.filter(f"NOT ({UNDATED_BOOKING})"),
    }


def require_dates(staffing: Staffing) -> None:
    """Raise :class:`InputError`, identifying the row, if a leave or booking is missing a date."""
    undated_rows = filter_undated_rows(staffing)
    _raise_on_undated_row(
        undated_rows["employees"], staffing.employee_order, "the leave"
    )
    _raise_on_undated_row(
        undated_rows["allocations"], staffing.allocation_order, "the booking"
    )


def _raise_on_undated_row(
    df: DataFrame, order_by: Sequence[str], record_label: str
) -> None:
    first_row = df.select(*order_by).orderBy(*order_by).first()
    if first_row is not None:
        position = ", ".join(
            f"{name} {value}" for name, value in first_row.asDict().items()
        )
        raise InputError(f"{record_label} with {position} lacks a date")


def find_duplicate_bookings(allocations: DataFrame) -> DataFrame:
    """Return each booking that duplicates an earlier one, with the ID of the retained row."""
    bookings = filter_assigned(allocations).select("alloc_row_id", *BOOKING_DEDUP_KEY)
    duplicate_groups = (
        bookings.groupBy(*BOOKING_DEDUP_KEY)
        .agg(F.min("alloc_row_id").alias("kept_row_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        salted_join(
            bookings,
            duplicate_groups,
            BOOKING_DEDUP_KEY,
            hot=find_hot_keys(bookings, BOOKING_DEDUP_KEY),
        )
        .filter("alloc_row_id != kept_row_id")
        .select("alloc_row_id", "username", "kept_row_id", "copies")
    )
