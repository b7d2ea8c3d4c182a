"""Reconcile bookings against the signed work orders they were entered from.

An order's non-null values override the sheet, and its nulls are ignored. If a booking has several
orders, the latest non-null value of each field is used. Bookings without an order, and orders
without a booking, are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewload.operators.repairs import with_hours_change
from crewload.operators.staffing import Staffing

TERM_COLUMNS = ("from_date", "to_date", "hours_per_day")

_DAYS_PER_WEEK = 5


def _get_stated_terms(orders: DataFrame) -> DataFrame:
    """Return each booking's latest non-null terms. Each task shuffles one row per booking."""

    def last_non_null(column: str) -> Column:
        return F.max_by(
            column, F.when(F.isnotnull(column), F.col("work_order_id"))
        ).alias(column)

    return orders.groupBy("alloc_row_id").agg(
        F.max("work_order_id").alias("work_order_id"),
        F.struct(*map(last_non_null, TERM_COLUMNS)).alias("stated"),
    )


def _dates_swapped() -> Column:
    """Check whether the start and end dates were swapped. One order date is enough to detect it."""
    start_matches_end = F.col("stated.from_date") == F.col("to_date")
    end_matches_start = F.col("stated.to_date") == F.col("from_date")
    return (F.col("from_date") > F.col("to_date")) & F.least(
        start_matches_end, end_matches_start
    )


def _intended_terms() -> Column:
    fallbacks = {
        "from_date": F.when(_dates_swapped(), F.col("to_date")).otherwise(
            F.col("from_date")
        ),
        "to_date": F.when(_dates_swapped(), F.col("from_date")).otherwise(
            F.col("to_date")
        ),
        "hours_per_day": F.col("hours_per_day"),
    }
    return F.struct(
        *(
            F.coalesce(f"stated.{column}", fallbacks[column]).alias(column)
            for column in TERM_COLUMNS
        )
    )


def _matches_intended(column: str) -> Column:
    return F.col(column).eqNullSafe(F.col(f"intended.{column}"))


def _date_error() -> Column:
    start_matches = _matches_intended("from_date")
    end_matches = _matches_intended("to_date")
    return (
        F.when(start_matches & end_matches, None)
        .when(_dates_swapped(), "swapped")
        .when(
            (F.isnull("from_date") & ~start_matches)
            | (F.isnull("to_date") & ~end_matches),
            "left_blank",
        )
        .when(end_matches, "wrong_start")
        .when(start_matches, "wrong_end")
        .otherwise("other")
    )


def _hours_error() -> Column:
    entered = F.col("hours_per_day")
    intended = F.col("intended.hours_per_day")
    return (
        F.when(_matches_intended("hours_per_day"), None)
        .when(entered.isNull(), "left_blank")
        .when(entered == 0, "zero")
        .when(entered == -intended, "sign")
        .when(entered == _DAYS_PER_WEEK * intended, "weekly_total")
        .when((entered == 10 * intended) | (10 * entered == intended), "decimal_point")
        .otherwise("other")
    )


def compare_with_orders(allocations: DataFrame, orders: DataFrame) -> DataFrame:
    """Return a ``mistyped`` flag and the ``intended`` terms for each booking that has an order.

    ``date_error`` and ``hours_error`` classify the data entry error, or are null if there is none.
    ``work_order_id`` is the booking's latest order. Only IDs, dates and hours are shuffled.
    """
    return (
        allocations.select("alloc_row_id", *TERM_COLUMNS)
        .join(_get_stated_terms(orders), "alloc_row_id")
        .withColumn("intended", _intended_terms())
        .withColumns({"date_error": _date_error(), "hours_error": _hours_error()})
        .withColumn("mistyped", F.isnotnull("date_error") | F.isnotnull("hours_error"))
        .drop("stated", *TERM_COLUMNS)
    )


def apply_intended_terms(comparison_log: DataFrame) -> DataFrame:
    """Return each compared booking's ``original`` row, updated with its ``intended`` terms."""
    row = F.col("original")
    for column in TERM_COLUMNS:
        row = row.withField(column, F.col(f"intended.{column}"))
    return comparison_log.select(row.alias("row")).select("row.*")


def list_corrections(staffing: Staffing, comparison_log: DataFrame) -> DataFrame:
    """List each mistyped booking with its error types, intended terms and change in hours."""
    return with_hours_change(
        staffing, comparison_log, apply_intended_terms(comparison_log)
    ).select(
        "alloc_row_id",
        "work_order_id",
        "original.username",
        "date_error",
        "hours_error",
        "intended.from_date",
        "intended.to_date",
        F.col("intended.hours_per_day").cast("double").alias("hours_per_day"),
        "hours_change",
    )
