"""Repair the booking table and produce an audit log of every changed row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewload.functions.dates import weekday_count
from crewload.functions.hours import to_hours
from crewload.operators import demand, validation
from crewload.operators.ranges import intersect
from crewload.operators.skew import broadcast_if_small, find_hot_keys, salted_join
from crewload.operators.spelling import suggest_accounts
from crewload.operators.staffing import Staffing
from crewload.operators.utilization import compute_workload
from crewload.session import materialize

QUARANTINED = "quarantined"
CORRECTED = "corrected"
DUPLICATE = "duplicate"


def find_repairs(staffing: Staffing) -> DataFrame:
    """Return the final ``action``, ``corrected_username`` and ``kept_row_id`` per row to repair.

    Assigned rows with a missing date are quarantined. In the others, an unknown username is
    corrected if exactly one account is a single typo away. Rows are then deduplicated, keeping the
    earliest.
    """
    dated = demand.filter_assigned(
        validation.filter_dated_rows(staffing)["allocations"]
    )
    bookings = dated.select("alloc_row_id", *validation.BOOKING_DEDUP_KEY)
    unique_matches = suggest_accounts(staffing.employees, bookings).filter(
        "candidates = 1"
    )
    corrections = unique_matches.selectExpr(
        "username", "suggested_acc AS corrected_username"
    )
    hot_keys = find_hot_keys(bookings, ["username"])
    with_corrections = materialize(
        salted_join(bookings, corrections, ["username"], "left", hot_keys), "respelt"
    )
    corrected = with_corrections.withColumn(
        "username", F.coalesce("corrected_username", "username")
    )
    duplicates = validation.find_duplicate_bookings(corrected).select(
        "alloc_row_id", "kept_row_id"
    )
    changed = (
        with_corrections.filter("corrected_username IS NOT NULL")
        .select("alloc_row_id", "corrected_username")
        .join(duplicates, "alloc_row_id", "full")
        .withColumn(
            "action", F.when(F.isnull("kept_row_id"), CORRECTED).otherwise(DUPLICATE)
        )
    )
    undated = validation.filter_undated_rows(staffing)["allocations"]
    quarantined = undated.select("alloc_row_id", F.lit(QUARANTINED).alias("action"))
    return quarantined.unionByName(changed, allowMissingColumns=True)


def with_original_rows(repairs: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add the full source row to the materialized ``repairs`` as an ``original`` struct."""
    ids = broadcast_if_small(repairs.select("alloc_row_id"))
    originals = allocations.select("alloc_row_id", F.struct("*").alias("original"))
    return repairs.join(
        originals.join(ids, "alloc_row_id", "left_semi"), "alloc_row_id"
    )


def _get_corrected_rows(audit_log: DataFrame) -> DataFrame:
    row = F.col("original").withField("username", F.col("corrected_username"))
    return (
        audit_log.filter(F.col("action") == CORRECTED)
        .select(row.alias("row"))
        .select("row.*")
    )


def replace_logged_rows(
    allocations: DataFrame, audit_log: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Replace the bookings listed in the materialized ``audit_log`` with ``new_rows``."""
    ids = broadcast_if_small(audit_log.select("alloc_row_id"))
    return allocations.join(ids, "alloc_row_id", "left_anti").unionByName(new_rows)


def apply_repairs(allocations: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Apply materialized repairs from :func:`with_original_rows`, keeping all booking columns."""
    return replace_logged_rows(allocations, audit_log, _get_corrected_rows(audit_log))


def with_hours_change(
    staffing: Staffing, audit_log: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Add ``hours_change``: each row's counted hours in ``new_rows`` minus those in ``original``."""
    old_rows = audit_log.select("original.*")
    signed_ranges = (
        demand.get_booked_ranges(rows, staffing.calendar, "alloc_row_id").withColumn(
            "ticks", sign * F.col("ticks")
        )
        for sign, rows in ((-1, old_rows), (1, new_rows))
    )
    working_segments = compute_workload(staffing.with_bookings("false")).drop("ticks")
    deltas = (
        intersect(DataFrame.union(*signed_ranges), working_segments, ["acc"])
        .groupBy("alloc_row_id")
        .agg(F.sum(F.col("ticks") * F.col("tenures") * weekday_count()).alias("ticks"))
    )
    hours_change = to_hours(F.coalesce("ticks", F.lit(0))).alias("hours_change")
    return audit_log.join(deltas, "alloc_row_id", "left").select(
        *audit_log.columns, hours_change
    )


def compute_hours_changes(staffing: Staffing, audit_log: DataFrame) -> DataFrame:
    """Return each repair with its net change in counted hours (after minus before)."""
    return with_hours_change(
        staffing, audit_log, _get_corrected_rows(audit_log)
    ).select(
        "alloc_row_id",
        "action",
        "original.username",
        "corrected_username",
        "kept_row_id",
        "hours_change",
    )
