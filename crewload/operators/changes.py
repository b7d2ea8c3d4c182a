"""Apply employee and allocation change feeds with late, duplicate or out-of-order records.

For each row, the change with the latest ``changed_at`` is used, with ties broken by the highest
``change_id``. Taking a maximum is associative and idempotent, so the result does not depend on
arrival order, batching or redelivery.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewload.functions.hours import allocation_status, to_hours
from crewload.operators.calendar import Calendar
from crewload.operators.skew import (
    BlockedWindow,
    broadcast_if_small,
    last_per_key,
    repartition_for_join,
    estimate_num_partitions,
    semi_join,
    anti_join,
)
from crewload.operators.staffing import Staffing
from crewload.operators.utilization import compute_weekly_totals
from crewload.session import materialize

EDIT_ORDER = ("changed_at", "change_id")
IS_UPSERT = "op IS DISTINCT FROM 'delete'"

# The account and date range whose weekly totals a row can affect.
EMPLOYEE_AFFECTED_RANGE = (
    "struct(acc, DATE '0001-01-01' AS first_date, DATE '9999-12-31' AS last_date)"
)
BOOKING_AFFECTED_RANGE = (
    "struct(username AS acc, from_date AS first_date, to_date AS last_date)"
)


def get_latest_changes(changes: DataFrame, id_col: str) -> DataFrame:
    """Return the latest change for each row ID."""
    return last_per_key(changes, [id_col], EDIT_ORDER)


def get_changed_ids(changes: DataFrame, id_col: str) -> DataFrame:
    """Return the distinct row IDs in ``changes``."""
    return changes.select(id_col).distinct()


def _get_shared_columns(df: DataFrame, changes: DataFrame) -> list[str]:
    return [name for name in df.columns if name in changes.columns]


def apply_changes(df: DataFrame, changes: DataFrame, id_col: str) -> DataFrame:
    """Apply upserts and deletes. Columns missing from the feed are null on upserted rows."""
    upserts = get_latest_changes(changes, id_col).filter(IS_UPSERT)
    unchanged = anti_join(df, get_changed_ids(changes, id_col))
    return unchanged.unionByName(
        upserts.select(*_get_shared_columns(df, changes)), allowMissingColumns=True
    )


def apply_staffing_changes(
    staffing: Staffing, employee_changes: DataFrame, allocation_changes: DataFrame
) -> Staffing:
    """Apply the change feeds to the employee and allocation tables."""
    return replace(
        staffing,
        employees=apply_changes(staffing.employees, employee_changes, "emp_row_id"),
        allocations=apply_changes(
            staffing.allocations, allocation_changes, "alloc_row_id"
        ),
    )


def build_row_history(df: DataFrame, changes: DataFrame, id_col: str) -> DataFrame:
    """Build an SCD Type 2 history: every version of each row with its validity interval.

    Changes that leave the row's state the same are ignored. Any other change closes the current
    version, if there is one, and opens a new version unless it is a delete.
    """
    values = F.struct(
        *(name for name in _get_shared_columns(df, changes) if name != id_col)
    )
    change_states = changes.select(
        id_col, *EDIT_ORDER, F.when(F.expr(IS_UPSERT), values).alias("state")
    )
    states = last_per_key(
        change_states, [id_col, "changed_at"], ["change_id"]
    ).unionByName(df.select(id_col, values.alias("state")), allowMissingColumns=True)
    hour_bucket = F.expr("unix_date(CAST(changed_at AS DATE)) * 24L + hour(changed_at)")
    window = BlockedWindow([id_col], hour_bucket, ["changed_at"])
    effective_changes = (
        window.max_before(states, F.struct("changed_at", "state"), "previous")
        .filter("state IS DISTINCT FROM previous.state")
        .selectExpr(
            id_col, *EDIT_ORDER, "state", "previous.state IS NOT NULL AS closes"
        )
    )
    versioned = window.sum_before(
        effective_changes, F.expr("IF(state IS NULL, 0, 1)"), "opened"
    )
    opening_expr = "struct(change_id, changed_at, state)"
    return (
        versioned.selectExpr("*", "explode(array(true, false)) AS opens")
        .filter("IF(opens, state IS NOT NULL, closes)")
        .groupBy(id_col, F.expr("CAST(opened + IF(opens, 1, 0) AS INT) AS version"))
        .agg(
            F.expr(f"first({opening_expr}) FILTER (WHERE opens) AS opening"),
            F.expr("first(changed_at) FILTER (WHERE NOT opens) AS valid_to"),
        )
        .selectExpr(
            id_col,
            "version",
            "opening.change_id",
            "opening.changed_at AS valid_from",
            "valid_to",
            "opening.state.*",
        )
    )


def get_affected_windows(affected_ranges: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the smallest span of whole periods that covers the affected ranges of each ``acc``."""
    periods = calendar.periods
    return (
        calendar.clip(affected_ranges.filter("acc IS NOT NULL"))
        .groupBy("acc")
        .agg(
            periods.first_date(periods.ending_from(F.min("first_date"))).alias(
                "first_date"
            ),
            periods.last_date(periods.starting_by(F.max("last_date"))).alias(
                "last_date"
            ),
        )
        .filter("first_date <= last_date")
    )


def _get_affected_ranges(
    df: DataFrame, changes: DataFrame, id_col: str, range_expr: str
) -> DataFrame:
    original_rows = semi_join(df, get_changed_ids(changes, id_col))
    return original_rows.selectExpr(f"inline(array({range_expr}))").union(
        changes.selectExpr(f"inline(array({range_expr}))")
    )


def compute_restatements(
    staffing: Staffing, employee_changes: DataFrame, allocation_changes: DataFrame
) -> DataFrame:
    """Return old and new values for weekly rows the pending changes would insert, delete or update.

    Only the weeks that a change can affect are computed.
    """
    calendar = staffing.calendar
    employee_ranges = _get_affected_ranges(
        staffing.employees, employee_changes, "emp_row_id", EMPLOYEE_AFFECTED_RANGE
    )
    booking_ranges = _get_affected_ranges(
        staffing.allocations, allocation_changes, "alloc_row_id", BOOKING_AFFECTED_RANGE
    )
    windows = materialize(
        get_affected_windows(employee_ranges.union(booking_ranges), calendar), "touched"
    )
    num_accounts = windows.count()
    affected = broadcast_if_small(windows, num_accounts)
    max_weekly_rows = num_accounts * len(calendar.periods)
    num_shuffle_rows = (
        staffing.allocations.count()
        if estimate_num_partitions(max_weekly_rows) > 1
        else 0
    )
    updated = apply_staffing_changes(staffing, employee_changes, allocation_changes)
    hot_accounts = staffing.hot_accounts()
    old_totals, new_totals = (
        compute_weekly_totals(
            snapshot.within(affected, hot_accounts, num_shuffle_rows)
        ).selectExpr("acc", "period", f"struct(ticks, working_days) AS {name}")
        for name, snapshot in (("old", staffing), ("new", updated))
    )
    sides = ("old", "new")
    join_keys = ["acc", "period"]
    return (
        repartition_for_join(old_totals, max_weekly_rows, *join_keys)
        .join(new_totals, join_keys, "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            "acc",
            *calendar.periods.labels(),
            *(to_hours(f"{side}.ticks").alias(f"{side}_hours") for side in sides),
            *(
                F.col(f"{side}.working_days").alias(f"{side}_working_days")
                for side in sides
            ),
            *(
                F.when(
                    F.col(side).isNotNull(),
                    allocation_status(
                        f"{side}.ticks", f"{side}.working_days", calendar.full_day
                    ),
                ).alias(f"{side}_status")
                for side in sides
            ),
        )
    )


def _get_point_in_time_versions(
    df: DataFrame, changes: DataFrame, id_col: str, calendar: Calendar
) -> DataFrame:
    """Return each row version with the date range of periods that began while it was current."""
    periods = calendar.periods
    received_date = F.col("received_at").cast("date")
    first_visible_period = (
        F.when(received_date < F.lit(calendar.first_date), 0)
        .otherwise(periods.starting_by(received_date) + 1)
        .alias("since")
    )
    received = changes.select("*", first_visible_period).filter(
        F.col("since") < len(periods)
    )
    # Deduplicating to one change per row ID and period bounds the window partition size.
    period_window = Window.partitionBy(id_col).orderBy("since")
    latest_upserts = (
        last_per_key(received, [id_col, "since"], EDIT_ORDER)
        .withColumn("best", F.max(F.struct(*EDIT_ORDER)).over(period_window))
        .filter(F.struct(*EDIT_ORDER) == F.col("best"))
        .withColumn("until", F.lead("since").over(period_window))
        .filter(IS_UPSERT)
    )
    superseded = received.groupBy(id_col).agg(F.min("since").alias("until"))
    columns = _get_shared_columns(df, changes)
    num_rows = df.count()
    base_rows, superseded = (
        repartition_for_join(side, num_rows, id_col) for side in (df, superseded)
    )
    originals = base_rows.select(*columns, F.lit(0).alias("since")).join(
        superseded, id_col, "left"
    )
    return (
        originals.unionByName(latest_upserts.select(*originals.columns))
        .fillna({"until": len(periods)})
        .filter("since < until")
        .select(
            *columns,
            periods.first_date("since").alias("known_from"),
            periods.last_date(F.col("until") - 1).alias("known_to"),
        )
    )


def build_point_in_time_staffing(
    staffing: Staffing, employee_changes: DataFrame, allocation_changes: DataFrame
) -> Staffing:
    """Build one pair of staffing tables with the data as known at the start of each period.

    Each row version is clipped to the periods in which it was the latest known version, so the
    standard operators compute all periods in one pass instead of needing a snapshot per period.
    """
    calendar = staffing.calendar

    def clip_to_known_range(start_col: str, end_col: str) -> dict:
        return {
            start_col: F.greatest(start_col, "known_from"),
            end_col: F.least(end_col, "known_to"),
        }

    employees = _get_point_in_time_versions(
        staffing.employees, employee_changes, "emp_row_id", calendar
    )
    bookings = _get_point_in_time_versions(
        staffing.allocations, allocation_changes, "alloc_row_id", calendar
    )
    return replace(
        staffing,
        employees=employees.withColumns(
            {
                "off_type": F.expr("IF(off_from <= off_to, off_type, NULL)"),
                **clip_to_known_range("unit_from", "unit_to"),
                **clip_to_known_range("off_from", "off_to"),
            }
        ),
        allocations=bookings.filter("from_date <= to_date").withColumns(
            clip_to_known_range("from_date", "to_date")
        ),
    )
