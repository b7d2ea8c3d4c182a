"""Rollups and period-over-period trends of weekly utilization.

Windows are partitioned by account, so partition size is bounded by the number of calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewload.functions.hours import TICKS_PER_HOUR, effort, allocation_status, to_hours
from crewload.operators.staffing import Staffing
from crewload.operators.supply import with_profile
from crewload.operators.utilization import utilization_columns, compute_weekly_totals
from crewload.schema import ALLOCATED, IDLE, NOT_FULL

ABSENT = "Absent"


def lag_period(value: Column | str) -> Column:
    """Return ``value`` from the account's previous period, or null if that period has no row."""
    return _get_adjacent_period_value(value, -1)


def lead_period(value: Column | str) -> Column:
    """Return ``value`` from the account's next period, or null if that period has no row."""
    return _get_adjacent_period_value(value, 1)


def _get_adjacent_period_value(value: Column | str, offset: int) -> Column:
    window = Window.partitionBy("acc").orderBy("period")
    is_adjacent = F.lead("period", offset).over(window) == F.col("period") + offset
    return F.when(is_adjacent, F.lead(value, offset).over(window))


def _count_periods_with_status(status: str) -> Column:
    return F.count_if(F.col("status") == status)


def build_status_grid(staffing: Staffing) -> DataFrame:
    """Build one row per account with each period's status initial, or ``-`` if absent."""
    statuses_expr = """aggregate(
        array_sort(collect_list(struct(period, left(status, 1) AS letter))),
        '', (line, week) -> rpad(line, week.period, '-') || week.letter)"""
    grid = (
        compute_weekly_totals(staffing)
        .groupBy("acc")
        .agg(
            F.rpad(F.expr(statuses_expr), len(staffing.calendar.periods), "-").alias(
                "statuses"
            ),
            _count_periods_with_status(ALLOCATED).alias("allocated_periods"),
            _count_periods_with_status(NOT_FULL).alias("not_full_periods"),
            _count_periods_with_status(IDLE).alias("idle_periods"),
        )
    )
    enriched = with_profile(grid, staffing.employees, "name", "branch")
    return enriched.select("acc", "name", "branch", *grid.columns[1:])


def _aggregate_monthly_totals(staffing: Staffing) -> DataFrame:
    year, month, _ = staffing.calendar.periods.labels()
    return (
        compute_weekly_totals(staffing)
        .groupBy("acc", year, month)
        .agg(
            F.sum("ticks").alias("ticks"),
            F.sum("working_days").alias("working_days"),
            F.count("*").alias("periods"),
            _count_periods_with_status(IDLE).alias("idle_periods"),
        )
    )


def compute_monthly_utilization(staffing: Staffing) -> DataFrame:
    """Compute each account's monthly effort and status from monthly sums, not weekly averages."""
    calendar = staffing.calendar
    return _aggregate_monthly_totals(staffing).select(
        "acc",
        "year",
        "month",
        *utilization_columns(calendar),
        allocation_status("ticks", "working_days", calendar.full_day).alias("status"),
        "idle_periods",
    )


def compute_utilization_cube(staffing: Staffing) -> DataFrame:
    """Compute monthly utilization by branch and title, by branch, by title and overall."""
    full_day = staffing.calendar.full_day
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("ticks", "working_days", "periods", "idle_periods")
    ]
    month_keys = ["year", "month"]
    dimensions = ["branch", "job_title"]
    # Pre-aggregate at the finest grain so the four grouping sets don't expand every account-month.
    pre_aggregated = (
        with_profile(
            _aggregate_monthly_totals(staffing), staffing.employees, *dimensions
        )
        .groupBy(*month_keys, *dimensions)
        .agg(F.count("*").alias("headcount"), *sum_exprs)
    )
    grouping_sets = [
        month_keys + keys for keys in (dimensions, ["branch"], ["job_title"], [])
    ]
    level = F.expr(
        "array('branch_title', 'branch', 'title', 'all')[grouping_id()] AS level"
    )
    return (
        pre_aggregated.groupingSets(grouping_sets, *month_keys, *dimensions)
        .agg(level, F.sum("headcount").alias("headcount"), *sum_exprs)
        .select(
            *month_keys,
            "level",
            *dimensions,
            "headcount",
            to_hours().alias("hours"),
            F.expr(f"working_days * {full_day} DIV {TICKS_PER_HOUR} AS capacity_hours"),
            effort("ticks", "working_days", full_day).alias("effort"),
            F.expr("idle_periods / periods AS idle_share"),
        )
    )


def compute_rolling_utilization(staffing: Staffing, periods: int = 4) -> DataFrame:
    """Compute current, previous-week and rolling effort, using a window of ``periods`` periods."""
    calendar = staffing.calendar
    window = Window.partitionBy("acc").orderBy("period").rangeBetween(1 - periods, 0)
    weekly_effort = effort("ticks", "working_days", calendar.full_day)
    rolling_effort = effort(
        F.sum("ticks").over(window),
        F.sum("working_days").over(window),
        calendar.full_day,
    )
    return compute_weekly_totals(staffing).select(
        "acc",
        *calendar.periods.labels(),
        weekly_effort.alias("effort"),
        lag_period(weekly_effort).alias("previous_effort"),
        F.count("*").over(window).alias("periods_present"),
        rolling_effort.alias("rolling_effort"),
    )


def count_status_transitions(staffing: Staffing) -> DataFrame:
    """Count accounts per status transition into each period, treating absence as a status."""
    periods = staffing.calendar.periods
    transitions_expr = f"""stack(2,
        period, coalesce(before, '{ABSENT}'), status,
        IF(after IS NULL, period + 1, NULL), status, '{ABSENT}'
    ) AS (period, from_status, to_status)"""
    return (
        compute_weekly_totals(staffing)
        .withColumns({"before": lag_period("status"), "after": lead_period("status")})
        .selectExpr(transitions_expr)
        .filter(F.col("period").between(1, len(periods) - 1))
        .groupBy("period", "from_status", "to_status")
        .agg(F.count("*").alias("accounts"))
        .select(*periods.labels(), "from_status", "to_status", "accounts")
    )


def compute_effort_quantiles(
    staffing: Staffing,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate effort percentiles per period, with relative rank error <= ``1 / accuracy``."""
    calendar = staffing.calendar
    quantiles = F.percentile_approx(
        effort("ticks", "working_days", calendar.full_day),
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    percentile_pairs = F.arrays_zip(F.lit(list(percentiles)), "efforts")
    return (
        compute_weekly_totals(staffing)
        .groupBy("period")
        .agg(F.count("*").alias("accounts"), quantiles.alias("efforts"))
        .select(
            "period",
            "accounts",
            F.inline(percentile_pairs).alias("percentile", "effort"),
        )
        .select(*calendar.periods.labels(), "percentile", "accounts", "effort")
    )
