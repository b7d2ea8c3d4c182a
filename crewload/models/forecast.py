"""Exponential smoothing forecast of booked hours per job title.

Periods have one to five weekdays, so the smoothed level is measured in hours per weekday.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewload.functions.hours import to_hours
from crewload.operators.calendar import Span
from crewload.operators.staffing import Staffing
from crewload.operators.supply import with_profile
from crewload.operators.utilization import compute_weekly_totals

# Integer weights keep the weighted sum exact, and therefore independent of row order.
_FULL_WEIGHT = 1_000_000


def forecast_title_hours(
    staffing: Staffing, predict_from: date, half_life_days: int = 28
) -> DataFrame:
    """Return forecast and actual hours from ``predict_from`` on, for each title seen before it."""
    periods = staffing.calendar.periods
    cutoff_period = periods.count_before(predict_from)

    def decay_weight(period: Span) -> int:
        age_days = (predict_from - period.last_date).days
        return (
            round(_FULL_WEIGHT * 0.5 ** (age_days / half_life_days))
            if age_days > 0
            else 0
        )

    weighted_days = sum(decay_weight(period) * period.days for period in periods)
    weighted_ticks = F.sum(
        F.col("ticks").cast("decimal(20)") * periods.value(decay_weight)
    )
    return (
        with_profile(compute_weekly_totals(staffing), staffing.employees, "job_title")
        .groupBy("job_title", "period")
        .agg(F.sum("ticks").alias("ticks"))
        .groupBy("job_title")
        .agg(
            F.try_divide(weighted_ticks.cast("double"), F.lit(weighted_days)).alias(
                "daily"
            ),
            F.min("period").alias("first_period"),
            F.expr(
                "map_from_entries(collect_list(struct(period, ticks))) AS ticks_by_period"
            ),
        )
        .filter(F.col("first_period") < cutoff_period)
        .select(
            "job_title", "daily", "ticks_by_period", periods.each(start=cutoff_period)
        )
        .select(
            "job_title",
            *periods.labels(),
            to_hours(F.greatest("daily", F.lit(0.0)) * periods.length()).alias(
                "forecast_hours"
            ),
            to_hours(F.expr("coalesce(ticks_by_period[period], 0)")).alias(
                "actual_hours"
            ),
        )
    )
