"""Bench analytics: idle employees, idle durations and upcoming roll-offs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewload.analytics.trends import lead_period
from crewload.functions.dates import next_weekday, weekday_count
from crewload.operators import demand
from crewload.operators.calendar import Calendar
from crewload.operators.staffing import Staffing
from crewload.operators.supply import with_profile
from crewload.operators.utilization import compute_weekly_totals, compute_workload
from crewload.schema import IDLE


def get_idle_spells(staffing: Staffing) -> DataFrame:
    """Return each run of consecutive idle periods, with the status that followed it, if any."""
    periods = staffing.calendar.periods
    idle_row_number = F.row_number().over(Window.partitionBy("acc").orderBy("period"))
    return (
        compute_weekly_totals(staffing)
        .withColumn("next_status", lead_period("status"))
        .filter(F.col("status") == IDLE)
        .withColumn("spell", F.col("period") - idle_row_number)
        .groupBy("acc", "spell")
        .agg(
            periods.first_date(F.min("period")).alias("start_date"),
            periods.last_date(F.max("period")).alias("end_date"),
            F.count("*").alias("periods"),
            F.sum("working_days").alias("working_days"),
            F.max_by("next_status", "period").alias("next_status"),
        )
        .drop("spell")
    )


def estimate_idle_spell_survival(staffing: Staffing) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of idle spell length per job title.

    A spell that ends in an absence or at the end of the calendar is right-censored.
    """
    title_window = Window.partitionBy("job_title")
    survival = F.product(F.expr("1 - ended / at_risk")).over(
        title_window.orderBy("periods")
    )
    return (
        with_profile(get_idle_spells(staffing), staffing.employees, "job_title")
        .groupBy("job_title", "periods")
        .agg(F.count("*").alias("spells"), F.count("next_status").alias("ended"))
        .withColumn(
            "at_risk", F.sum("spells").over(title_window.orderBy(F.desc("periods")))
        )
        .select("job_title", "periods", "at_risk", "ended", survival.alias("survival"))
    )


def compute_bench_aging(staffing: Staffing, week: Calendar) -> DataFrame:
    """Return the last project and the last and next booked dates of employees idle in ``week``."""
    start = f"DATE '{week.first_date}'"
    end = f"DATE '{week.last_date}'"
    days_ago = f"greatest(datediff({start}, to_date), 1) AS days_ago"
    nearest_bookings = (
        demand.filter_valid_bookings(staffing.allocations.filter("hours_per_day > 0"))
        .groupBy(F.col("username").alias("acc"))
        .agg(
            F.expr(
                f"min(struct({days_ago}, alloc_row_id, project)) FILTER (WHERE from_date < {start})"
            ).alias("latest"),
            F.expr(
                f"min(greatest(from_date, {end} + 1)) FILTER (WHERE to_date > {end})"
            ).alias("next_booked_date"),
        )
    )
    idle_employees = compute_weekly_totals(staffing.during(week)).filter(
        F.col("status") == IDLE
    )
    return idle_employees.join(nearest_bookings, "acc", "left").selectExpr(
        "acc",
        f"date_sub({start}, latest.days_ago) AS last_booked_date",
        "latest.project AS last_project",
        "latest.days_ago AS bench_days",
        "next_booked_date",
    )


def find_upcoming_rolloffs(
    staffing: Staffing, week: Calendar, horizon_weeks: int = 4
) -> DataFrame:
    """Find employees booked in ``week`` with an unbooked workday in the next ``horizon_weeks``."""
    horizon_start = next_weekday(F.lit(week.last_date + timedelta(days=1)))
    horizon_end = F.lit(week.last_date + timedelta(weeks=horizon_weeks))
    lookahead = week.between(
        week.first_date, max(week.last_date, staffing.calendar.last_date)
    )
    free_from = F.greatest("first_date", horizon_start)
    free_days = weekday_count(free_from, F.least("last_date", horizon_end))
    is_free = (F.col("ticks") <= 0) & (F.col("free_days") > 0)
    busy_from = F.when(F.col("ticks") > 0, F.col("first_date"))
    return (
        compute_workload(staffing.during(lookahead))
        .withColumn("free_days", free_days)
        .withColumn(
            "first_free_date",
            F.min(F.when(is_free, free_from)).over(Window.partitionBy("acc")),
        )
        .groupBy("acc", "first_free_date")
        .agg(
            F.sum(F.when(is_free, F.col("free_days"))).alias("free_days"),
            F.min(F.when(busy_from > F.col("first_free_date"), busy_from)).alias(
                "next_busy_date"
            ),
            F.min(busy_from).alias("first_busy_date"),
        )
        .filter(
            f"first_free_date IS NOT NULL AND first_busy_date <= DATE '{week.last_date}'"
        )
        .drop("first_busy_date")
    )


def compute_time_to_first_booking(staffing: Staffing) -> DataFrame:
    """Summarize the working days until new joiners' first booked hours, by month of joining."""
    calendar = staffing.calendar
    calendar.require_one_year()
    joiners = (
        staffing.employees.filter("acc IS NOT NULL")
        .groupBy("acc")
        .agg(F.expr("IF(count(unit_from) = count(*), min(unit_from), NULL) AS joined"))
        .filter(F.col("joined").between(calendar.first_date, calendar.last_date))
    )
    placed_on = F.expr("min(IF(ticks > 0, first_date, NULL))").over(
        Window.partitionBy("acc")
    )
    wait_days = F.when(F.expr("first_date < placed_on"), weekday_count()).otherwise(0)
    wait_times = (
        compute_workload(staffing)
        .withColumn("placed_on", placed_on)
        .filter("placed_on IS NOT NULL")
        .groupBy("acc")
        .agg(F.sum(wait_days).alias("wait"))
    )
    return (
        joiners.join(wait_times, "acc", "left")
        .groupBy(F.month("joined").alias("join_month"))
        .agg(
            F.count("*").alias("joiners"),
            F.count("wait").alias("placed"),
            F.avg("wait").alias("mean_wait_days"),
            F.max("wait").alias("max_wait_days"),
        )
    )
