"""Streaming jobs that consume new bookings. Late-arriving bookings are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewload.functions.dates import is_weekday
from crewload.functions.hours import allocation_status, to_hours
from crewload.operators import ranges
from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.operators.demand import get_booked_ranges
from crewload.operators.staffing import Staffing
from crewload.operators.utilization import (
    WORKLOAD_COLUMNS,
    format_weekly_totals,
    weekly_totals_from_deltas,
    compute_workload_deltas,
)
from crewload.operators.validation import UNDATED_BOOKING
from crewload.schema import ALLOCATIONS
from crewload.session import cached
from crewload.sources.ledger import (
    SEED_VERSION,
    DELTA_KEY,
    DELTAS_SCHEMA,
    WEEK_KEY,
    WEEK_TOTALS_SCHEMA,
)
from crewload.sources.versioned import AdditiveTable, VersionedTable
from crewload.streaming.feeds import start_versioned_stream

_OVERBOOKED_DAYS_SCHEMA = "username string, date date, hours double, bookings bigint"
_LOAD_COLUMNS = ("ticks", "bookings")
_LOAD_DELTAS_SCHEMA = "acc string, first_date date, ticks bigint, bookings bigint"
_BUCKETS_PER_WEEK = 4


class LiveUtilization:
    """Incrementally updates weekly utilization for a fixed set of employees.

    All employees are seeded as idle. Hours are additive, so each micro-batch writes only its own
    weekly hours. It reads attendance for its own accounts, but no earlier bookings or totals.
    """

    def __init__(
        self, spark: SparkSession, output: str, calendar: Calendar = YEAR_2023
    ):
        self.spark = spark
        self.output = output
        self.calendar = calendar
        self.weeks = AdditiveTable(
            spark, f"{output}/weekly", WEEK_TOTALS_SCHEMA, WEEK_KEY
        )
        self.weeks.folder.reserve_for(f"the summed weeks of {calendar}")
        self.attendance = VersionedTable(
            spark, f"{output}/attendance", DELTAS_SCHEMA, bucket_by=["acc"]
        )
        self.quarantine = VersionedTable(spark, f"{output}/quarantine", ALLOCATIONS)

    def start(
        self,
        employees: DataFrame,
        allocations: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query over ``allocations``."""
        if not self.weeks.has(SEED_VERSION):
            self._seed(employees)

        def write_batch(version: int, batch_df: DataFrame) -> None:
            self.quarantine.update(version, batch_df.filter(UNDATED_BOOKING))
            batch_staffing = Staffing(
                employees.filter("false"), batch_df, self.calendar
            )
            with cached(compute_workload_deltas(batch_staffing)) as booking_deltas:
                deltas = (
                    self.attendance.read_some(booking_deltas.select("acc").distinct())
                    .unionByName(booking_deltas)
                    .groupBy(*DELTA_KEY)
                    .agg(*(F.sum(name).alias(name) for name in WORKLOAD_COLUMNS))
                )
                increments = weekly_totals_from_deltas(
                    deltas, self.calendar, people=employees
                ).filter("ticks != 0")
                self.weeks.update(
                    version, increments.withColumn("working_days", F.expr("0L"))
                )

        return start_versioned_stream(
            allocations, write_batch, self.weeks, self.output, trigger_interval
        )

    def utilization(self) -> DataFrame:
        """Return weekly utilization as of the last committed micro-batch."""
        status = allocation_status("ticks", "working_days", self.calendar.full_day)
        return format_weekly_totals(
            self.weeks.read().withColumn("status", status), self.calendar
        )

    def _seed(self, employees: DataFrame) -> None:
        empty_allocations = self.spark.createDataFrame([], ALLOCATIONS).filter("false")
        self.attendance.size_for(employees)
        self.attendance.replace(
            SEED_VERSION,
            compute_workload_deltas(
                Staffing(employees, empty_allocations, self.calendar)
            ),
        )
        initial_totals = weekly_totals_from_deltas(
            self.attendance.read(), self.calendar, people=employees
        )
        self.weeks.replace(SEED_VERSION, initial_totals)


class OverbookingAlerts:
    """Emits one alert per person and weekday, in the batch where hours first exceed a full day.

    ``alerts`` holds each day's values at alert time, and ``totals`` holds the current values.
    Alerts are bucketed by week and person, with buckets sized for ``expected_alerts``, so a batch
    deduplicates against earlier alerts by reading only the buckets for its own days.

    The streaming query is stateless. ``steps`` stores each person's workload deltas by date,
    which takes at most two rows for a booking of any length.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        calendar: Calendar = YEAR_2023,
        expected_alerts: int = 0,
    ):
        self.spark = spark
        self.output = output
        self.calendar = calendar
        bucket_exprs = [
            "trunc(date, 'week')",
            f"pmod(xxhash64(username), {_BUCKETS_PER_WEEK})",
        ]
        self.alerts = VersionedTable(
            spark, f"{output}/alerts", _OVERBOOKED_DAYS_SCHEMA, bucket_by=bucket_exprs
        )
        self.steps = AdditiveTable(
            spark, f"{output}/steps", _LOAD_DELTAS_SCHEMA, DELTA_KEY, bucket_by=["acc"]
        )
        for table in (self.alerts, self.steps):
            table.size_for(expected_alerts)
        self.totals = VersionedTable(
            spark, f"{output}/totals", _OVERBOOKED_DAYS_SCHEMA, ("username", "date")
        )

    def start(
        self, allocations: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over ``allocations``."""
        return start_versioned_stream(
            allocations, self._store, self.totals, self.output, trigger_interval
        )

    def _overbooked_days(self, version: int) -> DataFrame:
        """Return the weekdays that gained hours in this batch and now exceed a full day."""
        batch_deltas = self.steps.patch(version)
        measures = (*_LOAD_COLUMNS, "arrived")
        affected_accounts = batch_deltas.select("acc").distinct()
        deltas = (
            self.steps.read_some(affected_accounts, version - 1)
            .withColumn("arrived", F.lit(0))
            .unionByName(batch_deltas.withColumn("arrived", F.col("bookings")))
            .groupBy(*DELTA_KEY)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        expected_rows = affected_accounts.count() * len(self.calendar.periods)
        workload = ranges.accumulate_deltas(
            deltas, ["acc"], measures, will_grow=True, expected_rows=expected_rows
        )
        overbooked = workload.filter(
            f"arrived > 0 AND ticks > {self.calendar.full_day}"
        )
        return (
            ranges.explode_dates(overbooked)
            .filter(is_weekday("date"))
            .select(
                F.col("acc").alias("username"),
                "date",
                to_hours().alias("hours"),
                "bookings",
            )
        )

    def _store(self, version: int, batch_df: DataFrame) -> None:
        booked_ranges = get_booked_ranges(
            batch_df.filter("hours_per_day > 0"), self.calendar
        )
        with_counts = booked_ranges.withColumn("bookings", F.lit(1))
        self.steps.update(
            version,
            ranges.steps(with_counts, ["acc"], _LOAD_COLUMNS, weekdays_only=True),
        )
        with cached(self._overbooked_days(version)) as days:
            existing_alerts = self.alerts.read_some(
                days.select(*self.totals.key), version - 1
            )
            self.alerts.update(
                version, days.join(existing_alerts, self.totals.key, "left_anti")
            )
            self.totals.update(version, days)
