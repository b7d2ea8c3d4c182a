"""Streaming jobs that consume the change data capture (CDC) feeds.

Changes can arrive weeks late and must still be applied, so these jobs set no watermark. Their state
grows with the feed and should use the RocksDB state store, as the recommended session settings do.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewload.operators.calendar import YEAR_2023, Calendar
from crewload.operators.changes import EDIT_ORDER, IS_UPSERT
from crewload.sources.files import Folder
from crewload.sources.ledger import UtilizationLedger
from crewload.sources.versioned import VersionedTable
from crewload.streaming.feeds import start, start_versioned_stream

_BOOKING_STATES_SCHEMA = """alloc_row_id bigint, last_change_id bigint, changed_at timestamp_ntz,
    deleted boolean, username string, project string, from_date date, to_date date,
    hours_per_day decimal(12,4), changes bigint"""
_ACTIVITY_SCHEMA = """date date, op string, changes bigint, late_changes bigint,
    backdated_changes bigint, max_delay_seconds bigint"""
_CONFLICTS_SCHEMA = """leave_change_id bigint, booking_change_id bigint, acc string, project string,
    first_date date, last_date date"""


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(["change_id"])


class LiveSummary:
    """Incrementally updates the headcount summary, retracting counts on updates and deletes."""

    def __init__(
        self, spark: SparkSession, output: str, calendar: Calendar = YEAR_2023
    ):
        self.output = output
        self.ledger = UtilizationLedger(spark, output, calendar)

    def start(
        self,
        employee_changes: DataFrame,
        allocation_changes: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query over both feeds. The ledger must be seeded first."""
        # Union the feeds so that they share batch IDs and a single checkpoint.
        combined = employee_changes.selectExpr("struct(*) AS employee").unionByName(
            allocation_changes.selectExpr("struct(*) AS allocation"),
            allowMissingColumns=True,
        )

        def write_batch(version: int, batch_df: DataFrame) -> None:
            feeds = (
                batch_df.dropna(subset=name).select(f"{name}.*")
                for name in combined.columns
            )
            self.ledger.apply(version, *feeds)

        return start_versioned_stream(
            combined, write_batch, self.ledger.summary, self.output, trigger_interval
        )


class BookingStates:
    """Tracks the latest state and change count of each changed booking."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.table = VersionedTable(
            spark, f"{output}/states", _BOOKING_STATES_SCHEMA, ("alloc_row_id",)
        )

    def start(
        self, allocation_changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        booking_expr = "struct(username, project, from_date, to_date, hours_per_day)"
        changes = allocation_changes.selectExpr(
            "alloc_row_id",
            *EDIT_ORDER,
            f"IF({IS_UPSERT}, {booking_expr}, NULL) AS booking",
        )
        states = (
            _deduplicate_changes(changes)
            .groupBy("alloc_row_id")
            .agg(
                F.expr("max(struct(changed_at, change_id, booking)) AS winner"),
                F.count("*").alias("changes"),
            )
            .selectExpr(
                "alloc_row_id",
                "winner.change_id AS last_change_id",
                "winner.changed_at",
                "winner.booking IS NULL AS deleted",
                "winner.booking.*",
                "changes",
            )
        )
        return start_versioned_stream(
            states, self.table.update, self.table, self.output, trigger_interval
        )


class ChangeActivity:
    """Counts booking changes by event date, updating past dates as late changes arrive."""

    def __init__(self, spark: SparkSession, output: str, late_after_hours: int = 24):
        self.output = output
        self.late_after_hours = late_after_hours
        self.table = VersionedTable(
            spark, f"{output}/activity", _ACTIVITY_SCHEMA, ("date", "op")
        )

    def start(
        self, allocation_changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        changes = allocation_changes.selectExpr(
            "change_id",
            "op",
            "from_date",
            "CAST(changed_at AS DATE) AS date",
            "received_at - changed_at AS delay",
        )
        daily_activity = (
            _deduplicate_changes(changes)
            .groupBy("date", "op")
            .agg(
                F.expr("count(*) AS changes"),
                F.expr(
                    f"count_if(delay > INTERVAL {self.late_after_hours} HOURS) AS late_changes"
                ),
                F.expr("count_if(from_date < date) AS backdated_changes"),
                F.expr(
                    "CAST(floor(CAST(max(delay) AS DECIMAL(19, 6))) AS BIGINT)"
                ).alias("max_delay_seconds"),
            )
        )
        return start_versioned_stream(
            daily_activity, self.table.update, self.table, self.output, trigger_interval
        )


class LeaveConflicts:
    """Flags leave and booking changes with overlapping dates, made within ``max_days_apart`` days.

    Adaptive query execution cannot handle skew in a stream-stream join, so the ``hot`` accounts,
    as returned by ``find_hot_keys``, are salted. Their bookings are distributed across ``salts``
    keys (one per shuffle partition by default), and their far fewer leave records are replicated
    to each key. The join state depends on both settings, so a resumed job keeps its initial values.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_days_apart: int = 90,
        hot: Sequence[int] = (),
        salts: int | None = None,
    ):
        self.spark = spark
        self.output = output
        self.max_days_apart = max_days_apart
        folder = Folder(spark, output)
        folder.reserve_for(f"the conflicts within {max_days_apart} days")
        if not folder.read_text("_salting.json"):
            salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
            folder.write_text("_salting.json", json.dumps([salts, list(hot)]))
        self.salts, self.hot = json.loads(folder.read_text("_salting.json"))

    def start(
        self,
        employee_changes: DataFrame,
        allocation_changes: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query over both feeds."""
        leaves = employee_changes.filter(
            f"{IS_UPSERT} AND acc IS NOT NULL AND off_type IS NOT NULL AND off_from <= off_to"
        ).select("change_id", "changed_at", "acc", "off_from", "off_to")
        bookings = allocation_changes.filter(
            f"{IS_UPSERT} AND username IS NOT NULL AND hours_per_day > 0 AND from_date <= to_date"
        ).select(
            "change_id", "changed_at", "username", "project", "from_date", "to_date"
        )
        exploded_salts = F.explode(F.sequence(F.lit(0), self._salts_of("acc") - 1))
        booking_salt = F.pmod(F.hash("change_id"), self._salts_of("username"))
        join_condition = f"""acc = username AND leave.salt = booking.salt
            AND off_from <= to_date AND from_date <= off_to
            AND abs(leave.changed_at - booking.changed_at) <= INTERVAL {self.max_days_apart} DAYS"""
        conflicts = (
            _deduplicate_changes(leaves)
            .withColumn("salt", exploded_salts)
            .alias("leave")
            .join(
                _deduplicate_changes(bookings)
                .withColumn("salt", booking_salt)
                .alias("booking"),
                F.expr(join_condition),
            )
            .selectExpr(
                "leave.change_id AS leave_change_id",
                "booking.change_id AS booking_change_id",
                "acc",
                "project",
                "greatest(off_from, from_date) AS first_date",
                "least(off_to, to_date) AS last_date",
            )
        )
        writer = conflicts.writeStream.format("parquet").option(
            "path", f"{self.output}/conflicts"
        )
        return start(writer, self.output, trigger_interval)

    def read(self) -> DataFrame:
        """Return the conflicts detected so far, without duplicates."""
        return self.spark.read.schema(_CONFLICTS_SCHEMA).parquet(
            f"{self.output}/conflicts"
        )

    def _salts_of(self, account_col: str) -> Column:
        return F.when(F.xxhash64(account_col).isin(self.hot), self.salts).otherwise(1)
