"""Incrementally update stored sheets and utilization tables from batches of the change feeds."""

import json
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewload.functions.hours import allocation_status
from crewload.functions.text import quoted
from crewload.operators import headcounts
from crewload.operators.calendar import Calendar
from crewload.operators.changes import EDIT_ORDER, IS_UPSERT, get_latest_changes
from crewload.operators.ranges import accumulate_deltas
from crewload.operators.skew import split_by_bloom_filter
from crewload.operators.staffing import Staffing
from crewload.operators.utilization import (
    WORKLOAD_COLUMNS,
    format_weekly_totals,
    weekly_totals_from_deltas,
    compute_workload_deltas,
)
from crewload.schema import PERIOD_COLUMNS, TABLES
from crewload.session import materialize, run_concurrently
from crewload.sources.files import Folder
from crewload.sources.versioned import AdditiveTable, VersionedTable

# Version of the initial snapshot, before any changes are applied.
SEED_VERSION = 0

_MICROSECOND = timedelta(microseconds=1)

WEEK_KEY = ("acc", "period")
WEEK_TOTALS_SCHEMA = "acc string, period int, ticks bigint, working_days bigint"
DELTA_KEY = ("acc", "first_date")
DELTAS_SCHEMA = (
    "acc string, first_date date, tenures bigint, leaves bigint, ticks bigint"
)
_SUMMARY_SCHEMA = "year int, month int, week_number int, type string, headcount bigint"


def _timestamp_to_version(received_at: datetime) -> int:
    return (received_at - datetime.min) // _MICROSECOND + 1


def batch_by_receipt_time(
    feeds: Sequence[DataFrame],
    count: int,
    committed_version: int,
    started_version: int = SEED_VERSION,
) -> Iterator[tuple[int, list[DataFrame]]]:
    """Split feeds into ``count`` equal receipt intervals; yield those after ``committed_version``.

    Each batch is yielded with its version: the exclusive upper bound on receipt time, in
    microseconds since year 1. An unfinished ``started_version`` comes first with its original
    bounds, even if the intervals have since changed. A final batch replays changes received before
    ``committed_version`` to pick up late arrivals; reapplying known changes is a no-op.
    """
    if count < 1:
        raise ValueError(f"the number of batches must be positive, not {count}")
    timestamps_df = reduce(
        DataFrame.union, (feed.select("received_at") for feed in feeds)
    )
    min_ts, max_ts = timestamps_df.selectExpr(
        "min(received_at)", "max(received_at)"
    ).first()
    if min_ts is None:
        return

    def filter_feeds(from_version: int, to_version: int) -> list[DataFrame]:
        start, end = (
            datetime.min + micros * _MICROSECOND
            for micros in (from_version, to_version - 1)
        )
        predicate = (
            f"received_at BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        )
        return [feed.filter(predicate) for feed in feeds]

    batch_ends = (min_ts + (max_ts - min_ts) * i // count for i in range(1, count + 1))
    high_watermark = committed_version
    for version in (started_version, *map(_timestamp_to_version, batch_ends)):
        if version > high_watermark:
            yield version, filter_feeds(high_watermark, version)
            high_watermark = version
    if _timestamp_to_version(min_ts) <= committed_version:
        yield high_watermark + 1, filter_feeds(SEED_VERSION, committed_version)


def _add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    missing = (field for field in schema if field.name not in df.columns)
    return df.select(
        "*", *(F.lit(None).cast(field.dataType).alias(field.name) for field in missing)
    )


class EditedSheet:
    """A sheet bucketed by row ID, storing all columns and each row's latest change metadata.

    Deleted rows are kept as tombstones so an older, late-arriving change cannot restore them. Extra
    columns that are missing from the feed are null on updated rows.
    """

    _COLUMNS = "_columns.json"

    def __init__(self, spark: SparkSession, output: str, sheet: str):
        self.folder = Folder(spark, f"{output}/{sheet}")
        self.row_id = TABLES[sheet].names[0]
        schema_json = self.folder.read_text(self._COLUMNS)
        self.columns = (
            StructType.fromJson(json.loads(schema_json))
            if schema_json
            else TABLES[sheet]
        )
        key = [self.row_id]
        self.table = VersionedTable(
            spark, self.folder.location, self._stored(), key, bucket_by=key
        )

    @classmethod
    def of_employees(cls, spark: SparkSession, output: str) -> "EditedSheet":
        """Open the members sheet at ``output/employees``."""
        return cls(spark, output, "employees")

    @classmethod
    def of_allocations(cls, spark: SparkSession, output: str) -> "EditedSheet":
        """The allocation sheet in ``output/allocations``."""
        return cls(spark, output, "allocations")

    def seed(self, df: DataFrame) -> None:
        """Write the sheet's initial snapshot if it does not already exist."""
        if self.table.has(SEED_VERSION):
            return
        self.columns = df.schema.toNullable()
        self.folder.write_text(self._COLUMNS, self.columns.json())
        self.table.schema = self._stored()
        self.table.size_for(df)
        nested_df = df.select(self.row_id, F.struct("*").alias("row"))
        self.table.replace(
            SEED_VERSION, _add_missing_columns(nested_df, self.table.schema)
        )

    def merge(self, version: int, changes_df: DataFrame) -> None:
        """Merge the latest change for each row if it is newer than the stored change."""
        order_sql = f"struct({', '.join(EDIT_ORDER)})"
        current_df = self.table.read_some(changes_df.select(self.row_id), version - 1)
        row = F.when(
            F.expr(IS_UPSERT), F.struct(*map(quoted, self.columns.names))
        ).alias("row")
        edits_df = _add_missing_columns(changes_df, self.columns).select(
            self.row_id, *EDIT_ORDER, row
        )
        previous_df = current_df.selectExpr(
            self.row_id, f"{order_sql} AS edit", "row AS previous_row"
        )
        updates_df = (
            get_latest_changes(edits_df, self.row_id)
            .join(previous_df, self.row_id, "left")
            .filter(f"edit IS NULL OR {order_sql} > edit")
        )
        self.table.update(version, updates_df)

    def catch_up(self, changes_df: DataFrame, batches: int) -> None:
        """Merge a change feed in receipt order, resuming after the last committed batch."""
        for version, (batch_df,) in batch_by_receipt_time(
            [changes_df], batches, self.table.version
        ):
            self.merge(version, batch_df)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return non-deleted rows, with ``last_change_id`` set on those that were changed."""
        active_df = self.table.read(as_of).filter("row IS NOT NULL")
        row_with_change_id = F.col("row").withField(
            "last_change_id", F.col("change_id")
        )
        return active_df.select(row_with_change_id.alias("row")).select("row.*")

    def edited(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the rows changed in ``version``."""
        patch_df = self.table.patch(version)
        before_df, after_df = (
            patch_df.dropna(subset=column) for column in ("previous_row", "row")
        )
        return before_df.select("previous_row.*"), after_df.select("row.*")

    def _stored(self) -> StructType:
        metadata_ddl = (
            f"{self.row_id} bigint, changed_at timestamp_ntz, change_id bigint"
        )
        return (
            StructType.fromDDL(metadata_ddl)
            .add("row", self.columns)
            .add("previous_row", self.columns)
        )


class UtilizationLedger:
    """Incrementally maintain both sheets, the weekly table and the summary from two change feeds.

    ``steps`` stores workload deltas by account and date. A change retracts the old row's deltas and
    adds the new row's, and affected accounts' weekly totals are recomputed from their deltas alone.
    A batch therefore reads only the buckets for its rows and accounts, and even a pooled account
    has at most one delta per date.

    A batch commits to the tables in sequence, skipping any already written. The summary commits
    last, so its version identifies the last completed batch. In the weekly table, a row with zero
    working days is a tombstone.
    """

    def __init__(self, spark: SparkSession, output: str, calendar: Calendar):
        self.spark, self.calendar = spark, calendar
        self.employees = EditedSheet.of_employees(spark, output)
        self.allocations = EditedSheet.of_allocations(spark, output)
        self.steps = AdditiveTable(
            spark, f"{output}/steps", DELTAS_SCHEMA, DELTA_KEY, bucket_by=["acc"]
        )
        weekly_schema = f"{WEEK_TOTALS_SCHEMA}, previous_status string"
        self.weeks = VersionedTable(
            spark, f"{output}/weekly", weekly_schema, WEEK_KEY, bucket_by=["acc"]
        )
        self.summary = VersionedTable(spark, f"{output}/summary", _SUMMARY_SCHEMA)
        # Periods are stored as indexes, which are only valid for this calendar.
        self.weeks.folder.reserve_for(f"the weeks of {calendar}")

    def seed(self, employees_df: DataFrame, allocations_df: DataFrame) -> None:
        """Write each table's initial snapshot if it does not already exist."""
        run_concurrently(
            self.spark,
            partial(self.employees.seed, employees_df),
            partial(self.allocations.seed, allocations_df),
            partial(
                self._seed_weeks, Staffing(employees_df, allocations_df, self.calendar)
            ),
        )
        counts_df = headcounts.count_by_status(
            self._existing(self.weeks.read(SEED_VERSION))
        )
        self.summary.replace(
            SEED_VERSION, headcounts.summarize(counts_df, self.calendar)
        )

    def apply(
        self,
        version: int,
        employee_changes_df: DataFrame,
        allocation_changes_df: DataFrame,
    ) -> None:
        """Apply one batch, recomputing weeks only for the changed rows' old and new accounts."""
        committed_version = self.summary.version
        started_version = self._started()
        if version <= committed_version:
            return
        if started_version not in (committed_version, version):
            raise ValueError(
                f"batch {started_version} must be finished before batch {version}"
            )
        run_concurrently(
            self.spark,
            partial(self.employees.merge, version, employee_changes_df),
            partial(self.allocations.merge, version, allocation_changes_df),
        )
        self.steps.update(version, self._changed_steps(version))
        self.weeks.update(version, self._changed_weeks(version))
        self.summary.replace(version, self._corrected_summary(version))

    def catch_up(
        self,
        employee_changes_df: DataFrame,
        allocation_changes_df: DataFrame,
        batches: int,
    ) -> None:
        """Apply both change feeds in receipt order, resuming after the last committed batch."""
        feeds = [employee_changes_df, allocation_changes_df]
        committed_version = self.summary.version
        for version, batch in batch_by_receipt_time(
            feeds, batches, committed_version, self._started()
        ):
            self.apply(version, *batch)

    def utilization(self) -> DataFrame:
        """Return weekly utilization as of the last committed batch."""
        return format_weekly_totals(
            self._existing(self.weeks.read(self.summary.version)), self.calendar
        )

    def _started(self) -> int:
        return max(self.employees.table.version, self.allocations.table.version)

    def _seed_weeks(self, staffing: Staffing) -> None:
        if self.weeks.has(SEED_VERSION):
            return
        for table in (self.steps, self.weeks):
            table.size_for(staffing.employees.count() * len(self.calendar.periods))
        self.steps.replace(SEED_VERSION, compute_workload_deltas(staffing))
        totals_df = weekly_totals_from_deltas(
            self.steps.read(SEED_VERSION), self.calendar, people=staffing.employees
        )
        self.weeks.replace(
            SEED_VERSION, _add_missing_columns(totals_df, self.weeks.schema)
        )

    def _existing(self, weeks_df: DataFrame) -> DataFrame:
        return self._with_status(weeks_df.filter("working_days > 0"))

    def _with_status(self, weeks_df: DataFrame) -> DataFrame:
        status = allocation_status("ticks", "working_days", self.calendar.full_day)
        return weeks_df.withColumn("status", F.when(F.col("working_days") > 0, status))

    def _changed_steps(self, version: int) -> DataFrame:
        """Return net workload deltas (new rows minus old); a note-only edit produces none."""
        row_images = zip(
            self.employees.edited(version),
            self.allocations.edited(version),
            strict=True,
        )
        old_df, new_df = (
            compute_workload_deltas(Staffing(*dfs, self.calendar)) for dfs in row_images
        )
        return (
            new_df.union(
                old_df.withColumns({name: -F.col(name) for name in WORKLOAD_COLUMNS})
            )
            .groupBy(*DELTA_KEY)
            .agg(*(F.sum(name).alias(name) for name in WORKLOAD_COLUMNS))
            .filter(" OR ".join(f"{name} != 0" for name in WORKLOAD_COLUMNS))
        )

    def _reached_weeks(self, version: int) -> DataFrame:
        """Return the keys of weeks in which ``version`` changed the workload on any day."""
        ranges_df = accumulate_deltas(
            self.steps.patch(version), ["acc"], WORKLOAD_COLUMNS, weekdays_only=True
        )
        changed_df = ranges_df.filter(
            " OR ".join(f"{name} != 0" for name in WORKLOAD_COLUMNS)
        )
        return self.calendar.periods.split(changed_df).select(*WEEK_KEY).distinct()

    def _changed_weeks(self, version: int) -> DataFrame:
        """Return the inserted, updated and deleted weekly rows for the affected accounts."""
        accounts_df = self.steps.patch(version).select("acc").distinct()
        affected_keys_df = materialize(self._reached_weeks(version), "reached-weeks")
        weeks_df, deltas_df = run_concurrently(
            self.spark,
            partial(self.weeks.read_some, affected_keys_df, version - 1),
            partial(self.steps.read_some, accounts_df, version),
        )
        previous_df = self._existing(weeks_df).selectExpr(
            *WEEK_KEY, "struct(ticks, working_days) AS old", "status AS previous_status"
        )
        totals_df = weekly_totals_from_deltas(
            deltas_df, self.calendar, people=accounts_df
        )
        candidates_df, _ = split_by_bloom_filter(
            totals_df, affected_keys_df, affected_keys_df.count()
        )
        return (
            candidates_df.join(affected_keys_df, list(WEEK_KEY), "left_semi")
            .join(previous_df, list(WEEK_KEY), "full")
            .filter("old IS DISTINCT FROM struct(ticks, working_days)")
            .fillna(0, ["ticks", "working_days"])
        )

    def _corrected_summary(self, version: int) -> DataFrame:
        """Return the previous summary with headcounts adjusted for weekly status changes."""
        headcount_deltas_df = (
            self._with_status(self.weeks.patch(version))
            .selectExpr(
                "period",
                "stack(2, status, 1, previous_status, -1) AS (status, headcount)",
            )
            .filter("status IS NOT NULL")
        )
        return (
            self.summary.read(version - 1)
            .unionByName(headcounts.summarize(headcount_deltas_df, self.calendar))
            .groupBy(*PERIOD_COLUMNS, "type")
            .agg(F.sum("headcount").alias("headcount"))
            .filter("headcount > 0")
        )
