"""Write the four report sheets for a single week, or for a calendar partitioned by period."""

import json
import logging
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crewload.operators import rosters, validation
from crewload.operators.calendar import Calendar, Span
from crewload.operators.headcounts import sort_summary
from crewload.operators.staffing import Staffing
from crewload.schema import (
    ALLOCATED,
    IDLE,
    NOT_FULL,
    PERIOD_COLUMNS,
    SHEETS,
    STATUSES,
    SUMMARY,
    TOTAL,
)
from crewload.session import cached, run_concurrently
from crewload.sources.files import Folder, get_overwrite_writer
from crewload.sources.tables import (
    Writer,
    read_by_period,
    write_by_period,
    write_parquet,
    write_tables,
)

_log = logging.getLogger(__name__)

SHEET_FOLDERS = {
    SUMMARY: "summary",
    ALLOCATED: "allocated",
    NOT_FULL: "not_full_allocated",
    IDLE: "idle",
}


def quarantine(staffing: Staffing, output: str) -> None:
    """Copy leave and booking records with missing dates to ``output/quarantine``.

    These records match no date in any result. A quarantined employee row's tenure still counts.
    """
    write_tables(validation.filter_undated_rows(staffing), f"{output}/quarantine")


def write_report(
    staffing: Staffing, output: str, write: Writer = write_parquet, strict: bool = False
) -> dict[str, DataFrame]:
    """Write the four sheets for the week of ``staffing`` and read them back, keyed by sheet name.

    Rows with missing dates are quarantined. With ``strict``, they fail the run before any write.
    """
    if strict:
        validation.require_dates(staffing)
    with cached(rosters.build_placements(staffing)) as placements_df:
        sheets = rosters.build_report_sheets(placements_df, staffing)
        sheets[SUMMARY] = sort_summary(sheets[SUMMARY])
        tables = {SHEET_FOLDERS[name]: df for name, df in sheets.items()}
        written_tables, _ = run_concurrently(
            placements_df.sparkSession,
            partial(write_tables, tables, output, write),
            partial(quarantine, staffing, output),
        )
    return {name: written_tables[SHEET_FOLDERS[name]] for name in sheets}


def _period_path(partition_values: Iterable[int]) -> str:
    return "/".join(
        f"{name}={value}"
        for name, value in zip(PERIOD_COLUMNS, partition_values, strict=True)
    )


def _period_metadata(period: Span, calendar: Calendar) -> tuple[str, str]:
    """Return a period's partition path and a string of its date range and full-day hours."""
    return _period_path(period.labels), str(
        calendar.between(period.first_date, period.last_date)
    )


class PublishedReports:
    """The summary table and three roster tables for multiple weeks, partitioned by period.

    ``_complete_periods`` is a checkpoint of the periods fully written to all four tables, with
    their date ranges and full-day hours. A period is removed from it before a write and added back
    afterwards, so an interrupted run can only cause reprocessing.
    """

    _PROGRESS = "_complete_periods"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = Folder(spark, output)

    def read(self, sheet: str) -> DataFrame:
        """Read all published periods of one of the four tables."""
        table_name = SHEET_FOLDERS[sheet]
        schema_json = self.folder.read_text(f"_schemas/{table_name}.json")
        if schema_json is None:
            raise FileNotFoundError(f"nothing is published in {self.folder.location}")
        schema = StructType.fromJson(json.loads(schema_json))
        return read_by_period(self.spark, self.folder / table_name, schema)

    def complete_periods(self) -> set[str]:
        """The subfolders, like ``year=2023/month=3/week_number=2``, of the finished periods."""
        return set(self._recorded())

    def backfill(self, staffing: Staffing, periods_per_step: int = 30) -> None:
        """Publish the calendar's incomplete periods in batches.

        A period is republished if it was written with a different date range (for example, only
        its first few days) or different full-day hours.
        """
        for batch in self._pending_steps(staffing.calendar, periods_per_step):
            batch_calendar = staffing.calendar.between(
                batch[0].first_date, batch[-1].last_date
            )
            self.publish(staffing.during(batch_calendar))

    def publish(self, staffing: Staffing) -> None:
        """Overwrite the calendar's periods in all four tables, preserving other partitions."""
        periods = dict(
            _period_metadata(period, staffing.calendar)
            for period in staffing.calendar.periods
        )
        other_periods = {
            path: metadata
            for path, metadata in self._recorded().items()
            if path not in periods
        }
        self._record(other_periods)
        with cached(rosters.build_placements(staffing)) as placements_df:
            summary_df = rosters.summarize_placements(placements_df, staffing)
            # Safe to collect: at most four rows per period, which give each sheet's row count.
            non_empty_partitions, counts = set(), Counter()
            for *period_values, row_type, headcount in summary_df.select(
                *PERIOD_COLUMNS, "type", "headcount"
            ).collect():
                non_empty_partitions.add(
                    (
                        SUMMARY if row_type == TOTAL else row_type,
                        _period_path(period_values),
                    )
                )
                counts[row_type] += headcount
            empty_periods = {
                name: {p for p in periods if (name, p) not in non_empty_partitions}
                for name in SHEETS
            }
            sheets = {
                status: rosters.build_period_roster(placements_df, status, staffing)
                for status in STATUSES
            }
            writes = (
                partial(self._replace, name, df, counts[name], empty_periods[name])
                for name, df in (sheets | {SUMMARY: summary_df}).items()
            )
            run_concurrently(self.spark, *writes)
        self._record(other_periods | periods)
        _log.info("published %s in %s", staffing.calendar, self.folder.location)

    def _pending_steps(self, calendar: Calendar, size: int) -> Iterator[list[Span]]:
        completed = self._recorded().items()
        for is_complete, periods in groupby(
            calendar.periods, lambda p: _period_metadata(p, calendar) in completed
        ):
            if not is_complete:
                pending = list(periods)
                yield from (
                    pending[start : start + size]
                    for start in range(0, len(pending), size)
                )

    def _replace(
        self, sheet: str, rows: DataFrame, count: int, empty_periods: set[str]
    ) -> None:
        table_name = SHEET_FOLDERS[sheet]
        path = self.folder / table_name
        write_by_period(rows, path, keep_other_periods=True, count=count)
        # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
        for period in empty_periods:
            if self.folder.holds(f"{table_name}/{period}"):
                get_overwrite_writer(
                    rows.drop(*PERIOD_COLUMNS).filter("false"), path
                ).parquet(f"{path}/{period}")
        self.folder.write_text(f"_schemas/{table_name}.json", rows.schema.json())

    def _recorded(self) -> dict[str, str]:
        lines = (self.folder.read_text(self._PROGRESS) or "").splitlines()
        return {
            path: metadata
            for path, _, metadata in (line.partition(" ") for line in lines)
        }

    def _record(self, periods: dict[str, str]) -> None:
        lines = (f"{path} {metadata}\n" for path, metadata in sorted(periods.items()))
        self.folder.write_text(self._PROGRESS, "".join(lines))
