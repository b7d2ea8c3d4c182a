"""Streaming ingestion of workbooks uploaded by org units."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crewload.operators.skew import ensure_min_parallelism
from crewload.schema import WORKBOOKS
from crewload.session import cached, run_concurrently
from crewload.sources import layouts, workbooks
from crewload.sources.versioned import VersionedTable
from crewload.streaming.feeds import start_versioned_stream

# Maps each output table to the function that builds its new rows from a batch's sheet blocks.
_TABLE_BUILDERS = {
    "employees": lambda blocks: workbooks.parse_typed_rows(
        blocks, layouts.MEMBERS, "org_unit"
    ),
    "allocations": lambda blocks: workbooks.parse_typed_rows(
        blocks, layouts.ALLOCATIONS, "org_unit"
    ),
    "rejected_files": workbooks.rejected_files,
    "files": workbooks.audit,
}


class WorkbookIngestion:
    """Appends rows from accepted workbooks to typed tables and records rejected files."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        empty_blocks = workbooks.parse_sheet_blocks(
            spark.createDataFrame([], WORKBOOKS)
        )
        self.tables = {
            name: VersionedTable(
                spark, f"{output}/{name}", build_table(empty_blocks).schema
            )
            for name, build_table in _TABLE_BUILDERS.items()
        }

    def start(
        self, uploads: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting ``uploads``, a stream of ``workbooks`` rows."""
        return start_versioned_stream(
            uploads, self._store, self.tables["files"], self.output, trigger_interval
        )

    def units(self) -> DataFrame:
        """Summarize each unit's uploads so far and whether it is ready for reporting."""
        return workbooks.get_unit_readiness(self.tables["files"].read())

    def _store(self, version: int, uploads: DataFrame) -> None:
        with cached(
            workbooks.parse_sheet_blocks(ensure_min_parallelism(uploads, "file_path"))
        ) as blocks:
            *data_writes, write_audit = (
                partial(self.tables[name].update, version, build_table(blocks))
                for name, build_table in _TABLE_BUILDERS.items()
            )
            run_concurrently(self.spark, *data_writes)
            # Commit the audit table last so a unit never appears ready before its rows are written.
            write_audit()
