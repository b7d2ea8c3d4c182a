"""Write one report per unit on the executors, as an XLSX file or four CSV files.

Each file has a single writer, so its final report rows pass through one task. The rows are sorted
and streamed to the file without all being held in memory. The report is computed per account.

Reports are published to a versioned directory, ``reports/<number>``, and ``reports/CURRENT`` points
to it once it is complete. A run reuses the current version unless it contains a file that a fresh
run would not write. It then moves to the next, so stale reports are neither published nor deleted.
"""

import csv
import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewload.functions.text import quoted, parse_serial_date
from crewload.operators.rosters import sheet_sort_key
from crewload.operators.skew import salted_join, repartition_for_explode
from crewload.schema import IDLE, SUMMARY
from crewload.sources import xlsx
from crewload.sources.files import Folder
from crewload.sources.headings import WEEK_HEADINGS, get_column_names
from crewload.sources.layouts import ALLOCATIONS, field
from crewload.sources.workbooks import parse_sheet_blocks, explode_sheet_rows

# Excel allows 1,048,576 rows per sheet, including the header. Longer rosters span multiple sheets.
MAX_SHEET_ROWS = 2**20 - 1

_REPORTS = "reports"
_CURRENT_VERSION_FILE = f"{_REPORTS}/CURRENT"
_IN_PROGRESS_MARKER = "_unfinished"
_DIGEST_LENGTH = 32


def _file_stem() -> Column:
    """Return the unit name if it is safe on all filesystems, else a sanitized name plus a hash."""
    unit = F.col("org_unit")
    is_safe = unit.rlike(r"\A[a-z0-9][a-z0-9_-]{0,99}\z")
    sanitized_name = F.left(F.regexp_replace(unit, "[^A-Za-z0-9]+", "-"), F.lit(60))
    return F.when(is_safe, unit).otherwise(
        F.concat_ws(".", F.lit("unit"), sanitized_name, F.md5(unit))
    )


def _with_file_names(units: DataFrame) -> DataFrame:
    return units.withColumn("file_name", F.concat(_file_stem(), F.lit(".xlsx")))


def _read_current_version(output: Folder) -> int:
    return int(output.read_text(_CURRENT_VERSION_FILE) or 1)


def get_published_reports_path(spark: SparkSession, output: str) -> str:
    """Return the directory under ``output`` containing only the last completed run's reports."""
    folder = Folder(spark, output)
    return folder / f"{_REPORTS}/{_read_current_version(folder)}"


def _read_stored_files(spark: SparkSession, location: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(location)
        .select("_metadata.file_name", "content")
    )


def _find_reusable_version(files_df: DataFrame, output: Folder) -> int:
    """Return the first version, starting at the current one, with no files outside ``files_df``."""
    for version in count(_read_current_version(output)):
        output.create(f"{_REPORTS}/{version}", _IN_PROGRESS_MARKER)
        existing_df = _read_stored_files(output.spark, output / f"{_REPORTS}/{version}")
        if (
            existing_df.select("file_name")
            .join(files_df, "file_name", "left_anti")
            .isEmpty()
        ):
            return version


def _make_partition_writer(
    root_uri: str, version: int, sheet_names: Sequence[str], max_rows: int
) -> Callable:
    """Build the ``mapInArrow`` function that writes a partition's files.

    Each sheet of a file starts with a metadata row: ``columns`` and ``digest``, but no cells.
    """

    def iter_sheet_rows(sheet_index: int, rows: Iterator[dict]) -> Iterator[list]:
        columns = next(rows)["columns"]
        yield [column["heading"] for column in columns]
        for cells in map(itemgetter(f"cells_{sheet_index}"), rows):
            extra = dict(cells.get("extra") or ())
            yield [
                cells[c["column"]] if c["column"] else extra.get(c["further"])
                for c in columns
            ]

    def iter_tabs(rows: Iterator[dict]) -> Iterator[tuple[str, Iterator]]:
        for sheet_index, sheet_rows in groupby(rows, itemgetter("number")):
            values = iter_sheet_rows(sheet_index, sheet_rows)
            header = next(values)
            yield sheet_names[sheet_index], chain([header], islice(values, max_rows))
            for part, first_row in zip(count(2), values):
                remaining_rows = islice(values, max_rows - 1)
                yield f"{sheet_names[sheet_index]} ({part})", chain(
                    [header, first_row], remaining_rows
                )

    def write_file(stream, metadata_row: dict, rows: Iterator[dict]) -> None:
        rows = chain([metadata_row], rows)
        if metadata_row["file_name"].endswith(".xlsx"):
            xlsx.write_tabs(stream, iter_tabs(rows), metadata_row["digest"])
        else:
            with io.TextIOWrapper(stream, "utf-8", newline="") as text_stream:
                csv.writer(text_stream).writerows(
                    iter_sheet_rows(metadata_row["number"], rows)
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = fs.FileSystem.from_uri(root_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_name, file_rows in groupby(rows, itemgetter("file_name")):
            temp_path = f"{root_path}/{_IN_PROGRESS_MARKER}/{uuid.uuid4().hex}"
            stream = filesystem.open_output_stream(temp_path)
            try:
                with stream:
                    write_file(stream, next(file_rows), file_rows)
            except BaseException:
                filesystem.delete_file(temp_path)
                raise
            filesystem.move(temp_path, f"{root_path}/{_REPORTS}/{version}/{file_name}")
            yield pa.RecordBatch.from_pydict({"file_name": [file_name]})

    return write_partition


def _write_and_publish(
    files_df: DataFrame,
    sheets: dict[str, DataFrame],
    headings: DataFrame,
    output: Folder,
    version: int,
    max_rows: int = MAX_SHEET_ROWS,
) -> int:
    """Write each ``sheet`` of an ``org_unit`` to its ``file_name``, then publish the version."""
    combined_df = headings
    for sheet_index, (name, sheet_df) in enumerate(sheets.items()):
        cells = F.struct(
            *(quoted(column) for column in sheet_df.columns if column != "org_unit")
        )
        cells_df = sheet_df.select(
            "org_unit",
            F.lit(name).alias("sheet"),
            sheet_sort_key(name).alias("row_order"),
            cells.alias(f"cells_{sheet_index}"),
        )
        combined_df = combined_df.unionByName(cells_df, allowMissingColumns=True)
    indexed_df = combined_df.withColumn(
        "number", F.array_position(F.lit(list(sheets)), F.col("sheet")) - 1
    )
    files_written = (
        repartition_for_explode(
            salted_join(indexed_df, files_df, ["org_unit", "sheet"]), "file_name"
        )
        .sortWithinPartitions("file_name", "number", "row_order")
        .mapInArrow(
            _make_partition_writer(output.arrow_uri, version, list(sheets), max_rows),
            "file_name string",
        )
        .count()
    )
    output.write_text(_CURRENT_VERSION_FILE, str(version))
    return files_written


def _with_digests(units: DataFrame, *input_dfs: DataFrame) -> DataFrame:
    """Add a ``digest`` of each unit's rows in ``input_dfs``, independent of row order."""
    hashes_df = units.selectExpr("org_unit", "0L AS hash")
    for input_index, df in enumerate(input_dfs):
        row_hash = F.xxhash64(F.lit(input_index), F.to_json(F.struct("*")))
        hashes_df = hashes_df.union(df.select("org_unit", row_hash))
    hash_sum = F.sum(F.col("hash").cast("decimal(38)")).cast("string")
    return units.join(
        hashes_df.groupBy("org_unit").agg(F.md5(hash_sum).alias("digest")), "org_unit"
    )


def write_unit_workbooks(
    units: DataFrame,
    sheets: dict[str, DataFrame],
    output: str,
    headings: DataFrame | None = None,
    max_rows: int = MAX_SHEET_ROWS,
) -> int:
    """Publish ``sheets`` as one workbook per unit, writing only missing or stale workbooks.

    Each file ends with a digest of its content and is moved to its final path only once complete.
    An interrupted run can therefore be restarted, and a run after new uploads rewrites only the
    affected reports. Returns the number of files written.
    """
    folder = Folder(units.sparkSession, output)
    version = _find_reusable_version(_with_file_names(units), folder)
    headings = headings or get_column_names(units, sheets)
    stored_digest = (
        F.substring("content", -_DIGEST_LENGTH, _DIGEST_LENGTH)
        .cast("string")
        .alias("digest")
    )
    existing_df = _read_stored_files(folder.spark, folder / f"{_REPORTS}/{version}")
    pending_df = (
        _with_file_names(_with_digests(units, headings, *sheets.values()))
        .join(
            existing_df.select("file_name", stored_digest),
            ["file_name", "digest"],
            "left_anti",
        )
        .withColumn("sheet", F.explode(F.lit(list(sheets))))
    )
    return _write_and_publish(pending_df, sheets, headings, folder, version, max_rows)


def write_unit_csv(
    units: DataFrame,
    sheets: dict[str, DataFrame],
    output: str,
    headings: DataFrame | None = None,
) -> int:
    """Publish each unit's sheets as ``<unit>.<sheet>.csv``, always rewriting every file."""
    folder = Folder(units.sparkSession, output)
    files_df = units.withColumn("sheet", F.explode(F.lit(list(sheets)))).withColumn(
        "file_name", F.concat_ws(".", _file_stem(), "sheet", F.lit("csv"))
    )
    headings = headings or get_column_names(units, sheets)
    return _write_and_publish(
        files_df, sheets, headings, folder, _find_reusable_version(files_df, folder)
    )


def read_unit_workbooks(units: DataFrame, output: str) -> DataFrame:
    """Read the rows of every ``sheet`` in the published reports for ``units`` as raw fields."""
    files_df = _read_stored_files(
        units.sparkSession, get_published_reports_path(units.sparkSession, output)
    )
    workbooks_df = files_df.join(_with_file_names(units), "file_name").selectExpr(
        "file_name AS file_path",
        "org_unit",
        "'report' AS kind",
        "CAST(NULL AS TIMESTAMP_NTZ) AS modified_at",
        "content",
    )
    rows_df = explode_sheet_rows(parse_sheet_blocks(workbooks_df, all_tabs=True))
    return rows_df.withColumn("sheet", F.substring_index("tab", " (", 1))


def read_report_summaries(units: DataFrame, output: str) -> DataFrame:
    """Read the published summary rows, along with the roster row count for each status."""
    is_summary = F.col("sheet") == SUMMARY
    label = F.when(is_summary, field("type")).otherwise(F.col("sheet"))
    return (
        read_unit_workbooks(units, output)
        .groupBy("org_unit", label.alias("type"))
        .agg(
            F.max(F.when(is_summary, field("headcount")).cast("long")).alias(
                "headcount"
            ),
            F.sum(F.when(~is_summary, 1)).alias("roster_rows"),
        )
    )


def read_report_cells(units: DataFrame, output: str) -> DataFrame:
    """Read non-null cells as text, with their row ``label``, from reports with uploaded headings."""
    sheet, value = F.col("sheet"), F.col("value")
    label = F.when(sheet == SUMMARY, field("Type")).when(sheet == IDLE, field("Acc"))
    heading = F.get("header", F.col("place")).alias("heading")
    date_headers = [
        *ALLOCATIONS.date_headers,
        *(h for h, name in WEEK_HEADINGS.items() if name == "date"),
    ]
    is_date = F.get("numeric", F.col("place")) & F.regexp_replace(
        heading, "(_y)+$", ""
    ).isin(date_headers)
    display_value = F.when(
        is_date, parse_serial_date(value, F.col("date1904")).cast("string")
    ).otherwise(value)
    return (
        read_unit_workbooks(units, output)
        .withColumn("label", label.otherwise(field("Username")))
        .select("*", F.posexplode("fields").alias("place", "value"))
        .filter("value IS NOT NULL")
        .select("org_unit", "sheet", "label", heading, display_value.alias("value"))
    )
