"""Read uploaded XLSX workbooks. Python parses cells; Spark validates headers and casts types."""

from collections.abc import Callable, Iterator, Mapping
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from crewload.functions.text import parse_date, parse_hours, parse_serial_date
from crewload.schema import HOURS_TYPE, WORKBOOKS
from crewload.sources import xlsx
from crewload.sources.files import Folder
from crewload.sources.layouts import (
    ALLOCATIONS,
    MEMBERS,
    UNKNOWN_KIND_REASON,
    OTHER_KIND,
    Layout,
    field,
    kind_by_header,
    kind_by_path,
    missing_headers,
)

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

FILE_COLUMNS = ("file_path", "org_unit", "kind", "modified_at")

_ROW_SCHEMA = (
    StructType()
    .add("row_no", IntegerType())
    .add("fields", ArrayType(StringType()))
    .add("numeric", ArrayType(BooleanType()))
    .add("errors", MapType(IntegerType(), StringType()))
)
_BLOCK_SCHEMA = (
    StructType([WORKBOOKS[name] for name in FILE_COLUMNS])
    .add("problem", StringType())
    .add("date1904", BooleanType())
    .add("tab", StringType())
    .add("header", ArrayType(StringType()))
    .add("rows", ArrayType(_ROW_SCHEMA))
)
_ROWS_PER_BLOCK = 100
_BLOCKS_PER_BATCH = 100


def _as_workbooks(
    files_df: DataFrame, root: Folder, patterns: Mapping[str, str] | None
) -> DataFrame:
    path = F.col("file_path")
    unit = F.when(path.contains("/"), F.substring_index(path, "/", 1)).otherwise(
        root.name
    )
    workbooks_df = files_df.withColumns(
        {"org_unit": unit, "kind": kind_by_path(patterns)}
    )
    return workbooks_df.select(*WORKBOOKS.names)


def _load_files(reader: DataFrameReader | DataStreamReader, root: Folder) -> DataFrame:
    files_df = reader.load(
        root.location,
        "binaryFile",
        "path string, modificationTime timestamp, length bigint, content binary",
        pathGlobFilter="*.[xX][lL][sS][xX]",
        recursiveFileLookup=True,
    )
    return files_df.select(
        root.relative_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def read_workbook_folder(
    spark: SparkSession, folder: str, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Recursively read the files in ``folder`` into a ``workbooks`` table.

    A file's unit is its top-level subfolder, falling back to the name of ``folder``. Its kind is
    inferred from its path (see ``kind_by_path``), falling back to its header. Empty, hidden and
    non-``.xlsx`` files are listed with null content so that they are reported as unreadable.
    """
    root = Folder(spark, folder)
    skipped_df = root.files().where("unread OR NOT endswith(lower(file_path), '.xlsx')")
    files_df = _load_files(spark.read, root).unionByName(
        skipped_df, allowMissingColumns=True
    )
    return _as_workbooks(files_df, root, patterns)


def stream_workbook_folder(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 10_000,
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream workbooks like :func:`read_workbook_folder`. Files must be added atomically."""
    root = Folder(spark, folder)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _as_workbooks(_load_files(reader, root), root, patterns)


def _make_workbook_parser(max_tabs: int | None) -> Callable:
    arrow_schema = to_arrow_schema(_BLOCK_SCHEMA)

    def parse_file(file: dict) -> Iterator[dict]:
        if (content := file.pop("content")) is None:
            yield file | {"problem": "empty, hidden or not named .xlsx"}
            return
        try:
            date1904, tabs = xlsx.read_tabs(content, max_tabs)
        except MemoryError:
            raise
        except Exception as error:
            # Corrupt files can raise many exception types from the ZIP and XML layers.
            yield file | {"problem": f"{type(error).__name__}: {error}"}
            return
        for name, rows in tabs.items():
            rows = iter(rows)
            peeked_rows = list(islice(rows, 1))
            header = next((row.fields for row in peeked_rows if row.row_no == 1), [])
            tab_metadata = file | {"date1904": date1904, "tab": name, "header": header}
            yield tab_metadata
            data_rows = (row for row in chain(peeked_rows, rows) if row.row_no > 1)
            while block := list(islice(data_rows, _ROWS_PER_BLOCK)):
                yield tab_metadata | {"rows": block}

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        blocks = chain.from_iterable(map(parse_file, files))
        while chunk := list(islice(blocks, _BLOCKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return parse_partition


def parse_sheet_blocks(workbooks_df: DataFrame, all_tabs: bool = False) -> DataFrame:
    """Parse each workbook's first tab, or all tabs, into small blocks of non-blank data ``rows``.

    The header and validation ``verdict`` are stored once per block. Every file also produces a
    block with null ``rows``, so empty and unreadable files still appear in the result.
    """
    files_df = workbooks_df.select(*WORKBOOKS.names)
    blocks = files_df.mapInArrow(
        _make_workbook_parser(None if all_tabs else 1), _BLOCK_SCHEMA
    ).withColumn("kind", F.coalesce("kind", kind_by_header(), F.lit(OTHER_KIND)))
    missing_columns = F.nullif(F.array_join(missing_headers(), ","), F.lit(""))
    return blocks.withColumn(
        "missing", F.when(F.col("problem").isNull(), missing_columns)
    ).withColumn(
        "verdict",
        F.when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("missing").isNotNull(), "missing_columns")
        .otherwise("ok"),
    )


def explode_sheet_rows(blocks: DataFrame) -> DataFrame:
    """Explode :func:`parse_sheet_blocks` output into sheet rows, with the file columns first."""
    return blocks.select("*", F.inline("rows")).drop("rows")


def extract_raw_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-null cell with its header and raw text, regardless of ``verdict``."""
    cells_df = explode_sheet_rows(blocks).selectExpr(
        "*", "posexplode(fields) AS (place, value)"
    )
    return cells_df.where("value IS NOT NULL").selectExpr(
        "file_path",
        "row_no",
        "place + 1 AS column_no",
        "get(header, place) AS header",
        "value",
    )


def audit(blocks: DataFrame) -> DataFrame:
    """Return one row per file with its ``verdict``, error details, ``header`` and ``data_rows``."""
    return blocks.groupBy(*FILE_COLUMNS, "verdict", "missing", "problem", "header").agg(
        F.expr(
            "IF(problem IS NULL, coalesce(sum(array_size(rows)), 0), NULL) AS data_rows"
        )
    )


def rejected_files(blocks: DataFrame) -> DataFrame:
    """Return the rejected files, each with its rejection ``reason``."""
    is_known_kind = F.col("kind").isin(MEMBERS.kind, ALLOCATIONS.kind)
    reason = F.coalesce(
        "problem",
        F.expr("'lacks ' || missing"),
        F.when(~is_known_kind, UNKNOWN_KIND_REASON),
    )
    files_df = blocks.where("rows IS NULL").select(
        *FILE_COLUMNS, "verdict", reason.alias("reason")
    )
    return files_df.where("reason IS NOT NULL")


def get_unit_readiness(audit_df: DataFrame) -> DataFrame:
    """Summarize uploads per unit. A unit is ``ready`` once it has an accepted file of each kind."""
    members_filter, allocations_filter = (
        f"FILTER (WHERE verdict = 'ok' AND kind = '{layout.kind}')"
        for layout in (MEMBERS, ALLOCATIONS)
    )
    return audit_df.groupBy("org_unit").agg(
        F.expr("count(*) AS files"),
        F.expr("count_if(verdict != 'ok') AS rejected_files"),
        F.expr(f"coalesce(sum(data_rows) {members_filter}, 0) AS member_rows"),
        F.expr(f"coalesce(sum(data_rows) {allocations_filter}, 0) AS allocation_rows"),
        F.expr(
            f"count(*) {members_filter} > 0 AND count(*) {allocations_filter} > 0 AS ready"
        ),
        F.expr("max(modified_at) AS last_modified_at"),
    )


def find_unready_units(audit_df: DataFrame) -> DataFrame:
    """Return the units missing an accepted file of a required kind, each with the ``reason``."""
    missing_kinds = (
        F.when(
            ~F.expr(f"bool_or(verdict = 'ok' AND kind = '{layout.kind}')"), layout.kind
        )
        for layout in (MEMBERS, ALLOCATIONS)
    )
    return (
        audit_df.groupBy("org_unit")
        .agg(F.concat_ws(" or ", *missing_kinds).alias("lacking"))
        .where("lacking != ''")
        .selectExpr("org_unit", "'no usable ' || lacking || ' workbook' AS reason")
    )


def _date(header: str) -> Column:
    text = field(header)
    serial_date = parse_serial_date(text, F.col("date1904"))
    return F.when(field(header, "numeric"), serial_date).otherwise(parse_date(text))


def _parse_hours_field(header: str) -> Column:
    text = field(header)
    return F.when(field(header, "numeric"), text.try_cast(HOURS_TYPE)).otherwise(
        parse_hours(text)
    )


def _get_accepted_rows(blocks: DataFrame, layout: Layout) -> DataFrame:
    return explode_sheet_rows(
        blocks.where(f"verdict = 'ok' AND kind = '{layout.kind}'")
    )


def parse_typed_rows(
    blocks: DataFrame, layout: Layout, *file_columns: str
) -> DataFrame:
    """Parse accepted files of one kind into a typed table, with any ``file_columns`` first."""
    typed_columns = layout.typed(_date, _parse_hours_field)
    return _get_accepted_rows(blocks, layout).select(
        *file_columns, "file_path", "row_no", *typed_columns
    )


def unconverted_cells(blocks: DataFrame, layout: Layout) -> DataFrame:
    """Return the cells that become null on load: Excel errors and invalid dates or hours."""
    cells = (
        F.struct(
            F.lit(header).alias("header"),
            F.when(convert(header).isNull(), field(header)).alias("value"),
        )
        for header, convert in layout.converters(_date, _parse_hours_field).items()
    )
    error_to_cell_sql = (
        "error -> struct(get(header, error.key) AS header, error.value AS value)"
    )
    return (
        _get_accepted_rows(blocks, layout)
        .withColumn(
            "errors", F.expr(f"transform(map_entries(errors), {error_to_cell_sql})")
        )
        .select("file_path", "row_no", F.inline(F.concat(F.array(*cells), "errors")))
        .where("value IS NOT NULL")
    )
